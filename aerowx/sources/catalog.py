"""Catalog tables: create-if-missing, rewrite-and-swap, statistics.

Plain Parquet tables have no DELETE and no atomic replace, so a rewrite
writes a complete new table, checks its row count, and swaps names.  The
replaced table is kept under ``<name>_previous_<run>``: dropping it is left to
the operator once the new table has been checked.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerowx.schemas import MESSAGES_SCHEMA


def ensure_messages_table(spark: SparkSession, name: str) -> None:
    """Create the aircraft message table (partitioned by arrival date) if it is missing."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MESSAGES_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, parsed_date date) USING parquet PARTITIONED BY (parsed_date)"
    )


def ensure_catalog(spark: SparkSession, namespace: str = "adsb", table: str = "adsb_messages") -> str:
    """Create the namespace and message table if missing and (re)define the three views.

    ``callsigns``, ``locations`` and ``flights`` are session views over the
    table, defined by the DataFrame operators, so they always follow the
    current table contents.  Safe to call repeatedly.  Returns the table name.
    """
    from aerowx.operators import aircraft

    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    name = f"{namespace}.{table}"
    ensure_messages_table(spark, name)
    messages = spark.table(name)
    aircraft.callsigns(messages).createOrReplaceTempView("callsigns")
    aircraft.locations(messages).createOrReplaceTempView("locations")
    aircraft.flights(messages).createOrReplaceTempView("flights")
    return name


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def rewrite_table(
    spark: SparkSession,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    expected_rows: Callable[[DataFrame], int] | None = None,
) -> dict:
    """Replace table ``name`` by ``transform(table)`` in one rewrite.

    The new table is written in full under a staging name, in a folder beside
    the table's own; its row count is checked (against ``expected_rows(old)``
    when given, else it must not exceed the old count or fall to none) before the names are
    swapped.  Returns the counts.
    """
    staging = f"{name}_rewrite"
    run = uuid.uuid4().hex[:12]
    previous = f"{name}_previous_{run}"
    finish_interrupted_swap(spark, name)
    old = spark.table(name)
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    folder = f"{table_location(spark, name).rstrip('/')}-rewrite-{run}"
    writer = transform(old).write.format("parquet").mode("errorifexists").option("path", folder)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.saveAsTable(staging)
    before = old.count()
    after = spark.table(staging).count()
    want = expected_rows(old) if expected_rows else None
    if (want is not None and after != want) or after > before or (want is None and before and not after):
        raise RuntimeError(f"rewrite of {name} wrote {after} rows from {before} (expected {want}); table left unchanged")
    spark.sql(f"ALTER TABLE {name} RENAME TO {previous}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    for table in (previous, name):
        if partitions:
            # A rename moves a managed table's folder; re-read its partition list.
            spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    if spark.table(name).count() != after:
        raise RuntimeError(f"{name} does not read back {after} rows after the swap")
    return {"table": name, "before": before, "after": after, "previous": previous}


def finish_interrupted_swap(spark: SparkSession, name: str) -> None:
    """Complete a swap that stopped between its two renames.

    ``name`` is only renamed away once its staging table has passed the count
    check, so a staging table without it is renamed into place.
    """
    staging = f"{name}_rewrite"
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(staging):
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
        if [c.name for c in spark.catalog.listColumns(name) if c.isPartition]:
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)


def refresh_statistics(spark: SparkSession, name: str) -> None:
    """Table and per-column statistics for the optimizer (scalar columns only)."""
    scalar = [
        f.name for f in spark.table(name).schema.fields
        if f.dataType.typeName() not in ("map", "array", "struct", "variant")
    ]
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(scalar)}")
