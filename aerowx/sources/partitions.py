"""Rewriting single partitions of a catalog table.

Only the partitions whose rows change are written again, to a new folder; once
their row counts are right, the catalog points each partition there.  All others
keep their files.  A run that stops in between leaves every partition either as
it was or finished, so it can simply be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.sources.catalog import table_location

#: Folder name of the partition whose value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Files of a partition are to hold about this many bytes.
FILE_BYTES = 128 << 20


def partition_column(spark: SparkSession, table: str) -> str:
    """The column a table is partitioned by."""
    (column,) = (c.name for c in spark.catalog.listColumns(table) if c.isPartition)
    return column


def among(column: str, values) -> Column:
    """Whether a partition column has one of the values, null included, so that other partitions are not read."""
    return F.col(column).isin([v for v in values if v is not None]) | (F.col(column).isNull() & F.lit(None in values))


def rewrite_partitions(spark: SparkSession, table: str, new_rows: Callable[[DataFrame], DataFrame], expected: DataFrame) -> dict:
    """Replace some partitions by ``new_rows(their rows)``.

    ``expected`` has one row for each of these partitions: its value and the
    number of rows it must hold afterwards.  If a count differs, the table stays
    as it is.  Returns the number of partitions and the folders they left, which
    may be removed once no query reads them any more.
    """
    column = partition_column(spark, table)
    counts = {row[0]: row[1] for row in expected.collect()}
    if not counts:
        return {"partitions": 0, "replaced": []}
    chosen = spark.table(table).where(among(column, counts))
    left = chosen.select(F.regexp_replace("_metadata.file_path", "/[^/]+$", "")).distinct().collect()

    folder = f"{table_location(spark, table).rstrip('/')}-rewrite-{uuid.uuid4().hex[:12]}"
    new_rows(chosen).hint("rebalance", column).write.partitionBy(column).parquet(folder)
    schema = chosen.drop(column).schema
    emptied = [value for value, rows in counts.items() if not rows]
    place = lambda value: f"{folder}/{column}={NULL_PARTITION if value is None else value}"
    for value in emptied:
        spark.createDataFrame([], schema).write.parquet(place(value))
    written = spark.read.schema(chosen.schema).parquet(folder).groupBy(column).count().collect()
    if {row[0]: row[1] for row in written} != {value: rows for value, rows in counts.items() if rows}:
        raise RuntimeError(f"the new partitions of {table} do not hold the rows they should; the table was left unchanged")
    for value in counts:
        spec = "null" if value is None else f"'{value}'"
        spark.sql(f"ALTER TABLE {table} PARTITION ({column} = {spec}) SET LOCATION '{place(value)}'")
    spark.catalog.refreshTable(table)
    return {"partitions": len(counts), "replaced": [row[0] for row in left]}


def remove_rows(spark: SparkSession, table: str, unwanted: Column) -> dict:
    """Remove the rows for which ``unwanted`` is true, rewriting only the partitions that hold any."""
    column = partition_column(spark, table)
    goes = F.coalesce(unwanted, F.lit(False))
    per_partition = spark.table(table).where(goes).groupBy(column).agg(F.count(F.lit(1)).alias("removed"))
    touched = {row[0]: row[1] for row in per_partition.collect()}
    expected = spark.table(table).where(among(column, touched)).groupBy(column).agg(F.count_if(~goes))
    return {"removed": sum(touched.values())} | rewrite_partitions(spark, table, lambda rows: rows.where(~goes), expected)


def compact_partitions(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> dict:
    """Pack the partitions that lie in more files than their size calls for into fewer, rows unchanged."""
    column = partition_column(spark, table)
    files = spark.table(table).groupBy(column, "_metadata.file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("bytes")
    )
    many = (
        files.groupBy(column)
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
        .where(F.col("files") > 2 * F.ceil(F.col("bytes") / file_bytes))
        .select(column, "rows")
    )
    return rewrite_partitions(spark, table, lambda rows: rows, many)
