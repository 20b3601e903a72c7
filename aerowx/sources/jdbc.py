"""Exchange tables with a relational database over JDBC.

Documents travel as JSON text (a VARIANT has no JDBC type).  Reads are
split on a numeric column so that executors fetch ranges in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append", batch_size: int = 10000) -> None:
    """Append (or overwrite) ``df`` into a database table, in batched inserts."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode(mode)
        .save()
    )


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a database table; with ``partition_column`` the read is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column:
        bounds = (
            spark.read.format("jdbc").option("url", url).options(**(properties or {}))
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .load()
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(bounds[0]))
                .option("upperBound", str(bounds[1]))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()
