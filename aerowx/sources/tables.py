"""Parquet tables: reading the inputs, appending partitioned outputs, swapping.

Tables are folders of Parquet files.  Outputs are partitioned by a UTC date
so that report windows prune whole folders at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx.session import prepare_session


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a folder holding ``<name>.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(table_path(tables_dir, name))



def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than the cluster has cores over all of them.

    One small file is read as a single partition, which would leave the
    CPU-heavy parsing on one core.  Inputs with enough partitions are left as
    they are, so a large table is never shuffled for this.  The round-robin
    repartition sorts its input first, so a retried task sees the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
