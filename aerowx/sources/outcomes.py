"""Ingest output: stored rows and rejected rows written in one pass.

An ingest job classifies every input row once.  Writing the stored rows and
the rejects as two tables would parse the input twice, so both go to one
folder partitioned first by ``outcome``: ``<path>/outcome=stored`` is the
readings (or messages) table, partitioned by its date column, and
``<path>/outcome=rejected`` holds the raw rejected input with its reason.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STORED = "stored"
REJECTED = "rejected"
# An empty file with the columns of an output; readers of the output pass over it.
_COLUMNS = "_columns"


def with_outcome(classified: DataFrame, raw_col: str) -> DataFrame:
    """Add ``outcome``; the raw input is kept only on rejected rows."""
    ok = F.col("reason").isNull()
    return classified.withColumn("outcome", F.when(ok, F.lit(STORED)).otherwise(F.lit(REJECTED))).withColumn(
        raw_col, F.when(~ok, F.col(raw_col))
    )


def write_outcomes(df: DataFrame, path: str, date_col: str, mode: str = "append") -> None:
    """Write classified rows partitioned by (outcome, date).

    Rows are clustered by the partition columns (rebalanced by AQE, so a
    busy day is split over several tasks) before the write so that each
    partition gets a few large files.
    """
    (
        df.hint("rebalance", "outcome", date_col)
        .write.mode(mode)
        .partitionBy("outcome", date_col)
        .parquet(path)
    )
    keep_columns(df, path)


def keep_columns(df: DataFrame, path: str) -> None:
    """Store the columns of an output and their types, which no file tells where there are no rows."""
    df.where("false").write.mode("overwrite").parquet(f"{path}/{_COLUMNS}")


def _stored_schema(spark: SparkSession, path: str) -> StructType | None:
    try:
        return spark.read.parquet(f"{path}/{_COLUMNS}").schema
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """Stored or rejected rows of an ingest output (empty when there are none).

    The ``outcome`` predicate prunes the other half of the output at the scan.
    """
    schema = _stored_schema(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).where(F.col("outcome") == F.lit(outcome))


def next_id_base(spark: SparkSession, path: str) -> int:
    """First free row id of an existing output, 0 for a new one."""
    try:
        top = read_outcome(spark, path, STORED).agg(F.max("id")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return 0 if top is None else int(top) + 1


def with_row_ids(df: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """``df`` with a BIGINT ``id`` counted on from ``first_id``, and the first id left free.

    The rows of each partition are counted first, so ids have no gaps and no
    limit on partitions.  An id depends only on the input split and the row's
    place in it, so a retried task gives its rows the same ids again.
    """
    spark = df.sparkSession
    counted = df.groupBy(F.spark_partition_id().alias("_part")).count().orderBy("_part").collect()
    starts, free = [], first_id
    for part, rows in counted:
        starts.append((part, free))
        free += rows
    # One row for each partition, so small enough to copy to every task.
    offsets = spark.createDataFrame(starts, "_part int, _start bigint")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = df.withColumns({"_part": F.spark_partition_id(), "_place": place}).join(F.broadcast(offsets), "_part")
    return numbered.withColumn("id", F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"), free
