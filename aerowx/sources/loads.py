"""A ledger of loaded files, so that each file is loaded once, across runs.

A load is entered when it begins and again when all its rows are stored; the
files it read count as loaded from then on.  Every stored row carries the number
of its load, so what a load that stopped halfway has stored is removed before
the next one begins.  One loader may run at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.sources.partitions import remove_rows

BEGUN, DONE, REMOVED, CLEANED = "begun", "done", "removed", "cleaned"


def ensure_ledger(spark: SparkSession, database: str) -> None:
    """Create the database and its ledger if they are missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.loads (load bigint, feed string, event string, next_id bigint) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.loaded_files (load bigint, feed string, file string) USING parquet")


def note(spark: SparkSession, database: str, load: int, feed: str, event: str, next_id: int = 0) -> None:
    spark.sql(f"INSERT INTO {database}.loads VALUES ({load}, '{feed}', '{event}', {next_id})")


def last_load(spark: SparkSession, database: str, feed: str, event: str = DONE) -> int:
    """Number of the newest load of a feed with this event, 0 if there is none."""
    found = spark.table(f"{database}.loads").where((F.col("feed") == feed) & (F.col("event") == event))
    return found.agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]


def not_loaded(lines: DataFrame, database: str, feed: str, file_col: str) -> DataFrame:
    """The lines of files that no finished load has read."""
    spark = lines.sparkSession
    done = spark.table(f"{database}.loads").where((F.col("feed") == feed) & (F.col("event") == DONE)).select("load")
    files = spark.table(f"{database}.loaded_files").join(done, "load", "left_semi").select(F.col("file").alias(file_col))
    return lines.join(files, file_col, "left_anti")


def remove_stopped_loads(spark: SparkSession, database: str, feed: str, tables: list[str]) -> None:
    """Remove the rows of loads of this feed that began but never finished."""
    events = spark.table(f"{database}.loads").where(F.col("feed") == feed).groupBy("load").agg(F.collect_set("event").alias("events"))
    for row in events.where(~F.arrays_overlap("events", F.array(F.lit(DONE), F.lit(REMOVED)))).collect():
        for table in tables:
            remove_rows(spark, table, F.col("load") == row["load"])
        note(spark, database, row["load"], feed, REMOVED)


def load_new_files(
    lines: DataFrame, database: str, feed: str, file_col: str, tables: list[str], store: Callable[[DataFrame, int, int], int]
) -> int:
    """Store the lines of files that were not loaded before; returns the load's number, 0 if there are none.

    ``store(lines, load, first_id)`` appends to ``tables`` and returns the first
    row id that it left free.  A file is known by its name and must be complete.
    """
    spark = lines.sparkSession
    remove_stopped_loads(spark, database, feed, tables)
    new = not_loaded(lines, database, feed, file_col)
    if new.isEmpty():
        return 0
    load, first_id = spark.table(f"{database}.loads").agg(F.coalesce(F.max("load"), F.lit(0)) + 1, F.coalesce(F.max("next_id"), F.lit(0))).first()
    note(spark, database, load, feed, BEGUN)
    next_id = store(new, load, first_id)
    files = new.select(F.lit(load).cast("bigint").alias("load"), F.lit(feed).alias("feed"), file_col).distinct()
    files.write.insertInto(f"{database}.loaded_files")
    note(spark, database, load, feed, DONE, next_id)
    return load
