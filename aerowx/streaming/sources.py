"""Feed files as inputs: landed tables, and raw text files whose lines are numbered.

Large text files are read by many tasks.  A line's place is therefore the start
of the block of bytes it was read from and its place in that block, which puts
the lines of a file in order; ``with_line_numbers`` turns places into numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Parts a line's receive time from the line in a raw capture file.
TAB = "\t"


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files dropped into ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _count_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each block's lines from 0; lines come in order, block after block."""
    last, count = None, 0  # the block that the previous batch ended in, and how many of its lines are numbered
    for batch in batches:
        if not batch.num_rows:
            continue
        names, blocks = batch.column(0), batch.column(1)
        differ = [pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in (names, blocks)]
        starts = np.concatenate(([0], np.flatnonzero(differ[0] | differ[1]) + 1))
        lines = np.arange(batch.num_rows) - np.repeat(starts, np.diff(np.append(starts, batch.num_rows)))
        if (names[0], blocks[0]) == last:
            lines[: starts[1] if len(starts) > 1 else None] += count
        last, count = (names[-1], blocks[-1]), int(lines[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lines, pa.int64())], [*batch.schema.names, "block_line"])


def _placed(lines: DataFrame, name: str | Column, name_col: str, time_col: str) -> DataFrame:
    """(name, block_start, time, value, block_line) of the lines of a text source."""
    file = lines.select(
        (F.col(name) if isinstance(name, str) else name).alias(name_col),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias(time_col),
        "value",
    )
    schema = f"{name_col} string, block_start bigint, {time_col} timestamp, value string, block_line bigint"
    return file.mapInArrow(_count_in_blocks, schema)


def _text_stream(spark: SparkSession, max_files_per_trigger: int | None):
    # Lines end in a newline only, so that carriage returns stay.
    reader = spark.readStream.option("lineSep", "\n")
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def spool_text_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw decoder spool files as (file_name, landed_at, line) and each line's place."""
    lines = _text_stream(spark, max_files_per_trigger).text(landing_dir)
    return _placed(lines, "_metadata.file_path", "file_name", "landed_at").withColumnRenamed("value", "line")


def _received(placed: DataFrame) -> DataFrame:
    """Part the time of receipt from the line."""
    at = F.instr("value", TAB)
    return placed.select(
        "capture_file", "block_start", "block_line",
        F.substring("value", F.lit(1), at - 1).try_cast("timestamp").alias("received_at"),
        F.substring("value", at + 1, F.length("value")).alias("line"),
    )


def capture_text_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw capture files as (capture_file, received_at, line) and each line's place.

    The receiver writes the time of receipt and a tab before each line, and one
    folder ``capture_file=<name>`` for each capture.
    """
    lines = _text_stream(spark, max_files_per_trigger).schema("value string, capture_file string").text(landing_dir)
    return _received(_placed(lines, "capture_file", "capture_file", "_landed"))


def joined_capture_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Like ``capture_text_stream``, from text files that each hold many captures, one after the other.

    Every micro-batch lists all files, so very many small captures are better
    joined.  Each line starts with its capture's name, percent-encoded, and a tab.
    """
    lines = _text_stream(spark, max_files_per_trigger).text(landing_dir)
    placed = _placed(lines, F.url_decode(F.substring_index("value", TAB, 1)), "capture_file", "_landed")
    return _received(placed.withColumn("value", F.substring("value", F.instr("value", TAB) + 1, F.length("value"))))


def with_line_numbers(lines: DataFrame, name_col: str) -> DataFrame:
    """Replace the place of each line by its ``line_no`` in the file, from 1.

    The lines of each block are counted, and the counts of a file's earlier
    blocks are added up; a file's blocks must all be among ``lines``, as they are
    in a micro-batch.
    """
    blocks = lines.groupBy(name_col, "block_start").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy(name_col).orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(name_col, "block_start", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return (
        lines.join(before, [name_col, "block_start"])
        .withColumn("line_no", F.col("_before") + F.col("block_line") + 1)
        .drop("_before", "block_start", "block_line")
    )


def read_spool_text(spark: SparkSession, paths, name_col: str = "file_name", landed_col: str = "landed_at") -> DataFrame:
    """Raw text files read in batch as (file name, landed time, line, line_no).

    Serves both feeds: decoder ``.jsonl`` spool files (``file_name``,
    ``landed_at``) and SBS-1 capture files (``capture_file``, ``received_at``),
    where the file's modification time stands for the receiver clock.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("lineSep", "\n").text(paths)
    placed = _placed(lines, "_metadata.file_path", name_col, landed_col).withColumnRenamed("value", "line")
    return with_line_numbers(placed, name_col)
