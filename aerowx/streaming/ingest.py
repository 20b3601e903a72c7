"""Continuous ingest of the sensor and aircraft feeds."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowx.operators import sbs_ingest, sensor_ingest
from aerowx.session import prepare_session
from aerowx.sources.outcomes import keep_columns, with_outcome, with_row_ids
from aerowx.streaming.sources import with_line_numbers

# Folder of an output that lists its micro-batches with the row ids they took; readers of the output pass over it.
_BATCHES = "_batches"
_BATCH_COLUMNS = "stream string, batch_id bigint, first_id bigint, next_id bigint"


def stream_id(spark: SparkSession) -> str:
    """Id of the stream whose micro-batch is being written; it is kept in the checkpoint and outlives restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def write_batch(df: DataFrame, path: str, batch_id: int, date_col: str) -> None:
    """Write one micro-batch under its own partitions, named by the stream and the batch.

    A replayed batch replaces itself, and several streams, or one stream begun
    anew with another checkpoint, can write to one output.
    """
    named = df.withColumns({"stream": F.lit(stream_id(df.sparkSession)), "batch_id": F.lit(batch_id).cast("bigint")})
    (
        named.hint("rebalance", "outcome", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("outcome", date_col, "stream", "batch_id")
        .parquet(path)
    )
    if batch_id == 0:
        keep_columns(named, path)


class RowIds:
    """Row ids of a stream's micro-batches, counted on from those that the output holds.

    The ids that a batch takes are stored before its rows, so that a replayed
    batch takes the same ones.  One stream at a time may take ids for an output.
    """

    def __init__(self, path: str):
        self.path = f"{path}/{_BATCHES}"
        self.free: int | None = None  # known after the first batch since the start

    def _first_id(self, spark: SparkSession, stream: str, batch_id: int) -> int:
        try:
            taken = spark.read.schema(_BATCH_COLUMNS).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        same = (F.col("stream") == stream) & (F.col("batch_id") == batch_id)
        return taken.agg(F.coalesce(F.min(F.when(same, F.col("first_id"))), F.max("next_id"), F.lit(0))).first()[0]

    def give(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark, stream = batch.sparkSession, stream_id(batch.sparkSession)
        first = self._first_id(spark, stream, batch_id) if self.free is None else self.free
        numbered, self.free = with_row_ids(batch, first)
        taken = spark.createDataFrame([(stream, batch_id, first, self.free)], _BATCH_COLUMNS)
        taken.coalesce(1).write.mode("append").parquet(self.path)
        return numbered


def _numbered(batch: DataFrame, name_col: str) -> DataFrame:
    return batch if "line_no" in batch.columns else with_line_numbers(batch, name_col)


def apply_trigger(writer, trigger):
    """``trigger`` is 'availableNow', a processing-time interval such as '5 minutes', or None."""
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def start_sensor_ingest(lines: DataFrame, out_path: str, checkpoint: str, as_of, trigger=None, after_batch=None) -> StreamingQuery:
    """Stream of (file_name, line_no, line, ...) -> readings and rejects under ``out_path``.

    Lines of raw text files have places instead, from which they are numbered.

    Lines without a time take ``as_of``, never the processing clock, so the
    stream stores exactly what the batch job stores.  ``after_batch(batch_id)``
    runs once a micro-batch is written, for work that follows new readings
    (refreshing derived tables, for example); it must be idempotent too.
    """
    row_ids = RowIds(out_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = _numbered(batch, "file_name")
        classified = sensor_ingest.classify_sensor_lines(row_ids.give(batch, batch_id), as_of)
        write_batch(with_outcome(classified, "line"), out_path, batch_id, "event_date")
        if after_batch is not None:
            after_batch(batch_id)

    prepare_session(lines.sparkSession)
    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def start_sbs_ingest(lines: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Stream of (capture_file, line_no, received_at, line) -> messages and rejects.

    The arrival time is the line's ``received_at``, never the processing clock.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = sbs_ingest.classify_sbs_lines(_numbered(batch, "capture_file")).withColumn("parsed_date", F.to_date("parsed_time"))
        write_batch(with_outcome(classified, "line"), out_path, batch_id, "parsed_date")

    prepare_session(lines.sparkSession)
    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()
