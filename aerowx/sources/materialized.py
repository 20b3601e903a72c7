"""Job outputs written once per session and input, then shared by later jobs.

Parsing the stored JSON documents is the expensive step of every sensor
query; Catalyst would also copy the parse into every pushed-down filter.
The import therefore runs once into a Parquet table under the session's
checkpoint folder (partitioned by date), and every report reads typed
columns from it, with partition pruning and filters pushed into the scan.
A table is reused only while its input is unchanged (same size, file count
and modification time).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from aerowx.session import work_dir

_WRITTEN: dict[tuple, str] = {}


def input_signature(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return (path, summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime())


def written_once(spark: SparkSession, name: str, input_path: str, write: Callable[[str], None]) -> str:
    """Path of the output of ``write`` for this input, writing it on first use."""
    key = (spark.sparkContext.applicationId, name, input_signature(spark, input_path))
    path = _WRITTEN.get(key)
    if path is None:
        path = work_dir(spark, name)
        write(path)
        _WRITTEN[key] = path
    return path
