"""Streaming readers of the logs.

A log is a folder of Parquet files (or a single file); new files are new
events.  Files are picked up in order of modification time; a trigger takes at
most ``max_files`` of them (``MAX_FILES`` by default), so a backlog is processed in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwatch.sources.schemas import SCHEMAS

MAX_FILES = 1000


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-match glob."""
    if _is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_log_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the rows of log ``table`` found under ``path``, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    reader = reader.option("maxFilesPerTrigger", str(max_files or MAX_FILES))
    return reader.parquet(stream_path(spark, path)).select(*SCHEMAS[table].fieldNames())
