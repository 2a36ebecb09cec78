"""Session settings and the shared locations jobs write to.

Jobs never pick a machine-local folder: written tables go under the session's
warehouse directory and checkpoints under ``spark.checkpoint.dir``.  On a
cluster both name shared storage.  Only when the checkpoint directory is unset
(a local run or a test) is one derived from the warehouse directory.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

APP_FOLDER = "shiftwatch"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "shiftwatch", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: adaptive execution on, UI off, zone-free times.

    The submitted number of shuffle partitions stays unless ``partitions`` is given.
    Streams keep their state in RocksDB, on disk, so it may outgrow executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.timestampType", "TIMESTAMP_NTZ")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, on disk, whatever the session's setting.

    A stream takes its settings when it starts; the session's own is put back afterwards.
    """
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    path = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(path.rstrip("/")) or "data"
    return f"{base}-{digest}"


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def output_dir(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where a job over ``data_dir`` writes ``table``."""
    return "/".join([warehouse_root(spark).rstrip("/"), APP_FOLDER, dataset_tag(data_dir), table])


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set under the warehouse only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    derived = "/".join([warehouse_root(spark).rstrip("/"), APP_FOLDER, "_checkpoints"])
    spark.sparkContext.setCheckpointDir(derived)
    return derived


def stream_checkpoint(spark: SparkSession, data_dir: str, query: str) -> str:
    """Checkpoint location of streaming query ``query`` over ``data_dir``."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "streams", dataset_tag(data_dir), query])
