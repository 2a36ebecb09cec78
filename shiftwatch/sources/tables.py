"""Committed, versioned Parquet tables on any Hadoop-compatible file system.

A write goes to a fresh version folder under the table path.  Spark's output
committer writes ``_SUCCESS`` only once every task has committed, so readers
take the newest version that has it: a run stopped half-way leaves the
previous version readable and intact.  A version's name carries a fingerprint
of what it was built from; writing the same fingerprint again is a no-op.
Old versions are left in place for the owner's retention policy.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version-"
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed versions of a table, oldest first."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = status.getPath().suffix("/" + COMMIT_MARKER)
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def latest_path(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def input_files(spark: SparkSession, df: DataFrame) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file behind ``df``, listed folder by folder."""
    files = {unquote(f) for f in df.inputFiles()}
    names = {f.rpartition("/")[2] for f in files}
    listed = []
    for folder in sorted({f.rpartition("/")[0] for f in files}):
        p, fs = _fs(spark, folder)
        found = [(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)]
        listed += [f for f in sorted(found) if f[0].rpartition("/")[2] in names]
    return listed


def input_fingerprint(spark: SparkSession, *frames: DataFrame, extra: str = "") -> str:
    """Fingerprint of the files behind ``frames`` (path, size and modification time)."""
    h = hashlib.sha1(extra.encode("utf-8"))
    for df in frames:
        for path, size, changed in input_files(spark, df):
            h.update(f"{path}|{size}|{changed}\n".encode("utf-8"))
    return h.hexdigest()[:16]


def write_version(df: DataFrame, path: str, fingerprint: str | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``path``; return the version's path.

    With a ``fingerprint`` equal to the newest committed version's, nothing is
    written and that version is returned.
    """
    spark = df.sparkSession
    if fingerprint:
        versions = committed_versions(spark, path)
        if versions and versions[-1].endswith("-" + fingerprint):
            return f"{path.rstrip('/')}/{versions[-1]}"
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    name = VERSION_PREFIX + stamp + (f"-{fingerprint}" if fingerprint else "")
    target = f"{path.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    latest = latest_path(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no committed version of table {path}")
    return spark.read.parquet(latest)


def write_and_read(df: DataFrame, path: str, fingerprint: str | None = None) -> DataFrame:
    """Write a new version and return it read back, so later steps reuse the written rows."""
    return df.sparkSession.read.parquet(write_version(df, path, fingerprint))
