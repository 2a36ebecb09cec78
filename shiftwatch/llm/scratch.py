"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage: an executor lost later costs a re-read, not a
re-run.  It also tells Catalyst the table's true size, so small sides are
broadcast and large ones are not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shiftwatch.session import checkpoint_root


class Scratch:
    """A folder of this run's own under the session's checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}

    def save(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as a table of its own and return it read back."""
        path = f"{self.path}/{name}-{len(self._written)}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(back)] = path
        self._keep = getattr(self, "_keep", []) + [back]
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this run wrote and no longer reads."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for table in tables:
            path = hadoop(self._written[id(table)])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
