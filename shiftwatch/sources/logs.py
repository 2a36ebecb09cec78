"""Readers for the raw logs.

Each table is read with its explicit schema and only by column name, so extra
columns in the files are ignored and a missing column fails loudly.  Parquet
readers keep predicate pushdown and column pruning: a report that needs two
columns reads two columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftwatch.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``name.parquet`` (file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())


@dataclass(frozen=True)
class Logs:
    """The three marketplace logs (and the raw export) as lazy DataFrames."""

    shifts: DataFrame
    bookings: DataFrame
    cancels: DataFrame
    extract: DataFrame


def load_logs(spark: SparkSession, data_dir: str) -> Logs:
    """Lazily open every input table under ``data_dir``."""
    return Logs(
        shifts=read_table(spark, data_dir, "shift_log"),
        bookings=read_table(spark, data_dir, "booking_log"),
        cancels=read_table(spark, data_dir, "cancel_log"),
        extract=read_table(spark, data_dir, "shift_extract"),
    )
