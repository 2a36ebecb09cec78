"""Import of the three logs from CSV files into typed tables.

Columns are found by header name, so their order does not matter and may differ from file
to file.  Each file is parsed once; typed rows, broken records and counts come from the parsed table.
Large files are parsed in parts by several tasks, unless a field holds a line break.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from shiftwatch.sources.schemas import BOOKING_LOG, CANCEL_LOG, SHIFT_LOG
from shiftwatch.sources.tables import write_and_read

LOGS = {"shift_log": SHIFT_LOG, "booking_log": BOOKING_LOG, "cancel_log": CANCEL_LOG}
#: Headers that differ from the column names of the logs.
HEADERS = {"start_ts": "start", "shift_hours": "time"}
BROKEN = "_broken_record"
TIMESTAMP = r"^\s*\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\s*$"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$|^\s*(NaN|[+-]?Inf(inity)?)\s*$"


def _layouts(spark: SparkSession, path: str) -> list[tuple[list[str], bool]]:
    """Files that share a header, and whether a quoted field in them may go on in the next line.

    It may if some line has an odd number of quotes.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    first = F.first(F.when(F.col("_metadata.file_block_start") == 0, F.col("value")), ignorenulls=True)
    files = (
        spark.read.text(path)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(first.alias("header"), F.max(quotes % 2 == 1).alias("breaks"))
    )
    found = files.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"), F.max("breaks").alias("breaks"))
    return [([unquote(f) for f in r["files"]], r["breaks"]) for r in found.orderBy("header").collect()]


def parse_csv(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a CSV file or folder as text; the raw text of records of another length in ``BROKEN``.

    A column that only some files have is NULL in the others.
    """
    parts = []
    for files, breaks in _layouts(spark, path):
        reader = spark.read.options(header=True, multiLine=breaks, quote='"', escape='"')
        schema = T.StructType([T.StructField(n, T.StringType()) for n in [*reader.csv(files[0]).columns, BROKEN]])
        parts.append(reader.schema(schema).option("columnNameOfCorruptRecord", BROKEN).csv(files))
    if not parts:
        raise ValueError(f"no CSV records in {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _typed(text: Column, kind: T.DataType) -> Column:
    """The value of a field, NULL where it is empty or not of type ``kind``."""
    if isinstance(kind, T.StringType):
        return F.when(text != "", text)
    pattern = {T.TimestampNTZType: TIMESTAMP, T.DoubleType: NUMBER}.get(type(kind))
    value = text.try_cast(kind)
    return F.when(text.rlike(pattern), value) if pattern else value


def import_csv_logs(spark: SparkSession, paths: dict[str, str], out: str) -> DataFrame:
    """Load the CSV files ``paths`` (by log name) into typed tables under ``out``; return all rows as one table.

    Beside each log's table, ``<log>_broken`` keeps the raw text of records whose number
    of fields differs from the header's, and ``<log>_unparseable`` counts, per column, the
    values that are not of the column's type and became NULL.  Empty text is NULL.
    """
    tables = []
    for name, path in paths.items():
        records = write_and_read(parse_csv(spark, path), f"{out}/{name}_records")
        whole = records.where(F.col(BROKEN).isNull())
        fields = {f.name: (F.col(f"`{HEADERS.get(f.name, f.name)}`"), f.dataType) for f in LOGS[name]}
        typed = {column: _typed(text, kind) for column, (text, kind) in fields.items()}
        rows = write_and_read(whole.select(*[v.alias(c) for c, v in typed.items()]), f"{out}/{name}")
        write_and_read(
            records.where(F.col(BROKEN).isNotNull()).select(F.col(BROKEN).alias("record")), f"{out}/{name}_broken"
        )
        bad = [
            F.struct(F.lit(c).alias("column"), F.count_if((text != "") & typed[c].isNull()).alias("unparseable"))
            for c, (text, _) in fields.items()
        ]
        write_and_read(whole.agg(F.array(*bad).alias("counts")).select(F.inline("counts")), f"{out}/{name}_unparseable")
        tables.append(rows.select(F.lit(name).alias("source"), "*"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    columns = dict.fromkeys(c for name in ("booking_log", "shift_log", "cancel_log") for c in LOGS[name].fieldNames())
    return rows.select("source", *[c for c in columns if c in rows.columns])
