"""Parse the raw text shift export into typed shift rows.

Every field arrives as text.  Fields are trimmed and empty text becomes NULL;
values that do not parse become NULL and are counted, so a bad charge never
silently lands in the top charge bracket.  All parsing is built-in Spark
expressions (regular expressions and ``try_`` functions), so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.sources.schemas import SHIFT_LOG

# 'YYYY-MM-DD HH:MM:SS', with a space or a 'T' between date and time.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
# A plain decimal number, optionally signed.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
TRUE_TEXT = ("1", "true")
FALSE_TEXT = ("0", "false")
# Export fields whose unparseable values are counted.
PARSED_FIELDS = ("start", "charge", "time", "verified", "deleted", "updated_at")


def clean(c: Column) -> Column:
    """Trim blanks; empty text becomes NULL."""
    t = F.trim(c)
    return F.when(t != F.lit(""), t)


def parse_timestamp(text: Column) -> Column:
    """Zone-free timestamp from strict 'YYYY-MM-DD HH:MM:SS' text; NULL if malformed or not a real date."""
    parts = [F.regexp_extract(text, TIMESTAMP_TEXT, i).cast("int") for i in range(1, 7)]
    return F.when(
        text.rlike(TIMESTAMP_TEXT) & (parts[5] < 60),
        F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")),
    )


def parse_number(text: Column, currency: bool = False) -> Column:
    """Decimal number text as a double; one leading '$' allowed when ``currency``."""
    body = F.regexp_replace(text, r"^\$", "") if currency else text
    return F.when(body.rlike(NUMBER_TEXT), body.cast("double"))


def parse_flag(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low.isin(*TRUE_TEXT), F.lit(True)).when(low.isin(*FALSE_TEXT), F.lit(False))


def typed_fields(raw: DataFrame) -> DataFrame:
    """Cleaned text beside its parsed value for every field of the export."""
    c = {name: clean(F.col(name)) for name in raw.columns}
    parsed = {
        "start": parse_timestamp(c["start"]),
        "charge": parse_number(c["charge"], currency=True),
        "time": parse_number(c["time"]),
        "verified": parse_flag(c["verified"]),
        "deleted": parse_flag(c["deleted"]),
        "updated_at": parse_timestamp(c["updated_at"]),
    }
    return raw.select(
        *[c[n].alias(f"_t_{n}") for n in raw.columns],
        *[v.alias(f"_p_{n}") for n, v in parsed.items()],
    )


def bad_flag(field: str) -> Column:
    """The cleaned text is present but did not parse."""
    return F.col(f"_t_{field}").isNotNull() & F.col(f"_p_{field}").isNull()


def to_shift_rows(fields: DataFrame) -> DataFrame:
    """Typed shift rows in the shift log's schema, plus ``bad_fields``."""
    bad = sum((F.when(bad_flag(f), 1).otherwise(0) for f in PARSED_FIELDS), F.lit(0))
    out = fields.where(F.col("_t_shift_id").isNotNull()).select(
        F.col("_t_shift_id").alias("shift_id"),
        F.col("_t_worker_id").alias("worker_id"),
        F.col("_t_facility_id").alias("facility_id"),
        F.col("_p_start").alias("start_ts"),
        F.upper(F.col("_t_shift_type")).alias("shift_type"),
        F.col("_p_charge").alias("charge"),
        F.col("_p_time").alias("shift_hours"),
        F.col("_p_verified").alias("verified"),
        F.col("_p_deleted").alias("deleted"),
        F.col("_p_updated_at").alias("updated_at"),
        bad.cast("int").alias("bad_fields"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SHIFT_LOG.fields], "bad_fields")


def ingest_shift_extract(raw: DataFrame) -> DataFrame:
    """Typed shift rows of every export row whose trimmed shift_id is not empty (exact repeats stay)."""
    return to_shift_rows(typed_fields(raw))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Export rows without a shift id, with their raw text untouched."""
    return raw.where(clean(F.col("shift_id")).isNull())


def unparseable_counts(raw: DataFrame) -> DataFrame:
    """Per parsed field: how many rows held non-empty text that did not parse."""
    fields = typed_fields(raw)
    totals = fields.agg(*[F.count_if(bad_flag(f)).alias(f) for f in PARSED_FIELDS])
    return totals.select(
        F.inline(
            F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).alias("bad_values")) for f in PARSED_FIELDS])
        )
    )
