"""Explicit schemas of the raw logs; nothing is inferred at read time."""

from pyspark.sql import types as T

SHIFT_LOG = T.StructType(
    [
        T.StructField("shift_id", T.StringType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("shift_type", T.StringType()),
        T.StructField("charge", T.DoubleType()),
        T.StructField("shift_hours", T.DoubleType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

BOOKING_LOG = T.StructType(
    [
        T.StructField("action_id", T.StringType()),
        T.StructField("shift_id", T.StringType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("lead_time", T.DoubleType()),
    ]
)

CANCEL_LOG = T.StructType(
    [
        T.StructField("action_id", T.StringType()),
        T.StructField("shift_id", T.StringType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("lead_time", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# The raw shift export: every field is text exactly as exported.
SHIFT_EXTRACT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "shift_id",
            "worker_id",
            "facility_id",
            "start",
            "shift_type",
            "charge",
            "time",
            "verified",
            "deleted",
            "updated_at",
            "agent_req",
            "notes",
        )
    ]
)

SCHEMAS = {
    "shift_log": SHIFT_LOG,
    "booking_log": BOOKING_LOG,
    "cancel_log": CANCEL_LOG,
    "shift_extract": SHIFT_EXTRACT,
}
