"""A small hand-checked marketplace, built in the test (all ids and values are made up).

2021-10-03 is a Sunday.  S1 is booked twice by W2 and cancelled twice by W2,
so its booking rows fan out; S3 is cancelled though unassigned; S8 is a cancel
with no shift; S9 a booking with no shift; S5 carries NULL measures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiftwatch.sources.schemas import BOOKING_LOG, CANCEL_LOG, SHIFT_LOG


def ts(text: str | None):
    return dt.datetime.fromisoformat(text) if text else None


def shifts(spark: SparkSession) -> DataFrame:
    rows = [
        ("S1", "W1", "F1", ts("2021-10-03 07:00:00"), "AM", 30.0, 8.0, True, False, None),
        ("S2", "W2", "F1", ts("2021-10-04 15:00:00"), "PM", 40.0, 4.0, False, False, None),
        ("S3", None, "F1", ts("2021-10-04 23:00:00"), "NOC", 50.0, 12.0, False, True, None),
        ("S4", "W1", "F2", ts("2021-10-05 07:00:00"), "AM", 29.5, 3.5, True, None, None),
        ("S5", "W3", "F2", None, "CUSTOM", None, None, False, False, None),
        ("S6", None, "F3", ts("2021-10-09 07:00:00"), "AM", 20.0, 8.0, False, False, None),
    ]
    return spark.createDataFrame(rows, SHIFT_LOG)


def bookings(spark: SparkSession) -> DataFrame:
    rows = [
        ("A1", "S1", "W1", ts("2021-10-03 05:00:00"), 2.0),
        ("A2", "S1", "W2", ts("2021-09-30 07:00:00"), 72.0),
        ("A3", "S1", "W2", ts("2021-10-03 01:00:00"), 6.0),
        ("A4", "S2", "W2", ts("2021-10-03 15:00:00"), 24.0),
        ("A5", "S3", "W3", ts("2021-10-04 22:00:00"), 1.0),
        ("A6", "S4", "W1", ts("2021-10-05 07:30:00"), -0.5),
        ("A7", "S5", "W3", None, None),
        ("A8", "S9", "W1", ts("2021-10-06 07:00:00"), 48.0),
    ]
    return spark.createDataFrame(rows, BOOKING_LOG)


def cancels(spark: SparkSession) -> DataFrame:
    rows = [
        ("C1", "S1", "W2", "F1", "WORKER_CANCEL", 24.0, None),
        ("C2", "S1", "W2", "F1", "WORKER_CANCEL", 4.0, None),
        ("C3", "S2", "W2", "F1", "NO_CALL_NO_SHOW", -1.0, None),
        ("C4", "S3", "W3", "F1", "WORKER_CANCEL", -0.5, None),
        ("C5", "S5", "W3", "F2", "WORKER_CANCEL", None, None),
        ("C6", "S8", "W4", "F9", "WORKER_CANCEL", 0.0, None),
    ]
    return spark.createDataFrame(rows, CANCEL_LOG)
