"""The snapshot's logs in buckets of shifts: same rows, and no shuffle where reports join by shift."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftwatch.plans import bookings as PB
from shiftwatch.plans import cancels as PC
from shiftwatch.plans import shifts as PS
from shiftwatch.plans.snapshot import joins_within_buckets, logs_by_shift, shared_work_dir
from shiftwatch.sources.logs import Logs
from shiftwatch.sources.schemas import SCHEMAS

BUCKETS = 3


def _log(spark, table: str, rows: int):
    """Made-up rows; every tenth shift id is missing, and the last row comes twice."""
    n = F.col("id")
    values = {
        "shift_id": F.when(n % 10 > 0, F.concat(F.lit("s"), n % 40)),
        "worker_id": F.concat(F.lit("w"), n % 7),
        "lead_time": (n % 90).cast("double"),
    }
    df = spark.range(rows).union(spark.range(rows - 1, rows))
    return df.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])


@pytest.fixture(scope="module")
def logs(spark):
    shifts, bookings, cancels = _log(spark, "shift_log", 60), _log(spark, "booking_log", 200), _log(spark, "cancel_log", 90)
    return Logs(shifts=shifts, bookings=bookings, cancels=cancels, extract=None)


@pytest.fixture(scope="module")
def dealt(spark, logs):
    return logs_by_shift(logs, shared_work_dir(spark, "layout-test"), BUCKETS)


@pytest.fixture
def no_broadcast(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_layout_keeps_every_row_and_no_table(spark, logs, dealt):
    for name in ("shifts", "bookings", "cancels"):
        was, now = getattr(logs, name), getattr(dealt, name)
        assert now.columns == was.columns
        assert sorted(map(repr, now.collect())) == sorted(map(repr, was.collect())), name
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("shift_buckets")]


def test_joins_by_shift_do_not_shuffle(spark, dealt, no_broadcast):
    with joins_within_buckets(spark):
        for df in (
            PB.booking_outcome_counts(dealt.bookings, dealt.cancels),
            PS.shift_outcome_rows(dealt.shifts, dealt.cancels),
            PC.latest_bookings_per_shift(dealt.bookings),
        ):
            assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_setting_is_put_back(spark):
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    with pytest.raises(ValueError), joins_within_buckets(spark):
        assert spark.conf.get(setting) == "false"
        raise ValueError
    assert spark.conf.get(setting) == before
