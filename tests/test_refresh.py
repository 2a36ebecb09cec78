"""The refreshed health summary equals a full run over everything delivered so far."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftwatch.plans.refresh import read_marketplace_health, refresh_marketplace_health
from shiftwatch.plans.shifts import marketplace_health
from shiftwatch.sources.logs import load_logs

DAY = dt.date(2024, 1, 1)


def test_refreshes_add_up_and_can_be_repeated(spark, odd, tmp_path):
    logs = load_logs(spark, odd)

    def dealt(log, seed):
        """The log over six made-up days, without regard to its own times."""
        return log.withColumn("refresh_date", F.date_add(F.lit(DAY), F.pmod(F.xxhash64(F.lit(seed), *log.columns), F.lit(6)).cast("int")))

    shifts, cancels = dealt(logs.shifts, 1).persist(), dealt(logs.cancels, 2).persist()
    out = str(tmp_path / "health")
    # The first delivery holds three days; the second is sent twice.
    for number, first, last in ((0, 0, 2), (1, 3, 3), (1, 3, 3), (2, 4, 5)):
        days = F.col("refresh_date").between(DAY + dt.timedelta(first), DAY + dt.timedelta(last))
        new = refresh_marketplace_health(spark, out, number, shifts.where(days), cancels.where(days))
        assert new.count() == last - first + 1
    got = {r.refresh_date: tuple(r)[1:] for r in read_marketplace_health(spark, out).collect()}
    assert len(got) == 6
    for day, summary in got.items():
        until = F.col("refresh_date") <= day
        assert summary == pytest.approx(tuple(marketplace_health(shifts.where(until), cancels.where(until)).first())), day


def test_cancels_before_any_shift(spark, odd, tmp_path):
    logs = load_logs(spark, odd)
    day = F.lit(DAY).alias("refresh_date")
    new = refresh_marketplace_health(spark, str(tmp_path), 0, logs.shifts.select("*", day).where("false"), logs.cancels.select("*", day))
    assert [tuple(r)[1:] for r in new.collect()] == [(0, None, None, 0, *[None] * 7)]
