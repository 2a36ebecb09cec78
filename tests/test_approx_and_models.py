"""Approximate reports within their error bounds; learned models better than chance."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftwatch import jobs
from shiftwatch.plans import profiles as PP
from shiftwatch.session import output_dir
from shiftwatch.sources.logs import load_logs
from shiftwatch.sources.tables import committed_versions


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return load_logs(spark, sf001)


def test_approx_profiles_within_six_percent(logs):
    for approx_df, exact_df, cols in [
        (PP.shift_profile(logs.shifts, approx=True), PP.shift_profile(logs.shifts),
         ["unique_shifts", "unique_hcps", "unique_facilities"]),
        (PP.booking_profile(logs.bookings, approx=True), PP.booking_profile(logs.bookings),
         ["unique_actions", "unique_shifts_booked", "unique_hcps_booking"]),
    ]:
        a, e = approx_df.first(), exact_df.first()
        for c in cols:
            assert abs(a[c] - e[c]) <= 0.06 * e[c], (c, a[c], e[c])
        exact_cols = [c for c in exact_df.columns if c not in cols]
        assert [a[c] for c in exact_cols] == [e[c] for c in exact_cols]


def test_quantiles_are_elements_with_rank_within_one_percent(spark, sf001):
    got = jobs.lead_time_quantiles(spark, sf001).collect()
    for source, table in (("booking", "booking_log"), ("cancel", "cancel_log")):
        values = pq.read_table(f"{sf001}/{table}.parquet", columns=["lead_time"]).column(0).drop_null().to_pylist()
        n = len(values)
        members = set(values)
        rows = [r for r in got if r.source == source]
        assert len(rows) == 9
        assert [r.value for r in rows] == sorted(r.value for r in rows)
        for r in rows:
            assert r.value in members
            rank = sum(1 for v in values if v <= r.value)
            assert abs(rank - r.quantile * n) <= 0.01 * n + 1, (source, r.quantile, rank, n)


def test_heavy_hitters_bound(spark, sf001):
    got = {r.worker_id: r.estimated_cancels for r in jobs.approx_top_cancelling_workers(spark, sf001).collect()}
    cancels = spark.read.parquet(f"{sf001}/cancel_log.parquet")
    n = cancels.count()
    exact = {r.worker_id: r["count"] for r in cancels.where(F.col("worker_id").isNotNull()).groupBy("worker_id").count().collect()}
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.009 * n:
            assert w not in got
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + 0.001 * n


def test_scoring_reuses_the_model_saved_for_the_same_logs(spark, sf001):
    first = jobs.late_cancel_risk_scores(spark, sf001)
    saved = output_dir(spark, sf001, "late_cancel_risk_model") + "/saved"
    versions = committed_versions(spark, saved)
    second = jobs.late_cancel_risk_scores(spark, sf001)
    assert committed_versions(spark, saved) == versions
    assert first.exceptAll(second).isEmpty() and first.count() == second.count()
