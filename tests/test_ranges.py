"""Ranges of the flagship rates against drawing workers in plain numpy, and on simulated data."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from shiftwatch import jobs
from shiftwatch.plans.ranges import cancel_rate_ranges
from shiftwatch.sources.schemas import BOOKING_LOG, CANCEL_LOG

PER_WORKER = """
WITH counts AS (
    SELECT shift_id, worker_id, count(*) AS cancel, count(*) FILTER (action = 'NO_CALL_NO_SHOW') AS ncns,
           count(*) FILTER (lead_time < 24) AS late
    FROM read_parquet('{0}/cancel_log.parquet') WHERE shift_id IS NOT NULL AND worker_id IS NOT NULL GROUP BY ALL
)
SELECT worker_id, CASE WHEN b.lead_time < 2 THEN '<2 hours' WHEN b.lead_time < 4 THEN '2-4 hours'
                       WHEN b.lead_time < 6 THEN '4-6 hours' WHEN b.lead_time < 12 THEN '6-12 hours'
                       WHEN b.lead_time < 24 THEN '12-24 hours' WHEN b.lead_time < 48 THEN '24-48 hours'
                       WHEN b.lead_time < 72 THEN '48-72 hours' ELSE '>72 hours' END AS bucket,
       sum(greatest(coalesce(cancel, 1), 1)) AS n, sum(coalesce(cancel, 0)) AS cancel, sum(coalesce(ncns, 0)) AS ncns,
       sum(coalesce(late, 0)) AS late
FROM read_parquet('{0}/booking_log.parquet') b LEFT JOIN counts c USING (shift_id, worker_id) GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ranges_hold_the_middle_of_redrawn_rates(spark, request, which):
    data_dir = request.getfixturevalue(which)
    table = duckdb.sql(PER_WORKER.format(data_dir)).df()
    workers = table.worker_id.fillna("-").astype("category").cat
    n_workers, rng = len(workers.categories), np.random.default_rng(1)
    draws = rng.multinomial(n_workers, np.full(n_workers, 1 / n_workers), 4000)
    got = {(r.booking_lead_time_bucket, r.measure): r for r in jobs.cancel_rate_ranges(spark, data_dir).collect()}
    assert len(got) == 3 * table.bucket.nunique()
    for (bucket, measure), r in got.items():
        own = (table.bucket == bucket).to_numpy()
        times = draws[:, workers.codes[own]]
        n, k = times @ table.n[own].to_numpy(float), times @ table[measure][own].to_numpy(float)
        rates = 100 * k[n > 0] / n[n > 0]
        slack = 1e-9
        assert r.rate == pytest.approx(100 * table[measure][own].sum() / table.n[own].sum(), abs=0.00501)
        assert (rates < r.rate_low - slack).mean() <= 0.05 and (rates <= r.rate_low + slack).mean() >= 0.01
        assert (rates > r.rate_high + slack).mean() <= 0.05 and (rates >= r.rate_high - slack).mean() >= 0.01


def test_reruns_agree_whatever_the_row_order(spark, odd):
    bookings = spark.read.schema(BOOKING_LOG).parquet(os.path.join(odd, "booking_log.parquet"))
    cancels = spark.read.schema(CANCEL_LOG).parquet(os.path.join(odd, "cancel_log.parquet"))
    once = cancel_rate_ranges(bookings, cancels).collect()
    again = cancel_rate_ranges(bookings.repartition(5), cancels.repartition(3)).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, again))
    assert cancel_rate_ranges(bookings.where("false"), cancels).count() == 0


def test_ranges_cover_the_true_rate(spark):
    """Simulated workers with one true rate of 30%: nearly all buckets' ranges hold it."""
    rng = np.random.default_rng(3)
    leads = [1.0, 3.0, 5.0, 8.0, 20.0, 30.0, 60.0, 90.0]
    bookings = [(None, f"s{w}-{i}", f"w{w}", None, leads[i % 8]) for w in range(300) for i in range(rng.integers(1, 40))]
    cancels = [(None, b[1], b[2], None, "WORKER_CANCEL", 50.0, None) for b in bookings if rng.random() < 0.3]
    got = cancel_rate_ranges(spark.createDataFrame(bookings, BOOKING_LOG), spark.createDataFrame(cancels, CANCEL_LOG))
    covered = [r.rate_low <= 30 <= r.rate_high for r in got.where("measure = 'cancel'").collect()]
    assert len(covered) == 8 and sum(covered) >= 7
