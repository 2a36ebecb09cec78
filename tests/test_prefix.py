"""Counts of earlier events per key, checked against a brute-force count.

The rows are built here: one hot key active over many days and many times a
day, events tied with points, points on days without events, NULL keys and
NULL times on both sides, and repeated rows.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shiftwatch.functions import buckets as B
from shiftwatch.operators.prefix import count_earlier

BASE = dt.datetime(2023, 3, 1, 0, 0)


def _brute(points, events):
    out = []
    for pid, key, ts in points:
        if key is None or ts is None:
            out.append((pid, None))
            continue
        out.append((pid, sum(1 for k, t in events if k == key and t is not None and t < ts)))
    return sorted(out, key=lambda r: r[0])


def _rows(seed: int):
    rng = random.Random(seed)
    keys = ["hot"] * 12 + ["a", "b", "c", None]

    def when():
        if rng.random() < 0.05:
            return None
        return BASE + dt.timedelta(days=rng.randrange(20), hours=rng.randrange(0, 24, 6))

    events = [(rng.choice(keys), when()) for _ in range(400)]
    events += events[:30]  # repeated rows count each time
    points = [(i, rng.choice(keys), when()) for i in range(300)]
    # Points exactly at an event's time: the tied event is not earlier.
    points += [(1000 + i, k, t) for i, (k, t) in enumerate(events[:20])]
    # A point on a day with no events, after all of them.
    points.append((2000, "hot", BASE + dt.timedelta(days=40)))
    return points, events


def test_count_earlier_matches_brute_force(spark):
    points, events = _rows(11)
    p = spark.createDataFrame(points, "pid long, key string, ts timestamp")
    e = spark.createDataFrame(events, "key string, t timestamp")
    got = count_earlier(p, e, "key", "ts", "t", "n").select("pid", "n").collect()
    assert sorted((r["pid"], r["n"]) for r in got) == _brute(points, events)


@pytest.mark.parametrize("hot_rows", [1, 100])
def test_count_earlier_splits_hot_keys_by_day(spark, hot_rows):
    """Split by day are all keys at one row, and only the hot one at a hundred."""
    points, events = _rows(7)
    p = spark.createDataFrame(points, "pid long, key string, ts timestamp")
    e = spark.createDataFrame(events, "key string, t timestamp")
    got = count_earlier(p, e, "key", "ts", "t", "n", hot_rows).select("pid", "n").collect()
    assert sorted((r["pid"], r["n"]) for r in got) == _brute(points, events)


def test_count_earlier_keeps_every_point(spark):
    points, events = _rows(5)
    p = spark.createDataFrame(points, "pid long, key string, ts timestamp")
    e = spark.createDataFrame(events, "key string, t timestamp")
    out = count_earlier(p, e, "key", "ts", "t", "n")
    assert out.columns == ["pid", "key", "ts", "n"]
    assert out.count() == len(points)


def test_tenure_bands(spark):
    cases = [(0, "0 completed"), (1, "1-4 completed"), (4, "1-4 completed"), (5, "5-9 completed"),
             (9, "5-9 completed"), (10, "10-24 completed"), (24, "10-24 completed"), (25, "25+ completed")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "n long")
    got = [r[0] for r in df.select(B.WORKER_TENURE.label("n")).collect()]
    assert got == [label for _, label in cases]
