"""Streaming reports end equal to their batch counterparts, whatever the batching.

Each log of the odd tables (NULLs, repeated rows and keys) is cut into five
files.  A stream reads three of them one file per trigger, stops, and is
restarted from its checkpoint after the last two arrive; its final result must
equal the batch report over the whole table, with nothing lost or counted twice.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shiftwatch.plans import bookings as PB
from shiftwatch.plans import cancels as PC
from shiftwatch.plans import shifts as PS
from shiftwatch.plans import state as PT
from shiftwatch.sources.logs import read_table
from shiftwatch.streaming import reports as SR
from shiftwatch.streaming import sinks
from shiftwatch.streaming import stateful as ST

from compare import assert_same_rows

PARTS = 5


def _split(src: str, dest: str, upto: int) -> None:
    """Write the first ``upto`` of ``PARTS`` slices of a table as separate files, oldest first."""
    table = pq.read_table(src)
    step = -(-table.num_rows // PARTS)
    os.makedirs(dest, exist_ok=True)
    for i in range(upto):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def staged(odd):
    root = tempfile.mkdtemp(prefix="shiftwatch-stream-")
    return root


def _run_in_two_parts(spark, odd, root, name, tables, start, read):
    inputs = {t: os.path.join(root, name, t) for t in tables}
    ckpt = os.path.join(root, name, "_checkpoint")
    out = os.path.join(root, name, "_output")
    for upto in (3, PARTS):
        for t in tables:
            _split(os.path.join(odd, f"{t}.parquet"), inputs[t], upto)
        query = start(spark, *[inputs[t] for t in tables], ckpt, out, max_files=1)
        query.awaitTermination()
        assert query.exception() is None
    # State is on disk although the tests' session does not ask for it.
    assert glob.glob(f"{ckpt}/state/**/*.zip", recursive=True)
    return read(spark, out)


def test_booking_lead_histogram(spark, odd, staged):
    got = _run_in_two_parts(
        spark, odd, staged, "hist", ["booking_log"], SR.start_booking_lead_histogram, SR.read_booking_lead_histogram
    )
    want = PB.booking_lead_time_histogram(read_table(spark, odd, "booking_log"))
    assert_same_rows(got.collect(), want.collect(), want.columns)


def test_cancel_severity_mix(spark, odd, staged):
    got = _run_in_two_parts(
        spark, odd, staged, "sev", ["cancel_log"], SR.start_cancel_severity_mix, SR.read_cancel_severity_mix
    )
    want = PC.cancel_severity_mix(read_table(spark, odd, "cancel_log"))
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect(), want.columns)


def test_daily_cancel_counts(spark, odd, staged):
    got = _run_in_two_parts(
        spark, odd, staged, "daily", ["cancel_log"], SR.start_daily_cancel_counts, SR.read_daily_cancel_counts
    )
    pdf = pq.read_table(os.path.join(odd, "cancel_log.parquet")).to_pandas()
    pdf["event_date"] = pdf["created_at"].dt.date
    pdf["flag"] = (pdf["lead_time"] < 24) | (pdf["action"] == "NO_CALL_NO_SHOW")
    brute = pdf.groupby(["event_date", "action"], dropna=False).agg(events=("flag", "size"), late=("flag", "sum"))
    want = [
        (None if d != d else d, None if a != a else a, int(r.events), int(r.late))
        for (d, a), r in brute.iterrows()
    ]
    assert_same_rows(got.collect(), want, got.columns)


def test_facility_incident_alerts(spark, odd, staged):
    got = _run_in_two_parts(
        spark,
        odd,
        staged,
        "alerts",
        ["cancel_log"],
        SR.start_facility_incident_alerts,
        SR.read_facility_incident_alerts,
    )
    from pyspark.sql import functions as F

    from shiftwatch.functions.flags import is_incident, is_late, is_ncns

    cancels = read_table(spark, odd, "cancel_log")
    want = (
        cancels.where(is_incident() & F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(is_ncns()).alias("ncns_count"),
            F.count_if(is_late()).alias("late_cancel_count"),
            F.max("created_at").alias("last_incident_at"),
        )
        .where(F.col("incidents") >= 2)
    )
    assert_same_rows(got.collect(), want.collect(), want.columns)
    raised = SR.read_raised_alerts(spark, os.path.join(staged, "alerts", "_output"))
    assert raised.count() == want.count()
    assert raised.select("facility_id").distinct().count() == raised.count()


def test_shift_state(spark, odd, staged):
    got = _run_in_two_parts(spark, odd, staged, "state", ["shift_log"], SR.start_shift_state, SR.read_shift_state)
    want = PT.current_shift_state(read_table(spark, odd, "shift_log"))
    assert_same_rows(got.collect(), want.collect(), want.columns)


def test_cancel_rate_by_booking_lead(spark, odd, staged):
    got = _run_in_two_parts(
        spark,
        odd,
        staged,
        "flagship",
        ["booking_log", "cancel_log"],
        ST.start_cancel_rate_by_booking_lead,
        ST.read_cancel_rate_by_booking_lead,
    )
    want = PB.cancel_rate_by_booking_lead_time(read_table(spark, odd, "booking_log"), read_table(spark, odd, "cancel_log"))
    assert got.columns == want.columns
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_marketplace_health_monitor(spark, odd, staged):
    got = _run_in_two_parts(
        spark,
        odd,
        staged,
        "health",
        ["shift_log", "cancel_log"],
        ST.start_marketplace_health_monitor,
        ST.read_marketplace_health_monitor,
    )
    want = PS.marketplace_health(read_table(spark, odd, "shift_log"), read_table(spark, odd, "cancel_log"))
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect(), want.columns)


def test_monthly_marketplace_health_monitor(spark, odd, staged):
    got = _run_in_two_parts(
        spark,
        odd,
        staged,
        "monthly_health",
        ["shift_log", "cancel_log"],
        ST.start_monthly_marketplace_health_monitor,
        ST.read_monthly_marketplace_health_monitor,
    )
    want = PS.monthly_marketplace_health(read_table(spark, odd, "shift_log"), read_table(spark, odd, "cancel_log"))
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect(), want.columns)


def test_change_log_reads_the_same_after_folding_and_replays(spark, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    path = tempfile.mkdtemp(prefix="shiftwatch-changes-")
    batches = [[("a", 1), ("b", 1)], [("a", 2), (None, 5)], [("c", 3)], [("b", 4)], [("a", 7)]]

    def write(i):
        sinks.write_changes(spark.createDataFrame(batches[i], "k string, v int"), path, i, ["k"])

    def read(before=None):
        return {tuple(r) for r in sinks.read_changelog(spark, path, ["k"], before).collect()}

    for i in range(len(batches)):
        write(i)
    newest = {("a", 7), ("b", 4), ("c", 3), (None, 5)}
    assert read() == newest
    assert read(before=3) == {("a", 2), ("b", 1), ("c", 3), (None, 5)}
    used = sinks.read_changelog(spark, path, ["k"]).inputFiles()
    assert {f.rsplit("/", 2)[1].split("-")[0] + f.rsplit("/", 2)[1][-1] for f in used} == {"folded3", "batch4"}
    write(3)
    write(4)
    assert read() == newest
