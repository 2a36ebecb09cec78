"""Export parsing, current state, version history, the export merge and committed tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwatch import jobs
from shiftwatch.plans import state as PT
from shiftwatch.sources import extract as X
from shiftwatch.sources.schemas import SHIFT_EXTRACT, SHIFT_LOG
from shiftwatch.sources.tables import committed_versions, latest_path, read_latest, write_version

# Made-up export rows: blanks, a '$' charge, junk values, a 'T' separator, an impossible date.
RAW = [
    (" S1 ", "W1", "F1", "2023-11-07 07:00:00", " am ", "$48.25", "8", "1", "FALSE", "2023-11-08 00:00:00", "rn", ""),
    ("S2", "", "F1", "2023-11-07T15:00:00", "Pm", "N/A", "12.5", "TRUE", "0", "2023-11-08 00:00:00", "", "x"),
    ("S3", None, " ", "TBD", "", "35.50", "", "yes", "true", "", None, None),
    ("S4", "W2", "F2", "2023-02-30 07:00:00", "NOC", "-3", "abc", "", "", "2023-11-08 1:00:00", "", ""),
    ("", "W9", "F9", "2023-11-07 07:00:00", "AM", "40", "8", "1", "0", "2023-11-08 00:00:00", "", ""),
    (None, "W9", "F9", "", "", "", "", "", "", "", "", ""),
]


def test_parse_export_fields(spark):
    raw = spark.createDataFrame(RAW, SHIFT_EXTRACT)
    got = {r.shift_id: r for r in X.ingest_shift_extract(raw).collect()}
    assert set(got) == {"S1", "S2", "S3", "S4"}
    s1, s2, s3, s4 = got["S1"], got["S2"], got["S3"], got["S4"]
    assert (s1.start_ts, s1.shift_type, s1.charge, s1.shift_hours, s1.verified, s1.deleted, s1.bad_fields) == (
        dt.datetime(2023, 11, 7, 7), "AM", 48.25, 8.0, True, False, 0,
    )
    assert s2.worker_id is None and s2.start_ts == dt.datetime(2023, 11, 7, 15) and s2.charge is None
    assert s2.bad_fields == 1  # 'N/A'
    assert s3.facility_id is None and s3.start_ts is None and s3.verified is None and s3.deleted is True
    assert s3.bad_fields == 2  # 'TBD' and 'yes'; empty fields are not bad
    assert s4.start_ts is None and s4.charge == -3.0 and s4.shift_hours is None and s4.updated_at is None
    assert s4.bad_fields == 3  # impossible date, 'abc', one-digit hour
    assert X.quarantined_rows(raw).count() == 2
    counts = {r.column_name: r.bad_values for r in X.unparseable_counts(raw).collect()}
    assert counts == {"start": 2, "charge": 1, "time": 1, "verified": 1, "deleted": 0, "updated_at": 1}


def _shift(sid, worker, updated, charge=30.0):
    return (sid, worker, "F1", dt.datetime(2023, 5, 1, 7), "AM", charge, 8.0, False, False, updated)


def test_current_state_prefers_latest_and_ranks_null_time_lowest(spark):
    rows = [
        _shift("S1", None, dt.datetime(2023, 4, 1)),
        _shift("S1", "W1", dt.datetime(2023, 4, 2)),
        _shift("S1", "W1", dt.datetime(2023, 4, 2)),
        _shift("S2", "W2", None),
        _shift("S2", "W3", dt.datetime(2023, 4, 1)),
        _shift(None, "W4", dt.datetime(2023, 4, 9)),
    ]
    df = spark.createDataFrame(rows, SHIFT_LOG)
    got = {r.shift_id: r.worker_id for r in PT.current_shift_state(df).collect()}
    assert got == {"S1": "W1", "S2": "W3"}


def test_version_history_chains_versions(spark):
    t = [dt.datetime(2023, 4, d) for d in (1, 2, 3)]
    rows = [_shift("S1", "W1", t[0]), _shift("S1", "W2", t[1]), _shift("S1", "W3", t[1]),
            _shift("S1", "W1", t[2]), _shift("S1", "W1", t[2]), _shift("S1", "W9", None)]
    hist = PT.shift_version_history(spark.createDataFrame(rows, SHIFT_LOG)).orderBy("updated_at", "worker_id")
    got = [(r.worker_id, r.updated_at, r.valid_to, r.is_current) for r in hist.collect()]
    assert got == [
        ("W1", t[0], t[1], False),
        ("W2", t[1], t[2], False),
        ("W3", t[1], t[2], False),
        ("W1", t[2], None, True),
    ]


def test_merge_prefers_export_on_equal_time_and_is_idempotent(spark):
    t = dt.datetime(2023, 11, 8)
    log = spark.createDataFrame([_shift("S1", "W1", t), _shift("S2", "W2", t)], SHIFT_LOG)
    typed = T.StructType(SHIFT_LOG.fields + [T.StructField("bad_fields", T.IntegerType())])
    export = spark.createDataFrame([_shift("S1", "W7", t, charge=45.0) + (0,)], typed)
    merged = PT.merge_shift_extract(log, export)
    got = {r.shift_id: (r.worker_id, r.charge) for r in merged.collect()}
    assert got == {"S1": ("W7", 45.0), "S2": ("W2", 30.0)}
    again = PT.merge_shift_extract(merged, export)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_job_rerun_writes_nothing(spark, odd):
    first = jobs.upsert_shift_extract(spark, odd)
    path = first.inputFiles()[0].rsplit("/", 2)[0]
    versions = committed_versions(spark, path)
    second = jobs.upsert_shift_extract(spark, odd)
    assert committed_versions(spark, path) == versions
    assert first.count() == second.count()
    assert first.select("shift_id").distinct().count() == first.count()


def test_uncommitted_version_is_ignored(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tables-"), "t")
    good = write_version(spark.range(3), root)
    # A run stopped mid-write leaves a version folder without the commit marker.
    os.makedirs(os.path.join(root, "version-999999999999999-deadbeef"))
    spark.range(10).write.parquet(os.path.join(root, "version-999999999999999-deadbeef", "part"))
    assert latest_path(spark, root) == good
    assert read_latest(spark, root).count() == 3


def test_ingest_job_writes_typed_rows_and_quarantine(spark, odd):
    typed = jobs.ingest_shift_extract(spark, odd)
    raw = spark.read.parquet(os.path.join(odd, "shift_extract.parquet"))
    kept = raw.where(F.trim("shift_id") != "").count()
    assert typed.count() == kept
    assert typed.schema.fieldNames()[:10] == SHIFT_LOG.fieldNames()
