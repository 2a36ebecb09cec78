"""Every report with reference SQL returns the same rows as that SQL.

Runs on the sf0.01 tables and on the odd tables, which carry NULLs, repeated
rows and repeated keys in every column.
"""

from __future__ import annotations

import pytest

from shiftwatch import jobs
from shiftwatch.sql import reference_sql

from compare import assert_same_rows, run_sql

REFERENCE = reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    names, expected = run_sql(data_dir, REFERENCE[name])
    assert df.columns == names
    assert_same_rows(df.collect(), expected, names)


def test_snapshot_reports_match_reference_sql(spark, odd):
    """The committed snapshot's tables, written from shared checkpointed inputs, equal the reference SQL."""
    manifest = jobs.run_reliability_reports(spark, odd).collect()
    assert manifest, "empty manifest"
    checked = 0
    for entry in manifest:
        if entry["report"] not in REFERENCE:
            continue
        written = spark.read.parquet(entry["path"])
        names, expected = run_sql(odd, REFERENCE[entry["report"]])
        if entry["report"] == "data_quality_report":
            # The snapshot validates the three logs, not the raw export.
            expected = [r for r in expected if r[names.index("table_name")] != "shift_extract"]
        assert written.columns == names, entry["report"]
        assert_same_rows(written.collect(), expected, names)
        assert entry["row_count"] == len(expected), entry["report"]
        checked += 1
    assert checked >= 30
