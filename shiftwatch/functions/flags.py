"""Event classes shared by the reports.

A cancel is a no-show (NCNS) when its action is exactly ``NO_CALL_NO_SHOW``,
late when its notice is under 24 hours (no-shows with such notice included),
and an incident when it is either.  NULLs are never late and never no-shows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancel actions as they appear in the log.
NO_CALL_NO_SHOW = "NO_CALL_NO_SHOW"
WORKER_CANCEL = "WORKER_CANCEL"

# Notice, in hours, under which a cancel counts as late.
LATE_NOTICE_HOURS = 24.0


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def is_ncns(action="action") -> Column:
    return F.coalesce(_col(action) == F.lit(NO_CALL_NO_SHOW), F.lit(False))


def is_late(lead_time="lead_time") -> Column:
    return F.coalesce(_col(lead_time) < F.lit(LATE_NOTICE_HOURS), F.lit(False))


def is_incident(action="action", lead_time="lead_time") -> Column:
    """A late cancel or a no-show."""
    return is_ncns(action) | is_late(lead_time)


def is_true(c) -> Column:
    """Boolean flag where NULL counts as not true."""
    return F.coalesce(_col(c), F.lit(False))


# Row filters.  In a ``where`` a NULL condition drops the row just as FALSE
# does, so these keep exactly the rows the flags above mark, and, being plain
# comparisons, they reach the Parquet scan as pushed filters.


def worker_cancel_rows(action="action") -> Column:
    """Filter keeping worker cancels."""
    return _col(action) == F.lit(WORKER_CANCEL)


def incident_rows(action="action", lead_time="lead_time") -> Column:
    """Filter keeping incidents (late cancels and no-shows)."""
    return (_col(action) == F.lit(NO_CALL_NO_SHOW)) | (_col(lead_time) < F.lit(LATE_NOTICE_HOURS))
