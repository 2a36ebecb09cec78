"""Count, for each row, the events of the same key that happened strictly earlier.

A running count per key is a window partitioned by the key, and a window
partition runs in one task: a pooled account holding a third of all rows would
make one straggler.  For keys with very many rows the count is therefore split in two:

* events before the row's day: one row per key and day (a partial aggregation
  that runs before the shuffle), with a running sum over the key's days.  A
  key has at most one row per calendar day, whatever its volume.
* events earlier on the same day: a window partitioned by key *and* day, so a
  hot key's rows are spread over as many tasks as it has active days.

The two parts are joined back one to one on (key, day), partitioned by both so
that a hot key stays spread.  No pairs of rows are formed and nothing is collected.  Other keys count as if all their rows lay on one
day, so their rows are shuffled once and leave one row per key for the first part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_T = "_prefix_t"
_W = "_prefix_w"
_DAY = "_prefix_day"
_HOT = "_prefix_hot"
_BEFORE = "_prefix_before"
_TODAY = "_prefix_today"


# Rows from which a key is split by day.
HOT_ROWS = 100_000


def count_earlier(
    points: DataFrame, events: DataFrame, key: str, point_ts: str, event_ts: str, out: str, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """``points`` with ``out``: events of the same ``key`` whose time is before the point's.

    Ties do not count (an event at the point's own time is not earlier).  A
    point with a NULL key or time gets NULL; events with either NULL are ignored.
    """
    valid = F.col(key).isNotNull() & F.col(point_ts).isNotNull()
    tagged = points.where(valid).withColumn(_T, F.col(point_ts)).withColumn(_W, F.lit(0))
    marks = events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull()).select(
        F.col(key), F.col(event_ts).alias(_T), F.lit(1).alias(_W)
    )
    both = tagged.unionByName(marks, allowMissingColumns=True)
    # At most one key for every ``hot_rows`` rows, so the list is small enough to send to every task.
    hot = both.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= hot_rows)
    both = both.join(F.broadcast(hot.select(key, F.lit(True).alias(_HOT))), key, "left").withColumn(
        _DAY, F.when(F.col(_HOT), F.to_date(_T)).otherwise(F.lit("1970-01-01").cast("date"))
    )

    per_day = both.groupBy(key, _DAY).agg(F.sum(_W).alias("_n"))
    earlier_days = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select(key, _DAY, F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias(_BEFORE))

    # Points sort before events at the same time, so a tie is not counted.
    same_day = Window.partitionBy(key, _DAY).orderBy(_T, _W).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn(_TODAY, F.sum(_W).over(same_day)).where(F.col(_W) == 0)

    counted = (
        within.join(before.repartition(key, _DAY), [key, _DAY], "inner")
        .withColumn(out, (F.col(_BEFORE) + F.col(_TODAY)).cast("long"))
        .select(*points.columns, out)
    )
    missing = points.where(~valid).withColumn(out, F.lit(None).cast("long"))
    return counted.unionByName(missing)
