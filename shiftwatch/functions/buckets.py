"""Bucket schemes: ordered ``value < bound -> label`` rules with a final label.

The first matching rule wins and intervals are closed on the left, so a value
equal to a bound falls in the next bucket.  A NULL measure matches no rule and
takes the final label.  Labels are output values and are written here exactly
as reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Named ordered buckets of a numeric measure."""

    rules: tuple[tuple[float, str], ...]
    otherwise: str

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for _, label in self.rules) + (self.otherwise,)

    def label(self, c) -> Column:
        c = c if isinstance(c, Column) else F.col(c)
        expr = None
        for bound, label in self.rules:
            cond = c < F.lit(bound)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return expr.otherwise(F.lit(self.otherwise))

    def order(self, label_col) -> Column:
        """Position of a label in the scheme, for sorting the buckets."""
        label_col = label_col if isinstance(label_col, Column) else F.col(label_col)
        expr = None
        for i, label in enumerate(self.labels):
            cond = label_col == F.lit(label)
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        return expr


# Booking lead time, fine histogram (hours).
BOOKING_LEAD_FINE = Bands(
    (
        (1, "<1 hour"),
        (2, "1-2 hours"),
        (4, "2-4 hours"),
        (6, "4-6 hours"),
        (12, "6-12 hours"),
        (24, "12-24 hours"),
        (48, "24-48 hours"),
        (72, "48-72 hours"),
    ),
    ">72 hours",
)

# Booking lead time buckets of the cancellation-rate report (hours).
BOOKING_LEAD = Bands(
    (
        (2, "<2 hours"),
        (4, "2-4 hours"),
        (6, "4-6 hours"),
        (12, "6-12 hours"),
        (24, "12-24 hours"),
        (48, "24-48 hours"),
        (72, "48-72 hours"),
    ),
    ">72 hours",
)

# Coarse booking windows of the headline table (hours).
BOOKING_WINDOW = Bands(
    ((2, "<2 hours"), (4, "2-4 hours"), (6, "4-6 hours"), (24, "6-24 hours")),
    ">24 hours",
)

# Booking lead categories of the late-cancel origin and lift reports (hours).
BOOKING_LEAD_CATEGORY = Bands(
    ((6, "<6 hours (problematic)"), (24, "6-24 hours")),
    ">24 hours",
)

# Notice given by worker cancellations (hours).
CANCEL_NOTICE = Bands(
    (
        (0, "NCNS (negative lead time)"),
        (2, "0-2 hours"),
        (4, "2-4 hours"),
        (8, "4-8 hours"),
        (24, "8-24 hours"),
        (48, "24-48 hours"),
        (72, "48-72 hours"),
    ),
    ">72 hours",
)

# Severity of a cancel that is not a no-show, by notice (hours).
CANCEL_SEVERITY_NOTICE = Bands(
    (
        (4, "Call-Off (<4hrs)"),
        (24, "Late Cancel (4-24hrs)"),
        (72, "Standard Cancel (24-72hrs)"),
    ),
    "Early Cancel (>72hrs)",
)
# Severity class of a no-show, ahead of every notice class.
NCNS_CLASS = "NCNS"
SEVERITY_LABELS = (NCNS_CLASS,) + CANCEL_SEVERITY_NOTICE.labels

# Shift length (hours).
SHIFT_LENGTH = Bands(((4, "<4 hours"), (8, "4-8 hours"), (12, "8-12 hours")), "12+ hours")

# Hourly charge (dollars).
CHARGE_BRACKET = Bands(((30, "<$30/hr"), (40, "$30-40/hr"), (50, "$40-50/hr")), "$50+/hr")

# Cancels per worker (a whole count, at least 1).
CANCEL_FREQUENCY = Bands(
    ((2, "1 cancel"), (3, "2 cancels"), (6, "3-5 cancels"), (11, "6-10 cancels")),
    ">10 cancels",
)

# Incidents per facility (a whole count, at least 1).
INCIDENT_FREQUENCY = Bands(
    ((2, "1 incident"), (3, "2 incidents"), (6, "3-5 incidents"), (11, "6-10 incidents")),
    ">10 incidents",
)

# Distinct shifts booked per worker.
BOOKING_VOLUME = Bands(
    ((5, "1-4 bookings"), (10, "5-9 bookings"), (20, "10-19 bookings"), (50, "20-49 bookings")),
    "50+ bookings",
)

# Shifts a worker had completed before a booking (a whole count, at least 0).
WORKER_TENURE = Bands(
    ((1, "0 completed"), (5, "1-4 completed"), (10, "5-9 completed"), (25, "10-24 completed")),
    "25+ completed",
)
# Band of a booking whose worker or booking time is unknown.
TENURE_UNKNOWN = "unknown"


def severity(action="action", lead_time="lead_time") -> Column:
    """Severity class of a cancel: NCNS first, then by notice."""
    from shiftwatch.functions.flags import is_ncns

    return F.when(is_ncns(action), F.lit(NCNS_CLASS)).otherwise(CANCEL_SEVERITY_NOTICE.label(lead_time))


def severity_order(label_col) -> Column:
    label_col = label_col if isinstance(label_col, Column) else F.col(label_col)
    expr = None
    for i, label in enumerate(SEVERITY_LABELS):
        cond = label_col == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
