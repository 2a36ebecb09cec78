"""Bucket edges, exact shares and money rounding."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shiftwatch.functions import buckets as B
from shiftwatch.functions.rates import money, pct, ratio

EDGES = [
    (B.BOOKING_LEAD, [(-0.5, "<2 hours"), (1.999, "<2 hours"), (2.0, "2-4 hours"), (5.99, "4-6 hours"),
                      (6.0, "6-12 hours"), (24.0, "24-48 hours"), (71.99, "48-72 hours"), (72.0, ">72 hours"),
                      (None, ">72 hours")]),
    (B.BOOKING_LEAD_FINE, [(0.99, "<1 hour"), (1.0, "1-2 hours"), (4.0, "4-6 hours"), (12.0, "12-24 hours"),
                           (48.0, "48-72 hours"), (None, ">72 hours")]),
    (B.BOOKING_WINDOW, [(5.999, "4-6 hours"), (6.0, "6-24 hours"), (23.99, "6-24 hours"), (24.0, ">24 hours"),
                        (None, ">24 hours")]),
    (B.BOOKING_LEAD_CATEGORY, [(5.9, "<6 hours (problematic)"), (6.0, "6-24 hours"), (24.0, ">24 hours"),
                               (None, ">24 hours")]),
    (B.CANCEL_NOTICE, [(-0.01, "NCNS (negative lead time)"), (0.0, "0-2 hours"), (2.0, "2-4 hours"),
                       (7.99, "4-8 hours"), (8.0, "8-24 hours"), (72.0, ">72 hours"), (None, ">72 hours")]),
    (B.CANCEL_SEVERITY_NOTICE, [(3.99, "Call-Off (<4hrs)"), (4.0, "Late Cancel (4-24hrs)"),
                                (24.0, "Standard Cancel (24-72hrs)"), (72.0, "Early Cancel (>72hrs)"),
                                (None, "Early Cancel (>72hrs)")]),
    (B.SHIFT_LENGTH, [(3.99, "<4 hours"), (4.0, "4-8 hours"), (8.0, "8-12 hours"), (12.0, "12+ hours"),
                      (None, "12+ hours")]),
    (B.CHARGE_BRACKET, [(29.99, "<$30/hr"), (30.0, "$30-40/hr"), (49.99, "$40-50/hr"), (50.0, "$50+/hr"),
                        (None, "$50+/hr")]),
    (B.CANCEL_FREQUENCY, [(1, "1 cancel"), (2, "2 cancels"), (3, "3-5 cancels"), (5, "3-5 cancels"),
                          (6, "6-10 cancels"), (10, "6-10 cancels"), (11, ">10 cancels")]),
    (B.INCIDENT_FREQUENCY, [(1, "1 incident"), (2, "2 incidents"), (5, "3-5 incidents"), (10, "6-10 incidents"),
                            (11, ">10 incidents")]),
    (B.BOOKING_VOLUME, [(0, "1-4 bookings"), (4, "1-4 bookings"), (5, "5-9 bookings"), (19, "10-19 bookings"),
                        (49, "20-49 bookings"), (50, "50+ bookings")]),
]


@pytest.mark.parametrize("bands,cases", EDGES)
def test_bucket_edges(spark, bands, cases):
    df = spark.createDataFrame([(None if v is None else float(v),) for v, _ in cases], "x double")
    got = [r[0] for r in df.select(bands.label("x")).collect()]
    assert got == [label for _, label in cases]
    orders = [r[0] for r in df.select(bands.order(bands.label("x"))).collect()]
    assert all(o is not None for o in orders)


def test_severity_puts_no_shows_first(spark):
    df = spark.createDataFrame(
        [("NO_CALL_NO_SHOW", 100.0), ("NO_CALL_NO_SHOW", None), ("WORKER_CANCEL", 1.0), (None, 30.0)],
        "action string, lead_time double",
    )
    got = [r[0] for r in df.select(B.severity()).collect()]
    assert got == ["NCNS", "NCNS", "Call-Off (<4hrs)", "Standard Cancel (24-72hrs)"]


def _half_up(n: int, d: int) -> float:
    """n * 100 / d rounded half up to 2 decimals, in exact rational arithmetic."""
    q = Fraction(n * 100, d)
    hundredths = (q.numerator * 200 + q.denominator) // (2 * q.denominator)
    return float(Decimal(hundredths) / Decimal(100))


def test_pct_is_exact_half_up(spark):
    rnd = random.Random(11)
    pairs = [(201, 20000), (23, 160), (1, 3), (2, 3), (0, 5), (5, 0), (None, 4)]
    pairs += [(rnd.randrange(0, d + 1), d) for d in (rnd.randrange(1, 10**12) for _ in range(300))]
    pairs += [(n, 8 * 10**13) for n in (10**13 + 5 * 10**9, 12345678901234)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    for (n, d), g in zip(pairs, got):
        if n is None or d == 0:
            assert g is None
        else:
            assert g == _half_up(n, d), (n, d, g)
    assert got[0] == 1.01 and got[1] == 14.38


def test_ratio_and_money_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 1000), (3, 2)], "a long, b long")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [0.01, 1.5]
    vals = spark.createDataFrame([("0.125",), ("-0.125",), ("2.675",)], "v string")
    got = [r[0] for r in vals.select(money(F.col("v").cast("decimal(38,8)"))).collect()]
    assert got == [0.13, -0.13, 2.68]
