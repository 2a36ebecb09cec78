"""Reports on short notice, overlaps and bursts against plain Python and hand-worked cases.

All shifts, workers and times are made up in the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shiftwatch.plans import effects as E
from shiftwatch.plans import schedules as D
from shiftwatch.plans import state as T
from shiftwatch.sources.schemas import BOOKING_LOG, CANCEL_LOG, SHIFT_LOG

DAY = dt.datetime(2023, 5, 1)
HOUR = dt.timedelta(hours=1)


def shift(i, start=0.0, hours=8.0, kind="AM", **other):
    row = dict(shift_id=i, worker_id=None, facility_id="f", start_ts=DAY + start * HOUR, shift_type=kind,
               charge=30.0, shift_hours=hours, verified=False, deleted=False, updated_at=DAY)
    return tuple((row | other)[c] for c in SHIFT_LOG.fieldNames())


def booking(shift_id, worker_id, lead=48.0, action_id=None, at=DAY):
    return (action_id, shift_id, worker_id, at, lead)


def cancel(shift_id, worker_id, lead=30.0, action="WORKER_CANCEL", action_id=None, at=DAY, facility="f"):
    return (action_id, shift_id, worker_id, facility, action, lead, at)


@pytest.fixture
def tables(spark):
    def build(shifts=(), bookings=(), cancels=()):
        return (
            spark.createDataFrame(list(shifts), SHIFT_LOG),
            spark.createDataFrame(list(bookings), BOOKING_LOG),
            spark.createDataFrame(list(cancels), CANCEL_LOG),
        )

    return build


def test_overlaps_equal_comparing_all_pairs(tables):
    rng = random.Random(5)
    spans = {f"s{i}": (rng.randrange(0, 400) / 2, rng.choice([0.5, 4.0, 8.0, 36.0])) for i in range(150)}
    booked = {(s, rng.choice(["pool", "pool", "w1", "w2"])) for s in spans for _ in range(2)}
    bad = {pair for pair in booked if rng.random() < 0.3}
    shifts, bookings, cancels = tables(
        [shift(s, *span) for s, span in spans.items()],
        [booking(*pair) for pair in booked] * 2,
        [cancel(*pair, lead=2.0) for pair in bad],
    )
    want = {}
    for s, w in booked:
        a, n = spans[s]
        clash = any(v == w and o != s and a < spans[o][0] + spans[o][1] and spans[o][0] < a + n for o, v in booked)
        counts = want.setdefault(w, [0, 0, 0, 0])
        counts[0] += 1
        counts[1] += clash
        counts[2] += clash and (s, w) in bad
        counts[3] += not clash and (s, w) in bad
    got = {r.worker_id: list(r)[1:5] for r in D.worker_overlapping_bookings(shifts, bookings, cancels).collect()}
    assert got == want


def test_shifts_that_only_touch_do_not_overlap(tables):
    t = tables([shift("a", 0.0, 8.0), shift("b", 8.0, 8.0), shift("c", 15.5, 1.0)], [booking(s, "w") for s in "abc"])
    assert list(D.worker_overlapping_bookings(*t).first())[1:] == [3, 2, 0, 0, 0.0, 0.0]


def test_a_trait_behind_the_effect_takes_it_away(tables):
    """Night shifts fail half the time and are mostly booked late; notice itself changes nothing."""
    shifts, bookings, cancels = [], [], []
    for kind, late, early, rate in (("NOC", 80, 20, 2), ("AM", 20, 80, 10)):
        for i in range(late + early):
            name = f"{kind}{i}"
            shifts.append(shift(name, kind=kind))
            bookings.append(booking(name, f"w{i % 10 // 2}", 3.0 if i < late else 48.0))
            if i % rate == 0:
                cancels.append(cancel(name, f"w{i % 10 // 2}", 1.0))
    got = {r.control: r for r in E.last_minute_effect_by_control(*tables(shifts, bookings, cancels)).collect()}
    assert got["none"].risk_ratio == pytest.approx((42 / 100) / (18 / 100))
    assert got["shift_type"].risk_ratio == pytest.approx(1.0)
    assert (got["none"].strata, got["shift_type"].strata, got["worker"].strata) == (1, 2, 5)


def test_controls_are_all_reported_without_bookings(tables):
    got = E.last_minute_effect_by_control(*tables()).collect()
    assert sorted(tuple(r) for r in got) == sorted((c, 0, None) for c in (*E.CONTROLS, "none", "all"))


def test_standing_bookings_by_hand(tables):
    _, bookings, cancels = tables(
        bookings=[
            booking("a", "w", 30.0), booking("a", "w", 3.0),  # stands from 30 hours on, despite the later row
            booking("b", "w", 30.0),                          # dropped 10 hours ahead
            booking("c", "w", 5.0),                           # no-show, logged with long notice
            booking("d", "w", 1.0),
            booking("e", "w", None),
        ],
        cancels=[cancel("b", "w", 10.0), cancel("c", "w", 50.0, "NO_CALL_NO_SHOW"), cancel("d", "v", 0.5)],
    )
    got = {r.cutoff_hours: tuple(r)[1:] for r in E.standing_booking_failure(bookings, cancels).collect()}
    assert got == {
        2.0: (2, 1, 50.0, 1, 0, 0.0, 0.0),      # a and c stand, b is gone
        4.0: (2, 1, 50.0, 1, 0, 0.0, 0.0),
        6.0: (1, 0, 0.0, 2, 1, 50.0, None),     # only a stands
        12.0: (2, 1, 50.0, 2, 1, 50.0, 1.0),    # b still stands and fails later
        24.0: (2, 1, 50.0, 2, 1, 50.0, 1.0),
    }


def test_survival_equals_a_plain_estimate(tables):
    rng = random.Random(7)
    bookings, cancels, spells = [], [], []
    for i in range(300):
        entered, fate = rng.randrange(0, 60), rng.random()
        bookings.append(booking(f"s{i}", "w", entered + rng.random()))
        end = rng.randrange(0, entered + 1)
        if fate < 0.4:
            cancels.append(cancel(f"s{i}", "w", end + 0.5))
        elif fate < 0.6:
            cancels.append(cancel(f"s{i}", "w", end + 0.5, "FACILITY_CANCEL"))
        elif fate < 0.7:
            end = 0
            cancels.append(cancel(f"s{i}", "w", None, "NO_CALL_NO_SHOW"))
        spells.append((entered, end if fate < 0.7 else -1, fate < 0.4 or 0.6 <= fate < 0.7))
    want, hold = [], 1.0
    for h in range(61):
        failed = sum(end == h and fails for _, end, fails in spells)
        if failed:
            standing = sum(entered >= h and end <= h for entered, end, _ in spells)
            hold *= 1 - failed / standing
            want.append((h, standing, failed, pytest.approx(hold)))
    _, b, c = tables(bookings=bookings, cancels=cancels)
    assert sorted(tuple(r) for r in E.booking_survival_curve(b, c).collect()) == want


def test_bursts_join_late_and_repeated_cancels(tables):
    def at(hours):
        return DAY + hours * HOUR

    rows = [
        cancel("a", "w", at=at(20), facility="f1"),
        cancel("b", "w", at=at(43), facility="f2", lead=2.0),   # 23 hours later, over midnight
        cancel("c", "w", at=at(67), facility="f1"),             # exactly 24 hours later: a new burst
        cancel("d", "w", at=at(67.5), facility=None),
        cancel("e", "v", at=at(1)), cancel("e", "v", at=at(2)),  # one shift only
    ]
    _, _, cancels = tables(cancels=rows + rows[:3])
    got = sorted(tuple(r) for r in D.worker_cancel_bursts(cancels).collect())
    assert got == [("w", at(20), at(43), 2, 2, 2, 1), ("w", at(67), at(67.5), 2, 2, 1, 0)]
    _, _, cancels = tables(cancels=rows + [cancel("x", "w", at=at(55))])  # logged last, joins both
    assert [tuple(r) for r in D.worker_cancel_bursts(cancels).collect()] == [("w", at(20), at(67.5), 5, 5, 3, 1)]


def test_lifecycle_ignores_repeated_deliveries(tables):
    shifts = [
        shift("s", facility_id="old", charge=20.0, verified=True),
        shift("s", facility_id=None, charge=25.0, updated_at=DAY + HOUR),
    ]
    bookings = [booking("s", "w", action_id="b1"), booking("s", "v", action_id="b2"), booking("s", "v"), booking("t", "w")]
    cancels = [cancel("s", "w", 2.0, action_id="c1"), cancel("u", "w", 2.0), cancel("u", "w", 90.0)]
    once = T.shift_lifecycle(*tables(shifts, bookings, cancels)).collect()
    again = T.shift_lifecycle(
        *tables(shifts * 2, bookings + bookings[:2], cancels + [cancel("s", "w", None, action_id="c1")])
    ).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, again))
    got = {r.shift_id: r for r in once}
    assert (got["s"].facility_id, got["s"].charge, got["s"].completed) == ("old", 25.0, True)
    assert [(r.posted, r.bookings, r.workers_booked, r.cancels, r.incidents) for r in map(got.get, "stu")] == [
        (True, 3, 2, 1, 1), (False, 1, 1, 0, 0), (False, 0, 0, 2, 1)
    ]
