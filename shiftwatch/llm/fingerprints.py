"""Order MinHash fingerprints of texts: alike for texts of small edit distance.

A text is its runs of ``WIDTH`` words, each numbered by how often it occurred before, so
repeats count.  Hashes deal them to ``BINS`` bins.  Each bin keeps its two smallest
elements and hashes them in the order in which they stand in the text (Marçais et al.,
2019).  Moved, dropped and inserted passages therefore change the fingerprint, while a
plain set sketch sees only which words are there.

Only DataFrame expressions are used, and each row is worked on alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

BLANKS = " \t\n\x0b\f\r"
WIDTH = 2
BINS_BITS = 6
PLACE_BITS = 24
_PLACES = (1 << PLACE_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, although lambdas in it refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _numbered(sorted_runs: Column) -> Column:
    """Hashes of runs with their occurrence number, and their places, from runs sorted by hash and place."""

    def name(v: Column) -> Column:
        return F.shiftright(v, PLACE_BITS)

    def is_first(i: Column) -> Column:
        return (i == 0) | (name(F.get(sorted_runs, i)) != name(F.get(sorted_runs, i - 1)))

    def occurrences(firsts: Column) -> Column:
        return F.transform(
            firsts,
            lambda start, j: F.transform(
                F.sequence(start, F.coalesce(F.get(firsts, j + 1), F.size(sorted_runs)) - 1),
                lambda i: F.xxhash64(name(F.get(sorted_runs, i)), i - start)
                .bitwiseAND(~_PLACES)
                .bitwiseOR(F.get(sorted_runs, i).bitwiseAND(_PLACES)),
            ),
        )

    places = F.sequence(F.lit(0), F.size(sorted_runs) - 1)
    return F.flatten(_let(F.filter(places, is_first), occurrences))


def _tuples(chosen: Column) -> Column:
    """Per bin, its number and the hash of its elements in text order."""

    def bin_of(v: Column) -> Column:
        return F.shiftright(v, 64 - BINS_BITS)

    def entry(v: Column, i: Column) -> Column:
        after = F.get(chosen, i + 1)
        paired = F.coalesce(bin_of(after) == bin_of(v), F.lit(False))
        in_order = v.bitwiseAND(_PLACES) <= after.bitwiseAND(_PLACES)
        one, two = F.shiftright(v, PLACE_BITS), F.shiftright(after, PLACE_BITS)
        value = (
            F.when(~paired, F.xxhash64(one))
            .when(in_order, F.xxhash64(one, two))
            .otherwise(F.xxhash64(two, one))
        )
        label = F.lpad(F.hex(bin_of(v) + (1 << (BINS_BITS - 1))), 2, "0")
        return F.concat(label, F.substring(F.lpad(F.hex(value), 16, "0"), 1, 6))

    def leads(v: Column, i: Column) -> Column:
        return (i == 0) | (bin_of(F.get(chosen, i - 1)) != bin_of(v))

    entries = F.transform(chosen, lambda v, i: F.when(leads(v, i), entry(v, i)))
    return F.filter(entries, lambda e: e.isNotNull())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: one eight-character entry per bin that holds anything.

    Words lie between ASCII white space.  NULL, empty and blank texts have an empty
    fingerprint; a single word is a run of its own.  Equal texts have equal fingerprints.
    Beyond 16 million words, the order within a text no longer counts.
    """
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    hashes = F.transform(F.split(bare, "[ \\t-\\r]+"), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        def run(x: Column, i: Column) -> Column:
            following = [F.coalesce(F.get(h, i + j), F.lit(0)) for j in range(1, WIDTH)]
            place = F.least(i, F.lit(_PLACES)).cast("long")
            return F.xxhash64(x, *following).bitwiseAND(~_PLACES).bitwiseOR(place)

        return F.transform(h, run)

    def smallest(v: Column) -> Column:
        def keep(x: Column, i: Column) -> Column:
            before = F.shiftright(F.get(v, i - 2), 64 - BINS_BITS)
            return (i < 2) | (before != F.shiftright(x, 64 - BINS_BITS))

        return F.filter(v, keep)

    numbered = _let(F.sort_array(_let(hashes, runs)), _numbered)
    entries = _let(_let(F.sort_array(numbered), smallest), _tuples)
    return F.when(F.length(bare) > 0, entries).otherwise(F.array().cast("array<string>"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Both elements of a bin must agree for it to count, so the share of agreeing bins is
    about the square of the share of common text; its root is returned.
    """
    bins = F.array_union(F.transform(a, lambda e: F.substring(e, 1, 2)), F.transform(b, lambda e: F.substring(e, 1, 2)))
    agree = F.size(F.array_intersect(a, b)) / F.size(bins)
    return F.when(F.size(bins) == 0, F.lit(1.0)).otherwise(F.sqrt(agree))
