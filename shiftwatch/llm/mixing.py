"""Mixing of sources to target weights, by repeating or thinning whole documents.

The words of each source are counted, targets are shared out, and a document of a
source with repetition rate ``r`` is taken ``floor(r)`` times, plus once more with
probability ``r - floor(r)``.  That draw is a hash of the document's id and a seed, so
reruns and retried tasks agree.

Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shiftwatch.llm.scratch import Scratch

BLANKS = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, "[ \\t-\\r]+"))).otherwise(0).cast("long")


def share_out(sources: DataFrame, total: Column, most: float) -> DataFrame:
    """Share ``total`` words among ``sources`` (source_size, weight), each at most ``most`` times its size.

    What a source cannot take is shared again among the others by weight.  Ordered by
    how soon they fill up, sources are full up to some point and get words in
    proportion to their weights beyond it; the level at that point is the highest of
    all open ones.  Adds ``target``.  The table has one row per
    source, so its windows are small.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    most = F.lit(float(most))
    level = (F.col("total") - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    levelled = sources.withColumn("total", total).withColumn("level", level)
    open_level = F.when(most * F.col("source_size") > F.col("level") * F.col("weight"), F.col("level"))
    return levelled.withColumn("level", F.max(open_level).over(everything)).withColumn(
        "target",
        F.coalesce(
            F.least(most * F.col("source_size"), F.greatest(F.col("level"), F.lit(0.0)) * F.col("weight")),
            most * F.col("source_size"),
        ),
    )


def mixing_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    budget: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How often the mix takes each document.

    Sources in code point order, NULL last, get ``weights`` in turn and share ``budget``
    times all words; none gets more than ``most`` times its own.  Returns per document
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of its source), ``copies``
    and ``row``, the whole input row as a struct.  NULL and empty texts have size 0 and
    follow their source's rate.  Rows that share an id share the draw.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    totals = scratch.save(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    all_words = F.sum("source_size").over(Window.partitionBy())
    weighed = totals.withColumn("weight", turn)
    targets = scratch.save(
        share_out(weighed, all_words * F.lit(float(budget)), most).select(
            F.col("source").alias("of"), "source_size", "target"
        ),
        "targets",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND((1 << 53) - 1) / float(1 << 53)
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", rate)
        .withColumn("copies", F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", "row")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as ``mixing_plan`` takes it."""
    plan = mixing_plan(docs, **options)
    return plan.select("row", F.explode(F.expr("array_repeat(0, cast(copies as int))"))).select("row.*")
