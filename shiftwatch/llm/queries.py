"""The operators applied to whole tables: one ``(spark, data_dir)`` function per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shiftwatch.llm.best_fit import pack_whole_documents
from shiftwatch.llm.line_dedup import without_repeated_lines
from shiftwatch.llm.main_text import main_texts
from shiftwatch.llm.mixing import mixing_plan
from shiftwatch.llm.neighbours import nearest_neighbours
from shiftwatch.llm.packing import pack_documents
from shiftwatch.llm.quality import fit_quality, score_quality
from shiftwatch.llm.token_counts import token_counts
from shiftwatch.llm.url_rules import BLOCKED_WORDS, judge_urls, place_rule, word_rule

#: Hosts with the start of a path, and what becomes of addresses there.
PLACE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
GOOD_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_group",
    )


def whole_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences as possible, uncut where they fit: one row per piece."""
    pieces = pack_whole_documents(_table(spark, data_dir, "documents"))
    ids = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", ids, "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the source mix takes, repeats counted."""
    plan = mixing_plan(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def _held_out() -> Column:
    """A fifth of the documents, by a checksum of their ids, never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learnt without the held-out fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, data_dir, "labels"), usable=~_held_out())
    return score_quality(docs, model).select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document go because an earlier document holds them, and a digest of the rest."""
    cleaned = without_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    return main_texts(_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by place rules first and blocked words second."""
    rules = [place_rule(place, verdict) for place, verdict in PLACE_RULES.items()] + [word_rule(w) for w in BLOCKED_WORDS]
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id is divisible by 20."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
