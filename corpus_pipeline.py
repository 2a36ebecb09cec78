"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run`` writes it as
Parquet and reads it back as the next stage's ``docs``, so a lost executor costs one
stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftwatch.llm.line_dedup import without_repeated_lines
from shiftwatch.llm.mixing import mix_sources
from shiftwatch.llm.near_duplicates import drop_near_duplicates
from shiftwatch.llm.packing import pack_documents
from shiftwatch.llm.quality import fit_quality, score_quality
from shiftwatch.llm.queries import GOOD_FROM
from shiftwatch.llm.scratch import Scratch

#: A name that no table of documents has; columns of the user's own stay as they are.
SCORE = "_corpus_pipeline_quality"


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model, score_col=SCORE).where(F.col(SCORE) >= GOOD_FROM).drop(SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; those left without any text go."""
    cleaned = without_repeated_lines(docs).where((F.col("n_dropped") == 0) | (F.length(F.btrim("text")) > 0))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    changed = F.col("n_dropped") > 0
    return cleaned.select(
        *[
            F.when(changed, new[c]).otherwise(F.col(f"row.{c}")).alias(c) if c in new else F.col(f"row.`{c}`")
            for c in docs.columns
        ]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned to their source's target weight."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training: one row per piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
