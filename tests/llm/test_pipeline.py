"""The corpus pipeline on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality_score double, label string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose and bad noise, copies, NULLs, repeated ids and columns with names that stages use."""
    rng, path = random.Random(12), tmp_path_factory.mktemp("corpus")
    prose = ["the house stands by a river", "people walk there every day", "she wrote a long letter", "they came home late"]
    rows = []
    for i in range(120):
        good = i % 3 > 0
        text = ". ".join(f"{rng.choice(prose)} {rng.randrange(10**6)}" for _ in range(40)) if good else "$$$ !!! 000 " * rng.randint(5, 40)
        rows.append((i, text, "en", "ab"[i % 2], len(text), 0.5, "x"))
    copy, noise = rows[1][1], (None, None, None, None, None, None, None)
    rows += [(200, copy + " end", "en", "a", 1, None, None), (1, copy, "en", "a", 1, None, None), (None, rows[4][1], None, None, None, 0.5, "y"), noise]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 120, 2)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        after.write.parquet(f"{folder}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
        kept[name] = [r.doc_id for r in docs.collect()]
    good = {i for i in range(120) if i % 3}
    assert good <= set(kept["quality"]) and len(set(kept["quality"]) & set(range(120)) - good) <= 2
    alone = [i for i in kept["near duplicates"] if i is not None]
    assert len(alone) == len(set(alone)) and 200 not in alone and good - {4} <= set(alone)
    assert docs.where("quality_score = 0.5").count() > 0


def test_all_tokens_of_the_pipeline_are_packed(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    totals = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).where("doc_id IS NOT NULL")
    assert totals.count() > 70 and totals.where("n % doc_tokens <> 0").count() == 0


def test_no_documents(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").where("false").write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
