"""The corpus pipeline: each stage keeps clean documents and takes its decisions."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
        sizes.append(docs.count())
        assert name == "mixing" or docs.columns == columns
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    assert sizes[4] > 0.85 * sizes[0]  # the filters leave clean documents alone
    assert docs.select("doc_id").distinct().count() == docs.count()


def test_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 0


def test_near_duplicates_with_repeated_and_missing_ids(spark, sf001):
    a, b, c = ("one two three four five", "red green blue black white", "north south east west up")
    rows = [(1, a), (1, a), (1, b), (2, b), (None, c), (3, c), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, a), (1, b), (None, c), (4, None)} and kept.count() == 4


def test_odd_and_no_documents(spark, sf001):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for docs in (spark.read.parquet(f"{odd}/documents.parquet"), spark.read.parquet(f"{sf001}/documents.parquet").where("false")):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, odd).checkpoint()
