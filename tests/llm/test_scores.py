"""Scores of single texts: the same alone, beside any other text and in any order, and right on held-out labels."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brandpulse.llm import languages, quality

# Made-up texts: short, repeated, empty, null, with a very long word and without spaces.
TEXTS = ["ok go", "qqqq", "", None, "ok go", "Zu viel. " * 40, "x" * 70, "日本語の文章です", "a\n\nb", "zzzz zzzz"]


@pytest.fixture(scope="module")
def pieces():
    return languages.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _orders():
    pick = random.Random(1)
    yield from ([i] for i in range(len(TEXTS)))
    for _ in range(5):
        yield pick.sample(range(len(TEXTS)), len(TEXTS))


def test_language_scores_ignore_the_neighbours(pieces):
    chances = languages._chances(np.random.default_rng(1).uniform(0, 9, (len(pieces) + 1, 3)))
    whole = languages.text_scores(pa.array(TEXTS), pieces, chances)
    for order in _orders():
        assert (languages.text_scores(pa.array([TEXTS[i] for i in order], pa.string()), pieces, chances) == whole[order]).all()


def test_a_rare_word_spoils_no_text(pieces):
    """Ten million pieces learned from ordinary words leave 60 letters without any of them a tiny chance, but not none."""
    counts = np.zeros((len(pieces) + 1, 2))
    counts[np.searchsorted(pieces, languages.pack(b" the"))] = 1e7
    texts = pa.array(["ж" * 30, "the the", "ж" * 500, "the"])
    scores = languages.text_scores(texts, pieces, languages._chances(counts))
    assert np.isfinite(scores).all() and (scores < 0).all()


def test_quality_scores_ignore_the_neighbours(spark):
    model = quality.QualityModel(np.random.default_rng(2).normal(size=quality.BUCKETS), 0.1)
    rows = [(i, t) for i, t in enumerate(TEXTS)]

    def scores(rows, parts):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        return {r["doc_id"]: r["quality_score"] for r in quality.score_quality(table, model).collect()}

    whole = scores(rows, 1)
    assert scores(rows, 10) == whole == scores(rows[::-1], 1)
    assert whole[0] == whole[4] and whole[2] == whole[3]


@pytest.mark.parametrize("job, label, least", [(quality.document_quality, "quality", 0.97), (languages.document_languages, "lang", 0.97)])
def test_held_out_documents_are_told(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.01"
    table = "labels" if label == "quality" else "documents"
    found = job(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    known = spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", label).dropna()
    told = found.filter("held_out").join(known, "doc_id")
    right = F.col("predicted" if label == "quality" else "lang_pred") == F.col(label)
    assert told.agg(F.avg(right.cast("double"))).first()[0] >= least
