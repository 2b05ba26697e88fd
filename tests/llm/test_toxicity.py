"""Toxicity scores on invented texts: held-out accuracy, odd rows, and independence of neighbours."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from brandpulse.llm import toxicity

SYLLABLES = ["an", "the", "er", "ion", "ou", "re", "st", "ea", "nd", "ly", "wh", "or"]
# Made-up words that stand for insults in this test.
INSULTS = ["grobnik", "flurzig", "snarpod"]


def _texts(count, insults, seed):
    pick = random.Random(seed)
    for _ in range(count):
        words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(40, 200))]
        for _ in range(4 if insults else 0):
            words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
        yield " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, t, int(i < 60)) for i, t in enumerate([*_texts(60, True, 1), *_texts(200, False, 2)])]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic")


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train(*labelled)


def test_held_out_texts_are_told_apart(spark, model):
    rows = [(t, y) for y in (0, 1) for t in _texts(50, bool(y), 9 + y)]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "text string, toxic int"), model).collect()
    right = sum((r["toxic_score"] >= 0.5) == r["toxic"] for r in scored)
    assert right >= 95 and all(0 <= r["toxic_score"] <= 1 for r in scored)


def test_odd_rows_have_defined_scores(spark, model):
    """Null and empty texts score 0; a column named like the score is replaced; long texts are read to their end."""
    calm = next(_texts(1, False, 5))
    rows = [(None, 7), ("", 7), (calm, 7), (calm, 8), (calm * 200 + " grobnik flurzig snarpod" * 400, 7)]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "text string, toxic_score int"), model)
    assert scored.columns == ["text", "toxic_score"]
    scores = [r["toxic_score"] for r in scored.collect()]
    assert scores[:2] == [0, 0] and scores[2] == scores[3] < 0.5 < scores[4]


def test_a_text_scores_the_same_beside_any_neighbour(model):
    texts = [*_texts(5, True, 3), "", *_texts(5, False, 4)]
    both = toxicity._compressor(model.toxic), toxicity._compressor(model.ordinary)
    together = toxicity._gains(pa.array(texts), *both, [0, 2])
    for text, gains in zip(texts, together):
        assert (toxicity._gains(pa.array([text]), *both, [0, 2])[0] == gains).all()


def test_without_both_classes_nothing_is_toxic(spark, labelled):
    docs, labels = labelled
    for some in (labels.filter("toxic = 1"), labels.filter("toxic is null"), labels.selectExpr("doc_id", "null as toxic")):
        known = toxicity.train(docs, some)
        assert toxicity.score_toxicity(docs, known).filter("toxic_score > 0").isEmpty()
    assert toxicity.score_toxicity(docs.limit(0), known).isEmpty()
