"""Scoring text quality with supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to buckets,
each with a learned vector. A document is the average of its vectors, and a
softmax over it gives the chance that the document is good. The model is trained
by stochastic gradient descent in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.words import hash_words, slices, text_bytes, text_sums
from brandpulse.session import table_path

BUCKETS = 1 << 16
DIMENSIONS = 8
CHARACTERS = 4
#: Labelled texts of each class that training reads at most (on average over seeds).
TRAINING_TEXTS = 1500
EPOCHS = 12
RATE = 4.0
_UNIT = float(1 << 24)


@dataclass
class QualityModel:
    """What scoring needs: each bucket's share in the difference of the two classes, and the intercept.

    The output layer is linear in the average, so a bucket's vector and the
    output weights multiply to one number.
    """

    weights: np.ndarray
    intercept: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature of the texts, and where each text's features start.

    All pairs of a word with itself share one bucket, so that stuttering text is told by it, whatever words it
    repeats: without this, a fifth of such texts pass for good ones.
    """
    data, offsets = text_bytes(texts)
    words, starts = hash_words(texts, lower=False)
    first = np.concatenate([np.ones(1, bool), words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    pairs = np.concatenate([words[:1], words[:-1] * np.uint64(3) + words[1:]])
    pairs[first] = 1
    pairs[starts[:-1][starts[:-1] < len(words)]] = 2
    grams = np.zeros(len(data), np.uint32)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    for i in range(CHARACTERS):
        # Zeros follow the end of a text, so that nothing depends on its neighbour.
        following = np.where(left > i, np.append(data[i:], np.zeros(min(i, len(data)), np.uint8)), 0)
        grams = grams << np.uint32(8) | following.astype(np.uint32)
    grams = (grams * np.uint32(2654435761)) >> np.uint32(16)
    # Per text: its words, then its pairs, then its characters.
    sizes = np.stack([np.diff(starts), np.diff(starts), np.diff(offsets)], axis=1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    found = np.empty(int(sizes.sum()), np.uint16)
    for values, size, end in (
        ((words >> np.uint64(48)), sizes[:, 0], ends[:, 0]),
        (((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)), sizes[:, 1], ends[:, 1]),
        (grams, sizes[:, 2], ends[:, 2]),
    ):
        shift = np.repeat(end - np.cumsum(size), size)
        found[np.arange(len(values)) + shift] = values
    return found, np.concatenate([np.zeros(1, np.int64), ends[:, 2]])


def train(docs: DataFrame, labels: DataFrame, texts_per_class: int = TRAINING_TEXTS, seed: int = 0) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``quality``: 1 is good, 0 is bad) marks.

    Reads at most about ``texts_per_class`` texts of either class, chosen by a
    hash of the id; the driver holds their bucket counts. Rows with a null
    are left out. With labels of one class only, or none, every text scores that class's share.
    """
    marked = labels.dropna(subset=["doc_id", "quality"]).select("doc_id", F.col("quality").cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    good, bad = sizes.get(1, 0), sizes.get(0, 0)
    if not good or not bad:
        return QualityModel(np.zeros(BUCKETS), float(np.log((good + 1) / (bad + 1))))
    share = F.when(F.col("label") == 1, texts_per_class / good).otherwise(texts_per_class / bad)
    chosen = marked.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
    # The chosen labels are few at any size of the table.
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                found, starts = features(part["text"])
                rows = [np.unique(found[a:b], return_counts=True) for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["label"],
                        pa.array([ids.astype(np.uint16).tobytes() for ids, _ in rows], pa.binary()),
                        pa.array([(n / n.sum()).astype(np.float16).tobytes() for _, n in rows], pa.binary()),
                    ],
                    ["label", "ids", "shares"],
                )

    rows = [
        (r["label"], np.frombuffer(r["ids"], np.uint16), np.frombuffer(r["shares"], np.float16))
        for r in sample.mapInArrow(count, "label int, ids binary, shares binary").collect()
    ]
    rows = sorted((r for r in rows if len(r[1])), key=lambda r: (r[0], r[1].tobytes()))
    return _descend(rows, float(np.log(good / bad)), seed)


def _descend(rows: list[tuple[int, np.ndarray, np.ndarray]], log_odds: float, seed: int) -> QualityModel:
    """Gradient descent text by text; classes weigh the same, and the intercept then takes their true odds."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    sizes = np.bincount([r[0] for r in rows], minlength=2)
    weight = len(rows) / (2 * np.maximum(sizes, 1))
    steps, done = EPOCHS * len(rows), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            label, ids, shares = rows[i]
            shares = shares.astype(np.float32)
            mean = shares @ vectors[ids]
            chance = np.exp(output @ mean + bias)
            error = chance / chance.sum()
            error[label] -= 1
            error *= RATE * (1 - done / steps) * weight[label]
            vectors[ids] -= np.outer(shares, error @ output)
            output -= 0.1 * np.outer(error, mean)
            bias -= 0.1 * error
            done += 1
    difference = output[1] - output[0]
    return QualityModel(vectors @ difference, float(bias[1] - bias[0]) + log_odds)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1) to ``docs``; it rises with the chance that a text is good.

    A null or empty text has no features and scores the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for start, end in slices(texts):
            found, starts = features(texts.slice(start, end - start))
            # Whole numbers add up to the same sum whatever stands before.
            total = text_sums(np.rint(shared.value.weights[found] * _UNIT).astype(np.int64), starts)
            mean = total / _UNIT / np.maximum(np.diff(starts), 1)
            scores.append(1 / (1 + np.exp(-mean - shared.value.intercept)))
        return pa.array(np.concatenate(scores))

    return docs.withColumn("quality_score", score(F.col(text)))


def is_held_out():
    """Every third document, by a checksum of its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    model = train(docs, labels.filter(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
