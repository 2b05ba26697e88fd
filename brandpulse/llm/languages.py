"""Telling a text's language by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, computed by
the forward algorithm; a text's is the product over its words. The piece
probabilities are learned by expectation maximisation over labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.small_tables import small_table
from brandpulse.llm.words import hash_spans, slices, text_bytes, text_sums, word_bounds
from brandpulse.session import table_path
from brandpulse.sources.sinks import materialize

UNKNOWN = "und"
#: Labelled texts of each language that training reads at most (on average over seeds).
TRAINING_TEXTS = 1000
ROUNDS = 2
#: Pieces are packed into 64-bit numbers.
PIECE_BYTES = 8
#: Longer runs of letters are scored in parts of this length, which keeps probabilities above 0.
WORD_BYTES = 40
SCALE = 10
_UNIT = float(1 << 24)
SLICE_BYTES = 1 << 23
#: What parts words: ASCII characters other than letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)


def read_pieces(path: str) -> np.ndarray:
    """Sorted packed pieces of up to ``PIECE_BYTES`` bytes of a ranks file, lower-cased; all single bytes are in."""
    with open(path, "rb") as f:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in f if line.strip()}
    pieces |= {bytes([b]) for b in range(256)}
    return np.array(sorted(pack(p) for p in pieces if 0 < len(p) <= PIECE_BYTES and 0 not in p), np.uint64)


def pack(piece: bytes) -> int:
    """The bytes of a piece as one number, the first byte highest."""
    return int.from_bytes(piece, "big")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, start and length of each distinct word; each word's index among them; where texts' words start."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data, offsets, NOT_LETTER)
    if len(starts) and (ends - starts).max() > WORD_BYTES:
        parts = -((starts - ends) // WORD_BYTES)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * WORD_BYTES
        ends = np.minimum(np.repeat(ends, parts), starts + WORD_BYTES)
    _, first, index = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    return data, starts[first], (ends - starts)[first], index, np.searchsorted(starts, offsets)


def _scaled(pieces: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Probabilities times ``2 ** SCALE`` for each byte of the piece."""
    size = np.searchsorted(1 << np.arange(0, 64, 8, dtype=np.uint64), pieces, "right")
    return np.ldexp(chances, SCALE * np.append(size, 0)[:, None])


def _segment(letters: np.ndarray, pieces: np.ndarray, chances: np.ndarray, weights: np.ndarray | None = None):
    """Probability of each word in each language, summed over all segmentations.

    ``letters`` has a row of bytes for each word, all of one length, with a
    space before; ``chances`` a row for each piece and one of zeros. With
    ``weights`` (times each word occurs in each language), returns how often
    each piece is expected in each language instead. Probabilities are
    ``2 ** (SCALE * length)`` times too large, which keeps those of rare words above 0.
    """
    n, length = letters.shape
    chances = _scaled(pieces, chances)
    forward = np.zeros((length + 1, n, chances.shape[1]))
    forward[0] = 1
    found = {}
    for s in range(length):
        key = np.zeros(n, np.uint64)
        for e in range(s + 1, min(s + PIECE_BYTES, length) + 1):
            key = (key << np.uint64(8)) | letters[:, e - 1]
            at = np.minimum(np.searchsorted(pieces, key), len(pieces) - 1)
            hit = np.flatnonzero(pieces[at] == key)
            if len(hit):
                at = at[hit]
                forward[e, hit] += forward[s, hit] * chances[at]
                found[s, e] = hit, at
    if weights is None:
        return forward[length]
    backward = np.zeros_like(forward)
    backward[length] = weights / forward[length]
    expected = np.zeros_like(chances)
    for (s, e), (hit, at) in sorted(found.items(), reverse=True):
        after = backward[e, hit] * chances[at]
        backward[s, hit] += after
        after *= forward[s, hit]
        for k in range(chances.shape[1]):
            expected[:, k] += np.bincount(at, after[:, k], len(chances))
    return expected


def _by_length(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of one length, and their letters after a space."""
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, len(rows) // 20_000 + 1):
            letters = np.full((len(part), length + 1), 32, np.uint64)
            letters[:, 1:] = data[starts[part][:, None] + np.arange(length)]
            yield part, letters


def expected_pieces(texts: pa.Array, labels: np.ndarray, pieces: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the texts of each language; ``labels`` has each text's language."""
    data, starts, lengths, index, bounds = _words(texts)
    counts = np.zeros((len(starts), chances.shape[1]))
    np.add.at(counts, (index, np.repeat(labels, np.diff(bounds))), 1)
    total = np.zeros_like(chances)
    for rows, letters in _by_length(data, starts, lengths):
        total += _segment(letters, pieces, chances, counts[rows])
    return total


def text_scores(texts: pa.Array, pieces: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log probability of each text in each language."""
    data, starts, lengths, index, bounds = _words(texts)
    scores = np.zeros((len(starts), chances.shape[1]))
    for rows, letters in _by_length(data, starts, lengths):
        scores[rows] = np.log(_segment(letters, pieces, chances)) - letters.shape[1] * SCALE * np.log(2)
    # Whole numbers add up to the same sum whatever stands before, so a text's score depends on it alone.
    whole = np.rint(scores * _UNIT).astype(np.int64)
    return np.stack([text_sums(whole[index, k], bounds) for k in range(chances.shape[1])], axis=1) / _UNIT


def _chances(counts: np.ndarray) -> np.ndarray:
    """Smoothed probabilities of the pieces, with a last row of zeros."""
    smooth = counts + 0.1
    smooth[-1] = 0
    return smooth / smooth.sum(axis=0)


def train(labelled: DataFrame, pieces: np.ndarray, texts_per_language: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Learn piece probabilities of every ``lang`` from ``doc_id``, ``text`` and ``lang``; returns the languages and the probabilities.

    Reads at most about ``texts_per_language`` texts of each language, chosen
    by a hash of the id; rows with a null text or language are left out.
    """
    spark = labelled.sparkSession
    usable = labelled.dropna(subset=["text", "lang"]).select("doc_id", "text", "lang")
    sizes = sorted((r["lang"], r["count"]) for r in usable.groupBy("lang").count().collect())
    names = [name for name, _ in sizes]
    if not names:
        return [], np.zeros((len(pieces) + 1, 0))
    kept = small_table(
            spark,
        [(name, i, min(1.0, texts_per_language / n)) for i, (name, n) in enumerate(sizes)],
        "lang string, label int, share double",
    )
    sample = materialize(
        usable.join(F.broadcast(kept), "lang")
        .filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
        .select("text", "label"),
        "language-sample",
    )
    chances = _chances(np.ones((len(pieces) + 1, len(names))))
    for _ in range(ROUNDS):
        now = spark.sparkContext.broadcast((pieces, chances))

        def expect(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(now.value[1])
            for batch in batches:
                for start, end in slices(batch["text"], SLICE_BYTES):
                    part = batch.slice(start, end - start)
                    total += expected_pieces(part["text"], part["label"].to_numpy(), *now.value)
            piece, label = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece, pa.int32()), pa.array(label, pa.int32()), pa.array(total[piece, label])],
                ["piece", "label", "times"],
            )

        counted = sample.mapInArrow(expect, "piece int, label int, times double")
        found = counted.groupBy("piece", "label").agg(F.sum("times").alias("times")).toPandas()
        counts = np.zeros_like(chances)
        counts[found["piece"], found["label"]] = found["times"]
        chances = _chances(counts)
    return names, chances


def identify_languages(docs: DataFrame, names: Sequence[str], pieces: np.ndarray, chances: np.ndarray) -> DataFrame:
    """Give ``doc_id``, ``lang_pred`` and ``score`` (its posterior probability) for every row of ``docs``.

    ``lang_pred`` is ``und`` with a score of 0 where the text is null or has no
    letter, or where no language was learned. Of equal languages the first by name wins.
    """
    model = docs.sparkSession.sparkContext.broadcast((pieces, chances))
    names = list(names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"], SLICE_BYTES):
                part = batch.slice(start, end - start)
                logs = text_scores(part["text"], *model.value)
                chance = np.exp(logs - logs.max(axis=1, keepdims=True))
                best = chance.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(names).take(pa.array(best)),
                        pa.array(chance.max(axis=1) / chance.sum(axis=1)),
                        part["has_letter"],
                    ],
                    ["doc_id", "lang_pred", "score", "has_letter"],
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if names else F.lit(False)
    rows = docs.select("doc_id", "text", has_letter.alias("has_letter"))
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, has_letter boolean"
    if names:
        rows = rows.mapInArrow(score, kind)
    else:
        rows = rows.selectExpr("doc_id", "'' as lang_pred", "0D as score", "has_letter")
    return rows.select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = read_pieces(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    names, chances = train(docs.filter(~held_out), pieces)
    return identify_languages(docs, names, pieces, chances).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
