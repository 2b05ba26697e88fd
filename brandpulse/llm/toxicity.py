"""Toxic texts, told by which of two zstandard dictionaries compresses their windows better.

One dictionary holds the strings that are typical of toxic texts, the other those of
ordinary ones. A window of text that the toxic one shortens more than the other, by
more than a calibrated margin, speaks for toxicity; a document's score grows with the
share of such gains among its windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.words import slices, text_bytes, text_sums
from brandpulse.session import table_path

WINDOW = 64
STEP = 32
#: Length in bytes of the strings whose frequency is compared between the classes; compression takes no shorter match.
PIECE = 7
#: Longer strings that texts share are copied passages, which say nothing about the class.
LONGEST = 24
DICTIONARY_BYTES = 8192
#: Labelled texts that training reads at most (on average over seeds).
TOXIC_TEXTS = 1500
ORDINARY_TEXTS = 4500
#: Characters of a text that the dictionaries learn from, at a random place; scoring reads whole texts.
PASSAGE = 1 << 15
MARGINS = range(10)
# Windows start with this marker, which both dictionaries end with. So every window has
# a match, and lengths differ by further matches alone, not by the cost of the first one.
_MARKER = bytes([*range(1, 9), *range(14, 30)])
_SLICE_BYTES = 1 << 19


@dataclass
class ToxicityModel:
    """Both dictionaries, the bytes a window must gain, and the mean gain that scores 0.5."""

    toxic: bytes
    ordinary: bytes
    margin: int = 0
    threshold: float = 1.0


def _pieces(text: bytes) -> np.ndarray:
    """Every run of ``PIECE`` bytes as a number."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    count = max(len(data) - PIECE + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(PIECE):
        total = total << np.uint64(8) | data[i : i + count]
    return total


def _shares(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pieces and the share of texts that hold each."""
    found = [np.unique(_pieces(t)) for t in texts] or [np.zeros(0, np.uint64)]
    pieces, counts = np.unique(np.concatenate(found), return_counts=True)
    return pieces, counts / max(len(texts), 1)


def _typical_pieces(texts: Sequence[bytes], others: Sequence[bytes], rarer: float, least: float) -> np.ndarray:
    """Pieces that enough of ``texts`` hold, and at most ``rarer`` times as many of ``others``."""
    pieces, shares = _shares(texts)
    often = shares >= max(least, 3 / max(len(texts), 1))
    pieces, shares = pieces[often], shares[often]
    known, known_shares = _shares(others)
    if not len(known):
        return pieces
    at = np.minimum(np.searchsorted(known, pieces), len(known) - 1)
    return pieces[np.where(known[at] == pieces, known_shares[at], 0.0) <= rarer * shares]


def typical_strings(texts: Sequence[bytes], others: Sequence[bytes], rarer: float = 0.05, least: float = 0.02) -> bytes:
    """A dictionary of the strings that ``texts`` share and ``others`` hardly have.

    Pieces found in at least three and a share ``least`` of the texts, and in
    the others at most ``rarer`` times as often, are typical. Strings made of
    them are taken by frequency as long as they add pieces; the first lie nearest to the end,
    where zstandard refers to them at the lowest cost.
    """
    pieces = _typical_pieces(texts, others, rarer, least)
    strings = Counter()
    for text in texts:
        hit = np.isin(_pieces(text), pieces).astype(np.int8)
        edges = np.diff(np.concatenate([[0], hit, [0]]))
        for start, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
            if end - start + PIECE <= LONGEST:
                strings[text[start : end + PIECE - 1]] += 1
    chosen, covered, size = [], set(), 0
    for string, _ in sorted(strings.items(), key=lambda s: (-s[1] * len(s[0]), s[0])):
        new = set(_pieces(string).tolist()) - covered
        if new and size + len(string) < DICTIONARY_BYTES:
            covered |= new
            chosen.append(string)
            size += len(string) + 1
    return b"\n".join(reversed(chosen))


def _compressor(strings: bytes) -> zstandard.ZstdCompressor:
    """A compressor that only refers to matches and leaves other bytes as they are."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=1,
        min_match=PIECE,
        target_length=1,
        strategy=zstandard.STRATEGY_FAST,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    held = zstandard.ZstdCompressionDict(strings + _MARKER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=parameters)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of all texts, one per row after the marker, and where each text's start.

    Windows that reach beyond their text are filled with zeros; an empty text has none.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(sizes)), counts)
    places = (offsets[owner] + (np.arange(first[-1]) - first[owner]) * STEP)[:, None] + np.arange(WINDOW)
    rows = np.empty((first[-1], len(_MARKER) + WINDOW), np.uint8)
    rows[:, : len(_MARKER)] = np.frombuffer(_MARKER, np.uint8)
    inside = places < offsets[owner + 1][:, None]
    rows[:, len(_MARKER) :] = np.where(inside, np.append(data, np.uint8(0))[np.minimum(places, len(data))], 0)
    return rows, first


def _gains(texts: pa.Array, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor, margins) -> np.ndarray:
    """For each text and margin, the bytes that windows gain beyond the margin, averaged over the text.

    Twenty windows without a gain are added, so that one hit in a short text weighs little more than in a long one.
    """
    found = [np.zeros((0, len(margins)))]
    for start, end in slices(texts, _SLICE_BYTES):
        rows, first = _windows(texts.slice(start, end - start))
        gain = np.zeros(len(rows), np.int64)
        if len(rows):
            width = rows.shape[1]
            places = np.stack([np.arange(len(rows)) * width, np.full(len(rows), width)], axis=1).astype(np.uint64)
            windows = zstandard.BufferWithSegments(rows.tobytes(), places.tobytes())
            for sign, compressor in ((1, ordinary), (-1, toxic)):
                gain += sign * np.fromiter(map(len, compressor.multi_compress_to_buffer(windows)), np.int64, len(rows))
        sums = [text_sums(np.maximum(gain - m, 0), first) / (np.diff(first) + 20) for m in margins]
        found.append(np.stack(sums, axis=1))
    return np.concatenate(found)


def _calibrate(gains: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    """The margin and the mean gain that part the classes with the fewest errors, each class weighing the same.

    Among equally good thresholds the one in the widest relative gap is taken.
    """
    best = (-1.0, 0.0, 0, 1.0)
    weight = np.where(labels == 1, 1 / max((labels == 1).sum(), 1), -1 / max((labels == 0).sum(), 1))
    for margin in MARGINS:
        order = np.argsort(gains[:, margin], kind="stable")
        values = np.append(np.maximum(gains[order, margin], 1e-3), 100.0)
        above = np.cumsum(weight[order][::-1])[::-1]
        for i in np.flatnonzero(values[1:-1] > values[:-2]) + 1:
            best = max(best, (round(above[i], 9), values[i] / values[i - 1], margin, float(np.sqrt(values[i] * values[i - 1]))))
    return best[2], best[3]


def train(
    docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS, ordinary_texts: int = ORDINARY_TEXTS, seed: int = 0
) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``: 1 or 0) marks.

    Reads about as many texts of either class as the arguments say at most, chosen by a hash of the id. Thresholds are
    fitted to one half with the dictionaries of the other; the final dictionaries come from all. Rows with a null are left out. Unless both classes have labels, no text scores above 0.
    """
    marked = labels.dropna(subset=["doc_id", "toxic"]).select("doc_id", F.col("toxic").cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel(b"", b"")
    share = F.when(F.col("label") == 1, toxic_texts / sizes[1]).otherwise(ordinary_texts / sizes[0])
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    chosen = marked.filter(place < share * 1_000_000).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(2)))
    # The chosen labels are few at any size of the table.
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1) + 1
    passages = sample.select("half", "label", F.col("text").substr(start.cast("int"), F.lit(PASSAGE)).alias("text"))
    texts = {(r["half"], r["label"], r["text"].encode()) for r in passages.toLocalIterator()}

    def dictionaries(halves: set[int]) -> tuple[bytes, bytes]:
        toxic, ordinary = (sorted({t for half, label, t in texts if half in halves and label == y}) for y in (1, 0))
        return typical_strings(toxic, ordinary), typical_strings(ordinary, toxic)

    first = dictionaries({0})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = [_compressor(d) for d in first]
        for batch in batches:
            gains = pa.array(list(_gains(batch["text"], *both, MARGINS)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["label"], gains], ["label", "gains"])

    rows = sample.filter("half = 1").select("label", "text").mapInArrow(measure, "label int, gains array<double>").collect()
    model = ToxicityModel(*dictionaries({0, 1}))
    if {r["label"] for r in rows} == {0, 1}:
        model.margin, model.threshold = _calibrate(np.array([r["gains"] for r in rows]), np.array([r["label"] for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxic_score`` (0 to 1) to ``docs``, replacing a column of that name; from 0.5 on a text counts as toxic.

    Every row is scored by its whole text alone; a null or empty text scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        both = _compressor(known.toxic), _compressor(known.ordinary)
        for texts in batches:
            gain = _gains(texts, *both, [known.margin])[:, 0]
            yield pa.array(gain / (gain + known.threshold))

    return docs.withColumn("toxic_score", score(F.col(text)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, train(docs, labels.filter(~held_out))).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
    )
