"""Finding passages of a benchmark in documents, also with a few changed words.

Each benchmark item may differ from its copy in some number of words. Cut into
one piece more than that, at least one piece must stand in the copy unchanged.
So documents are searched for exact pieces only, and Myers' bit-parallel edit
distance then verifies the text around each hit.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from brandpulse.llm.words import hash_spans, runs, slices, text_bytes, word_bounds
from brandpulse.session import table_path

#: Share of an item's words that may be changed, added or missing.
ERROR_SHARE = 0.15
#: Words of a piece that are looked up; longer pieces are found by their first words.
PIECE_WORDS = 4
#: Bytes of benchmark text that go to the tasks at once; more are searched for in turns.
BLOCK_BYTES = 16 << 20
#: What parts words: white space and ASCII punctuation.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: First and last character of scripts written without spaces (up to U+FFFF), whose characters count as words:
#: Thai and Lao, Burmese, Khmer, Chinese and Japanese with their punctuation, compatibility and wide forms.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x3190, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFF9F)]
ALONE = np.zeros(1 << 16, bool)
for _first, _last in UNSPACED:
    ALONE[_first : _last + 1] = True
#: Those of them that part words instead.
MARKS = np.array([bool(ALONE[c]) and unicodedata.category(chr(c))[0] in "PZ" for c in range(1 << 16)])


@dataclass
class Items:
    """Benchmark items as word hashes, and the pieces to look up.

    ``keys`` are the hashes of the pieces' first words, sorted; ``piece_sizes`` has the lengths of the pieces
    with each key, and ``pieces`` the items with each piece and its place there.
    """

    ids: list
    words: list[np.ndarray]
    budgets: list[int]
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    piece_sizes: dict[int, set[int]] = field(default_factory=dict)
    pieces: dict[bytes, list[tuple[int, int]]] = field(default_factory=dict)
    lengths: list[int] = field(default_factory=list)


def spaced_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = BETWEEN) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; in scripts without spaces, of each character."""
    starts, ends = word_bounds(data, offsets, between)
    n = len(data)
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[lead + 3 + (data[lead] >= 0xF0) <= n]
    if not len(lead):
        return starts, ends
    long = data[lead] >= 0xF0
    a, b, c = (data[lead + i].astype(np.int64) for i in range(3))
    code = (a & 15) << 12 | (b & 63) << 6 | c & 63
    # Of the characters with four bytes, the rarer Chinese ones have U+20000 to U+3FFFF.
    alone = np.where(long, (a == 0xF0) & (b >= 0xA0), ALONE[code])
    if not alone.any():
        return starts, ends
    first, last, cut = (np.zeros(n + 1, bool) for _ in range(3))
    first[starts], last[ends] = True, True
    cut[lead[alone]] = True
    cut[lead[alone] + 3 + long[alone]] = True
    starts, ends = np.flatnonzero(first | cut & ~last), np.flatnonzero(last | cut & ~first)
    mark = np.zeros(n, bool)
    mark[lead[~long & MARKS[code]]] = True
    return starts[~mark[starts]], ends[~mark[starts]]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends = spaced_bounds(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def cut_items(ids: list, texts: list[str | None], error_share: float = ERROR_SHARE) -> Items:
    """Cut each item into one piece more than its error budget, the budget being such that pieces aren't too short.

    An item too short for two pieces has no budget, and one shorter than a piece is looked up whole.
    """
    words, starts = _word_hashes(pa.array(texts, pa.string()))
    items = Items([], [], [])
    for name, a, b in zip(ids, starts, starts[1:]):
        n = int(b - a)
        if not n:
            continue
        budget = max(0, min(int(n * error_share), n // PIECE_WORDS - 1))
        size = min(n, PIECE_WORDS)
        own = words[a:b]
        for i in range(budget + 1):
            at, end = i * n // (budget + 1), (i + 1) * n // (budget + 1)
            key = int(runs(own[at : at + size], np.array([0, size]), size)[0][0])
            items.piece_sizes.setdefault(key, set()).add(end - at)
            items.pieces.setdefault(own[at:end].tobytes(), []).append((len(items.ids), at))
        items.ids.append(name)
        items.words.append(own)
        items.budgets.append(budget)
    items.lengths = sorted({min(len(w), PIECE_WORDS) for w in items.words})
    items.keys = np.array(sorted(items.piece_sizes), np.uint64)
    return items


def item_sizes(benchmark: DataFrame) -> DataFrame:
    """Add ``item_words`` to the items, as the search counts words; a null text has none."""

    @F.arrow_udf("int")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(_word_hashes(texts)[1]), pa.int32())

    return benchmark.withColumn("item_words", count("text"))


def best_match(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where that part ends (Myers 1999)."""
    m = len(pattern)
    where: dict[int, int] = {}
    for i, word in enumerate(pattern.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance = full, 0, m
    best = (m, 0)
    for j, word in enumerate(text.tolist(), 1):
        equal = where.get(word, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus), plus & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        plus = (down | ~(vertical | up)) & full
        minus = up & vertical & full
        if distance < best[0]:
            best = (distance, j)
    return best


def _matches(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, distance, and first and last byte of each item found in each text, at its best place."""
    data, offsets = text_bytes(texts)
    starts, ends = spaced_bounds(data, offsets)
    words, bounds = hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    keys, at = map(np.concatenate, zip(*[runs(words, bounds, n) for n in items.lengths]))
    low = np.minimum(np.searchsorted(items.keys, keys), len(items.keys) - 1)
    hit = np.flatnonzero(items.keys[low] == keys)
    owner = np.searchsorted(bounds, at[hit], "right") - 1
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    done = set()
    for key, place, doc in zip(keys[hit].tolist(), at[hit].tolist(), owner.tolist()):
        # The whole piece must stand here, so items that merely begin alike cost nothing.
        whole = [words[place : min(place + n, int(bounds[doc + 1]))].tobytes() for n in items.piece_sizes[key]]
        for item, offset in (i for piece in set(whole) for i in items.pieces.get(piece, ())):
            begin = place - offset
            if (doc, item, begin) in done or found.get((doc, item), (1,))[0] == 0:
                continue
            done.add((doc, item, begin))
            pattern, budget = items.words[item], items.budgets[item]
            a = max(int(bounds[doc]), begin - budget)
            b = min(int(bounds[doc + 1]), begin + len(pattern) + budget)
            distance, end = best_match(pattern, words[a:b])
            if distance <= budget and distance < found.get((doc, item), (budget + 1,))[0]:
                back, length = best_match(pattern[::-1], words[a : a + end][::-1])
                first, last = a + end - length, a + end - 1
                found[doc, item] = distance, int(starts[first] - offsets[doc]), int(ends[last] - offsets[doc])
    for (doc, item), (distance, start, end) in found.items():
        yield doc, item, distance, start, end


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """List the benchmark items that stand in a document with at most ``error_share`` of their words changed.

    Returns ``doc_id``, ``item_id``, ``distance`` (words changed, added or
    missing) and the passage's ``start`` and ``end`` as UTF-8 bytes, one row
    for each document and item, at its best place. Case, punctuation and white
    space don't count. Null texts match nothing; rows of ``docs`` that are repeated
    report their matches repeatedly. Items of fewer than ``2 * PIECE_WORDS`` words must stand unchanged.
    In scripts without spaces, each character counts as a word.

    Items go to the tasks in blocks of ``BLOCK_BYTES``, each searched for in
    one pass over the documents.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, distance int, start int, end int"
    item_kind = to_arrow_type(benchmark.schema["item_id"].dataType)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = benchmark.dropna(subset=["text"]).filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = part.select("item_id", "text").distinct().orderBy("item_id", "text").collect()
        items = cut_items([r["item_id"] for r in rows], [r["text"] for r in rows], error_share)
        if not items.ids:
            continue
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in slices(batch["text"]):
                    part = batch.slice(start, end - start)
                    found = list(_matches(part["text"], shared.value))
                    columns = [list(c) for c in zip(*found)] or [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [
                            part["doc_id"].take(pa.array(columns[0], pa.int64())),
                            pa.array([shared.value.ids[i] for i in columns[1]], item_kind),
                            *[pa.array(c, pa.int32()) for c in columns[2:]],
                        ],
                        ["doc_id", "item_id", "distance", "start", "end"],
                    )

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return result


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """All benchmark passages in the documents."""
    return find_benchmark_passages(
        spark.read.parquet(table_path(source_dir, "documents")),
        spark.read.parquet(table_path(source_dir, "benchmark")),
    )
