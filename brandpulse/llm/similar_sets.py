"""Joining documents whose word shingles overlap, by prefix filters under several token orders.

A document's set holds its distinct runs of five words. If two sets have a
Jaccard similarity of at least t, then in any fixed order of all tokens their
first n - ceil(t n) + 1 tokens share one. This holds for every order at once, so
a pair is a candidate only if it passes the filter under each of several orders,
and only candidates are verified. Every order takes rare tokens first, so that a
passage which many documents share links only those that hold little else.

Before the other orders are tried, bitmaps of the sets bound how much two sets
can overlap: a short one drops most pairs that share a token by chance, and one
whose length fits the set's size leaves little but pairs near the threshold.

Large groups of near copies don't cost all their pairs. First, single links to
one document of each token merge most of a group, in two turns; after that, only
pairs that would join two components are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.llm.components import connected_components
from brandpulse.llm.words import TOKEN_BITS, mix, shingle_sets, slices, text_sums
from brandpulse.session import table_path
from brandpulse.sources.sinks import materialize, passing_stages

SHINGLE_WORDS = 5
#: Least similarity in percent.
PERCENT = 75
#: Factors that define the token orders.
ORDERS = (1, 0x5851F42D4C957F2D, 0x14057B7EF767814F)
#: Cells over which tokens are spread to count how many documents have them.
CELLS = 1 << 22
_TO_CELL = np.uint64(TOKEN_BITS - 22)
_BLOCK = 1 << 16
#: 64-bit numbers of each set's short bitmap.
SKETCH = 8
#: Most tokens of a set for each length of its fitted bitmap, which has 1, 4, 16, ... 64-bit numbers.
FITTED = 32 * 4 ** np.arange(14)
#: Tokens of each document by which it is first compared with one other.
HUB_TOKENS = 8
#: So many times, before the search for all pairs between components.
HUB_TURNS = 2
#: Up to so many documents that are in candidate pairs go to all tasks; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def set_sketches(tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each set's bitmap starts, and all bitmaps, of ``sizes`` 64-bit numbers each: every token flips one bit.

    Two sets differ in at least as many tokens as their bitmaps do in bits, if these have one length.
    """
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    bits = np.repeat(64 * sizes, np.diff(starts))
    at = np.repeat(64 * bounds[:-1], np.diff(starts)) + (mix(tokens) % bits.astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(at, minlength=64 * bounds[-1]) & 1).astype(np.uint8)
    return bounds, np.packbits(odd).view(np.int64)


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a digest of the set in two numbers, and the set's bitmap, for each document."""
    for batch in batches:
        for start, end in slices(batch["text"]):
            part = batch.slice(start, end - start)
            tokens, starts = shingle_sets(part["text"], SHINGLE_WORDS)
            digests = [text_sums(mix(tokens + np.uint64(salt)), starts).view(np.int64) for salt in (1, 2)]
            sketches = set_sketches(tokens, starts, np.full(len(part), SKETCH))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(starts)), *map(pa.array, digests), _lists(*sketches)],
                ["doc_id", "n", "digest_1", "digest_2", "sketch"],
            )


def _local_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task have a token of each cell, at most 255, in blocks of cells."""
    counts, held, size = np.zeros(CELLS, np.int64), [], 0
    for batch in batches:
        for start, end in slices(batch["text"]):
            tokens, _ = shingle_sets(batch["text"].slice(start, end - start), SHINGLE_WORDS)
            held.append((tokens >> _TO_CELL).astype(np.int32))
            size += len(tokens)
            if size >= CELLS:
                counts += np.bincount(np.concatenate(held), minlength=CELLS)
                held, size = [], 0
    if held:
        counts += np.bincount(np.concatenate(held), minlength=CELLS)
    if counts.any():
        blocks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, _BLOCK)
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks), dtype=np.int32), "counts": [b.tobytes() for b in blocks]})


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each block, one task's at a time, and all counts of the block."""
    sums = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
    for block, counts in sums.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "total": [counts.sum()], "counts": [counts.tobytes()]})


def frequency_classes(counts: np.ndarray, mean: float) -> np.ndarray:
    """Classes from 0 (no more documents than the average cell) to 31, growing with the logarithm of what lies beyond the average.

    Where many tokens share a cell, its count is the sum of all. The excess is therefore
    measured by how much such sums vary: tokens of one document stay in the lowest classes.
    """
    least = mean + (2 ** (np.arange(31) / 2) - 1) * np.sqrt(mean + 1)
    return np.searchsorted(least, counts).astype(np.uint8)


def _token_classes(docs: DataFrame) -> np.ndarray:
    """The frequency class of each cell over all documents; the table has one size for any input.

    Only classes, of a byte each, come to the driver; the counts take eight times as much.
    """
    local = docs.select("text").mapInArrow(_local_counts, "block int, counts binary")
    with passing_stages(docs.sparkSession) as stage:
        summed = local.repartition("block").mapInArrow(_sum_counts, "block int, total long, counts binary")
        summed = stage(summed, "token-counts")
        mean = (summed.agg(F.sum("total")).first()[0] or 0) / CELLS

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [frequency_classes(np.frombuffer(c.as_py(), np.int64), mean).tobytes() for c in batch["counts"]]
                yield pa.RecordBatch.from_arrays([batch["block"], pa.array(found, pa.binary())], ["block", "classes"])

        classes = np.zeros((CELLS // _BLOCK, _BLOCK), np.uint8)
        for row in summed.select("block", "counts").mapInArrow(classify, "block int, classes binary").toLocalIterator():
            classes[row["block"]] = np.frombuffer(row["classes"], np.uint8)
    return classes.ravel()


def prefix_tokens(
    tokens: np.ndarray, starts: np.ndarray, order: int, classes: np.ndarray, percent: int = PERCENT
) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each set's prefix in the given order, and the index of their set.

    An order sorts tokens by the frequency class of their cell, then by their product with an odd
    number, which can be undone. There may be up to 4096 sets.
    """
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    factor, mask = ORDERS[order], np.uint64((1 << TOKEN_BITS) - 1)
    placed = owner << np.uint64(TOKEN_BITS + 5) | classes[tokens >> _TO_CELL].astype(np.uint64) << np.uint64(TOKEN_BITS)
    placed |= tokens * np.uint64(factor) & mask
    placed.sort()
    length = np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)
    chosen = np.arange(len(tokens)) - np.repeat(starts[:-1], sizes) < np.repeat(length, sizes)
    back = np.uint64(pow(factor, -1, 1 << TOKEN_BITS))
    return ((placed[chosen] & mask) * back & mask).view(np.int64), owner[chosen].view(np.int64)


def _may_be_similar(a: str, b: str, percent: int, differing: Column | None = None) -> Column:
    """Whether the sizes of two sets and the ``differing`` bits of their bitmaps (by default the short ones) allow the similarity."""
    if differing is None:
        differing = sum(
            F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))) for i in range(SKETCH)
        )
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (
        (100 + percent) * differing <= (100 - percent) * (n_a + n_b)
    )


def _fitted_difference(a: str, b: str) -> Column:
    """Differing bits of two fitted bitmaps; 0 if these have two lengths, so that they tell nothing."""
    bits = F.zip_with(f"{a}.fitted", f"{b}.fitted", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.coalesce(F.aggregate(bits, F.lit(0), lambda total, n: total + n), F.lit(0))


def _similar(a: str, b: str, percent: int) -> Column:
    shared = F.size(F.array_intersect(f"{a}.tokens", f"{b}.tokens"))
    return 100 * shared >= percent * (F.size(f"{a}.tokens") + F.size(f"{b}.tokens") - shared)


def _attach(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Join the rows of ``doc`` to both sides of the pairs, as ``of_a`` and ``of_b``."""
    for name in ("a", "b"):
        values = F.struct(*[c for c in rows.columns if c != "doc"]).alias(f"of_{name}")
        pairs = pairs.join(rows.select(F.col("doc").alias(name), values), name)
    return pairs


def _paired(rows: DataFrame, key: str, pairs: DataFrame, stage) -> DataFrame:
    """The rows whose ``key`` is a document in ``pairs``."""
    ids = stage(pairs.select(F.explode(F.array("a", "b")).alias(key)).distinct(), "paired-ids")
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_semi")


def _of_paired(docs: DataFrame, pairs: DataFrame, lists, columns: str, stage) -> DataFrame:
    """A table of ``doc``, its set's size ``n`` and the lists that ``lists`` makes of token sets, for the documents in ``pairs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                tokens, starts = shingle_sets(part["text"], SHINGLE_WORDS)
                arrays = [_lists(*made) for made in lists(tokens, starts)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(starts)), *arrays], ["doc", "n", *names])

    names = [c.split()[0] for c in columns.split(", ")]
    found = _paired(docs.select("doc_id", "text"), "doc_id", pairs, stage)
    return stage(found.mapInArrow(make, f"doc {id_type}, n long, {columns}"), "paired-sets")


def _verify(pairs: DataFrame, docs: DataFrame, classes, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b``, keep those that pass the fitted bitmaps and the filters of the other orders, and are similar.

    Whole sets are only made of documents whose pairs pass all filters.
    """

    def filters(tokens: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield set_sketches(tokens, starts, 4 ** np.searchsorted(FITTED, np.diff(starts)))
        for order in range(1, len(ORDERS)):
            chosen, owner = prefix_tokens(tokens, starts, order, classes.value, percent)
            # Half of a token's bits do for a filter: equal tokens stay equal.
            yield np.searchsorted(owner, np.arange(len(starts))), chosen.astype(np.int32)

    def whole(tokens: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(starts, tokens.view(np.int64))]

    with passing_stages(docs.sparkSession) as stage:
        columns = "fitted array<long>, prefix_2 array<int>, prefix_3 array<int>"
        sets = _of_paired(docs, pairs, filters, columns, stage)
        may_be = _may_be_similar("of_a", "of_b", percent, _fitted_difference("of_a", "of_b"))
        pairs = stage(_attach(pairs, sets.select("doc", "n", "fitted")).filter(may_be).select("a", "b"), "pairs")
        near = _attach(pairs, _paired(sets.select("doc", "prefix_2", "prefix_3"), "doc", pairs, stage))
        for column in ("prefix_2", "prefix_3"):
            near = near.filter(F.arrays_overlap(f"of_a.{column}", f"of_b.{column}"))
        near = stage(near.select("a", "b"), "near-pairs")
        similar = _attach(near, _of_paired(docs, near, whole, "tokens array<long>", stage).select("doc", "tokens"))
        return materialize(similar.filter(_similar("of_a", "of_b", percent)).select("a", "b"), "similar-pairs")


def _apart(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of tokens that documents of several components have, with the components' ``root``."""
    token = Window.partitionBy("token")
    return (
        shared.select("token", "left", "doc")
        .join(roots, F.col("doc") == F.col("node"), "left")
        .select("token", "left", "doc", F.coalesce("root", "doc").alias("root"))
        .withColumn("apart", F.min("root").over(token) < F.max("root").over(token))
        .filter("apart")
        .drop("apart")
    )


def _hub_pairs(shared: DataFrame, sketches: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pair each document with one holder of some of its tokens, the hub of the token, in another component.

    Each token draws its own hub, and each turn draws anew. A document that isn't
    similar to one hub of a group so meets others.
    """
    of_doc = Window.partitionBy("doc").orderBy(F.xxhash64("token", F.lit(turn)), "token")
    few = shared.withColumn("nth", F.row_number().over(of_doc)).filter(F.col("nth") <= HUB_TOKENS)
    drawn = F.xxhash64("doc", "token", F.lit(turn)).alias("hash")
    held = few.join(sketches, "doc").select("token", F.struct(drawn, "doc", "root", "n", "sketch").alias("of_b"))
    return (
        held.withColumn("of_a", F.min("of_b").over(Window.partitionBy("token")))
        .filter("of_a.root <> of_b.root")
        .filter(_may_be_similar("of_a", "of_b", percent))
        .select(F.col("of_a.doc").alias("a"), F.col("of_b.doc").alias("b"))
        .distinct()
    )


def _pairs_between(shared: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents that share a token and are in different components.

    Two sets share nothing before their first common token, so at most what is left of the smaller
    rest from there on. A row whose token leaves too little is not the first of a similar pair.
    """
    held = shared.join(sketches, "doc").select("token", "root", F.struct("doc", "n", "left", "sketch").alias("of"))
    n_a, n_b = F.col("of_a.n"), F.col("of_b.n")
    return (
        held.toDF("token", "root_a", "of_a")
        .join(held.toDF("token", "root_b", "of_b"), "token")
        .filter("root_a < root_b")
        .filter((100 + percent) * F.least("of_a.left", "of_b.left") >= percent * (n_a + n_b))
        .filter(_may_be_similar("of_a", "of_b", percent))
        .select(F.col("of_a.doc").alias("a"), F.col("of_b.doc").alias("b"))
        .distinct()
    )


def similar_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent`` per cent.

    Returns ``doc_id``, ``n_shingles`` (size of the document's set) and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself included. Words are parted by
    ASCII white space and A-Z count as a-z. A text of fewer than five words has one shingle of
    all its words; a null text or one without words has none and links with nothing. Documents with equal sets are one
    node of the graph, so copies cost one comparison. No link between components is lost:
    the single links only decide which pairs need no check.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    rows = materialize(
        docs.mapInArrow(
            _set_rows, f"doc_id {id_type}, n long, digest_1 long, digest_2 long, sketch array<long>"
        ),
        "shingle-sets",
    )
    key = ["n", "digest_1", "digest_2"]
    classes = materialize(
        rows.filter("n > 0").groupBy(*key).agg(F.min("doc_id").alias("doc"), F.first("sketch").alias("sketch")),
        "shingle-classes",
    )
    token_classes = spark.sparkContext.broadcast(_token_classes(docs))

    def first_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                tokens, starts = shingle_sets(batch["text"].slice(start, end - start), SHINGLE_WORDS)
                digests = text_sums(mix(tokens + np.uint64(1)), starts).view(np.int64)
                chosen, owner = prefix_tokens(tokens, starts, 0, token_classes.value, percent)
                # How many tokens of the set are at this place of the order or later.
                left = np.diff(starts)[owner] - np.arange(len(owner)) + np.searchsorted(owner, owner)
                # Of equal sets one is enough, so a text with very many copies doesn't flood its tokens.
                once = np.zeros(len(digests), bool)
                once[np.unique(digests, return_index=True)[1]] = True
                chosen, left, owner = (values[once[owner]] for values in (chosen, left, owner))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chosen), pa.array(left.astype(np.int32)), pa.array(digests[owner])], ["token", "left", "digest_1"]
                )

    by_token = "over (partition by token)"
    shared = materialize(
        docs.select("text")
        .mapInArrow(first_order, "token long, left int, digest_1 long")
        .withColumn("several", F.expr(f"min(digest_1) {by_token} <> max(digest_1) {by_token}"))
        .filter("several")
        .select("token", "left", "digest_1")
        .distinct()
        .join(classes.select("digest_1", "doc"), "digest_1")
        .select("token", "left", "doc"),
        "shared-tokens",
    )
    sketches = classes.select("doc", "n", "sketch")
    roots = spark.createDataFrame([], classes.select(F.col("doc").alias("node"), F.col("doc").alias("root")).schema)
    shared = shared.withColumn("root", F.col("doc"))
    for turn in range(HUB_TURNS + 1):
        last = turn == HUB_TURNS
        pairs = _pairs_between(shared, sketches, percent) if last else _hub_pairs(shared, sketches, percent, turn)
        pairs = materialize(pairs, "candidates")
        if not pairs.isEmpty():
            links = _verify(pairs, docs, token_classes, percent).unionByName(roots.toDF("a", "b"))
            roots = connected_components(links)
        if not last:
            shared = materialize(_apart(shared, roots), "tokens-apart")
    classes = classes.join(roots, classes["doc"] == roots["node"], "left").select(
        *key, F.coalesce("root", "doc").alias("component_id")
    )
    return rows.select("doc_id", *key).join(classes, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_components(spark.read.parquet(table_path(source_dir, "documents")))
