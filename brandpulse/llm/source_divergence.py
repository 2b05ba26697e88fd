"""How much the sources of each language differ in their words.

The counts of a language's terms by source form a sparse matrix. Blocks of its
columns are kept as quadtrees of which quadrants hold a count at all. Where both
of two sources have an empty quadrant, all its terms cost the same and are priced
at once; other quadrants are walked for both sources together down to their leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.llm.words import hash_spans, slices, text_bytes, word_bounds
from brandpulse.session import table_path
from brandpulse.sources.sinks import materialize

#: A term counts if this many documents of its language hold it.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Non-zero counts of a block of terms, on average.
BLOCK_COUNTS = 500_000
LEAF_SOURCES, LEAF_TERMS = 8, 256
_HELD_ROWS = 400_000
_COUNTS = "lang string, source string, term string, n long, docs long"
# Terms are runs of letters A-Z and a-z and of characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _slice_counts(batch: pa.RecordBatch) -> pa.Table:
    """Count the terms of a few texts by language and source, and the texts with each."""
    data, offsets = text_bytes(batch["text"])
    starts, ends = word_bounds(data, offsets, _BETWEEN)
    owner = np.searchsorted(offsets, starts, "right") - 1
    names = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"])
    keys = np.array([f"{len(g['lang'])} {g['lang']} {g['source']}" for g in names.to_pylist()])
    _, first_text, group = np.unique(keys, return_index=True, return_inverse=True)
    hashes = hash_spans(data, starts, ends)
    order = np.lexsort((owner, hashes, group[owner]))
    hashes, owner, starts, ends = hashes[order], owner[order], starts[order], ends[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (group[owner[1:]] != group[owner[:-1]])
    at = np.flatnonzero(new)
    new_text = new.copy()
    new_text[1:] |= owner[1:] != owner[:-1]
    sizes = ends[at] - starts[at]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    letters = np.arange(bounds[-1]) + np.repeat(starts[at] - bounds[:-1], sizes)
    term = pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(_LOWER[data[letters]]))
    named = pa.array(first_text[group[owner[at]]])
    return pa.table(
        {
            "lang": batch["lang"].take(named),
            "source": batch["source"].take(named),
            "term": term,
            "n": np.diff(np.append(at, len(order))),
            "docs": np.add.reduceat(new_text, at, dtype=np.int64) if len(at) else np.zeros(0, np.int64),
        }
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of a task's texts, summed up as far as they fit a bounded table."""
    held, rows = [], 0

    def summed() -> pa.Table:
        found = pa.concat_tables(held).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        return found.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select(["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for start, end in slices(batch["text"]):
            held.append(_slice_counts(batch.slice(start, end - start)))
            rows += len(held[-1])
            if rows > 2 * _HELD_ROWS:
                held = [summed()]
                rows = len(held[0])
                if rows > _HELD_ROWS:
                    yield from held[0].to_batches(1 << 14)
                    held, rows = [], 0
    if held:
        yield from summed().to_batches(1 << 14)


def shared_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms that at least ``least`` documents of a language hold, with their ``counts`` by source."""
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = plain.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return terms.filter(F.col("docs") >= least).drop("docs")


def _prices(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares in units of a billionth, at least 1; exact while totals stay below 2e14."""
    whole, rest = np.divmod((counts + 2) * 31_250, total + 2 * terms)
    return 1 + whole * 32_000 + rest * 32_000 // (total + 2 * terms)


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def quadtree(counts: np.ndarray) -> list[np.ndarray]:
    """Which quadrants hold a count, from the root (one quadrant) to the leaves.

    Leaves have ``LEAF_SOURCES`` rows and ``LEAF_TERMS`` columns; each level halves both sides.
    """
    rows, columns = -(-counts.shape[0] // LEAF_SOURCES), -(-counts.shape[1] // LEAF_TERMS)
    side = 1 << (max(rows, columns, 1) - 1).bit_length()
    leaves = np.zeros((side, side), bool)
    row, column = np.nonzero(counts)
    leaves[row // LEAF_SOURCES, column // LEAF_TERMS] = True
    levels = [leaves]
    while len(levels[0]) > 1:
        half = len(levels[0]) // 2
        levels.insert(0, levels[0].reshape(half, 2, half, 2).any(axis=(1, 3)))
    return levels


def pair_differences(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """For each two rows, the differences of their prices summed over all columns."""
    sources, columns = counts.shape
    found = np.zeros((sources, sources), np.int64)
    if not columns:
        return found
    # Terms that the same sources hold lie side by side, so that empty quadrants grow.
    counts = counts[:, np.lexsort((counts > 0)[::-1])]
    levels = quadtree(counts)
    empty = _prices(np.zeros(sources, np.int64), total, terms)
    todo = [(0, 0, 0, 0)]
    while todo:
        level, a, b, c = todo.pop()
        size = len(levels[-1]) >> level
        rows_a, rows_b = (slice(x * size * LEAF_SOURCES, (x + 1) * size * LEAF_SOURCES) for x in (a, b))
        cols = slice(c * size * LEAF_TERMS, min((c + 1) * size * LEAF_TERMS, columns))
        if rows_b.start >= sources or cols.start >= columns:
            continue
        if not levels[level][a, c] and not levels[level][b, c]:
            found[rows_a, rows_b] += (cols.stop - cols.start) * _difference(empty[rows_a, None], empty[None, rows_b])
        elif size == 1:
            p, q = (_prices(counts[r, cols], total[r, None], terms) for r in (rows_a, rows_b))
            found[rows_a, rows_b] += _difference(p[:, None], q[None]).sum(axis=2)
        else:
            halves = [(i, j) for i in (2 * a, 2 * a + 1) for j in (2 * b, 2 * b + 1) if i <= j]
            todo += [(level + 1, i, j, k) for i, j in halves for k in (2 * c, 2 * c + 1)]
    # Only blocks on or above the diagonal were walked.
    return np.where(np.arange(sources)[:, None] // LEAF_SOURCES > np.arange(sources)[None] // LEAF_SOURCES, found.T, found)


def _compare_block(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Differences of all pairs of a language's sources over one block of terms, and each source's strongest terms there."""
    groups = groups.sort_by("source")
    lang, sources = groups["lang"][0].as_py(), groups["source"].combine_chunks()
    total, n_terms, whole = (groups[c].to_numpy() for c in ("total", "n_terms", "lang_total"))
    lists = terms["counts"].combine_chunks()
    row = pa.compute.index_in(lists.flatten().field("source"), sources).to_numpy(zero_copy_only=False)
    column = np.repeat(np.arange(len(terms)), pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[row, column] = lists.flatten().field("n").to_numpy()
    pairs = pair_differences(counts, total, n_terms[0])
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    out = [(a, sources.take(pa.array(b)), pairs[a, b], "pair")]
    if len(terms):
        names = terms["term"].combine_chunks()
        usual = _prices(counts.sum(axis=0), whole[0], n_terms[0])
        by_name = pa.compute.rank(names, "ascending", tiebreaker="first").to_numpy()
        for i in range(len(sources)):
            price = _prices(counts[i], total[i], n_terms[0])
            at = np.flatnonzero((counts[i] > 0) & (price > usual))
            value = _difference(price[at], usual[at])
            best = np.lexsort((by_name[at], -value))[:TOP_TERMS]
            out.append((np.full(len(best), i), names.take(pa.array(at[best])), value[best], "term"))
    return pa.table(
        {
            "lang": pa.array([lang] * sum(len(o[0]) for o in out), pa.string()),
            "source": sources.take(pa.array(np.concatenate([o[0] for o in out]))),
            "part": pa.array([o[3] for o in out for _ in o[0]], pa.string()),
            "item": pa.concat_arrays([o[1].cast(pa.string()) for o in out]),
            "value": np.concatenate([o[2] for o in out]).astype(np.int64),
        }
    )


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language by their terms.

    ``docs`` has the columns ``lang``, ``source`` and ``text``, where null counts as empty; other columns are ignored.
    ``part`` ``pair`` gives every other source of the language and the difference from it, ``term`` the ten terms that
    tell a source from its whole language most. ``rank`` counts from 1 in falling order of ``value``, ties by ``item``.
    Repeated rows count as often as they occur. A language without shared terms has pairs of value 0; an empty table gives no rows.
    """
    terms = materialize(shared_terms(docs), "shared-terms")
    each = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", F.col("c.source").alias("source"))
    totals = each.agg(F.sum("c.n").alias("total"), F.count(F.lit(1)).alias("held"))
    langs = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("held").alias("held"))
    langs = langs.join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang")
    langs = langs.withColumn("blocks", F.ceil(F.col("held") / BLOCK_COUNTS).cast("int"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(totals.drop("held"), ["lang", "source"], "left").join(langs.drop("held"), "lang", "left")
    groups = groups.fillna(0, ["total", "lang_total", "n_terms"]).fillna(1, ["blocks"])
    groups = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    placed = terms.join(langs.select("lang", "blocks"), "lang")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")).drop("blocks")
    found = (
        placed.groupBy("lang", "block")
        .cogroup(groups.groupBy("lang", "block"))
        .applyInArrow(_compare_block, "lang string, source string, part string, item string, value long")
    )
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the sources of all documents, by language."""
    return source_divergence(spark.read.parquet(table_path(source_dir, "documents")))
