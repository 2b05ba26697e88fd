"""Mixing documents of overlapping sources to target amounts of words.

Documents are first summed by membership pattern, the set of sources they
belong to. A min-cost flow then routes each pattern's words to the sources'
targets; repeating documents costs more with each repetition, so the mix
repeats only where fresh words run out. Last, each pattern's amount is turned
into documents in a seeded random order.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.small_tables import small_table
from brandpulse.session import table_path
from brandpulse.sources.sinks import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents above this share of their pattern's words are placed before the others.
LARGE_SHARE = 0.01


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, cap: float
) -> dict[str | None, float]:
    """Share ``total`` by weight, giving no source more than ``cap`` times its size.

    What a source can't take is shared again among the others by weight.
    """
    targets: dict[str | None, float] = {}
    open_sources, left = set(sizes), total
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > cap * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(cap * sizes[s]) if full else unit * weights[s]
            left -= targets[s]
        open_sources -= full or open_sources
    return targets


def route_words(
    patterns: Sequence[tuple[frozenset, int]], targets: Mapping[str | None, float], max_repeats: int
) -> list[int]:
    """Words to take from each pattern so that the sources' targets are met at least cost.

    ``patterns`` has each pattern's sources and its words. The n-th copy of a
    word costs n, which makes the cost convex. Solved by augmenting along
    cheapest paths (Dijkstra with potentials), whose number is bounded by the
    number of edges; the graph has one node for each pattern and source.
    """
    names = list(targets)
    end = 1 + len(patterns) + len(names)
    edges: list[list] = []  # to, capacity, cost
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, capacity: int, cost: int) -> None:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(edges))
            edges.append([y, c, w])

    at = {s: 1 + len(patterns) + i for i, s in enumerate(names)}
    for i, (sources, words) in enumerate(patterns, 1):
        for copy in range(1, max_repeats + 1):
            connect(0, i, words, copy)
        for s in sorted(sources & set(names), key=str):
            connect(i, at[s], words * max_repeats, 0)
    for s in names:
        connect(at[s], end, round(targets[s]), 0)
    potential = [0] * (end + 1)
    while True:
        far = [float("inf")] * (end + 1)
        far[0], via, queue = 0, [-1] * (end + 1), [(0, 0)]
        while queue:
            d, x = heapq.heappop(queue)
            if d > far[x]:
                continue
            for e in out[x]:
                y, capacity, cost = edges[e]
                if capacity > 0 and (new := d + cost + potential[x] - potential[y]) < far[y]:
                    far[y], via[y] = new, e
                    heapq.heappush(queue, (new, y))
        if via[end] < 0:
            break
        potential = [p + (f if f < float("inf") else 0) for p, f in zip(potential, far)]
        path, x = [], end
        while x:
            path.append(via[x])
            x = edges[via[x] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    # What flowed into a pattern stands on its edges back to the start.
    return [sum(edges[e][1] for e in out[i] if edges[e][0] == 0) for i in range(1, len(patterns) + 1)]


def _fill(sizes: Mapping[int, int], share: float, rest: int, small: int) -> list[int]:
    """Keys of the large documents to take, given each one's size.

    Their sum is the one nearest to ``share``, their part of the ``rest`` words
    wanted, from which other documents, of ``small`` words together, best make up
    the difference. Sums are told apart to about a millionth of all large documents.
    """
    unit = max(1, sum(sizes.values()) >> 20)
    cells = {key: round(size / unit) for key, size in sizes.items()}
    reached = [1]  # bit n is set if some of the documents so far have n units together
    for n in cells.values():
        reached.append(reached[-1] | reached[-1] << n)
    middle = int(share / unit)
    below = (reached[-1] & (2 << middle) - 1).bit_length() - 1
    above = reached[-1] >> middle + 1
    sums = [below, middle + (above & -above).bit_length()] if above else [below]

    def miss(n: int) -> tuple[float, float]:
        return max(n * unit - rest, rest - small - n * unit, 0), abs(n * unit - share)

    left, keys = min(sums, key=miss), []
    for before, key in zip(reached[-2::-1], reversed(cells)):
        if not before >> left & 1:
            keys.append(key)
            left -= cells[key]
    return keys


def choose_copies(rows: DataFrame, amounts: Sequence[tuple[list, int, int]]) -> list[tuple]:
    """Turn amounts of words into a rule by which each document tells its number of copies.

    ``rows`` has ``sources``, ``size`` and ``key`` (a seeded hash); ``amounts``
    has each pattern's sources, its words and the words to take. Returns, for
    each pattern: sources, copies of every document, size above which documents
    are large, the keys of the large documents that get one more copy, and the
    last key of the other documents that do. Few large documents exist, so they are placed first and
    the small ones make up the difference. The driver sees those documents'
    sizes and one sum for each pattern and bucket of keys.
    """
    spark = rows.sparkSession
    plan = {}
    for i, (sources, words, wanted) in enumerate(amounts):
        copies = wanted // words if words else 0
        plan[i] = {
            "sources": sources,
            "copies": copies,
            "rest": wanted - copies * words,
            "large": max(1, int(words * LARGE_SHARE)),
        }
    kind = "pattern int, sources array<string>, large long"
    table = small_table(spark, [(i, p["sources"], p["large"]) for i, p in plan.items()], kind)
    tagged = rows.join(F.broadcast(table), rows["sources"].eqNullSafe(table["sources"])).select(
        "pattern", "size", "key", (F.col("size") > F.col("large")).alias("is_large")
    )
    by_pattern: dict[int, dict[int, int]] = {i: {} for i in plan}
    for r in tagged.filter("is_large").orderBy("pattern", "key").collect():
        sizes = by_pattern[r["pattern"]]
        sizes[r["key"]] = sizes.get(r["key"], 0) + r["size"]
    for i, p in plan.items():
        sizes, words = by_pattern[i], amounts[i][1]
        large = sum(sizes.values())
        p["keys"] = _fill(sizes, p["rest"] * large / words if words else 0, p["rest"], words - large)
        p["rest"] -= sum(sizes[k] for k in p["keys"])
    small = tagged.filter("not is_large and size > 0").withColumn(
        "bucket", F.shiftright("key", 52).cast("int")
    )
    sums: dict[int, list] = {i: [] for i in plan}
    for r in small.groupBy("pattern", "bucket").agg(F.sum("size").alias("size")).orderBy("pattern", "bucket").collect():
        sums[r["pattern"]].append(r)
    edge = []
    for i, p in plan.items():
        p["last"] = None
        for r in sums[i]:
            if p["rest"] < r["size"]:
                edge.append((i, r["bucket"], float(p["rest"])))
                break
            p["rest"] -= r["size"]
            p["last"] = (r["bucket"] << 52) | ((1 << 52) - 1)
    # In the bucket where the sum is reached, the documents themselves are added up.
    if edge:
        edges = small_table(spark, edge, "pattern int, bucket int, rest double")
        summed = small.join(F.broadcast(edges), ["pattern", "bucket"]).selectExpr(
            "pattern", "key", "rest", "sum(size) over (partition by pattern order by key) - size / 2 as middle"
        )
        for r in summed.filter("middle <= rest").groupBy("pattern").agg(F.max("key").alias("key")).collect():
            plan[r["pattern"]]["last"] = r["key"]
    return [(p["sources"], p["copies"], p["large"], p["keys"], p["last"]) for p in plan.values()]


def mix_documents(
    docs: DataFrame,
    sources: Column,
    targets,
    max_repeats: int = 2,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Add ``mix_sources``, ``mix_size`` (words) and ``mix_copies`` (0 to ``max_repeats``) to each document.

    ``sources`` gives the array of sources a document belongs to (null counts
    as no source), ``targets`` is a function from {source: words} to
    {source: words wanted}. The same rows, targets and seed give the same mix.
    Documents without words get as many copies as all of their pattern. A table without rows stays
    empty. Repeated rows are taken or left together. One row for each pattern reaches the driver.
    """
    members = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    tagged = docs.withColumns(
        {
            "mix_sources": members,
            "mix_size": word_count(F.col(text)),
            "mix_key": F.xxhash64(F.lit(seed), F.col("doc_id"), F.col(text)),
        }
    )
    rows = materialize(
        tagged.select(
            F.col("mix_sources").alias("sources"), F.col("mix_size").alias("size"), F.col("mix_key").alias("key")
        ),
        "mix-rows",
    )
    patterns = [(r["sources"], r["size"]) for r in rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()]
    patterns.sort(key=lambda p: [(s is None, s or "") for s in p[0]])
    sizes: dict[str | None, int] = {}
    for names, words in patterns:
        for s in names:
            sizes[s] = sizes.get(s, 0) + words
    taken = route_words([(frozenset(n), w) for n, w in patterns], targets(sizes), max_repeats)
    rule = small_table(
        docs.sparkSession,
        choose_copies(rows, [(n, w, t) for (n, w), t in zip(patterns, taken)]),
        "r_sources array<string>, r_copies long, r_large long, r_keys array<long>, r_last long",
    )
    more = F.when(F.col("mix_size") > F.col("r_large"), F.array_contains("r_keys", F.col("mix_key"))).otherwise(
        F.col("mix_key") <= F.col("r_last")
    )
    copies = F.col("r_copies") + F.coalesce(more, F.lit(False)).cast("long")
    return (
        tagged.join(F.broadcast(rule), tagged["mix_sources"].eqNullSafe(rule["r_sources"]))
        .withColumn("mix_copies", F.least(copies, F.lit(max_repeats)).cast("int"))
        .drop("mix_key", "r_sources", "r_copies", "r_large", "r_keys", "r_last")
    )


def weighted_targets(sizes: Mapping[str | None, int], share: float = 1.5, cap: float = 2.0) -> dict[str | None, float]:
    """Targets of ``share`` times all words; sources weigh 3, 1, 2, repeating, in code-point order, null last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    return capped_targets(sizes, weights, share * sum(sizes.values()), cap)


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text", "source")
    wanted: list[tuple] = []

    def targets(sizes):
        found = weighted_targets(sizes)
        wanted.extend((s, sizes[s], found[s]) for s in sizes)
        return found

    mixed = mix_documents(docs, F.array("source"), targets)
    table = small_table(spark, wanted, "name string, source_size long, target double")
    return mixed.join(F.broadcast(table), mixed["source"].eqNullSafe(table["name"])).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        "source_size",
        "target",
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )
