"""Text preparation operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brandpulse.llm import decontamination, id_coder, mixing, shards, similar_sets, token_counts, token_files, tokenizing, url_rules
from brandpulse.llm.words import shingle_sets

WORDS = ["sun", "tree", "road", "Blue", "cat", "runs", "over", "old", "hill", "far", "way", "stone"]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with near copies, a null, an empty one, a blank one and a long word."""
    pick = random.Random(3)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 60))) for _ in range(40)]
    texts += [t + " end" for t in texts[:10]] + texts[:5] + [None, "", " \n", "x" * 5000]
    rows = [(i, t, ["a", "b", None][i % 3], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long").withColumn("lang", F.lit("en"))


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_match_all_pairs(docs):
    rows = {r["doc_id"]: _shingles(r["text"]) for r in docs.collect()}
    root = {i: i for i in rows}
    for _ in rows:
        for a, s in rows.items():
            for b, t in rows.items():
                if s and t and 100 * len(s & t) >= 75 * len(s | t):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets.similar_components(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in rows.items()}


def test_a_large_group_of_near_copies_is_one_component(spark):
    """Copies that each lack other words are linked through several hubs, not to one alone."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*words[: 60 - pick.randint(0, 8)], *words[60 + pick.randint(0, 8) :]])) for i in range(150)]
    sets = {i: _shingles(t) for i, t in rows}
    reached, todo = {0}, [0]
    while todo:
        s = sets[todo.pop()]
        new = [i for i, t in sets.items() if i not in reached and 100 * len(s & t) >= 75 * len(s | t)]
        reached.update(new)
        todo += new
    found = similar_sets.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found if r["component_id"] == 0} == reached


def test_a_shared_passage_links_no_other_texts(spark):
    """Texts that differ but for a passage of a fifth of their length yield no pairs of it, though hundreds hold it."""
    pick = random.Random(7)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, " ".join([*(f"{pick.random()}" for _ in range(100)), passage, *(f"{pick.random()}" for _ in range(60))])) for i in range(400)]
    rows += [(1000 + i, text + " end") for i, text in rows[:20]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = similar_sets._token_classes(docs)
    tokens, starts = shingle_sets(pa.array([text for _, text in rows]))
    for order in range(len(similar_sets.ORDERS)):
        chosen, owner = similar_sets.prefix_tokens(tokens, starts, order, classes)
        assert max(np.unique(chosen, return_counts=True)[1]) <= 2
    found = {r["doc_id"]: r["component_id"] for r in similar_sets.similar_components(docs).collect()}
    assert found == {i: i % 1000 for i, _ in rows}


def test_pairs_that_meet_too_late_are_no_candidates(spark):
    """Sets of 100 that meet first where 85 tokens are left can't share three quarters; with 86 left they can."""
    shared = spark.createDataFrame(
        [(7, 85, 1, 1), (7, 100, 2, 2), (8, 86, 3, 3), (8, 100, 4, 4)], "token long, left int, doc long, root long"
    )
    sketches = spark.createDataFrame([(i, 100, [0] * similar_sets.SKETCH) for i in range(1, 5)], "doc long, n long, sketch array<long>")
    found = similar_sets._pairs_between(shared, sketches, 75).collect()
    assert [tuple(r) for r in found] == [(3, 4)]


def test_tree_splits_at_weighted_medians(spark):
    """Shards weigh nearly the same, also where most rows share one value."""
    rows = [(i, 1 + i % 3, i * 37 % shards.TIE_BINS, 0.0 if i % 4 else float(i), 1.0) for i in range(4000)]
    table = spark.createDataFrame(rows, "id long, weight long, tie int, x double, y double")
    placed = shards.kd_shards(table, ["x", "y"], 5).groupBy("shard").agg(F.sum("weight").alias("weight")).collect()
    assert sorted(r["shard"] for r in placed) == list(range(5))
    assert all(abs(r["weight"] - 8000 / 5) < 40 for r in placed)


@pytest.mark.parametrize("largest", [1, 49_000, 200_000, (1 << 31) - 1])
def test_ids_survive_the_coder(largest):
    ids = np.random.default_rng(1).zipf(1.3, 5000) % (largest + 1)
    ids[3000:3500] = ids[:500]
    ids[4000:] = largest
    blocks = id_coder.encode_ids(ids)
    assert (id_coder.decode_ids(blocks, len(ids)) == ids).all()
    damaged = bytearray(blocks[0])
    damaged[20] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode_ids([bytes(damaged)], 10)


def test_tokens_match_the_library(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as f:
        data = f.read()
    texts = [(r["doc_id"], r["text"] or "") for r in docs.orderBy("doc_id").collect()]
    library = Tokenizer.from_file(path)
    expected = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts}
    for _ in range(2):  # the second time from the cache
        counts = token_counts.count_tokens(docs, data, str(tmp_path / "cache")).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in counts} == {i: len(x) for i, x in expected.items()}
    token_files.write_token_table(docs, data, str(tmp_path / "tokens"))
    stored = token_files.read_token_table(spark, str(tmp_path / "tokens")).collect()
    assert {r["doc_id"]: r["ids"] for r in stored} == {i: [*x, 1] for i, x in expected.items()}
    rows, start = [], 0
    for doc_id, ids in expected.items():
        rows.append((doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes())))
        start += len(ids) + 1
    assert sorted(map(tuple, token_files.token_checksums(spark, str(tmp_path / "tokens")).collect())) == rows


def test_parts_give_the_ids_of_the_whole_text():
    """Also around characters that only some take for white space."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        coder = tokenizing.TextEncoder(f.read())
    assert coder.by_parts
    spaces = ["\x1c", "\x1f", "\x85", "\xa0", "\u2003", "\u3000", "\x0b", " ", "  ", "\t", "\n"]
    texts = [f"!{a}{b}?{b} go{a}" for a in spaces for b in spaces] + ["!\x1c?"]
    whole = coder._whole(texts)
    assert [e.tolist() for e in coder.encode(texts)] == [e.tolist() for e in whole]
    assert coder.count(texts) == [len(e) for e in whole]


def test_passage_with_a_changed_word_is_found(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, "so, One two three FOUR five six seven eight nine zehn eleven twelve!"), (2, "one two three four"), (3, None)]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    ).collect()
    assert [(r["doc_id"], r["item_id"], r["distance"], r["start"]) for r in found] == [(1, 7, 1, 4)]


def test_short_items_and_items_without_spaces_are_found(spark):
    """The questions are made up for the test."""
    items = [(1, "Who wrote Faust?"), (2, "Gravity"), (3, "日本の首都はどこにありますか。"), (4, "when did the old bridge fall"), (5, " ?")]
    rows = [
        (1, "asked: who WROTE Faust, and why"),
        (2, "who wrote the Faust"),
        (3, "gravity wins; gravity"),
        (4, "質問:日本の首都は、どこに有りますか?東京です"),
        (5, "When did the old bridge fall?"),
        (6, "when did the new bridge fall"),
        (7, "首都はどこ"),
    ]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in found) == [(1, 1, 0), (3, 2, 0), (4, 3, 1), (5, 4, 0)]
    place = next((r["start"], r["end"]) for r in found if r["doc_id"] == 4)
    assert rows[3][1].encode()[slice(*place)].decode() == "日本の首都は、どこに有りますか"


def test_longest_rule_wins(spark):
    urls = ["http://A.example.org/es/1?x", "https://b.org/", "http://example.com/de/", "nothing", None, "http://x.net"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    none = (None, "allow")
    assert found == {0: ("example.org/es/", "block"), 1: ("org/", "allow"), 2: ("com/de/", "block"), 3: none, 4: none, 5: none}


def test_mix_repeats_and_shards_have_no_gaps(docs):
    mixed = mixing.mix_documents(docs, F.array("source"), mixing.weighted_targets).collect()
    assert len(mixed) == docs.count() and {r["mix_copies"] for r in mixed} <= {0, 1, 2}
    placed = shards.shard_documents(docs, shards=3).collect()
    assert len(placed) == docs.count()
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(("sizes", "wanted", "taken"), [
    ([1000], 950, 1000),
    ([1000], 1950, 2000),
    ([1000], 450, 0),
    ([600, 600, 600], 1100, 1200),
    ([700, 500, 400, 300], 1200, 1200),
    ([1000] + [5] * 200, 1100, 1100),
])
def test_few_long_documents_come_nearest_to_the_target(spark, sizes, wanted, taken):
    rows = [(i, "word " * n) for i, n in enumerate(sizes)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    mixed = mixing.mix_documents(table, F.array(F.lit("a")), lambda _: {"a": float(wanted)})
    assert abs(mixed.agg(F.sum(F.col("mix_size") * F.col("mix_copies"))).first()[0] - taken) <= 5


def test_flow_prefers_fresh_words():
    patterns = [(frozenset("a"), 100), (frozenset("ab"), 100)]
    assert mixing.route_words(patterns, {"a": 100.0, "b": 100.0}, 2) == [100, 100]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert similar_sets.similar_components(none).count() == 0
    assert shards.shard_documents(none, shards=4).count() == 0
    assert mixing.mix_documents(none, F.array("source"), mixing.weighted_targets).count() == 0


def test_copies_and_leaks_go_whatever_their_ids(spark, tmp_path):
    """Missing and repeated ids neither keep copies nor take other texts along; all texts are made up."""
    pick = random.Random(7)
    first, second, third = (" ".join(pick.choices(WORDS, k=60)) for _ in range(3))
    question = "which of the nine bridges over the river was built before the great fire"
    rows = [
        (1, first), (None, first + " end"), (None, first), (2, second), (2, second), (2, first), (None, third),
        (3, ""), (4, ""), (4, None), (5, f"{third[::-1]} {question}"), (None, f"so: {question}"), (5, "a note"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted([r for i, r in enumerate(rows) if i not in (1, 2, 4, 5)], key=str)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [tuple(r) for r in corpus_pipeline.drop_leaks(spark, table, str(tmp_path)).collect()]
    assert sorted(clean, key=str) == sorted([r for r in rows if question not in (r[1] or "")], key=str)


def test_names_with_one_beginning_are_told_apart(spark):
    names = ["common_crawl_a", "common_crawl_b", "", None]
    rows = spark.createDataFrame([(n,) for n in names * 2], "name string")
    places = [r[0] for r in rows.select(shards.text_as_number(F.col("name"))).collect()]
    assert places[:4] == places[4:] and len(set(places)) == 4
