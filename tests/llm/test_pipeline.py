"""The stages together, and odd tables in single ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from brandpulse.llm import decontamination, token_counts


def test_every_copy_has_its_text_and_its_own_slot(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed = corpus_pipeline.run(spark, folder)
    assert placed.columns == [*docs.columns, "shard", "slot", "copy"]
    rows = placed.collect()
    assert rows and len({(r.doc_id, r.copy) for r in rows}) == len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert max(r.copy for r in rows) == 2
    given = {r.doc_id: r.text for r in docs.collect()}
    assert all(given[r.doc_id] == r.text for r in rows)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_copies_lie_apart_in_their_shard(spark):
    """Made-up rows without ids and with repeated ones keep their number and texts."""
    rows = [(None, "no id", "a"), (None, None, "b")] * 3 + [(i, f"text {i}", None) for i in range(200) for _ in range(2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    placed = corpus_pipeline.assign_shards(spark, table, "").orderBy("shard", "slot").collect()
    assert sorted(((r.doc_id, r.text) for r in placed), key=str) == sorted((r[:2] for r in rows), key=str)
    assert sum(a.doc_id == b.doc_id for a, b in zip(placed, placed[1:])) < 20


def test_tiny_benchmark_items_drop_nothing(spark, tmp_path):
    """The items are made up: one word, one of seven words, and one that is long enough."""
    whole = "which of the two rivers is the longer one"
    items = [(1, "gravity"), (2, "what is the name of the river"), (3, whole), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "gravity wins"), (2, "So what is the name of the river?"), (3, f"asked: {whole}"), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_leaks(spark, table, str(tmp_path)).collect()) == [1, 2, 4]


def test_items_that_begin_alike_match_as_one_by_one(spark):
    """Two hundred made-up questions with one beginning and a few changed words, against a search for each alone."""
    items = [(i, f"which of the following is the number {i} in the list of all {i % 7} lists that were made here today") for i in range(200)]
    docs = [(i, text.replace("following", "named") if i % 3 else text) for i, text in items[::5]]
    docs.append((999, "which of the following " * 50))
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    pairs = {(r.doc_id, r.item_id): r.distance for r in found.collect()}

    expected = {}
    for item, text in items:
        words = text.split()
        for doc, other in docs[:-1]:
            # The item against every part of the text.
            row = list(range(len(words) + 1))
            best = row[-1]
            for word in other.split():
                before, row[0] = row[0], 0
                for j, y in enumerate(words, 1):
                    before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (word != y))
                best = min(best, row[-1])
            if best <= int(len(words) * decontamination.ERROR_SHARE):
                expected[doc, item] = best
    assert pairs == expected and len(pairs) > len(docs)


def test_columns_that_clash_with_the_counts(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        data = f.read()
    table = spark.createDataFrame([("a", "one two", 7), (None, None, 8)], "content string, text string, n_tokens int").withColumn("_content", F.lit(1))
    rows = token_counts.count_tokens(table, data, str(tmp_path)).orderBy("content").collect()
    assert [tuple(r) for r in rows] == [(None, None, 1, 0), ("a", "one two", 1, 2)]
