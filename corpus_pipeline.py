"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm import decontamination, mixing, quality, shards, similar_sets
from brandpulse.session import table_path
from brandpulse.sources.sinks import materialize

LEAST_ITEM_WORDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier takes for bad ones."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    model = quality.train(docs, labels)
    return quality.score_quality(docs, model).filter("quality_score >= 0.5").drop("quality_score")


def _one_of_similar_texts(docs: DataFrame) -> DataFrame:
    """As ``keep_one_of_similar``, for rows that ``doc_id`` doesn't tell apart: groups texts by their hashes."""
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = similar_sets.similar_components(docs.select(F.xxhash64("text").alias("doc_id"), "text"))
    groups = groups.withColumnRenamed("doc_id", "text_hash").distinct()
    rows = named.join(groups, "text_hash").withColumn("of", F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    first = rows.filter("n_shingles > 0").groupBy("component_id").agg(F.min("of").alias("of")).select("of")
    # Texts without words aren't copies of one another.
    kept = first.unionByName(rows.filter("n_shingles = 0").select("of")).distinct()
    kept = kept.select(F.col("of.doc_id").alias("kept_id"), F.col("of.text_hash").alias("kept_hash"))
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, one without an id only if none has one.

    Of repeated rows with one id and text, one stays.
    """
    if not docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return _one_of_similar_texts(docs)
    groups = similar_sets.similar_components(docs)
    return docs.join(groups.filter("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark.

    Items of fewer than ``LEAST_ITEM_WORDS`` words stand in many texts by chance; they drop nothing and are
    listed in the stored table ``benchmark-items-left-out``.
    """
    benchmark = decontamination.item_sizes(spark.read.parquet(table_path(source_dir, "benchmark")))
    short = F.col("item_words") < LEAST_ITEM_WORDS
    materialize(benchmark.filter(short), "benchmark-items-left-out")
    benchmark = benchmark.filter(~short)
    # Whether a text holds a passage depends on the text alone, while ids may be missing or repeated.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontamination.find_benchmark_passages(texts, benchmark).select(F.col("doc_id").alias("text_hash"))
    leaks = materialize(found.distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_hash"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target; a repeated document has a row for each copy."""
    mixed = mixing.mix_documents(docs, F.array("source"), mixing.weighted_targets).filter("mix_copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give every row its ``shard`` of about 32 MB of text, its ``slot`` there in a random order, and the number of its ``copy``."""
    placed = shards.shard_documents(docs, target_bytes=32 << 20, seed=1).select("doc_id", "text_hash", "shard", "slot", "copy")
    # Copies of a row have one text: it moves once and meets all their places.
    texts = docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit("")))).dropDuplicates(["doc_id", "text_hash"])
    same = texts["doc_id"].eqNullSafe(placed["doc_id"]) & (texts["text_hash"] == placed["text_hash"])
    return texts.join(placed, same).select(*[texts[c] for c in docs.columns], "shard", "slot", "copy")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored in the shared folder."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
