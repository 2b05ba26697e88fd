"""Counting tokens with a cache of counts by content.

A cache table holds the token count of every content seen before, by the digest
of the normalised text and of the tokenizer. Only texts that it lacks are
encoded, each distinct one once, and their counts are appended.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.tokenizing import encoder, version
from brandpulse.llm.words import slices
from brandpulse.session import new_run_id, shared_dir, table_path

MAX_TOKENS = 512


def count_tokens(
    docs: DataFrame,
    tokenizer: bytes,
    cache_dir: str,
    text: str = "text",
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Add ``n_tokens`` to ``docs`` (a column of that name is replaced).

    ``tokenizer`` is the content of a tokenizer file. A null text counts as
    empty. ``normalise`` may map texts that surely have the same count to one
    text. Rows of ``docs`` are kept as they are, repeated ones too. Counts are
    written to ``cache_dir`` before the result is computed; runs that add the same content at once do
    no harm, as equal keys have equal counts.
    """
    spark = docs.sparkSession
    path = f"{cache_dir}/tokenizer={version(tokenizer)}"
    schema = "content binary, n_tokens long"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    content = normalise(F.coalesce(F.col(text), F.lit("")))
    digest = F.unhex(F.sha2(content, 256))
    known = spark.read.schema(schema).parquet(path)
    missing = (
        docs.select(digest.alias("content"), content.alias("text"))
        .groupBy("content")
        .agg(F.first("text").alias("text"))
        .join(known, "content", "left_anti")
    )
    data = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                counts = encoder(data.value).count(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    missing.mapInArrow(encode, schema).write.mode("append").parquet(path)
    counts = spark.read.schema(schema).parquet(path).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    # Columns go by their place, so that none of them clashes with those of the counts.
    kept = {f"c{i}": c for i, c in enumerate(docs.columns) if c != "n_tokens"}
    keyed = docs.select(*[F.col(f"`{c}`").alias(place) for place, c in kept.items()], digest.alias("content"))
    return keyed.join(counts, "content").select(*[F.col(place).alias(c) for place, c in kept.items()], "n_tokens")


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, cache_dir: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's ``MAX_TOKENS``.

    ``cache_dir`` keeps counts for later runs; without it, the run starts with an empty cache.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as f:
        tokenizer = f.read()
    docs = spark.read.parquet(table_path(source_dir, "documents")).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = count_tokens(docs, tokenizer, cache_dir or f"{shared_dir(spark)}/token-counts-{new_run_id()}")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
