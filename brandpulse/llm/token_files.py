"""Storing documents as compressed token ids, and reading them back.

A token table is a Parquet folder with one row for each chunk of whole documents,
in ascending ``doc_id`` order: the documents' ids and lengths, the position of the
chunk's first token, and the compressed blocks. Spark's commit protocol
writes it, so a lost executor leaves no partial chunk.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from brandpulse.llm.id_coder import decode_ids, encode_ids
from brandpulse.llm.tokenizing import encoder
from brandpulse.llm.words import slices
from brandpulse.session import new_run_id, shared_dir, table_path
from brandpulse.sources.sinks import materialize

END_ID = 1
#: Text bytes whose tokens make one chunk; a longer document is a chunk of its own.
CHUNK_BYTES = 4 << 20


def write_token_table(docs: DataFrame, tokenizer: bytes, path: str, text: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` to it and write all ids to a new token table.

    A null text counts as empty, so it has the end id only. Rows with a null
    ``doc_id`` come first; rows with equal ids follow each other in any order. An empty table makes an empty token table.
    """
    spark = docs.sparkSession
    data = spark.sparkContext.broadcast(tokenizer)
    id_type = docs.schema["doc_id"].dataType
    names = ["doc_ids", "lengths", "n_ids", "blocks"]
    closing = np.array([end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"], CHUNK_BYTES, 1 << 20):
                part = batch.slice(start, end - start)
                ids = encoder(data.value).encode(part["text"].to_pylist())
                lengths = [len(i) + 1 for i in ids]
                joined = np.concatenate([x for i in ids for x in (i, closing)])
                one = [
                    pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["doc_id"]),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([len(joined)], pa.int64()),
                    pa.array([encode_ids(joined)], pa.list_(pa.binary())),
                ]
                yield pa.RecordBatch.from_arrays(one, names)

    chunks = materialize(
        docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            encode, f"doc_ids array<{id_type.simpleString()}>, lengths array<long>, n_ids long, blocks array<binary>"
        )
        .withColumn("place", F.struct(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))),
        "token-chunks",
    )
    # One narrow row for each chunk tells where its tokens start.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select("place", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    chunks.join(starts, "place").drop("place").write.parquet(path)


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, int]]:
    """For each chunk its documents, where the ids of each begin and end, all ids, and the tokens before the chunk."""
    for batch in batches:
        for row in range(batch.num_rows):
            offsets = np.concatenate([[0], np.cumsum(batch["lengths"][row].values.to_numpy())]).astype(np.int64)
            ids = decode_ids(batch["blocks"][row].as_py(), int(offsets[-1]))
            yield batch["doc_ids"][row].values, offsets, ids, batch["start"][row].as_py()


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: ``doc_id``, ``start`` (tokens of all before it) and ``ids``."""
    table = spark.read.parquet(path)
    id_type = table.schema["doc_ids"].dataType.elementType
    kind = to_arrow_type(id_type)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, ids, start in _stored(batches):
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            columns = [doc_ids.cast(kind), pa.array(offsets[:-1] + start), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return table.mapInArrow(decode, f"doc_id {id_type.simpleString()}, start long, ids array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table with the number and the checksum of its stored ids.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian
    32-bit numbers. The ids are read back and checked in the same task, so that none of them moves.
    """
    table = spark.read.parquet(path)
    id_type = table.schema["doc_ids"].dataType.elementType
    kind = to_arrow_type(id_type)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, ids, start in _stored(batches):
            values = ids.astype("<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            columns = [doc_ids.cast(kind), *(pa.array(x, pa.int64()) for x in (offsets[:-1] + start, np.diff(offsets), sums))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return table.mapInArrow(check, f"doc_id {id_type.simpleString()}, start long, n_tokens long, ids_crc32 long")


def document_tokens(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Store all documents as a token table and list what it holds."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), "rb") as f:
        tokenizer = f.read()
    path = f"{out_dir or shared_dir(spark)}/tokens-{new_run_id()}"
    write_token_table(spark.read.parquet(table_path(source_dir, "documents")), tokenizer, path)
    return token_checksums(spark, path)
