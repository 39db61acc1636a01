"""Token-id files: every document's ids in id order, entropy-coded in independent blocks.

A token file is a folder with two Parquet tables, so that any file system Spark
reaches can hold it and a failed task never leaves half a file behind:

* ``frequencies``: how often each token id occurs in all documents;
* ``blocks``: runs of whole documents, coded by ``ctrflow.llm.rans`` with these
  frequencies.  ``shard`` and ``block`` give the order, ``start`` the number of ids
  before the block in its shard, ``checksum`` the CRC-32 of the coded payload.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrflow.llm.rans import FrequencyTable, decode_block, encode_block
from ctrflow.llm.storage import stored, tokenizer_file
from ctrflow.llm.subwords import text_encoder
from ctrflow.session import new_output_dir
from ctrflow.sources.tables import read_table

#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 18


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int | None, id_column: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """(id, n_tokens, ids) of every row; ids are little-endian, 16 bits wide where all fit, else 32."""
    id_field = docs.schema[id_column]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), [] if end_id is None else [end_id]
        for batch in batches:
            packed, sizes = [], []
            for t in batch["text"]:
                ids = np.append(encoder.ids(t.as_py() or ""), np.array(end, np.uint32))
                sizes.append(len(ids))
                wide = len(ids) and ids.max() > 0xFFFF
                packed.append(ids.astype("<u4" if wide else "<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                                             [id_column, "n_tokens", "ids"])

    schema = T.StructType([T.StructField(id_column, id_field.dataType), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(encode, schema)


def unpacked(packed: bytes, n: int) -> np.ndarray:
    """The ids of one row of ``encode_documents``."""
    return np.frombuffer(packed, "<u2" if len(packed) == 2 * n else "<u4")


def write_token_file(docs: DataFrame, tokenizer: str, path: str, end_id: int | None = None,
                     id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every text (null: empty) and write the ids in ascending id order to ``path``.

    Rows of equal id stay next to each other, null ids come first.  Only the token
    frequencies, one number per vocabulary entry, pass through the driver.
    """
    spark = docs.sparkSession
    encoded = stored(encode_documents(docs, tokenizer, end_id, id_column, text), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for n, ids in zip(batch["n_tokens"], batch["ids"]):
                found = np.bincount(unpacked(ids.as_py(), n.as_py()), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    (encoded.select("n_tokens", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
     .coalesce(1).write.parquet(f"{path}/frequencies"))
    frequencies = _frequencies(spark, path)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard = FrequencyTable(*frequencies), TaskContext.get().partitionId()
        keys, parts, size, start, number = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            payload = encode_block(np.concatenate(parts), table)
            columns = {"shard": [shard], "block": [number], "start": [start], "n_tokens": [size], "doc_ids": [keys],
                       "doc_tokens": [[len(p) for p in parts]], "payload": [payload], "checksum": [crc32(payload)]}
            return pa.RecordBatch.from_pydict(columns, schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(batch.schema.field(0).type)), ("doc_tokens", pa.list_(pa.int64())),
                ("payload", pa.binary()), ("checksum", pa.int64())])
            for key, n, ids in zip(*batch.columns):
                keys.append(key.as_py())
                parts.append(unpacked(ids.as_py(), n.as_py()))
                size += len(parts[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    keys, parts, size, start, number = [], [], 0, start + size, number + 1
        if keys:
            yield block()

    kind = docs.schema[id_column].dataType.simpleString()
    (encoded.repartitionByRange(id_column).sortWithinPartitions(id_column, "n_tokens", "ids")
     .mapInArrow(blocks, f"shard int, block int, start bigint, n_tokens bigint, doc_ids array<{kind}>, "
                         "doc_tokens array<bigint>, payload binary, checksum bigint")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def _frequencies(spark: SparkSession, path: str) -> tuple[np.ndarray, np.ndarray]:
    rows = spark.read.schema("id bigint, n bigint").parquet(f"{path}/frequencies").toArrow()
    return rows["id"].to_numpy(), rows["n"].to_numpy()


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; start counts the ids of all documents before it.

    Blocks are decoded independently; a damaged block raises an error.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard, not per block
    shards = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before")))
    frequencies = _frequencies(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(*frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                payload = row["payload"][0].as_py()
                if crc32(payload) != row["checksum"][0].as_py():
                    raise ValueError(f"block {row['block'][0]} of shard {row['shard'][0]} is damaged")
                ids, sizes = decode_block(payload, table), row["doc_tokens"][0].values.to_numpy()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"][0].values, pa.array(row["first"][0].as_py() + ends - sizes), pa.array(sizes),
                     pa.array([ids[e - n: e].astype("<u4").tobytes() for e, n in zip(ends, sizes)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("first", F.col("start") + F.col("before"))
    return placed.mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def token_file_of_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                            path: str | None = None) -> DataFrame:
    """Write the ids of all documents, each ended by id 2, and list what the file holds.

    The result, read back from the file, has each document's position, length and
    CRC-32 of its ids.
    """
    path = path or new_output_dir(spark, "token-file")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    write_token_file(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), path, end_id=2)
    return (read_token_file(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
