"""Packing documents into training sequences of fixed length with little padding.

Texts are cut into pieces of at most one sequence.  The histogram of piece
lengths, one number per possible length, is packed on the driver: lengths go
longest first, each into the currently shortest packs.  The result is a short
list of packing patterns with counts, which pieces join by their rank within
their length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrflow.llm.memory import lean
from ctrflow.llm.storage import stored, tokenizer_file
from ctrflow.llm.subwords import text_encoder
from ctrflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Pieces of one length are ranked in groups of about this many rows.
RANK_GROUP = 200_000

#: Words that a worker remembers with their ids; few, as idle workers keep them while sequences are put together.
WORDS_KEPT = 200_000


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths that share a sequence) and how many sequences follow each.

    As many packs as the total needs are opened at once; a length that fits into
    none of them opens more.  Every pack takes the next piece while it is the
    shortest, so packs fill evenly and the short pieces, placed last, level them.
    """
    patterns = [((capacity,), counts[capacity])] if counts.get(capacity) else []
    rest = {length: n for length, n in counts.items() if length < capacity}
    needed = -(-sum(length * n for length, n in rest.items()) // capacity)
    packs = [(0, (), needed)] if needed else []  # (filled, lengths, packs like this), shortest first
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            if not packs or packs[0][0] + length > capacity:
                fitting = capacity // length
                heapq.heappush(packs, (0, (), -(-left // fitting)))
            filled, lengths, alike = heapq.heappop(packs)
            taken = min(left, alike)
            if alike > taken:
                heapq.heappush(packs, (filled, lengths, alike - taken))
            heapq.heappush(packs, (filled + length, (*lengths, length), taken))
            left -= taken
    return patterns + [(lengths, n) for _, lengths, n in sorted(packs) if lengths]


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                    id_column: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Each text's ids (null: only the end id) in pieces of at most ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer, WORDS_KEPT), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, starts, sizes, totals, checks, packed = [], [], [], [], [], []
            for row, t in enumerate(batch["text"]):
                ids = encoder.packed(t.as_py() or "") + end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start: start + 4 * capacity]
                    rows.append(row)
                    starts.append(start // 4)
                    sizes.append(len(piece) // 4)
                    totals.append(len(ids) // 4)
                    checks.append(crc32(piece))
                    packed.append(piece if with_ids else None)
            columns = [batch["id"].take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (
                starts, sizes, checks, totals)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType)]
                          + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")]
                          + [T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(lean(cut), schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (a stored table with ``length``) with ``sequence_id`` and ``offset`` in that sequence."""
    spark = pieces.sparkSession
    total = pieces.count()
    group = F.pmod(F.xxhash64(*[c for c in pieces.columns if c != "ids"]), F.lit(total // RANK_GROUP + 1))
    pieces = pieces.withColumn("_group", group)
    sizes = stored(pieces.groupBy("length", "_group").count(), "piece-lengths")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    places, sequence = [], 0  # per pattern and slot: which ranks of the length go where
    placed = dict.fromkeys(counts, 0)
    for lengths, n in pack_histogram(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, placed[length], placed[length] + n, sequence - placed[length], offset))
            placed[length] += n
            offset += length
        sequence += n
    places = spark.createDataFrame(places, "length bigint, _from bigint, _to bigint, _shift bigint, offset bigint")

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(*[c for c in pieces.columns if c not in ("ids", "_group")])
    ranked = (pieces.withColumn("_row", F.row_number().over(within) - 1).join(offsets, ["length", "_group"])
              .withColumn("_rank", F.col("_row") + F.col("_before")))
    found = (ranked["length"] == places["length"]) & ranked["_rank"].between(places["_from"], places["_to"] - 1)
    return (ranked.join(F.broadcast(places), found)  # bounded by the sequence length, not by the data
            .select(*[ranked[c] for c in pieces.columns if c != "_group"],
                    (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, each ended by id 1, packed into sequences of 2048 tokens: one row per piece."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = cut_into_pieces(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1).drop("ids")
    return pack_pieces(stored(pieces, "pieces"))
