"""Short codes for vectors: a codebook per part of the vector, fitted by ball k-means.

Vectors become integers and are cut into equal parts; each part's code is the number of
its codebook's nearest entry.  The parts of an entry form a ball.  Only entries less than
two radii away from it can take a part over (its neighbours).  A part nearer to its entry
than half the way to the closest neighbour lies in the stable core and stays without a
comparison; other parts lie in rings, each of which names the nearest neighbours that come
into question.  All comparisons are exact, with ties to the lower number.

Vectors stay in Spark's partitions.  Only codebooks, whose size does not depend on the
number of vectors, and their sums pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.storage import stored
from ctrflow.operators.joins import lookup_join
from ctrflow.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Components must be smaller, so that all squared distances are exact.
LARGEST = 65_536
#: Neighbours that parts of an inner, a middle and an outer ring are compared with, at most.
RING_WIDTHS = (4, 16, ENTRIES)

INTEGERS = "vec_id bigint, label string, components binary"


def _integers(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, components) of the vectors that hold finite numbers only."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["vector"]
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            kept = np.flatnonzero((sizes > 0) & (bad[ends] == bad[ends - sizes]))
            numbers = np.floor(np.where(np.isfinite(values), values, 0) * SCALE)
            if len(numbers) and np.abs(numbers).max() >= LARGEST * SCALE:
                raise ValueError(f"a component is {LARGEST} or larger")
            data = [numbers[ends[i] - sizes[i]: ends[i]].astype("<i4").tobytes() for i in kept]
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(kept)), batch["label"].take(pa.array(kept)),
                                              pa.array(data, pa.binary())], ["vec_id", "label", "components"])
    return vectors.mapInArrow(convert, INTEGERS)


def nearest_entries(parts: np.ndarray, homes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each row's nearest entry, given any entry as its home.  All are whole numbers."""
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
    np.fill_diagonal(gaps, -1)
    near = np.argsort(gaps, axis=1, kind="stable")[:, 1:]  # the entry itself comes first
    found, best = homes.copy(), ((parts - entries[homes]) ** 2).sum(1)
    order = np.argsort(homes, kind="stable")
    bounds = np.searchsorted(homes[order], np.arange(len(entries) + 1))
    for home in np.flatnonzero(np.diff(bounds)):
        ball = order[bounds[home]: bounds[home + 1]]
        reach = 4 * best[ball]  # an entry can be as near only if its gap is at most twice the distance
        away = gaps[home, near[home]]
        neighbours = near[home, : np.searchsorted(away, reach.max(), "right")]
        ring = np.searchsorted(away[: len(neighbours)], reach, "right")
        inner = 0
        for width in RING_WIDTHS:
            some, asked = ball[(ring > inner) & (ring <= width)], neighbours[:width]
            inner = width
            if len(some):
                asked = np.sort(np.append(asked, home))  # so that the first minimum has the lowest number
                apart = (entries[asked] ** 2).sum(1) - 2 * (parts[some] @ entries[asked].T)
                first = apart.argmin(1)
                found[some] = asked[first]
                best[some] = apart[np.arange(len(some)), first] + (parts[some] ** 2).sum(1)
    return found, best


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    data = np.frombuffer(b"".join(batch["components"].to_pylist()), "<i4")
    if len(data) != batch.num_rows * PARTS * width:
        raise ValueError("vectors differ in length")
    return data.reshape(batch.num_rows, PARTS, width).astype(np.float64)


def _codes(batch: pa.RecordBatch, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The batch's parts, codes and squared distances, from the codes that it brings, or else the first entry."""
    rows = _rows(batch, codebooks.shape[2])
    codes = (np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int64)
             if "code" in batch.schema.names else np.zeros((len(rows), PARTS), np.int64))
    found = [nearest_entries(np.ascontiguousarray(rows[:, p]), codes[:, p], codebooks[p]) for p in range(PARTS)]
    return rows, np.stack([f for f, _ in found], 1), np.stack([d for _, d in found], 1)


def _with_codes(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [c.tobytes() for c in _codes(batch, codebooks)[1].astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", "label", "components")), pa.array(codes, pa.binary())],
                                             ["vec_id", "label", "components", "code"])
    return vectors.mapInArrow(assign, f"{INTEGERS}, code binary")


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the rounded-down mean of its parts; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            rows, codes, _ = _codes(batch, codebooks)
            for p in range(parts):
                total[p, :, width] += np.bincount(codes[:, p], minlength=entries)
                for k in range(width):
                    total[p, :, k] += np.bincount(codes[:, p], rows[:, p, k], entries).astype(np.int64)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for r in vectors.mapInArrow(add_up, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[r.cell] = r.total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), codebooks).astype(np.float64)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for each vector of finite numbers.

    Null and empty vectors, and those with a null or non-finite component, are left out;
    without any other there are no rows.  All vectors must be of one length, a multiple of
    ``PARTS``.  Codebooks begin with the vectors of the smallest ids; equal ids go by content,
    null ids first.  ``label_error`` adds up the errors of all vectors with the same label.
    """
    spark = vectors.sparkSession
    whole = stored(_integers(vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(label).cast("string").alias("label"),
                                            F.col(vector).alias("vector"))), "integer-vectors")
    # The ids alone are sorted first, so that few vectors are read for the codebooks.
    last = whole.select("vec_id").orderBy("vec_id").limit(ENTRIES).agg(F.max("vec_id")).first()[0]
    first = whole.filter(F.col("vec_id").isNull() | (F.col("vec_id") <= (last if last is not None else 0))).orderBy(
        "vec_id", "components").limit(ENTRIES).collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    start = np.stack([np.frombuffer(r.components, "<i4") for r in first])
    if start.shape[1] % PARTS:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {PARTS} equal parts")
    codebooks = start.reshape(len(first), PARTS, -1).transpose(1, 0, 2).astype(np.float64)

    coded = stored(_with_codes(whole, codebooks), "coded-vectors")
    for _ in range(ROUNDS):
        codebooks = _moved(coded, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, errors = _codes(batch, codebooks)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)], pa.string()),
                                              pa.array(errors.sum(1).astype(np.int64))], ["vec_id", "label", "code", "error"])

    final = stored(coded.mapInArrow(encode, "vec_id bigint, label string, code string, error bigint"), "vector-codes")
    by_label = final.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    digest = sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    return lookup_join(final, by_label, ["label"], "n", null_safe=True, spread_by="vec_id").select(
        F.col("vec_id").cast(vectors.schema[id_column].dataType).alias(id_column), "code", "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored embedding's code with its error."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
