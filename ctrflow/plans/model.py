"""Factorization-machine training and scoring with Spark ML models.

Features arrive as arrays of buckets (binary) or of (field, index, value)
structs (weighted).  An Arrow function turns whole batches of them into sparse
vectors, without a shuffle.  The model is a
``pyspark.ml.classification.FMClassificationModel`` (intercept, linear terms, rank-4
pairwise factors).  It starts as ``FMClassifier`` starts it and takes the same steps of
gradient descent over all rows, but over blocks of rows in place of single vectors.  One
gradient per core is summed up, so that what a step sends does not grow with the rows;
only the coefficients travel to the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, DenseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.session import new_output_dir


@dataclass(frozen=True)
class FMSettings:
    """Settings of one factorization machine: intercept, linear terms, rank-4
    factors, no regularization, 20 iterations, initial factor spread 0.1."""
    factor_size: int = 4
    max_iter: int = 20
    init_std: float = 0.1
    reg_param: float = 0.0
    # Full-batch gradient descent (step / sqrt(iteration)).  Gradients are
    # averaged over all rows, so a rare bucket moves in proportion to its
    # frequency while the intercept and common buckets learn fast; adaptive
    # per-coordinate steps (adamW) overfit the rare buckets of a hashed space.
    # The step suits feature values of FEATURE_SCALE (see binary_entries).
    step_size: float = 12.0
    seed: int = 7
    # Whether features are scaled by how often they occur (see feature_scale).
    scale_by_share: bool = False


def _numbered(rows: pa.Array, used: np.ndarray, scales: np.ndarray) -> pa.StructArray:
    """``numbered_vectors`` of one batch."""
    size = max(len(used), 1)
    row = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))
    flat = rows.flatten()
    index = pc.fill_null(pc.struct_field(flat, "index"), -1).to_numpy(zero_copy_only=False)
    value = pc.fill_null(pc.struct_field(flat, "value"), 0.0).to_numpy(zero_copy_only=False)
    known = np.isin(index, used)
    cells, cell = np.unique(row[known] * size + np.searchsorted(used, index[known]), return_inverse=True)
    starts = pa.array(np.searchsorted(cells, np.arange(len(rows) + 1) * size).astype(np.int32))
    return pa.StructArray.from_arrays([
        pa.array(np.zeros(len(rows), np.int8)), pa.array(np.full(len(rows), size, np.int32)),
        pa.ListArray.from_arrays(starts, pa.array((cells % size).astype(np.int32))),
        pa.ListArray.from_arrays(starts, pa.array(np.bincount(cell, value[known], len(cells)) * scales[cells % size])),
    ], ["type", "size", "indices", "values"])


def numbered_vectors(entries: Column, features: Broadcast) -> Column:
    """Sparse vectors of array<struct<index:int, value:double>> over the features in use.

    ``features`` holds the ascending indices of those features, and the scale of each; an
    index's place among them is its place in the vector.  Values of equal indices are
    summed, other indices are left out, and a null array gives an empty vector.
    """
    return F.arrow_udf(lambda rows: _numbered(rows, *features.value), VectorUDT())(entries)


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as the largest one needs."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _coded(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers, ascending, and for each number its place among them."""
    coded = pa.array(numbers).dictionary_encode()
    found = coded.dictionary.to_numpy()
    order = np.argsort(found)
    place = np.empty(len(found), np.int64)
    place[order] = np.arange(len(found))
    return found[order], place[coded.indices.to_numpy()]


def _entries(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, index and value of each entry; ``rows`` holds lists of entries or sparse vectors."""
    lists = rows if pa.types.is_list(rows.type) else pc.struct_field(rows, "indices")
    row = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    index, value = ((pc.struct_field(flat, "index"), pc.struct_field(flat, "value")) if lists is rows
                    else (flat, pc.struct_field(rows, "values").flatten()))
    known = index.is_valid().to_numpy(zero_copy_only=False)
    return row[known], index.drop_null().to_numpy(), pc.fill_null(value, 0.0).to_numpy(zero_copy_only=False)[known]


def _pack(label: np.ndarray, rows: pa.Array) -> bytes:
    """Labels and ``rows`` (lists of entries or sparse vectors) as one packed block.

    It holds the labels, the indices that occur with their numbers of entries, the distinct
    values, the length of each row, and for each entry the places of its index and value.
    """
    row, index, value = _entries(rows)
    found, place = _coded(index)
    n, cells = np.bincount(place, minlength=len(found)), row * len(found) + place
    ordered = np.sort(cells)
    if (ordered[1:] == ordered[:-1]).any():  # values of equal indices are summed
        cells, cell = np.unique(cells, return_inverse=True)
        row, place, value = cells // len(found), cells % len(found), np.bincount(cell, value, len(cells))
    values, code = _coded(value)
    return pickle.dumps((label, found, _small(n), values, _small(np.bincount(row, minlength=len(label))), _small(place), _small(code)))


#: Rows of a block at most: few enough for its numbers to stay in a core's cache.
BLOCK_ROWS = 2500


def _blocks(train: DataFrame) -> RDD:
    """Rows (label, and entries or sparse vectors) as packed blocks."""
    def pack(batches):
        for batch in batches:
            parts = [batch.slice(first, BLOCK_ROWS) for first in range(0, batch.num_rows, BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array([_pack(p[0].to_numpy(zero_copy_only=False), p[1]) for p in parts], pa.binary())], ["block"])

    return train.mapInArrow(pack, "block binary").rdd.map(lambda r: bytes(r.block))


def _entry_counts(blocks: RDD) -> np.ndarray:
    """The number of entries of each index from 0 on, at most as many as the hash space has buckets."""
    def added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        longer, shorter = (a, b) if len(a) > len(b) else (b, a)
        longer[: len(shorter)] += shorter
        return longer

    def count(part):
        total = np.zeros(0)
        for block in part:
            _, found, n, *_ = pickle.loads(block)
            total = added(total, np.bincount(found, n))
        yield total

    return blocks.mapPartitions(count).treeReduce(added)


def _gradient(block: bytes, used: np.ndarray, scales: np.ndarray, intercept: float, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of a block and the gradients of their weights (linear term, then factors), summed
    over its rows; the last feature stands for the intercept, followed by the number of rows."""
    label, found, _, values, lengths, place, value = pickle.loads(block)
    found, place, n = np.searchsorted(used, found), place.astype(np.int64), len(label)
    rows, x, own = np.repeat(np.arange(n), lengths), values[value] * scales[found][place], weights[found].T.copy()
    z, sums = intercept + np.bincount(rows, own[0].take(place) * x, n), []
    for factor in own[1:]:
        parts = factor.take(place) * x
        sums.append(np.bincount(rows, parts, n))
        z += (sums[-1] ** 2 - np.bincount(rows, parts * parts, n)) / 2
    error = 1 / (1 + np.exp(-z)) - label
    pull = error.take(rows) * x
    slope = lambda by_entry: np.bincount(place, by_entry, len(found))
    twice, out = slope(pull * x), np.zeros((len(found) + 1, len(own)))
    out[:-1, 0] = slope(pull)
    for k, s in enumerate(sums, 1):
        out[:-1, k] = slope(pull * s.take(rows)) - own[k] * twice
    out[-1, :2] = error.sum(), n
    return np.append(found, len(weights)), out


def _descend(spark: SparkSession, blocks: RDD, features: Broadcast, settings: FMSettings, stops: Collection[int] = ()) -> dict[int, FMClassificationModel]:
    """Gradient descent over all rows of ``blocks``: the model after each number of steps in ``stops``, and after the last.

    ``features`` holds the ascending indices that the model has weights for, and the scale of each.
    """
    context, size = spark.sparkContext, max(len(features.value[0]), 1)
    # No step is taken here: this is the random start, from a single row that only tells the size.
    start = FMClassifier(factorSize=settings.factor_size, initStd=settings.init_std, maxIter=0, solver="gd", seed=settings.seed).fit(
        spark.createDataFrame([(0.0, Vectors.sparse(size, [], []))], ["label", "features"]))
    intercept, weights = start.intercept, np.column_stack([start.linear.toArray(), start.factors.toArray()])

    def model() -> FMClassificationModel:
        return FMClassificationModel(context._jvm.org.apache.spark.ml.classification.FMClassificationModel(
            start.uid, float(intercept), _py2java(context, DenseVector(weights[:, 0])),
            _py2java(context, DenseMatrix(size, settings.factor_size, weights[:, 1:].ravel("F")))))

    found = {}
    for turn in range(1, settings.max_iter + 1):
        current = context.broadcast((intercept, weights))

        def total(part):
            sums = np.zeros((size + 1, settings.factor_size + 1))
            for block in part:
                places, gradient = _gradient(block, *features.value, *current.value)
                sums[places] += gradient
            yield sums

        gradient = blocks.mapPartitions(total).treeReduce(np.add)
        gradient /= max(gradient[-1, 1], 1)
        step = settings.step_size / turn ** 0.5
        keep = 1 - step * settings.reg_param
        intercept, weights = intercept * keep - step * gradient[-1, 0], weights * keep - step * gradient[:-1]
        current.destroy()
        if turn in stops:
            found[turn] = model()
    return found | {settings.max_iter: model()}


def fit(train: DataFrame, settings: FMSettings = FMSettings()) -> FMClassificationModel:
    """Fit on rows with (label DOUBLE, features VECTOR), the vectors sparse and of one size."""
    size = train.select("features").first()[0].size
    every = train.sparkSession.sparkContext.broadcast((np.arange(size), np.ones(size + 1)))
    return _descend(train.sparkSession, _blocks(train.select("label", "features")).cache(), every, settings)[settings.max_iter]


def score(model: FMClassificationModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Click probability p for every row, keeping the ``keep`` columns."""
    scored = model.transform(rows.select(*keep, "features"))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, F.greatest(F.least(p, F.lit(1 - 1e-15)), F.lit(1e-15)).alias("p"))


# Present binary features are given the value sqrt(ROW_NORM / k) in a row of k
# features, so every row has squared norm ROW_NORM (instance normalization, as
# in the field-aware encoding, where 15 features weigh sqrt(2/15) each).  An FM
# over scaled inputs spans the same models as over 0/1 inputs (linear weights
# and factors absorb the scale); the scale only preconditions gradient
# descent: with many co-occurring features a step large enough for the
# intercept would otherwise overshoot, while rows with few features keep
# their pairwise terms strong.
ROW_NORM = 2.0

# Added to a feature's share of the training rows before it is scaled: features much rarer
# than this learn less than others, which keeps them from being learned by heart.
RARE_SHARE, RARE_ROWS = 0.02, 100


def feature_scale(n: Column, rows: int) -> Column:
    """What the values of a feature held by ``n`` of ``rows`` rows are multiplied by.

    A gradient step moves a weight in proportion to its feature's share of the rows, so
    that rare features hardly learn; dividing by the root of the share evens this out.
    """
    return 1 / F.sqrt((n + RARE_ROWS) / rows + RARE_SHARE)


def binary_entries(buckets: Column, row_norm: float | None = ROW_NORM) -> Column:
    """(index, value) entries of a bucket array; value 1.0 when ``row_norm`` is None."""
    value = F.lit(1.0) if row_norm is None else F.sqrt(F.lit(row_norm) / F.greatest(F.size(buckets), F.lit(1)))
    return F.arrays_zip(buckets.alias("index"), F.array_repeat(value, F.size(buckets)).alias("value"))


def weighted_entries(features: Column) -> Column:
    return F.transform(features, lambda f: F.struct(f["index"].alias("index"), f["value"].alias("value")))


# Hashed features live in a space of 10^6 buckets, but a training set uses only the
# buckets its rows hold.  Training over those alone gives the same model (a bucket that
# no training row holds never receives a gradient), with coefficient arrays sized to the
# data.  The list of used buckets is at most as long as the hash space, 4 MB of integers
# whatever the data size, so that every task holds it and rows are numbered in place.

def features_in_use(spark: SparkSession, folder: str) -> Broadcast:
    """The ascending indices that the vectors of a saved model stand for, and the scale of each."""
    table = spark.read.parquet(f"{folder}/features").toArrow().sort_by("index")
    return spark.sparkContext.broadcast((table["index"].to_numpy(), np.append(table["scale"].to_numpy(), 1.0)))


def save_vectors(train: DataFrame, folder: str, settings: FMSettings = FMSettings()) -> None:
    """Write ``train`` (label DOUBLE, entries) as packed blocks and the list of its features below ``folder``.

    The rows are made once: features are counted from the blocks.
    """
    spark = train.sparkSession
    _blocks(train.select("label", "entries")).saveAsPickleFile(f"{folder}/vectors", batchSize=1)
    scale = feature_scale(F.col("n"), max(train.count(), 1)) if settings.scale_by_share else F.lit(1.0)
    n = _entry_counts(_stored_blocks(spark, folder))
    used = np.flatnonzero(n)
    spark.createDataFrame(pa.table({"index": pa.array(used, pa.int32()), "n": pa.array(n[used], pa.int64())})).select(
        "index", scale.alias("scale")).write.mode("overwrite").parquet(f"{folder}/features")


def _stored_blocks(spark: SparkSession, folder: str) -> RDD:
    """The blocks saved below ``folder`` in at most one part per core, so that no more sums are sent than there are cores."""
    return spark.sparkContext.pickleFile(f"{folder}/vectors").coalesce(spark.sparkContext.defaultParallelism)


def fit_vectors(spark: SparkSession, folder: str, settings: FMSettings = FMSettings(), names: dict[int, str] | None = None) -> None:
    """Fit a factorization machine on the rows saved below ``folder`` and save it there as ``model``.

    ``names`` gives names by numbers of iterations, of which ``settings`` has the largest.  A
    step does not depend on how many follow, so one descent passes through all these models.
    """
    names = names or {settings.max_iter: "model"}
    stored, cores = _stored_blocks(spark, folder), spark.sparkContext.defaultParallelism
    if stored.getNumPartitions() < cores:  # blocks of few files are spread first
        stored = stored.repartition(cores).cache()
    for iterations, fitted in _descend(spark, stored, features_in_use(spark, folder), settings, names).items():
        fitted.write().overwrite().save(f"{folder}/{names[iterations]}")
    stored.unpersist()


def fit_and_save(train: DataFrame, folder: str, settings: FMSettings = FMSettings()) -> None:
    """Fit a factorization machine on ``train`` (label DOUBLE, entries) and save it below
    ``folder`` with the list of its features, which ``score_saved`` needs."""
    save_vectors(train, folder, settings)
    fit_vectors(train.sparkSession, folder, settings)


def score_saved(folder: str, rows: DataFrame, keep: list[str], name: str = "model") -> DataFrame:
    """Score rows (``entries`` and the ``keep`` columns) by the model saved below ``folder``."""
    features = features_in_use(rows.sparkSession, folder)
    return score(FMClassificationModel.load(f"{folder}/{name}"),
                 rows.select(*keep, numbered_vectors(F.col("entries"), features).alias("features")), keep)


def coefficients(spark: SparkSession, folder: str) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """(indices, intercept, linear terms, factors) of the model saved below ``folder``, for features of unscaled values."""
    used, scales = features_in_use(spark, folder).value
    fitted = FMClassificationModel.load(f"{folder}/model")
    n = len(used)
    return used, fitted.intercept, fitted.linear.toArray()[:n] * scales[:n], fitted.factors.toArray()[:n] * scales[:n, None]


def linear_weights(spark: SparkSession, folder: str, name: str = "model") -> DataFrame:
    """(index, weight): the linear terms of the model saved below ``folder``, at most one per bucket of the hash space."""
    used, scales = features_in_use(spark, folder).value
    weights = FMClassificationModel.load(f"{folder}/{name}").linear.toArray()[: len(used)] * scales[: len(used)]
    return spark.createDataFrame(pa.table({"index": pa.array(used, pa.int32()), "weight": pa.array(weights, pa.float64())}))


def fit_and_score(train: DataFrame, test: DataFrame, keep: list[str],
                  settings: FMSettings = FMSettings(), model_path: str | None = None) -> DataFrame:
    """Fit on ``train``, save the model (below ``model_path``, or a fresh folder) and score ``test`` by it."""
    folder = model_path or new_output_dir(train.sparkSession, "fm")
    fit_and_save(train, folder, settings)
    return score_saved(folder, test, keep)
