"""Choosing, for every impression, the known ads that its user would most likely click.

A factorization machine's log-odds split into a part of the row without its ad, a part of
the ad, and a product of their summed factors.  Both parts are computed once, so that pricing
an ad for a row takes a handful of multiplications, and the result is still the model's own.
All ads of a row are compared by one matrix product; only those that can be among its best are
then priced exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.functions.hashing import buckets
from ctrflow.functions.tokens import field_token
from ctrflow.plans import encode as EC
from ctrflow.plans import model as M
from ctrflow.schema import EPSILON

AD_FIELDS = ["C14", "C17", "C20", "C21"]
SIZE_FIELDS = ["C15", "C16"]
# Ads are priced in passes, so that a task never holds more than about this many.
ADS_PER_PASS = 100_000
CELLS = 1_000_000


def known_ads(train: DataFrame) -> DataFrame:
    """The distinct ads of ``train``, each with the buckets of its codes; a NULL code makes no ad."""
    ads = train.select(*AD_FIELDS, *SIZE_FIELDS).dropna().distinct()
    return ads.withColumn("buckets", buckets(F.array(*[field_token(f) for f in AD_FIELDS])))


class _Parts:
    """Linear sum, factor sums and squares of groups of buckets, each feature with the value ``x``."""

    def __init__(self, index: np.ndarray, model: tuple, x: float):
        used, _, linear, factors = model
        place = np.minimum(np.searchsorted(used, index), len(used) - 1)
        held = (used[place] == index) * x
        v = factors[place] * held[..., None]
        self.index, self.norms = index, (v ** 2).sum(-1)
        self.linear, self.sums = (linear[place] * held).sum(1), v.sum(1)
        # Equal buckets are one feature of a larger value, which does not pair with itself.
        self.squares = (self.norms[:, :, None] * (index[:, :, None] == index[:, None, :])).sum((1, 2))

    def take(self, places) -> _Parts:
        """The groups at ``places``."""
        some = object.__new__(_Parts)
        some.__dict__ = {k: a[places] for k, a in self.__dict__.items()}
        return some


def _probabilities(intercept: float, row: _Parts, at: np.ndarray, ad: _Parts, which) -> np.ndarray:
    """p of rows ``at`` with the ads ``which``: all of them per row (a slice), or one ad per row (its numbers)."""
    each = isinstance(which, slice)
    of_row = lambda a: a[at][:, None] if each else a[at]
    pairs = sum((of_row(row.sums[:, k]) + ad.sums[which, k]) ** 2 for k in range(ad.sums.shape[1]))
    pairs = pairs - (of_row(row.squares) + ad.squares[which])
    for i, j in np.argwhere(np.isin(row.index[at], ad.index)):  # few: different tokens in one bucket
        n = at[i]
        if each:
            pairs[i] -= 2 * row.norms[n, j] * (ad.index == row.index[n, j]).sum(1)
        else:
            pairs[i] -= 2 * row.norms[n, j] * (ad.index[which[i]] == row.index[n, j]).sum()
    z = intercept + (of_row(row.linear) + ad.linear[which]) + pairs / 2
    return np.clip(1 / (1 + np.exp(-z)), EPSILON, 1 - EPSILON)


def _best(intercept: float, row: _Parts, at: np.ndarray, ad: _Parts, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place in ``at``, ad, rank, p) of the ``top`` likeliest ads of each row; the first of equal ones ranks higher."""
    top = min(top, len(ad.linear))
    half = lambda parts: parts.linear + ((parts.sums ** 2).sum(1) - parts.squares) / 2
    odds = row.sums[at] @ ad.sums.T + half(ad)  # without the row's own part
    least = np.partition(odds, -top, axis=1)[:, -top]
    z = intercept + half(row)[at] + least
    # Buckets that row and ad share lower the log-odds, by this at most.
    least = least - 1e-6 - (row.norms[at] * np.isin(row.index[at], ad.index)).sum(1) * ad.index.shape[1]
    least[(z < -25) | (z > 12)] = -np.inf  # so near to 0 or 1, different log-odds can give equal probabilities
    i, j = np.nonzero(odds >= least[:, None])
    p = _probabilities(intercept, row, at[i], ad, j)
    order = np.lexsort((j, -p, i))
    i, j, p = i[order], j[order], p[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i) + 1
    return tuple(x[rank <= top] for x in (i, j, rank, p))


def _choose(rows: DataFrame, model: Broadcast, ads: Broadcast, top: int, ad_places: list[int], n_features: int) -> DataFrame:
    x = math.sqrt(M.ROW_NORM / n_features)
    other = [i for i in range(n_features) if i not in ad_places]

    def price(batches):
        table, intercept = ads.value, model.value[1]
        catalogue = _Parts(np.array(table["buckets"].to_pylist(), np.int64), model.value, x)
        by_size: dict[tuple, list] = {}
        for i, size in enumerate(zip(*(table[f].to_pylist() for f in SIZE_FIELDS))):
            by_size.setdefault(size, []).append(i)
        of_size = {}
        for size, places in by_size.items():
            of_size[size] = np.array(places), catalogue.take(places)
        for batch in batches:
            if not len(batch):
                continue
            features = batch["features"].flatten().to_numpy().reshape(-1, n_features).astype(np.int64)
            context, own = _Parts(features[:, other], model.value, x), _Parts(features[:, ad_places], model.value, x)
            everything = np.arange(len(features))
            shown = _probabilities(intercept, context, everything, own, everything)
            sizes: dict[tuple, list] = {}
            for i, size in enumerate(zip(*(batch[f].to_pylist() for f in SIZE_FIELDS))):
                sizes.setdefault(size, []).append(i)
            for size, members in sizes.items():
                places, candidates = of_size.get(size, (np.array([], int), None))
                step = max(CELLS // max(len(places), 1), 1)
                for first in range(0, len(members) if len(places) else 0, step):
                    at = np.array(members[first:first + step])
                    i, j, rank, p = _best(intercept, context, at, candidates, top)
                    chosen, of_row = table.take(pa.array(places[j])), pa.array(at[i])
                    yield pa.RecordBatch.from_arrays(
                        [batch["seq"].take(of_row), batch["id"].take(of_row), pa.array(rank.astype(np.int32)),
                         *[chosen[f].combine_chunks() for f in AD_FIELDS], pa.array(p), pa.array(shown[at[i]])],
                        ["seq", "id", "rank", *AD_FIELDS, "p", "shown_p"])

    codes = ", ".join(f"{f} string" for f in AD_FIELDS)
    return rows.select("seq", "id", *SIZE_FIELDS, "features").mapInArrow(price, f"seq bigint, id string, rank int, {codes}, p double, shown_p double")


def choose_ads(model_folder: str, rows: DataFrame, ads: DataFrame, top: int = 3, recipe: list[EC.RecipeEntry] = EC.BASE_RECIPE,
               ads_per_pass: int = ADS_PER_PASS) -> DataFrame:
    """(seq, id, rank, C14, C17, C20, C21, p, shown_p): the ``top`` ads of each row's size by click probability.

    ``rows`` have their size and the bucket of every entry of ``recipe``; ``ads`` is a written table of
    ``known_ads``.  Equal probabilities go by the text of the codes.  A row without any ad of its size
    is left out.
    """
    spark = rows.sparkSession
    model = spark.sparkContext.broadcast(M.coefficients(spark, model_folder))
    places = [[e.field for e in recipe].index(f) for f in AD_FIELDS]
    passes = max(math.ceil(ads.count() / ads_per_pass), 1)
    chosen = []
    for k in range(passes):
        part = ads.filter(F.pmod(F.xxhash64(*AD_FIELDS, *SIZE_FIELDS), F.lit(passes)) == k).toArrow()
        if len(part):
            part = part.sort_by([(f, "ascending") for f in AD_FIELDS])
            chosen.append(_choose(rows, model, spark.sparkContext.broadcast(part), top, places, len(recipe)))
    if len(chosen) < 2:
        return chosen[0] if chosen else spark.createDataFrame(
            [], "seq bigint, id string, rank int, C14 string, C17 string, C20 string, C21 string, p double, shown_p double")
    found = chosen[0]
    for more in chosen[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("seq").orderBy(F.col("p").desc(), *AD_FIELDS)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
