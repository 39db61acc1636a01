"""Scores corrected to observed click rates, and blends with fitted weights.

Both fits run on sums.  Calibration merges pairs of equal score before its regression;
the blend keeps one row of sums per impression id, and every step of its fit adds these up
into a gradient and a matrix with one row and column per model.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrflow.functions.scores import clip, log_loss_term, logit, sigmoid

#: Steps of the weight fit at most, and the gain of loss that is worth another.
MOST_STEPS = 40
SMALLEST_GAIN = 1e-7
#: Each step tries these dampings at once, from nearly none to a short step down the slope.
DAMPINGS = (1e-6, 1e-4, 1e-2, 1.0, 100.0)
#: A weight stays within e^-12 and e^12 of the others.
WIDEST = 12.0


def calibrate(scores: DataFrame, labels: DataFrame, run_all=lambda tasks: [t() for t in tasks]) -> DataFrame | None:
    """``scores`` (model, line_no, id, p) with ``calibrated_p``, from the clicks ``y`` of ``labels`` (id, y).

    Per model the non-decreasing function of p with the smallest squared error, straight
    between the scores that it was fitted on.  Models without a labelled score are left
    out; without any, the result is None.  ``run_all`` may run the models' fits side by side.
    """
    cells = scores.join(labels, "id").groupBy("model", "p").agg(F.avg("y").alias("rate"), F.count("*").cast("double").alias("n"))
    cells = cells.persist()
    try:
        models = sorted(r.model for r in cells.select("model").distinct().collect())
        fit = lambda model: IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="n", predictionCol="calibrated_p").fit(
            cells.filter(F.col("model") == model))
        fitted = run_all([lambda m=m: fit(m) for m in models])
    finally:
        cells.unpersist()
    out = None
    for model, curve in zip(models, fitted):
        # Rounding keeps the order where interpolation ends a hair beyond the next value.
        part = curve.transform(scores.filter(F.col("model") == model)).withColumn("calibrated_p", F.round("calibrated_p", 13))
        out = part if out is None else out.unionByName(part)
    return out


def log_odds_sums(scores: DataFrame, models: list[str]) -> DataFrame:
    """Per id the number of lines (``n0``, ``n1``, ...) and the sum of log-odds (``s0``, ...) of each model."""
    one = lambda i: F.col("model") == models[i]
    sums = [F.count_if(one(i)).cast("double").alias(f"n{i}") for i in range(len(models))]
    sums += [F.coalesce(F.sum(F.when(one(i), logit(F.col("p")))), F.lit(0.0)).alias(f"s{i}") for i in range(len(models))]
    return scores.groupBy("id").agg(*sums)


def _total(terms) -> Column:
    return sum(terms, F.lit(0.0))


def weighted_log_odds(weights: np.ndarray) -> Column:
    """The mean log-odds of an id's lines, each line weighted by its model."""
    return (_total(F.col(f"s{i}") * float(w) for i, w in enumerate(weights))
            / _total(F.col(f"n{i}") * float(w) for i, w in enumerate(weights)))


def _losses(pairs: DataFrame, candidates: list[np.ndarray]) -> list[float]:
    """Mean loss of labelled rows under each set of weights, in one pass; ``pairs`` has ``rows`` and ``clicks`` per id."""
    def loss(weights: np.ndarray) -> Column:
        p = sigmoid(weighted_log_odds(weights))
        return F.sum(F.col("clicks") * log_loss_term(F.lit(1.0), p) + (F.col("rows") - F.col("clicks")) * log_loss_term(F.lit(0.0), p))
    found = pairs.agg(F.sum("rows"), *[loss(w) for w in candidates]).first()
    return [float(x) / float(found[0]) for x in found[1:]]


def fit_blend_weights(sums: DataFrame, labels: DataFrame, models: list[str]) -> tuple[np.ndarray, float, float]:
    """(weights, loss, loss of equal weights): positive weights per model with the lowest log loss.

    ``sums`` is ``log_odds_sums``; ``labels`` (id, y) may repeat ids.  Starts at equal
    weights and only takes steps that lower the loss.  Without labels the weights stay equal.
    """
    k = len(models)
    clicks = labels.groupBy("id").agg(F.count("*").alias("rows"), F.sum("y").alias("clicks"))
    pairs = sums.join(clicks, "id").persist()
    try:
        if pairs.isEmpty():
            return np.ones(k), float("nan"), float("nan")
        logs = np.zeros(k)
        loss = equal = _losses(pairs, [np.exp(logs)])[0]
        for _ in range(MOST_STEPS):
            weights = np.exp(logs)
            z, whole = weighted_log_odds(weights), _total(F.col(f"n{i}") * float(w) for i, w in enumerate(weights))
            p = sigmoid(z)
            # How z moves with the logarithm of each weight.
            moves = pairs.select("rows", "clicks", p.alias("p"), *[
                ((F.col(f"s{i}") - F.col(f"n{i}") * z) * float(w) / whole).alias(f"d{i}") for i, w in enumerate(weights)])
            slope = [F.sum((F.col("rows") * F.col("p") - F.col("clicks")) * F.col(f"d{i}")) for i in range(k)]
            curve = [F.sum(F.col("rows") * F.col("p") * (1 - F.col("p")) * F.col(f"d{i}") * F.col(f"d{j}")) for i in range(k) for j in range(i, k)]
            found = moves.agg(F.sum("rows"), *slope, *curve).first()
            gradient, matrix = np.array(found[1:k + 1]) / found[0], np.zeros((k, k))
            matrix[np.triu_indices(k)] = np.array(found[k + 1:]) / found[0]
            matrix += np.triu(matrix, 1).T
            scale = np.trace(matrix) / k + 1e-12
            tried = [np.clip(logs - np.linalg.solve(matrix + d * scale * np.eye(k), gradient), -WIDEST, WIDEST) for d in DAMPINGS]
            losses = _losses(pairs, [np.exp(t) for t in tried])
            best = int(np.argmin(losses))
            if not losses[best] < loss - SMALLEST_GAIN:
                break
            logs, loss = tried[best] - tried[best].mean(), losses[best]
        return np.exp(logs), loss, equal
    finally:
        pairs.unpersist()


def blend(sums: DataFrame, weights: np.ndarray) -> DataFrame:
    """(id, p, mean_p): the weighted blend beside the one with equal weights."""
    return sums.select("id", clip(sigmoid(weighted_log_odds(weights))).alias("p"),
                       clip(sigmoid(weighted_log_odds(np.ones(len(weights))))).alias("mean_p"))
