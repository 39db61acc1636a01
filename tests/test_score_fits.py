"""Calibrated and blended scores against plain Python versions."""

from __future__ import annotations

import bisect
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrflow import jobs
from ctrflow.operators import calibrate as CA


def isotonic_by_hand(pairs):
    """f at every score: blocks of equal score, joined while their means fall."""
    blocks = []
    for p in sorted({p for p, _ in pairs}):
        ys = [y for q, y in pairs if q == p]
        blocks.append([sum(ys), len(ys), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return [(p, total / n) for total, n, scores in blocks for p in scores]


def read_curve(curve, p):
    places = [x for x, _ in curve]
    i = bisect.bisect_left(places, p)
    if i == len(places):
        return curve[-1][1]
    if i == 0 or places[i] == p:
        return curve[i][1]
    (a, low), (b, high) = curve[i - 1], curve[i]
    return low + (high - low) * (p - a) / (b - a)


def test_calibration(spark):
    rng = random.Random(2)
    scores = [("m", 0, "x", 0.1), ("m", 1, "y", 0.2), ("m", 2, "z", 0.3), ("m", 3, "unlabelled", 0.15), ("none", 0, "unlabelled", 0.4)]
    scores += [("n", i, f"i{rng.randrange(300)}", round(rng.random(), 2)) for i in range(800)]
    labels = [("x", 0.0), ("y", 1.0), ("z", 0.0)] + [(f"i{i}", float(rng.random() < i / 300)) for i in range(0, 300, 2)] + [("i4", 1.0), ("i4", 0.0)]
    got = CA.calibrate(spark.createDataFrame(scores, "model string, line_no bigint, id string, p double"),
                       spark.createDataFrame(labels, "id string, y double")).collect()
    assert [r.calibrated_p for r in sorted(got, key=lambda r: r.line_no) if r.model == "m"] == [0, 0.5, 0.5, 0.25]
    pairs = [(p, y) for m, _, i, p in scores if m == "n" for j, y in labels if i == j]
    curve = isotonic_by_hand(pairs)
    assert {r.line_no: pytest.approx(r.calibrated_p, abs=1e-9) for r in got if r.model == "n"} == {
        n: read_curve(curve, p) for m, n, _, p in scores if m == "n"}
    assert {r.model for r in got} == {"m", "n"}


def loss_by_hand(rows, weights):
    """Mean loss over (n per model, s per model, rows, clicks)."""
    total = count = 0.0
    for n, s, k, clicks in rows:
        p = 1 / (1 + np.exp(-np.dot(weights, s) / np.dot(weights, n)))
        total -= clicks * np.log(max(p, 1e-15)) + (k - clicks) * np.log(max(1 - p, 1e-15))
        count += k
    return total / count


def test_fitted_blend_weights(spark):
    rng = np.random.default_rng(4)
    truth = rng.normal(-1, 1, 1500)
    y = (rng.random(1500) < 1 / (1 + np.exp(-truth))).astype(float)
    rows = []
    for name, noise in (("good", 0.3), ("poor", 3.0), ("other", 1.0)):
        held = np.flatnonzero(rng.random(1500) < 0.8)
        rows += [(name, f"i{i}", float(1 / (1 + np.exp(-(truth[i] + rng.normal(0, noise)))))) for i in held]
    scores = spark.createDataFrame(rows + [("poor", "alone", 0.25)], "model string, id string, p double")
    labels = spark.createDataFrame([(f"i{i}", float(y[i])) for i in range(1500)], "id string, y double")
    models = ["good", "other", "poor"]
    sums = CA.log_odds_sums(scores, models)
    weights, loss, equal = CA.fit_blend_weights(sums, labels, models)
    known = {f"i{i}": y[i] for i in range(1500)}
    data = [([r.n0, r.n1, r.n2], [r.s0, r.s1, r.s2], 1, known[r.id]) for r in sums.filter("id <> 'alone'").collect()]
    tried = [np.exp(np.array([0.0, a, b])) for a in np.arange(-9, 1.1, 0.5) for b in np.arange(-9, 1.1, 0.5)]
    assert (weights > 0).all() and loss == pytest.approx(loss_by_hand(data, weights)) and equal == pytest.approx(loss_by_hand(data, np.ones(3)))
    assert loss < min(loss_by_hand(data, w) for w in tried) + 0.0002 and loss < equal
    alone = CA.blend(sums, weights).filter("id = 'alone'").first()
    assert alone.p == pytest.approx(0.25) and alone.mean_p == pytest.approx(0.25)


def test_blend_of_the_stored_pool(spark, sf001):
    got = jobs.blend_weights(spark, sf001)
    equal = jobs.blend_logit_mean(spark, sf001).select("id", F.col("p").alias("expected"))
    assert got.join(equal, "id").filter("abs(mean_p - expected) < 1e-9 and p > 0 and p < 1").count() == got.count() == equal.count()
