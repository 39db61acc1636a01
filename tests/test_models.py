"""Factorization machines: a planted interaction is learned; scoring keeps every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import FMClassifier
from pyspark.sql import functions as F

from ctrflow.functions.scores import log_loss_term
from ctrflow.plans import model as M


def test_fm_learns_xor(spark):
    # Made-up data: two binary fields and a label that is their XOR.
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        a, b = rng.randint(0, 1), rng.randint(0, 1)
        rows.append((i, "train" if i < 3000 else "valid", float(a ^ b), [10 + a, 20 + b]))
    df = spark.createDataFrame(rows, "seq bigint, split string, label double, b array<int>")
    frame = df.select("seq", "split", "label", M.binary_entries(F.col("b")).alias("entries"))
    scored = M.fit_and_score(frame.filter("split = 'train'"), frame.filter("split = 'valid'"), ["seq", "label"],
                             M.FMSettings(max_iter=20))
    loss = scored.agg(F.avg(log_loss_term(F.col("label"), F.col("p")))).first()[0]
    assert scored.count() == 1000
    assert loss < 0.5 * math.log(2)


def test_unseen_buckets_still_score(spark):
    train = spark.createDataFrame([(1, 1.0, [1, 2]), (2, 0.0, [3, 4])] * 20, "seq bigint, label double, b array<int>")
    test = spark.createDataFrame([(9, 1.0, [999, 998]), (10, 0.0, [])], "seq bigint, label double, b array<int>")
    conv = lambda d: d.select("seq", "label", M.binary_entries(F.col("b")).alias("entries"))
    out = M.fit_and_score(conv(train), conv(test), ["seq"]).collect()
    assert sorted(r["seq"] for r in out) == [9, 10]
    assert all(0.0 < r["p"] < 1.0 for r in out)


def test_vectors_sum_and_scale_values_and_leave_out_unknown_features(spark):
    rows = [(1, [(30, 1.0), (7, 0.5), (30, 2.0)]), (2, [(8, 1.0)]), (3, None), (4, []), (5, [(7, 1.0)])]
    df = spark.createDataFrame(rows, "seq int, entries array<struct<index:int,value:double>>")
    used = spark.sparkContext.broadcast((np.array([7, 9, 30]), np.array([1.0, 1.0, 2.0, 1.0])))
    got = {r["seq"]: r["v"] for r in df.select("seq", M.numbered_vectors(F.col("entries"), used).alias("v")).collect()}
    assert {k: dict(zip(v.indices.tolist(), v.values.tolist())) for k, v in got.items()} == {
        1: {0: 0.5, 2: 6.0}, 2: {}, 3: {}, 4: {}, 5: {0: 1.0}}
    assert {v.size for v in got.values()} == {3}


def test_saved_model_scores_new_and_repeated_rows(spark, tmp_path):
    train = spark.createDataFrame([(1.0, [5, 70]), (0.0, [6, 70])] * 50, "label double, b array<int>")
    conv = lambda d: d.withColumn("entries", M.binary_entries(F.col("b")))
    M.fit_and_save(conv(train), str(tmp_path))
    new = spark.createDataFrame([(1, [5, 70]), (1, [5, 70]), (2, [70, 6, 12345])], "id int, b array<int>")
    p = [(r["id"], r["p"]) for r in M.score_saved(str(tmp_path), conv(new), ["id"]).collect()]
    assert sorted(i for i, _ in p) == [1, 1, 2]
    assert min(x for i, x in p if i == 1) > 0.5 > max(x for i, x in p if i == 2)


@pytest.mark.parametrize("reg", [0.0, 0.002])
def test_packed_rows_give_the_steps_of_single_vectors(spark, tmp_path, reg):
    rng = random.Random(5)
    rows = [(float(rng.random() < 0.3), [(rng.randint(0, 40), rng.random()) for _ in range(rng.randint(0, 6))]) for _ in range(500)]
    train = spark.createDataFrame(rows, "label double, entries array<struct<index:int,value:double>>").repartition(20)
    settings = M.FMSettings(max_iter=6, reg_param=reg)
    M.fit_and_save(train, str(tmp_path), settings)
    got = M.FMClassificationModel.load(f"{tmp_path}/model")
    vectors = train.select("label", M.numbered_vectors(F.col("entries"), M.features_in_use(spark, str(tmp_path))).alias("features"))
    wanted = FMClassifier(factorSize=4, maxIter=6, initStd=0.1, regParam=reg, stepSize=12.0, solver="gd", seed=7).fit(vectors)
    assert got.intercept == pytest.approx(wanted.intercept, abs=1e-9)
    assert got.linear.toArray() == pytest.approx(wanted.linear.toArray(), abs=1e-9)
    assert got.factors.toArray() == pytest.approx(wanted.factors.toArray(), abs=1e-9)
    # A step reads one packed block per stored part, not one vector per row.
    assert spark.sparkContext.pickleFile(f"{tmp_path}/vectors").count() <= 20


def test_scores_follow_the_fm_formula(spark):
    rows = [(1.0, [0, 3]), (0.0, [1, 3]), (1.0, [2]), (0.0, [0, 1, 2])] * 25
    df = spark.createDataFrame(rows, "label double, b array<int>")
    vec = df.select("label", M.numbered_vectors(M.binary_entries(F.col("b")), spark.sparkContext.broadcast((np.arange(4), np.ones(5)))).alias("features"))
    model = M.fit(vec, M.FMSettings(max_iter=5))
    w0, w, v = model.intercept, model.linear.toArray(), model.factors.toArray()
    for r in model.transform(vec).limit(4).collect():
        x = r["features"].toArray()
        r = {"p": float(r["probability"][1])}
        inter = 0.5 * float(((x @ v) ** 2 - (x ** 2) @ (v ** 2)).sum())
        assert r["p"] == pytest.approx(1 / (1 + np.exp(-(w0 + x @ w + inter))), abs=1e-9)


def test_one_descent_passes_through_models_of_fewer_iterations(spark, tmp_path):
    rows = [(float(i % 3 == 0), [(i % 7, 0.5), (i % 7, 0.25), (7 + i % 4, 1.0)]) for i in range(300)]
    train = spark.createDataFrame(rows, "label double, entries array<struct<index:int,value:double>>")
    M.save_vectors(train, str(tmp_path))
    M.fit_vectors(spark, str(tmp_path), M.FMSettings(max_iter=3), {3: "alone"})
    M.fit_vectors(spark, str(tmp_path), M.FMSettings(max_iter=5), {3: "short", 5: "long"})
    alone, short, long = (M.FMClassificationModel.load(f"{tmp_path}/{n}") for n in ("alone", "short", "long"))
    assert short.linear.toArray() == pytest.approx(alone.linear.toArray(), abs=1e-12)
    assert short.factors.toArray() == pytest.approx(alone.factors.toArray(), abs=1e-12)
    assert abs(long.linear.toArray() - short.linear.toArray()).max() > 1e-6


def test_features_are_counted_from_the_packed_rows(spark, tmp_path):
    """The rows, which may stem from long joins, are computed once."""
    made = spark.sparkContext.accumulator(0)

    def seen(n):
        made.add(1)
        return n
    rows = spark.range(40).select(F.lit(1.0).alias("label"), F.udf(seen, "bigint")("id").cast("int").alias("i"))
    M.save_vectors(rows.select("label", M.binary_entries(F.array("i", F.lit(50))).alias("entries")), str(tmp_path))
    assert made.value == 40
    assert M.features_in_use(spark, str(tmp_path)).value[0].tolist() == [*range(40), 50]
