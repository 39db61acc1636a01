"""Scores, hashes, text formats and line scans on small made-up inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ctrflow.functions.hashing import bucket, string_hash, string_hash_expr
from ctrflow.functions.scores import log_loss_term
from ctrflow.operators import evaluate as EV
from ctrflow.plans.encode import FIELD_AWARE_WEIGHT
from ctrflow.sources import lines as LN
from ctrflow.sources import sinks as SK


def test_blend_examples(spark):
    pool = spark.createDataFrame([("m1", "a", 0.2), ("m2", "a", 0.8), ("m1", "b", 0.5), ("m2", "b", 0.9)],
                                 "model string, id string, p double")
    got = {r["id"]: round(r["p"], 6) for r in EV.blend_logit_mean(pool).collect()}
    assert got == {"a": 0.5, "b": 0.75}


def test_blend_of_one_model_returns_its_clipped_scores(spark):
    pool = spark.createDataFrame([("m", "a", 0.0), ("m", "b", 0.3), ("m", "c", 1.0)], "model string, id string, p double")
    got = {r["id"]: r["p"] for r in EV.blend_logit_mean(pool).collect()}
    assert got["b"] == pytest.approx(0.3, abs=1e-12)
    assert got["a"] == pytest.approx(1e-15, rel=1e-3) and got["c"] < 1.0


def test_log_loss_examples(spark):
    df = spark.createDataFrame([(1, 0.8), (0, 0.4)], "y int, p double")
    assert df.agg(F.avg(log_loss_term(F.col("y"), F.col("p")))).first()[0] == pytest.approx(0.366985, abs=1e-6)
    one = spark.createDataFrame([(1, 0.0)], "y int, p double")
    assert one.agg(F.avg(log_loss_term(F.col("y"), F.col("p")))).first()[0] == pytest.approx(34.538776, abs=1e-6)


HASHES = {"bias": 23545, "hour-00": 430985, "C20--1": 803824, "pub_id-92f5800b": 929794,
          "device_ip-less-3": 885756, "user_click_histroy-2-01": 4858, "group-app_id-less": 641887}


def test_token_buckets(spark):
    df = spark.createDataFrame([(t,) for t in HASHES], "t string")
    got = {r["t"]: r["b"] for r in df.select("t", bucket(F.col("t")).alias("b")).collect()}
    assert got == HASHES


def test_hash_forms_agree_beyond_ascii(spark):
    # Made-up tokens with accents, an emoji (two UTF-16 units) and a long value.
    toks = ["héllo wörld", "site_domain-Ünïcode  😀 x", "", "x" * 700]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    rows = df.select(string_hash(F.col("t")).alias("a"), string_hash_expr(F.col("t")).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


def test_field_aware_weight_text(spark):
    assert FIELD_AWARE_WEIGHT ** 2 * 15 == pytest.approx(2.0)
    df = spark.createDataFrame([(FIELD_AWARE_WEIGHT, 0.278044)], "w double, b double")
    r = df.select(SK.padded_decimal(F.col("w")).alias("w"), SK.rounded_decimal(F.col("b")).alias("b")).first()
    assert r["w"] == "0.36514837167011077000" and r["b"] == "0.27804"


def test_plain_decimal_never_uses_exponents(spark):
    vals = [1e-5, 1.2345e-4, 0.5, 2.0, 123456789.125]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(SK.plain_decimal(F.col("v"))).collect()]
    assert got == ["0.00001", "0.00012345", "0.5", "2.0", "123456789.125"]
    assert all(float(g) == v for g, v in zip(got, vals))


def test_libsvm_binary_line(spark):
    df = spark.createDataFrame([(1, [3, 0, 3])], "label int, b array<int>")
    assert df.select(SK.libsvm_binary_line(F.col("label"), F.col("b"))).first()[0] == "1 1:1 4:2"


def test_invalid_labels(spark):
    # Made-up feature-file lines, including a comment and a blank line.
    lines = spark.createDataFrame([("f", 0, "1 3:1"), ("f", 1, "# note"), ("f", 2, ""), ("f", 3, "198:1 200:1")],
                                  "file_name string, line_no bigint, line string")
    assert [r["label"] for r in LN.invalid_labels(lines).collect()] == ["198:1"]


def test_pool_scan_drops_headers_and_bad_scores(spark):
    # Made-up score lines: header, carriage return, blank, non-numbers, out of range.
    lines = spark.createDataFrame([
        ("pool/a.prd", 0, "id,click"), ("pool/a.prd", 1, "x1,0.25\r"), ("pool/a.prd", 2, ""),
        ("pool/a.prd", 3, "x2,nan"), ("pool/a.prd", 4, "x3,1.5"), ("pool/a.prd", 5, " x4,1e-3 "),
        ("pool/b.prd", 0, "x1,0.5"), ("pool/b.prd", 1, "x5"), ("out/b.out", 0, "0.5")],
        "file_name string, line_no bigint, line string")
    got = sorted((r["model"], r["id"], r["p"]) for r in LN.scan_prediction_pool(lines).collect())
    assert got == [("a", "x1", 0.25), ("a", "x4", 0.001), ("b", "x1", 0.5)]


def test_row_index_is_dense_across_buckets(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003 * 1000).alias("seq"))
    out = EV.row_index(df, "seq", bucket_bits=10)
    got = [r["idx"] for r in out.orderBy("seq").collect()]
    assert got == list(range(5000))


def test_zip_fills_missing_lines_with_zero(spark):
    rows = spark.createDataFrame([("app", 10, "a"), ("app", 20, "b"), ("app", 30, "c")],
                                 "channel string, seq bigint, id string")
    lines = spark.createDataFrame([("app", 0, "0.5"), ("app", 1, "NaN")], "channel string, line_no bigint, line string")
    got = {r["id"]: r["p"] for r in EV.zip_predictions(rows, lines).collect()}
    assert got["a"] == 0.5 and got["b"] is None and got["c"] == 0.0
    assert not math.isnan(got["c"])


def test_libsvm_weighted_line_sums_equal_indices(spark):
    df = spark.createDataFrame([(1, [(1, 5, 0.25), (16, 5, 0.5), (2, 3, 1.0)]), (0, [(1, 9, 0.5), (2, 2, 0.125)])],
                               "label int, f array<struct<field:int,index:int,value:double>>")
    got = [r[0] for r in df.select(SK.libsvm_weighted_line(F.col("label"), F.col("f"))).collect()]
    assert got == ["1 4:1.0 6:0.75", "0 3:0.125 10:0.5"]


def test_custom_recipe_buckets_match_direct_hashing(spark, sf0001):
    from ctrflow import jobs
    from ctrflow.functions.hashing import buckets
    out = jobs.custom_recipe(spark, sf0001)
    assert out.select("recipe").distinct().count() == 7
    bad = out.filter(F.col("buckets") != buckets(F.col("tokens")))
    assert bad.count() == 0
    sizes = {r["recipe"]: r["k"] for r in out.groupBy("recipe").agg(F.max(F.size("tokens")).alias("k")).collect()}
    assert sizes == {"base": 15, "app": 14, "appCat": 14, "appId": 14, "appId9": 12, "appIp": 15, "bannerPos": 16}


def test_field_aware_lines_print_like_the_column_functions(spark):
    rows = [("a", 1, [(1, 7, 0.36514837167011077), (15, 8, 1e-7), (16, 9, 0.278045), (17, 3, 0.000015)]),
            ("b", None, []), (None, 0, None), ("c", 0, [(2, 5, 3.0), (16, 5, 1.0)])]
    df = spark.createDataFrame(rows, "id string, click int, f array<struct<field:int,index:int,value:double>>")
    got = [r[0] for r in df.select(SK.field_aware_line(F.col("id"), F.col("click"), F.col("f"))).collect()]
    assert got == ["a 1 1:7:0.36514837167011077000 15:8:0.00000010000000000000 16:9:0.27805 17:3:0.00002", "b ", " 0",
                   "c 0 2:5:3.00000000000000000000 16:5:1.00000"]
    # Lines are put together by whole batches, not feature by feature in interpreted expressions.
    plan = df.select(SK.field_aware_line(F.col("id"), F.col("click"), F.col("f")))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "lambda" not in plan
