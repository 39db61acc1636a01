"""Encoded rows and the files of the sinks, against lines worked out by hand."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from ctrflow import jobs
from ctrflow.plans import encode as EC
from ctrflow.sources import sinks as SK
from hand_log import hand_log, latest_output

# Two rows of the hand-made log: a training row of the app channel and a validation row of the site channel.
TOKENS = {
    "r1": ["pub_id-a1", "pub_domain-ad", "pub_category-ac", "banner_pos-0", "device_model-m1", "device_conn_type-0", "C14-100", "C17-17",
           "C20--1", "C21-79", "hour-22", "device_ip-less-7", "device_id-less-8", "smooth_user_hour_count-5", "user_click_histroy-8-"],
    "r11": ["pub_id-s2", "pub_domain-sd", "pub_category-sc", "banner_pos-0", "device_model-m2", "device_conn_type-0", "C14-100", "C17-17",
            "C20--1", "C21-79", "hour-01", "device_ip-less-1", "device_id-less-3", "smooth_user_hour_count-1", "user_click_histroy-1-"],
}


def bucket_of(token: str) -> int:
    value = 0
    for unit in token:
        value = (31 * value + ord(unit)) % 2 ** 32
    return (value - 2 ** 32 if value >= 2 ** 31 else value) % 1_000_000


def lines_below(spark, job: str, folder: str, split: str, channel: str) -> list[str]:
    """All lines of one split and channel that the latest run of a job wrote, in file order."""
    files = glob.glob(f"{latest_output(spark, job)}/{folder}/split={split}/channel={channel}/*.txt")
    return [line for path in sorted(files) for line in open(path).read().splitlines()]


@pytest.fixture(scope="module")
def hand_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hand_log(spark).write.parquet(f"{folder}/impressions.parquet")
    return folder


def test_hashed_rows(spark, hand_dir):
    encoded = {r["id"]: r for r in jobs.encode_base(spark, hand_dir).collect()}
    wanted = {k: [bucket_of(t) for t in tokens] for k, tokens in TOKENS.items()}
    for key, tokens in TOKENS.items():
        assert encoded[key]["tokens"] == tokens and encoded[key]["features"] == wanted[key]
    sunk = {r["seq"]: r["line"] for r in jobs.sink_hashed_rows(spark, hand_dir).collect()}
    first, last = (" ".join(map(str, [key, click, *wanted[key]])) for key, click in (("r1", 1), ("r11", 0)))
    assert (sunk[1], sunk[11]) == (first, last)
    for job in ("encode_base", "hashed_rows"):
        assert lines_below(spark, job, "sp", "train", "app")[0] == first
        assert lines_below(spark, job, "sp", "valid", "site")[-1] == last
    assert lines_below(spark, "hashed_rows", "ids", "train", "app") == ["r1", "r2", "r3", "r4", "r6"]


def test_field_aware_rows(spark, hand_dir):
    row = {r["id"]: r["features"] for r in jobs.encode_field_aware(spark, hand_dir).collect()}["r1"]
    assert [(f["field"], f["index"]) for f in row] == [(i, bucket_of(t)) for i, t in enumerate(TOKENS["r1"], 1)]
    assert all(f["value"] == pytest.approx((2 / 15) ** 0.5) for f in row)
    line = "r1 1 " + " ".join(f"{i}:{bucket_of(t)}:0.36514837167011077000" for i, t in enumerate(TOKENS["r1"], 1))
    assert lines_below(spark, "encode_field_aware", "sp", "train", "app")[0] == line
    sunk = {r["seq"]: r["line"] for r in jobs.sink_field_aware(spark, hand_dir).collect()}
    assert sunk[1].startswith(line) and lines_below(spark, "field_aware_rows", "sp", "train", "app")[0] == sunk[1]


def test_count_and_bias_tokens(spark):
    rows = spark.createDataFrame([(1, 42)], "seq int, user_cnt int")
    recipe = {"small": [EC.RecipeEntry("bias"), EC.RecipeEntry("count", None, "user_cnt", "user_count")]}
    got = EC.encode_recipes(rows, recipe, ["seq"]).first()["small"]
    assert got["tokens"] == ["bias", "user_count-42"] and got["buckets"] == [bucket_of("bias"), bucket_of("user_count-42")]


def test_bags_follow_from_weights(spark, hand_dir):
    weights, bags = jobs.bag_weights(spark, hand_dir), jobs.bag_features(spark, hand_dir)
    wanted: dict = {}
    for r in weights.collect():
        number = {"pub_domain": 16, "pub_id": 17}[r["field"]]
        wanted.setdefault((r["channel"], r["group_key"]), set()).add((number, bucket_of("group-" + r["token"]), round(r["weight"], 9)))
    got = {(r["channel"], r["group_key"]): [(f["field"], f["index"], round(f["value"], 9)) for f in r["features"]] for r in bags.collect()}
    assert {k: set(v) for k, v in got.items()} == wanted
    assert all([f[0] for f in v] == sorted(f[0] for f in v) for v in got.values())


def test_buckets_beyond_the_feature_count_are_an_error(spark, sf0001):
    rows = spark.createDataFrame([(1, [3, 1_000_000])], "label int, b array<int>")
    with pytest.raises(Exception, match="1000000 is not below the feature count"):
        rows.select(SK.libsvm_binary_line(F.col("label"), F.col("b"))).collect()
    jobs.sink_libsvm_weighted(spark, sf0001)
    files = glob.glob(f"{latest_output(spark, 'libsvm_weighted')}/feature_count/*.txt")
    assert [open(f).read().strip() for f in files] == ["1000000"]


def test_enriched_tables_are_written_as_compressed_csv(spark, hand_dir):
    table = jobs.enrich_base(spark, hand_dir)
    folder = f"{latest_output(spark, 'enrich_base')}/csv"
    files = glob.glob(f"{folder}/split=*/channel=*/part-*")
    assert files and all(f.endswith(".csv.gz") for f in files)
    stored = table.drop("split", "channel")
    read = SK.read_csv(spark, f"{folder}/split=*/channel=*", stored.schema)
    assert sorted(map(str, read.collect())) == sorted(map(str, stored.collect()))
