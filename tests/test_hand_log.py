"""Counts, histories, filters and bags on the hand-sized log."""

from __future__ import annotations

from pyspark.sql import functions as F

from ctrflow.functions import hours as H
from ctrflow.operators import filters as FL
from ctrflow.plans import enrich as EN
from hand_log import EXPECTED, hand_log


def test_counts_and_histories(spark):
    e = EN.enrich(hand_log(spark), signature=True)
    got = {r["id"]: (r["n_device_id"], r["n_device_ip"], r["n_user"], r["n_user_hour"], r["n_signature"],
                     r["history"], r["history2"]) for r in e.collect()}
    assert got == EXPECTED


def test_history_ignores_validation_and_same_hour_labels(spark):
    log = hand_log(spark)
    flipped = log.withColumn("click", F.when(F.col("split") == "valid", 1 - F.col("click"))
                             .when(F.col("id") == "r6", 1 - F.col("click")).otherwise(F.col("click")))
    a = {r["id"]: r["history"] for r in EN.enrich(log).collect()}
    b = {r["id"]: r["history"] for r in EN.enrich(flipped).collect()}
    # r6's own label is in its hour, so no row of that hour or earlier may change.
    assert all(a[k] == b[k] for k in a if k not in ("r8", "r9"))
    assert b["r8"] == "00111"


def test_max_len_keeps_last_labels(spark):
    e = EN.enrich(hand_log(spark), max_len=4)
    assert {r["id"]: r["history"] for r in e.collect()}["r8"] == "0110"


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_prefix_and_suffix_filters(spark):
    log = hand_log(spark)
    assert ids(FL.filter_prefix(log, [("banner_pos", "1")])) == sorted(["r2", "r3", "r4", "r10"])
    assert ids(FL.filter_not_suffix(log, [("banner_pos", "1")])) == sorted(
        ["r1", "r4", "r6", "r7", "r8", "r9", "r11"])


def test_frequency_and_seen_user_filters(spark):
    log = hand_log(spark)
    assert ids(FL.filter_frequency(log, "device_ip", 3)) == sorted(["r6", "r7", "r10"])
    seen = ids(FL.filter_seen_users(log))
    cold = ids(FL.filter_seen_users(log, cold=True))
    assert "r11" not in seen and len(seen) == 10
    assert sorted(set(cold) - {f"r{i}" for i in range(1, 8)}) == ["r11"]


def test_hour_arithmetic(spark):
    df = spark.createDataFrame([("14103123", "14110101"), ("26022823", "26030101")], "a string, b string")
    r = df.select(H.shift_hours(F.col("a"), 1).alias("s"), H.hour_gap(F.col("a"), F.col("b")).alias("g"),
                  H.shift_hours(H.shift_hours(F.col("a"), 5), -5).alias("back")).collect()
    assert [x["s"] for x in r] == ["14110100", "26030100"]
    assert [x["g"] for x in r] == [2, 2]
    assert [x["back"] for x in r] == ["14103123", "26022823"]


def test_repartitioning_changes_nothing(spark, sf0001):
    from ctrflow.sources.tables import read_impressions
    imp = read_impressions(spark, sf0001)
    a = sorted(map(tuple, EN.enrich_base(imp).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = sorted(map(tuple, EN.enrich_base(imp.repartition(7, "hour")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
