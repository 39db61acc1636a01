"""Stored count tables and estimated cardinalities."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ctrflow import jobs
from ctrflow.operators import counts as C
from ctrflow.sources.tables import read_impressions


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_batches_merge_in_any_order_and_only_once(spark, sf0001):
    imp = read_impressions(spark, sf0001).withColumn("_day", F.substring("hour", 1, 6))
    days = sorted(r[0] for r in imp.select("_day").distinct().collect())
    store = C.CountStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    for day in reversed(days):
        assert store.merge(day, C.count_table(imp.filter(F.col("_day") == day)))
    assert not store.merge(days[0], C.count_table(imp.filter(F.col("_day") == days[0])))
    assert rows(store.table()) == rows(C.count_table(imp.drop("_day")))


def test_attach_counts_from_store_gives_zero_for_missing_keys(spark, sf0001):
    imp = read_impressions(spark, sf0001)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    store = C.CountStore(spark, path)
    store.merge("train", C.count_table(imp.filter(F.col("split") == "train")))
    got = jobs.attach_counts(spark, sf0001, store_path=path)
    valid_only = got.join(imp.filter("split = 'valid'").select("seq"), "seq")
    assert got.count() == imp.count()
    assert valid_only.filter(F.col("user_hour_count") == 0).count() > 0
    full = {r["seq"]: tuple(r)[2:] for r in jobs.attach_counts(spark, sf0001).collect()}
    stored = {r["seq"]: tuple(r)[2:] for r in got.collect()}
    assert all(stored[k][0] <= full[k][0] for k in full)


def test_estimated_cardinality_within_five_percent(spark, sf001):
    exact = {r["field"]: r["n_distinct"] for r in jobs.feature_cardinality(spark, sf001).collect()}
    est = {r["field"]: r["n_distinct_estimate"] for r in jobs.approx_feature_cardinality(spark, sf001).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def test_row_index_of_a_subset(spark, sf0001):
    got = jobs.row_index(spark, sf0001, "split = 'valid' AND site_id = '85f751fd'").orderBy("seq").collect()
    assert [r["idx"] for r in got] == list(range(len(got)))
