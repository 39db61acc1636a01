"""Stores survive failed reads; hours ignore the session's zone; files keep their order."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ctrflow.functions.hours import hour_gap, shift_hours
from ctrflow.operators.counts import CountStore
from ctrflow.operators.joins import lookup_join
from ctrflow.schema import IMPRESSION_SCHEMA
from ctrflow.sources.tables import read_impression_files


def test_a_failed_read_loses_no_batch(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    store = CountStore(spark, path)
    counts = spark.createDataFrame([("user", "a", None, 2)], "kind string, key string, hour string, n bigint")
    assert store.merge("first", counts)
    # Made up for the test: a ledger file that is no Parquet file.
    damaged = f"{path}/ledger/part-damaged.parquet"
    with open(damaged, "w") as file:
        file.write("damaged")
    with pytest.raises(Exception):
        store.merge("second", counts)
    os.remove(damaged)
    assert store.merge("second", counts) and not store.merge("first", counts)
    assert [r["n"] for r in store.table().collect()] == [4]


def test_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([("26030801", "26030804"), ("26022823", "26030101"), ("26023001", "x"), (None, None)], "a string, b string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = rows.select(shift_hours("a", 1), hour_gap("a", "b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [("26030802", 3), ("26030100", 2), (None, None), (None, None)]


def test_rows_of_several_files_keep_delivery_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = [f.name for f in IMPRESSION_SCHEMA.fields if f.name not in ("split", "seq")]
    assert names[:2] == ["id", "click"]
    header, tail, number = ",".join(names) + "\n", ",1" * (len(names) - 2), 0
    for split, sizes in (("train", (2, 900, 30)), ("valid", (500, 1))):
        os.makedirs(f"{folder}/{split}")
        for part, size in enumerate(sizes):
            with open(f"{folder}/{split}/{part}.csv", "w") as file:
                file.write(header + "".join(f"{number + i},0{tail}\n" for i in range(size)))
            number += size
    assert len(glob.glob(f"{folder}/*/*.csv")) == 5
    rows = read_impression_files(spark, f"{folder}/train", f"{folder}/valid").select("id", "seq").collect()
    assert sorted(r["seq"] for r in rows) == list(range(number)) and all(int(r["id"]) == r["seq"] for r in rows)


def test_lookups_read_only_the_columns_they_need(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rows"
    spark.range(50).selectExpr("id AS seq", "id % 3 AS k", "id AS wide").write.parquet(path)
    rows = spark.read.parquet(path)
    plan = lookup_join(rows, rows.groupBy("k").agg(F.count("*").alias("n")), ["k"], "n").select("seq", "n")
    assert "wide:" not in plan._jdf.queryExecution().executedPlan().toString()
