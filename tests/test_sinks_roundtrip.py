"""Sinks read back to what was written."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ctrflow.plans import enrich as EN
from ctrflow.sources import lines as LN
from ctrflow.sources import sinks as SK
from hand_log import hand_log


def test_enriched_csv_round_trip_keeps_empty_history(spark):
    table = EN.enrich_base(hand_log(spark))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    SK.write_csv(table, out, ["split", "channel"])
    back = SK.read_csv(spark, out, table.drop("split", "channel").schema)
    got = {r["id"]: r["user_click_history"] for r in back.collect()}
    assert got["r1"] == "" and got["r8"] == "00110" and got["r6"] == "0011"


def test_libsvm_lines_read_back_with_fixed_feature_count(spark):
    rows = spark.createDataFrame([(1, [3, 0, 3, 999999]), (0, [5])], "label int, b array<int>")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/svm"
    SK.write_text(rows.select(SK.libsvm_binary_line(F.col("label"), F.col("b")).alias("line")), out)
    back = spark.read.format("libsvm").option("numFeatures", 1000000).load(out).collect()
    by_label = {r["label"]: r["features"] for r in back}
    v = by_label[1.0]
    assert v.size == 1000000 and list(v.indices) == [0, 3, 999999] and list(v.values) == [1.0, 2.0, 1.0]


def test_text_files_read_as_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.prd"), "w") as f:
        f.write("id,click\nx1,0.5\nx2,0.25\n")
    lines = LN.read_text_files(spark, folder).withColumn(
        "file_name", F.concat(F.lit("pool/"), F.regexp_extract("file_name", r"([^/]*)$", 1)))
    got = sorted((r["id"], r["p"]) for r in LN.scan_prediction_pool(lines).collect())
    assert got == [("x1", 0.5), ("x2", 0.25)]


def test_raw_csv_logs_resolve_columns_by_name(spark):
    from ctrflow.sources.tables import read_impression_files
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = hand_log(spark)
    cols = [c for c in log.columns if c not in ("split", "seq")]
    # Columns written in another order than the log's, to check resolution by header.
    shuffled = list(reversed(cols))
    for split in ("train", "valid"):
        part = log.filter(F.col("split") == split).orderBy("seq").select(*shuffled).coalesce(1)
        part.write.option("header", True).csv(f"{folder}/{split}")
    back = read_impression_files(spark, f"{folder}/train", f"{folder}/valid")
    got = [(r["id"], r["click"], r["split"]) for r in back.orderBy("seq").collect()]
    want = [(r["id"], r["click"], r["split"]) for r in log.orderBy("seq").collect()]
    assert got == want
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in log.schema]


def test_compressed_lines_are_smaller_and_read_back(spark, tmp_path):
    rows = spark.range(0, 2000, 1, 1).select(F.concat(F.lit("0 7:0.36514837167011077 "), F.col("id").cast("string")).alias("line"))
    size = {}
    for kind in ("none", "gzip"):
        SK.write_text(rows, f"{tmp_path}/{kind}", compression=kind)
        size[kind] = sum(os.path.getsize(f"{tmp_path}/{kind}/{f}") for f in os.listdir(f"{tmp_path}/{kind}") if f.startswith("part-"))
        assert sorted(spark.read.text(f"{tmp_path}/{kind}").collect()) == sorted((r.line,) for r in rows.collect())
    assert size["gzip"] * 4 < size["none"]
