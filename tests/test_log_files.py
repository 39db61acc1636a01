"""Raw logs delivered as several CSV files, and repeated deliveries."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ctrflow.operators.deliveries import mark_repeats
from ctrflow.schema import RAW_COLUMNS
from ctrflow.sources.log_files import read_log_files

# Made up for the test: values that a careless reader would cut, trim or convert.
ODD_VALUES = ["0012", " padded ", "a,b", 'say "hi"', '"', "two\nlines", "win\r\ndows", "é\U0001F600", "\\", "99999999999999999999", "#x", "\t"]


def quoted(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


def test_files_with_their_own_column_orders(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wanted, number = [], 0
    for split, sizes in (("train", [3, 40, 0, 1]), ("valid", [2, 5])):
        os.makedirs(f"{root}/{split}")
        position = 0
        for part, size in enumerate(sizes):
            columns = RAW_COLUMNS[part * 7:] + RAW_COLUMNS[:part * 7]
            if part == 1:
                columns = [c for c in columns if c != "C21"] + ["unknown column"]
            with open(f"{root}/{split}/part {part}+.csv", "w", newline="") as file:
                file.write(",".join(columns) + "\n")
                for _ in range(size):
                    row = {c: ODD_VALUES[(number + i) % len(ODD_VALUES)] for i, c in enumerate(RAW_COLUMNS)} | {"click": str(number % 2), "C20": ""}
                    file.write(",".join(quoted(row.get(c, "x")) for c in columns) + "\n")
                    row |= {"C20": None, "click": number % 2} | ({"C21": None} if part == 1 else {})
                    wanted.append(tuple(row[c] for c in RAW_COLUMNS) + (split, position))
                    position, number = position + 1, number + 1
    got = read_log_files(spark, {split: f"{root}/{split}" for split in ("train", "valid")})
    assert sorted(map(tuple, got.collect()), key=lambda r: r[-2:]) == wanted
    assert read_log_files(spark, {"train": f"{root}/train"}).count() == 44


def test_repeats_of_common_ids(spark):
    rows = [(i, f"i{i % 3}" if i > 50 else "hot", i) for i in range(100)] + [(200, None, 1), (201, None, 1)]
    log = spark.createDataFrame(rows[::-1], "seq bigint, id string, click int")
    first = {}
    for seq, key, _ in rows:
        first.setdefault(key, seq)
    for hot in ({}, {"hot_rows": 20, "max_hot_keys": 5}):  # with and without the way for very common ids
        marked = {r.seq: (r.n_deliveries, r.kept_seq) for r in mark_repeats(log, **hot).collect()}
        assert marked == {seq: (1, seq) if key is None else (sum(k == key for _, k, _ in rows), first[key]) for seq, key, _ in rows}
        assert mark_repeats(log.filter(F.col("seq").isin(list(first.values()))), **hot).filter("seq > kept_seq").count() == 0
