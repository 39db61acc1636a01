"""Streaming counts and histories against the jobs that read the whole log at once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ctrflow import jobs
from ctrflow.schema import IMPRESSION_SCHEMA
from ctrflow.sources.tables import read_impressions
from ctrflow.streaming import counts


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_counts_go_on_after_a_restart(spark, sf0001):
    imp = read_impressions(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (F.col("seq") < 1000, F.col("seq") >= 1000):
        imp.filter(part).write.mode("append").parquet(os.path.join(folder, "stream"))
        stream = spark.readStream.schema(IMPRESSION_SCHEMA).parquet(os.path.join(folder, "stream"))
        counts.start(stream, f"{folder}/tables", f"{folder}/checkpoint").awaitTermination()
    assert rows_of(counts.current_counts(spark, f"{folder}/tables")) == rows_of(jobs.merge_counts(spark, sf0001))
