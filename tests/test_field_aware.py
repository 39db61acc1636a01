"""Field-aware factorization machines: the formula, what they learn, and the registered job."""

from __future__ import annotations

import glob
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrflow import jobs
from ctrflow.functions.scores import log_loss_term
from ctrflow.plans import enrich as EN
from ctrflow.sources.tables import read_impressions
from hand_log import latest_output

ROWS = "seq bigint, id string, features array<struct<field:int, index:int, value:double>>"


def test_job_scores_each_row_better_than_a_constant(spark, sf001):
    got = jobs.model_field_aware(spark, sf001).cache()
    rows = EN.accepted(read_impressions(spark, sf001)).withColumn("channel", F.when(F.col("site_id") == "85f751fd", "app").otherwise("site"))
    valid = rows.filter("split = 'valid'")
    assert got.filter("p > 0 and p < 1").count() == got.select("seq").distinct().count() == valid.count()
    rates = rows.filter("split = 'train'").groupBy("channel").agg(F.avg("click").alias("rate"))
    loss, constant = got.join(valid.select("seq", "click"), "seq").join(rates, "channel").agg(
        F.avg(log_loss_term("click", "p")), F.avg(log_loss_term("click", "rate"))).first()
    assert loss < constant - 0.005
    out = latest_output(spark, "model_field_aware")
    assert glob.glob(f"{out}/fm/field_aware.*/weights-3/*.parquet") and glob.glob(f"{out}/reports/field_aware/part-*")
    assert spark.read.text(f"{out}/pool/field_aware.prd").count() == valid.count()
