"""What single fields tell: how well each predicts clicks, where a model errs, and how traffic moves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.functions.scores import log_loss_term
from ctrflow.schema import CATEGORICAL_COLUMNS, TRAIN


def with_values(rows: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """One row per row and field: the ``keep`` columns with field and value; NULL reads as ''."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit("")).alias("value")) for f in fields])
    return rows.select(*keep, F.inline(pairs))


def screen_fields(rows: DataFrame, fields: list[str] = ("hour", *CATEGORICAL_COLUMNS)) -> DataFrame:
    """(field, log_loss, baseline_loss, unseen_share): clicks of validation rows predicted from one field alone.

    A value predicts its click rate in training, drawn towards the overall rate by one
    row's worth.  All losses follow from one count per field and value, so each row is read
    once and only counts are shuffled.  ``hour`` stands for the hour of the day.
    """
    labelled = rows.filter(F.col("click").isNotNull()).withColumn("hour", F.substring("hour", -2, 2))
    train = F.col("split") == TRAIN
    counts = (with_values(labelled, list(fields), ["split", "click"]).groupBy("field", "value")
              .agg(F.count_if(train).alias("n"), F.count_if(train & (F.col("click") == 1)).alias("c"),
                   F.count_if(~train).alias("n_new"), F.count_if(~train & (F.col("click") == 1)).alias("c_new")))
    rate = labelled.filter(train).agg(F.avg("click")).scalar()
    loss = lambda p: F.col("c_new") * log_loss_term(F.lit(1.0), p) + (F.col("n_new") - F.col("c_new")) * log_loss_term(F.lit(0.0), p)
    priced = counts.withColumn("rate", rate).select(
        "field", "n", "n_new", loss((F.col("c") + F.col("rate")) / (F.col("n") + 1)).alias("loss"), loss(F.col("rate")).alias("base"))
    total = F.sum("n_new")
    return priced.groupBy("field").agg(
        F.try_divide(F.sum("loss"), total).alias("log_loss"), F.try_divide(F.sum("base"), total).alias("baseline_loss"),
        F.try_divide(F.sum(F.when(F.col("n") == 0, F.col("n_new")).otherwise(0)), total).alias("unseen_share"))


def error_by_slice(predictions: DataFrame, labelled: DataFrame, fields: list[str] = CATEGORICAL_COLUMNS,
                   eps: float = 1e-9) -> DataFrame:
    """(field, value, n, click_rate, mean_p, log_loss) per value of every field.

    ``predictions`` has one p per id; every row of ``labelled`` with that id counts.
    """
    rows = labelled.join(predictions.select("id", "p"), "id").withColumn("loss", log_loss_term(F.col("click"), F.col("p"), eps))
    return with_values(rows, list(fields), ["click", "p", "loss"]).groupBy("field", "value").agg(
        F.count("*").alias("n"), F.avg("click").alias("click_rate"), F.avg("p").alias("mean_p"), F.avg("loss").alias("log_loss"))


def field_drift(rows: DataFrame, fields: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """(day, field, drift, new_share): how far each day's values have moved from those of all earlier days.

    ``drift`` is the Jensen-Shannon divergence of the two distributions, from 0 (equal) to ln 2
    (nothing in common); ``new_share`` is the share of rows whose value no earlier day has.
    Only the values of a day are visited: all others add half of ln 2 times their earlier
    share, which is what the visited ones leave over.
    """
    days = rows.withColumn("day", F.substring("hour", 1, 6))
    running = lambda *keys: Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = with_values(days, list(fields), ["day"]).groupBy("field", "value", "day").agg(F.count("*").alias("n"))
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(running("field", "value")), F.lit(0)))
    # One row per day of the log.
    totals = days.groupBy("day").agg(F.count("*").alias("day_rows")).withColumn("past_rows", F.sum("day_rows").over(running(F.lit(0))))
    a, b = F.col("n") / F.col("day_rows"), F.col("before") / F.col("past_rows")
    term = lambda x: F.when(x > 0, x * F.log(2 * x / (a + b))).otherwise(0.0)
    per_day = counts.join(F.broadcast(totals.filter("past_rows > 0")), "day").groupBy("day", "field")
    gone = 1 - F.sum("before") / F.first("past_rows")
    return per_day.agg(F.greatest((F.sum(term(a) + term(b)) + gone * math.log(2)) / 2, F.lit(0.0)).alias("drift"),
                       (F.sum(F.when(F.col("before") == 0, F.col("n")).otherwise(0)) / F.first("day_rows")).alias("new_share"))
