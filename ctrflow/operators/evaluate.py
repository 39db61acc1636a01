"""Scoring, pairing, blending and evaluation of predictions.

Predictions are tables (model, id, p).  Blends and losses are aggregations:
partial per task, then merged, so only scalar results reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.functions.scores import clip, log_loss_term, logit, parse_number, sigmoid
from ctrflow.schema import VALID

# Rows per bucket of the dense index: seq is unique, so a bucket of this many
# consecutive seq values can never hold more rows than that.
INDEX_BUCKET_BITS = 20


def row_index(rows: DataFrame, order: str = "seq", partition: list[str] = (),
              bucket_bits: int = INDEX_BUCKET_BITS) -> DataFrame:
    """Add ``idx``: dense zero-based position of each row in ``order`` (unique, integral).

    No window spans all rows: rows are numbered inside buckets of
    2**bucket_bits consecutive order values, and each bucket's offset is the
    running total of the bucket counts (a window over the small bucket table).
    ``partition`` restarts the numbering per group (e.g. per channel or file).
    """
    part = list(partition)
    b = F.shiftright(F.col(order), bucket_bits)
    rows = rows.withColumn("_b", b)
    counts = rows.groupBy(*part, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*part, "_b", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*part, "_b").orderBy(order)) - 1
    numbered = rows.withColumn("_local", local)
    return (numbered.join(offsets, [*part, "_b"], "left")
            .withColumn("idx", (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_b", "_local", "_off"))


def zip_predictions(valid_rows: DataFrame, score_lines: DataFrame, fill: float = 0.0) -> DataFrame:
    """Pair the k-th score line of each channel's file with its k-th validation row.

    ``valid_rows``: (channel, seq, id, ...) validation rows; ``score_lines``:
    (channel, line_no, line).  A row without a line gets ``fill``; a line that
    is not a number gives NULL; lines beyond the rows are dropped.
    """
    r = row_index(valid_rows, "seq", ["channel"])
    s = row_index(score_lines, "line_no", ["channel"]).select(
        "channel", "idx", parse_number(F.trim(F.regexp_replace("line", "\r$", ""))).alias("_p"),
        F.lit(True).alias("_has"))
    out = r.join(s, ["channel", "idx"], "left")
    return out.withColumn("p", F.when(F.col("_has").isNull(), F.lit(fill)).otherwise(F.col("_p"))) \
              .drop("_p", "_has")


def log_loss_by_channel(pairs: DataFrame) -> DataFrame:
    """Mean log loss per channel and over all ('all'); NULL scores or clicks left out."""
    used = pairs.filter(F.col("p").isNotNull() & F.col("click").isNotNull())
    agg = used.rollup("channel").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg(log_loss_term(F.col("click"), F.col("p"))).alias("log_loss"))
    return agg.select(F.coalesce("channel", F.lit("all")).alias("channel"),
                      F.col("n").cast("bigint").alias("n"), "log_loss")


def labelled_validation(impressions: DataFrame) -> DataFrame:
    """(id, y) of validation rows with a known click."""
    return impressions.filter((F.col("split") == VALID) & F.col("click").isNotNull()).select(
        "id", F.col("click").cast("double").alias("y"))


def log_loss_by_id(predictions: DataFrame, labels: DataFrame, places: int = 5) -> DataFrame:
    """Per model: pairs of (score line, labelled validation row) with equal id and their log loss."""
    pairs = predictions.join(labels, "id", "inner")
    return pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.round(F.avg(log_loss_term(F.col("y"), F.col("p"))), places).alias("log_loss"))


def log_loss_vs_baseline(predictions: DataFrame, labels: DataFrame, candidate: str = "bag.app",
                         baseline: str = "base.app", places: int = 5) -> DataFrame:
    """Candidate and baseline loss over (candidate line, baseline line, labelled row) triples."""
    c = predictions.filter(F.col("model") == candidate).select("id", F.col("p").alias("_pc"))
    b = predictions.filter(F.col("model") == baseline).select("id", F.col("p").alias("_pb"))
    triples = c.join(b, "id").join(labels, "id")
    return triples.agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(log_loss_term(F.col("y"), F.col("_pc"))), places).alias("candidate_loss"),
        F.round(F.avg(log_loss_term(F.col("y"), F.col("_pb"))), places).alias("baseline_loss"),
    ).select(F.lit(candidate).alias("candidate"), F.lit(baseline).alias("baseline"),
             F.col("n").cast("bigint").alias("n"), "candidate_loss", "baseline_loss")


def blend_logit_mean(predictions: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Per id: sigmoid of the mean log-odds over all its score lines (no weights)."""
    if models is not None:
        predictions = predictions.filter(F.col("model").isin(list(models)))
    agg = predictions.groupBy("id").agg(F.avg(logit(F.col("p"))).alias("_m"),
                                        F.count(F.lit(1)).alias("n_lines"))
    return agg.select("id", clip(sigmoid(F.col("_m"))).alias("p"), F.col("n_lines").cast("bigint"))


def blend_models(predictions: DataFrame) -> DataFrame:
    """Per id: blended p and the number of distinct models that scored it."""
    agg = predictions.groupBy("id").agg(F.avg(logit(F.col("p"))).alias("_m"),
                                        F.count_distinct("model").alias("n_models"))
    return agg.select("id", clip(sigmoid(F.col("_m"))).alias("p"), F.col("n_models").cast("bigint"))


def table_diff(predictions: DataFrame, left: str = "base.app", right: str = "bag.app") -> DataFrame:
    """Ids missing on one side or scored differently; an id's last line (largest line_no) counts."""
    def side(model: str, name: str) -> DataFrame:
        return (predictions.filter(F.col("model") == model).groupBy("id")
                .agg(F.max_by("p", "line_no").alias(name)))
    joined = side(left, "left_p").join(side(right, "right_p"), "id", "full_outer")
    status = (F.when(F.col("right_p").isNull(), F.lit("left_only"))
              .when(F.col("left_p").isNull(), F.lit("right_only"))
              .when(F.col("left_p") == F.col("right_p"), F.lit("same"))
              .otherwise(F.lit("changed")))
    return joined.select("id", "left_p", "right_p", status.alias("status"))


def prediction_coverage(predictions: DataFrame, expected: DataFrame) -> DataFrame:
    """(model, id, issue, n): missing (expected, no line), repeated (> 1 line), unknown (not expected)."""
    lines = predictions.groupBy("model", "id").agg(F.count(F.lit(1)).alias("n"))
    exp = expected.select("model", "id").distinct().withColumn("_exp", F.lit(True))
    j = lines.join(exp, ["model", "id"], "full_outer").withColumn("n", F.coalesce("n", F.lit(0)))
    issues = F.filter(F.array(
        F.when(F.col("_exp").isNotNull() & (F.col("n") == 0), F.lit("missing")),
        F.when(F.col("n") > 1, F.lit("repeated")),
        F.when(F.col("_exp").isNull() & (F.col("n") > 0), F.lit("unknown"))), lambda x: x.isNotNull())
    return j.select("model", "id", F.explode(issues).alias("issue"), F.col("n").cast("bigint"))
