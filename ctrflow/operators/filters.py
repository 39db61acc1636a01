"""Row filters and traffic segments.

All tests are exact on the stored text (case, spaces and Unicode matter).
A NULL field fails a keep-test ('A') and passes a drop-test ('B', suffix).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.functions.identity import user_key
from ctrflow.operators.counts import count_by
from ctrflow.schema import SPLITS, TRAIN, VALID

Pair = tuple[str, str]


def starts_with(field: str, value: str) -> Column:
    """True when the field's text starts with value; False for NULL."""
    return F.coalesce(F.col(field).startswith(F.lit(value)), F.lit(False))


def ends_with(field: str, value: str) -> Column:
    return F.coalesce(F.col(field).endswith(F.lit(value)), F.lit(False))


def _all(conds: Iterable[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def prefix_condition(pairs: list[Pair]) -> Column:
    """Every field starts with its value."""
    return _all(starts_with(f, v) for f, v in pairs)


def not_prefix_condition(pairs: list[Pair]) -> Column:
    """No field starts with its value."""
    return _all(~starts_with(f, v) for f, v in pairs)


def not_suffix_condition(pairs: list[Pair]) -> Column:
    return _all(~ends_with(f, v) for f, v in pairs)


def filter_prefix(rows: DataFrame, pairs: list[Pair] = (("banner_pos", "1"),)) -> DataFrame:
    return rows.filter(prefix_condition(list(pairs)))


def filter_not_prefix(rows: DataFrame, pairs: list[Pair] = (("device_id", "a99f214a"),)) -> DataFrame:
    return rows.filter(not_prefix_condition(list(pairs)))


def filter_not_suffix(rows: DataFrame, pairs: list[Pair] = (("banner_pos", "1"),)) -> DataFrame:
    return rows.filter(not_suffix_condition(list(pairs)))


def filter_frequency(rows: DataFrame, field: str = "device_ip", n: int = 3,
                     counted: DataFrame | None = None) -> DataFrame:
    """Keep rows whose value of ``field`` occurs exactly n times in ``counted``.

    ``counted`` defaults to ``rows`` itself (the unfiltered log).  The values
    with exactly n rows are found by an aggregation and applied with a semi
    join (NULL is a value of its own).
    """
    from ctrflow.operators.joins import lookup_join
    base = rows if counted is None else counted
    counts = count_by(base.select(field), [field], "_n")
    # Every row learns its value's count (hot values by bounded broadcast), then
    # the exact-count test is a plain filter.
    return lookup_join(rows, counts, [field], "_n", null_safe=True).filter(F.col("_n") == n).drop("_n")


def distinct_users(rows: DataFrame) -> DataFrame:
    """Users of the training split with their number of training rows."""
    return count_by(rows.filter(F.col("split") == TRAIN).select(user_key().alias("user")),
                    ["user"], "n_rows")


def filter_seen_users(rows: DataFrame, cold: bool = False, **hot) -> DataFrame:
    """All training rows, plus validation rows whose user is (or, cold, is not) in training."""
    from ctrflow.operators.joins import lookup_join
    # Validation rows are joined, so a user is hot by the number of those.
    users = rows.groupBy(user_key().alias("_user")).agg(
        F.count_if(F.col("split") == VALID).alias("_n"), F.bool_or(F.col("split") == TRAIN).alias("_trained"))
    valid = rows.filter(F.col("split") == VALID).withColumn("_user", user_key())
    trained = F.coalesce("_trained", F.lit(False))
    kept_valid = lookup_join(valid, users, ["_user"], "_n", **hot).filter(
        ~trained if cold else trained).drop("_user", "_n", "_trained")
    return rows.filter(F.col("split") == TRAIN).unionByName(kept_valid)


# ---- segments --------------------------------------------------------------

def segment_rules_by_model(rules: DataFrame) -> dict[str, list[tuple[str, str, str]]]:
    """Read the (small, fixed) rule table into {model: [(kind, field, value), ...]}.

    The rule table is configuration, a handful of rows; it is read on the driver
    to build one filter expression per segment.
    """
    out: dict[str, list[tuple[str, str, str]]] = {}
    for r in rules.orderBy("model", "rule_no").collect():
        out.setdefault(r["model"], []).append((r["kind"], r["field"], r["value"]))
    return out


def rule_condition(rules: list[tuple[str, str, str]]) -> Column:
    """Kind 'A' keeps rows whose field starts with value; 'B' drops them;
    'C' keeps rows whose field ends with value; 'E' drops them."""
    conds = []
    for kind, field, value in rules:
        if kind == "A":
            conds.append(starts_with(field, value))
        elif kind == "B":
            conds.append(~starts_with(field, value))
        elif kind == "E":
            conds.append(~ends_with(field, value))
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
    return _all(conds)


def segment_membership(rows: DataFrame, segments: dict[str, list[tuple[str, str, str]]],
                       keep: list[str] = ("seq", "id", "split")) -> DataFrame:
    """One row per (model, row) membership, in a single scan of ``rows``.

    Each row gets the array of models whose rules it passes, which is then
    exploded; segments never affect each other.
    """
    models = F.array(*[F.when(rule_condition(r), F.lit(m)) for m, r in segments.items()])
    members = F.filter(models, lambda m: m.isNotNull())
    return rows.select(F.explode(members).alias("model"), *keep)


def segment_row_counts(rows: DataFrame, segments: dict[str, list[tuple[str, str, str]]]) -> DataFrame:
    """Member rows per model and split (zeros included) and whether both splits have rows."""
    counts = count_by(segment_membership(rows, segments, keep=["split"]), ["model", "split"], "n_rows")
    spark = rows.sparkSession
    frame = spark.createDataFrame([(m, s) for m in segments for s in SPLITS], "model string, split string")
    out = frame.join(counts, ["model", "split"], "left").withColumn(
        "n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
    return out.withColumn("trainable", F.min(F.col("n_rows") > 0).over(Window.partitionBy("model")))
