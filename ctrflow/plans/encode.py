"""Feature recipes and encoders.

A recipe is data: an ordered list of entries (encoder, field, count_column,
token_name, threshold), the columns of the ``recipe_features`` table.  Each
entry becomes one token Column; the array of tokens is hashed to buckets in
the same ``select``, so encoding a table is one narrow projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrflow.functions import tokens as TK
from ctrflow.functions.hashing import bucket, buckets
from ctrflow.functions.identity import is_identified
from ctrflow.schema import NUM_BUCKETS, STANDARD_FIELDS


@dataclass(frozen=True)
class RecipeEntry:
    encoder: str
    field: str | None = None
    count_column: str | None = None
    token_name: str | None = None
    threshold: int | None = None


def _fields(names: list[str]) -> list[RecipeEntry]:
    return [RecipeEntry("field", f, None, f) for f in names]


# The base recipe: ten field tokens, the hour of day, address and device by
# rare-value backoff, the capped user-hour count and the user's click history.
BASE_RECIPE: list[RecipeEntry] = _fields(STANDARD_FIELDS) + [
    RecipeEntry("hour", "hour", None, "hour"),
    RecipeEntry("rare_backoff", "device_ip", "device_ip_count", "device_ip", 1000),
    RecipeEntry("rare_backoff", "device_id", "device_id_count", "device_id", 1000),
    RecipeEntry("capped_count", None, "smooth_user_hour_count", "smooth_user_hour_count", 30),
    RecipeEntry("history", None, "user_count", "user_click_histroy", 30),
]

# Every row feature of the field-aware encoding has this weight, so a row's
# squared weights sum to 2.
FIELD_AWARE_WEIGHT = math.sqrt(2) / math.sqrt(15)


def recipe_from_rows(rows) -> list[RecipeEntry]:
    """Recipe entries from rows of the recipe_features table, in position order."""
    return [RecipeEntry(r["encoder"], r["field"], r["count_column"], r["token_name"],
                        r["threshold"]) for r in sorted(rows, key=lambda r: r["position"])]


def recipes_from_table(recipe_features: DataFrame) -> dict[str, list[RecipeEntry]]:
    """Read the (small, fixed) recipe table into {recipe: entries}.

    Recipes are configuration, a hundred rows at most; they are read on the
    driver to build the token expressions.
    """
    by_recipe: dict[str, list] = {}
    for r in recipe_features.collect():
        by_recipe.setdefault(r["recipe"], []).append(r)
    return {k: recipe_from_rows(v) for k, v in sorted(by_recipe.items())}


def entry_token(e: RecipeEntry) -> Column:
    """The token Column of one recipe entry over an enriched table."""
    name = e.token_name
    if e.encoder == "field":
        return TK.field_token(name, F.col(e.field))
    if e.encoder == "hour":
        return TK.hour_token(F.col(e.field or "hour"))
    if e.encoder == "day":
        return TK.day_token(F.col(e.field or "hour"))
    if e.encoder == "rare_backoff":
        return TK.rare_backoff(name, F.col(e.field), F.col(e.count_column), e.threshold)
    if e.encoder == "count_backoff":
        return TK.count_backoff(name, F.col(e.count_column), e.threshold)
    if e.encoder == "capped_count":
        return TK.capped_count(name, F.col(e.count_column), e.threshold)
    if e.encoder == "history":
        return TK.history_token(name, F.col(e.count_column), F.col("user_click_history"), e.threshold)
    if e.encoder == "dual_history":
        return TK.dual_history_token(F.col(e.count_column), is_identified(),
                                     F.col("user_click_history"), F.col("user_click_history2"),
                                     e.threshold, name=name, name2=name + "2")
    if e.encoder == "log_bucket":
        return TK.log_bucket(F.col(e.count_column), e.threshold, name=name)
    if e.encoder == "count":
        return TK.count_token(name, F.col(e.count_column))
    if e.encoder == "bias":
        return TK.bias_token()
    raise ValueError(f"unknown encoder {e.encoder!r}")


def encode_recipes(enriched: DataFrame, recipes: dict[str, list[RecipeEntry]], keep: list[str],
                   num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """The ``keep`` columns and, per recipe, a struct of its name, tokens and buckets.

    Recipes share most entries.  Each distinct entry becomes one token column and one
    bucket column, hashed once per row, from which the recipes' arrays are put together.
    """
    entries = list(dict.fromkeys(e for recipe in recipes.values() for e in recipe))
    tokens = {e: f"_token{i}" for i, e in enumerate(entries)}
    hashed = {e: f"_bucket{i}" for i, e in enumerate(entries)}
    rows = enriched.select(*keep, *[entry_token(e).alias(t) for e, t in tokens.items()])
    rows = rows.select("*", *[bucket(F.col(tokens[e]), num_buckets).alias(b) for e, b in hashed.items()])
    return rows.select(*keep, *[
        F.struct(F.lit(name).alias("recipe"), F.array(*[tokens[e] for e in recipe]).alias("tokens"),
                 F.array(*[hashed[e] for e in recipe]).alias("buckets")).alias(name)
        for name, recipe in recipes.items()])


def encode(enriched: DataFrame, recipe: list[RecipeEntry], num_buckets: int = NUM_BUCKETS,
           keep: list[str] = ("seq", "id", "click", "split", "channel")) -> DataFrame:
    """Tokens and their buckets for every row of an enriched table."""
    return (enriched.select(*keep, F.array(*[entry_token(e) for e in recipe]).alias("tokens"))
            .withColumn("features", buckets(F.col("tokens"), num_buckets)))


def field_aware(features: Column, weight: float = FIELD_AWARE_WEIGHT) -> Column:
    """Number bucket features from 1 and give each the same weight."""
    return F.transform(features, lambda b, i: F.struct(
        (i + 1).cast("int").alias("field"), b.cast("int").alias("index"),
        F.lit(weight).cast("double").alias("value")))


def encode_base(enriched_base: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Fifteen hashed binary features per enriched base row."""
    return encode(enriched_base, BASE_RECIPE, num_buckets)


def encode_field_aware(enriched_base: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Fifteen numbered, equally weighted hashed features per enriched base row."""
    enc = encode_base(enriched_base, num_buckets)
    return enc.withColumn("features", field_aware(F.col("features")))
