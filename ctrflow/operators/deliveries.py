"""Impressions that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrflow.operators.joins import lookup_join


def mark_repeats(rows: DataFrame, **hot) -> DataFrame:
    """``rows`` with ``n_deliveries`` of their id and ``kept_seq``, the position of its first delivery.

    Only ids that occur more than once are joined; rows of an id with very many deliveries
    are spread.  A row without an id repeats nothing.
    """
    repeated = rows.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count("*").alias("n_deliveries"), F.min("seq").alias("kept_seq")).filter("n_deliveries > 1")
    marked = lookup_join(rows, repeated, ["id"], "n_deliveries", **hot)
    return marked.withColumns({"n_deliveries": F.coalesce("n_deliveries", F.lit(1)).cast("bigint"),
                               "kept_seq": F.coalesce("kept_seq", "seq")})
