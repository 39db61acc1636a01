"""How clicks change as a user sees the same ad again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.functions.identity import text, user_key

# Views are numbered inside blocks of 2**BLOCK_BITS consecutive positions, so that no window
# spans all views of a user and ad.
BLOCK_BITS = 20


def ad_fatigue(rows: DataFrame, ad: str = "C14", block_bits: int = BLOCK_BITS) -> DataFrame:
    """(view, n, click_rate, first_click_rate) per number of times that a user has seen an ad.

    ``rows`` holds every impression once.  Views count from 1 by hour, then ``seq``.
    ``first_click_rate`` is the rate at first sight of the same users and ads that reach the
    view, so a difference is not due to other people.
    """
    pair = ["user", "ad"]
    block = [*pair, "hour", "block"]
    views = rows.select(user_key().alias("user"), text(ad).alias("ad"), "hour", "seq", "click",
                        F.shiftright("seq", block_bits).alias("block"))
    blocks = views.groupBy(*block).agg(F.count("*").alias("size"), F.min_by("click", "seq").alias("first_click"))
    ordered = Window.partitionBy(*pair).orderBy("hour", "block")
    blocks = blocks.select(
        *block, F.coalesce(F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("seen"),
        F.first("first_click").over(ordered).alias("first_click"))
    inside = F.row_number().over(Window.partitionBy(*block).orderBy("seq"))
    return (views.withColumn("inside", inside).join(blocks, block)
            .groupBy((F.col("seen") + F.col("inside")).alias("view"))
            .agg(F.count("*").alias("n"), F.avg("click").alias("click_rate"), F.avg("first_click").alias("first_click_rate")))
