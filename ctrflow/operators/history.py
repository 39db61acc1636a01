"""Click histories per user and hour.

For each (user, hour) the *piece* is the click labels of its training rows in
arrival (seq) order, cut to the last four.  A row's history is the pieces of
its user's strictly earlier hours joined in hour order.  Rows of one hour share
a history and never see each other's labels; validation labels never enter.

Plan: the last-four selection is ``row_number() <= k`` over (user, hour),
which Spark executes with a partial group limit before the shuffle, so even a
user-hour with millions of impressions sends at most k rows per map task.
Histories are a running window over the aggregated (user, hour) table, whose
partitions hold one row per hour of a user, never the user's impressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrflow.schema import TRAIN

PIECE_LENGTH = 4


def hour_pieces(rows: DataFrame, piece_length: int = PIECE_LENGTH) -> DataFrame:
    """(user, hour, piece): the last labels of each user-hour's training rows."""
    train = rows.filter((F.col("split") == TRAIN) & F.col("click").isNotNull()).select(
        "user", "hour", "seq", "click")
    last = Window.partitionBy("user", "hour").orderBy(F.col("seq").desc())
    kept = train.withColumn("_rn", F.row_number().over(last)).filter(F.col("_rn") <= piece_length)
    return kept.groupBy("user", "hour").agg(
        F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("seq", "click"))),
                                    lambda x: x["click"].cast("string"))).alias("piece"))


def user_hour_stats(rows: DataFrame, max_len: int | None = None,
                    piece_length: int = PIECE_LENGTH) -> DataFrame:
    """One row per (user, hour): n_user_hour, n_user and the history before that hour.

    ``rows`` needs user, identified, hour, split, seq and click.
    """
    counts = rows.groupBy("user", "hour").agg(
        F.count(F.lit(1)).alias("n_user_hour"), F.first("identified").alias("identified"))
    table = counts.join(hour_pieces(rows, piece_length), ["user", "hour"], "left")
    by_user = Window.partitionBy("user")
    earlier = by_user.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    history = F.concat_ws("", F.collect_list("piece").over(earlier))
    if max_len is not None:
        history = F.right(history, F.lit(max_len))
    return table.select(
        "user", "hour", "identified", "n_user_hour",
        F.sum("n_user_hour").over(by_user).alias("n_user"),
        history.alias("history"))
