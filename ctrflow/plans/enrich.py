"""Enriched impression tables: user counts, click histories, unified publisher.

Plan of ``enrich``: the (user, hour) statistics (counts, user totals and
histories) are computed on aggregated data and attached with one join on
(user, hour); the address counts with one join on device_ip.  Device-id counts
need no join of their own: an identified device's count equals its user's
count ('id-' + device_id is one-to-one), and every unknown-device row shares
one count, a scalar subquery.  So the full-width rows are shuffled twice.
Adaptive execution splits skewed join partitions (a shared address or a hot
user-hour) and broadcasts a side only when its measured size is small.
The hottest keys of each join are joined by broadcast from a bounded top-k
(see ``ctrflow.operators.joins``), so no shuffle partition holds a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrflow.functions.identity import is_identified, user_key, with_publisher
from ctrflow.operators.counts import count_by
from ctrflow.operators.history import user_hour_stats
from ctrflow.operators.joins import lookup_join
from ctrflow.schema import SIGNATURE_COLUMNS

BASE_COLUMNS = [
    "seq", "split", "channel", "id", "click", "hour", "banner_pos", "device_id", "device_ip",
    "device_model", "device_conn_type", "C14", "C17", "C20", "C21", "pub_id", "pub_domain",
    "pub_category", "device_id_count", "device_ip_count", "user_count",
    "smooth_user_hour_count", "user_click_history",
]

SEGMENT_COLUMNS = [
    "seq", "split", "id", "click", "hour", "banner_pos", "device_id", "device_ip",
    "device_model", "device_type", "device_conn_type", "C1", "C14", "C15", "C16", "C17",
    "C18", "C19", "C20", "C21", "pub_id", "pub_domain", "pub_category", "device_id_cnt",
    "device_ip_cnt", "user_cnt", "user_hour_cnt", "user_click_history", "sp1_cnt",
    "user_click_history2",
]

# Names of the count columns in the two enriched layouts, by what they count.
COUNT_ALIASES = {
    "device_id_count": "n_device_id", "device_id_cnt": "n_device_id",
    "device_ip_count": "n_device_ip", "device_ip_cnt": "n_device_ip",
    "user_count": "n_user", "user_cnt": "n_user",
    "smooth_user_hour_count": "n_user_hour", "user_hour_cnt": "n_user_hour",
    "sp1_cnt": "n_signature",
}


def accepted(impressions: DataFrame) -> DataFrame:
    """Rows that can be trained or evaluated on: click is known."""
    return impressions.filter(F.col("click").isNotNull())


def quarantined(impressions: DataFrame) -> DataFrame:
    return impressions.filter(F.col("click").isNull()).withColumn("reason", F.lit("click is NULL"))


def signature_key():
    return F.struct(*[F.col(c) for c in SIGNATURE_COLUMNS])


def enrich(rows: DataFrame, signature: bool = False, max_len: int | None = None) -> DataFrame:
    """Add counts and histories to ``rows``, all computed over ``rows`` themselves.

    Adds: user, identified, channel, pub_*, n_user_hour, n_user, n_device_id,
    n_device_ip, history (identified users, else ''), history2 (unknown
    devices, else '') and, with ``signature``, n_signature.
    """
    rows = with_publisher(rows.withColumns({"user": user_key(), "identified": is_identified()}))
    stats = user_hour_stats(rows, max_len=max_len)
    anonymous_rows = rows.filter(~F.col("identified")).agg(F.count(F.lit(1))).scalar()
    ip = count_by(rows.select("device_ip"), ["device_ip"], "n_device_ip")
    out = lookup_join(rows, stats.drop("identified"), ["user", "hour"], "n_user_hour")
    out = lookup_join(out, ip, ["device_ip"], "n_device_ip", null_safe=True)
    out = out.withColumns({
        "n_device_id": F.when(F.col("identified"), F.col("n_user")).otherwise(anonymous_rows),
        "history2": F.when(F.col("identified"), F.lit("")).otherwise(F.col("history")),
        "history": F.when(F.col("identified"), F.col("history")).otherwise(F.lit("")),
    })
    if signature:
        sig = (rows.select(signature_key().alias("_sig")).groupBy("_sig")
               .agg(F.count(F.lit(1)).alias("n_signature")))
        out = lookup_join(out.withColumn("_sig", signature_key()), sig, ["_sig"], "n_signature").drop("_sig")
    return out


def base_layout(enriched: DataFrame, more: list[str] = ()) -> DataFrame:
    """The 23-column base table, after the columns ``more``."""
    return enriched.select(*more, *[
        F.col(c) for c in BASE_COLUMNS[:18]
    ], F.col("n_device_id").cast("bigint").alias("device_id_count"),
        F.col("n_device_ip").cast("bigint").alias("device_ip_count"),
        F.col("n_user").cast("bigint").alias("user_count"),
        F.col("n_user_hour").cast("bigint").alias("smooth_user_hour_count"),
        F.col("history").alias("user_click_history"))


def segment_layout(enriched: DataFrame) -> DataFrame:
    """The 30-column segment table."""
    return enriched.select(*[F.col(c) for c in SEGMENT_COLUMNS[:23]],
                           F.col("n_device_id").cast("bigint").alias("device_id_cnt"),
                           F.col("n_device_ip").cast("bigint").alias("device_ip_cnt"),
                           F.col("n_user").cast("bigint").alias("user_cnt"),
                           F.col("n_user_hour").cast("bigint").alias("user_hour_cnt"),
                           F.col("history").alias("user_click_history"),
                           F.col("n_signature").cast("bigint").alias("sp1_cnt"),
                           F.col("history2").alias("user_click_history2"))


def enrich_base(impressions: DataFrame, max_len: int | None = None) -> DataFrame:
    """Enriched base table over the accepted rows of both splits."""
    return base_layout(enrich(accepted(impressions), max_len=max_len))


def enrich_segment(impressions: DataFrame, segment_condition, max_len: int | None = None) -> DataFrame:
    """Enriched table of one segment; every count and history is taken inside it."""
    rows = accepted(impressions).filter(segment_condition)
    return segment_layout(enrich(rows, signature=True, max_len=max_len))
