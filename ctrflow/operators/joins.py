"""Joining per-key statistics onto impressions when some keys are hot.

A table of per-key statistics (one row per key) carries, for each key, the
number of impressions holding it.  The hottest keys -- at most ``max_hot_keys``
of them, the top of that count, so the broadcast side is bounded by a fixed
number of rows whatever the data size -- take their values from a broadcast
join, map-side.  In the shuffle join that serves all other keys, the rows of
hot keys carry a salt that matches nothing and spreads them evenly over the
partitions.  A key holding a third of all impressions therefore never lands
in one shuffle partition, and the input is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000
HOT_ROWS = 1_000_000


def _cond(left: DataFrame, right: DataFrame, keys: list[str], rkeys: list[str], null_safe: bool) -> Column:
    out = F.lit(True)
    for k, r in zip(keys, rkeys):
        out = out & (left[k].eqNullSafe(right[r]) if null_safe else (left[k] == right[r]))
    return out


def lookup_join(rows: DataFrame, table: DataFrame, keys: list[str], count_col: str,
                hot_rows: int = HOT_ROWS, max_hot_keys: int = MAX_HOT_KEYS,
                null_safe: bool = False, spread_by: str = "seq", sizes: DataFrame | None = None) -> DataFrame:
    """``rows`` LEFT JOIN ``table`` on ``keys``; ``table`` has one row per key and
    ``count_col`` is the number of ``rows`` holding the key.  Rows of hot keys spread by
    the column ``spread_by``, or by all columns where it is missing.

    Where ``table`` holds no hot key at all, ``sizes`` (the keys and ``count_col``) tells
    which rows to spread; their values are NULL."""
    values = [c for c in table.columns if c not in keys]
    if sizes is not None:
        sizes = sizes.select(*keys, count_col, *[F.lit(None).cast(table.schema[v].dataType).alias(v)
                                                 for v in values if v != count_col])
    hk = [f"_hk{i}" for i in range(len(keys))]
    hot = ((table if sizes is None else sizes).filter(F.col(count_col) >= hot_rows).orderBy(F.col(count_col).desc()).limit(max_hot_keys)
           .select(*[F.col(k).alias(h) for k, h in zip(keys, hk)],
                   *[F.col(v).alias(f"_hv_{v}") for v in values], F.lit(True).alias("_hot")))
    first = rows.join(F.broadcast(hot), _cond(rows, hot, keys, hk, null_safe), "left").drop(*hk)
    is_hot = F.col("_hot").isNotNull()
    salt = F.when(is_hot, F.pmod(F.xxhash64(*([spread_by] if spread_by in rows.columns else rows.columns)), F.lit(1 << 30)) + 1
                  ).otherwise(F.lit(0).cast("bigint"))
    first = first.withColumn("_salt", salt)
    tk = [f"_tk{i}" for i in range(len(keys))]
    t = table.select(*[F.col(k).alias(h) for k, h in zip(keys, tk)],
                     *[F.col(v).alias(f"_cv_{v}") for v in values], F.lit(0).cast("bigint").alias("_tsalt"))
    cond = _cond(first, t, keys, tk, null_safe) & (first["_salt"] == t["_tsalt"])
    joined = first.join(t, cond, "left")
    return joined.select(*rows.columns, *[F.when(is_hot, F.col(f"_hv_{v}")).otherwise(F.col(f"_cv_{v}")).alias(v)
                                          for v in values])
