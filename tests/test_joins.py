"""Hot-key lookups give the same rows as a plain left join."""

from __future__ import annotations

from ctrflow.functions.identity import user_key
from ctrflow.operators.counts import attach_stored_counts, count_by, count_table
from ctrflow.operators.filters import filter_seen_users
from ctrflow.operators.joins import lookup_join
from hand_log import hand_log


def test_hot_keys_take_the_broadcast_path_with_equal_results(spark):
    rows = hand_log(spark).withColumn("user", user_key())
    table = count_by(rows.select("user", "hour"), ["user", "hour"], "n")
    plain = sorted(map(tuple, rows.join(table, ["user", "hour"], "left").select("seq", "n").collect()))
    for hot_rows, max_hot in [(1, 10_000), (2, 1), (5, 10), (100, 10)]:
        got = lookup_join(rows, table, ["user", "hour"], "n", hot_rows=hot_rows, max_hot_keys=max_hot)
        assert sorted(map(tuple, got.select("seq", "n").collect())) == plain


def test_null_keys_join_null_safely(spark):
    rows = spark.createDataFrame([(1, None), (2, "a"), (3, None), (4, "b")], "seq int, k string")
    table = count_by(rows.select("k"), ["k"], "n")
    for hot_rows in (1, 2, 3):
        got = sorted(map(tuple, lookup_join(rows, table, ["k"], "n", hot_rows=hot_rows, null_safe=True)
                         .select("seq", "n").collect()))
        assert got == [(1, 2), (2, 1), (3, 2), (4, 1)]


def test_seen_users_and_stored_counts_are_the_same_when_users_are_hot(spark):
    rows = hand_log(spark)
    for cold in (False, True):
        plain, hot = (sorted(r["seq"] for r in filter_seen_users(rows, cold, hot_rows=n).collect()) for n in (10**6, 1))
        assert plain == hot
    counts = count_table(rows)
    plain, hot = (sorted(attach_stored_counts(rows, counts, hot_rows=n).select(
        "seq", "device_id_count", "device_ip_count", "user_count", "user_hour_count").collect()) for n in (10**6, 1))
    assert plain == hot and all(min(r[1:]) > 0 for r in hot)
