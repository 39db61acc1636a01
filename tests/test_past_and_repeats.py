"""Past click rates and repeated views where large keys take another way."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ctrflow.functions.identity import with_publisher
from ctrflow.operators.fields import field_drift
from ctrflow.operators.past_rates import attach_past_rates, earlier_clicks
from ctrflow.operators.repeat_views import ad_fatigue
from hand_log import hand_log


def test_past_rates_are_the_same_by_every_join(spark):
    rows = with_publisher(hand_log(spark))
    earlier = earlier_clicks(rows).cache()
    by_broadcast = {r.seq: r for r in attach_past_rates(rows, earlier).collect()}
    by_shuffle = {r.seq: r for r in attach_past_rates(rows, earlier, small_table=0, hot_rows=3).collect()}
    assert by_broadcast == by_shuffle and len(by_shuffle) == rows.count()
    assert by_broadcast[1].banner_pos_rate is None                            # nothing is past
    assert by_broadcast[6].banner_pos_rate == pytest.approx((1 + 3 / 5) / 2)  # one earlier row, clicked; 3 of 5 overall
    assert by_broadcast[10].pub_id_rate == pytest.approx(4 / 7)               # a new value


def test_views_count_on_across_blocks(spark):
    # Made-up views: one user sees an ad four times over two hours, another sees it once.
    log = hand_log(spark).filter("seq <= 5").withColumns({
        "device_id": F.when(F.col("seq") < 5, "d1").otherwise("d2"), "hour": F.when(F.col("seq") == 1, "14103123").otherwise("14103122"),
        "click": F.get(F.array(F.lit(0), F.lit(1), F.lit(0), F.lit(None), F.lit(0)), F.col("seq").cast("int") - 1)})
    want = [(1, 2, 0.5, 0.5), (2, 1, 0.0, 1.0), (3, 1, None, 1.0), (4, 1, 0.0, 1.0)]
    for bits in (0, 1, 20):
        assert sorted(map(tuple, ad_fatigue(log, block_bits=bits).collect())) == want


def test_drift_is_zero_for_equal_days_and_ln_2_for_new_values(spark):
    log = hand_log(spark)
    got = {r.field: (r.drift, r.new_share) for r in field_drift(log.withColumn("C14", F.substring("hour", 1, 6))).collect()}
    assert got["C1"] == (0.0, 0.0)
    assert got["C14"] == (pytest.approx(math.log(2)), 1.0)
