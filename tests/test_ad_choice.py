"""The chosen ads against scoring every candidate row by the model itself."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ctrflow import jobs
from ctrflow.functions.hashing import buckets
from ctrflow.functions.scores import log_loss_term
from ctrflow.plans import ad_choice as AC
from ctrflow.plans import model as M
from hand_log import latest_output


def test_choice_equals_scoring_every_candidate(spark, sf0001):
    chosen = jobs.choose_ads(spark, sf0001).cache()
    out = latest_output(spark, "choose_ads")
    rows, ads = spark.read.parquet(f"{out}/encoded"), spark.read.parquet(f"{out}/ads")
    valid = rows.filter("split = 'valid'").drop("click").cache()

    # Every validation row with every ad of its size, its four tokens put in place and scored as a whole row.
    tokens = F.transform("tokens", lambda t: F.coalesce(*[
        F.when(t.startswith(f"{f}-"), F.concat(F.lit(f"{f}-"), F.col(f"ad_{f}"))) for f in AC.AD_FIELDS], t))
    some = valid.filter("seq % 5 = 0")
    every = some.join(ads.select(*[F.col(f).alias(f"ad_{f}") for f in AC.AD_FIELDS], *AC.SIZE_FIELDS), AC.SIZE_FIELDS)
    every = every.withColumn("entries", M.binary_entries(buckets(tokens)))
    codes = [f"ad_{f}" for f in AC.AD_FIELDS]
    priced = M.score_saved(f"{out}/fm", every, ["seq", *codes])
    best = Window.partitionBy("seq").orderBy(F.round("p", 12).desc(), *codes)
    want = {(r.seq, r.rank): r.p for r in priced.withColumn("rank", F.row_number().over(best)).filter("rank <= 3").collect()}
    got = {(r.seq, r["rank"]): r.p for r in chosen.filter("seq % 5 = 0").collect()}
    assert len(want) > 50 and got == {k: pytest.approx(p, abs=1e-9) for k, p in want.items()}
    # The named ad has the stated probability.
    of_ad = {(r.seq, *[r[c] for c in codes]): r.p for r in priced.collect()}
    assert all(of_ad[(r.seq, r.C14, r.C17, r.C20, r.C21)] == pytest.approx(r.p, abs=1e-9) for r in chosen.filter("seq % 5 = 0").collect())

    # The ad shown is among the three, or no likelier than the third.
    shown = valid.join(ads.select(*AC.AD_FIELDS, *AC.SIZE_FIELDS), [*AC.AD_FIELDS, *AC.SIZE_FIELDS]).select("seq", *[F.col(f).alias(f"ad_{f}") for f in AC.AD_FIELDS])
    same = F.lit(True)
    for f in AC.AD_FIELDS:
        same = same & (F.col(f) == F.col(f"ad_{f}"))
    per_row = chosen.join(shown, "seq").groupBy("seq").agg(F.max(same).alias("among"), F.min("p").alias("third"), F.first("shown_p").alias("shown_p"))
    assert per_row.count() > 100 and per_row.filter("not among and shown_p > third").count() == 0

    # Ads priced in several passes give the same choice.
    again = AC.choose_ads(f"{out}/fm", valid, ads, ads_per_pass=100)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, chosen.collect()))
    assert AC.choose_ads(f"{out}/fm", valid, ads.limit(0)).count() == 0


def test_probability_of_the_shown_ad_beats_a_constant(spark, sf001):
    got = jobs.choose_ads(spark, sf001).filter("rank = 1")
    rows = spark.read.parquet(f"{latest_output(spark, 'choose_ads')}/encoded")
    rate = rows.filter("split = 'train'").agg(F.avg("click")).first()[0]
    loss, constant = got.join(rows.select("seq", "click"), "seq").agg(
        F.avg(log_loss_term("click", "shown_p")), F.avg(log_loss_term("click", F.lit(rate)))).first()
    assert loss < constant


def test_few_ads_are_priced_and_none_of_the_best_is_missed(monkeypatch):
    rng = np.random.default_rng(3)
    # A made-up model; rows and ads share some buckets, and every ad is there twice.
    model = np.arange(9000), -1.0, rng.normal(size=9000) * 0.1, rng.normal(size=(9000, 4)) * 0.3
    codes = rng.integers(900, 9000, (1000, 4))
    rows, ads = AC._Parts(rng.integers(0, 1000, (300, 11)), model, 0.4), AC._Parts(np.concatenate([codes, codes]), model, 0.4)
    at, price, priced = np.arange(300), AC._probabilities, []
    every = price(-1.0, rows, at, ads, slice(None))
    monkeypatch.setattr(AC, "_probabilities", lambda *a: priced.append(price(*a)) or priced[-1])
    row, ad, rank, p = AC._best(-1.0, rows, at, ads, 3)
    want = np.argsort(-every, axis=1, kind="stable")[:, :3]
    assert (ad.reshape(300, 3) == want).all() and (p == every[row, ad]).all() and (rank.reshape(300, 3) == [1, 2, 3]).all()
    assert sum(x.size for x in priced) < every.size / 20
