"""The model jobs: which rows they score, how well, and what they write."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from ctrflow import jobs
from ctrflow.functions.scores import log_loss_term
from ctrflow.operators import filters as FL
from ctrflow.plans import encode as EC
from ctrflow.plans import enrich as EN
from ctrflow.plans import model as M
from ctrflow.plans import pipelines as PL
from ctrflow.session import new_output_dir
from ctrflow.sources.tables import read_impressions, read_recipe_features, read_segment_rules
from hand_log import latest_output


def losses(scored, rows):
    """Loss of (seq, p) on ``rows`` and that of the click rate of its training rows."""
    rate = rows.filter("split = 'train'").agg(F.avg("click")).first()[0]
    both = scored.select("seq", "p").join(rows.filter("split = 'valid'").select("seq", "click"), "seq")
    return both.agg(F.avg(log_loss_term("click", "p")), F.avg(log_loss_term(F.col("click"), F.lit(rate)))).first()


def assert_scores(scored, rows):
    """Every validation row once, with a probability, and closer to the clicks than a constant."""
    assert scored.filter("p > 0 and p < 1").count() == scored.select("seq").distinct().count() == rows.filter("split = 'valid'").count()
    loss, constant = losses(scored, rows)
    assert loss < constant


@pytest.fixture(scope="module")
def accepted(spark, sf001):
    return EN.accepted(read_impressions(spark, sf001)).cache()


def test_all_models_and_their_blend(spark, sf001, accepted):
    final = jobs.run_all(spark, sf001).cache()
    out = latest_output(spark, "run_all")
    segments = FL.segment_rules_by_model(read_segment_rules(spark, sf001))
    for name, rules in segments.items():
        assert_scores(spark.read.parquet(f"{out}/scores/{name}"), accepted.filter(FL.rule_condition(rules)))
        assert open(sorted(glob.glob(f"{out}/pool/{name}.prd/part-*"))[0]).readline() == "id,click\n"
    app = F.col("site_id") == "85f751fd"
    for name in ("base", "bag"):
        for channel, rows in (("app", accepted.filter(app)), ("site", accepted.filter(~app))):
            assert_scores(spark.read.parquet(f"{out}/scores/{name}.{channel}"), rows)
        lines = spark.read.text(f"{out}/pool/{name}.prd")
        assert lines.count() == accepted.filter("split = 'valid'").count() and lines.filter("value like 'id%'").count() == 0
    assert final.filter("n_models < 2 or n_models > 8").count() == 0
    assert final.count() == accepted.filter("split = 'valid'").select("id").distinct().count()
    assert_scores(accepted.filter("split = 'valid'").select("seq", "id").join(final, "id"), accepted)


def test_ids_of_both_channels_count_base_and_bag_once(spark, sf0001):
    # An app row and a site row share an id.
    imp = read_impressions(spark, sf0001)
    first = imp.filter("split = 'valid' and click is not null").groupBy(F.col("site_id") == "85f751fd").agg(F.min_by("id", "seq")).collect()
    one, other = (r[1] for r in first)
    imp = imp.withColumn("id", F.when(F.col("id") == one, F.lit(other)).otherwise(F.col("id")))
    segments = {"bannerPos": FL.segment_rules_by_model(read_segment_rules(spark, sf0001))["bannerPos"]}
    recipes = EC.recipes_from_table(read_recipe_features(spark, sf0001))
    final = PL.run_all(imp, segments, recipes, new_output_dir(spark, "shared-id"), M.FMSettings(max_iter=1))
    assert final.filter(F.col("id") == other).first()["n_models"] in (2, 3)


@pytest.mark.parametrize("job, model", [("segment_app", "app"), ("segment_app_category", "appCat"), ("segment_app_identified", "appId"),
                                        ("segment_single_app", "appId9"), ("segment_app_anonymous", "appIp"), ("segment_banner", "bannerPos")])
def test_segment_jobs_score_their_segment(spark, sf0001, job, model):
    rules = FL.segment_rules_by_model(read_segment_rules(spark, sf0001))[model]
    wanted = EN.accepted(read_impressions(spark, sf0001)).filter(FL.rule_condition(rules)).filter("split = 'valid'")
    got = getattr(jobs, job)(spark, sf0001)
    assert sorted((r.model, r.seq, r.id) for r in got.collect()) == sorted((model, r.seq, r.id) for r in wanted.collect())


def test_one_machine_over_both_channels(spark, sf001, accepted):
    assert_scores(jobs.fm_train(spark, sf001), accepted)
    again = M.FMClassificationModel.load(f"{latest_output(spark, 'fm_train')}/fm/model")
    assert again.factors.numCols == 4


def test_tuning_marks_the_best_setting(spark, sf0001):
    got = jobs.tune_segment_models(spark, sf0001, ((1, 0.0), (6, 0.0))).collect()
    out = latest_output(spark, "tune_segment_models")
    for name in {r.model for r in got}:
        tried = [r for r in got if r.model == name]
        assert len(tried) == 2 and len({r.n for r in tried}) == 1
        assert [r.best for r in sorted(tried, key=lambda r: (r.log_loss, r.iterations))] == [True, False]
        assert spark.read.option("header", True).csv(f"{out}/pool/{name}.prd").count() == tried[0].n
