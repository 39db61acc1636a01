"""End-to-end model pipelines: base, bag and segment models, ensemble, full run.

Every pipeline writes its intermediate tables below one output folder on the
shared storage (enriched and encoded tables as Parquet, predictions as text
pool files, loss reports as CSV), so a lost executor only costs recomputing
from the last written table.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.functions.identity import is_identified, user_key, with_publisher
from ctrflow.operators import bags as BG
from ctrflow.operators import evaluate as EV
from ctrflow.operators.filters import rule_condition
from ctrflow.plans import encode as EC
from ctrflow.plans import enrich as EN
from ctrflow.plans import field_aware as FA
from ctrflow.plans import model as M
from ctrflow.schema import CHANNELS, TRAIN, VALID
from ctrflow.sources import sinks as SK

log = logging.getLogger("ctrflow")

SEGMENT_MODELS = ["app", "appCat", "appId", "appId9", "appIp", "bannerPos"]


# Independent model fits run as concurrent Spark jobs (as Spark ML's
# cross-validation does with its ``parallelism``): a factorization machine's
# gradient steps are many small jobs, so running fits side by side keeps the
# cluster busy between steps.
MODEL_PARALLELISM = 4


def run_concurrently(tasks, workers: int = MODEL_PARALLELISM) -> list:
    """Run zero-argument callables on a small thread pool; results in task order."""
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def persist_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (lineage cut)."""
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def split_sizes(rows: DataFrame, by: list[str]) -> dict[tuple, int]:
    """Row counts per split and ``by`` groups (a handful of numbers)."""
    return {tuple(r[:-1]): r[-1] for r in rows.groupBy(*by, "split").count().collect()}


def write_predictions(pred: DataFrame, path: str, header: bool) -> None:
    """Write 'id,probability' lines; with a header the columns are named id,click."""
    SK.write_csv(pred.select("id", F.col("p").alias("click")), path, header=header)


def report_loss(losses: DataFrame, path: str) -> DataFrame:
    SK.write_csv(losses.coalesce(1), path)
    for r in losses.collect():
        log.info("log loss %s", r.asDict())
    return losses


def _fit_split(encoded: DataFrame, keep: list[str], settings: M.FMSettings, model_path: str | None,
               entries) -> DataFrame:
    frame = encoded.select(*keep, "split", F.col("click").cast("double").alias("label"),
                           entries.alias("entries"))
    train = frame.filter(F.col("split") == TRAIN)
    valid = frame.filter(F.col("split") == VALID)
    return M.fit_and_score(train, valid, keep, settings, model_path)


def accepted_enriched(impressions: DataFrame) -> DataFrame:
    """Accepted rows with every raw column, user, channel, publisher and base counts."""
    return EN.enrich(EN.accepted(impressions))


def base_from_enriched(enriched: DataFrame) -> DataFrame:
    return EN.base_layout(enriched)


def channel_models(encoded: DataFrame, entries, out_dir: str, name: str,
                   settings: M.FMSettings = M.FMSettings()) -> DataFrame:
    """One FM per channel on ``encoded``; a channel lacking either split gives no rows."""
    return models_per_channel(encoded, out_dir, name, lambda rows, folder: _fit_split(
        rows, ["seq", "id", "channel"], settings, folder, entries))


def models_per_channel(encoded: DataFrame, out_dir: str, name: str, fit_and_score) -> DataFrame:
    """``fit_and_score(rows, model folder)`` gives (seq, id, channel, p) of each channel's validation rows."""
    sizes = split_sizes(encoded, ["channel"])

    def one(ch: str) -> DataFrame:
        rows = encoded.filter(F.col("channel") == ch)
        pred = fit_and_score(rows, f"{out_dir}/fm/{name}.{ch}")
        pred = pred.withColumn("model", F.lit(f"{name}.{ch}"))
        pred = persist_table(pred, f"{out_dir}/scores/{name}.{ch}")
        write_predictions(pred.orderBy("seq"), f"{out_dir}/out/{name}.{ch}.prd", header=False)
        return pred

    trainable = [ch for ch in CHANNELS if sizes.get((ch, TRAIN), 0) > 0 and sizes.get((ch, VALID), 0) > 0]
    parts = run_concurrently([lambda ch=ch: one(ch) for ch in trainable])
    if not parts:
        spark = encoded.sparkSession
        return spark.createDataFrame([], "seq bigint, id string, channel string, p double, model string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    write_predictions(out.orderBy("channel", "seq"), f"{out_dir}/pool/{name}.prd", header=False)
    return out


def model_base(enriched: DataFrame, out_dir: str, settings: M.FMSettings = M.FMSettings()) -> DataFrame:
    """Base models: hashed binary features, one FM per channel."""
    encoded = persist_table(EC.encode_base(base_from_enriched(enriched)), f"{out_dir}/encoded/base",
                            ["split", "channel"])
    pred = channel_models(encoded, M.binary_entries(F.col("features")), out_dir, "base", settings)
    labels = encoded.filter(F.col("split") == VALID).select("seq", "click")
    losses = EV.log_loss_by_channel(pred.drop("model").join(labels, "seq"))
    report_loss(losses, f"{out_dir}/reports/base")
    return pred


def bag_table(impressions: DataFrame, out_dir: str) -> DataFrame:
    """Bag features of every small group, from all rows of both splits; written per channel."""
    vocab = persist_table(BG.publisher_vocabulary(impressions), f"{out_dir}/vocabulary")
    bags = BG.bag_features(BG.bag_weights(BG.bag_term_counts(impressions, vocab)))
    return persist_table(bags, f"{out_dir}/bags", ["channel"])


def bagged_rows(enriched_base: DataFrame, bags: DataFrame, sizes: DataFrame) -> DataFrame:
    """Field-aware rows of the enriched base table with their group bags appended."""
    keep = ["seq", "id", "click", "split", "channel", "device_id", "device_ip", "device_model"]
    enc = EC.encode(enriched_base, EC.BASE_RECIPE, keep=keep)
    return BG.attach_bags(enc, bags, sizes, EC.field_aware(F.col("features"))).drop("group_key", "device_id", "device_ip", "device_model")


def model_bag(impressions: DataFrame, enriched: DataFrame, out_dir: str,
              settings: M.FMSettings = M.FMSettings()) -> DataFrame:
    """Bag models: field-aware features plus per-user publisher bags, one FM per channel."""
    bags = bag_table(impressions, out_dir)
    joined = bagged_rows(base_from_enriched(enriched), bags, BG.group_sizes(impressions))
    joined = persist_table(joined.drop("tokens"), f"{out_dir}/encoded/bag", ["split", "channel"])
    SK.write_text(joined.filter(F.col("click").isNotNull()).select(
        "split", "channel", SK.libsvm_weighted_line(F.col("click"), F.col("features")).alias("line")),
        f"{out_dir}/svm/bag", ["split", "channel"], compression="gzip")
    pred = channel_models(joined, M.weighted_entries(F.col("features")), out_dir, "bag", settings)
    labels = joined.filter(F.col("split") == VALID).select("seq", "click")
    report_loss(EV.log_loss_by_channel(pred.drop("model").join(labels, "seq")), f"{out_dir}/reports/bag")
    return pred


def model_field_aware(impressions: DataFrame, enriched: DataFrame, out_dir: str,
                      settings: FA.FieldAwareSettings = FA.FieldAwareSettings()) -> DataFrame:
    """Field-aware machines on the bag models' features with their field numbers, one per channel."""
    joined = bagged_rows(base_from_enriched(enriched), bag_table(impressions, out_dir), BG.group_sizes(impressions))
    joined = persist_table(joined.drop("tokens"), f"{out_dir}/encoded/field_aware", ["split", "channel"])

    def one(rows: DataFrame, folder: str) -> DataFrame:
        train = rows.filter(F.col("split") == TRAIN).select("seq", F.col("click").cast("double").alias("label"), "features")
        return FA.score(FA.fit(train, folder, settings), rows.filter(F.col("split") == VALID), ["seq", "id", "channel"], settings)

    pred = models_per_channel(joined, out_dir, "field_aware", one)
    labels = joined.filter(F.col("split") == VALID).select("seq", "click")
    report_loss(EV.log_loss_by_channel(pred.drop("model").join(labels, "seq")), f"{out_dir}/reports/field_aware")
    return pred


def segment_encoded(accepted_rows: DataFrame, rules, recipe: list[EC.RecipeEntry]) -> DataFrame:
    """Subset, enrich inside the subset, and encode by the recipe."""
    subset = accepted_rows.filter(rule_condition(rules))
    enriched = EN.segment_layout(EN.enrich(subset, signature=True))
    return EC.encode(enriched, recipe, keep=["seq", "id", "click", "split"])


def model_segment(accepted_rows: DataFrame, model: str, rules, recipe: list[EC.RecipeEntry],
                  out_dir: str, labels: DataFrame, settings: M.FMSettings = M.FMSettings()) -> DataFrame:
    """One segment model: (model, seq, id, p) for the segment's validation rows, or no rows."""
    encoded = persist_table(segment_encoded(accepted_rows, rules, recipe), f"{out_dir}/encoded/{model}")
    sizes = split_sizes(encoded, [])
    spark = accepted_rows.sparkSession
    if sizes.get((TRAIN,), 0) == 0 or sizes.get((VALID,), 0) == 0:
        return spark.createDataFrame([], "model string, seq bigint, id string, p double")
    pred = _fit_split(encoded, ["seq", "id"], settings, f"{out_dir}/fm/{model}",
                      M.binary_entries(F.col("features")))
    pred = persist_table(pred.select(F.lit(model).alias("model"), "seq", "id", "p"),
                         f"{out_dir}/scores/{model}")
    write_predictions(pred.orderBy("seq"), f"{out_dir}/pool/{model}.prd", header=True)
    report_loss(EV.log_loss_by_id(pred.select("model", "id", "p"), labels), f"{out_dir}/reports/{model}")
    return pred


def segment_models(accepted_rows: DataFrame, segments: dict, recipes: dict, out_dir: str,
                   labels: DataFrame, models: list[str] = SEGMENT_MODELS,
                   settings: M.FMSettings = M.FMSettings()) -> DataFrame:
    """Run each segment model independently on the whole table; union their predictions."""
    parts = run_concurrently([
        (lambda m=m: model_segment(accepted_rows, m, segments[m], recipes[m], out_dir, labels, settings))
        for m in models if m in segments and m in recipes])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blend_and_report(pool: DataFrame, labels: DataFrame, out_dir: str, name: str,
                     report: bool = True) -> DataFrame:
    """Blend the pooled predictions per id, write them with header id,click, report the loss."""
    blended = persist_table(EV.blend_models(pool), f"{out_dir}/blend/{name}")
    write_predictions(blended.orderBy("id"), f"{out_dir}/blended/{name}.prd", header=True)
    if report:
        loss = EV.log_loss_by_id(blended.select(F.lit(name).alias("model"), "id", "p"), labels)
        report_loss(loss, f"{out_dir}/reports/{name}")
    return blended


def ensemble(impressions: DataFrame, segments: dict, recipes: dict, out_dir: str,
             report: bool = True, settings: M.FMSettings = M.FMSettings()) -> DataFrame:
    """Six independent segment models, blended per id."""
    labels = EV.labelled_validation(impressions)
    pool = segment_models(EN.accepted(impressions), segments, recipes, out_dir, labels, settings=settings)
    return blend_and_report(pool.select("model", "id", "p"), labels, out_dir, "ensemble", report)


def run_all(impressions: DataFrame, segments: dict, recipes: dict, out_dir: str,
            settings: M.FMSettings = M.FMSettings()) -> DataFrame:
    """Base, bag and segment models from one enriched table, all blended per id."""
    enriched = persist_table(accepted_enriched(impressions), f"{out_dir}/enriched")
    labels = EV.labelled_validation(impressions)
    accepted_rows = enriched.select(*impressions.columns)
    base, bag, seg = run_concurrently([
        lambda: model_base(enriched, out_dir, settings),
        lambda: model_bag(impressions, enriched, out_dir, settings),
        lambda: segment_models(accepted_rows, segments, recipes, out_dir, labels, settings=settings)], 3)
    pool = (base.select(F.lit("base").alias("model"), "id", "p").unionByName(bag.select(F.lit("bag").alias("model"), "id", "p"))
            .unionByName(seg.select("model", "id", "p")))
    return blend_and_report(pool, labels, out_dir, "final")
