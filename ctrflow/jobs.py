"""Named jobs: one function per query, taking a SparkSession and the folder
that holds the input tables (``impressions.parquet``, ``score_pool.parquet``,
``feature_lines.parquet``, ``segment_rules.parquet``, ``recipe_features.parquet``).

Each returns a DataFrame; jobs whose work includes writing outputs (CSV,
text, LibSVM, pool files) write them below the session's shared checkpoint
folder before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.functions import hours as H
from ctrflow.functions import scores as SC
from ctrflow.functions import tokens as TK
from ctrflow.functions.hashing import buckets
from ctrflow.functions.identity import channel, is_identified, user_key, with_publisher
from ctrflow.operators import bags as BG
from ctrflow.operators import calibrate as CA
from ctrflow.operators import counts as C
from ctrflow.operators import evaluate as EV
from ctrflow.operators import fields as FI
from ctrflow.operators import filters as FL
from ctrflow.operators import repeat_views as RV
from ctrflow.operators.deliveries import mark_repeats
from ctrflow.operators.history import user_hour_stats
from ctrflow.operators.joins import lookup_join
from ctrflow.operators.past_rates import attach_past_rates, earlier_clicks
from ctrflow.plans import ad_choice as AC
from ctrflow.plans import bundle as BU
from ctrflow.plans import encode as EC
from ctrflow.plans import enrich as EN
from ctrflow.plans import model as MD
from ctrflow.plans import pipelines as PL
from ctrflow.plans import studies as ST
from ctrflow.schema import IMPRESSION_COLUMNS, STANDARD_FIELDS, TRAIN, VALID
from ctrflow.session import new_output_dir
from ctrflow.sources import impressions as IM
from ctrflow.sources import lines as LN
from ctrflow.sources import sinks as SK
from ctrflow.sources.tables import read_impressions, read_lines, read_recipe_features, read_segment_rules


def _imp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_impressions(spark, data_dir)


# ---- counts ------------------------------------------------------------------

def count_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per device id, both splits."""
    return C.count_device_id(_imp(spark, data_dir))


def count_device_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per device address, both splits (NULL is one group)."""
    return C.count_device_ip(_imp(spark, data_dir))


def count_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per derived user, both splits."""
    return C.count_user(_imp(spark, data_dir))


def count_user_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per derived user and hour, both splits."""
    return C.count_user_hour(_imp(spark, data_dir))


def count_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical impressions per 22-column signature."""
    return C.count_signature(_imp(spark, data_dir))


def vocabulary_counts(spark: SparkSession, data_dir: str, min_occur: int = 4) -> DataFrame:
    """Value counts of all 24 raw columns, keeping n > min_occur."""
    return C.vocabulary_counts(_imp(spark, data_dir), min_occur)


def feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per raw column and their total."""
    return C.feature_cardinality(_imp(spark, data_dir))


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per raw column (HyperLogLog++) and their total."""
    return C.approx_feature_cardinality(_imp(spark, data_dir))


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and clicks per channel and split."""
    return C.split_row_counts(_imp(spark, data_dir))


# ---- identity and filters ----------------------------------------------------

def user_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impression's user and whether its device is identified."""
    return _imp(spark, data_dir).select("seq", "id", user_key().alias("user"),
                                        is_identified().alias("identified"))


def unify_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and unified publisher columns per impression."""
    return with_publisher(_imp(spark, data_dir)).select(
        "seq", "id", "channel", "pub_id", "pub_domain", "pub_category")


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the training split and their training rows."""
    return FL.distinct_users(_imp(spark, data_dir))


def filter_prefix(spark: SparkSession, data_dir: str, pairs=(("banner_pos", "1"),)) -> DataFrame:
    """Impressions whose fields all start with the given values."""
    return FL.filter_prefix(_imp(spark, data_dir), list(pairs))


def filter_not_prefix(spark: SparkSession, data_dir: str, pairs=(("device_id", "a99f214a"),)) -> DataFrame:
    """Impressions whose field starts with none of the given values."""
    return FL.filter_not_prefix(_imp(spark, data_dir), list(pairs))


def filter_not_suffix(spark: SparkSession, data_dir: str, pairs=(("banner_pos", "1"),)) -> DataFrame:
    """Impressions whose field ends with none of the given values."""
    return FL.filter_not_suffix(_imp(spark, data_dir), list(pairs))


def filter_frequency(spark: SparkSession, data_dir: str, field: str = "device_ip", n: int = 3) -> DataFrame:
    """Impressions whose field value occurs exactly n times in the whole log."""
    return FL.filter_frequency(_imp(spark, data_dir), field, n)


def filter_seen_users(spark: SparkSession, data_dir: str, cold: bool = False) -> DataFrame:
    """Training rows plus validation rows of users seen (or not seen) in training."""
    return FL.filter_seen_users(_imp(spark, data_dir), cold)


def segment_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, row) memberships of every segment, segments independent."""
    segments = FL.segment_rules_by_model(read_segment_rules(spark, data_dir))
    return FL.segment_membership(_imp(spark, data_dir), segments)


def segment_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per segment and split, and whether each segment can be trained."""
    segments = FL.segment_rules_by_model(read_segment_rules(spark, data_dir))
    return FL.segment_row_counts(_imp(spark, data_dir), segments)


# ---- histories and enrichment -------------------------------------------------

def _history_frame(spark: SparkSession, data_dir: str, max_len: int | None) -> DataFrame:
    rows = _imp(spark, data_dir).withColumns({"user": user_key(), "identified": is_identified()})
    stats = user_hour_stats(rows, max_len=max_len)
    return lookup_join(rows, stats.drop("identified"), ["user", "hour"], "n_user_hour")


def click_history(spark: SparkSession, data_dir: str, max_len: int | None = None) -> DataFrame:
    """Identified users' click labels of earlier training hours ('' otherwise)."""
    df = _history_frame(spark, data_dir, max_len)
    return df.select("seq", "id", "user", "hour",
                     F.when(F.col("identified"), F.col("history")).otherwise(F.lit("")).alias("history"))


def click_history_anonymous(spark: SparkSession, data_dir: str, max_len: int | None = None) -> DataFrame:
    """Unknown devices' (address-and-model users') click labels of earlier training hours."""
    df = _history_frame(spark, data_dir, max_len)
    return df.select("seq", "id", "user", "hour",
                     F.when(F.col("identified"), F.lit("")).otherwise(F.col("history")).alias("history2"))


def attach_counts(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Device, address, user and user-hour counts on every impression.

    With ``store_path`` (a count store written by ``CountStore``) the counts
    are looked up there instead, and a key missing from the store gives 0.
    """
    if store_path is not None:
        store = C.CountStore(spark, store_path).table()
        return C.attach_stored_counts(_imp(spark, data_dir), store).select(
            "seq", "id", "device_id_count", "device_ip_count", "user_count", "user_hour_count")
    e = EN.enrich(_imp(spark, data_dir))
    return e.select("seq", "id",
                    F.col("n_device_id").cast("bigint").alias("device_id_count"),
                    F.col("n_device_ip").cast("bigint").alias("device_ip_count"),
                    F.col("n_user").cast("bigint").alias("user_count"),
                    F.col("n_user_hour").cast("bigint").alias("user_hour_count"))




def enrich_segment(spark: SparkSession, data_dir: str, model: str = "bannerPos") -> DataFrame:
    """The enriched table of one segment, counts and histories inside the segment."""
    segments = FL.segment_rules_by_model(read_segment_rules(spark, data_dir))
    out = new_output_dir(spark, f"enrich_segment-{model}")
    table = PL.persist_table(EN.enrich_segment(_imp(spark, data_dir), FL.rule_condition(segments[model])), f"{out}/table")
    SK.write_csv(table, f"{out}/csv", ["split"], compression="gzip")
    return table


def enrich_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched base table, also written as CSV with header per split and channel,
    and the quarantined NULL-click rows as their own table."""
    imp = _imp(spark, data_dir)
    out = new_output_dir(spark, "enrich_base")
    EN.quarantined(imp).write.mode("overwrite").parquet(f"{out}/quarantine")
    table = PL.persist_table(EN.enrich_base(imp), f"{out}/table", ["split", "channel"])
    SK.write_csv(table, f"{out}/csv", ["split", "channel"], compression="gzip")
    return table


# ---- stored counts -------------------------------------------------------------

def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store upserted one day at a time; the final table equals counts over all rows."""
    imp = _imp(spark, data_dir).withColumn("_day", F.substring("hour", 1, 6))
    store = C.CountStore(spark, new_output_dir(spark, "count_store"))
    days = [r["_day"] for r in imp.select("_day").distinct().orderBy("_day").collect()]
    for day in days:
        store.merge(day, C.count_table(imp.filter(F.col("_day").eqNullSafe(day))))
    return store.table()


# ---- single-token encoders over the whole table --------------------------------

def field_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """'<field>-<value>' tokens of the ten standard fields."""
    return with_publisher(_imp(spark, data_dir)).select(
        "seq", "id", TK.field_tokens(STANDARD_FIELDS).alias("tokens"))


def hour_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day and date tokens."""
    return _imp(spark, data_dir).select("seq", TK.hour_token().alias("hour_token"),
                                        TK.day_token().alias("day_token"))


def _value_counts_joined(imp: DataFrame, field: str) -> DataFrame:
    counts = C.count_by(imp.select(field), [field], "_n")
    return lookup_join(imp, counts, [field], "_n", null_safe=True)


def rare_backoff(spark: SparkSession, data_dir: str, field: str = "device_ip", threshold: int = 1000) -> DataFrame:
    """Frequent values kept as tokens, rare ones replaced by their count."""
    j = _value_counts_joined(_imp(spark, data_dir), field)
    return j.select("seq", TK.rare_backoff(field, F.col(field), F.col("_n"), threshold).alias("token"))


def count_backoff(spark: SparkSession, data_dir: str, field: str = "device_id", threshold: int = 100) -> DataFrame:
    """A field encoded by its frequency."""
    j = _value_counts_joined(_imp(spark, data_dir), field)
    return j.select("seq", TK.count_backoff(field, F.col("_n"), threshold).alias("token"))


def capped_count(spark: SparkSession, data_dir: str, name: str = "smooth_user_hour_count",
                 threshold: int = 30) -> DataFrame:
    """The user's impressions in the same hour, one shared token above the cap."""
    imp = _imp(spark, data_dir).withColumn("user", user_key())
    uh = C.count_by(imp.select("user", "hour"), ["user", "hour"], "_n")
    return lookup_join(imp, uh, ["user", "hour"], "_n").select(
        "seq", TK.capped_count(name, F.col("_n"), threshold).alias("token"))


def history_token(spark: SparkSession, data_dir: str, name: str = "user_click_histroy",
                  threshold: int = 30) -> DataFrame:
    """Count alone for heavy users, count and click history for light users."""
    df = _history_frame(spark, data_dir, None)
    h = F.when(F.col("identified"), F.col("history")).otherwise(F.lit(""))
    return df.select("seq", TK.history_token(name, F.col("n_user"), h, threshold).alias("token"))


def dual_history_token(spark: SparkSession, data_dir: str, threshold: int = 30) -> DataFrame:
    """Separate history tokens for identified and unknown devices."""
    df = _history_frame(spark, data_dir, None)
    h1 = F.when(F.col("identified"), F.col("history")).otherwise(F.lit(""))
    h2 = F.when(F.col("identified"), F.lit("")).otherwise(F.col("history"))
    return df.select("seq", TK.dual_history_token(F.col("n_user"), F.col("identified"), h1, h2,
                                                  threshold).alias("token"))


def log_bucket(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Identical-impression counts, on a log scale above the threshold."""
    imp = _imp(spark, data_dir).withColumn("_sig", EN.signature_key())
    sig = imp.groupBy("_sig").agg(F.count(F.lit(1)).alias("_n"))
    return lookup_join(imp, sig, ["_sig"], "_n").select("seq", TK.log_bucket(F.col("_n"), threshold).alias("token"))


def vocabulary_backoff(spark: SparkSession, data_dir: str, min_occur: int = 4, max_occur: int = 100) -> DataFrame:
    """Publisher values as vocabulary tokens: value, count when rare, marker when unseen."""
    imp = _imp(spark, data_dir)
    return BG.vocabulary_backoff(imp, BG.publisher_vocabulary(imp, min_occur), max_occur)


def hash_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field and hour tokens with their buckets in the 10^6 space."""
    toks = F.concat(TK.field_tokens(STANDARD_FIELDS), F.array(TK.hour_token()))
    return with_publisher(_imp(spark, data_dir)).select("seq", toks.alias("tokens")).withColumn(
        "buckets", buckets(F.col("tokens")))


def shift_hours(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Hour stamps moved by k hours in calendar time."""
    return _imp(spark, data_dir).select("seq", "hour", H.shift_hours(F.col("hour"), k).alias("shifted"))


def hour_gap(spark: SparkSession, data_dir: str, ref: str = "26030400") -> DataFrame:
    """Absolute hours between each hour stamp and a reference hour."""
    return _imp(spark, data_dir).select("seq", "hour", H.hour_gap(F.col("hour"), F.lit(ref)).alias("gap"))


def custom_recipe(spark: SparkSession, data_dir: str, recipe: str | None = None) -> DataFrame:
    """Impressions encoded by recipes given as data (all recipes, or one), hashed to buckets."""
    recipes = EC.recipes_from_table(read_recipe_features(spark, data_dir))
    if recipe is not None:
        recipes = {recipe: recipes[recipe]}
    frame = EN.enrich(_imp(spark, data_dir), signature=True)
    frame = frame.withColumns({alias: F.col(canon) for alias, canon in EN.COUNT_ALIASES.items()})
    frame = frame.withColumns({"user_click_history": F.col("history"), "user_click_history2": F.col("history2")})
    encoded = EC.encode_recipes(frame, recipes, ["seq"])
    return encoded.select("seq", F.inline(F.array(*[F.col(f"`{name}`") for name in recipes]))).select(
        "recipe", "seq", "tokens", "buckets")


# ---- scores and evaluation -------------------------------------------------------

def _pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return LN.scan_prediction_pool(read_lines(spark, data_dir, "score_pool"))


def scan_prediction_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model score files read into (model, line_no, id, p)."""
    return _pool(spark, data_dir)


def logit_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool scores as clipped log-odds and back."""
    pool = _pool(spark, data_dir)
    return pool.select("model", "line_no", "p", SC.logit(F.col("p")).alias("logit"),
                       SC.sigmoid(SC.logit(F.col("p"))).alias("back"))


def row_index(spark: SparkSession, data_dir: str, subset: str | None = None) -> DataFrame:
    """Dense zero-based positions of impressions in seq order, optionally of a subset
    given as a SQL condition (e.g. "split = 'valid' AND site_id = '85f751fd'")."""
    imp = _imp(spark, data_dir)
    if subset is not None:
        imp = imp.filter(F.expr(subset))
    return EV.row_index(imp.select("seq", "id")).select("seq", "id", "idx")


def _bare_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_lines(spark, data_dir, "score_pool")
    return lines.filter(F.col("file_name").isin("out/bag.app.out", "out/bag.site.out")).select(
        F.regexp_extract("file_name", r"^out/bag\.(app|site)\.out$", 1).alias("channel"), "line_no", "line")


def _zipped(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = _imp(spark, data_dir)
    valid = imp.filter(F.col("split") == VALID).select(channel().alias("channel"), "seq", "id", "click")
    return EV.zip_predictions(valid, _bare_scores(spark, data_dir))


def zip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare score lines paired with validation rows by position, per channel."""
    return _zipped(spark, data_dir).select("channel", "seq", "id", "p")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of positionally paired scores, per channel and overall."""
    return EV.log_loss_by_channel(_zipped(spark, data_dir))


def log_loss_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pooled model's log loss against validation labels joined on id."""
    return EV.log_loss_by_id(_pool(spark, data_dir).select("model", "id", "p"),
                             EV.labelled_validation(_imp(spark, data_dir)))


def log_loss_vs_baseline(spark: SparkSession, data_dir: str, candidate: str = "bag.app",
                         baseline: str = "base.app") -> DataFrame:
    """Candidate and baseline loss on the validation ids both scored."""
    return EV.log_loss_vs_baseline(_pool(spark, data_dir), EV.labelled_validation(_imp(spark, data_dir)),
                                   candidate, baseline)


def blend_logit_mean(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Pooled scores blended per id by the mean of their log-odds."""
    return EV.blend_logit_mean(_pool(spark, data_dir), models)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled scores corrected to observed click rates, their order within a model unchanged."""
    pool = _pool(spark, data_dir).select("model", "line_no", "id", "p")
    found = CA.calibrate(pool, EV.labelled_validation(_imp(spark, data_dir)), PL.run_concurrently)
    return pool.withColumn("calibrated_p", F.col("p")).limit(0) if found is None else found


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled scores blended per id with fitted weights per model, next to their unweighted blend.

    The weights, and the log loss of both blends, are written as tables of their own.
    """
    out = new_output_dir(spark, "blend_weights")
    pool = _pool(spark, data_dir)
    models = sorted(r.model for r in pool.select("model").distinct().collect())
    sums = PL.persist_table(CA.log_odds_sums(pool, models), f"{out}/sums")
    weights, loss, equal_loss = CA.fit_blend_weights(sums, EV.labelled_validation(_imp(spark, data_dir)), models)
    if models:
        SK.write_csv(spark.createDataFrame([(m, float(w)) for m, w in zip(models, weights)], "model string, weight double").coalesce(1),
                     f"{out}/weights")
    PL.report_loss(spark.createDataFrame([("weighted", loss), ("equal", equal_loss)], "blend string, log_loss double"), f"{out}/losses")
    return CA.blend(sums, weights)


def error_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss, click rate and mean score of the unweighted blend per value of every raw field."""
    imp = _imp(spark, data_dir)
    labelled = imp.filter((F.col("split") == VALID) & F.col("click").isNotNull())
    return FI.error_by_slice(EV.blend_logit_mean(_pool(spark, data_dir)), labelled)


def screen_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each raw field alone predicts the clicks of validation rows."""
    return FI.screen_fields(_imp(spark, data_dir))


def table_diff(spark: SparkSession, data_dir: str, left: str = "base.app", right: str = "bag.app") -> DataFrame:
    """Ids missing on one side or scored differently by two models."""
    return EV.table_diff(_pool(spark, data_dir), left, right)


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: validation ids not scored, ids scored twice, scored ids not expected."""
    imp = _imp(spark, data_dir)
    valid = imp.filter(F.col("split") == VALID)
    by_channel = valid.select(channel().alias("channel"), "id")
    channel_models = F.when(F.col("channel") == "app", F.array(F.lit("base.app"), F.lit("bag.app"))) \
        .otherwise(F.array(F.lit("base.site"), F.lit("bag.site")))
    expected = by_channel.select(F.explode(channel_models).alias("model"), "id")
    segments = FL.segment_rules_by_model(read_segment_rules(spark, data_dir))
    expected = expected.unionByName(FL.segment_membership(valid, segments, keep=["id"]))
    return EV.prediction_coverage(_pool(spark, data_dir), expected)


# ---- bags --------------------------------------------------------------------------

def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user group and channel, and whether the group gets a bag."""
    return BG.group_sizes(_imp(spark, data_dir))


def bag_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backed-off publisher token frequencies within each small group."""
    return BG.bag_term_counts(_imp(spark, data_dir))


def bag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised publisher token weights per group and field."""
    return BG.bag_weights(BG.bag_term_counts(_imp(spark, data_dir)))


def bag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered, hashed bag features of each small group."""
    return BG.bag_features(BG.bag_weights(BG.bag_term_counts(_imp(spark, data_dir))))


def _bagged(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = _imp(spark, data_dir)
    bags = BG.bag_features(BG.bag_weights(BG.bag_term_counts(imp)))
    return PL.bagged_rows(EN.enrich_base(imp), bags, BG.group_sizes(imp))


def attach_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-aware features with each row's group bag appended."""
    return _bagged(spark, data_dir).select("seq", "id", "click", "split", "channel", "features")


def encode_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen hashed binary features per enriched row; hashed rows written per split and channel."""
    out = new_output_dir(spark, "encode_base")
    enc = PL.persist_table(EC.encode_base(EN.enrich_base(_imp(spark, data_dir))), f"{out}/table")
    _write_lines(enc, SK.hashed_line, f"{out}/sp")
    return enc


def _write_lines(rows: DataFrame, line, path: str) -> None:
    """Encoded rows as text files per split and channel, in seq order."""
    SK.write_text(rows.select("split", "channel", "seq", "id", "click", "features"), path, ["split", "channel"],
                  order_by=["split", "channel", "seq"], line=line(F.col("id"), F.col("click"), F.col("features")))


def encode_field_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen numbered, equally weighted hashed features per enriched row; rows written per split and channel."""
    out = new_output_dir(spark, "encode_field_aware")
    enc = PL.persist_table(EC.encode_field_aware(EN.enrich_base(_imp(spark, data_dir))), f"{out}/table")
    _write_lines(enc, SK.field_aware_line, f"{out}/sp")
    return enc


# ---- scans and sinks -----------------------------------------------------------------

def scan_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed impressions; the rest quarantined with the first failed check."""
    imp = _imp(spark, data_dir)
    out = new_output_dir(spark, "scan_impressions")
    checked = imp.withColumn("reason", IM.rejection_reason())
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    accepted = checked.filter(F.col("reason").isNull()).drop("reason")
    return PL.persist_table(accepted, f"{out}/accepted", ["split"]).select(*IMPRESSION_COLUMNS)


def deduplicate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of every impression id over both splits, with the number of its deliveries.

    All later deliveries are written to a table of their own, with the seq of the row kept.
    """
    imp = _imp(spark, data_dir)
    out = new_output_dir(spark, "deduplicate_log")
    marked = PL.persist_table(mark_repeats(imp).withColumn("removed", F.col("seq") > F.col("kept_seq")), f"{out}/deliveries", ["removed"])
    return marked.filter(~F.col("removed")).select(*IMPRESSION_COLUMNS, "n_deliveries")


def ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate by how often the user has seen the ad before, each impression counted once."""
    return RV.ad_fatigue(mark_repeats(_imp(spark, data_dir)).filter("seq = kept_seq"))


def click_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The past click rate of each standard field value, for every impression."""
    rows = with_publisher(_imp(spark, data_dir))
    earlier = PL.persist_table(earlier_clicks(rows), f"{new_output_dir(spark, 'click_rate_features')}/earlier", ["field"])
    return attach_past_rates(rows, earlier)


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and raw field, how far traffic has moved from all earlier days."""
    return FI.field_drift(_imp(spark, data_dir))


def scan_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed LibSVM lines as labelled sparse rows."""
    return LN.scan_libsvm(read_lines(spark, data_dir, "feature_lines"))


def scan_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed and field-aware feature rows read back into id, label and features."""
    return LN.scan_sparse_rows(read_lines(spark, data_dir, "feature_lines"))


def invalid_labels(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    """Lines of feature files whose leading label is not a number."""
    return LN.invalid_labels(read_lines(spark, data_dir, "feature_lines"), files)


def sink_hashed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded base rows as 'id click buckets' lines per split and channel, plus id lists."""
    enc = EC.encode_base(EN.enrich_base(_imp(spark, data_dir)))
    out = new_output_dir(spark, "hashed_rows")
    lines = PL.persist_table(enc.select("seq", "split", "channel", "id",
                                        SK.hashed_line(F.col("id"), F.col("click"), F.col("features")).alias("line")),
                             f"{out}/table")
    SK.write_text(lines.select("split", "channel", "seq", "line"), f"{out}/sp", ["split", "channel"],
                  order_by=["split", "channel", "seq"])
    SK.write_text(lines.select("split", "channel", "seq", F.col("id").alias("line")), f"{out}/ids",
                  ["split", "channel"], order_by=["split", "channel", "seq"])
    return lines.select("seq", "split", "channel", "line")


def sink_field_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-aware rows with bags as text lines per split and channel."""
    rows = _bagged(spark, data_dir)
    out = new_output_dir(spark, "field_aware_rows")
    lines = PL.persist_table(rows.select("seq", "split", "channel", SK.field_aware_line(
        F.col("id"), F.col("click"), F.col("features")).alias("line")), f"{out}/table")
    SK.write_text(lines, f"{out}/sp", ["split", "channel"], order_by=["split", "channel", "seq"])
    return lines


def _libsvm_sink(spark: SparkSession, data_dir: str, prefix: str, line_fn, name: str) -> DataFrame:
    rows = LN.scan_sparse_rows(read_lines(spark, data_dir, "feature_lines"))
    rows = rows.filter(F.col("file_name").startswith(prefix) & F.col("label").isNotNull())
    lines = rows.select("file_name", "line_no", line_fn(rows).alias("line"))
    out = new_output_dir(spark, name)
    lines = PL.persist_table(lines, f"{out}/table")
    target = F.regexp_replace(F.regexp_extract("file_name", r"([^/]*)$", 1), r"\.sp$", ".svm")
    SK.write_text(lines.select(target.alias("file"), "line_no", "line"), f"{out}/svm", ["file"],
                  order_by=["file", "line_no"])
    SK.write_text(spark.range(0, 1, 1, 1).select(F.lit(str(SK.LIBSVM_FEATURES)).alias("line")), f"{out}/feature_count")
    return lines


def sink_libsvm_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed rows rewritten as LibSVM lines with one-based sorted indices and collision counts."""
    return _libsvm_sink(spark, data_dir, "sp/base.", lambda r: SK.libsvm_binary_line(
        F.col("label"), F.transform("features", lambda f: f["index"])), "libsvm_binary")


def sink_libsvm_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-aware rows rewritten as LibSVM lines, weights of equal indices summed."""
    return _libsvm_sink(spark, data_dir, "sp/bag.", lambda r: SK.libsvm_weighted_line(
        F.col("label"), F.col("features")), "libsvm_weighted")


# ---- models ---------------------------------------------------------------------------

def fm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """One factorization machine over both channels: fit on training rows, score validation."""
    out = new_output_dir(spark, "fm_train")
    enc = PL.persist_table(EC.encode_base(EN.enrich_base(_imp(spark, data_dir))), f"{out}/encoded",
                           ["split", "channel"])
    frame = enc.select("seq", "id", "split", F.col("click").cast("double").alias("label"),
                       MD.binary_entries(F.col("features")).alias("entries"))
    return MD.fit_and_score(frame.filter(F.col("split") == TRAIN), frame.filter(F.col("split") == VALID),
                            ["seq", "id"], model_path=f"{out}/fm")


def choose_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three known ads of the right size that each validation impression's user would most likely click."""
    out = new_output_dir(spark, "choose_ads")
    enriched = EN.base_layout(EN.enrich(EN.accepted(_imp(spark, data_dir))), AC.SIZE_FIELDS)
    keep = ["seq", "id", "click", *AC.SIZE_FIELDS, *AC.AD_FIELDS, "split"]
    rows = PL.persist_table(EC.encode(enriched, EC.BASE_RECIPE, keep=keep), f"{out}/encoded", ["split"])
    train = rows.filter(F.col("split") == TRAIN)
    MD.fit_and_save(train.select(F.col("click").cast("double").alias("label"), MD.binary_entries(F.col("features")).alias("entries")),
                    f"{out}/fm")
    ads = PL.persist_table(AC.known_ads(train), f"{out}/ads")
    return AC.choose_ads(f"{out}/fm", rows.filter(F.col("split") == VALID), ads)


def model_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """One factorization machine per channel on hashed base features."""
    out = new_output_dir(spark, "model_base")
    return PL.model_base(PL.accepted_enriched(_imp(spark, data_dir)), out).select("seq", "id", "channel", "p")


def model_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """One factorization machine per channel on field-aware features plus publisher bags."""
    out = new_output_dir(spark, "model_bag")
    imp = _imp(spark, data_dir)
    return PL.model_bag(imp, PL.accepted_enriched(imp), out).select("seq", "id", "channel", "p")


def model_field_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """One field-aware factorization machine per channel on numbered features plus publisher bags."""
    out = new_output_dir(spark, "model_field_aware")
    imp = _imp(spark, data_dir)
    return PL.model_field_aware(imp, PL.accepted_enriched(imp), out).select("seq", "id", "channel", "p")


def _segment_inputs(spark: SparkSession, data_dir: str):
    segments = FL.segment_rules_by_model(read_segment_rules(spark, data_dir))
    recipes = EC.recipes_from_table(read_recipe_features(spark, data_dir))
    return segments, recipes


def model_segment(spark: SparkSession, data_dir: str, model: str = "app") -> DataFrame:
    """Subset, enrich, encode, fit, score and evaluate one traffic segment."""
    segments, recipes = _segment_inputs(spark, data_dir)
    imp = _imp(spark, data_dir)
    out = new_output_dir(spark, f"segment-{model}")
    return PL.model_segment(EN.accepted(imp), model, segments[model], recipes[model], out,
                            EV.labelled_validation(imp))


def segment_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """App traffic modelled on its own."""
    return model_segment(spark, data_dir, "app")


def segment_app_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dominant app category modelled on its own."""
    return model_segment(spark, data_dir, "appCat")


def segment_app_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """App traffic of identified devices."""
    return model_segment(spark, data_dir, "appId")


def segment_single_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic of one large app."""
    return model_segment(spark, data_dir, "appId9")


def segment_app_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """App traffic of unknown devices, identified by address and model."""
    return model_segment(spark, data_dir, "appIp")


def segment_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions at banner position one."""
    return model_segment(spark, data_dir, "bannerPos")


def ensemble(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Six independent segment models blended per id."""
    segments, recipes = _segment_inputs(spark, data_dir)
    return PL.ensemble(_imp(spark, data_dir), segments, recipes, new_output_dir(spark, "ensemble"), report)


def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base, bag and segment models from one enriched table, blended into one score per id."""
    segments, recipes = _segment_inputs(spark, data_dir)
    return PL.run_all(_imp(spark, data_dir), segments, recipes, new_output_dir(spark, "run_all"))


def score_new_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored day by day from a model bundle that was fitted once.

    Only the first run reads training rows.  Each day's scores are written as id,click with
    a header.
    """
    imp = _imp(spark, data_dir)
    out = new_output_dir(spark, "score_new_impressions")
    BU.save_bundle(imp, f"{out}/bundle")
    new = imp.filter(F.col("split") == VALID)
    day = F.substring("hour", 1, 6)
    days = [r.day for r in new.select(day.alias("day")).distinct().orderBy("day").collect()]

    def one(name: str) -> None:
        scored = PL.persist_table(BU.score_new(f"{out}/bundle", new.filter(day == name)), f"{out}/scores/day={name}")
        PL.write_predictions(scored.orderBy("seq"), f"{out}/predictions/{name}.prd", header=True)

    PL.run_concurrently([lambda d=d: one(d) for d in days])
    scores = "seq bigint, id string, p double"
    return (spark.read.schema(f"{scores}, day string").parquet(f"{out}/scores").drop("day") if days
            else spark.createDataFrame([], scores))


def daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of every day, scored by a model of all earlier days."""
    return ST.daily_backtest(_imp(spark, data_dir), new_output_dir(spark, "daily_backtest"))


def tune_segment_models(spark: SparkSession, data_dir: str, settings: tuple = ST.SETTINGS) -> DataFrame:
    """Validation loss of every segment model under several (iterations, L2 strength), the best marked."""
    segments, recipes = _segment_inputs(spark, data_dir)
    return ST.tune_segment_models(_imp(spark, data_dir), segments, recipes, new_output_dir(spark, "tune_segment_models"), settings)


def segment_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned weight of every token bucket of each segment model, with its tokens."""
    segments, recipes = _segment_inputs(spark, data_dir)
    return ST.feature_importance(_imp(spark, data_dir), segments, recipes, new_output_dir(spark, "segment_feature_importance"))
