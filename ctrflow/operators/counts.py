"""Frequency counts over the impression log.

Every count is a ``groupBy(...).count()``: Spark aggregates partially inside
each map task before the shuffle, so a hot key (the unknown-device sentinel,
a shared address) costs one row per task on the wire, not one per impression.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrflow.functions.identity import channel, user_key
from ctrflow.schema import CHANNELS, RAW_COLUMNS, SIGNATURE_COLUMNS, SPLITS
from ctrflow.session import path_exists

COUNT_KINDS = ["device_id", "device_ip", "user", "user_hour"]


def count_by(rows: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per distinct key (NULL is a key of its own)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_device_id(rows: DataFrame) -> DataFrame:
    return count_by(rows, ["device_id"])


def count_device_ip(rows: DataFrame) -> DataFrame:
    return count_by(rows, ["device_ip"])


def count_user(rows: DataFrame) -> DataFrame:
    return count_by(rows.select(user_key().alias("user")), ["user"])


def count_user_hour(rows: DataFrame) -> DataFrame:
    return count_by(rows.select(user_key().alias("user"), "hour"), ["user", "hour"])


def count_signature(rows: DataFrame) -> DataFrame:
    """Identical impressions: rows equal in all 22 columns other than id and click."""
    return count_by(rows.select(*SIGNATURE_COLUMNS), SIGNATURE_COLUMNS)


def count_table(rows: DataFrame) -> DataFrame:
    """All four count kinds in one long table (kind, key, hour, n).

    One scan: each row is expanded into its four keys and a single aggregation
    counts them all.  ``hour`` is set for the user_hour kind only.
    """
    user = user_key()
    keys = F.array(
        F.struct(F.lit("device_id").alias("kind"), F.col("device_id").alias("key"),
                 F.lit(None).cast("string").alias("hour")),
        F.struct(F.lit("device_ip").alias("kind"), F.col("device_ip").alias("key"),
                 F.lit(None).cast("string").alias("hour")),
        F.struct(F.lit("user").alias("kind"), user.alias("key"),
                 F.lit(None).cast("string").alias("hour")),
        F.struct(F.lit("user_hour").alias("kind"), user.alias("key"),
                 F.col("hour").alias("hour")),
    )
    return count_by(rows.select(F.inline(keys)), ["kind", "key", "hour"])


def merge_count_tables(*tables: DataFrame) -> DataFrame:
    """Add partial count tables: union, then sum per (kind, key, hour)."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.groupBy("kind", "key", "hour").agg(F.sum("n").cast("bigint").alias("n"))


def _as_text(col: str):
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def field_values(rows: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Unpivot the raw columns into (field, value) text pairs; NULL reads as ''."""
    return rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), _as_text(c).alias("value")) for c in columns])))


def vocabulary_counts(rows: DataFrame, min_occur: int = 4,
                      columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Value counts of every column in one aggregation, keeping n > min_occur."""
    counts = count_by(field_values(rows, columns), ["field", "value"])
    return counts.filter(F.col("n") > min_occur)


def feature_cardinality(rows: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Exact distinct values per column, plus a 'total' row (their sum)."""
    pairs = field_values(rows, columns).distinct()
    out = pairs.rollup("field").agg(F.count(F.lit(1)).alias("n_distinct"))
    return out.select(F.coalesce("field", F.lit("total")).alias("field"),
                      F.col("n_distinct").cast("bigint").alias("n_distinct"))


def approx_feature_cardinality(rows: DataFrame, columns: list[str] = RAW_COLUMNS,
                               rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct values per column, plus their total.

    The columns are unpivoted and each field keeps one sketch, so only the
    sketches (a few KB per field and task) are shuffled, never the values.
    ``rsd`` is the relative standard deviation; 0.01 keeps the estimates well
    inside a 5% bound.  (One aggregate with a sketch per column in a single row
    would give each row a buffer of tens of thousands of fields.)
    """
    est = field_values(rows, columns).groupBy("field").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("n_distinct_estimate"))
    out = est.rollup("field").agg(F.sum("n_distinct_estimate").alias("n_distinct_estimate"))
    return out.select(F.coalesce("field", F.lit("total")).alias("field"), "n_distinct_estimate")


def split_row_counts(rows: DataFrame) -> DataFrame:
    """Rows and clicks per channel and split; all four combinations, zeros included."""
    agg = (rows.select(channel().alias("channel"), "split", "click")
           .groupBy("channel", "split")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col("click") == 1, True)).alias("n_clicks")))
    spark = rows.sparkSession
    frame = spark.createDataFrame([(c, s) for c in CHANNELS for s in SPLITS], "channel string, split string")
    return (frame.join(agg, ["channel", "split"], "left")
            .select("channel", "split",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_clicks", F.lit(0)).cast("bigint").alias("n_clicks")))


# ---- stored count tables -------------------------------------------------------

#: So many parts of one size become a single part of the next.
PARTS_PER_SIZE = 8

LEDGER = "batch string, part string, size int, replaces array<string>"


class CountStore:
    """A count table (kind, key, hour, n) kept on shared storage and upserted per batch.

    A merge writes the batch's own counts as a new part and leaves all others as they are;
    reading the table adds the parts up.  Small parts are joined into larger ones now and
    then, so a count is rewritten a few times in all, however many batches follow.  A ledger
    entry is the commit of either step: a batch already in the ledger is skipped, so
    reloading it never counts it twice, and what was interrupted before its entry is
    simply redone.
    """

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _entries(self) -> list:
        """The committed steps, one small row each.

        Only a ledger that does not exist means that nothing was merged; one that
        cannot be read raises an error, and the store stays as it is.
        """
        path = f"{self.path}/ledger"
        return self.spark.read.schema(LEDGER).parquet(path).collect() if path_exists(self.spark, path) else []

    def _parts(self, entries: list) -> dict[str, int]:
        """{part: size} of the parts that no larger one has replaced."""
        replaced = {part for e in entries for part in e["replaces"]}
        return {e["part"]: e["size"] for e in entries if e["part"] not in replaced}

    def _read(self, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{part}" for part in parts])

    def _add(self, counts: DataFrame, batch: str | None, size: int, replaces: list[str]) -> None:
        part = f"part-{uuid.uuid4().hex[:12]}"
        merge_count_tables(counts).write.parquet(f"{self.path}/{part}")
        self.spark.createDataFrame([(batch, part, size, replaces)], LEDGER).coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")

    def table(self) -> DataFrame:
        parts = self._parts(self._entries())
        if not parts:
            return self.spark.createDataFrame([], "kind string, key string, hour string, n bigint")
        return merge_count_tables(self._read(list(parts)))

    def merge(self, batch_id: str, partial: DataFrame) -> bool:
        """Add a batch's partial counts; returns False when the batch was merged before."""
        if any(e["batch"] == batch_id for e in self._entries()):
            return False
        self._add(partial, batch_id, 0, [])
        parts = self._parts(self._entries())
        for size in sorted(set(parts.values())):
            same = [part for part, s in parts.items() if s == size]
            if len(same) >= PARTS_PER_SIZE:
                self._add(self._read(same), None, size + 1, same)
        return True


def attach_stored_counts(rows: DataFrame, store: DataFrame, **hot) -> DataFrame:
    """Look up the four counts of each row in a stored count table; missing keys give 0.

    A key is taken as hot by its stored count, which covers the log it was kept for.
    """
    from ctrflow.operators.joins import lookup_join
    out = rows.withColumn("_user", user_key())
    lookups = {
        "device_id": (["device_id"], "device_id_count"),
        "device_ip": (["device_ip"], "device_ip_count"),
        "user": (["_user"], "user_count"),
        "user_hour": (["_user", "hour"], "user_hour_count"),
    }
    for kind, (cols, name) in lookups.items():
        t = store.filter(F.col("kind") == kind).select(
            *[F.col(stored).alias(c) for stored, c in zip(["key", "hour"], cols)], F.col("n").alias(name))
        out = lookup_join(out, t, cols, name, null_safe=True, **hot).withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out.drop("_user")
