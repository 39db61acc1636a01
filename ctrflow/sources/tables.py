"""Readers of the stored tables, resolving columns by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.schema import IMPRESSION_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform_impressions(df: DataFrame) -> DataFrame:
    """Select the impression columns by name and cast them to the log's types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in IMPRESSION_SCHEMA.fields])


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impression log, columns resolved by name (schema enforced)."""
    return conform_impressions(read_table(spark, data_dir, "impressions"))


def read_segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_rules")


def read_recipe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recipe_features")


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of text lines: (file_name, line_no, line)."""
    return read_table(spark, data_dir, name).select("file_name", "line_no", "line")


def with_place(raw: DataFrame) -> DataFrame:
    """``raw`` with where each row was read: ``_file`` (its path as text), ``_start`` of the block, and ``_row``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return raw.select("*", path.alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                      F.monotonically_increasing_id().alias("_row"))


def number_by_place(rows: DataFrame, name: str, partition: list[str] = ()) -> DataFrame:
    """Replace what ``with_place`` added by ``name``: rows counted from 0 by file path, block and place within the block.

    Spark packs blocks of several files into one task in any order, but keeps the rows
    of a block together; only one row per block is sorted.  ``partition`` restarts the count.
    """
    keys = [*partition, "_file", "_start"]
    before = Window.partitionBy(*partition).orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*keys).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
              .select(*[F.col(k).alias(f"_of{i}") for i, k in enumerate(keys)], "_first",
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_of{i}"))
    return rows.join(blocks, same).select(*[c for c in rows.columns if c not in ("_file", "_start", "_row")],
                                          (F.col("_row") - F.col("_first") + F.col("_before")).alias(name))


def _in_file_order(raw: DataFrame) -> DataFrame:
    """``raw`` with ``seq``: rows counted from 0 by file path, block and place within the block."""
    return number_by_place(with_place(raw), "seq")


def read_impression_csv(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """A raw comma-separated log with a header line, every column read as text and
    resolved by its header name (no type inference).  Missing ``split`` is set to
    ``split``; missing ``seq`` is numbered in file order."""
    raw = spark.read.option("header", True).option("inferSchema", False).option("quote", "\u0000").csv(path)
    if "split" not in raw.columns:
        raw = raw.withColumn("split", F.lit(split))
    if "seq" not in raw.columns:
        raw = _in_file_order(raw)
    return conform_impressions(raw)


def read_impression_files(spark: SparkSession, train_path: str, valid_path: str) -> DataFrame:
    """A training and a validation CSV log as one table; seq follows file order, training first."""
    read = lambda path, split: _in_file_order(
        spark.read.option("header", True).option("quote", "\u0000").csv(path).withColumn("split", F.lit(split)))
    train, valid = read(train_path, "train"), read(valid_path, "valid")
    return conform_impressions(train.unionByName(valid.withColumn("seq", F.col("seq") + train.count())))


def read_libsvm(spark: SparkSession, path: str, num_features: int = 1_000_000) -> DataFrame:
    """LibSVM text files as (label, features) with a fixed vector size."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
