"""Scans of text lines: score files, LibSVM files and sparse feature rows.

Input is a table of lines (file_name, line_no, line), which is what
``read_text_files`` makes of files on disk.  Parsing is done with built-in
string and higher-order functions, so it runs inside whole-stage code
generation with no Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.functions.scores import NUMBER_PATTERN, is_number

_NUM = NUMBER_PATTERN.strip("^$")
_INDEX_VALUE = rf"^[+-]?[0-9]+:{_NUM}$"

FEATURE_TYPE = "array<struct<field:int,index:int,value:double>>"


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as (file_name, line_no, line).

    Each file is read whole by one task (``wholetext``), so line numbers are
    positions within the file; files are spread over tasks.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    lines = files.select("file_name", F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line"))
    # A file ending in a newline leaves one empty last element.
    last = F.max("line_no").over(Window.partitionBy("file_name"))
    return (lines.withColumn("_last", last)
            .filter(~((F.col("line_no") == F.col("_last")) & (F.col("line") == "")))
            .select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "line"))


def strip_line(line: Column) -> Column:
    """One trailing carriage return removed, then surrounding spaces."""
    return F.trim(F.regexp_replace(line, "\r$", ""))


def _content(lines: DataFrame) -> DataFrame:
    """Trimmed lines without blanks and '#' comments."""
    t = lines.withColumn("text", F.trim(F.col("line")))
    return t.filter((F.col("text") != "") & ~F.col("text").startswith("#"))


def scan_prediction_pool(lines: DataFrame, prefix: str = "pool/") -> DataFrame:
    """(model, line_no, id, p) from score files 'pool/<model>.prd'.

    Header lines, empty lines and lines whose score is not a number in [0, 1]
    are dropped; files may or may not start with a header.
    """
    pool = lines.filter(F.col("file_name").startswith(prefix))
    text = strip_line(F.col("line"))
    rest = F.when(F.instr(text, ",") > 0, F.expr("substr(_t, instr(_t, ',') + 1)"))
    parsed = pool.withColumn("_t", text).select(
        F.regexp_extract("file_name", r"^" + prefix + r"(.*?)(\.prd)?$", 1).alias("model"),
        "line_no",
        F.substring_index(F.col("_t"), ",", 1).alias("id"),
        rest.alias("_score"))
    p = F.col("_score").cast("double")
    return (parsed.filter(is_number(F.col("_score")))
            .withColumn("p", p)
            .filter((F.col("p") >= 0) & (F.col("p") <= 1))
            .select("model", "line_no", "id", "p"))


def scan_libsvm(lines: DataFrame, prefix: str = "svm/") -> DataFrame:
    """(file_name, line_no, label, indices, values) of well-formed LibSVM lines."""
    rows = _content(lines.filter(F.col("file_name").startswith(prefix)))
    toks = F.split(F.col("text"), " +")
    rows = rows.withColumn("_tok", toks).withColumn("_items", F.slice(F.col("_tok"), 2, 1 << 30))
    ok = is_number(F.col("_tok")[0]) & F.forall("_items", lambda t: t.rlike(_INDEX_VALUE))
    rows = rows.filter(ok)
    idx = F.transform("_items", lambda t: F.substring_index(t, ":", 1).try_cast("int"))
    return (rows.select("file_name", "line_no", F.col("_tok")[0].cast("double").alias("label"),
                        idx.alias("indices"),
                        F.transform("_items", lambda t: F.substring_index(t, ":", -1).cast("double")).alias("values"))
            .filter(F.forall("indices", lambda i: i.isNotNull())))


def scan_sparse_rows(lines: DataFrame, prefix: str = "sp/") -> DataFrame:
    """(file_name, line_no, id, label, features) of hashed and field-aware rows.

    In files named '<prefix>base.*' each feature is a bucket (field = its
    1-based position, value 1.0); in '<prefix>bag.*' it is field:bucket:weight.
    """
    rows = _content(lines.filter(F.col("file_name").startswith(prefix)))
    parts = F.split(F.col("text"), " ")
    rows = rows.withColumn("_p", parts).withColumn("_f", F.slice(F.col("_p"), 3, 1 << 30))
    binary = F.transform("_f", lambda t, i: F.struct((i + 1).cast("int").alias("field"),
                                                     t.try_cast("int").alias("index"),
                                                     F.lit(1.0).alias("value")))
    aware = F.transform("_f", lambda t: F.struct(
        F.get(F.split(t, ":"), 0).try_cast("int").alias("field"),
        F.get(F.split(t, ":"), 1).try_cast("int").alias("index"),
        F.get(F.split(t, ":"), 2).try_cast("double").alias("value")))
    is_bag = F.col("file_name").startswith(prefix + "bag.")
    return rows.select(
        "file_name", "line_no", F.get("_p", 0).alias("id"),
        F.when(F.get("_p", 1) != "", F.get("_p", 1).try_cast("int")).alias("label"),
        F.when(is_bag, aware).otherwise(binary).cast(FEATURE_TYPE).alias("features"))


def invalid_labels(lines: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Lines whose leading label (text before the first space) is not a number."""
    if files is not None:
        lines = lines.filter(F.col("file_name").isin(list(files)))
    rows = _content(lines)
    label = F.substring_index(F.col("text"), " ", 1)
    return rows.select("file_name", "line_no", label.alias("label")).filter(~is_number(F.col("label")))
