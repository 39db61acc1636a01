"""Raw impression logs that arrive as many CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.schema import RAW_COLUMNS
from ctrflow.sources.tables import number_by_place, with_place

#: Values may hold commas, quotes (doubled) and line breaks; nothing is trimmed or rewritten.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def files_below(spark: SparkSession, folder: str, pattern: str = "*.csv") -> list[str]:
    """The paths of all files below ``folder``, in text order; their contents are not read."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
             .load(folder).select("path"))
    return sorted(r.path for r in found.collect())


def read_log_files(spark: SparkSession, folders: dict[str, str], pattern: str = "*.csv") -> DataFrame:
    """The records of all log files, with ``split`` and ``position``; ``folders`` names each split's folder.

    Columns are found by header name, whatever their order in a file; a missing one is
    NULL, others are ignored.  Empty values are NULL.  ``position`` counts a split's records
    from 0, by file path and then by place in the file.  Files of equal header are read in
    one scan.  A value may contain line breaks, so each file is read from its start by one
    task: deliver large logs as several files.
    """
    scans: dict[tuple, list[str]] = {}
    for split, folder in folders.items():
        for path in files_below(spark, folder, pattern):
            header = tuple(spark.read.options(**CSV_FORMAT).csv(path).columns)
            scans.setdefault((split, header), []).append(path)
    rows = None
    for (split, header), paths in scans.items():
        read = spark.read.options(**CSV_FORMAT).schema(", ".join(f"`{c.replace('`', '``')}` string" for c in header)).csv(paths)
        value = lambda c: F.when(F.col(c) != "", F.col(c)) if c in header else F.lit(None).cast("string")
        part = with_place(read).select(*[value(c).alias(c) for c in RAW_COLUMNS], F.lit(split).alias("split"), "_file", "_start", "_row")
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'int' if c == 'click' else 'string'}" for c in RAW_COLUMNS)
                                     + ", split string, position bigint")
    return number_by_place(rows.withColumn("click", F.col("click").cast("int")), "position", ["split"])
