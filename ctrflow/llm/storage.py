"""Tables that an operation writes to the cluster's shared folder and reads back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from ctrflow.session import new_output_dir


def stored(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once and return the table read back.

    Later steps then start from files that survive the loss of any executor, and
    what ``df`` was computed from is not computed again.
    """
    path = path or new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; every machine holds the folder, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
