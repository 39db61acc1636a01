"""Token counts of texts, remembered by content so that no text is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.storage import tokenizer_file
from ctrflow.llm.subwords import text_encoder
from ctrflow.operators.joins import lookup_join
from ctrflow.session import new_output_dir, path_exists
from ctrflow.sources.tables import read_table

# A text is common when more than one row in so many holds it; there are at most as many common texts.
COMMON_SHARE = 1000
CACHE_SCHEMA = "tokenizer string, content binary, tokens bigint"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: another file never meets counts of this one."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    Counts are looked up in the table at ``cache`` by the digests of the tokenizer
    file and of the text; a null text counts as an empty one.  Each distinct text
    without a stored count is encoded once, however many rows repeat it, and its
    count is appended to the cache.  Rows of a text that more than a thousandth of
    all rows share are spread, so no task grows with the copies of one text.  An empty
    table gives an empty result; input columns named ``n_bytes`` or ``n_tokens`` are
    replaced, all others are kept, whatever their names.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    whole = F.coalesce(F.col(text), F.lit(""))
    content = F.unhex(F.sha2(whole, 256))
    new = docs.select(content.alias("content"), whole.alias("whole"))
    if path_exists(spark, cache):
        new = new.join(_stored_counts(spark, cache, version), "content", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            counts = [len(encoder.packed(t.as_py())) // 4 for t in batch["whole"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch["content"], pa.array(counts, pa.int64())],
                ["tokenizer", "content", "tokens"])

    (new.groupBy("content").agg(F.first("whole").alias("whole"))
        .mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache))
    kept = [c for c in docs.columns if c not in ("n_bytes", "n_tokens")]
    hashed = [c for c in kept if "map<" not in docs.schema[c].dataType.simpleString()]
    # Input columns get names of their own on the way, which no helper column can have.
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)], content.alias("content"),
                       F.octet_length(whole).cast("bigint").alias("n_bytes"), F.xxhash64(*[f"`{c}`" for c in hashed]).alias("spread"))
    copies = docs.select(content.alias("content")).groupBy("content").agg(F.count("*").alias("copies"))
    found = lookup_join(rows, _stored_counts(spark, cache, version).join(copies, "content"), ["content"], "copies",
                        hot_rows=max(docs.count() // COMMON_SHARE, 2), spread_by="spread")
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], "n_bytes", F.col("tokens").alias("n_tokens"))


def _stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
            .select("content", "tokens").dropDuplicates(["content"]))


def token_counts_of_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                              cache: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Pass the ``cache`` folder of an earlier run to encode only texts that are new.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                           cache or new_output_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
