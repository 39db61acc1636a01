"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run``
writes as Parquet and reads again as the next stage's documents.  All stages but
the last keep the columns of the documents.  They accept nulls in any column,
repeated rows and empty tables: a text that is null counts as empty, is clean and
alone, and packs as its end id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.decontamination import find_passages
from ctrflow.llm.jaccard_join import near_copy_groups
from ctrflow.llm.packing import cut_into_pieces, pack_pieces
from ctrflow.llm.personal_data import find_personal_data, redacted, train_span_judge
from ctrflow.llm.storage import stored, tokenizer_file
from ctrflow.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from ctrflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), F.col("text")), model)
    return scored.filter(F.col("score") < THRESHOLD).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that of the smallest id, of each group of near copies; rows without an id come last."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_copy_groups(rows.select("_row", "text"), "_row").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    firsts = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(firsts, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_passages(docs.select(F.struct("*").alias("doc"), F.col("text")), read_table(spark, data_dir, "benchmark"))
    return found.filter(F.col("n_hit") == 0).select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows the new text."""
    found = find_personal_data(docs.select(F.struct("*").alias("doc"), F.col("text")), train_span_judge(docs))
    text = F.when(F.size("spans") > 0, redacted(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    changed = found.select("doc", text.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType)
           if "n_chars" in docs.columns else None}
    return changed.select(*[new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's ids in pieces, each with its place in a training sequence."""
    pieces = cut_into_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, with_ids=True)
    return pack_pieces(stored(pieces, "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
