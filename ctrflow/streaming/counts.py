"""Running device, address, user and user-hour counts over a stream of impressions.

The counts are a streaming aggregation: Spark's state store keeps the running
total of every key across micro-batches and restarts (checkpointed), and in
update mode each batch emits the new totals of the keys it touched.  The sink
logs those totals per batch; since a total only grows, the current table is
the largest logged total of each key.  Late rows simply count in their own
hour: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ctrflow.operators.counts import count_table
from ctrflow.streaming.changelog import read_log, write_batch

COUNT_SCHEMA = "kind string, key string, hour string, n bigint"


def running_counts(stream: DataFrame) -> DataFrame:
    """Streaming (kind, key, hour, n) totals of the four count kinds."""
    return count_table(stream)


def start(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the counting query, logging each batch's updated totals to ``table_path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    writer = (running_counts(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The count table now: the largest logged total of each key."""
    log = read_log(spark, table_path, COUNT_SCHEMA)
    return log.groupBy("kind", "key", "hour").agg(F.max("n").alias("n"))
