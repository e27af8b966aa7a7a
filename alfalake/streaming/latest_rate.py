"""A current-rate table per municipality, kept up to date from the event stream.

Each micro-batch of inbox rows is parsed and its events are added to an event
table.  The municipalities in the batch then get their rate anew from all their
events there, with re-sent copies collapsed, and the new rates are written as
the batch's folder of a change table.  The current rate is a municipality's
newest change.  So the result doesn't depend on how events were split into
batches, a replayed batch replaces its own folders, and the stream keeps no
state of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alfalake.plans.events import dedup_events, latest_rates, valid_listings
from alfalake.session import job_folder
from alfalake.streaming.ingest import event_files_stream

BATCH_COLUMN = "lote"
EVENT_SCHEMA = ("file_name string, arrived_at timestamp, event_id string, id_municipio string, event_type string, "
                "event_time timestamp, taxa double, lote long")
RATE_SCHEMA = "id_municipio string, taxa_atual double, event_time timestamp, event_id string, eventos long, lote long"


def upsert_rates(files: DataFrame, batch_id: int, table_path: str) -> None:
    """Add one batch of inbox rows and write the new rates of its municipalities."""
    spark = files.sparkSession
    dedup_events(valid_listings(files)).write.mode("overwrite").parquet(f"{table_path}/events/{BATCH_COLUMN}={batch_id}")
    events = spark.read.schema(EVENT_SCHEMA).parquet(f"{table_path}/events").where(F.col(BATCH_COLUMN) <= batch_id)
    touched = events.where(F.col(BATCH_COLUMN) == batch_id).select("id_municipio").distinct()
    rates = latest_rates(dedup_events(events.join(touched, "id_municipio", "left_semi")))
    rates.write.mode("overwrite").parquet(f"{table_path}/rates/{BATCH_COLUMN}={batch_id}")


def start_latest_rates(files: DataFrame, table_path: str, checkpoint_dir: str,
                       available_now: bool = False, poll_interval: str = "3 seconds") -> StreamingQuery:
    """Keep the table of current rates up to date from a stream of inbox rows."""
    w = files.writeStream.foreachBatch(lambda df, i: upsert_rates(df, i, table_path)).option(
        "checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=poll_interval)
    return w.start()


def current_rates(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-rate table: the newest change of each municipality."""
    changes = spark.read.schema(RATE_SCHEMA).parquet(f"{table_path}/rates")
    newest = F.max_by(F.struct("taxa_atual", "event_time", "event_id", "eventos"), BATCH_COLUMN)
    return changes.groupBy("id_municipio").agg(newest.alias("_c")).select("id_municipio", "_c.*")


def q_latest_rate_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the inbox listing into a new current-rate table until caught up."""
    root = job_folder(spark, "current-rates")
    start_latest_rates(event_files_stream(spark, input_dir), f"{root}/table", f"{root}/_checkpoints",
                       available_now=True).awaitTermination()
    return current_rates(spark, f"{root}/table")
