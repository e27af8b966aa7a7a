"""Continuous ingest of JSON event files into the Bronze event table.

Sources (both give rows of file_name, arrived_at, payload):

* ``inbox_stream``: a folder of ``*.json`` files, one event per file, read
  whole with the text source; finished files should be renamed into the
  folder so a half-written file is never picked up.  With ``archive_dir``
  every consumed file, valid or not, is moved there by the source.
* ``listing_stream``: a folder of Parquet files whose rows are inbox files
  (a file listed twice is one file).

``start_ingest`` starts one checkpointed query on the source that routes each
file to the Bronze event table (one row per valid file) or the quarantine
list (one row per rejected file with a reason).  Each micro-batch writes
its own folder in both tables and a replayed batch replaces it, and the
checkpoint makes a restart resume after the last committed batch, so no
file is lost or written twice.  Nothing is de-duplicated beyond repeated listings of one
file name: re-sent events under new names stay separate rows.

A repeated listing has the arrival time of the first.  A ledger beside the event
table has the names of all files by arrival day, so a batch is compared with the
earlier files of its own days only, whatever the layout of the tables, and the
stream keeps no state that grows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alfalake.functions.events import event_time
from alfalake.plans.events import bronze_events, parse_files, rejected_files, utc_date
from alfalake.streaming.batch_table import BATCH_COLUMN, compact, read_batches

EVENT_FILE_SCHEMA = "file_name string, arrived_at timestamp, payload string"
POLL_INTERVAL = "3 seconds"
DAY_COLUMN = "dia_chegada"


def inbox_stream(spark: SparkSession, inbox_dir: str, archive_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of whole JSON files from a folder (empty files give no row)."""
    reader = spark.readStream.option("pathGlobFilter", "*.json")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(inbox_dir, wholetext=True)
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("arrived_at"),
                      F.col("value").alias("payload"))


def listing_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of inbox rows from Parquet files in a folder."""
    reader = spark.readStream.schema(EVENT_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def event_files_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream of the inbox listing table ``event_files.parquet``, which is one Parquet file or a folder of them."""
    # The braces make a pattern of the path: a pattern may match a single file, a plain path has to be a folder.
    return listing_stream(spark, f"{input_dir.rstrip('/')}/{{event_files.parquet}}")


def earlier_names(spark: SparkSession, bronze_path: str, days: list[str], batch_id: int) -> DataFrame | None:
    """file_name and arrival day of the files of these days that earlier batches took; only these days are listed."""
    ledger = f"{bronze_path}/_names"
    try:
        names = spark.read.schema(f"file_name string, {DAY_COLUMN} string, {BATCH_COLUMN} long").option("basePath", ledger).parquet(
            f"{ledger}/{DAY_COLUMN}={{{','.join(days)}}}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return names.where(F.col(BATCH_COLUMN) < batch_id).select("file_name", DAY_COLUMN)


def write_batch(files: DataFrame, batch_id: int, bronze_path: str, rejected_path: str) -> None:
    """Write one micro-batch of inbox rows to both tables, and its names to the ledger.

    Each output goes to ``<table>/lote=<batch id>``; a batch replayed after
    a crash overwrites its own folders, so a restart never duplicates rows.
    Files become visible only when the write job commits.
    """
    spark = files.sparkSession
    files = files.withColumn(DAY_COLUMN, F.coalesce(utc_date(F.col("arrived_at")).cast("string"), F.lit("sem_data")))
    days = [r[0] for r in files.select(DAY_COLUMN).distinct().collect()]
    if not days:
        return
    parsed = parse_files(files).dropDuplicates(["file_name", DAY_COLUMN])
    earlier = earlier_names(spark, bronze_path, days, batch_id)
    if earlier is not None:
        parsed = parsed.join(earlier, ["file_name", DAY_COLUMN], "left_anti")
    parsed.persist()
    try:
        for rows, path in ((bronze_events(parsed), bronze_path), (rejected_files(parsed), rejected_path)):
            rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        names = parsed.select("file_name", DAY_COLUMN, F.lit(batch_id).alias(BATCH_COLUMN)).repartition(DAY_COLUMN)
        names.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_COLUMN, BATCH_COLUMN).parquet(
            f"{bronze_path}/_names")
    finally:
        parsed.unpersist()


def start_ingest(files: DataFrame, bronze_path: str, rejected_path: str, checkpoint_dir: str,
                 available_now: bool = False, poll_interval: str = POLL_INTERVAL) -> StreamingQuery:
    """Start the ingest: one query feeding the Bronze event table and the quarantine list.

    One query per source matters when the source archives consumed files:
    every file is read once, parsed once, and routed to one of the two
    tables.
    """
    w = files.writeStream.foreachBatch(lambda df, i: write_batch(df, i, bronze_path, rejected_path)).option(
        "checkpointLocation", f"{checkpoint_dir}/ingest")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=poll_interval)
    return w.start()


def run_until_caught_up(files: DataFrame, bronze_path: str, rejected_path: str, checkpoint_dir: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    start_ingest(files, bronze_path, rejected_path, checkpoint_dir, available_now=True).awaitTermination()


def ingest_inbox(spark: SparkSession, inbox_dir: str, archive_dir: str, bronze_path: str, rejected_path: str,
                 checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest all files of an inbox folder and leave it empty, with every file in the archive.

    The source archives the files of a batch when the next one begins.  So after the last batch an empty file of our
    own closes the run: it starts a batch without rows, and is removed again.
    """
    def run() -> None:
        run_until_caught_up(inbox_stream(spark, inbox_dir, archive_dir, max_files_per_trigger), bronze_path, rejected_path, checkpoint_dir)

    run()
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{inbox_dir.rstrip('/')}/closing-{uuid.uuid4().hex}.json")
    fs = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.create(marker).close()
    try:
        run()
    finally:
        fs.delete(marker, False)


BRONZE_EVENT_SCHEMA = (
    "event_id string, timestamp string, event_type string, id_municipio string, taxa_alfabetizacao_atualizada double, "
    "extras map<string,string>, payload string, _source_file string, _ingestion_timestamp string, _pipeline_version string")
REJECTED_SCHEMA = "file_name string, arrived_at timestamp, motivo string, n_chars long"


def read_bronze_events(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The rows of the Bronze event table (all committed batches)."""
    return read_batches(spark, bronze_path, BRONZE_EVENT_SCHEMA).drop(BATCH_COLUMN)


def read_rejected(spark: SparkSession, rejected_path: str) -> DataFrame:
    """The quarantine list: one row per rejected file with its reason."""
    return read_batches(spark, rejected_path, REJECTED_SCHEMA).drop(BATCH_COLUMN)


def compact_events(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Rewrite the Bronze event table with one folder for each UTC day of the events' own times."""
    return compact(spark, bronze_path, BRONZE_EVENT_SCHEMA, utc_date(event_time(F.col("timestamp"))), "_source_file", "payload")


# ---------------------------------------------------------------------------
# Jobs over a folder holding the inbox listing table ``event_files.parquet``.


def _ingest_listing(spark: SparkSession, input_dir: str) -> tuple[str, str]:
    from alfalake.session import job_folder

    root = job_folder(spark, "event-ingest")
    bronze, rejected = f"{root}/bronze/streaming_eventos", f"{root}/quarantine/eventos_rejeitados"
    run_until_caught_up(event_files_stream(spark, input_dir), bronze, rejected, f"{root}/_checkpoints")
    return bronze, rejected


def q_stream_ingest_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the ingest over the inbox listing until caught up; return the Bronze event table."""
    bronze, _ = _ingest_listing(spark, input_dir)
    return read_bronze_events(spark, bronze)


def q_stream_rejected_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the ingest over the inbox listing until caught up; return the quarantine list."""
    _, rejected = _ingest_listing(spark, input_dir)
    return read_rejected(spark, rejected)


def q_event_table_compaction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the ingest over the inbox listing until caught up, then compact the Bronze event table."""
    bronze, _ = _ingest_listing(spark, input_dir)
    return compact_events(spark, bronze)
