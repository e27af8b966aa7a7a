"""Tables that a stream writes batch by batch, and their compaction.

Each batch has a folder of its own with many small files.  ``compact`` writes
all rows again, in few files and with one folder for each day, and compares
them with the old ones.  Only then does a record under ``_compacted`` say that
the new folder stands for all batches up to a number.  Readers follow the
newest record and add the batches after it, so a run that fails leaves the table
as it was, and the stream goes on where it stopped.  Files that a record
replaces are no longer read; they stay until the table's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "lote"
SET_SCHEMA = "number long, folder string, last_batch long"

#: Characters of text for each file that a compaction writes.
FILE_CHARS = 512 * 1024**2


def newest_set(spark: SparkSession, path: str) -> Row | None:
    """The record of the last compaction: number, folder, last_batch."""
    try:
        return spark.read.schema(SET_SCHEMA).parquet(f"{path}/_compacted/sets").orderBy(F.desc("number")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches, with their batch number."""
    def read(folder: str) -> DataFrame:
        return spark.read.schema(f"{schema}, {BATCH_COLUMN} long").parquet(folder)

    rows, last = read(path), newest_set(spark, path)
    if last is None:
        return rows
    compacted = read(f"{path}/_compacted/{last['folder']}").select(rows.columns)
    return compacted.unionByName(rows.where(F.col(BATCH_COLUMN) > last["last_batch"]))


def _summary(rows: DataFrame) -> Row:
    """Number of rows, last batch, and a sum over the hashes of the rows, which their order doesn't change."""
    digest = F.xxhash64(F.to_json(F.struct(*sorted(rows.columns)))).cast("decimal(38,0)")
    return rows.agg(F.count(F.lit(1)).alias("n"), F.max(BATCH_COLUMN).alias("last_batch"), F.sum(digest).alias("digest")).first()


def _files_by_day(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.withColumn("_file", F.input_file_name()).groupBy("dia").agg(
        F.count(F.lit(1)).alias("registros"), F.count_distinct("_file").alias("arquivos"), *more)


def compact(spark: SparkSession, path: str, schema: str, day: Column, key: str, text: str) -> DataFrame:
    """Rewrite the table with one folder for each ``day``; run it between batches.

    A day gets a file for every ``FILE_CHARS`` of its ``text`` column, and never
    more files than it had; its rows are dealt to them by ``key``.  Rows without
    a day share a folder.  Returns dia, registros, arquivos_antes and
    arquivos_depois.
    """
    old = read_batches(spark, path, schema)
    dated = old.withColumn("dia", day)
    before = _files_by_day(dated, F.sum(F.length(text)).alias("chars"))
    files = before.select(F.col("dia").alias("_day"), F.greatest(F.lit(1), F.least(
        "arquivos", F.ceil(F.col("chars") / FILE_CHARS))).alias("_files"))
    dealt = dated.join(files, F.col("dia").eqNullSafe(F.col("_day"))).withColumn(
        "_file", F.pmod(F.xxhash64(key), F.col("_files"))).repartition("dia", "_file")
    folder = f"rows-{uuid.uuid4().hex}"
    dealt.select(*old.columns, "dia").write.partitionBy("dia").parquet(f"{path}/_compacted/{folder}")

    new = spark.read.schema(f"{schema}, {BATCH_COLUMN} long, dia date").parquet(f"{path}/_compacted/{folder}")
    summary = _summary(old)
    if summary != _summary(new.select(old.columns)):
        raise RuntimeError(f"the compacted rows of {path} differ from the table, which stays as it was")
    last = newest_set(spark, path)
    record = ((last["number"] if last else 0) + 1, folder, -1 if summary["last_batch"] is None else summary["last_batch"])
    spark.createDataFrame([record], SET_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_compacted/sets")

    after = _files_by_day(new).select(F.col("dia").alias("_day"), F.col("arquivos").alias("arquivos_depois"))
    return before.join(after, F.col("dia").eqNullSafe(F.col("_day"))).select(
        "dia", "registros", F.col("arquivos").alias("arquivos_antes"), "arquivos_depois")
