"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alfalake.session import job_folder

#: Size of the bucket sets of :func:`only_keys`: at most this many longs are broadcast, whatever the data size.
KEY_BUCKETS = 1 << 18

#: Rows of one group are numbered in this many independent slices.
RANK_SLICES = 4096


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps, and re-runs of lost tasks, read the files.
    """
    path = f"{job_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, out: str) -> DataFrame:
    """``df`` with a number ``out`` that no other row has, stored so that it stays the same in every later use."""
    return stored(df.withColumn(out, F.monotonically_increasing_id()), "numbered-rows")


def place_in_files(table: DataFrame) -> Column:
    """File and row in the file, a key for each row of a table that is read from Parquet files."""
    return F.struct(F.xxhash64(F.input_file_name()).alias("file"), table.metadataColumn("_metadata")["row_index"].alias("row"))


def key_bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(KEY_BUCKETS))


def only_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` occurs in ``keys``, without moving most of the others.

    The keys may be many, so they are never broadcast.  Their hash buckets
    are: at most ``KEY_BUCKETS`` numbers.  Rows outside these buckets are
    dropped where they are read; the exact semi-join then moves the rest.
    """
    buckets = keys.select(key_bucket(column).alias("__bucket")).distinct()
    near = df.join(F.broadcast(buckets), key_bucket(column) == F.col("__bucket"), "left_semi")
    return near.join(keys.select(column).distinct(), column, "left_semi")


def rank_in_group(df: DataFrame, group: str, order: list[str], out: str = "rank") -> DataFrame:
    """Number the rows of each group from 0, with no group in one task.

    Rows fall into ``RANK_SLICES`` hash slices of their ``order`` columns,
    which must be unique within the group; each slice is numbered by itself
    and offset by the sizes of the slices before it.  The numbers are a
    fixed function of the rows, so a re-run of a lost task repeats them.
    """
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(RANK_SLICES)))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(group, "__slice").agg(F.count(F.lit(1)).alias("__n"))
               .select(group, "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    own = Window.partitionBy(group, "__slice").orderBy(*order)
    return (sliced.withColumn("__own", F.row_number().over(own) - 1)
            .join(offsets, [group, "__slice"])
            .withColumn(out, F.col("__before") + F.col("__own"))
            .drop("__slice", "__own", "__before"))
