"""Storage round trip: each source as CSV and as Parquet, counts and sizes compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.session import job_folder
from alfalake.sources.lake import list_objects
from alfalake.sources.tables import SOURCES, read_source

ROUNDTRIP_SCHEMA = ("fonte string, linhas_csv bigint, linhas_parquet bigint, iguais boolean, bytes_csv bigint, "
                    "bytes_parquet bigint, reducao_pct double")
_CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                "multiLine": True}


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV that keeps every value's spaces and quotes."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).schema(", ".join(f"`{c}` string" for c in columns)).csv(path)


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with a flag: both hold the same multiset of rows (nulls equal)."""
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.agg((F.count(F.lit(1)) == 0).alias("same"))


def roundtrip(spark: SparkSession, df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write one table both ways, read both back, compare rows and data-file bytes."""
    csv_path, pq_path = f"{folder}/csv/{name}", f"{folder}/parquet/{name}"
    write_csv(df, csv_path)
    df.write.mode("overwrite").parquet(pq_path)
    back_csv = read_csv_back(spark, csv_path, df.columns)
    back_pq = spark.read.parquet(pq_path)
    n_src = df.agg(F.count(F.lit(1)).alias("n_src")).withColumn("_j", F.lit(1))
    n_csv = back_csv.agg(F.count(F.lit(1)).alias("linhas_csv")).withColumn("_j", F.lit(1))
    n_pq = back_pq.agg(F.count(F.lit(1)).alias("linhas_parquet")).withColumn("_j", F.lit(1))
    same = same_rows(back_csv, back_pq).withColumn("_j", F.lit(1))
    b_csv = list_objects(spark, csv_path, "*.csv").agg(F.sum("size_bytes").alias("bytes_csv")).withColumn("_j", F.lit(1))
    b_pq = list_objects(spark, pq_path, "*.parquet").agg(F.sum("size_bytes").alias("bytes_parquet")).withColumn(
        "_j", F.lit(1))
    j = n_src.join(n_csv, "_j").join(n_pq, "_j").join(same, "_j").join(b_csv, "_j").join(b_pq, "_j")
    equal = (F.col("linhas_csv") == F.col("n_src")) & (F.col("linhas_parquet") == F.col("n_src")) & F.col("same")
    return j.select(F.lit(name).alias("fonte"), "linhas_csv", "linhas_parquet", equal.alias("iguais"),
                    F.col("bytes_csv").cast("long").alias("bytes_csv"),
                    F.col("bytes_parquet").cast("long").alias("bytes_parquet"),
                    ((1 - F.try_divide(F.col("bytes_parquet").cast("double"), F.col("bytes_csv"))) * 100).alias(
                        "reducao_pct"))


def q_storage_roundtrip(spark: SparkSession, input_dir: str) -> DataFrame:
    folder = job_folder(spark, "roundtrip")
    out = None
    for s in SOURCES:
        part = roundtrip(spark, read_source(spark, input_dir, s.name), s.name, folder)
        out = part if out is None else out.unionByName(part)
    return out
