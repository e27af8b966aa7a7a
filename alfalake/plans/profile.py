"""Profiling: table shapes, null profiles, Silver summaries, inferred CSV types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.operators.relational import surplus_rows
from alfalake.plans import silver
from alfalake.plans.quality import columns_over, null_counters
from alfalake.sources.tables import SOURCES, bronze_view, read_csv_inferred, read_raw, read_source

INPUT_TABLES = ("ind_municipio", "ind_uf", "meta_municipio", "meta_uf", "meta_brasil", "event_files", "lake_inventory")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shape(df: DataFrame, name: str) -> DataFrame:
    """Rows, columns and 'column:type' list of one table (types from the schema)."""
    types = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
    g = df.agg(F.count(F.lit(1)).alias("linhas"))
    return g.select(F.lit(name).alias("tabela"), "linhas", F.lit(len(types)).cast("long").alias("colunas"),
                    F.array(*[F.lit(t) for t in types]).cast("array<string>").alias("tipos"))


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """Null count and share of every column that has nulls, one aggregate pass."""
    return df.agg(*null_counters(df.columns)).select(
        F.lit(name).alias("tabela"), F.inline(columns_over(df.columns, 0.0)))


def table_summary(df: DataFrame, name: str) -> DataFrame:
    """Surplus identical rows, mean null percentage over columns, OK or WARN.

    Two aggregates, as only the first has to bring equal rows together.
    """
    repeats = df.agg(surplus_rows(df).alias("duplicatas"))
    cells = F.aggregate("_nulls", F.lit(0).cast("long"), lambda total, n: total + n)
    nulls = df.agg(*null_counters(df.columns)).select(
        F.when(F.col("_rows") > 0, cells * 100.0 / (F.col("_rows") * len(df.columns))).otherwise(F.lit(0.0))
        .cast("double").alias("nulos_medio_pct"))
    both = repeats.unionByName(nulls, allowMissingColumns=True).agg(
        F.max("duplicatas").alias("duplicatas"), F.max("nulos_medio_pct").alias("nulos_medio_pct"))
    return both.select(F.lit(name).alias("tabela"), "duplicatas", "nulos_medio_pct",
                       F.when(F.col("duplicatas") == 0, "OK").otherwise("WARN").alias("status"))


def q_profile_shape(spark: SparkSession, d: str) -> DataFrame:
    return _union([shape(read_raw(spark, d, t), t) for t in INPUT_TABLES])


def q_profile_nulls(spark: SparkSession, d: str) -> DataFrame:
    return _union([null_profile(bronze_view(read_source(spark, d, s.name)), s.name) for s in SOURCES])


def silver_tables(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {
        "indicador_municipio": silver.municipality_indicators(spark, d),
        "indicador_uf": silver.state_indicators(spark, d),
        "meta_municipio": silver.municipality_targets(spark, d),
        "meta_uf": silver.state_targets(spark, d),
        "meta_brasil": silver.national_targets(spark, d),
        "municipio_consolidado": silver.municipality_consolidated(spark, d),
        "uf_consolidado": silver.state_consolidated(spark, d),
    }


def q_profile_summary(spark: SparkSession, d: str) -> DataFrame:
    return _union([table_summary(df, n) for n, df in silver_tables(spark, d).items()])


def inferred_types(df: DataFrame, name: str) -> DataFrame:
    """One row per column of a CSV read with type inference: its inferred type."""
    spark = df.sparkSession
    rows = [(name, i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "tabela string, posicao int, coluna string, tipo string")


def csv_inferred_scan(spark: SparkSession, csv_paths: dict[str, str]) -> DataFrame:
    """Inferred column types of headered CSV files, as an exploration reads them.

    Type inference is a full pass over each file done by Spark's CSV
    reader; only the resulting schema (a few names) reaches the Spark driver.
    """
    return _union([inferred_types(read_csv_inferred(spark, p), n) for n, p in csv_paths.items()])
