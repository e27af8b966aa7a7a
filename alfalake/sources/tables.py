"""The five CSV sources, their raw tables, and the Bronze view of them.

A source is a CSV export of indicators or targets.  Every value is text as
written in the file.  The raw tables hold those rows unchanged (one row per
CSV line); readers here load them either from CSV files or from a folder of
Parquet tables holding the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.functions.expressions import NA_TOKENS, sql_name, sql_text
from alfalake.functions.lineage import LINEAGE_COLUMNS


@dataclass(frozen=True)
class Source:
    """One CSV source of the lake."""

    name: str  # Bronze and Silver table name
    table: str  # name of the raw table holding the CSV rows
    csv_file: str  # file name of the CSV export
    entity: str | None  # entity key column, None for national rows
    kind: str  # "indicator" or "target"


SOURCES: tuple[Source, ...] = (
    Source("indicador_municipio", "ind_municipio", "indicador_municipio.csv", "id_municipio", "indicator"),
    Source("indicador_uf", "ind_uf", "indicador_uf.csv", "sigla_uf", "indicator"),
    Source("meta_municipio", "meta_municipio", "meta_alfabetizacao_municipio.csv", "id_municipio", "target"),
    Source("meta_uf", "meta_uf", "meta_alfabetizacao_uf.csv", "sigla_uf", "target"),
    Source("meta_brasil", "meta_brasil", "meta_alfabetizacao_brasil.csv", None, "target"),
)
SOURCE_BY_NAME = {s.name: s for s in SOURCES}


def source(name: str) -> Source:
    return SOURCE_BY_NAME[name]


def read_raw(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """A raw table stored as Parquet under ``input_dir``."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{table}.parquet")


def read_source(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """The raw rows of a registered source."""
    return read_raw(spark, input_dir, source(name).table)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headered CSV file with every column read as text.

    Doubled quotes inside quoted fields are unescaped, nothing is inferred,
    and empty cells come back as null.  Only files with line ends inside
    quoted fields need ``multi_line``; others are split over many tasks.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV file with column types inferred from the values."""
    return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)


def bronze_view(df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Raw rows as Bronze sees them: NA tokens are null, lineage is dropped.

    Only text columns are touched; the other text is kept unchanged.
    """
    none = ", ".join(sql_text(t) for t in tokens)
    return df.selectExpr(*[f"CASE WHEN {sql_name(c)} NOT IN ({none}) THEN {sql_name(c)} END AS {sql_name(c)}"
                           if kind == "string" else sql_name(c) for c, kind in df.dtypes if c not in LINEAGE_COLUMNS])
