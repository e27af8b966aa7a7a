"""Lake health from an object listing: presence, size, freshness, backlog.

The listing has one row per object (path, size_bytes, last_modified).  The
expected tables form a fixed list of 17 rows, so it is the only side ever
broadcast; every other step is an aggregate over the listing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.functions.expressions import round_half_even
from alfalake.sources.tables import read_raw

LAYER_TABLES = {
    "bronze": ("indicador_municipio", "indicador_uf", "meta_municipio", "meta_uf", "meta_brasil"),
    "silver": ("indicador_municipio", "indicador_uf", "meta_municipio", "meta_uf", "meta_brasil",
               "municipio_consolidado", "uf_consolidado"),
    "gold": ("indicador_municipio", "meta_vs_realizado_uf", "ranking_uf", "evolucao_uf", "painel_nacional"),
}
SMALL_TABLE_KB = 1.0
FRESHNESS_LIMIT_HOURS = 24.0
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)
BACKLOG_LIMIT = 100
PENDING_DIR = "data/streaming_raw/"
PROCESSED_DIR = "data/streaming_processed/"

ALERT_MISSING = "arquivo_ausente"
ALERT_SMALL = "arquivo_pequeno"
ALERT_STALE = "arquivo_desatualizado"
ALERT_BACKLOG = "fila_streaming_alta"


def expected_tables(spark: SparkSession, layers=LAYER_TABLES) -> DataFrame:
    rows = [(layer, name) for layer, names in layers.items() for name in names]
    return spark.createDataFrame(rows, "camada string, tabela string")


def latest_objects(listing: DataFrame) -> DataFrame:
    """One row per exact path: the row with the latest last_modified."""
    g = listing.groupBy("path").agg(F.max_by(F.struct("size_bytes", "last_modified"), "last_modified").alias("_r"))
    return g.select("path", F.col("_r.size_bytes").alias("size_bytes"), F.col("_r.last_modified").alias("last_modified"))


def table_objects(listing: DataFrame) -> DataFrame:
    """Data objects of layer tables, tagged with (camada, tabela).

    A table is one object ``layers/<layer>/<name>.parquet`` or the objects
    ending ``.parquet`` under ``layers/<layer>/<name>/``; case counts.
    """
    objs = latest_objects(listing)
    single = F.regexp_extract("path", r"^layers/([^/]+)/([^/]+)\.parquet$", 0) != ""
    nested = F.col("path").rlike(r"^layers/[^/]+/[^/]+/.*\.parquet$")
    layer = F.regexp_extract("path", r"^layers/([^/]+)/", 1)
    name = (F.when(single, F.regexp_extract("path", r"^layers/[^/]+/([^/]+)\.parquet$", 1))
            .when(nested, F.regexp_extract("path", r"^layers/[^/]+/([^/]+)/", 1)))
    return objs.where(single | nested).select(layer.alias("camada"), name.alias("tabela"), "path", "size_bytes",
                                              "last_modified")


def layer_health(listing: DataFrame) -> DataFrame:
    """Per expected table: data objects, size in KB, and a missing or small-table alert."""
    spark = listing.sparkSession
    per_table = table_objects(listing).groupBy("camada", "tabela").agg(
        F.count(F.lit(1)).alias("arquivos"), F.sum("size_bytes").alias("_bytes"))
    j = F.broadcast(expected_tables(spark)).join(per_table, ["camada", "tabela"], "left")
    kb = round_half_even(F.coalesce(F.col("_bytes"), F.lit(0)) / 1024.0, 1)
    files = F.coalesce(F.col("arquivos"), F.lit(0)).cast("long")
    alert = F.when(files == 0, ALERT_MISSING).when(kb < SMALL_TABLE_KB, ALERT_SMALL)
    status = F.when(files == 0, "erro").when(kb < SMALL_TABLE_KB, "alerta").otherwise("ok")
    return j.select("camada", "tabela", files.alias("arquivos"), F.when(files > 0, kb).otherwise(F.lit(0.0)).alias(
        "tamanho_kb"), alert.alias("alerta"), status.alias("status"))


def table_freshness(listing: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    limit_hours: float = FRESHNESS_LIMIT_HOURS) -> DataFrame:
    """Per expected table with data: newest write, its age in hours, and a stale flag."""
    spark = listing.sparkSession
    per_table = table_objects(listing).groupBy("camada", "tabela").agg(F.max("last_modified").alias("ultima_escrita"))
    j = F.broadcast(expected_tables(spark)).join(per_table, ["camada", "tabela"], "inner")
    as_of_us = int(as_of.timestamp() * 1_000_000)
    age = (F.lit(as_of_us) - F.unix_micros("ultima_escrita")) / F.lit(3_600_000_000.0)
    return j.select("camada", "tabela", "ultima_escrita", age.alias("idade_horas"),
                    (age > limit_hours).alias("desatualizada"))


def stream_backlog(listing: DataFrame, limit: int = BACKLOG_LIMIT) -> DataFrame:
    """Pending and processed event files directly under the two streaming folders."""
    def directly_under(prefix):
        return F.col("path").startswith(prefix) & F.col("path").endswith(".json") & ~F.substring(
            "path", len(prefix) + 1, 1_000_000).contains("/")

    paths = listing.select("path").distinct()
    g = paths.agg(F.count_if(directly_under(PENDING_DIR)).alias("pendentes"),
                  F.count_if(directly_under(PROCESSED_DIR)).alias("processados"))
    return g.withColumn("status", F.when(F.col("pendentes") > limit, "alerta").otherwise("ok"))


def lake_health(listing: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One verdict: sorted alerts of all layers, freshness and backlog; totals of present tables."""
    lh = layer_health(listing)
    origin = F.concat_ws("/", "camada", "tabela")
    a1 = lh.where(F.col("alerta").isNotNull()).select(F.col("alerta").alias("tipo"), origin.alias("origem"))
    a2 = table_freshness(listing, as_of).where("desatualizada").select(F.lit(ALERT_STALE).alias("tipo"),
                                                                       origin.alias("origem"))
    a3 = stream_backlog(listing).where(F.col("status") == "alerta").select(F.lit(ALERT_BACKLOG).alias("tipo"),
                                                                          F.lit("streaming").alias("origem"))
    alerts = a1.unionByName(a2).unionByName(a3).agg(
        F.sort_array(F.collect_list(F.struct("tipo", "origem"))).alias("alertas")).withColumn("_j", F.lit(1))
    totals = lh.where(F.col("arquivos") > 0).agg(F.count(F.lit(1)).alias("total_tabelas"),
                                                  F.coalesce(F.sum("tamanho_kb"), F.lit(0.0)).alias(
                                                      "total_tamanho_kb")).withColumn("_j", F.lit(1))
    out = F.broadcast(totals).join(alerts, "_j")
    return out.select("alertas", "total_tabelas", "total_tamanho_kb",
                      F.when(F.size("alertas") > 0, "alerta").otherwise("ok").alias("status"))


def _listing(spark, d):
    return read_raw(spark, d, "lake_inventory")


def q_layer_health(spark: SparkSession, d: str) -> DataFrame:
    return layer_health(_listing(spark, d))


def q_table_freshness(spark: SparkSession, d: str) -> DataFrame:
    return table_freshness(_listing(spark, d))


def q_stream_backlog(spark: SparkSession, d: str) -> DataFrame:
    return stream_backlog(_listing(spark, d))


def q_lake_health(spark: SparkSession, d: str) -> DataFrame:
    return lake_health(_listing(spark, d))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

_EXPECTED_SQL = "(VALUES " + ", ".join(f"('{layer}', '{name}')" for layer, names in LAYER_TABLES.items()
                                       for name in names) + ") e(camada, tabela)"
_OBJECTS_SQL = f"""
WITH o AS (SELECT path, arg_max(size_bytes, last_modified) AS size_bytes, max(last_modified) AS last_modified
  FROM lake_inventory GROUP BY path),
t AS (SELECT regexp_extract(path, '^layers/([^/]+)/', 1) AS camada,
    CASE WHEN regexp_matches(path, '^layers/[^/]+/[^/]+\\.parquet$')
         THEN regexp_extract(path, '^layers/[^/]+/([^/]+)\\.parquet$', 1)
         ELSE regexp_extract(path, '^layers/[^/]+/([^/]+)/', 1) END AS tabela, size_bytes, last_modified
  FROM o WHERE regexp_matches(path, '^layers/[^/]+/[^/]+\\.parquet$') OR regexp_matches(path, '^layers/[^/]+/[^/]+/.*\\.parquet$')),
e AS (SELECT * FROM {_EXPECTED_SQL})
"""

LAYER_HEALTH_SQL = _OBJECTS_SQL + """
, g AS (SELECT e.camada, e.tabela, count(t.tabela) AS arquivos,
    CAST(round_even(CAST(coalesce(sum(t.size_bytes), 0) / 1024.0 AS DECIMAL(38,10)), 1) AS DOUBLE) AS tamanho_kb
  FROM e LEFT JOIN t ON e.camada = t.camada AND e.tabela = t.tabela GROUP BY e.camada, e.tabela)
SELECT camada, tabela, arquivos, tamanho_kb,
  CASE WHEN arquivos = 0 THEN 'arquivo_ausente' WHEN tamanho_kb < 1.0 THEN 'arquivo_pequeno' END AS alerta,
  CASE WHEN arquivos = 0 THEN 'erro' WHEN tamanho_kb < 1.0 THEN 'alerta' ELSE 'ok' END AS status FROM g"""

TABLE_FRESHNESS_SQL = _OBJECTS_SQL + """
SELECT e.camada, e.tabela, max(t.last_modified) AS ultima_escrita,
  (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(t.last_modified))) / 3600000000.0 AS idade_horas,
  (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(t.last_modified))) / 3600000000.0 > 24 AS desatualizada
FROM e JOIN t ON e.camada = t.camada AND e.tabela = t.tabela GROUP BY e.camada, e.tabela"""

STREAM_BACKLOG_SQL = """
WITH p AS (SELECT DISTINCT path FROM lake_inventory)
SELECT count(*) FILTER (WHERE regexp_matches(path, '^data/streaming_raw/[^/]*\\.json$')) AS pendentes,
  count(*) FILTER (WHERE regexp_matches(path, '^data/streaming_processed/[^/]*\\.json$')) AS processados,
  CASE WHEN count(*) FILTER (WHERE regexp_matches(path, '^data/streaming_raw/[^/]*\\.json$')) > 100
    THEN 'alerta' ELSE 'ok' END AS status
FROM p"""
