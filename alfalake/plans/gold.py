"""Gold: the five marts built from the consolidated Silver tables.

* municipality scorecard: per municipality and year, rounded rate and score,
  targets, the target in force, the gap, the 2030 goal flag and a band;
* state ranking: states ranked by their 2024 public-network rate;
* target vs actual: per state and year, the rate against the target in force;
* state evolution: 2023 and 2024 rates per state and their change;
* national panel: per year, national means over state rows and the national
  targets.

Each mart is one aggregate over its input with partial (map-side)
aggregation, so a hot entity is pre-combined before the shuffle.  Means skip
nulls and an all-null group gives null.  Rounding is half to even after
scaling (see ``round_half_even``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.functions.expressions import (
    GOAL_RATE,
    TARGET_YEARS,
    at_least,
    performance_band,
    round_half_even,
    safe_ratio,
    target_in_force,
    trend_label,
)
from alfalake.operators.ranking import number_rows
from alfalake.plans import silver

PUBLIC_NETWORKS = (2, 3, 5)
RANKING_YEAR = 2024
EVOLUTION_YEARS = (2023, 2024)


def municipality_scorecard(consolidated: DataFrame) -> DataFrame:
    """Per (id_municipio, ano) scorecard from consolidated municipality rows."""
    c = consolidated.where(F.col("id_municipio").isNotNull() & F.col("ano").isNotNull())
    g = c.groupBy("id_municipio", "ano").agg(
        F.avg("taxa_alfabetizacao").alias("_taxa"),
        F.avg("media_portugues").alias("_media"),
        F.avg("taxa_alfabetizacao_meta_base").alias("taxa_meta_base"),
        *[F.avg(f"meta_alfabetizacao_{y}").alias(f"meta_{y}") for y in TARGET_YEARS],
        F.min("nivel_alfabetizacao").alias("nivel_alfabetizacao"),
        F.avg("percentual_participacao_meta").alias("percentual_participacao"),
    )
    taxa = round_half_even("_taxa", 2)
    g = g.withColumns({"taxa_alfabetizacao": taxa, "media_portugues": round_half_even("_media", 2),
                       "meta_ano_vigente": target_in_force("ano")})
    g = g.withColumn("diferenca_meta", round_half_even(F.col("taxa_alfabetizacao") - F.col("meta_ano_vigente"), 2))
    return g.select(
        "id_municipio", "ano", "taxa_alfabetizacao", "media_portugues", "taxa_meta_base",
        *[f"meta_{y}" for y in TARGET_YEARS], "nivel_alfabetizacao", "percentual_participacao",
        "meta_ano_vigente", "diferenca_meta",
        at_least("taxa_alfabetizacao", GOAL_RATE).alias("bateu_meta_2030"),
        performance_band("diferenca_meta").alias("classificacao"),
    )


def state_ranking(consolidated: DataFrame, year: int = RANKING_YEAR, networks=PUBLIC_NETWORKS,
                  goal: float = GOAL_RATE) -> DataFrame:
    """States ranked by their public-network mean rate of one year.

    One aggregate over the year's rows does both parts: the measures are
    averaged over qualifying networks only, while the year's target is
    averaged over every network, so no self-join is needed.
    """
    c = consolidated.where(F.col("sigla_uf").isNotNull() & (F.col("ano") == year))
    qual = F.col("rede").isin(list(networks))
    g = c.groupBy("sigla_uf").agg(
        F.avg(F.when(qual, F.col("taxa_alfabetizacao"))).alias("taxa_alfabetizacao"),
        F.avg(F.when(qual, F.col("media_portugues"))).alias("media_portugues"),
        F.avg(F.when(qual, F.col("percentual_participacao_meta"))).alias("percentual_participacao"),
        F.avg(f"meta_alfabetizacao_{year}").alias(f"meta_alfabetizacao_{year}"),
        F.max(F.coalesce(qual, F.lit(False))).alias("_has_row"),
    ).where("_has_row").drop("_has_row")
    ranked = number_rows(g, [F.desc_nulls_last("taxa_alfabetizacao"), F.asc("sigla_uf")], out="posicao_ranking")
    return ranked.select(
        "sigla_uf", "taxa_alfabetizacao", "media_portugues", "percentual_participacao", "posicao_ranking",
        round_half_even(F.lit(goal) - F.col("taxa_alfabetizacao"), 2).alias("distancia_meta_2030"),
        at_least("taxa_alfabetizacao", goal).alias("bateu_meta_2030"),
        F.lit(year).cast("long").alias("ano_referencia"),
        f"meta_alfabetizacao_{year}",
        at_least("taxa_alfabetizacao", F.col(f"meta_alfabetizacao_{year}")).alias(f"bateu_meta_{year}"),
    )


def target_vs_actual(consolidated: DataFrame) -> DataFrame:
    """Per (sigla_uf, ano): mean rate against the target in force, all networks."""
    c = consolidated.where(F.col("sigla_uf").isNotNull() & F.col("ano").isNotNull())
    g = c.groupBy("sigla_uf", "ano").agg(
        F.avg("taxa_alfabetizacao").alias("taxa_realizada"),
        *[F.avg(f"meta_alfabetizacao_{y}").alias(f"meta_{y}") for y in TARGET_YEARS],
        F.avg("percentual_participacao_meta").alias("percentual_participacao"),
    )
    g = g.withColumn("meta_ano_vigente", target_in_force("ano"))
    g = g.withColumns({
        "diferenca_meta": round_half_even(F.col("taxa_realizada") - F.col("meta_ano_vigente"), 2),
        "pct_atingimento_meta": round_half_even(safe_ratio("taxa_realizada", "meta_ano_vigente") * 100, 1),
    })
    return g.withColumn("classificacao", performance_band("diferenca_meta"))


def evolution(rows: DataFrame, entity: str, years=EVOLUTION_YEARS) -> DataFrame:
    """Per entity: mean rate of two years, absolute and percent change, trend.

    Both years come from one conditional aggregate (a pivot on a fixed year
    list), so the columns exist even when a year is absent from the input.
    """
    old, new = years
    c = rows.where(F.col(entity).isNotNull() & F.col("ano").isNotNull())
    g = c.groupBy(entity).agg(
        F.avg(F.when(F.col("ano") == old, F.col("taxa_alfabetizacao"))).alias(f"taxa_{old}"),
        F.avg(F.when(F.col("ano") == new, F.col("taxa_alfabetizacao"))).alias(f"taxa_{new}"),
    )
    change = F.col(f"taxa_{new}") - F.col(f"taxa_{old}")
    g = g.withColumns({
        "variacao_absoluta": round_half_even(change, 2),
        "variacao_percentual": round_half_even(safe_ratio(change, f"taxa_{old}") * 100, 1),
    })
    return g.withColumn("tendencia", trend_label("variacao_absoluta"))


def state_evolution(consolidated: DataFrame) -> DataFrame:
    return evolution(consolidated, "sigla_uf")


def national_panel(consolidated: DataFrame, national_targets: DataFrame) -> DataFrame:
    """Per year: national means over state rows, states counted, national targets.

    The national target table has one row per year; it is de-duplicated on
    (ano, targets) and left-joined, and adaptive execution broadcasts it
    once its run-time size is known to be small.
    """
    c = consolidated.where(F.col("ano").isNotNull())
    g = c.groupBy("ano").agg(
        round_half_even(F.avg("taxa_alfabetizacao"), 2).alias("taxa_media_nacional"),
        round_half_even(F.avg("media_portugues"), 2).alias("media_portugues_nacional"),
        F.count_distinct("sigla_uf").alias("total_ufs"),
    )
    cols = [f"meta_alfabetizacao_{y}" for y in TARGET_YEARS]
    nat = national_targets.select("ano", *cols).where(F.col("ano").isNotNull()).distinct()
    return g.join(nat, on="ano", how="left").select("ano", "taxa_media_nacional", "media_portugues_nacional",
                                                   "total_ufs", *cols)


# ---------------------------------------------------------------------------
# The marts read from an input folder of raw tables.


def gold_municipality_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    return municipality_scorecard(silver.municipality_consolidated(spark, input_dir))


def gold_state_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    return state_ranking(silver.state_consolidated(spark, input_dir))


def gold_target_vs_actual(spark: SparkSession, input_dir: str) -> DataFrame:
    return target_vs_actual(silver.state_consolidated(spark, input_dir))


def gold_state_evolution(spark: SparkSession, input_dir: str) -> DataFrame:
    return state_evolution(silver.state_consolidated(spark, input_dir))


def gold_national_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    return national_panel(silver.state_consolidated(spark, input_dir), silver.national_targets(spark, input_dir))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the marts, over the raw tables.

_Y = TARGET_YEARS
_in_force_sql = "CASE " + " ".join(f"WHEN ano = {y} THEN meta_{y}" for y in _Y) + " END"
_band_sql = ("CASE WHEN {g} IS NULL THEN 'Sem meta definida' WHEN {g} >= 5 THEN 'Acima da meta' "
             "WHEN {g} >= 0 THEN 'Na meta' WHEN {g} >= -5 THEN 'Abaixo da meta' ELSE 'Muito abaixo da meta' END")

MUNICIPALITY_SCORECARD_SQL = silver.with_typed(f"""
, g AS (SELECT id_municipio, ano, {silver.sql_round('avg(taxa_alfabetizacao)', 2)} AS taxa_alfabetizacao,
    {silver.sql_round('avg(media_portugues)', 2)} AS media_portugues, avg(taxa_alfabetizacao_meta_base) AS taxa_meta_base,
    {', '.join(f'avg(meta_alfabetizacao_{y}) AS meta_{y}' for y in _Y)}, min(nivel_alfabetizacao) AS nivel_alfabetizacao,
    avg(percentual_participacao_meta) AS percentual_participacao
  FROM cons_mun WHERE id_municipio IS NOT NULL AND ano IS NOT NULL GROUP BY id_municipio, ano)
, v AS (SELECT *, {_in_force_sql} AS meta_ano_vigente FROM g)
, d AS (SELECT *, {silver.sql_round('taxa_alfabetizacao - meta_ano_vigente', 2)} AS diferenca_meta FROM v)
SELECT id_municipio, ano, taxa_alfabetizacao, media_portugues, taxa_meta_base, {', '.join(f'meta_{y}' for y in _Y)},
  nivel_alfabetizacao, percentual_participacao, meta_ano_vigente, diferenca_meta,
  coalesce(taxa_alfabetizacao >= 80, false) AS bateu_meta_2030, {_band_sql.format(g='diferenca_meta')} AS classificacao
FROM d""")

STATE_RANKING_SQL = silver.with_typed(f"""
, g AS (SELECT sigla_uf,
    avg(CASE WHEN rede IN (2, 3, 5) THEN taxa_alfabetizacao END) AS taxa_alfabetizacao,
    avg(CASE WHEN rede IN (2, 3, 5) THEN media_portugues END) AS media_portugues,
    avg(CASE WHEN rede IN (2, 3, 5) THEN percentual_participacao_meta END) AS percentual_participacao,
    avg(meta_alfabetizacao_2024) AS meta_alfabetizacao_2024,
    bool_or(coalesce(rede IN (2, 3, 5), false)) AS has_row
  FROM cons_uf WHERE sigla_uf IS NOT NULL AND ano = 2024 GROUP BY sigla_uf)
SELECT sigla_uf, taxa_alfabetizacao, media_portugues, percentual_participacao,
  row_number() OVER (ORDER BY taxa_alfabetizacao DESC NULLS LAST, sigla_uf ASC) AS posicao_ranking,
  {silver.sql_round('80 - taxa_alfabetizacao', 2)} AS distancia_meta_2030,
  coalesce(taxa_alfabetizacao >= 80, false) AS bateu_meta_2030, CAST(2024 AS BIGINT) AS ano_referencia,
  meta_alfabetizacao_2024, coalesce(taxa_alfabetizacao >= meta_alfabetizacao_2024, false) AS bateu_meta_2024
FROM g WHERE has_row""")

TARGET_VS_ACTUAL_SQL = silver.with_typed(f"""
, g AS (SELECT sigla_uf, ano, avg(taxa_alfabetizacao) AS taxa_realizada,
    {', '.join(f'avg(meta_alfabetizacao_{y}) AS meta_{y}' for y in _Y)},
    avg(percentual_participacao_meta) AS percentual_participacao
  FROM cons_uf WHERE sigla_uf IS NOT NULL AND ano IS NOT NULL GROUP BY sigla_uf, ano)
, v AS (SELECT *, {_in_force_sql} AS meta_ano_vigente FROM g)
, d AS (SELECT *, {silver.sql_round('taxa_realizada - meta_ano_vigente', 2)} AS diferenca_meta,
    {silver.sql_round('CASE WHEN meta_ano_vigente <> 0 THEN taxa_realizada / meta_ano_vigente END * 100', 1)}
      AS pct_atingimento_meta FROM v)
SELECT *, {_band_sql.format(g='diferenca_meta')} AS classificacao FROM d""")


def evolution_sql(source_cte: str, entity: str) -> str:
    """Expected-result SQL for the two-year evolution of an entity."""
    return f"""
, g AS (SELECT {entity}, avg(CASE WHEN ano = 2023 THEN taxa_alfabetizacao END) AS taxa_2023,
    avg(CASE WHEN ano = 2024 THEN taxa_alfabetizacao END) AS taxa_2024
  FROM {source_cte} WHERE {entity} IS NOT NULL AND ano IS NOT NULL GROUP BY {entity})
, d AS (SELECT *, {silver.sql_round('taxa_2024 - taxa_2023', 2)} AS variacao_absoluta,
    {silver.sql_round('CASE WHEN taxa_2023 <> 0 THEN (taxa_2024 - taxa_2023) / taxa_2023 END * 100', 1)}
      AS variacao_percentual FROM g)
SELECT *, CASE WHEN variacao_absoluta > 0 THEN 'Melhorou' WHEN variacao_absoluta < 0 THEN 'Piorou'
  ELSE 'Estável' END AS tendencia FROM d"""


STATE_EVOLUTION_SQL = silver.with_typed(evolution_sql("cons_uf", "sigla_uf"))

NATIONAL_PANEL_SQL = silver.with_typed(f"""
, g AS (SELECT ano, {silver.sql_round('avg(taxa_alfabetizacao)', 2)} AS taxa_media_nacional,
    {silver.sql_round('avg(media_portugues)', 2)} AS media_portugues_nacional,
    count(DISTINCT sigla_uf) AS total_ufs FROM cons_uf WHERE ano IS NOT NULL GROUP BY ano)
, n AS (SELECT DISTINCT ano, {', '.join(f'meta_alfabetizacao_{y}' for y in _Y)} FROM s_meta_br WHERE ano IS NOT NULL)
SELECT g.*, {', '.join(f'n.meta_alfabetizacao_{y}' for y in _Y)} FROM g LEFT JOIN n ON g.ano = n.ano""")


# ---------------------------------------------------------------------------
# The published shape of each mart: columns with their types, and row bounds.

_D = "double"
MART_COLUMNS = {
    "indicador_municipio": [("id_municipio", "string"), ("ano", "bigint"), ("taxa_alfabetizacao", _D),
                            ("media_portugues", _D), ("taxa_meta_base", _D), *[(f"meta_{y}", _D) for y in _Y],
                            ("nivel_alfabetizacao", "string"), ("percentual_participacao", _D),
                            ("meta_ano_vigente", _D), ("diferenca_meta", _D), ("bateu_meta_2030", "boolean"),
                            ("classificacao", "string")],
    "ranking_uf": [("sigla_uf", "string"), ("taxa_alfabetizacao", _D), ("media_portugues", _D),
                   ("percentual_participacao", _D), ("posicao_ranking", "bigint"), ("distancia_meta_2030", _D),
                   ("bateu_meta_2030", "boolean"), ("ano_referencia", "bigint"), ("meta_alfabetizacao_2024", _D),
                   ("bateu_meta_2024", "boolean")],
    "meta_vs_realizado_uf": [("sigla_uf", "string"), ("ano", "bigint"), ("taxa_realizada", _D),
                             *[(f"meta_{y}", _D) for y in _Y], ("percentual_participacao", _D),
                             ("meta_ano_vigente", _D), ("diferenca_meta", _D), ("pct_atingimento_meta", _D),
                             ("classificacao", "string")],
    "evolucao_uf": [("sigla_uf", "string"), ("taxa_2023", _D), ("taxa_2024", _D), ("variacao_absoluta", _D),
                    ("variacao_percentual", _D), ("tendencia", "string")],
    "painel_nacional": [("ano", "bigint"), ("taxa_media_nacional", _D), ("media_portugues_nacional", _D),
                        ("total_ufs", "bigint"), *[(f"meta_alfabetizacao_{y}", _D) for y in _Y]],
}
MART_ROW_BOUNDS = {"indicador_municipio": (1, None), "ranking_uf": (20, 27), "meta_vs_realizado_uf": (20, 54),
                   "evolucao_uf": (20, 27), "painel_nacional": (1, 10)}


def marts(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The five marts by their published names (lazy plans)."""
    uf = silver.state_consolidated(spark, input_dir)
    return {
        "indicador_municipio": gold_municipality_scorecard(spark, input_dir),
        "ranking_uf": state_ranking(uf),
        "meta_vs_realizado_uf": target_vs_actual(uf),
        "evolucao_uf": state_evolution(uf),
        "painel_nacional": national_panel(uf, silver.national_targets(spark, input_dir)),
    }


def expect_table(name: str, df: DataFrame) -> DataFrame:
    """Missing columns, wrong types, row count and bounds of one mart against its published shape."""
    spec = MART_COLUMNS[name]
    types = dict(df.dtypes)
    missing = [c for c, _ in spec if c not in types]
    wrong = [c for c, t in spec if c in types and types[c] != t]
    lo, hi = MART_ROW_BOUNDS[name]
    n = F.col("linhas")
    within = (n >= lo) & ((n <= hi) if hi is not None else F.lit(True))
    g = df.agg(F.count(F.lit(1)).alias("linhas"))
    return g.select(F.lit(name).alias("dataset"), F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias(
        "colunas_faltando"), F.array(*[F.lit(c) for c in wrong]).cast("array<string>").alias("tipos_errados"),
        "linhas", within.alias("dentro_limites")).withColumn(
        "aprovado", F.lit(not missing and not wrong) & F.col("dentro_limites"))


def q_expect_table(spark: SparkSession, input_dir: str) -> DataFrame:
    out = None
    for name, df in marts(spark, input_dir).items():
        part = expect_table(name, df)
        out = part if out is None else out.unionByName(part)
    return out
