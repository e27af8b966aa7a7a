"""Analyses on the typed tables and the marts.

Reports a data team runs on top of Silver and Gold: band distributions,
state roll-ups of municipality results, rankings within states, inequality,
quantiles, reading-level profiles, network comparisons, projections, key
coverage between indicators and targets, and the long form of targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alfalake.functions.expressions import (
    BAND_ABOVE,
    BAND_NO_TARGET,
    BAND_ON,
    GOAL_RATE,
    TARGET_YEARS,
    count_where,
    network_name,
    round_half_even,
    safe_ratio,
    state_code,
)
from alfalake.operators.ranking import number_rows
from alfalake.operators.relational import key_difference, key_overlap, distinct_keys, share_within, wide_to_long
from alfalake.operators.stats import describe, gini
from alfalake.plans import gold, silver
from alfalake.plans.silver import LEVEL_COLUMNS
from alfalake.sources.tables import read_source

NETWORK_CODES = (0, 2, 3, 5)
YEARS_TO_2030 = 6  # from the 2024 measurement to the 2030 goal


# ---------------------------------------------------------------------------
# Distributions of performance bands


def class_distribution(scorecard: DataFrame, year: int = 2024) -> DataFrame:
    """Municipalities per band in one year, with their percentage share."""
    g = scorecard.where(F.col("ano") == year).groupBy("classificacao").agg(F.count(F.lit(1)).alias("municipios"))
    return share_within(g, "municipios", [], "pct")


def target_gap_distribution(scorecard: DataFrame, year: int = 2024) -> DataFrame:
    """Per state code, municipalities per band in one year and their share in the state."""
    rows = scorecard.where(F.col("ano") == year).withColumn("codigo_uf", state_code("id_municipio"))
    g = rows.groupBy("codigo_uf", "classificacao").agg(F.count(F.lit(1)).alias("municipios"))
    return share_within(g, "municipios", ["codigo_uf"], "pct_no_estado")


def state_rollup(scorecard: DataFrame) -> DataFrame:
    """Per state code and year: municipalities, mean rate, and share on or above target."""
    rows = scorecard.withColumn("codigo_uf", state_code("id_municipio"))
    band = F.col("classificacao")
    g = rows.groupBy("codigo_uf", "ano").agg(
        F.count(F.lit(1)).alias("municipios"),
        F.avg("taxa_alfabetizacao").alias("taxa_media"),
        count_where(band != BAND_NO_TARGET).alias("com_meta"),
        count_where(band.isin(BAND_ABOVE, BAND_ON)).alias("_ok"),
    )
    return g.select("codigo_uf", "ano", "municipios", "taxa_media", "com_meta",
                    round_half_even(safe_ratio("_ok", "com_meta") * 100, 1).alias("pct_na_meta"))


# ---------------------------------------------------------------------------
# Targets: required pace, projection, trajectory, long format


def required_annual_growth(scorecard: DataFrame, year: int = 2024) -> DataFrame:
    """Yearly gain each municipality needs from its rate to its 2030 target."""
    rows = scorecard.where(F.col("ano") == year)
    gain = (F.col("meta_2030") - F.col("taxa_alfabetizacao")) / YEARS_TO_2030
    out = rows.select("id_municipio", F.col("taxa_alfabetizacao").alias("taxa_2024"), "meta_2030",
                      gain.alias("ganho_anual"))
    g = F.col("ganho_anual")
    return out.withColumn("situacao", F.when(g.isNull(), "sem_meta").when(g <= 0, "atingida")
                          .when(g <= 3, "alcancavel").otherwise("dificil"))


def projected_rate_2030(evolution: DataFrame, goal: float = GOAL_RATE) -> DataFrame:
    """2030 rate projected by carrying the 2023-2024 change forward, clipped to 0-100."""
    rows = evolution.where(F.col("taxa_2023").isNotNull() & F.col("taxa_2024").isNotNull())
    proj = F.col("taxa_2024") + (F.col("taxa_2024") - F.col("taxa_2023")) * YEARS_TO_2030
    clipped = F.least(F.greatest(proj, F.lit(0.0)), F.lit(100.0))
    return rows.select("sigla_uf", clipped.alias("taxa_projetada_2030")).withColumn(
        "atinge_80", F.col("taxa_projetada_2030") >= goal)


def national_progress(evolution: DataFrame, goal: float = GOAL_RATE) -> DataFrame:
    """National mean of state means per year, their change, and distance to the goal."""
    g = evolution.agg(F.avg("taxa_2023").alias("media_2023"), F.avg("taxa_2024").alias("media_2024"))
    return g.select("media_2023", "media_2024", (F.col("media_2024") - F.col("media_2023")).alias("variacao"),
                    (F.lit(goal) - F.col("media_2024")).alias("distancia_meta_2030"))


def targets_long(targets: DataFrame) -> DataFrame:
    """One row per target row and target year with a non-null target."""
    cols = {y: f"meta_alfabetizacao_{y}" for y in TARGET_YEARS}
    return wide_to_long(targets, ["id_municipio", "ano"], cols, "ano_meta", "meta")


def target_trajectory_falls(targets: DataFrame) -> DataFrame:
    """Target rows whose non-null yearly targets fall from one year to the next listed one.

    Per row, the non-null (year, target) pairs are kept in year order and
    each consecutive pair is compared with array functions, all inside the
    row's own projection.
    """
    pts = F.filter(F.array(*[F.struct(F.lit(y).cast("long").alias("y"), F.col(f"meta_alfabetizacao_{y}").alias("v"))
                             for y in TARGET_YEARS]), lambda p: p["v"].isNotNull())
    n = F.greatest(F.size(pts) - 1, F.lit(0))
    steps = F.zip_with(F.slice(pts, 1, n), F.slice(pts, 2, n),
                       lambda a, b: F.struct(b["y"].alias("y"), (b["v"] < a["v"]).alias("falls")))
    falls = F.filter(steps, lambda s: s["falls"])
    out = targets.select("id_municipio", "ano", F.size(falls).cast("long").alias("quedas"),
                         F.try_element_at(falls, F.lit(1))["y"].alias("primeiro_ano_queda"))
    return out.where(F.col("quedas") > 0)


# ---------------------------------------------------------------------------
# Within-state views of municipalities


def rank_in_state(scorecard: DataFrame, year: int = 2024) -> DataFrame:
    """Municipalities numbered within their state by rate, highest first."""
    rows = scorecard.where((F.col("ano") == year) & F.col("taxa_alfabetizacao").isNotNull()).select(
        "id_municipio", state_code("id_municipio").alias("codigo_uf"), "taxa_alfabetizacao")
    return number_rows(rows, [F.desc("taxa_alfabetizacao"), F.asc("id_municipio")], ["codigo_uf"],
                       out="posicao", group_size="municipios_no_estado")


def inequality_by_state(scorecard: DataFrame) -> DataFrame:
    """Gini coefficient of municipality rates per state code and year."""
    rows = scorecard.where(F.col("taxa_alfabetizacao").isNotNull()).select(
        state_code("id_municipio").alias("codigo_uf"), "ano", "taxa_alfabetizacao")
    return gini(rows, "taxa_alfabetizacao", ["codigo_uf", "ano"])


def approx_rate_quantiles(indicators: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of rates per state code and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so a group of
    any size is summarized in bounded memory; an accuracy of 10000 gives a
    rank error of about 0.01% of the group.
    """
    rows = indicators.where(F.col("ano").isNotNull() & F.col("taxa_alfabetizacao").isNotNull())
    rows = rows.withColumn("codigo_uf", state_code("id_municipio"))
    g = rows.groupBy("codigo_uf", "ano").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("taxa_alfabetizacao", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("codigo_uf", "ano", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def level_distribution(indicators: DataFrame, year: int = 2024) -> DataFrame:
    """Mean share of pupils at each reading level per state code in one year.

    Aggregates all nine levels in one pass per state code, then unpivots
    the small result to one row per level.
    """
    rows = indicators.where(F.col("ano") == year).withColumn("codigo_uf", state_code("id_municipio"))
    aggs = []
    for i, c in enumerate(LEVEL_COLUMNS):
        aggs += [F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_m{i}")]
    g = rows.groupBy("codigo_uf").agg(*aggs)
    items = F.array(*[F.struct(F.lit(i).cast("long").alias("nivel"), F.col(f"_n{i}").alias("linhas"),
                               F.col(f"_m{i}").alias("proporcao_media")) for i in range(len(LEVEL_COLUMNS))])
    return g.select("codigo_uf", F.inline(items))


def network_comparison(indicators: DataFrame, networks=NETWORK_CODES) -> DataFrame:
    """Per state and year, the mean rate of each network side by side."""
    rows = indicators.where(F.col("sigla_uf").isNotNull() & F.col("ano").isNotNull())
    return rows.groupBy("sigla_uf", "ano").agg(
        *[F.avg(F.when(F.col("rede") == k, F.col("taxa_alfabetizacao"))).alias(f"taxa_rede_{k}") for k in networks])


REGIONS = {"1": "Norte", "2": "Nordeste", "3": "Sudeste", "4": "Sul", "5": "Centro-Oeste"}


def regional_gap(indicators: DataFrame) -> DataFrame:
    """Per region and year: mean rates, the distance to the leading region and its change, private against public schools.

    A municipality's rows are averaged first, so each municipality counts
    once.  The windows see one row per region and year.
    """
    place = F.trim("id_municipio")
    region = F.create_map(*[F.lit(x) for pair in REGIONS.items() for x in pair])
    rate, network = F.col("taxa_alfabetizacao"), F.col("rede")
    rows = indicators.where(F.col("ano").isNotNull() & rate.isNotNull()).withColumns(
        {"_id": place, "regiao": F.try_element_at(region, F.substring(place, 1, 1))}).where("regiao IS NOT NULL")
    each = rows.groupBy("regiao", "ano", "_id").agg(
        F.avg(rate).alias("t"), F.avg(F.when(network.between(1, 4), rate)).alias("pub"),
        F.avg(F.when(network == 5, rate)).alias("priv"))
    g = each.groupBy("regiao", "ano").agg(F.count(F.lit(1)).alias("municipios"), F.avg("t").alias("taxa_media"),
                                          F.avg("pub").alias("taxa_publica"), F.avg("priv").alias("taxa_privada"))
    g = g.withColumn("diferenca_lider", F.col("taxa_media") - F.max("taxa_media").over(Window.partitionBy("ano")))
    last_year = F.max("diferenca_lider").over(Window.partitionBy("regiao").orderBy("ano").rangeBetween(-1, -1))
    return g.select("regiao", "ano", "municipios", "taxa_media", "diferenca_lider",
                    (F.col("diferenca_lider") - last_year).alias("variacao_diferenca"), "taxa_publica", "taxa_privada",
                    (F.col("taxa_privada") - F.col("taxa_publica")).alias("diferenca_redes"))


def match_rate(consolidated: DataFrame, name: str) -> DataFrame:
    """Rows, rows with a 2030 target, and their share, for one consolidated table."""
    g = consolidated.agg(F.count(F.lit(1)).alias("linhas"), F.count("meta_alfabetizacao_2030").alias("com_meta"))
    return g.select(F.lit(name).alias("tabela"), "linhas", "com_meta",
                    safe_ratio("com_meta", "linhas").alias("taxa_match"))


# ---------------------------------------------------------------------------
# Query entry points over an input folder of raw tables.


def _scorecard(spark, d):
    return gold.gold_municipality_scorecard(spark, d)


def q_class_distribution(spark: SparkSession, d: str, year: int = 2024) -> DataFrame:
    return class_distribution(_scorecard(spark, d), year)


def q_target_gap_distribution(spark: SparkSession, d: str, year: int = 2024) -> DataFrame:
    return target_gap_distribution(_scorecard(spark, d), year)


def q_state_rollup(spark: SparkSession, d: str) -> DataFrame:
    return state_rollup(_scorecard(spark, d))


def q_required_annual_growth(spark: SparkSession, d: str) -> DataFrame:
    return required_annual_growth(_scorecard(spark, d))


def q_projected_rate_2030(spark: SparkSession, d: str) -> DataFrame:
    return projected_rate_2030(gold.gold_state_evolution(spark, d))


def q_national_progress(spark: SparkSession, d: str) -> DataFrame:
    return national_progress(gold.gold_state_evolution(spark, d))


def q_targets_long_format(spark: SparkSession, d: str) -> DataFrame:
    return targets_long(silver.municipality_targets(spark, d))


def q_target_trajectory_check(spark: SparkSession, d: str) -> DataFrame:
    return target_trajectory_falls(silver.municipality_targets(spark, d))


def q_municipality_rank_in_state(spark: SparkSession, d: str) -> DataFrame:
    return rank_in_state(_scorecard(spark, d))


def q_inequality_by_state(spark: SparkSession, d: str) -> DataFrame:
    return inequality_by_state(_scorecard(spark, d))


def q_approx_rate_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approx_rate_quantiles(silver.municipality_indicators(spark, d))


def q_level_distribution(spark: SparkSession, d: str) -> DataFrame:
    return level_distribution(silver.municipality_indicators(spark, d))


def q_network_comparison(spark: SparkSession, d: str) -> DataFrame:
    return network_comparison(silver.state_indicators(spark, d))


def q_regional_gap(spark: SparkSession, d: str) -> DataFrame:
    return regional_gap(silver.municipality_indicators(spark, d))


def q_municipality_evolution(spark: SparkSession, d: str) -> DataFrame:
    return gold.evolution(silver.municipality_consolidated(spark, d), "id_municipio")


def q_join_match_rate(spark: SparkSession, d: str) -> DataFrame:
    return match_rate(silver.municipality_consolidated(spark, d), "municipio_consolidado").unionByName(
        match_rate(silver.state_consolidated(spark, d), "uf_consolidado"))


def q_decode_network(spark: SparkSession, d: str) -> DataFrame:
    ind = silver.municipality_indicators(spark, d)
    return ind.select("id_municipio", "ano", "rede", network_name("rede").alias("rede_nome"))


def q_drop_null_rows(spark: SparkSession, d: str) -> DataFrame:
    return silver.municipality_indicators(spark, d).dropna(subset=["taxa_alfabetizacao", "media_portugues"])


def q_preview_rows(spark: SparkSession, d: str, n: int = 10) -> DataFrame:
    """The first ``n`` typed state rows in a stated order (a distributed top-n)."""
    order = ["ano", "sigla_uf", "rede", "taxa_alfabetizacao", "media_portugues"]
    return silver.state_indicators(spark, d).orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


def q_distinct_municipality_ids(spark: SparkSession, d: str) -> DataFrame:
    return distinct_keys(read_source(spark, d, "indicador_municipio"), "id_municipio", drop_empty=True)


def q_key_difference(spark: SparkSession, d: str) -> DataFrame:
    return key_difference(read_source(spark, d, "indicador_municipio"), read_source(spark, d, "meta_municipio"),
                          "id_municipio")


def q_key_overlap(spark: SparkSession, d: str) -> DataFrame:
    return key_overlap(read_source(spark, d, "indicador_municipio"), read_source(spark, d, "meta_municipio"),
                       "id_municipio")


def q_describe_measure(spark: SparkSession, d: str) -> DataFrame:
    """Summary statistics of the rate of both typed indicator tables."""
    uf = silver.state_indicators(spark, d).select(F.lit("indicador_uf").alias("tabela"), "taxa_alfabetizacao")
    mun = silver.municipality_indicators(spark, d).select(F.lit("indicador_municipio").alias("tabela"),
                                                           "taxa_alfabetizacao")
    return describe(uf.unionByName(mun), "taxa_alfabetizacao", ["tabela"])
