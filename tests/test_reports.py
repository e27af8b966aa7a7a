"""Reports on small literal tables, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from alfalake.functions.expressions import TARGET_YEARS
from alfalake.plans import analysis as A
from alfalake.plans import events, gold, profile, quality, storage

SCORES = "id_municipio string, ano long, taxa_alfabetizacao double, meta_2030 double, classificacao string"


@pytest.fixture(scope="module")
def scorecard(spark):
    return spark.createDataFrame([
        (" 1100001", 2024, 62.0, 80.0, "Na meta"), ("1100002", 2024, 81.0, 80.0, "Acima da meta"),
        ("1100003", 2024, 50.0, 80.0, "Abaixo da meta"), ("1200001", 2024, None, 80.0, "Sem meta definida"),
        ("1200002", 2024, 62.0, None, "Sem meta definida"), ("1100001", 2023, 10.0, 80.0, "Na meta")], SCORES)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_bands_in_the_country_and_in_states(scorecard):
    assert rows(A.class_distribution(scorecard)) == [
        ("Abaixo da meta", 1, 20.0), ("Acima da meta", 1, 20.0), ("Na meta", 1, 20.0), ("Sem meta definida", 2, 40.0)]
    assert rows(A.target_gap_distribution(scorecard)) == [
        ("11", "Abaixo da meta", 1, 33.3), ("11", "Acima da meta", 1, 33.3), ("11", "Na meta", 1, 33.3),
        ("12", "Sem meta definida", 2, 100.0)]


def test_state_rollup(scorecard):
    assert rows(A.state_rollup(scorecard)) == [
        ("11", 2023, 1, 10.0, 1, 100.0), ("11", 2024, 3, 193 / 3, 3, 66.7), ("12", 2024, 2, 62.0, 0, None)]


def test_required_growth(scorecard):
    got = {r.id_municipio: (r.ganho_anual, r.situacao) for r in A.required_annual_growth(scorecard).collect()}
    assert got == {" 1100001": (3.0, "alcancavel"), "1100002": (-1 / 6, "atingida"), "1100003": (5.0, "dificil"),
                   "1200001": (None, "sem_meta"), "1200002": (None, "sem_meta")}


def test_rank_in_state_breaks_ties_by_id(spark, scorecard):
    more = scorecard.union(spark.createDataFrame([("1100000", 2024, 62.0, None, None)], SCORES))
    got = {r.id_municipio: (r.posicao, r.municipios_no_estado) for r in A.rank_in_state(more).collect()}
    assert got == {"1100002": (1, 4), " 1100001": (2, 4), "1100000": (3, 4), "1100003": (4, 4), "1200002": (1, 1)}


def test_projection_and_national_progress(spark):
    states = spark.createDataFrame([("AC", 60.0, 65.0), ("AM", 60.0, 61.0), ("PA", 50.0, 40.0), ("RR", None, 70.0)],
                                   "sigla_uf string, taxa_2023 double, taxa_2024 double")
    assert rows(A.projected_rate_2030(states)) == [("AC", 95.0, True), ("AM", 67.0, False), ("PA", 0.0, False)]
    mean = 170 / 3
    assert rows(A.national_progress(states)) == [(mean, 59.0, 59.0 - mean, 21.0)]


def test_targets_by_year_and_falls(spark):
    names = ", ".join(f"meta_alfabetizacao_{y} double" for y in TARGET_YEARS)
    targets = spark.createDataFrame([("1", 2023, 50.0, None, 49.0, 49.0, 60.0, 55.0, None), ("2", 2023, *[None] * 7)],
                                    f"id_municipio string, ano long, {names}")
    assert rows(A.targets_long(targets)) == [("1", 2023, y, v) for y, v in (
        (2024, 50.0), (2026, 49.0), (2027, 49.0), (2028, 60.0), (2029, 55.0))]
    assert rows(A.target_trajectory_falls(targets)) == [("1", 2023, 2, 2026)]


def test_networks_side_by_side(spark):
    df = spark.createDataFrame([("AC", 2024, 2, 50.0), ("AC", 2024, 2, 60.0), ("AC", 2024, 5, None), ("AM", 2024, 9, 1.0),
                                (None, 2024, 2, 1.0)], "sigla_uf string, ano long, rede long, taxa_alfabetizacao double")
    assert rows(A.network_comparison(df)) == [("AC", 2024, None, 55.0, None, None), ("AM", 2024, None, None, None, None)]


def test_levels_and_quantiles_by_state(spark):
    rates = spark.range(1000).select(F.lit("1100001").alias("id_municipio"), F.lit(2024).cast("long").alias("ano"),
                                     (F.col("id") / 10).alias("taxa_alfabetizacao"))
    got = A.approx_rate_quantiles(rates).first()
    assert (got.codigo_uf, got.n) == ("11", 1000) and abs(got.q50 - 50) <= 1 and abs(got.q90 - 90) <= 1
    levels = rates.limit(4).select("*", *[(F.lit(None) if i else F.when(F.col("taxa_alfabetizacao") > 0, 30.0)).cast(
        "double").alias(f"proporcao_aluno_nivel_{i}") for i in range(9)])
    assert rows(A.level_distribution(levels)) == [("11", 0, 3, 30.0), *[("11", i, 0, None) for i in range(1, 9)]]


def test_evolution_of_municipalities(spark):
    df = spark.createDataFrame([("1", 2023, 50.0), ("1", 2023, 52.0), ("1", 2024, 54.06), ("2", 2024, 9.0), ("3", 2023, 0.0),
                                ("3", 2024, 5.0), (None, 2024, 1.0)], "id_municipio string, ano long, taxa_alfabetizacao double")
    assert rows(gold.evolution(df, "id_municipio")) == [
        ("1", 51.0, 54.06, 3.06, 6.0, "Melhorou"), ("2", None, 9.0, None, None, "Estável"), ("3", 0.0, 5.0, 5.0, None, "Melhorou")]


def test_match_rate(spark):
    df = spark.createDataFrame([(1.0,), (None,), (None,), (2.0,)], "meta_alfabetizacao_2030 double")
    assert rows(A.match_rate(df, "t")) == [("t", 4, 2, 0.5)]
    assert rows(A.match_rate(df.limit(0), "t")) == [("t", 0, 0, None)]


def test_profiles(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1), (None, None)], "k string, v long")
    assert rows(profile.shape(df, "t")) == [("t", 4, 2, ["k:string", "v:bigint"])]
    assert rows(profile.null_profile(df, "t")) == [("t", "k", 1, 25.0), ("t", "v", 3, 75.0)]
    assert rows(profile.table_summary(df, "t")) == [("t", 1, 50.0, "WARN")]
    assert rows(profile.table_summary(df.limit(0), "t")) == [("t", 0, 0.0, "OK")]


def test_mart_shape_is_checked(spark):
    names = [c for c, _ in gold.MART_COLUMNS["evolucao_uf"]]
    df = spark.range(20).selectExpr(*[f"CAST(id AS double) AS {c}" for c in names[:-1]])
    assert rows(gold.expect_table("evolucao_uf", df)) == [("evolucao_uf", ["tendencia"], ["sigla_uf"], 20, True, False)]
    assert not gold.expect_table("evolucao_uf", df.limit(19)).first().dentro_limites


def test_expectations_hold_and_see_changed_marts(spark, sf_dir, monkeypatch):
    assert {r.nome: r.violacoes for r in quality.expect_invariants(spark, sf_dir).collect()} == {
        "ranking_sequencia": 0, "variacao_formula": 0, "distancia_formula": 0}
    ranking, evolution = gold.gold_state_ranking(spark, sf_dir), gold.gold_state_evolution(spark, sf_dir)
    both = evolution.where("taxa_2023 IS NOT NULL AND taxa_2024 IS NOT NULL").count()
    monkeypatch.setattr(gold, "gold_state_ranking", lambda *_: ranking.withColumns(
        {"posicao_ranking": F.greatest("posicao_ranking", F.lit(2)), "distancia_meta_2030": F.col("distancia_meta_2030") + 0.01}))
    monkeypatch.setattr(gold, "gold_state_evolution", lambda *_: evolution.withColumn(
        "variacao_absoluta", F.lit(None).cast("double")))
    got = {r.nome: r.violacoes for r in quality.expect_invariants(spark, sf_dir).collect()}
    rated = ranking.where("taxa_alfabetizacao IS NOT NULL").count()
    assert got == {"ranking_sequencia": 1, "variacao_formula": both, "distancia_formula": rated}


def test_typed_tables_keys_and_values(spark, sf_dir, monkeypatch):
    df = spark.createDataFrame([(None, 2031, 1, 101.0), (None, 2031, 2, None), ("1", None, None, 5.0)],
                               "id_municipio string, ano long, serie long, taxa_alfabetizacao double")
    tables = {"meta_municipio": df, "indicador_municipio": df, "indicador_uf": df.limit(0)}
    monkeypatch.setattr(quality, "typed_tables", lambda *_: tables)
    got = {r.nome: r.violacoes for r in quality.expect_values(spark, sf_dir).collect()}
    assert got == {"taxa_0_100_municipio": 1, "taxa_0_100_uf": 0, "ano_2019_2030": 4, "ano_nulo": 2, "classificacao_valida": 0,
                   "tendencia_valida": 0, "serie_2": 2}
    monkeypatch.setattr(quality, "typed_tables", lambda *_: {"meta_municipio": df})
    assert rows(quality.expect_unique_key(spark, sf_dir)) == [("meta_municipio", ["id_municipio", "ano"], 1, 1)]


def test_storage_keeps_rows(spark, tmp_path):
    df = spark.createDataFrame([('a "b", c', None), (" x ", "1"), (" x ", "1"), ("two\nlines", "é")], "k string, v string")
    got = storage.roundtrip(spark, df, "t", str(tmp_path)).first()
    assert (got.linhas_csv, got.linhas_parquet, got.iguais) == (4, 4, True) and got.bytes_csv > 0 < got.bytes_parquet


def test_ids_previews_and_complete_rows(spark, odd_dir):
    ids = [r[0] for r in A.q_distinct_municipality_ids(spark, odd_dir).collect()]
    raw = A.read_source(spark, odd_dir, "indicador_municipio")
    assert sorted(ids) == sorted({r[0] for r in raw.select("id_municipio").collect()} - {None, ""})
    typed = A.silver.municipality_indicators(spark, odd_dir).collect()
    full = [r for r in typed if r.taxa_alfabetizacao is not None and r.media_portugues is not None]
    assert rows(A.q_drop_null_rows(spark, odd_dir)) == sorted(map(tuple, full), key=str)
    order = lambda r: [(r[c] is None, r[c] or 0) if c != "sigla_uf" else (r[c] is None, r[c] or "") for c in (
        "ano", "sigla_uf", "rede", "taxa_alfabetizacao", "media_portugues")]
    states = sorted(A.silver.state_indicators(spark, odd_dir).collect(), key=order)
    assert [order(r) for r in A.q_preview_rows(spark, odd_dir, 7).collect()] == [order(r) for r in states[:7]]


def test_streamed_rates_against_targets(spark):
    latest = spark.createDataFrame([("1", 70.0), ("2", 60.0), ("3", 50.0)], "id_municipio string, taxa_atual double")
    targets = spark.createDataFrame([("1", 2024, 64.0), ("1", 2024, 66.0), ("1", 2023, 1.0), ("2", 2024, 60.01)],
                                    "id_municipio string, ano long, meta_alfabetizacao_2025 double")
    known = spark.createDataFrame([("1",), ("1",), ("3",)], "id_municipio string")
    got = events.rate_vs_target(latest, targets, known)
    assert rows(got.select("id_municipio", "meta_2025", "diferenca_meta", "classificacao", "tem_indicador")) == [
        ("1", 65.0, 5.0, "Acima da meta", True), ("2", 60.01, -0.01, "Abaixo da meta", False), ("3", None, None, "Sem meta definida", True)]


def test_approximate_municipalities_by_event_type(spark):
    df = spark.range(3000).selectExpr("CAST(id % 1000 AS string) AS id_municipio", "IF(id < 2000, ' A', 'a ') AS event_type")
    got = events.approx_distinct_municipalities(df.union(spark.createDataFrame([(None, "a"), ("7", None)], "id string, type string")))
    found = {r.event_type: r for r in got.collect()}
    assert set(found) == {"a", None} and found["a"].eventos == 3000 and abs(found["a"].municipios_aprox - 1000) <= 50
