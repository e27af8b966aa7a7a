"""Joins and marts on small tables made up for the test, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from alfalake.functions.expressions import TARGET_YEARS
from alfalake.plans import gold, silver

INDICATORS = "{} string, ano long, rede long, taxa_alfabetizacao double, media_portugues double"


def _targets(spark, entity, rows):
    """Targets from (entity, year, 2024 target, participation); later years aim 1 higher each."""
    df = spark.createDataFrame(rows, f"{entity} string, ano long, t double, percentual_participacao double")
    return df.select(entity, "ano", F.lit(1).cast("long").alias("rede"), F.lit(50.0).alias("taxa_alfabetizacao"),
                     *[(F.col("t") + (y - 2024)).alias(f"meta_alfabetizacao_{y}") for y in TARGET_YEARS], "percentual_participacao")


@pytest.fixture(scope="module")
def states(spark):
    rows = [("AA", 2024, 2, 70.0, 700.0), ("AA", 2024, 3, 80.0, 720.0), ("AA", 2024, 0, 10.0, 100.0), ("BB", 2024, 2, 75.0, None),
            ("CC", 2024, 5, None, 650.0), ("DD", 2024, 0, 99.0, 800.0), ("AA", 2023, 2, 50.0, 690.0), ("BB", 2023, 2, 0.0, 600.0),
            (None, 2024, 2, 60.0, 600.0)]
    targets = [("AA", 2024, 60.0, 90.0), ("BB", 2024, 0.0, 80.0), ("BB", 2024, 0.0, 70.0), (None, 2024, 1.0, 1.0)]
    return silver.consolidate(spark.createDataFrame(rows, INDICATORS.format("sigla_uf")), _targets(spark, "sigla_uf", targets), "sigla_uf")


def test_join_keeps_rows_without_a_target_and_doubles_repeated_ones(states):
    got = [(r.sigla_uf, r.ano, r.rede, r.meta_alfabetizacao_2024, r.percentual_participacao_meta) for r in states.collect()]
    assert sorted(got, key=str) == sorted([
        ("AA", 2024, 2, 60.0, 90.0), ("AA", 2024, 3, 60.0, 90.0), ("AA", 2024, 0, 60.0, 90.0), ("BB", 2024, 2, 0.0, 80.0),
        ("BB", 2024, 2, 0.0, 70.0), ("CC", 2024, 5, None, None), ("DD", 2024, 0, None, None), ("AA", 2023, 2, None, None),
        ("BB", 2023, 2, None, None), (None, 2024, 2, None, None)], key=str)


def test_suffixed_join(spark):
    a = spark.createDataFrame([("AA", 2024, 2, 70.0, 700.0), ("BB", 2024, 2, 1.0, 2.0)], INDICATORS.format("sigla_uf"))
    b = _targets(spark, "sigla_uf", [("AA", 2024, 60.0, 90.0)])
    got = {r.sigla_uf: (r.rede_x, r.rede_y, r.taxa_alfabetizacao_x, r.taxa_alfabetizacao_y) for r in silver.join_with_suffixes(a, b).collect()}
    assert got == {"AA": (2, 1, 70.0, 50.0), "BB": (2, None, 1.0, None)}


def test_ranking_with_a_tie_and_a_missing_rate(states):
    got = [(r.posicao_ranking, r.sigla_uf, r.taxa_alfabetizacao, r.distancia_meta_2030, r.bateu_meta_2030, r.bateu_meta_2024)
           for r in gold.state_ranking(states).orderBy("posicao_ranking").collect()]
    assert got == [(1, "AA", 75.0, 5.0, False, True), (2, "BB", 75.0, 5.0, False, True), (3, "CC", None, None, False, False)]


def test_target_vs_actual_with_a_target_of_zero(states):
    got = {(r.sigla_uf, r.ano): (r.taxa_realizada, r.meta_ano_vigente, r.diferenca_meta, r.pct_atingimento_meta)
           for r in gold.target_vs_actual(states).collect()}
    assert got["AA", 2024] == (pytest.approx(160 / 3), 60.0, -6.67, 88.9)
    assert got["BB", 2024] == (75.0, 0.0, 75.0, None)
    assert got["AA", 2023] == (50.0, None, None, None) and len(got) == 6


def test_national_panel_counts_doubled_rows_twice(spark, states):
    national = _targets(spark, "sigla_uf", [("x", 2024, 60.0, 1.0), ("y", 2024, 60.0, 2.0)]).drop("sigla_uf")
    got = {r.ano: (r.taxa_media_nacional, r.total_ufs, r.meta_alfabetizacao_2030) for r in gold.national_panel(states, national).collect()}
    assert got == {2024: (67.0, 4, 66.0), 2023: (25.0, 2, None)}


def test_scorecard(spark):
    rows = [("1", 2024, 2, 55.31, 700.0), ("1", 2024, 3, 55.32, None), ("2", 2024, 2, 81.0, 1.0), ("3", 2023, 2, None, None)]
    targets = _targets(spark, "id_municipio", [("1", 2024, 60.0, 90.0), ("2", 2024, 80.0, None)]).withColumn("nivel_alfabetizacao", F.lit("3"))
    joined = silver.consolidate(spark.createDataFrame(rows, INDICATORS.format("id_municipio")), targets, "id_municipio")
    got = {r.id_municipio: (r.taxa_alfabetizacao, r.media_portugues, r.meta_ano_vigente, r.diferenca_meta, r.bateu_meta_2030, r.nivel_alfabetizacao)
           for r in gold.municipality_scorecard(joined).collect()}
    assert got == {"1": (55.32, 700.0, 60.0, -4.68, False, "3"), "2": (81.0, 1.0, 80.0, 1.0, True, "3"), "3": (None, None, None, None, False, None)}
