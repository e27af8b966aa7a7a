"""Regional gaps, goal chances, the goal prediction and the event-fed tables, on small built rows."""

import itertools
import random
import tempfile

from alfalake.plans import event_tables as T
from alfalake.plans.analysis import regional_gap
from alfalake.plans.outlook import goal_probability, predict_goal


def test_regional_gap(spark):
    rows = [("1100001", 2023, 2, 40.0), (" 1100001", 2023, 5, 60.0), ("1100002", 2023, 2, 70.0), ("3100001", 2023, 2, 80.0),
            ("1100001", 2024, 2, 70.0), ("3100001", 2024, 2, 85.0), ("9100001", 2024, 2, 99.0), (None, 2024, 2, 99.0)]
    df = spark.createDataFrame(rows, "id_municipio string, ano long, rede long, taxa_alfabetizacao double")
    got = {(r.regiao, r.ano): r for r in regional_gap(df).collect()}
    assert len(got) == 4
    north = got["Norte", 2023]
    assert (north.municipios, north.taxa_media, north.diferenca_lider, north.variacao_diferenca) == (2, 60.0, -20.0, None)
    assert (north.taxa_publica, north.taxa_privada, north.diferenca_redes) == (55.0, 60.0, 5.0)
    assert got["Norte", 2024].variacao_diferenca == 5.0 and got["Sudeste", 2024].diferenca_lider == 0.0


def test_goal_probability_against_all_draws(spark):
    rates = {"11": [(50.0, 52.0), (60.0, 66.0), (40.0, 47.5), (70.0, 70.0)], "12": [(70.0, 72.0)], "13": [(80.0, 80.0)]}
    rows = [(f"{uf}{i:05d}", a, b) for uf, pairs in rates.items() for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id_municipio string, taxa_2023 double, taxa_2024 double")
    for block_rows in (2, 5000):
        got = {r.codigo_uf: r for r in goal_probability(df, block_rows=block_rows).collect()}
        for uf, pairs in rates.items():
            draws = list(itertools.product(pairs, repeat=len(pairs)))
            exact = sum(sum(7 * b - 6 * a for a, b in d) / len(d) >= 80 - 1e-9 for d in draws) / len(draws)
            assert abs(got[uf].probabilidade - exact) < 0.03, (uf, got[uf], exact)
        assert (got["12"].probabilidade, got["13"].probabilidade) == (1.0, 1.0)


def test_prediction_beats_the_majority_on_new_municipalities(spark):
    rnd, rows, later = random.Random(4), [], {}
    for i in range(600):
        # In 2023 and in 2024 alike, those above 60 reach the next target.
        for year in (2023, 2024):
            rate = rnd.uniform(30, 90)
            later[i] = rate > 60
            reached = i < 300 and year == 2024 and rows[-1][2] > 60
            rows.append((f"m{i}", year, rate, 700.0 if i % 5 else None, 65.0, 65.0, rate - 1 if reached else rate + 1))
    df = spark.createDataFrame(rows, "id_municipio string, ano long, taxa_alfabetizacao double, media_portugues double, "
                                     "meta_2024 double, meta_2025 double, meta_ano_vigente double")
    train = df.selectExpr("id_municipio", "ano", "taxa_alfabetizacao", "media_portugues", "meta_2024", "meta_2025",
                          "IF(int(substr(id_municipio, 2)) < 300, meta_ano_vigente, NULL) AS meta_ano_vigente")
    got = {int(r.id_municipio[1:]): r.atinge_meta_2030 for r in predict_goal(train).collect()}
    held_out = [got[i] == later[i] for i in range(300, 600)]
    assert len(got) == 600 and sum(held_out) / 300 > 0.85


def test_events_are_checked_and_none_is_lost(spark):
    # Made-up events.
    rows = [("a", "e1", "29 ", "2025-03-01", " Atualizacao_Meta ", 50.0), ("b", None, "77", None, "outro", 101.0),
            ("c", "e3", None, "2025-03-01", None, None)]
    events = spark.createDataFrame(rows, "file_name string, event_id string, id_municipio string, t string, event_type string, "
                                         "taxa double").selectExpr("*", "timestamp(t) AS event_time", "timestamp(t) AS arrived_at")
    got = {r.file_name: r for r in T.checked_events(events, spark.createDataFrame([("29",), (None,)], "id_municipio string")).collect()}
    assert (got["a"].problemas, got["a"].destino, got["a"].event_type) == ([], "silver", "atualizacao_meta")
    assert got["b"].problemas == ["event_id_ausente", "horario_ausente", "municipio_desconhecido", "taxa_fora_da_faixa",
                                  "tipo_desconhecido"]
    assert got["c"].problemas == ["municipio_ausente", "taxa_ausente", "tipo_desconhecido"]
