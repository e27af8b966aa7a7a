"""Quality checks and gates on built tables with injected defects."""

import pytest

from alfalake.plans import quality as Q


def test_check_nulls_strictly_above_limit(spark):
    # 5 rows: column a has exactly 20% nulls (not listed), b has 40%
    df = spark.createDataFrame([(None, None), ("1", None), ("2", "x"), ("3", "y"), ("4", "z")], "a string, b string")
    r = Q.check_nulls(df, "t").first()
    assert [(c.coluna, c.nulos, c.pct) for c in r.colunas_com_alerta] == [("b", 2, 40.0)]
    assert r.status == "alerta"
    empty = spark.createDataFrame([], "a string")
    assert Q.check_nulls(empty, "t").first().status == "ok"


def test_check_consistency_limits(spark):
    df = spark.createDataFrame([("100", "-1", "100.01"), ("100.01", "5", "x"), ("-2", None, "1,5")],
                               "taxa string, serie string, nome string")
    r = Q.check_consistency(df, "t").first()
    assert [(a.coluna, a.problema, a.quantidade) for a in r.alertas] == [
        ("taxa", "valores negativos", 1), ("taxa", "acima de 100", 1), ("serie", "valores negativos", 1)]


def test_check_duplicates_with_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x")], "k string, v string")
    assert Q.check_duplicates(df, "t").first().duplicatas == 1


def test_relationship_examples_are_smallest(spark):
    left = spark.createDataFrame([(k,) for k in ["9", "1", "5", "3", "7", "2", "8", None, "x"]], "k string")
    right = spark.createDataFrame([("x",), ("8",)], "k string")
    r = Q.check_relationship(left, "l", "k", right, "r", "k").first()
    assert r.orfaos == 6 and r.exemplos == ["1", "2", "3", "5", "7"] and r.status == "alerta"
    r = Q.check_relationship(left, "l", "k", None, "r", "k").first()
    assert r.status.startswith("ignorado")


def test_gate_and_verdict(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "id string, ano long")
    r = Q.gate_report(df, ["id", "ano"]).first()
    assert (r.duplicatas, r.coluna_chave_nula, r.aprovada) == (1, "id", False)
    with pytest.raises(Q.QualityGateError):
        Q.enforce_gate(r, "t")
    rep = spark.createDataFrame([("ok",), ("alerta",), ("ignorado: x",), ("erro: y",)], "status string")
    v = Q.quality_verdict(rep)
    assert tuple(v.first()) == (1, 1, 1, False)
    with pytest.raises(Q.QualityVerdictError):
        Q.require_approved(v)


def test_suite_counts_seventeen_checks(spark, sf_dir):
    rows = Q.quality_suite(spark, sf_dir).collect()
    assert len(rows) == 17
    assert all(r.status in ("ok", "alerta") for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fused_suite_matches_separate_checks(spark, data_root, folder):
    from pyspark.sql import functions as F

    d = f"{data_root}/{folder}"
    suite = {(r.verificacao, r.fonte): (r.quantidade, r.status) for r in Q.quality_suite(spark, d).collect()}
    sep = {}
    for r in Q.q_check_duplicates(spark, d).collect():
        sep[("duplicatas", r.fonte)] = (r.duplicatas, r.status)
    for r in Q.q_check_nulls(spark, d).select("fonte", F.size("colunas_com_alerta").alias("n"), "status").collect():
        sep[("nulos", r.fonte)] = (r.n, r.status)
    for r in Q.q_check_consistency(spark, d).select("fonte", F.size("alertas").alias("n"), "status").collect():
        sep[("consistencia", r.fonte)] = (r.n, r.status)
    assert {k: v for k, v in suite.items() if k[0] != "relacionamento"} == sep
