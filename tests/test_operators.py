"""Distributed operators against brute-force Python versions on built rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from alfalake.operators.ranking import number_rows
from alfalake.operators.relational import key_overlap, surplus_rows
from alfalake.operators.stats import describe, exact_quantiles, gini


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # one hot group holds about a third of the rows
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        v = rnd.choice([None, round(rnd.uniform(0, 100), 2), 50.0])
        out.append((g, f"id{i:04d}", v))
    return out


def test_number_rows_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = number_rows(df, [F.desc_nulls_last("v"), F.asc("id")], ["g"], out="pos", group_size="n",
                      num_partitions=7).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        grp = [r for r in rows if r[0] == g]
        grp.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        for i, r in enumerate(grp, 1):
            expected[r[1]] = (i, len(grp))
    assert {r.id: (r.pos, r.n) for r in got} == expected


def test_number_rows_global(spark):
    df = spark.createDataFrame([(i % 5, f"k{i}") for i in range(50)], "v long, k string")
    got = number_rows(df, [F.asc("v"), F.asc("k")], out="p", num_partitions=4).orderBy("p").collect()
    assert [r.p for r in got] == list(range(1, 51))
    assert [(r.v, r.k) for r in got] == sorted((i % 5, f"k{i}") for i in range(50))


def test_gini_against_pairs(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 100))) for g in ["x", "y", "z"] for _ in range(rnd.randint(1, 40))]
    rows.append(("one", 42.0))
    got = {r.g: r.gini for r in gini(spark.createDataFrame(rows, "g string, v double"), "v", ["g"]).collect()}
    for g in {r[0] for r in rows}:
        xs = [v for k, v in rows if k == g]
        n, m = len(xs), sum(xs) / len(xs)
        brute = sum(abs(a - b) for a in xs for b in xs) / (2 * n * n * m)
        assert abs(got[g] - brute) < 1e-12
    assert got["one"] == 0.0


def test_exact_quantiles_interpolate(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.uniform(0, 100)) for g in ["a", "b"] for _ in range(rnd.randint(1, 60))]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "v", {"q1": 0.25, "q3": 0.75}, ["g"])
    for r in got.collect():
        xs = np.array([v for k, v in rows if k == r.g])
        assert abs(r.q1 - np.quantile(xs, 0.25)) < 1e-9
        assert abs(r.q3 - np.quantile(xs, 0.75)) < 1e-9


def test_describe_single_value_has_no_deviation(spark):
    df = spark.createDataFrame([("t", 5.0), ("t", None)], "tabela string, v double")
    r = describe(df, "v", ["tabela"]).first()
    assert (r.n, r.media, r.desvio, r.minimo, r.q1, r.mediana, r.q3, r.maximo) == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)


def test_surplus_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a"), (2, "b")], "a long, b string")
    assert df.agg(surplus_rows(df)).first()[0] == 2


def test_key_overlap(spark):
    left = spark.createDataFrame([("1",), ("2",), ("2",), (None,), (" 3",)], "k string")
    right = spark.createDataFrame([("2",), ("3",), ("4",), (None,)], "k string")
    r = key_overlap(left, right, "k").first()
    assert (r.indicadores, r.metas, r.ambos, r.so_indicadores, r.so_metas) == (3, 3, 1, 2, 2)
