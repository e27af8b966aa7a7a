"""Column expressions on small literal frames, including odd values."""

import pytest
from pyspark.sql import functions as F

from alfalake.functions import expressions as X


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_number_rule(spark):
    vals = ["2", "2.0", "2.5", "1e3", " 7 ", "-3.25", "+.5", "5.", "NaN", "1d", "1,5", "texto", "", None, "inf", "NA"]
    got = _one(spark, vals, X.parse_number("s"))
    assert got == [2.0, 2.0, 2.5, 1000.0, 7.0, -3.25, 0.5, 5.0, None, None, None, None, None, None, None, None]


def test_whole_numbers(spark):
    got = _one(spark, ["2024", "2024.0", " 2 ", "Pública", None, "1e3", "9007199254740993"], X.parse_whole("s"))
    assert got == [2024, 2024, 2, None, None, 1000, 9007199254740993]


def test_fraction_in_integer_column_fails(spark):
    with pytest.raises(Exception, match="fractional"):
        _one(spark, ["2.5"], X.parse_whole("s", "ano"))


def test_round_half_even_after_scaling(spark):
    vals = [7.815, 7.825, 55.315, -2.445, 0.125, -0.001, None]
    got = _one(spark, vals, X.round_half_even("s", 2), "s double")
    assert got == [7.82, 7.82, 55.32, -2.44, 0.12, 0.0, None]
    assert str(got[5]) == "0.0"  # no negative zero


def test_mean_tie_is_rounded_as_its_decimal_value(spark):
    df = spark.createDataFrame([(55.31,), (55.32,)], "x double")
    assert df.agg(X.round_half_even(F.avg("x"), 2)).first()[0] == 55.32


def test_bands_on_boundaries(spark):
    got = _one(spark, [5.0, 4.99, 0.0, -0.01, -5.0, -5.01, None], X.performance_band("s"), "s double")
    assert got == [X.BAND_ABOVE, X.BAND_ON, X.BAND_ON, X.BAND_BELOW, X.BAND_BELOW, X.BAND_FAR_BELOW,
                   X.BAND_NO_TARGET]


def test_trend_null_is_stable(spark):
    got = _one(spark, [0.01, -0.01, 0.0, None], X.trend_label("s"), "s double")
    assert got == [X.TREND_UP, X.TREND_DOWN, X.TREND_FLAT, X.TREND_FLAT]


def test_target_in_force_and_flags(spark):
    df = spark.createDataFrame([(2023, 70.0, None), (2024, 70.0, 60.0), (2031, 90.0, 85.0)],
                               "ano long, taxa double, meta_2024 double").withColumns(
        {f"meta_{y}": F.lit(float(y - 2000)) for y in range(2025, 2031)})
    rows = df.select(X.target_in_force("ano").alias("v"), X.at_least("taxa", F.col("meta_2024")).alias("f")).collect()
    assert [r.v for r in rows] == [None, 60.0, None]
    assert [r.f for r in rows] == [False, True, True]


def test_network_names(spark):
    got = _one(spark, [0, 1, 2, 3, 4, 5, 6, None], X.network_name("s"), "s long")
    assert got == ["Total", "Federal", "Municipal", "Estadual", "Federal", "Privada", None, None]


def test_state_code_trims(spark):
    assert _one(spark, [" 2960001", "3550308 ", "1"], X.state_code("s")) == ["29", "35", "1"]
