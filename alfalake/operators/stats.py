"""Distributed statistics: exact quantiles, Gini coefficient, summaries.

Exact order statistics need each value's position in its group.  Rows are
first counted per group and value, before the shuffle and after it, so a value
that most rows share is one row with a count.  Running totals of the counts
then give the positions of every value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_positions(df: DataFrame, value: str, partition: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct non-null value: _c rows, _before rows with smaller values, _n rows in the group."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*partition)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumns({"_before": F.sum("_c").over(upto) - F.col("_c"), "_n": F.sum("_c").over(group)})


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], partition: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles per group (position p * (n - 1), counted from 0)."""
    def at(place):
        return F.max(F.when((F.col("_before") <= place) & (place < F.col("_before") + F.col("_c")), F.col(value)))

    aggs = []
    for name, p in probs.items():
        place = F.lit(p) * (F.col("_n") - 1)
        aggs += [at(F.floor(place)).alias(f"_lo_{name}"), at(F.ceil(place)).alias(f"_hi_{name}"),
                 F.max(place - F.floor(place)).alias(f"_f_{name}")]
    found = value_positions(df, value, partition).groupBy(*partition).agg(*aggs)
    return found.select(*partition, *[
        (F.col(f"_lo_{q}") + (F.col(f"_hi_{q}") - F.col(f"_lo_{q}")) * F.col(f"_f_{q}")).alias(q) for q in probs])


def describe(df: DataFrame, value: str, partition: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group.

    The moments are one partial aggregate; the quartiles come from
    ``exact_quantiles``.  Both results hold one row per group and are
    joined on the group columns (null-safe).
    """
    partition = list(partition)
    vals = df.where(F.col(value).isNotNull())
    moments = vals.groupBy(*partition).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("media"),
        F.stddev_samp(value).alias("desvio"),
        F.min(value).alias("minimo"),
        F.max(value).alias("maximo"),
    ).withColumn("_k", F.lit(1))
    q = exact_quantiles(vals, value, {"q1": 0.25, "mediana": 0.5, "q3": 0.75}, partition).withColumn("_k", F.lit(1))
    on = moments["_k"] == q["_k"]
    for c in partition:
        on = on & moments[c].eqNullSafe(q[c])
    joined = moments.join(q, on=on, how="left")
    return joined.select(*[moments[c] for c in partition], "n", "media",
                         F.when(F.col("n") >= 2, F.col("desvio")).alias("desvio"),
                         "minimo", "q1", "mediana", "q3", "maximo")


def gini(df: DataFrame, value: str, partition: Sequence[str]) -> DataFrame:
    """Gini coefficient per group: sum |xi - xj| over ordered pairs / (2 n^2 mean).

    With values sorted ascending and numbered i = 1..n, the pair sum equals
    2 * sum((2i - n - 1) * x_i), so no pairs are ever formed; c equal values
    with b smaller ones add c * (2b + c - n) * x.  Null when the mean is
    zero; a single value gives zero.
    """
    weight = (F.col("_c") * (2 * F.col("_before") + F.col("_c") - F.col("_n"))).cast("double")
    g = value_positions(df, value, partition).groupBy(*partition).agg(
        F.sum("_c").alias("municipios"), (F.sum(F.col("_c") * F.col(value)) / F.sum("_c")).alias("media"),
        F.sum(weight * F.col(value)).alias("_w"))
    den = F.col("municipios").cast("double") * F.col("municipios") * F.col("media")
    return g.select(*partition, "municipios", "media", F.when(F.col("media") != 0, F.col("_w") / den).alias("gini"))
