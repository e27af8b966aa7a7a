"""Relational building blocks: key sets, duplicates, long formats, shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alfalake.functions.expressions import round_half_even


def distinct_keys(df: DataFrame, key: str, drop_empty: bool = False) -> DataFrame:
    """Distinct non-null values of one column, compared as exact text."""
    k = F.col(key)
    cond = k.isNotNull() & (k != "") if drop_empty else k.isNotNull()
    return df.select(key).where(cond).distinct()


def key_difference(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of ``left`` that never occur in ``right`` (anti join)."""
    return distinct_keys(left, key).join(distinct_keys(right, key), on=key, how="left_anti")


def key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Sizes of L, T, L and T, L only, T only for the distinct keys of two tables.

    Both key sets are tagged and unioned, grouped once by key (partial
    aggregation collapses a hot key before the shuffle), then counted.
    """
    tagged = distinct_keys(left, key).select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        distinct_keys(right, key).select(key, F.lit(0).alias("_l"), F.lit(1).alias("_r")))
    per_key = tagged.groupBy(key).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    both = (F.col("_l") == 1) & (F.col("_r") == 1)
    return per_key.agg(
        F.sum("_l").cast("long").alias("indicadores"),
        F.sum("_r").cast("long").alias("metas"),
        F.count_if(both).alias("ambos"),
        F.count_if((F.col("_l") == 1) & (F.col("_r") == 0)).alias("so_indicadores"),
        F.count_if((F.col("_l") == 0) & (F.col("_r") == 1)).alias("so_metas"),
    )


def surplus_rows(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Aggregate: rows beyond the first of each group equal in ``cols`` (nulls equal).

    Wrapping the columns in a struct makes null compare equal to null; a
    multi-column ``count_distinct`` would instead skip rows with any null.
    """
    cols = list(cols if cols is not None else df.columns)
    if not cols:
        return F.greatest(F.count(F.lit(1)) - 1, F.lit(0)).cast("long")
    return (F.count(F.lit(1)) - F.count_distinct(F.struct(*cols))).cast("long")


def duplicate_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per group of rows equal in ``cols``: its size (nulls equal, via grouping)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: surplus rows and number of repeated key values for ``cols``.

    Grouping treats nulls as equal.  It is one shuffle on the key columns
    with partial aggregation, so a hot key is pre-counted map-side.
    """
    g = duplicate_groups(df, cols)
    return g.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicatas"),
        F.count_if(F.col("_n") > 1).alias("chaves_repetidas"),
    )


def share_within(df: DataFrame, count_col: str, partition: Sequence[str], out: str, places: int = 1) -> DataFrame:
    """``count_col`` as a rounded percentage of its partition's total.

    Meant for already-grouped rows (a handful per partition), so the
    window only sees the small grouped result.
    """
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    return df.withColumn(out, round_half_even(F.col(count_col) * 100.0 / total, places))


def wide_to_long(df: DataFrame, keep: Sequence[str], columns: dict[int, str], label: str, value: str) -> DataFrame:
    """One row per input row and listed column, labelled by an integer.

    ``columns`` maps the label (a year) to the column holding its value.
    Rows whose value is null are dropped.
    """
    items = F.array(*[F.struct(F.lit(k).cast("long").alias(label), F.col(c).cast("double").alias(value))
                      for k, c in columns.items()])
    return df.select(*keep, F.inline(items)).where(F.col(value).isNotNull())
