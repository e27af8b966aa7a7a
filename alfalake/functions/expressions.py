"""Column expressions shared by every layer.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.  No Python runs
per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional point (or a
# leading point), optional exponent.  Anything else is not a number.
DECIMAL_LITERAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_LITERAL = r"^[+-]?[0-9]+$"

# Text cells that the CSV exports use for "no value"; they load as null.
NA_TOKENS = ("", "NA", "N/A", "NaN", "null")

# The literacy goal every entity should reach by 2030, in percent.
GOAL_RATE = 80.0

# Target years carried as one column each by the target tables.
TARGET_YEARS = tuple(range(2024, 2031))

# Performance bands on the gap between actual rate and target in force.
BAND_NO_TARGET = "Sem meta definida"
BAND_ABOVE = "Acima da meta"
BAND_ON = "Na meta"
BAND_BELOW = "Abaixo da meta"
BAND_FAR_BELOW = "Muito abaixo da meta"
BANDS = (BAND_NO_TARGET, BAND_ABOVE, BAND_ON, BAND_BELOW, BAND_FAR_BELOW)

# Trend labels on a year-over-year change.
TREND_UP = "Melhorou"
TREND_DOWN = "Piorou"
TREND_FLAT = "Estável"
TRENDS = (TREND_UP, TREND_DOWN, TREND_FLAT)

# School network codes and their names.
NETWORK_NAMES = {0: "Total", 1: "Federal", 2: "Municipal", 3: "Estadual", 4: "Federal", 5: "Privada"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """The text of ``c`` with the NA tokens (exact match) turned into null."""
    c = col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def parse_number(c: str | Column) -> Column:
    """Double value of a decimal literal after trimming spaces, else null.

    NA tokens, comma decimals, words, ``NaN`` and ``inf`` are all null, so
    no NaN ever leaves this function.
    """
    t = F.trim(col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def sql_name(column: str) -> str:
    """The column's name quoted for SQL text."""
    return "`" + column.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A text as a literal of SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number_sql(column: str) -> str:
    """``parse_number`` of a column as SQL text."""
    text = f"trim(CAST({sql_name(column)} AS STRING))"
    return f"CASE WHEN {text} RLIKE {sql_text(DECIMAL_LITERAL)} THEN try_cast({text} AS DOUBLE) END"


def parse_whole(c: str | Column, name: str = "value") -> Column:
    """Integer value of a decimal literal; ``'2024.0'`` is 2024.

    A plain integer is parsed directly so 64-bit values keep their
    precision.  A literal with a fractional part fails the job, because an
    integer column holding fractions means the source is broken.
    """
    t = F.trim(col(c).cast("string"))
    d = parse_number(c)
    return (
        F.when(t.rlike(WHOLE_LITERAL), t.try_cast("long"))
        .when(d.isNull(), F.lit(None).cast("long"))
        .when(d == F.floor(d), d.try_cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"fractional value in integer column {name}: "), t)).cast("long"))
    )


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale by 10^places, round half to even, unscale; returns a double.

    The value is first pinned to ten decimal places so the binary noise of
    a double mean (``55.315`` held as ``55.3149999...``) cannot decide a
    tie; the rounding itself is exact decimal arithmetic.  Adding ``0.0``
    turns a negative zero into zero.
    """
    return F.bround(col(c).try_cast("decimal(38,10)"), places).cast("double") + F.lit(0.0)


def target_in_force(year: str | Column, prefix: str = "meta_", years: Iterable[int] = TARGET_YEARS) -> Column:
    """The ``<prefix><year>`` column matching each row's year, null for other years."""
    year = col(year)
    expr = F.lit(None).cast("double")
    for y in years:
        expr = F.when(year == y, F.col(f"{prefix}{y}")).otherwise(expr)
    return expr


def at_least(value: str | Column, goal: str | Column | float) -> Column:
    """``value >= goal``, false when either side is null."""
    g = goal if isinstance(goal, Column) else (F.col(goal) if isinstance(goal, str) else F.lit(goal))
    return F.coalesce(col(value) >= g, F.lit(False))


def performance_band(gap: str | Column) -> Column:
    """Band of a rounded gap to target; null gap means no target."""
    gap = col(gap)
    return (
        F.when(gap.isNull(), F.lit(BAND_NO_TARGET))
        .when(gap >= 5, F.lit(BAND_ABOVE))
        .when(gap >= 0, F.lit(BAND_ON))
        .when(gap >= -5, F.lit(BAND_BELOW))
        .otherwise(F.lit(BAND_FAR_BELOW))
    )


def trend_label(change: str | Column) -> Column:
    """Up, down, or stable; a null change is stable."""
    change = col(change)
    return F.when(change > 0, F.lit(TREND_UP)).when(change < 0, F.lit(TREND_DOWN)).otherwise(F.lit(TREND_FLAT))


def network_name(code: str | Column, names: Mapping[int, str] = NETWORK_NAMES) -> Column:
    """Name of a network code; unknown codes and null give null."""
    pairs = []
    for k, v in names.items():
        pairs += [F.lit(k).cast("long"), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(code).cast("long"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def state_code(entity_id: str | Column) -> Column:
    """State code of a municipality: first two characters of the trimmed id."""
    return F.substring(F.trim(col(entity_id)), 1, 2)


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
