"""Silver: typed source tables and indicators joined to their targets.

Typing follows one number rule for every numeric column: trim spaces; a
decimal literal is its value; anything else (NA tokens, comma decimals,
words, empty) is null.  Integer columns take whole values only and fail the
job on a fraction.  Text columns are copied as they are.  All casts of one
table collapse into a single projection, so typing is one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.functions.expressions import TARGET_YEARS, parse_number, parse_whole
from alfalake.functions.lineage import drop_lineage
from alfalake.sources.tables import read_source

LEVEL_COLUMNS = tuple(f"proporcao_aluno_nivel_{i}" for i in range(9))
TARGET_COLUMNS = tuple(f"meta_alfabetizacao_{y}" for y in TARGET_YEARS)

INDICATOR_INTS = ("ano", "serie", "rede")
INDICATOR_NUMBERS = ("taxa_alfabetizacao", "media_portugues", *LEVEL_COLUMNS)
TARGET_INTS = ("ano", "rede")
TARGET_NUMBERS = ("taxa_alfabetizacao", *TARGET_COLUMNS, "percentual_participacao")


def cast_columns(df: DataFrame, ints=(), numbers=()) -> DataFrame:
    """Apply the number rule to the listed columns; absent ones are skipped."""
    out = []
    for c in df.columns:
        if c in ints:
            out.append(parse_whole(c, c).alias(c))
        elif c in numbers:
            out.append(parse_number(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def type_indicators(raw: DataFrame) -> DataFrame:
    """Typed indicator rows; one row per input row, repeats kept."""
    return cast_columns(drop_lineage(raw), INDICATOR_INTS, INDICATOR_NUMBERS)


def type_targets(raw: DataFrame) -> DataFrame:
    """Typed target rows; a textual network such as 'Pública' becomes null."""
    return cast_columns(drop_lineage(raw), TARGET_INTS, TARGET_NUMBERS)


def prepare_targets(targets: DataFrame) -> DataFrame:
    """Targets shaped for the join: network dropped, base rate and participation renamed."""
    t = targets.drop("rede") if "rede" in targets.columns else targets
    return t.withColumnsRenamed({
        "taxa_alfabetizacao": "taxa_alfabetizacao_meta_base",
        "percentual_participacao": "percentual_participacao_meta",
    })


def consolidate(indicators: DataFrame, targets: DataFrame, entity: str) -> DataFrame:
    """Indicators left-joined to their targets on (entity, ano).

    Every indicator row is kept; k matching target rows give k rows, no
    match gives one row with null target columns, and null keys never match
    (plain equality).  The network is not a join key.  The join is a
    shuffle on (entity, ano) on both sides; adaptive execution turns it into
    a broadcast when the target side is small at run time, and splits an
    oversized indicator partition when one entity is hot.
    """
    return indicators.join(prepare_targets(targets), on=[entity, "ano"], how="left").select(
        *indicators.columns, *[c for c in prepare_targets(targets).columns if c not in (entity, "ano")]
    )


# ---------------------------------------------------------------------------
# The typed tables read from an input folder of raw tables.


def municipality_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    return type_indicators(read_source(spark, input_dir, "indicador_municipio"))


def state_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    return type_indicators(read_source(spark, input_dir, "indicador_uf"))


def municipality_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    return type_targets(read_source(spark, input_dir, "meta_municipio"))


def state_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    return type_targets(read_source(spark, input_dir, "meta_uf"))


def national_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    return type_targets(read_source(spark, input_dir, "meta_brasil"))


def municipality_consolidated(spark: SparkSession, input_dir: str) -> DataFrame:
    """Municipality indicators joined to municipality targets."""
    return consolidate(municipality_indicators(spark, input_dir), municipality_targets(spark, input_dir), "id_municipio")


def state_consolidated(spark: SparkSession, input_dir: str) -> DataFrame:
    """State indicators joined to state targets."""
    return consolidate(state_indicators(spark, input_dir), state_targets(spark, input_dir), "sigla_uf")


def join_with_suffixes(indicators: DataFrame, targets: DataFrame, keys=("sigla_uf", "ano"),
                       suffixes=("_x", "_y")) -> DataFrame:
    """Left join that keeps both sides of every clashing non-key column.

    Clashing columns get the suffixes; the others keep their names.  This
    is the exploration's view of the join, before targets are renamed.
    """
    keys = list(keys)
    clash = [c for c in indicators.columns if c in targets.columns and c not in keys]
    left = indicators.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in indicators.columns])
    right = targets.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in targets.columns])
    return left.join(right, on=keys, how="left").select(
        *left.columns, *[c for c in right.columns if c not in keys]
    )


def state_join_with_suffixes(spark: SparkSession, input_dir: str) -> DataFrame:
    return join_with_suffixes(state_indicators(spark, input_dir), state_targets(spark, input_dir))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the typed tables and the joins, over the raw
# tables registered as views under their own names.  Other modules build
# their expected-result queries on these common table expressions.

_SQL_DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def sql_number(c: str) -> str:
    t = f"trim(CAST({c} AS VARCHAR))"
    return f"(CASE WHEN regexp_full_match({t}, '{_SQL_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def sql_whole(c: str) -> str:
    t = f"trim(CAST({c} AS VARCHAR))"
    n = sql_number(c)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) "
            f"WHEN {n} IS NULL THEN NULL WHEN {n} = floor({n}) THEN TRY_CAST({n} AS BIGINT) "
            f"ELSE CAST(error('fractional value in integer column {c}') AS BIGINT) END)")


def sql_round(expr: str, places: int) -> str:
    return f"(CAST(round_even(TRY_CAST(({expr}) AS DECIMAL(38,10)), {places}) AS DOUBLE) + 0.0)"


def _typed_select(table: str, columns: list[str], ints, numbers) -> str:
    parts = []
    for c in columns:
        if c in ints:
            parts.append(f"{sql_whole(c)} AS {c}")
        elif c in numbers:
            parts.append(f"{sql_number(c)} AS {c}")
        else:
            parts.append(c)
    return f"SELECT {', '.join(parts)} FROM {table}"


_IND_MUN_COLS = ["ano", "id_municipio", "serie", "rede", *INDICATOR_NUMBERS]
_IND_UF_COLS = ["ano", "sigla_uf", "serie", "rede", *INDICATOR_NUMBERS]
_META_MUN_COLS = ["ano", "id_municipio", "rede", "nivel_alfabetizacao", *TARGET_NUMBERS]
_META_UF_COLS = ["ano", "sigla_uf", "rede", *TARGET_NUMBERS]
_META_BR_COLS = ["ano", "rede", *TARGET_NUMBERS]
_TARGET_LIST = ", ".join(f"t.{c}" for c in TARGET_COLUMNS)

TYPED_TABLES_SQL = f"""
s_ind_mun AS ({_typed_select('ind_municipio', _IND_MUN_COLS, INDICATOR_INTS, INDICATOR_NUMBERS)}),
s_ind_uf AS ({_typed_select('ind_uf', _IND_UF_COLS, INDICATOR_INTS, INDICATOR_NUMBERS)}),
s_meta_mun AS ({_typed_select('meta_municipio', _META_MUN_COLS, TARGET_INTS, TARGET_NUMBERS)}),
s_meta_uf AS ({_typed_select('meta_uf', _META_UF_COLS, TARGET_INTS, TARGET_NUMBERS)}),
s_meta_br AS ({_typed_select('meta_brasil', _META_BR_COLS, TARGET_INTS, TARGET_NUMBERS)}),
cons_mun AS (SELECT i.*, t.nivel_alfabetizacao, t.taxa_alfabetizacao AS taxa_alfabetizacao_meta_base, {_TARGET_LIST},
  t.percentual_participacao AS percentual_participacao_meta
  FROM s_ind_mun i LEFT JOIN s_meta_mun t ON i.id_municipio = t.id_municipio AND i.ano = t.ano),
cons_uf AS (SELECT i.*, t.taxa_alfabetizacao AS taxa_alfabetizacao_meta_base, {_TARGET_LIST},
  t.percentual_participacao AS percentual_participacao_meta
  FROM s_ind_uf i LEFT JOIN s_meta_uf t ON i.sigla_uf = t.sigla_uf AND i.ano = t.ano)
"""


def with_typed(select: str) -> str:
    """A complete expected-result query: the typed-table expressions, then ``select``."""
    return f"WITH {TYPED_TABLES_SQL.strip()}\n{select}"


MUNICIPALITY_INDICATORS_SQL = with_typed("SELECT * FROM s_ind_mun")
STATE_INDICATORS_SQL = with_typed("SELECT * FROM s_ind_uf")
MUNICIPALITY_TARGETS_SQL = with_typed("SELECT * FROM s_meta_mun")
STATE_TARGETS_SQL = with_typed("SELECT * FROM s_meta_uf")
NATIONAL_TARGETS_SQL = with_typed("SELECT * FROM s_meta_br")
MUNICIPALITY_CONSOLIDATED_SQL = with_typed("SELECT * FROM cons_mun")
STATE_CONSOLIDATED_SQL = with_typed("SELECT * FROM cons_uf")
STATE_JOIN_WITH_SUFFIXES_SQL = with_typed(f"""
SELECT i.ano, i.sigla_uf, i.serie, i.rede AS rede_x, i.taxa_alfabetizacao AS taxa_alfabetizacao_x, i.media_portugues,
  {', '.join('i.' + c for c in LEVEL_COLUMNS)}, t.rede AS rede_y, t.taxa_alfabetizacao AS taxa_alfabetizacao_y,
  {_TARGET_LIST}, t.percentual_participacao
FROM s_ind_uf i LEFT JOIN s_meta_uf t ON i.sigla_uf = t.sigla_uf AND i.ano = t.ano""")
