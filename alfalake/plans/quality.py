"""Data quality: Bronze checks, the Silver gate, the suite, and expectations.

Each check of a table is one aggregate over that table (all columns
at once), so a table is scanned once per check no matter how many columns
it has.  Reports are small DataFrames; only the pass/fail verdict is ever
brought to the Spark driver, to stop a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from alfalake.functions.expressions import BANDS, TRENDS, count_where, number_sql, round_half_even, sql_name
from alfalake.operators.relational import duplicate_summary, key_difference, surplus_rows
from alfalake.plans import gold, silver
from alfalake.sources.tables import SOURCES, Source, bronze_view, read_source

NULL_LIMIT_PCT = 20.0
PERCENT_HINTS = ("pct", "percentual", "meta", "indicador", "taxa")
RELATIONSHIPS = (("indicador_uf", "meta_uf", "sigla_uf"), ("indicador_municipio", "meta_municipio", "id_municipio"))
STATUS_OK, STATUS_WARN = "ok", "alerta"
MISSING_SOURCE = "erro: arquivo não encontrado"


class QualityGateError(RuntimeError):
    """A table failed the gate that guards publication."""


class QualityVerdictError(RuntimeError):
    """The quality report holds errors, so the run must fail."""


# ---------------------------------------------------------------------------
# Checks of one Bronze table


def check_duplicates(bronze: DataFrame, fonte: str) -> DataFrame:
    """Rows beyond the first of each group of identical rows (nulls equal)."""
    g = bronze.agg(surplus_rows(bronze).alias("duplicatas"))
    return g.select(F.lit("duplicatas").alias("verificacao"), F.lit(fonte).alias("fonte"), "duplicatas",
                    F.when(F.col("duplicatas") == 0, STATUS_OK).otherwise(STATUS_WARN).alias("status"))


def _counts(conditions: Sequence[str]) -> Column:
    """Aggregate: for each SQL condition the rows that meet it, as one array.

    The conditions are SQL text, because a wide table needs dozens of them and
    building each from column objects takes longer than counting.
    """
    return F.expr(f"CAST(array({', '.join(f'count_if({c})' for c in conditions)}) AS array<bigint>)")


def null_counters(cols: Sequence[str]) -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows"), _counts([f"{sql_name(c)} IS NULL" for c in cols]).alias("_nulls")]


def columns_over(cols: Sequence[str], limit_pct: float) -> Column:
    """From the null counters: the columns whose null share is above the limit."""
    def described(n: Column, i: Column) -> Column:
        pct = n * 100.0 / F.col("_rows")
        return F.struct(F.get(_texts(cols), i).alias("coluna"), n.alias("nulos"), round_half_even(pct, 1).alias("pct"),
                        (pct > limit_pct).alias("_over"))

    listed = F.filter(F.transform(F.when(F.col("_rows") > 0, F.col("_nulls")).otherwise(F.slice("_nulls", 1, 0)), described),
                      lambda x: x["_over"])
    return F.transform(listed, lambda x: F.struct(x["coluna"].alias("coluna"), x["nulos"].alias("nulos"), x["pct"].alias("pct")))


def _texts(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def range_rules(cols: Sequence[str]) -> list[tuple[str, str, str]]:
    """Column, problem and SQL condition: negative numbers anywhere, and above 100 in percent-like columns."""
    rules = []
    for c in cols:
        rules.append((c, "valores negativos", f"{number_sql(c)} < 0"))
        if any(h in c.lower() for h in PERCENT_HINTS):
            rules.append((c, "acima de 100", f"{number_sql(c)} > 100"))
    return rules


def range_counter(rules: Sequence[tuple[str, str, str]]) -> Column:
    return _counts([condition for _, _, condition in rules]).alias("_range")


def range_alerts(rules: Sequence[tuple[str, str, str]]) -> Column:
    """From the range counter: column, problem and number of rows of each broken rule."""
    columns, problems = _texts([r[0] for r in rules]), _texts([r[1] for r in rules])
    return F.filter(F.transform("_range", lambda n, i: F.struct(
        F.get(columns, i).alias("coluna"), F.get(problems, i).alias("problema"), n.alias("quantidade"))),
        lambda x: x["quantidade"] > 0)


def _status(problems: Column) -> Column:
    return F.when(problems > 0, STATUS_WARN).otherwise(STATUS_OK)


def check_nulls(bronze: DataFrame, fonte: str, limit_pct: float = NULL_LIMIT_PCT) -> DataFrame:
    """Columns, in table order, whose null share is strictly above the limit."""
    out = bronze.agg(*null_counters(bronze.columns)).select(
        F.lit("nulos").alias("verificacao"), F.lit(fonte).alias("fonte"),
        columns_over(bronze.columns, limit_pct).alias("colunas_com_alerta"))
    return out.withColumn("status", _status(F.size("colunas_com_alerta")))


def check_consistency(bronze: DataFrame, fonte: str) -> DataFrame:
    """Negative numbers in every column, and numbers above 100 in percent-like columns."""
    rules = range_rules(bronze.columns)
    out = bronze.agg(range_counter(rules)).select(
        F.lit("consistencia").alias("verificacao"), F.lit(fonte).alias("fonte"), range_alerts(rules).alias("alertas"))
    return out.withColumn("status", _status(F.size("alertas")))


def check_relationship(left: DataFrame | None, left_name: str, left_col: str,
                       right: DataFrame | None, right_name: str, right_col: str) -> DataFrame:
    """Distinct non-null left keys absent on the right, with the five smallest.

    The orphan set is computed once by an anti join; its size is a global
    count and the examples a distributed top-5, so the orphans are never
    collected in one place.
    """
    de, para = f"{left_name}.{left_col}", f"{right_name}.{right_col}"
    skipped = None
    if left is None or right is None:
        skipped = "ignorado: tabela ausente"
    elif left_col not in left.columns or right_col not in right.columns:
        skipped = "ignorado: coluna ausente"
    if skipped:
        return SparkSession.active().createDataFrame([("relacionamento", de, para, None, None, skipped)], RELATIONSHIP_SCHEMA)
    orphans = key_difference(left.select(F.col(left_col).alias("_k")), right.select(F.col(right_col).alias("_k")), "_k")
    count = orphans.agg(F.count(F.lit(1)).alias("orfaos")).withColumn("_j", F.lit(1))
    examples = orphans.orderBy("_k").limit(5).agg(F.sort_array(F.collect_list("_k")).alias("exemplos")).withColumn(
        "_j", F.lit(1))
    out = count.join(examples, on="_j", how="left")
    return out.select(F.lit("relacionamento").alias("verificacao"), F.lit(de).alias("de"), F.lit(para).alias("para"),
                      "orfaos", F.coalesce("exemplos", F.array().cast("array<string>")).alias("exemplos"),
                      F.when(F.col("orfaos") == 0, STATUS_OK).otherwise(STATUS_WARN).alias("status"))


RELATIONSHIP_SCHEMA = "verificacao string, de string, para string, orfaos bigint, exemplos array<string>, status string"


# ---------------------------------------------------------------------------
# Reading Bronze views of the sources


def try_bronze(spark: SparkSession, input_dir: str, src: Source) -> DataFrame | None:
    """The Bronze view of a source, or None when its table cannot be found."""
    try:
        return bronze_view(read_source(spark, input_dir, src.name))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _per_source(spark, input_dir, check) -> DataFrame:
    """The check of every source; a missing one gives a 'leitura' row with the error as its status."""
    out, missing = None, []
    for s in SOURCES:
        bronze = try_bronze(spark, input_dir, s)
        if bronze is None:
            missing.append(("leitura", s.name, MISSING_SOURCE))
        else:
            part = check(bronze, s.name)
            out = part if out is None else out.unionByName(part)
    if missing:
        errors = spark.createDataFrame(missing, "verificacao string, fonte string, status string")
        out = errors if out is None else out.unionByName(errors, allowMissingColumns=True)
    return out


def q_check_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return _per_source(spark, d, check_duplicates)


def q_check_nulls(spark: SparkSession, d: str, limit_pct: float = NULL_LIMIT_PCT) -> DataFrame:
    return _per_source(spark, d, lambda b, n: check_nulls(b, n, limit_pct))


def q_check_consistency(spark: SparkSession, d: str) -> DataFrame:
    return _per_source(spark, d, check_consistency)


def relationship_checks_from(load) -> DataFrame:
    """The two referential checks over Bronze views given by ``load(name)``."""
    out = None
    for left, right, key in RELATIONSHIPS:
        part = check_relationship(load(left), left, key, load(right), right, key)
        out = part if out is None else out.unionByName(part)
    return out


def source_loader(spark: SparkSession, d: str):
    """``load(name)``: Bronze view of a raw source table, None when it is missing."""
    from alfalake.sources.tables import source

    return lambda name: try_bronze(spark, d, source(name))


def relationship_checks(spark: SparkSession, d: str) -> DataFrame:
    return relationship_checks_from(source_loader(spark, d))


def q_check_relationship(spark: SparkSession, d: str) -> DataFrame:
    return relationship_checks(spark, d)


# ---------------------------------------------------------------------------
# Suite and verdict

SUITE_SCHEMA = "verificacao string, fonte string, quantidade bigint, status string"


def source_checks(bronze: DataFrame, fonte: str, limit_pct: float = NULL_LIMIT_PCT) -> DataFrame:
    """The duplicate, null and consistency rows of one source.

    All column counters come from one aggregate, which moves a single row per
    task.  Duplicates are counted apart from it: only that count has to bring
    equal rows together, and the counters would travel with every row.
    """
    rules = range_rules(bronze.columns)
    counted = bronze.agg(*null_counters(bronze.columns), range_counter(rules)).select(
        F.size(columns_over(bronze.columns, limit_pct)).cast("long").alias("nulos"),
        F.size(range_alerts(rules)).cast("long").alias("consistencia"))
    columns = counted.unpivot([], ["nulos", "consistencia"], "verificacao", "quantidade").select(
        "verificacao", F.lit(fonte).alias("fonte"), "quantidade", _status(F.col("quantidade")).alias("status"))
    return check_duplicates(bronze, fonte).withColumnRenamed("duplicatas", "quantidade").unionByName(columns)


def quality_suite_from(spark: SparkSession, load) -> DataFrame:
    """Three checks per Bronze source plus the two referential checks.

    ``load(name)`` gives the Bronze view of a source or None when it is
    missing; a missing source gives one 'leitura' error row instead.
    """
    parts = []
    for s in SOURCES:
        b = load(s.name)
        if b is None:
            parts.append(spark.createDataFrame([("leitura", s.name, None, MISSING_SOURCE)], SUITE_SCHEMA))
            continue
        parts.append(source_checks(b, s.name))
    rel = relationship_checks_from(load).select(
        "verificacao", F.concat_ws("->", "de", "para").alias("fonte"), F.col("orfaos").alias("quantidade"), "status")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(rel)


def quality_suite(spark: SparkSession, d: str) -> DataFrame:
    return quality_suite_from(spark, source_loader(spark, d))


def quality_verdict(report: DataFrame) -> DataFrame:
    """Counts of ok, warning and error rows, and whether the run may pass."""
    st = F.col("status")
    g = report.agg(count_where(st == STATUS_OK).alias("ok"), count_where(st == STATUS_WARN).alias("alertas"),
                   count_where(st.contains("erro")).alias("erros"))
    return g.withColumn("aprovado", F.col("erros") == 0)


def require_approved(verdict: DataFrame) -> None:
    """Raise when the one-row verdict is not approved (one tiny row to the Spark driver)."""
    row = verdict.first()
    if row is None or not row["aprovado"]:
        raise QualityVerdictError(f"quality report has errors: {row.asDict() if row else 'no verdict'}")


def q_quality_suite(spark: SparkSession, d: str) -> DataFrame:
    return quality_suite(spark, d)


def q_quality_verdict(spark: SparkSession, d: str) -> DataFrame:
    return quality_verdict(quality_suite(spark, d))


# ---------------------------------------------------------------------------
# The gate that guards Silver publication


def gate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: surplus identical rows, the first key column holding a null, approval.

    Key uniqueness is not part of the gate; only exact repeats and null
    keys are.
    """
    keys = list(keys)
    g = df.agg(surplus_rows(df).alias("duplicatas"), *[count_where(F.col(k).isNull()).alias(f"_k{i}")
                                                      for i, k in enumerate(keys)])
    first = F.lit(None).cast("string")
    for i, k in reversed(list(enumerate(keys))):
        first = F.when(F.col(f"_k{i}") > 0, F.lit(k)).otherwise(first)
    out = g.select("duplicatas", first.alias("coluna_chave_nula"))
    return out.withColumn("aprovada", (F.col("duplicatas") == 0) & F.col("coluna_chave_nula").isNull())


def enforce_gate(report_row, table: str) -> None:
    """Raise naming the table when its gate row is not approved."""
    if not report_row["aprovada"]:
        raise QualityGateError(f"table {table} failed the quality gate: {report_row.asDict()}")


def q_quality_gate(spark: SparkSession, d: str) -> DataFrame:
    return gate_report(silver.municipality_consolidated(spark, d), ["id_municipio", "ano"])


# ---------------------------------------------------------------------------
# Expectations on typed tables and marts

TYPED_KEYS = {
    "indicador_municipio": ["id_municipio", "ano", "serie", "rede"],
    "indicador_uf": ["sigla_uf", "ano", "serie", "rede"],
    "meta_municipio": ["id_municipio", "ano"],
    "meta_uf": ["sigla_uf", "ano"],
    "meta_brasil": ["ano"],
}


def typed_tables(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {
        "indicador_municipio": silver.municipality_indicators(spark, d),
        "indicador_uf": silver.state_indicators(spark, d),
        "meta_municipio": silver.municipality_targets(spark, d),
        "meta_uf": silver.state_targets(spark, d),
        "meta_brasil": silver.national_targets(spark, d),
    }


def expect_unique_key(spark: SparkSession, d: str) -> DataFrame:
    """Rows repeating each typed table's natural key, and how many key values repeat."""
    out = None
    for name, df in typed_tables(spark, d).items():
        keys = TYPED_KEYS[name]
        part = duplicate_summary(df, keys).select(
            F.lit(name).alias("tabela"), F.array(*[F.lit(k) for k in keys]).alias("chave"), "duplicatas",
            "chaves_repetidas")
        out = part if out is None else out.unionByName(part)
    return out


def _expectation(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(name).alias("nome"), F.col("v").cast("long").alias("violacoes"))


def expect_values(spark: SparkSession, d: str) -> DataFrame:
    """Violation counts of value-domain rules; nulls never break a range or set rule."""
    t = typed_tables(spark, d)
    rate = F.col("taxa_alfabetizacao")
    parts = [
        _expectation("taxa_0_100_municipio", t["indicador_municipio"].agg(count_where(~rate.between(0, 100)).alias("v"))),
        _expectation("taxa_0_100_uf", t["indicador_uf"].agg(count_where(~rate.between(0, 100)).alias("v"))),
    ]
    ano_range = None
    ano_null = None
    for df in t.values():
        a = df.agg(count_where(~F.col("ano").between(2019, 2030)).alias("v"))
        n = df.agg(count_where(F.col("ano").isNull()).alias("v"))
        ano_range = a if ano_range is None else ano_range.unionByName(a)
        ano_null = n if ano_null is None else ano_null.unionByName(n)
    parts.append(_expectation("ano_2019_2030", ano_range.agg(F.sum("v").alias("v"))))
    parts.append(_expectation("ano_nulo", ano_null.agg(F.sum("v").alias("v"))))
    band = F.col("classificacao")
    score = gold.gold_municipality_scorecard(spark, d).agg(count_where(~band.isin(*BANDS)).alias("v"))
    tva = gold.gold_target_vs_actual(spark, d).agg(count_where(~band.isin(*BANDS)).alias("v"))
    parts.append(_expectation("classificacao_valida", score.unionByName(tva).agg(F.sum("v").alias("v"))))
    evo = gold.gold_state_evolution(spark, d).agg(count_where(~F.col("tendencia").isin(*TRENDS)).alias("v"))
    parts.append(_expectation("tendencia_valida", evo))
    serie = t["indicador_municipio"].select("serie").unionByName(t["indicador_uf"].select("serie"))
    parts.append(_expectation("serie_2", serie.agg(count_where(~F.coalesce(F.col("serie") == 2, F.lit(False))).alias("v"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("aprovado", F.col("violacoes") == 0)


def expect_invariants(spark: SparkSession, d: str) -> DataFrame:
    """Ranks run 1..n once each; stored changes and distances equal their formulas."""
    ranking = gold.gold_state_ranking(spark, d)
    evolution = gold.gold_state_evolution(spark, d)
    pos = F.col("posicao_ranking")
    # n is a single row, broadcast to the distinct positions.
    n = ranking.agg(F.count(F.lit(1)).alias("_n")).withColumn("_j", F.lit(1))
    positions = ranking.select(pos).where(pos.isNotNull()).distinct().withColumn("_j", F.lit(1))
    seqv = F.broadcast(n).join(positions, "_j", "left").agg(
        F.max("_n").alias("_n"), count_where(pos.between(F.lit(1), F.col("_n"))).alias("_ok"))
    rank_v = seqv.select((F.col("_n") - F.col("_ok")).alias("v"))
    tol = 1e-9
    both = F.col("taxa_2023").isNotNull() & F.col("taxa_2024").isNotNull()
    expected_change = round_half_even(F.col("taxa_2024") - F.col("taxa_2023"), 2)
    var_v = evolution.agg(count_where(both & ~F.coalesce(F.abs(F.col("variacao_absoluta") - expected_change) <= tol, F.lit(False))).alias("v"))
    expected_dist = round_half_even(F.lit(80.0) - F.col("taxa_alfabetizacao"), 2)
    same = F.col("distancia_meta_2030").eqNullSafe(expected_dist) | F.coalesce(
        F.abs(F.col("distancia_meta_2030") - expected_dist) <= tol, F.lit(False))
    dist_v = ranking.agg(count_where(~same).alias("v"))
    return _expectation("ranking_sequencia", rank_v).unionByName(_expectation("variacao_formula", var_v)).unionByName(
        _expectation("distancia_formula", dist_v))
