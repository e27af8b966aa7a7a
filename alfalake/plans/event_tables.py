"""Tables that the event stream feeds: cleaned Silver events, and the scorecard with streamed rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.functions import events as ev
from alfalake.functions.expressions import GOAL_RATE, TARGET_YEARS, at_least, performance_band, round_half_even, target_in_force
from alfalake.plans import gold, silver
from alfalake.plans.events import dedup_events, latest_rates, read_event_files, utc_date, valid_listings
from alfalake.session import job_folder
from alfalake.sources.lake import publish, published, read_folders, read_published, stage, stage_by_year, year_of
from alfalake.sources.tables import read_source

EVENT_TYPES = ("nova_medicao_desempenho", "atualizacao_meta")
EVENT_COLUMNS = ("file_name", "event_id", "id_municipio", "event_time", "event_type", "taxa", "arrived_at")


def checked_events(events: DataFrame, municipality_ids: DataFrame) -> DataFrame:
    """The events with a cleaned type, ``problemas`` (codes of what is wrong, in alphabetical order) and ``destino``."""
    known = municipality_ids.select(F.trim("id_municipio").alias("_id")).where("_id IS NOT NULL").distinct().withColumn(
        "_known", F.lit(True))
    rows = events.withColumns({"event_type": ev.normalized_type(F.col("event_type")), "_id": F.trim("id_municipio")}).join(
        known, "_id", "left")

    def missing(column: str) -> Column:
        return F.col(column).isNull()

    problems = {
        "event_id_ausente": missing("event_id"),
        "horario_ausente": missing("event_time"),
        "municipio_ausente": missing("id_municipio"),
        "municipio_desconhecido": ~missing("id_municipio") & missing("_known"),
        "taxa_ausente": missing("taxa"),
        "taxa_fora_da_faixa": ~F.col("taxa").between(0, 100),
        "tipo_desconhecido": ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(code)) for code, wrong in problems.items()]))
    return rows.select(*EVENT_COLUMNS, found.alias("problemas")).withColumn(
        "destino", F.when(F.size("problemas") == 0, "silver").otherwise("quarentena"))


def publish_events(checked: DataFrame, lake_root: str) -> None:
    """Replace the Silver events and the quarantined ones, both at once."""
    spark = checked.sparkSession
    whole = read_folders(spark, lake_root, stage(checked, lake_root, "staging/eventos"))
    publish(spark, lake_root, {
        "silver/eventos": stage(whole.where("destino = 'silver'").drop("problemas", "destino"), lake_root, "silver/eventos"),
        "quarentena/eventos": stage(whole.where("destino = 'quarentena'").drop("destino"), lake_root, "quarentena/eventos")})


def q_silver_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish both tables in a new lake and return their events together."""
    lake = job_folder(spark, "lake")
    publish_events(checked_events(dedup_events(valid_listings(read_event_files(spark, input_dir))),
                                  read_source(spark, input_dir, "indicador_municipio")), lake)
    good = read_published(spark, lake, "silver/eventos").withColumns(
        {"problemas": F.array().cast("array<string>"), "destino": F.lit("silver")})
    return good.unionByName(read_published(spark, lake, "quarentena/eventos").withColumn("destino", F.lit("quarentena")))


# ---------------------------------------------------------------------------
# The scorecard with streamed rates

CURRENT = "gold/indicador_municipio_atual"


def current_scorecard(scorecard: DataFrame) -> DataFrame:
    """The columns of the scorecard that streamed rates can change, marked as coming from the batch."""
    return scorecard.select("id_municipio", "ano", "taxa_alfabetizacao", "meta_ano_vigente", "diferenca_meta",
                            "bateu_meta_2030", "classificacao", F.lit("lote").alias("origem"))


def with_streamed_rates(current: DataFrame, latest: DataFrame, targets: DataFrame) -> DataFrame:
    """``current`` with each municipality's latest streamed rate in the UTC year of its event."""
    streamed = latest.select("id_municipio", F.year(utc_date(F.col("event_time"))).cast("long").alias("ano"),
                             round_half_even("taxa_atual", 2).alias("_rate"))
    goals = targets.where("ano = 2024").groupBy("id_municipio").agg(
        *[F.avg(f"meta_alfabetizacao_{y}").alias(f"meta_{y}") for y in TARGET_YEARS])
    streamed = streamed.join(goals, "id_municipio", "left").select(
        "id_municipio", "ano", "_rate", target_in_force("ano").alias("_target"))
    both = current.withColumn("_old", F.lit(True)).join(streamed, ["id_municipio", "ano"], "full")
    new = F.col("_rate").isNotNull()
    rows = both.select("id_municipio", "ano", F.coalesce("_rate", "taxa_alfabetizacao").alias("taxa_alfabetizacao"),
                       F.when(F.col("_old"), F.col("meta_ano_vigente")).otherwise(F.col("_target")).alias("meta_ano_vigente"),
                       F.when(new, "eventos").otherwise(F.col("origem")).alias("origem"))
    gap = round_half_even(F.col("taxa_alfabetizacao") - F.col("meta_ano_vigente"), 2)
    return rows.withColumn("diferenca_meta", gap).select(
        "id_municipio", "ano", "taxa_alfabetizacao", "meta_ano_vigente", "diferenca_meta",
        at_least("taxa_alfabetizacao", GOAL_RATE).alias("bateu_meta_2030"),
        performance_band("diferenca_meta").alias("classificacao"), "origem")


def refresh_scorecard(latest: DataFrame, targets: DataFrame, lake_root: str) -> None:
    """Fold streamed rates into the published scorecard; only the years that have any get new folders."""
    spark = latest.sparkSession
    years = [r[0] for r in latest.select(F.year(utc_date(F.col("event_time")))).distinct().collect()]
    old = published(spark, lake_root)[1][CURRENT]
    touched = read_published(spark, lake_root, CURRENT).where(F.col("ano").isin(years))
    new = stage_by_year(with_streamed_rates(touched, latest, targets), lake_root, CURRENT)
    kept = [f for f in old if year_of(f) not in {str(y) for y in years}]
    publish(spark, lake_root, {CURRENT: kept + [f for y, f in new.items() if y is not None or not kept]})


def q_hybrid_scorecard_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the scorecard in a new lake, then refresh it from the event inbox."""
    lake = job_folder(spark, "lake")
    base = current_scorecard(gold.gold_municipality_scorecard(spark, input_dir))
    publish(spark, lake, {CURRENT: list(stage_by_year(base, lake, CURRENT).values())})
    latest = latest_rates(dedup_events(valid_listings(read_event_files(spark, input_dir))))
    refresh_scorecard(read_folders(spark, lake, stage(latest, lake, "staging/taxas")),
                      silver.municipality_targets(spark, input_dir), lake)
    return read_published(spark, lake, CURRENT).select(base.columns)
