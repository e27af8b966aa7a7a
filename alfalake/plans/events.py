"""Event analytics over the inbox of JSON event files.

The inbox is a table of files (file_name, arrived_at, payload); a row listed
twice is the same file.  These jobs read it in batch; the streaming ingest
in ``alfalake.streaming`` applies the same parsing as files arrive.

* ``parse_files``: validity, rejection reason and the event's fields;
* ``bronze_events``: one Bronze row per valid file, with lineage;
* ``rejected_files``: the quarantine list with a reason;
* ``dedup_events``: re-sent and replayed copies collapsed to one event;
* reports per hour, per arrival day, per municipality, and the latest rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.functions import events as ev
from alfalake.functions.expressions import count_where, performance_band, round_half_even
from alfalake.functions.lineage import PIPELINE_VERSION
from alfalake.plans import silver
from alfalake.sources.tables import read_raw, read_source

LATE_LIMIT_SECONDS = 3600


def read_event_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """The inbox listing. It is parsed in the tasks that scan it, so payloads are never shuffled."""
    return read_raw(spark, input_dir, "event_files")


def one_per_file(files: DataFrame) -> DataFrame:
    """A file listed twice is one file (its rows are identical copies, so any row stands for it)."""
    return files.dropDuplicates(["file_name"])


def parse_files(files: DataFrame) -> DataFrame:
    """Add validity, rejection reason and the parsed fields to each file row."""
    text = ev.trimmed(F.col("payload"))
    # A generated row can't be computed again by a filter on it, so each payload is parsed once.
    once = F.inline(F.array(F.struct(text.alias("_text"), ev.members(text).alias("_members"), ev.single_value(text).alias("_single"))))
    df = files.select("*", once)
    is_event = F.coalesce(F.col("_members").isNotNull() & F.col("_single") & F.col("_text").startswith("{"), F.lit(False))
    reason = (F.when(is_event, F.lit(None).cast("string")).when(F.col("_text") == "", ev.REASON_EMPTY)
              .when(~F.col("_text").startswith("{") & ev.is_other_json(F.col("_text")), ev.REASON_NOT_OBJECT)
              .otherwise(ev.REASON_INVALID))
    found = ev.last_values(F.col("_members"))
    out = {"_valid": is_event, "motivo": reason} | {f: F.when(is_event, ev.as_written(found[f])) for f in ev.EVENT_TEXT_FIELDS}
    out |= {"extras": F.when(is_event, ev.extra_fields(found)), ev.RATE_FIELD: F.when(is_event, ev.number(found[ev.RATE_FIELD]))}
    return df.withColumns(out).drop("_text", "_members", "_single")


def bronze_events(parsed_files: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bronze rows of valid files: the fields, extras, payload and lineage."""
    ts = ingested_at if ingested_at is not None else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return parsed_files.where("_valid").select(
        *ev.EVENT_TEXT_FIELDS, ev.RATE_FIELD, "extras", "payload",
        F.col("file_name").alias("_source_file"), ts.alias("_ingestion_timestamp"),
        F.lit(PIPELINE_VERSION).alias("_pipeline_version"))


def rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Files that are not exactly one JSON object, with the reason and size in characters."""
    return parsed_files.where(~F.col("_valid")).select(
        "file_name", "arrived_at", "motivo", F.length("payload").cast("long").alias("n_chars"))


def valid_listings(files: DataFrame) -> DataFrame:
    """Event time, rate and arrival of every listed valid file; a file listed twice has two equal rows."""
    return parse_files(files).where("_valid").select(
        "file_name", "arrived_at", "event_id", "id_municipio", "event_type",
        ev.event_time(F.col("timestamp")).alias("event_time"), F.col(ev.RATE_FIELD).alias("taxa"))


def valid_events(files: DataFrame) -> DataFrame:
    """One row per valid file.

    Listings are parsed first, so the shuffle on the file name carries only
    the few parsed columns, never the payload text.
    """
    return one_per_file(valid_listings(files))


def dedup_events(valid: DataFrame) -> DataFrame:
    """One row per distinct (event_id, id_municipio, event_time), nulls equal.

    The kept copy is the earliest arrival, ties by smaller file name.  A
    grouping aggregate with ``min_by`` runs partially before the shuffle, so
    a replayed event is collapsed map-side.
    """
    keys = ["event_id", "id_municipio", "event_time"]
    pick = F.min_by(F.struct("event_type", "taxa", "file_name", "arrived_at"), F.struct("arrived_at", "file_name"))
    g = valid.groupBy(*keys).agg(pick.alias("_k"))
    return g.select(*keys, F.col("_k.event_type").alias("event_type"), F.col("_k.taxa").alias("taxa"),
                    F.col("_k.file_name").alias("file_name"), F.col("_k.arrived_at").alias("arrived_at"))


def utc_hour(instant: Column) -> Column:
    """The full UTC hour, whatever the session's time zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(instant) / hour) * hour)


def utc_date(instant: Column) -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events per UTC hour and normalized type, distinct municipalities, mean rate."""
    rows = events.where(F.col("event_time").isNotNull()).select(
        utc_hour(F.col("event_time")).alias("hora"), ev.normalized_type(F.col("event_type")).alias("event_type"),
        "id_municipio", "taxa")
    return rows.groupBy("hora", "event_type").agg(
        F.count(F.lit(1)).alias("eventos"), F.count_distinct("id_municipio").alias("municipios"),
        F.avg("taxa").alias("taxa_media"))


def late_arrivals(valid: DataFrame, limit_seconds: int = LATE_LIMIT_SECONDS) -> DataFrame:
    """Per UTC arrival day: files, late, early, without event time, and the largest delay."""
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    rows = valid.select(utc_date(F.col("arrived_at")).alias("dia"), delay_us.alias("_d"), "event_time")
    g = rows.groupBy("dia").agg(
        F.count(F.lit(1)).alias("arquivos"),
        count_where(F.col("_d") > limit_seconds * 1_000_000).alias("atrasados"),
        count_where(F.col("_d") < 0).alias("adiantados"),
        count_where(F.col("event_time").isNull()).alias("sem_horario"),
        F.max("_d").alias("_max"))
    return g.select("dia", "arquivos", "atrasados", "adiantados", "sem_horario",
                    F.expr("_max div 1000000").cast("long").alias("atraso_max_s"))


def municipality_activity(events: DataFrame) -> DataFrame:
    """Per municipality: events, first and last event time, rate statistics."""
    rows = events.where(F.col("id_municipio").isNotNull())
    return rows.groupBy("id_municipio").agg(
        F.count(F.lit(1)).alias("eventos"), F.min("event_time").alias("primeiro"), F.max("event_time").alias("ultimo"),
        F.avg("taxa").alias("taxa_media"), F.min("taxa").alias("taxa_min"), F.max("taxa").alias("taxa_max"))


def top_municipalities(events: DataFrame, k: int = 10) -> DataFrame:
    """The k municipalities with most distinct events (a distributed top-k)."""
    counts = events.where(F.col("id_municipio").isNotNull()).groupBy("id_municipio").agg(
        F.count(F.lit(1)).alias("eventos"))
    top = counts.orderBy(F.desc("eventos"), F.asc("id_municipio")).limit(k)
    from pyspark.sql import Window

    # The window sees at most k rows.
    w = Window.orderBy(F.desc("eventos"), F.asc("id_municipio"))
    return top.select(F.row_number().over(w).cast("long").alias("posicao"), "id_municipio", "eventos")


def approx_distinct_municipalities(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct municipalities per normalized event type (HyperLogLog++)."""
    rows = events.where(F.col("id_municipio").isNotNull()).withColumn(
        "event_type", ev.normalized_type(F.col("event_type")))
    return rows.groupBy("event_type").agg(F.approx_count_distinct("id_municipio", rsd).alias("municipios_aprox"),
                                          F.count(F.lit(1)).alias("eventos"))


def qualifying_rates(events: DataFrame) -> DataFrame:
    """Events that may set a municipality's current rate."""
    return events.where(F.col("id_municipio").isNotNull() & F.col("event_time").isNotNull()
                        & F.col("taxa").between(0, 100))


def latest_rates(events: DataFrame) -> DataFrame:
    """Per municipality: the rate of its latest event (time, then arrival, then file name).

    Written as one grouping aggregate with ``max_by`` on the ordering
    struct, so the result does not depend on how events were batched and a
    late event with an older time never replaces a newer one.
    """
    rows = qualifying_rates(events)
    order = F.struct("event_time", "arrived_at", "file_name")
    g = rows.groupBy("id_municipio").agg(F.max_by(F.struct("taxa", "event_time", "event_id"), order).alias("_k"),
                                         F.count(F.lit(1)).alias("eventos"))
    return g.select("id_municipio", F.col("_k.taxa").alias("taxa_atual"), F.col("_k.event_time").alias("event_time"),
                    F.col("_k.event_id").alias("event_id"), "eventos")


def rate_vs_target(latest: DataFrame, targets: DataFrame, indicator_ids: DataFrame, year: int = 2024,
                   target_year: int = 2025) -> DataFrame:
    """Latest streamed rate against the target for ``target_year`` set in ``year``.

    Targets are averaged per municipality before the join, so the join
    sees at most one target row per municipality.
    """
    col = f"meta_alfabetizacao_{target_year}"
    t = targets.where(F.col("ano") == year).groupBy("id_municipio").agg(F.avg(col).alias(f"meta_{target_year}"))
    ids = indicator_ids.select("id_municipio").where(F.col("id_municipio").isNotNull()).distinct().withColumn(
        "tem_indicador", F.lit(True))
    j = latest.join(t, "id_municipio", "left").join(ids, "id_municipio", "left")
    diff = round_half_even(F.col("taxa_atual") - F.col(f"meta_{target_year}"), 2)
    return j.select("id_municipio", "taxa_atual", f"meta_{target_year}", diff.alias("diferenca_meta"),
                    performance_band(diff).alias("classificacao"),
                    F.coalesce("tem_indicador", F.lit(False)).alias("tem_indicador"))


# ---------------------------------------------------------------------------
# Query entry points over an input folder holding the inbox table.


def _dedup(spark, d):
    # Listings of one file share the event's key, so collapsing events collapses them too.
    return dedup_events(valid_listings(read_event_files(spark, d)))


def q_event_dedup(spark: SparkSession, d: str) -> DataFrame:
    return _dedup(spark, d)


def q_event_hourly_counts(spark: SparkSession, d: str) -> DataFrame:
    return hourly_counts(_dedup(spark, d))


def q_event_late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return late_arrivals(valid_events(read_event_files(spark, d)))


def q_event_municipality_activity(spark: SparkSession, d: str) -> DataFrame:
    return municipality_activity(_dedup(spark, d))


def q_top_event_municipalities(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    return top_municipalities(_dedup(spark, d), k)


def q_approx_distinct_event_municipalities(spark: SparkSession, d: str) -> DataFrame:
    return approx_distinct_municipalities(_dedup(spark, d))


def q_event_latest_rate(spark: SparkSession, d: str) -> DataFrame:
    return latest_rates(_dedup(spark, d))


def q_event_rate_vs_target(spark: SparkSession, d: str) -> DataFrame:
    return rate_vs_target(latest_rates(_dedup(spark, d)), silver.municipality_targets(spark, d),
                          read_source(spark, d, "indicador_municipio"))


def q_rejected_files(spark: SparkSession, d: str) -> DataFrame:
    """Batch view of the quarantine list over the whole inbox table."""
    return rejected_files(parse_files(one_per_file(read_event_files(spark, d))))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the event reports.  Validity in DuckDB is its
# strict JSON check plus the object type.

_EVENT_SQL_BASE = """
WITH f AS (SELECT DISTINCT ON (file_name) * FROM event_files ORDER BY file_name),
t AS (SELECT *, regexp_replace(payload, '^\\s+|\\s+$', '', 'g') AS txt FROM f),
v AS (SELECT file_name, arrived_at, txt FROM t WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'),
p AS (SELECT file_name, arrived_at,
    CASE WHEN json_type(txt, '$.event_id') IN ('VARCHAR') THEN json_extract_string(txt, '$.event_id')
         WHEN json_type(txt, '$.event_id') IN ('NULL') THEN NULL ELSE json_extract(txt, '$.event_id')::VARCHAR END AS event_id,
    CASE WHEN json_type(txt, '$.id_municipio') IN ('VARCHAR') THEN json_extract_string(txt, '$.id_municipio')
         WHEN json_type(txt, '$.id_municipio') IN ('NULL') THEN NULL ELSE json_extract(txt, '$.id_municipio')::VARCHAR END AS id_municipio,
    json_extract_string(txt, '$.event_type') AS event_type,
    CASE WHEN regexp_full_match(json_extract_string(txt, '$.timestamp'),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})')
      THEN TRY_CAST(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN json_type(txt, '$.taxa_alfabetizacao_atualizada') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      THEN CAST(json_extract(txt, '$.taxa_alfabetizacao_atualizada') AS DOUBLE) END AS taxa
  FROM v),
d AS (SELECT DISTINCT ON (event_id, id_municipio, event_time) event_id, id_municipio, event_time, event_type, taxa,
    file_name, arrived_at FROM p ORDER BY event_id, id_municipio, event_time, arrived_at, file_name)
"""

EVENT_HOURLY_COUNTS_SQL = _EVENT_SQL_BASE + """
SELECT date_trunc('hour', event_time) AS hora, lower(trim(event_type)) AS event_type, count(*) AS eventos,
  count(DISTINCT id_municipio) AS municipios, avg(taxa) AS taxa_media
FROM d WHERE event_time IS NOT NULL GROUP BY 1, 2"""

EVENT_MUNICIPALITY_ACTIVITY_SQL = _EVENT_SQL_BASE + """
SELECT id_municipio, count(*) AS eventos, min(event_time) AS primeiro, max(event_time) AS ultimo,
  avg(taxa) AS taxa_media, min(taxa) AS taxa_min, max(taxa) AS taxa_max
FROM d WHERE id_municipio IS NOT NULL GROUP BY id_municipio"""

TOP_EVENT_MUNICIPALITIES_SQL = _EVENT_SQL_BASE + """
SELECT row_number() OVER (ORDER BY count(*) DESC, id_municipio) AS posicao, id_municipio, count(*) AS eventos
FROM d WHERE id_municipio IS NOT NULL GROUP BY id_municipio ORDER BY posicao LIMIT 10"""

EVENT_LATEST_RATE_SQL = _EVENT_SQL_BASE + """
SELECT id_municipio, arg_max(taxa, (event_time, arrived_at, file_name)) AS taxa_atual,
  max(event_time) AS event_time, arg_max(event_id, (event_time, arrived_at, file_name)) AS event_id,
  count(*) AS eventos
FROM d WHERE id_municipio IS NOT NULL AND event_time IS NOT NULL AND taxa BETWEEN 0 AND 100 GROUP BY id_municipio"""
