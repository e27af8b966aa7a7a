"""Which texts count as one event, and reports in UTC. The payloads are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alfalake.plans import events as E
from alfalake.plans import quality

GOOD = '{"event_id": "evt_000001", "timestamp": "2025-03-01T01:30:00Z", "id_municipio": "1100015", "x": {"y": [1]}}'


@pytest.mark.parametrize("text, reason", [
    (GOOD, None), ('{"a":1}}', "invalido"), ('{"a":[1]}]', "invalido"), ('{"a":{"b":1}} {}', "invalido"),
    ("[1]", "nao_objeto"), ("", "vazio"), ('{"a": "}{"}', None),
    ('{"a": 1, "a": 2}', None), ('[{"a": 1, "a": 2}]', "nao_objeto"), ('1, "b": 2', "invalido"), ("-1.50e3", "nao_objeto"), ("null", "nao_objeto"),
    ('{"a": 01}', "invalido"), ('{"a": 1.}', "invalido"), ('{"a": 1 2}', "invalido"), ('{"a": NaN}', "invalido"), ('[1] [2]', "invalido")])
def test_exactly_one_object(spark, text, reason):
    files = spark.createDataFrame([("f", dt.datetime(2025, 3, 1), text)], "file_name string, arrived_at timestamp, payload string")
    row = E.parse_files(files).first()
    assert (row._valid, row.motivo) == (reason is None, reason)


def test_payload_is_parsed_once(spark):
    files = spark.createDataFrame([("f", dt.datetime(2025, 3, 1), GOOD)], "file_name string, arrived_at timestamp, payload string")
    plan = E.valid_listings(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_values_keep_their_characters_and_the_last_one_counts(spark):
    text = ('{"event_id": 1.50, "timestamp": null, "event_type": "a 2.0", "id_municipio": "x", "id_municipio": 1100015e0,'
            ' "taxa_alfabetizacao_atualizada": "9", "taxa_alfabetizacao_atualizada": 70.50, "n": null, "v": 1.50, "b": true,'
            ' "v": 2.50, "o": {"a": [1.0, "2.0", -3E2]}, "s": "3.0"}')
    files = spark.createDataFrame([("f", dt.datetime(2025, 3, 1), text)], "file_name string, arrived_at timestamp, payload string")
    row = E.bronze_events(E.parse_files(files)).first()
    assert (row.event_id, row.timestamp, row.event_type, row.id_municipio) == ("1.50", None, "a 2.0", "1100015e0")
    assert row.taxa_alfabetizacao_atualizada == 70.5
    assert row.extras == {"n": "null", "v": "2.50", "b": "true", "o": '{"a":[1.0,"2.0",-3E2]}', "s": "3.0"}


def test_utc_whatever_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        at = spark.range(1).select(F.timestamp_micros(F.lit(1740792600 * 10**6)).alias("t"))  # 2025-03-01 01:30 UTC
        row = at.select(F.unix_seconds(E.utc_hour(F.col("t"))), E.utc_date(F.col("t"))).first()
        assert tuple(row) == (1740790800, dt.date(2025, 3, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_missing_tables_are_reported(spark, tmp_path):
    assert {r.status for r in quality.q_check_nulls(spark, str(tmp_path)).collect()} == {quality.MISSING_SOURCE}
    assert all(r.status.startswith("ignorado") for r in quality.q_check_relationship(spark, str(tmp_path)).collect())
    report = quality.quality_suite(spark, str(tmp_path)).collect()
    assert sum(r.status == quality.MISSING_SOURCE for r in report) == 5
