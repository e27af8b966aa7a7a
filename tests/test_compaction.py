"""Compaction of the Bronze event table between two runs of the ingest."""

import datetime as dt
import tempfile

import pytest

from alfalake.streaming import batch_table
from alfalake.streaming.ingest import (
    compact_events, listing_stream, q_event_table_compaction, read_bronze_events, run_until_caught_up)

# Event payloads below are made up for the test.
GOOD = '{"event_id": "evt_%06d", "timestamp": "2025-03-0%dT23:30:00-03:00", "extra": {"b": 1}}'


def _files(spark, numbers, folder):
    rows = [(f"f{i}.json", dt.datetime(2025, 3, 9, i), GOOD % (i, 1 + i % 2) if i % 5 else '{"event_id": null}') for i in numbers]
    spark.createDataFrame(rows, "file_name string, arrived_at timestamp, payload string").repartition(3).write.mode(
        "append").parquet(folder)


def test_compaction_keeps_rows_and_the_ingest_goes_on(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="alfalake-compact-")
    bronze, ingest = f"{root}/bronze", lambda: run_until_caught_up(
        listing_stream(spark, f"{root}/inbox", max_files_per_trigger=1), f"{root}/bronze", f"{root}/rejected", f"{root}/ckpt")
    rows = lambda: sorted(map(str, read_bronze_events(spark, bronze).collect()))
    _files(spark, range(11), f"{root}/inbox")
    ingest()
    before = rows()

    with monkeypatch.context() as m:  # a run that would change rows leaves the table as it was
        m.setattr(batch_table, "_summary", lambda df, calls=[]: calls.append(1) or len(calls))
        with pytest.raises(RuntimeError):
            compact_events(spark, bronze)
    assert batch_table.newest_set(spark, bronze) is None and rows() == before

    report = {r.dia: r for r in compact_events(spark, bronze).collect()}
    assert {d: r.registros for d, r in report.items()} == {None: 3, dt.date(2025, 3, 2): 4, dt.date(2025, 3, 3): 4}
    assert all(r.arquivos_depois == 1 <= r.arquivos_antes for r in report.values())
    assert rows() == before

    _files(spark, range(8, 14), f"{root}/inbox")  # three of them were listed before
    ingest()
    names = [r._source_file for r in read_bronze_events(spark, bronze).collect()]
    assert sorted(names) == sorted(f"f{i}.json" for i in range(14))
    again = rows()
    assert sum(r.registros for r in compact_events(spark, bronze).collect()) == 14 and rows() == again


def test_compaction_of_a_listing_table_of_several_files(spark):
    root = tempfile.mkdtemp(prefix="alfalake-compact-")
    _files(spark, range(11), f"{root}/event_files.parquet")
    days = {r.dia: r.registros for r in q_event_table_compaction(spark, root).collect()}
    assert days == {None: 3, dt.date(2025, 3, 2): 4, dt.date(2025, 3, 3): 4}
