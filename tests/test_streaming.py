"""The event ingest on a real inbox folder: parsing, archiving, restart without duplicates."""

import os
import tempfile

from alfalake.streaming.ingest import (
    earlier_names,
    inbox_stream,
    ingest_inbox,
    listing_stream,
    q_stream_ingest_events,
    q_stream_rejected_files,
    read_bronze_events,
    read_rejected,
    run_until_caught_up,
)

# Event payloads below are made up for the test.
GOOD = '{\n  "event_id": "evt_%06d",\n  "timestamp": "2025-03-01T10:00:00+00:00",\n  "event_type": "atualizacao_meta",\n  "id_municipio": "2960001",\n  "taxa_alfabetizacao_atualizada": 70.5\n}'


def _write(folder, name, text):
    tmp = os.path.join(folder, "." + name + ".tmp")
    with open(tmp, "w") as f:
        f.write(text)
    os.rename(tmp, os.path.join(folder, name))  # finished files are renamed into the inbox


def test_inbox_ingest_archive_and_restart(spark):
    root = tempfile.mkdtemp(prefix="alfalake-inbox-")
    inbox, archive = f"{root}/inbox", f"{root}/archive"
    os.makedirs(inbox)
    for i in range(3):
        _write(inbox, f"e{i}.json", GOOD % i)
    _write(inbox, "bad.json", '{"event_id": "evt_')
    _write(inbox, "arr.json", "[1]")
    paths = (f"{root}/bronze", f"{root}/rejected", f"{root}/ckpt")
    run_until_caught_up(inbox_stream(spark, inbox, archive, max_files_per_trigger=2), *paths)
    assert read_bronze_events(spark, paths[0]).count() == 3
    assert {(r.file_name, r.motivo) for r in read_rejected(spark, paths[1]).collect()} == {
        ("bad.json", "invalido"), ("arr.json", "nao_objeto")}
    # restart after new files arrive: only the new file is added
    _write(inbox, "e9.json", GOOD % 9)
    run_until_caught_up(inbox_stream(spark, inbox, archive), *paths)
    b = read_bronze_events(spark, paths[0])
    assert sorted(r._source_file for r in b.collect()) == ["e0.json", "e1.json", "e2.json", "e9.json"]
    assert b.first()["taxa_alfabetizacao_atualizada"] == 70.5
    archived = [f for _, _, fs in os.walk(archive) for f in fs]
    assert len(archived) >= 5  # consumed files are moved out, valid or not


def test_listing_restart_equals_single_run(spark, data_root):
    from pyspark.sql import functions as F

    files = spark.read.parquet(f"{data_root}/sf0.001/event_files.parquet")
    root = tempfile.mkdtemp(prefix="alfalake-listing-")
    cut = files.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    one = (f"{root}/one/b", f"{root}/one/r", f"{root}/one/c")
    files.write.parquet(f"{root}/all")
    run_until_caught_up(listing_stream(spark, f"{root}/all"), *one)
    two = (f"{root}/two/b", f"{root}/two/r", f"{root}/two/c")
    files.where(F.col("arrived_at") < cut).repartition(3).write.parquet(f"{root}/inbox")
    run_until_caught_up(listing_stream(spark, f"{root}/inbox", max_files_per_trigger=1), *two)
    files.where(F.col("arrived_at") >= cut).repartition(3).write.mode("append").parquet(f"{root}/inbox")
    run_until_caught_up(listing_stream(spark, f"{root}/inbox", max_files_per_trigger=1), *two)
    cols = ["_source_file", "event_id", "timestamp", "taxa_alfabetizacao_atualizada"]
    a = read_bronze_events(spark, one[0]).select(*cols)
    b = read_bronze_events(spark, two[0]).select(*cols)
    assert a.count() == b.count() == files.select("file_name").distinct().count() - read_rejected(
        spark, one[1]).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_listings_and_a_run_without_rejected_files(spark):
    root = tempfile.mkdtemp(prefix="alfalake-repeat-")
    row = spark.createDataFrame([("a.json", GOOD % 1)], "file_name string, payload string").selectExpr(
        "file_name", "timestamp '2025-03-01 10:00:00' AS arrived_at", "payload").coalesce(1)
    paths = (f"{root}/bronze", f"{root}/rejected", f"{root}/ckpt")
    for _ in range(3):  # the same file is listed again in later batches
        row.write.mode("append").parquet(f"{root}/inbox")
        run_until_caught_up(listing_stream(spark, f"{root}/inbox"), *paths)
    assert read_bronze_events(spark, paths[0]).count() == 1
    assert read_rejected(spark, paths[1]).count() == 0


def test_a_finished_run_leaves_the_inbox_empty(spark):
    root = tempfile.mkdtemp(prefix="alfalake-archive-")
    inbox, archive = f"{root}/inbox", f"{root}/archive"
    os.makedirs(inbox)
    paths = (f"{root}/bronze", f"{root}/rejected", f"{root}/ckpt")
    names = set()
    for run in range(2):
        for i in range(3):
            names.add(f"e{run}{i}.json")
            _write(inbox, f"e{run}{i}.json", GOOD % i if i else "[]")
        ingest_inbox(spark, inbox, archive, *paths, max_files_per_trigger=2)
        assert [f for f in os.listdir(inbox) if f.endswith(".json")] == []
        assert {f for _, _, fs in os.walk(archive) for f in fs if f.endswith(".json")} == names
        assert read_bronze_events(spark, paths[0]).count() == 2 * (run + 1) and read_rejected(spark, paths[1]).count() == run + 1


def test_only_the_arrival_days_of_a_batch_are_looked_up(spark):
    root = tempfile.mkdtemp(prefix="alfalake-ledger-")
    rows = spark.createDataFrame([(f"f{d}.json", GOOD % d, d) for d in range(1, 6)], "file_name string, payload string, d int").selectExpr(
        "file_name", "make_timestamp(2025, 3, d, 10, 0, 0) AS arrived_at", "payload")
    rows.write.parquet(f"{root}/inbox")
    run_until_caught_up(listing_stream(spark, f"{root}/inbox"), f"{root}/bronze", f"{root}/rejected", f"{root}/ckpt")
    names = earlier_names(spark, f"{root}/bronze", ["2025-03-02", "2025-03-04", "2025-03-30"], 1)
    assert sorted(r.file_name for r in names.collect()) == ["f2.json", "f4.json"]
    assert len(names.inputFiles()) == 2
    assert earlier_names(spark, f"{root}/bronze", ["2025-04-01"], 1) is None


def _listing_table_of_several_files(spark):
    root = tempfile.mkdtemp(prefix="alfalake-table-")
    spark.createDataFrame([(f"f{i}.json", GOOD % i if i % 3 else "[1]") for i in range(9)], "file_name string, payload string").selectExpr(
        "file_name", "timestamp '2025-03-01 10:00:00' AS arrived_at", "payload").repartition(3).write.parquet(f"{root}/event_files.parquet")
    return root


def test_ingest_of_a_listing_table_of_several_files(spark):
    rows = q_stream_ingest_events(spark, _listing_table_of_several_files(spark)).collect()
    assert sorted(r._source_file for r in rows) == [f"f{i}.json" for i in range(9) if i % 3]


def test_rejected_files_of_a_listing_table_of_several_files(spark):
    rows = q_stream_rejected_files(spark, _listing_table_of_several_files(spark)).collect()
    assert sorted((r.file_name, r.motivo) for r in rows) == [(f"f{i}.json", "nao_objeto") for i in (0, 3, 6)]
