"""The streamed current-rate table equals the batch result, whatever the batch boundaries."""

import tempfile

from pyspark.sql import functions as F

from alfalake.plans import events as E
from alfalake.streaming.ingest import listing_stream
from alfalake.streaming.latest_rate import current_rates, q_latest_rate_upsert, start_latest_rates


def test_stream_equals_batch(spark, data_root):
    d = f"{data_root}/sf0.001"
    cols = ["id_municipio", "taxa_atual", "event_time", "event_id", "eventos"]
    want = sorted(tuple(r) for r in E.latest_rates(E.dedup_events(E.valid_events(E.read_event_files(spark, d))))
                  .select(*cols).collect())
    files = spark.read.parquet(f"{d}/event_files.parquet")
    root = tempfile.mkdtemp(prefix="alfalake-rates-")
    files.repartitionByRange(4, "arrived_at").write.parquet(f"{root}/inbox")
    q = start_latest_rates(listing_stream(spark, f"{root}/inbox", max_files_per_trigger=1), f"{root}/changes",
                           f"{root}/ckpt", available_now=True)
    q.awaitTermination()
    # a second run on the same checkpoint with no new files changes nothing
    start_latest_rates(listing_stream(spark, f"{root}/inbox"), f"{root}/changes", f"{root}/ckpt",
                       available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in current_rates(spark, f"{root}/changes").select(*cols).collect())
    assert got == want


def test_earliest_copy_decides_before_its_rate_is_tested(spark):
    # Made-up events: the first copy of evt_1 has a rate out of range, so its later copy doesn't count either.
    event = '{"event_id": "%s", "timestamp": "2025-03-01T%s:00:00Z", "id_municipio": "29", "taxa_alfabetizacao_atualizada": %s}'
    rows = [("b", "2025-03-02 00:00:00", event % ("evt_1", "12", 70)), ("a", "2025-03-01 13:00:00", event % ("evt_1", "12", 170)),
            ("c", "2025-03-03 00:00:00", event % ("evt_2", "10", 60))]
    root = tempfile.mkdtemp(prefix="alfalake-rates-")
    for file_name, arrived, payload in rows:
        spark.createDataFrame([(file_name, arrived, payload)], "file_name string, arrived_at string, payload string").withColumn(
            "arrived_at", F.col("arrived_at").cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{root}/inbox")
    start_latest_rates(listing_stream(spark, f"{root}/inbox", max_files_per_trigger=1), f"{root}/table", f"{root}/ckpt",
                       available_now=True).awaitTermination()
    assert [(r.taxa_atual, r.event_id, r.eventos) for r in current_rates(spark, f"{root}/table").collect()] == [(60.0, "evt_2", 1)]


def test_rates_of_a_listing_table_of_several_files(spark):
    # Made-up events of two municipalities.
    event = '{"event_id": "evt_%d", "timestamp": "2025-03-0%dT12:00:00Z", "id_municipio": "%d", "taxa_alfabetizacao_atualizada": %d}'
    root = tempfile.mkdtemp(prefix="alfalake-rates-")
    spark.createDataFrame([(f"e{i}", event % (i, i, i % 2, 50 + i)) for i in range(1, 7)], "file_name string, payload string").selectExpr(
        "file_name", "timestamp '2025-03-09 10:00:00' AS arrived_at", "payload").repartition(3).write.parquet(f"{root}/event_files.parquet")
    got = {r.id_municipio: (r.taxa_atual, r.eventos) for r in q_latest_rate_upsert(spark, root).collect()}
    assert got == {"0": (56.0, 3), "1": (55.0, 3)}
