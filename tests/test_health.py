"""Lake health on a built object listing with boundary cases and a fixed clock."""

import datetime as dt

from alfalake.plans import health as H

AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)


def _listing(spark, rows):
    return spark.createDataFrame(rows, "path string, size_bytes long, last_modified timestamp")


def test_presence_size_freshness_backlog(spark):
    day = dt.timedelta(hours=24)
    rows = [
        ("layers/bronze/indicador_uf.parquet", 4096, AS_OF - day),  # exactly 24 h: fresh
        ("layers/bronze/meta_uf.parquet", 500, AS_OF - day - dt.timedelta(seconds=1)),  # small and stale
        ("layers/bronze/meta_uf.parquet", 600, AS_OF - dt.timedelta(hours=1)),  # listed twice: latest wins
        ("layers/gold/indicador_municipio/ano=2024/part-0.parquet", 2048, AS_OF),
        ("layers/gold/indicador_municipio/_SUCCESS", 0, AS_OF),
        ("layers/Bronze/meta_brasil.parquet", 9999, AS_OF),  # case differs: not a table
    ] + [(f"data/streaming_raw/e{i}.json", 10, AS_OF) for i in range(101)] + [
        ("data/streaming_raw/sub/x.json", 10, AS_OF), ("data/streaming_processed/p.json", 0, AS_OF)]
    listing = _listing(spark, rows)
    lh = {(r.camada, r.tabela): r for r in H.layer_health(listing).collect()}
    assert len(lh) == 17
    assert (lh[("bronze", "indicador_uf")].tamanho_kb, lh[("bronze", "indicador_uf")].status) == (4.0, "ok")
    assert lh[("bronze", "meta_uf")].alerta == "arquivo_pequeno"
    assert lh[("bronze", "meta_brasil")].alerta == "arquivo_ausente"
    assert lh[("gold", "indicador_municipio")].arquivos == 1
    fr = {(r.camada, r.tabela): r for r in H.table_freshness(listing, AS_OF).collect()}
    assert fr[("bronze", "indicador_uf")].idade_horas == 24.0 and not fr[("bronze", "indicador_uf")].desatualizada
    assert not fr[("bronze", "meta_uf")].desatualizada
    b = H.stream_backlog(listing).first()
    assert (b.pendentes, b.processados, b.status) == (101, 1, "alerta")
    v = H.lake_health(listing, AS_OF).first()
    assert v.status == "alerta" and ("fila_streaming_alta", "streaming") in [tuple(a) for a in v.alertas]
    assert v.total_tabelas == 3


def test_backlog_at_limit_is_ok(spark):
    rows = [(f"data/streaming_raw/e{i}.json", 1, AS_OF) for i in range(100)]
    assert H.stream_backlog(_listing(spark, rows)).first().status == "ok"
