"""Event parsing, de-duplication and reports on built inbox rows."""

import datetime as dt

from alfalake.plans import events as E

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, payload string")


def _evt(eid, mun, ts, rate="55.5", extra=""):
    # Event payloads are made up for the test.
    return ('{\n  "event_id": "%s",\n  "timestamp": %s,\n  "event_type": " Atualizacao_Meta ",\n'
            '  "id_municipio": %s,\n  "taxa_alfabetizacao_atualizada": %s%s\n}' % (eid, ts, mun, rate, extra))


def test_validity_and_reasons(spark):
    rows = [
        ("a.json", T0, _evt("evt_1", '"2960001"', '"2025-03-01T11:00:00+00:00"')),
        ("b.json", T0, "   "),
        ("c.json", T0, "[1, 2]"),
        ("d.json", T0, '{"event_id": "evt_'),
        ("e.json", T0, '{"a": 1} {"b": 2}'),
        ("f.json", T0, "{'a': 1}"),
        ("g.json", T0, '{"a": "} {", "b": [1, {"c": 2}]}'),
        ("h.json", T0, '"text"'),
    ]
    p = E.parse_files(_files(spark, rows)).select("file_name", "_valid", "motivo").collect()
    got = {r.file_name: (r._valid, r.motivo) for r in p}
    assert got == {"a.json": (True, None), "b.json": (False, "vazio"), "c.json": (False, "nao_objeto"),
                   "d.json": (False, "invalido"), "e.json": (False, "invalido"), "f.json": (False, "invalido"),
                   "g.json": (True, None), "h.json": (False, "nao_objeto")}


def test_fields_extras_and_rate_types(spark):
    rows = [
        ("a.json", T0, _evt("evt_1", "2960001", '"2025-03-01T09:00:00-03:00"', "77.25", ',\n  "origem": "app", "v": 2')),
        ("b.json", T0, _evt("evt_2", '"2960001"', "null", '"55,3"')),
        ("c.json", T0, _evt("evt_3", "null", '"not a time"', '"55.3"')),
    ]
    b = {r._source_file: r for r in E.bronze_events(E.parse_files(_files(spark, rows))).collect()}
    assert b["a.json"].id_municipio == "2960001"
    assert b["a.json"].taxa_alfabetizacao_atualizada == 77.25
    assert b["a.json"].extras == {"origem": "app", "v": "2"}
    assert b["b.json"].taxa_alfabetizacao_atualizada is None
    assert b["c.json"].taxa_alfabetizacao_atualizada is None and b["c.json"].id_municipio is None
    assert b["c.json"].extras == {}
    assert b["a.json"]._pipeline_version == "1.0.0"
    v = {r.file_name: r for r in E.valid_events(_files(spark, rows)).collect()}
    assert v["a.json"].event_time == dt.datetime(2025, 3, 1, 12, 0, 0)
    assert v["c.json"].event_time is None


def test_dedup_keeps_earliest_copy(spark):
    ts = '"2025-03-01T11:00:00Z"'
    later = T0 + dt.timedelta(days=2)
    rows = [
        ("x.json", T0, _evt("evt_1", '"1"', ts, "50.0")),
        ("x.json", T0, _evt("evt_1", '"1"', ts, "50.0")),  # the same file listed twice
        ("x-1.json", later, _evt("evt_1", '"1"', ts, "60.0")),  # re-sent under a new name
        ("y.json", T0, _evt("evt_1", '"2"', ts, "70.0")),  # same id, other municipality
        ("z.json", T0, _evt("evt_2", '"1"', "null", "10.0")),
        ("w.json", T0, _evt("evt_2", '"1"', "null", "20.0")),  # nulls are equal keys
    ]
    d = E.dedup_events(E.valid_events(_files(spark, rows))).collect()
    assert sorted((r.event_id, r.id_municipio, r.file_name, r.taxa) for r in d) == [
        ("evt_1", "1", "x.json", 50.0), ("evt_1", "2", "y.json", 70.0), ("evt_2", "1", "w.json", 20.0)]


def test_latest_rate_ignores_late_older_events(spark):
    rows = [
        ("a.json", T0, _evt("e1", '"1"', '"2025-03-02T00:00:00Z"', "60.0")),
        ("b.json", T0 + dt.timedelta(days=3), _evt("e2", '"1"', '"2025-03-01T00:00:00Z"', "40.0")),
        ("c.json", T0, _evt("e3", '"1"', '"2025-03-03T00:00:00Z"', "150.0")),  # out of range, ignored
    ]
    r = E.latest_rates(E.dedup_events(E.valid_events(_files(spark, rows)))).first()
    assert (r.id_municipio, r.taxa_atual, r.event_id, r.eventos) == ("1", 60.0, "e1", 2)


def test_late_arrivals_boundaries(spark):
    rows = [
        ("a.json", T0, _evt("e1", '"1"', '"2025-03-01T11:00:00Z"')),  # exactly one hour: not late
        ("b.json", T0, _evt("e2", '"1"', '"2025-03-01T10:59:58.5Z"')),  # late, 3601.5 s
        ("c.json", T0, _evt("e3", '"1"', '"2025-03-01T12:00:01Z"')),  # early
        ("d.json", T0, _evt("e4", '"1"', "null")),
    ]
    r = E.late_arrivals(E.valid_events(_files(spark, rows))).first()
    assert (r.arquivos, r.atrasados, r.adiantados, r.sem_horario, r.atraso_max_s) == (4, 1, 1, 1, 3601)


def test_dedup_matches_brute_force(spark, sf_dir):
    files = E.read_event_files(spark, sf_dir)
    got = {(r.event_id, r.id_municipio, r.event_time): r.file_name
           for r in E.dedup_events(E.valid_events(files)).collect()}
    best = {}
    for r in E.valid_events(files).collect():
        k = (r.event_id, r.id_municipio, r.event_time)
        if k not in best or (r.arrived_at, r.file_name) < best[k][0]:
            best[k] = ((r.arrived_at, r.file_name), r.file_name)
    assert got == {k: v[1] for k, v in best.items()}
