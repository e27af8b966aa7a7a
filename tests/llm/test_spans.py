"""Secrets and personal data. All credentials, addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from alfalake.llm.personal_data import find_personal_data, personal_data_report
from alfalake.llm.secret_scan import find_secrets, secrets_report
from alfalake.llm.spans import spans_text

RANDOM = "q7Rz2LmX9vKp4TbN8wYs3HdF6jGc"


def spans_of(df, text, column, search):
    row = search(df.sparkSession.createDataFrame([(1, text)], "doc_id long, text string")).select(
        spans_text(F.col(column)).alias("s")).first()
    return row.s


def placed(text, **values):
    """The spans of values that are in the text, as kind:start:end."""
    return ",".join(f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in values.items())


def test_known_formats(spark):
    text = f'é TOKEN = "abcdefghijkl" secret:short AKIA{"B" * 16} deadbeefdeadbeef0 apikey=x'
    got = spans_of(spark.range(1), text, "base", find_secrets)
    assert got == placed(text, assign='TOKEN = "abcdefghijkl', access="AKIA" + "B" * 16, hex="deadbeefdeadbeef0")


def test_entropy_finds_unknown_secrets_only(spark):
    assert spans_of(spark.range(1), f"key is {RANDOM} ok", "entropy", find_secrets).startswith("entropy_base64:7:")
    for harmless in ("a" * 40, "Donaudampfschifffahrtsgesellschaft", "123e4567-e89b-12d3-a456-426614174000",
                     f"example{RANDOM}", "path/to/some/long/folder/name"):
        assert spans_of(spark.range(1), harmless, "entropy", find_secrets) == ""


def test_short_keys_and_keys_beside_harmless_words(spark):
    for before, key in (("id ", "q7Rz2LmX9vKp4TbN"), ("v1/example/", RANDOM), ("placeholder-", "q7Rz2LmX9vKp4TbN"),
                        ("123e4567-e89b-12d3-a456-426614174000/", RANDOM), ("id ", "9F3A07C2E4B8D165")):
        found = spans_of(spark.range(1), before + key, "entropy", find_secrets).split(",")
        assert any(int(s.split(":")[1]) <= len(before) + 4 and int(s.split(":")[2]) == len(before + key) for s in found if s), key
    for harmless in ("getUserByIdentifier12345", "api/v1/users/1234567/items", "2024-01-31/2024-02-29", "EXAMPLE" + RANDOM,
                     "your_example_token_1234", "a-" * 20_000):
        assert spans_of(spark.range(1), harmless, "entropy", find_secrets) == "", harmless


def plain_secrets(text):
    """Kind, start and end of each secret of a known format, by Python's own search."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return [("assign", m) for m in re.finditer(assign, text) if len(m[2]) >= 12] + [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18] + [
        ("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def plain_personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] + [
        ("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))] + [
        ("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))] + [
        ("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_reports_equal_a_plain_search(spark, tmp_path):
    draw = random.Random(3)
    bits = ["token", "PassWord", "api_key", "=", ": ", '"', " ", "\n", "é", "\U0001f600", "AKIA", "B7" * 8, "deadbeef", "0f" * 9, "x.y",
            "a@b.c", "@", ".", "-", "10.0.0.255", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112", "+1 555 010 9999", "+", "(0)", "Zz9/"]
    texts = {i: "".join(draw.choices(bits, k=draw.randint(0, 60))) for i in range(300)} | {300: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for report, plain, kinds, by_kind in ((secrets_report, plain_secrets, ("assign", "access", "hex"), False),
                                          (personal_data_report, plain_personal, ("email", "ip", "card", "phone"), True)):
        for row in report(spark, str(tmp_path)).collect():
            found = plain(texts[row.doc_id] or "")
            places = [(k, m.start(), m.end()) for k, m in found]
            if not by_kind:
                places.sort(key=lambda p: (p[1], kinds.index(p[0])))
            digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in places).encode()).hexdigest()
            assert [row[f"n_{k}"] for k in kinds] == [sum(p[0] == k for p in places) for k in kinds]
            assert row.base_sha256 == digest, texts[row.doc_id]
            assert {f"{k}:{a}:{b}" for k, a, b in places} <= set(row.spans.split(",")) | {""}


def test_an_assignment_covers_its_entropy_span(spark):
    assert spans_of(spark.range(1), f"token={RANDOM}", "entropy", find_secrets) == ""


def test_personal_data_kinds(spark):
    text = "a@b.c_d@e.f, 1.2.3.4 and 1.2.3.256; 4111 1111 1111 1111, 4111 1111 1111 1112; +1 (555) 010-9999 +1 2"
    got = spans_of(spark.range(1), text, "base", find_personal_data)
    assert got == "email:0:5," + placed(text, email="_d@e.f", ip="1.2.3.4", card="4111 1111 1111 1111",
                                        phone="+1 (555) 010-9999")


def test_long_runs_do_not_stall(spark):
    for text in ("a" * 200_000, "a.b" * 60_000, "1 " * 60_000, "+" * 100_000):
        assert "email" not in spans_of(spark.range(1), text, "base", find_personal_data)


def test_words_that_give_an_item_away(spark):
    own = [(i, f"{'x' * (i + 1)} write to Quellbrunn at q@made.up on day {'y' * (i + 1)}") for i in range(5)]
    other = [(100 + i, f"write to me at home on day {i}") for i in range(60)]
    docs = spark.createDataFrame(own + other, "doc_id long, text string")
    found = {r.doc_id: r.words for r in find_personal_data(docs).collect()}
    for doc_id, text in own:
        start = text.index("Quellbrunn")
        assert [(w.start, w.end, w.kind) for w in found[doc_id]] == [(start, start + 10, "word_remove")]
    assert not any(found[d] for d, _ in other)


def test_a_name_far_from_its_address_is_found(spark):
    filler = " ".join(f"common{i}" for i in range(200))
    own = [(i, f"Quellbrunn {'x' * (i + 1)} {filler} {filler} q@made.up, r@made.up") for i in range(6)]
    copies = [(50 + i, f"Steinwald {filler} s@made.up") for i in range(6)]  # one text, so no evidence
    once = [(100 + i, f"{filler} t{i}@made.up Einmalig{i}") for i in range(200)]
    docs = spark.createDataFrame(own + copies + once + [(None, own[1][1])], "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        hidden = [(w.start, w.end, w.kind) for w in row.words or []]
        assert hidden == ([(0, 10, "word_remove")] if row.doc_id is not None and row.doc_id < 50 else [])


def test_odd_rows(odd_docs, no_id_docs, empty_docs):
    for search in (find_secrets, find_personal_data):
        assert search(odd_docs).count() == odd_docs.count()
        assert search(no_id_docs).count() == 2
        assert search(empty_docs).count() == 0
