"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from alfalake.llm.components import connected_components
from alfalake.llm.exact_dedup import copies_report, drop_copies, find_copies, sha256
from alfalake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from alfalake.llm.repeated_text import find_repeated


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("digest", [sha256, lambda t: F.substring(sha256(t), 1, 1), lambda t: F.lit(b"x")])
def test_exact_copies_whatever_the_digest(odd_docs, odd_texts, digest):
    groups = defaultdict(list)
    for i, t in [*odd_texts, odd_texts[0]]:
        groups[lowered(t)].append(i)
    want = sorted((i, max(g), len(g)) for g in groups.values() for i in g)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in find_copies(odd_docs, digest).collect()) == want


def test_drop_copies_keeps_columns(odd_docs, no_id_docs, empty_docs, odd_texts):
    left = drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.select("doc_id").distinct().count() == len({lowered(t) for _, t in odd_texts})
    assert drop_copies(no_id_docs).count() == 2
    assert drop_copies(empty_docs).count() == 0


def test_one_row_of_each_text_stays(spark, tmp_path):
    rows = [(5, "a b c"), (5, "other text"), (9, "A b c"), (9, "a b c"), (None, "no id"), (None, "no id"), (None, "a b c"), (7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = [("a b c", 9), ("no id", None), ("other text", 5), ("x", 7)]
    assert sorted((r.text.lower(), r.doc_id) for r in drop_copies(docs).collect()) == want
    assert sorted((r.text.lower(), r.doc_id) for r in drop_near_duplicates(docs).collect()) == [("a b c", 5), *want[1:]]
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    read = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((r.text.lower(), r.doc_id) for r in drop_copies(read, from_files=True).collect()) == want
    kept = copies_report(spark, str(tmp_path)).where("kept").collect()
    assert sorted((r.doc_id or 0, r.group_size) for r in kept) == [(0, 2), (5, 1), (7, 1), (9, 4)]


def ngrams(text):
    w = re.findall(r"\w+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_are_all_found(spark):
    rng, rows = random.Random(2), []
    for family in range(6):
        words = [f"w{rng.randint(0, 900)}" for _ in range(150)]
        for _ in range(12):
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"e{rng.randint(0, 9999)}"
    sets = [ngrams(t) for _, t in rows]
    group, links = list(range(len(rows))), Counter()
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(i, group[i], links[i]) for i in range(len(rows))]


def test_near_duplicates_odd_rows(odd_docs, no_id_docs, empty_docs):
    found = {r.doc_id: r for r in find_near_duplicates(odd_docs).collect()}
    assert [found[i].class_id for i in (0, 4, 8, 12, 13)] == [0, 0, 0, 12, 13]
    assert drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert find_near_duplicates(no_id_docs).count() == 2
    assert drop_near_duplicates(empty_docs).count() == 0


def test_every_text_without_words_has_one_row(spark):
    texts = ["\u2764\ufe0f", "\u00bd", "\u2460", "\u200d", "...", "", None, "word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in find_near_duplicates(docs).collect()) == list(range(len(texts)))


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(100, 101), (102, 101)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def repeated(texts, length):
    """Per text: bytes, removed bytes, spans and the digest of the rest, by comparing all windows."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        rest = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(rest).hexdigest()))
    return out


def test_repeated_passages(spark, odd_docs, no_id_docs, empty_docs):
    rng = random.Random(8)
    piece = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [piece(90) for _ in range(5)] + ["a" * 150, "ab" * 60]
    texts = ["".join(rng.choice(shared)[rng.randint(0, 20):] if rng.random() < 0.5 else piece(rng.randint(0, 60))
                     for _ in range(rng.randint(0, 8))) for _ in range(80)] + [None, ""]
    texts.append(texts[3])
    found = find_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=40)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == repeated(texts, 40)
    assert find_repeated(odd_docs).count() == odd_docs.count()
    assert find_repeated(no_id_docs).count() == 2
    assert find_repeated(empty_docs).count() == 0
