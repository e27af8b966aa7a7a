"""The overlap of filters against a plain count, on small texts made up for the test."""

import re
from collections import Counter
from itertools import permutations

from alfalake.llm.filter_audit import audit, failed_filters, matrix_rows, term_matrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_failures(docs):
    failed = []
    for i, text in docs:
        text = text or ""
        words = WORD.findall(text)
        failed.append("".join(f for f, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and j < i for j, t in docs if i is not None and j is not None)}.items() if bad))
    return failed


def plain_audit(docs, labels):
    failures, rows = plain_failures([(i, t) for i, t, _ in docs]), {}
    parts = {p or "" for *_, p in docs}
    first = Counter()
    for order in permutations("ABCDE"):
        for (_, _, part), bad in zip(docs, failures):
            for f in order:
                if f in bad:
                    first[part or "", f] += 1
                    break
    for part in parts:
        own = [(i, set(bad)) for (i, _, p), bad in zip(docs, failures) if (p or "") == part]
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                before = set(order[:step - 1])
                removed = [i for i, bad in own if f in bad and not bad & before]
                rows[part, "".join(order), step] = (
                    sum(not bad & (before | {f}) for _, bad in own), len(removed),
                    sum(f in bad and bool(bad & before) for _, bad in own), sum(bad == {f} for _, bad in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed), sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                    first[part, f])
    return rows


def audited(docs, labels, **options):
    rows = audit(failed_filters(matrix_rows(term_matrix(docs, **options))), labels).collect()
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}


def test_equals_a_plain_count(spark, odd_docs):
    docs = [(r.doc_id, r.text, r.source) for r in odd_docs.collect()]
    marks = {i: (i % 2, 1 if i % 3 == 0 else None) for i in range(0, 20, 2)} | {5: (1, 1), 7: (None, 0)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    expected = plain_audit(docs, marks)
    assert audited(odd_docs, labels) == expected
    assert audited(odd_docs.repartition(3), labels, block_bytes=1000) == expected


def test_equal_words_have_one_number_in_all_blocks(spark):
    rows = [(1, "a b a c b", "s"), (2, "b\x0bd", "s"), (3, None, None), (4, "d a", "s")]
    matrix = term_matrix(spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1), block_bytes=3).collect()
    assert len(matrix) > 1
    found = {}
    for block in matrix:
        start = 0
        for about, end in zip(block.documents, block.ends):
            found[about.doc_id] = dict(zip(block.terms[start:end], block.counts[start:end]))
            start = end
    assert {i: sorted(row.values()) for i, row in found.items()} == {1: [1, 1, 2], 2: [1, 1], 3: [], 4: [1, 1]}
    assert len(set(found[1]) & set(found[2])) == len(set(found[2]) & set(found[4])) == len(set(found[1]) & set(found[4])) == 1


def test_no_ids_and_no_documents(spark, no_id_docs, empty_docs):
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert audited(no_id_docs, labels) == plain_audit([(r.doc_id, r.text, r.source) for r in no_id_docs.collect()], {})
    assert audited(empty_docs, labels) == {}


def test_rows_of_the_matrix_stay_small(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "'a b c' AS text", "'s' AS source").coalesce(1)
    assert [len(strip.terms) for strip in term_matrix(docs).collect()] == [3] * 50
