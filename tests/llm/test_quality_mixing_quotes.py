"""Quality rules, source mixing and quote threads."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from alfalake.llm.quality_rules import METRICS, RULES, keep_good, order_rules, quality_report
from alfalake.llm.quote_threads import link_quotes, passages
from alfalake.llm.source_mixing import in_mixed_order, lay_out, mix_sources

SPACE = r"[\x20\x09-\x0D]"


def measured(text):
    text = text or ""
    words = [w for w in re.split(f"{SPACE}+", text) if w]
    lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
    seen, repeated = Counter(zip(words, words[1:], words[2:])), set()
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        if seen[window] > 1:
            repeated |= {i, i + 1, i + 2}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_metrics_equal_a_plain_count(odd_docs, odd_texts):
    rows = odd_docs.select("doc_id", *[f(F.coalesce("text", F.lit(""))).alias(m) for m, f in METRICS.items()]).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}
    assert got == {i: measured(t) for i, t in odd_texts}


def test_good_texts_stay_in_any_order_of_the_rules(odd_docs, empty_docs):
    assert {r.name for r in order_rules(odd_docs)} == {r.name for r in RULES}
    kept = keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(11), 16}
    assert keep_good(odd_docs, RULES[::-1]).count() == kept.count()
    assert keep_good(empty_docs).count() == 0


def test_report_names_every_failed_rule(spark, odd_docs, odd_texts, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality_report(spark, str(tmp_path)).collect()}
    assert all(r.kept == (r.failed_rules == []) for r in got.values())
    by_text = {t: got[i].failed_rules for i, t in odd_texts}
    assert (by_text[None], by_text["one"]) == (["too_short"], ["too_short"])
    assert by_text["same line of words\n" * 80] == ["repetitive", "repeated_lines"]


def test_a_period_stays_within_one_block():
    shares = {"a": 500, "b": 333, "c": 100, "d": 66, "e": 1}
    count = Counter()
    for t, source in enumerate((row[0] for row in lay_out(shares, shares)), 1):
        count[source] += 1
        assert all(abs(t * n / 1000 - count[s]) < 1 for s, n in shares.items())
    assert count == shares


def test_shares_are_exact_in_a_long_order():
    blocks, weights, count = {"a": 4000, "b": 8000}, {"a": 1 / 3, "b": 2 / 3}, Counter()
    for t, (source, *_) in enumerate(lay_out(blocks, weights), 1):
        count[source] += 1
        assert all(abs(t * w - count[s]) < 1 for s, w in weights.items())
    assert count == blocks


def test_many_small_sources_leave_a_large_one_its_share():
    blocks = {"large": 156_250} | {f"s{i}": 32 for i in range(2000)}
    weights = {"large": 5_000_000 ** 0.5} | {f"s{i}": 1000 ** 0.5 for i in range(2000)}
    share, large = weights["large"] / sum(weights.values()), 0
    for source, _, slot, release, deadline in lay_out(blocks, weights):
        assert release <= slot < deadline
        large += source == "large"
        if slot < 60_000:
            assert abs((slot + 1) * share - large) < 1
    assert large == blocks["large"]


def test_mixing_keeps_rows_and_deadlines(spark, odd_docs, empty_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").otherwise(
        F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    rows = mix_sources(docs, block_docs=4).select("doc_id", "source", "mixed.*").collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000)) and len({r.position for r in rows}) == 3000
    assert all(r.release <= r.slot < r.deadline for r in rows)
    assert {r.slot for r in rows} == set(range(max(r.slot for r in rows) + 1))
    mixed = in_mixed_order(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == odd_docs.count()
    assert mix_sources(odd_docs).count() == odd_docs.count()
    assert in_mixed_order(empty_docs).count() == 0


def test_quotes_lead_to_parents(spark):
    # An exchange made up for the test.
    mail = [("a", 1, "Shall we meet?\nAt noon."), ("b", 2, "> shall we  MEET?\nYes"),
            ("c", 3, ">> Shall we meet?\n> Yes\nGood"), ("d", 4, "> never written\nhello"),
            ("e", 5, "> > At noon.\nlate"), ("f", 6, None), (None, 7, "lost"), ("b", 2, "> shall we  MEET?\nYes")]
    docs = spark.createDataFrame(mail, "message_id string, sent long, text string")
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.text) for r in link_quotes(docs).collect()}
    assert got == {
        "a": (None, "a", 0, "Shall we meet?\nAt noon."), "b": ("a", "a", 1, "Yes"), "c": ("b", "a", 2, "Good"),
        "d": (None, "d", 0, "hello"), "e": ("a", "a", 1, "late"), "f": (None, "f", 0, "")}
    assert link_quotes(docs.limit(0)).count() == 0


def test_a_long_reply_chain(spark):
    mail = [(i, i, f"> line {i - 1}\nline {i}") for i in range(60)]
    rows = link_quotes(spark.createDataFrame(mail, "message_id long, sent long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.depth) for r in rows) == [(i, 0, i) for i in range(60)]


def test_a_recurring_passage_belongs_to_the_message_that_answers_the_same_quote(spark):
    # Short exchanges made up for the test: "Yes" is written again and again.
    mail = [("a", 0, "Yes"), ("b", 1, "x"), ("c", 2, "Yes"), ("d", 3, "> Yes\n>> x\nfine"),
            ("e", 4, "Lunch?"), ("f", 5, "> Lunch?\nYes"), ("g", 6, "Tea?"), ("h", 7, "> Tea?\nYes"),
            ("i", 8, ">> Lunch?\n> Yes\nwhere"), ("j", 9, "> Yes\nwhich one"), ("k", None, "> Yes\nno date")]
    rows = link_quotes(spark.createDataFrame(mail, "message_id string, sent long, text string")).collect()
    parents = {r.message_id: r.parent_id for r in rows}
    assert parents == {"a": None, "b": None, "c": None, "d": "c", "e": None, "f": "e", "g": None, "h": "g",
                       "i": "f", "j": "h", "k": None}


def test_parents_equal_a_search_through_all_earlier_messages(spark):
    # Random mail made up for the test, from few words so that passages recur.
    draw = random.Random(5)
    mail = []
    for i in range(120):
        quoted = draw.choice(mail)[2] if mail and draw.random() < 0.7 else ""
        quote = "".join(f"> {line}\n" for line in quoted.split("\n") if line)
        mail.append((i, i // 2, quote + "\n".join(draw.choice(["yes", "no", "why so", "ok"]) for _ in range(draw.randint(1, 3)))))
    expected = {}
    for i, sent, text in mail:
        votes = Counter()
        for level, weight, passage in passages(text):
            by = [(s, j) for j, s, t in mail if s < sent and any(n == 0 and p == passage for n, _, p in passages(t))]
            if level and by:
                votes[-level, max(by)] += weight
        expected[i] = max(((level, n, by) for (level, by), n in votes.items()), default=(0, 0, (0, None)))[2][1]
    rows = link_quotes(spark.createDataFrame(mail, "message_id long, sent long, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == expected
