"""Quality rules for texts, run as a short-circuit cascade.

A text is kept when it passes every rule.  The verdict doesn't depend on
the rules' order, but the work does: once a rule rejects a text, the ones
behind it are not evaluated.  So each rule runs alone on a bounded sample,
which gives the share of texts it rejects and the time it takes, and the
rules are put in order of rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.llm.common import read_documents, text_of

SPACE = r"\x20\x09-\x0D"

#: Rows on which the costs of the rules are compared. They decide the order of the rules, never a verdict.
SAMPLE_ROWS = 500


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points outside white space."""
    return F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long")


def n_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")


def n_lines(text: Column) -> Column:
    """Lines that have a word."""
    return F.size(_lines(text)).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(_lines(text), lambda ls: (F.size(ls) - F.size(F.array_distinct(ls))).cast("long"))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))


def n_repeat_words(text: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in the text, the first occurrence included.

    Windows are sorted by hash with their position, so repeated ones are
    neighbours; the covered words are counted from the gaps between the
    repeated positions.
    """
    def windows(ws: Column) -> Column:
        return F.when(F.size(ws) < 4, F.expr("CAST(array() AS array<bigint>)")).otherwise(F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2))))

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(placed, lambda ps: F.sort_array(F.transform(
            F.filter(ps, lambda p, k: (p["h"] == F.get(ps, k + 1)["h"]) | F.coalesce(p["h"] == F.get(ps, k - 1)["h"], F.lit(False))),
            lambda p: p["i"])))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    return bind(bind(words(text), windows), lambda hs: F.when(
        F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long")).otherwise(bind(repeated(hs), covered)))


METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_lines": n_lines,
    "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text when ``fails``, a condition on the named metrics, is true."""

    name: str
    metrics: tuple[str, ...]
    fails: Callable[..., Column]


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda n: n < 50),
    Rule("repetitive", ("n_repeat_words", "n_words"), lambda r, n: 100 * r > 50 * n),
)
RULES = BASE_RULES + (
    Rule("symbols", ("n_symbols", "n_words"), lambda s, n: 10 * s > n),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), lambda d, n: 10 * d > 4 * n),
    Rule("word_length", ("word_chars", "n_words"), lambda c, n: (c < 2 * n) | (c > 15 * n)),
)


def _condition(rule: Rule, metric: Callable[[str], Column]) -> Column:
    return F.coalesce(rule.fails(*[metric(m) for m in rule.metrics]), F.lit(False))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on up to ``sample_rows`` rows, best first; ties keep their order."""
    sample = docs.select(text_of(text_col).alias("text")).limit(sample_rows).cache()
    sample.count()
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(_condition(rule, lambda m: METRICS[m](F.col("text")))).count()
        gain[rule.name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def first_failure(rules: Sequence[Rule], metric: Callable[[str], Column]) -> Column:
    """Name of the first rule that rejects, null when all pass; rules behind it aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(_condition(rule, metric), F.lit(rule.name)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows that pass every rule, with their columns as they are.

    A null text counts as empty, so it is too short.  Rows are independent.
    """
    ordered = order_rules(docs, rules, text_col)
    return docs.where(first_failure(ordered, lambda m: METRICS[m](text_of(text_col))).isNull())


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Metrics and verdict of every document, and all rules that it fails, in an order that the sample doesn't change."""
    docs = read_documents(spark, input_dir)
    ordered = order_rules(docs)
    measured = docs.select("doc_id", text_of().alias("text")).select(
        "doc_id", *[f(F.col("text")).alias(name) for name, f in METRICS.items()])
    failed = F.lit(False)
    for rule in BASE_RULES:
        failed = failed | _condition(rule, F.col)
    reasons = F.array_compact(F.array(*[F.when(_condition(rule, F.col), F.lit(rule.name)) for rule in RULES]))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), first_failure(ordered, F.col).isNull().alias("kept"), reasons.alias("failed_rules"))
