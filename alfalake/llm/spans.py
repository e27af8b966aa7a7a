"""Positions of pattern matches in a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alfalake.llm.quality_rules import bind

#: Matches whose positions are added up at once. Lists are copied as they grow, so they are kept short.
BLOCK = 256
_SPANS = "array<struct<start: int, end: int, value: string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as array<struct<start, end, value>>.

    ``start`` and ``end`` count code points, ``end`` is exclusive.  The text
    between the matches comes from a split by the same pattern, so the
    positions are running sums of lengths.  Texts without a match, the
    usual case, cost one search.
    """
    none = F.array().cast(_SPANS)
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda s: s["hit"].isNotNull())

    def add(found: Column, step: Column) -> Column:
        last = F.when(F.size(found) > 0, F.element_at(found, -1)["end"]).otherwise(F.lit(0))
        start = last + F.length(step["gap"])
        return F.array_append(found, F.struct(start.alias("start"), (start + F.length(step["hit"])).alias("end"),
                                              step["hit"].alias("value")))

    def placed(all_steps: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(all_steps) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda k: F.aggregate(F.slice(all_steps, k * BLOCK + 1, BLOCK), none, add))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))

        def move(done: Column, block: Column) -> Column:
            moved = F.transform(block, lambda s: F.struct(
                (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value")))
            return F.struct((done["at"] + F.element_at(block, -1)["end"]).alias("at"), F.array_append(done["blocks"], moved).alias("blocks"))

        return F.aggregate(blocks, start, move, lambda done: F.flatten(done["blocks"]))

    return F.when(text.rlike(pattern), bind(steps, placed)).otherwise(none)


def labelled(kinds: dict[str, Column]) -> Column:
    """One array<struct<start, kind_no, end, kind>> of several span arrays; kind_no is the kind's place in ``kinds``."""
    def of(no: int, kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(no).alias("kind_no"),
                                                     s["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.concat(*[of(no, kind, found) for no, (kind, found) in enumerate(kinds.items())])


def spans_text(found: Column) -> Column:
    """``kind:start:end`` of each labelled span in the array's order, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
