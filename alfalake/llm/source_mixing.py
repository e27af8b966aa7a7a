"""Interleave the documents of several sources in proportion to target weights.

Each source's documents form blocks, and each slot of the order takes one
block.  In the exact mixture every source grows by its weight, and when a source
has no blocks left, the others go on with their weights among themselves.  A
block may start in the slot in which the exact mixture begins it, and has to
before the exact mixture is through with it; among the blocks that may start,
the one with the earliest deadline comes next.  So at every moment each source
is less than one block away from its exact share.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.llm.common import rank_in_group, read_documents, stored

BLOCK_DOCS = 32
#: Blocks of the order that are handed on at a time.
BATCH = 50_000


def exact_mixture(blocks: dict[str, int], weights: dict[str, float]) -> Callable[[str, int], float]:
    """The function of (source, k): how many slots have passed when the exact mixture has taken k blocks of the source.

    A source takes k blocks in the time k / weight, so the first to end is the
    one with the least blocks / weight.
    """
    order = sorted(blocks, key=lambda s: blocks[s] / weights[s])
    ends = [blocks[s] / weights[s] for s in order]
    ended = [0]
    for s in order:
        ended.append(ended[-1] + blocks[s])
    going = [0.0]
    for s in reversed(order):
        going.append(going[-1] + weights[s])
    going.reverse()

    def slots(source: str, k: int) -> float:
        time = k / weights[source]
        n = bisect_left(ends, time)
        return ended[n] + time * going[n]

    return slots


def lay_out(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int, int, int, int]]:
    """Per slot: source, block, slot, release, deadline.  Only one block of each source is held at a time."""
    passed = exact_mixture(blocks, weights)
    waiting = [(0, source, 0) for source in sorted(blocks) if blocks[source]]  # release, source, number of the block
    ready: list[tuple[int, str, int, int]] = []
    for slot in range(sum(blocks.values())):
        while waiting and waiting[0][0] <= slot:
            release, source, k = heapq.heappop(waiting)
            heapq.heappush(ready, (math.ceil(passed(source, k + 1) - 1e-6), source, k, release))
        deadline, source, k, release = heapq.heappop(ready)
        yield source, k, slot, release, deadline
        if k + 1 < blocks[source]:
            heapq.heappush(waiting, (math.floor(passed(source, k + 1) + 1e-6), source, k + 1))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int = BLOCK_DOCS,
                source_col: str = "source", id_col: str = "doc_id", out: str = "mixed") -> DataFrame:
    """``docs`` with a struct ``out``: block, slot, release, deadline and position.

    It replaces a column of that name.  ``position`` orders all rows; no row is
    dropped or repeated.  Without
    ``weights`` a source weighs the square root of its size, which lifts small
    ones.  A source that ``weights`` doesn't name is an error.  Rows without a
    source form the source "".  One task lays out the blocks, a few numbers
    for every ``block_docs`` documents; the documents themselves stay spread.
    """
    rows = docs.withColumn("__source", F.coalesce(F.col(source_col).cast("string"), F.lit("")))
    sizes = {r["__source"]: r["count"] for r in rows.groupBy("__source").count().collect()}  # a row for each source
    weights = weights or {s: n ** 0.5 for s, n in sizes.items()}
    if missing := sizes.keys() - weights.keys():
        raise ValueError(f"no weight for {sorted(missing)}")
    blocks = {s: -(-n // block_docs) for s, n in sizes.items()}

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            slots = lay_out(blocks, weights)
            while some := list(islice(slots, BATCH)):
                yield pd.DataFrame(some, columns=["__source", "__block", "slot", "release", "deadline"])

    order = stored(docs.sparkSession.range(0, 1, 1, 1).mapInPandas(
        plan, "__source string, __block long, slot long, release long, deadline long"), "mixing-order")
    order = order.select("__source", "__block", F.struct("slot", "release", "deadline").alias("__place"))
    ranked = rank_in_group(rows.withColumn("__id", F.col(id_col)), "__source", ["__id"], out="__rank")
    placed = ranked.withColumn("__block", F.floor(F.col("__rank") / block_docs)).join(order, ["__source", "__block"])
    kept = [c for c in docs.columns if c != out]
    return placed.select(*kept, F.struct(
        F.col("__block").alias("block"), "__place.slot", "__place.release", "__place.deadline",
        (F.col("__place.slot") * block_docs + F.col("__rank") % block_docs).alias("position")).alias(out))


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int = BLOCK_DOCS,
                   place_col: str | None = None) -> DataFrame:
    """The same rows and columns, sorted by their place in the mixture across partitions and within them.

    A stored table has no order of its own, so ``place_col`` can name a column that keeps the place.
    """
    mixed = mix_sources(docs, weights, block_docs, out="__mixed")
    ordered = mixed.repartitionByRange("__mixed.position").sortWithinPartitions("__mixed.position")
    if place_col is None:
        return ordered.select(docs.columns)
    return ordered.select(*[c for c in docs.columns if c != place_col], F.col("__mixed.position").alias(place_col))


def mixing_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The place of every document in the mixture of its sources."""
    docs = read_documents(spark, input_dir).select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "mixed.*")
