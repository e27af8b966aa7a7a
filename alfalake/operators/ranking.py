"""Row numbering within groups without sending a whole group to one task.

``Window.partitionBy(group).orderBy(...)`` puts every row of a group in a
single task, so one hot group (a state holding a third of all
municipalities) serializes the job.  Here the rows are range-partitioned on
(group, order) instead, so a large group spreads over many contiguous
blocks.  Each row's position inside its block is taken from
``monotonically_increasing_id`` after a sort within the block, and each
block learns how many rows of its groups come before it from a small table
with one row per (block, group) pair: at most blocks + groups rows, never
one per input row.

The numbered blocks are checkpointed to the shared checkpoint folder so
that block ids and positions are fixed once: a re-run of a lost task reads
the same rows, and the offsets table and the rows always agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alfalake.session import checkpoint_root

_POS, _BLK, _LOC, _CNT, _FIRST, _BEFORE = "__pos", "__blk", "__loc", "__cnt", "__first", "__before"
_LOW_BITS = (1 << 33) - 1


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def number_rows(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = (), out: str = "posicao",
                group_size: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n within each ``partition`` group in ``order``.

    ``order`` holds sort expressions (``F.desc_nulls_last("taxa")``); add
    a unique tie-breaker to make the numbering deterministic.  When
    ``group_size`` is given, the group's row count is added under that name.
    Null group values form a group of their own.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    partition = list(partition)
    keys = [F.asc_nulls_first(c) for c in partition] + list(order)
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    numbered = ranged.sortWithinPartitions(*keys).withColumn(_POS, F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    numbered = numbered.withColumns({
        _BLK: F.shiftright(F.col(_POS), 33),
        _LOC: F.col(_POS).bitwiseAND(F.lit(_LOW_BITS)),
    })

    blocks = numbered.groupBy(_BLK, *partition).agg(F.count(F.lit(1)).alias(_CNT), F.min(_LOC).alias(_FIRST))
    earlier = Window.partitionBy(*partition).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(_BEFORE, F.coalesce(F.sum(_CNT).over(earlier), F.lit(0)))
    if group_size:
        blocks = blocks.withColumn(group_size, F.sum(_CNT).over(Window.partitionBy(*partition)))
    stats_cols = [_BLK, *partition, _FIRST, _BEFORE] + ([group_size] if group_size else [])
    blocks = blocks.select(*stats_cols)
    renamed = blocks.select(*[F.col(c).alias(f"__s_{c}") for c in stats_cols])
    on = F.col(_BLK) == F.col(f"__s_{_BLK}")
    for c in partition:
        on = on & F.col(c).eqNullSafe(F.col(f"__s_{c}"))
    joined = numbered.join(renamed, on=on, how="inner")
    rank = (F.col(f"__s_{_BEFORE}") + F.col(_LOC) - F.col(f"__s_{_FIRST}") + F.lit(1)).cast("long")
    extra = {out: rank}
    if group_size:
        extra[group_size] = F.col(f"__s_{group_size}").cast("long")
    return joined.select(*df.columns, *[v.alias(k) for k, v in extra.items()])
