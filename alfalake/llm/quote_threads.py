"""Rebuild conversations from messages that quote each other.

A message's lines have a quote level, the number of ``>`` marks in front.
Neighbouring lines of one level are a passage; the passage beside it that is
one level deeper is what it answers.  Quoted passages are normalised, hashed
together with the quote nested in them, and looked up among what messages
wrote themselves.  Shorter quotes match by the passage alone or by its lines.
The writer of most of the lowest matched level is the parent.  Following
parents up gives each message its conversation and depth, and its text is left
without quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import md5
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alfalake.llm.common import stored, text_of

QUOTE = r"^((?:[ \t]{0,3}>)+)"

#: A passage's messages are searched in this many stretches of time, so that no passage is one task's work.
STRETCHES = 4096


def passages(text: str) -> Iterator[tuple[int, int, str]]:
    """(level, weight, passage) of a text: each passage with the quote nested in it, by itself, and line by line.

    A passage found with its nested quote outweighs one found by itself and all
    of its lines together; the same holds for a whole passage and its lines.
    """
    lines = []
    for line in text.split("\n"):
        marks = re.match(QUOTE, line)
        words = " ".join(line[marks.end() if marks else 0:].lower().split())
        if words:
            lines.append((marks[0].count(">") if marks else 0, words))
    runs = [(level, [words for _, words in run]) for level, run in groupby(lines, lambda line: line[0])]
    for i, (level, own) in enumerate(runs):
        whole = "\n".join(own)
        nested = [r[1] for r in runs[max(i - 1, 0):i + 2] if r[0] == level + 1]
        if nested:
            yield level, 4 * len(whole), "\n".join([whole, *(f"> {words}" for words in nested[0])])
        yield level, 2 * len(whole), whole
        if len(own) > 1:
            yield from ((level, len(words), words) for words in own)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(i, level, weight, md5(f"{archive}\n{passage}".encode()).digest())
                for i, (archive, text) in enumerate(zip(batch["archive"], batch["text"]))
                for level, weight, passage in passages(text)]
        found = pd.DataFrame(rows, columns=["row", "level", "weight", "passage"])
        messages = batch[["message_id", "sent", "time"]].iloc[found.pop("row").astype(int)].reset_index(drop=True)
        yield pd.concat([messages, found], axis=1)


def _latest_writers(found: DataFrame) -> DataFrame:
    """passage, sent and ``by``, the last message before ``sent`` that wrote the passage.

    Each passage has one row for each moment.  Its moments are searched within
    a stretch of time; what earlier stretches end with is carried over.
    """
    moments = found.groupBy("passage", "sent").agg(
        F.first("time").alias("time"), F.max(F.when(F.col("level") == 0, F.col("message_id"))).alias("writer"))
    first, last = found.agg(F.min("time"), F.max("time")).first()
    stretch = F.coalesce(F.width_bucket("time", F.lit(first), F.lit(last), F.lit(STRETCHES)), F.lit(0).cast("long"))
    moments = moments.select("passage", "sent", stretch.alias("stretch"), F.when(
        F.col("writer").isNotNull(), F.struct("sent", F.col("writer").alias("message_id"))).alias("by"))

    def before(*group: str) -> Window:
        return Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, -1)

    carried = moments.groupBy("passage", "stretch").agg(F.max("by").alias("by")).select(
        "passage", "stretch", F.max("by").over(before("passage").orderBy("stretch")).alias("carried"))
    own = F.max("by").over(before("passage", "stretch").orderBy("sent"))
    return (moments.withColumn("own", own).join(carried, ["passage", "stretch"])
            .select("passage", "sent", F.coalesce("own", "carried").alias("by")).where("by IS NOT NULL"))


def without_quotes(text: Column) -> Column:
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line.rlike(QUOTE)), "\n"))


def _follow(parents: DataFrame) -> DataFrame:
    """message_id, conversation_id (the topmost message) and depth, in a number of steps that is the depth's logarithm.

    Each step doubles the way that a message has gone up. A message that has
    reached the top takes no part in later steps, so that only long reply
    chains need many.
    """
    def rows(which: str, top: str, depth: int) -> DataFrame:
        return parents.where(which).select("message_id", F.col(top).alias("top"), F.lit(depth).cast("long").alias("depth"))

    below, arrived = rows("parent_id IS NOT NULL", "parent_id", 1), []
    while not below.isEmpty():
        above = reduce(DataFrame.union, arrived, below).select(
            F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        step = stored(below.join(above, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNull().alias("at_top")), "quote-parents")
        arrived.append(step.where("at_top").drop("at_top"))
        below = step.where("NOT at_top").drop("at_top")
    return reduce(DataFrame.union, arrived, rows("parent_id IS NULL", "message_id", 0)).withColumnRenamed("top", "conversation_id")


def link_quotes(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent", text_col: str = "text",
                archive_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per message: message_id, parent_id, conversation_id, depth, sent and text without quotes.

    Sorted by (conversation_id, depth, sent), a conversation reads in order of
    its replies.  Quotes are looked up within ``archive_cols`` (a mailing list,
    a subject), or anywhere if there are none, and only in messages sent
    before; ``sent_col`` is a number, date or timestamp.  Of several messages
    that wrote a passage, the latest counts.  A message without a known quote,
    or without a time, starts a conversation.  A null text counts as empty,
    rows without an id are left out, and of rows that repeat an id one stays.
    """
    sent = F.col(sent_col).cast("timestamp") if dict(messages.dtypes)[sent_col] == "date" else F.col(sent_col)
    rows = messages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("message_id"), F.col(sent_col).alias("sent"), sent.cast("double").alias("time"),
        text_of(text_col).alias("text"), F.to_json(F.struct(F.lit(0), *archive_cols)).alias("archive")).dropDuplicates(["message_id"])
    kinds = dict(rows.dtypes)
    found = stored(rows.where("sent IS NOT NULL").mapInPandas(
        _hashed, f"message_id {kinds['message_id']}, sent {kinds['sent']}, time double, level int, weight long, passage binary"),
        "quote-passages")
    votes = (found.where("level > 0").join(_latest_writers(found), ["passage", "sent"])
             .groupBy("message_id", "level", "by").agg(F.sum("weight").alias("weight")))
    parents = votes.groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), "weight", "by")).alias("best")).select("message_id", F.col("best.by.message_id").alias("parent_id"))
    parents = stored(rows.select("message_id").join(parents, "message_id", "left"), "quote-parents")
    return (rows.select("message_id", "sent", without_quotes(F.col("text")).alias("text"))
            .join(parents, "message_id").join(_follow(parents), "message_id")
            .select("message_id", "parent_id", "conversation_id", "depth", "sent", "text"))
