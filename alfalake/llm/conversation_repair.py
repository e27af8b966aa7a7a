"""Find the cheapest repair of each conversation.

A repaired conversation may open with a system message, and then user and
assistant take turns until the assistant has the last word.  Each message is
kept, given another role or deleted, and empty messages may be put in between.
Every edit has an integer price, so repairs are paths through a lattice: a node
says how many messages are done and whose turn it is.

The shortest path comes from an auction.  Each node has a price, a lower bound
of what it costs to get from there to the end.  A path grows from its last
node to the neighbour that keeps the bound tight; where none does, the node's
price rises to the best offer of its neighbours and the path shrinks by a node.
Prices stay valid from one start to the next, so starts are taken from the end
of the lattice to its beginning, and each needs few steps to meet a path that is
known already.  Afterwards the
cheapest repairs are exactly the paths along arcs whose cost equals the
difference of prices, and the first of them in alphabetical order is followed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alfalake.llm.common import stored
from alfalake.operators.ranking import number_rows

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

#: Whose turn it is: anyone's (the start), the user's after a system message, the assistant's, the user's after an assistant.
START, AFTER_SYSTEM, ASSISTANT_NEXT, AFTER_ASSISTANT = range(4)
#: Turn, and initial of the next role: the turn after it.
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): ASSISTANT_NEXT, (AFTER_SYSTEM, "u"): ASSISTANT_NEXT,
        (ASSISTANT_NEXT, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): ASSISTANT_NEXT}
ROLES = {"u": "user", "a": "assistant"}

#: One letter for what is wrong with a message.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
#: One letter for a role that no repaired conversation can hold.
OTHER = "?"

Node = tuple[int, int]


def _edits(initials: str, faults: str, node: Node | None) -> list[tuple[str, int, Node | None]]:
    """Edits that are possible at a node, in alphabetical order: letter, cost, node after it (None: the end)."""
    if node is None:
        return []
    done, turn = node
    given = "a" if turn == ASSISTANT_NEXT else "u"
    found = [(INSERT, COST[INSERT], (done, NEXT[turn, given]))]
    if done == len(initials):
        return found + ([("", 0, None)] if turn in (START, AFTER_ASSISTANT) else [])
    found.insert(0, (DELETE, COST[DELETE], (done + 1, turn)))
    if faults[done] not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if faults[done] == TRUNCATED else 0
        if (turn, initials[done]) in NEXT:
            found.append((KEEP, COST[KEEP] + extra, (done + 1, NEXT[turn, initials[done]])))
        found.append((REROLE, COST[REROLE] + extra, (done + 1, NEXT[turn, given])))
    return found


def auction_prices(initials: str, faults: str) -> dict[Node | None, int]:
    """The cost of getting from each node to the end, found by auction."""
    price: dict[Node | None, int] = {(done, turn): 0 for done in range(len(initials) + 1) for turn in range(4)} | {None: 0}
    reached: set[Node | None] = {None}  # nodes whose own way to the end is known
    for start in sorted((n for n in price if n), reverse=True):
        path: list[Node | None] = [start]
        while path[-1] not in reached:
            node = path[-1]
            offer, after = min(((cost + price[n], n) for _, cost, n in _edits(initials, faults, node)), key=lambda o: o[0])
            if price[node] < offer:
                price[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(after)
        reached.update(path)
    return price


@lru_cache(maxsize=1 << 16)
def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, the first in alphabetical order among equals.

    A conversation is given by the initials of its roles and the letters of its faults.
    """
    price, node, letters = auction_prices(initials, faults), (0, START), []
    while node is not None:
        letter, _, node = next(e for e in _edits(initials, faults, node) if price[node] == e[1] + price[e[2]])
        letters.append(letter)
    return price[0, START], "".join(letters)


def illegal_neighbours(initials: str) -> int:
    """Neighbouring messages whose roles can't follow each other."""
    return max(0, len(initials) - 1) - len(re.findall("(?=su|ua|au)", initials))


def repaired_lines(letters: str, messages: Iterator[tuple[str, str]]) -> Iterator[str]:
    """``role:text`` of each message of the repaired conversation."""
    turn = START
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(messages)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES["a" if turn == ASSISTANT_NEXT else "u"]
        turn = NEXT[turn, role[0]]
        yield f"{role}:{text}"


def judged_messages(messages: DataFrame) -> DataFrame:
    """The messages in order (``place``), each with its role's initial and its first fault.

    Messages go by turn, those without one first; messages of one turn go by role and text.  A message is a duplicate
    when an earlier one of the conversation has its role and text.  Null roles and texts count as one space.  Messages
    without a conversation are left out.
    """
    rows = messages.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    placed = number_rows(rows, [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], ["conv_id"], "place").withColumn(
        "digest", F.unhex(F.sha2(content, 256)))
    firsts = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select(
        "conv_id", "place", F.lit(True).alias("is_first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", BLANK).when(F.col("is_first").isNull(), DUPLICATE)
             .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    return placed.join(firsts, ["conv_id", "place"], "left").select(
        "conv_id", "place", "turn", "role", "text", F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER).alias("initial"),
        fault.alias("fault"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the cheapest repair with its cost, edits and result.

    ``messages`` has conv_id, turn, role and text.  Returns conv_id, gaps
    (turns missing between the first and the last), blank, duplicate and
    truncated messages, illegal neighbours, cost, audit (the initials of the
    edits) and repaired_sha256 (of the lines ``role:text``).

    A conversation meets in one task only as two letters a message, which is
    what the audit holds as well.  Its texts pass through one task in order, as
    the digest demands, and aren't gathered.
    """
    rows = stored(judged_messages(messages), "judged-messages")
    turns = rows.where("turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count(F.lit(1))).alias("gaps"))
    letters = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("m"),
        *[F.count_if(F.col("fault") == f).alias(name) for f, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))])

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(*cheapest_repair(i, f), illegal_neighbours(i)) for i, f in zip(batch["initials"], batch["faults"])]
            batch[["cost", "audit", "illegal"]] = pd.DataFrame(found, columns=["cost", "audit", "illegal"], index=batch.index)
            yield batch.drop(columns=["initials", "faults"])

    repairs = stored(letters.select("conv_id", "blank", "duplicate", "truncated", F.array_join("m.initial", "").alias("initials"),
                                    F.array_join("m.fault", "").alias("faults")).mapInPandas(
        repair, "conv_id long, blank long, duplicate long, truncated long, cost long, audit string, illegal long"), "repairs")

    # Each conversation's edits go before its messages, which are then read one by one.
    ordered = (repairs.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
               .union(rows.select("conv_id", "place", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "place"))
    digests = ordered.mapInPandas(_digests, "conv_id long, repaired_sha256 string")
    return (repairs.join(turns, "conv_id", "left").join(digests, "conv_id").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost",
        "audit", "repaired_sha256"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each repaired conversation, from rows that are sorted and open with its edits."""
    rows = (row for b in batches for row in zip(b["conv_id"], b["place"], b["role"], b["text"]))
    row, done = next(rows, None), []
    while row is not None:
        conv_id, _, _, letters = row

        def messages() -> Iterator[tuple[str, str]]:
            nonlocal row
            while (row := next(rows, None)) is not None and row[1] > 0:
                yield row[2], row[3]

        own, digest, between = messages(), hashlib.sha256(), ""
        for line in repaired_lines(letters, own):
            digest.update((between + line).encode())
            between = "\n"
        for _ in own:  # goes on to the next conversation
            pass
        done.append((conv_id, digest.hexdigest()))
        if len(done) == 10_000:
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
            done = []
    yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
