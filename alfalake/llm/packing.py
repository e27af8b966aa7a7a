"""Pack documents into training sequences of a fixed length with little padding.

Documents are cut where they fill a sequence, which leaves one shorter rest
each.  How the rests go together depends only on how many there are of each
length, a table of at most ``size`` numbers: lengths are placed from the
longest to the shortest, always into the emptiest open packs, many packs with
the same pattern at a time.  The patterns are then joined back to the pieces
by each piece's rank among those of its length.

Documents that have an order, such as a mixture of sources, are packed in
stretches of it, so that the sequences follow the same order.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alfalake.llm.common import rank_in_group, read_documents, stored, text_of
from alfalake.llm.tokens import default_tokenizer, tokenizer

BATCH = 500
#: Documents of an order that are packed together: more leave less padding, fewer follow the order more closely.
STRETCH_DOCS = 4096


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with the number of packs that have them; together they use up the histogram."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by free space
    spaces: list[int] = []  # heap of the free spaces, largest first

    def put(pattern: tuple[int, ...], count: int) -> None:
        free = size - sum(pattern)
        if not packs[free]:
            heapq.heappush(spaces, -free)
        packs[free].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if spaces and -spaces[0] >= length:
                pattern, count = packs[-spaces[0]].pop()
                if not packs[-spaces[0]]:
                    heapq.heappop(spaces)
                used = min(count, left)
                if count > used:
                    put(pattern, count - used)
                put((*pattern, length), used)
            else:
                used = left
                put((length,), used)
            left -= used
    return [p for free in sorted(packs) for p in packs[free]]


def places_of(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """Per length, in order of rank: (first rank, count, sequence of the first, offset in the sequence)."""
    places, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            places[length].append((ranks[length], count, sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return places


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, size: int, id_col: str = "doc_id",
                     text_col: str = "text", order_col: str | None = None) -> DataFrame:
    """The documents' ids, each document closed by ``end_id``, in pieces of at most ``size``.

    ``place`` is the document's number in ``order_col``, if there is one.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                some, rows = batch.iloc[at:at + BATCH], []
                for doc_id, place, ids in zip(some["doc_id"], some["place"], encoder.encode(some["text"])):
                    ids, total = ids + end, len(ids) // 4 + 1
                    for start in range(0, total, size):
                        piece = ids[4 * start:4 * (start + size)]
                        rows.append((doc_id, place, start, len(piece) // 4, total, zlib.crc32(piece), piece))
                out = pd.DataFrame(rows, columns=["doc_id", "place", "start", "length", "doc_tokens", "ids_crc32", "ids"])
                yield out.astype({"doc_id": "Int64", "place": "Int64"})

    place = F.col(order_col) if order_col else F.lit(None)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), place.cast("long").alias("place"),
                       text_of(text_col).alias("text")).mapInPandas(
        cut, "doc_id long, place long, start long, length long, doc_tokens long, ids_crc32 long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, size: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per piece: doc_id, start, length, doc_tokens, ids_crc32, ids, sequence_id, offset.

    ``start`` counts the document's ids before the piece; ``offset`` is the
    piece's place in its sequence, and the pieces of a sequence follow each
    other without gaps.  A null text counts as empty and has only the end id.
    Rows are packed one by one, also when they repeat or have no id.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_path, end_id, size, id_col, text_col), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    places = [(length, p) for length, p in places_of(pack_lengths(counts, size)).items()]
    table = docs.sparkSession.createDataFrame(
        places, "length long, places array<struct<first: long, n: long, sequence: long, offset: long>>")
    ranked = rank_in_group(pieces, "length", ["doc_id", "start", "ids_crc32"])
    place = F.get(F.filter("places", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["first"] + p["n"])), F.lit(0))
    return (ranked.join(F.broadcast(table), "length").withColumn("place", place)
            .select("doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids",
                    (F.col("place.sequence") + F.col("rank") - F.col("place.first")).alias("sequence_id"),
                    F.col("place.offset").alias("offset")))


def pack_stretch(pieces: pd.DataFrame, size: int) -> pd.DataFrame:
    """Pack the pieces of one stretch, and number the sequences from 0 by the first place that occurs in each."""
    pieces = pieces.sort_values(["length", "place", "start"], ignore_index=True)
    sequence, offset = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
    counts = pieces["length"].value_counts().to_dict()
    for length, places in places_of(pack_lengths(counts, size)).items():
        begin = int(pieces["length"].searchsorted(length))
        for first, n, number, at in places:
            rows = slice(begin + first, begin + first + n)
            sequence[rows], offset[rows] = np.arange(number, number + n), at
    first_place = pieces["place"].groupby(sequence).min().sort_values(kind="stable")
    number = pd.Series(np.arange(len(first_place)), first_place.index)
    return pieces[["stretch", "place", "start"]].assign(number=number.loc[sequence].to_numpy(), offset=offset)


def pack_in_order(docs: DataFrame, tokenizer_path: str, order_col: str, end_id: int = 0, size: int = 1024,
                  stretch_docs: int = STRETCH_DOCS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like :func:`pack_documents`, with sequences that follow ``order_col``, a different whole number for each row.

    The documents of each ``stretch_docs`` numbers fill sequences of their
    own, and these come after those of all smaller numbers.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_path, end_id, size, id_col, text_col, order_col), "token-pieces")
    lengths = pieces.select(F.floor(F.col("place") / stretch_docs).alias("stretch"), "place", "start", "length")
    placed = stored(lengths.groupBy("stretch").applyInPandas(
        lambda rows: pack_stretch(rows, size), "stretch long, place long, start long, number long, offset long"), "packed-stretches")
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # a row for each stretch
    offsets = placed.groupBy("stretch").agg((F.max("number") + 1).alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return pieces.join(placed.join(offsets, "stretch"), ["place", "start"]).select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids", (F.col("before") + F.col("number")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed ids themselves: sequence_id, n_tokens, ids (unsigned 32-bit, little-endian)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens", F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"))


def packing_report(spark: SparkSession, input_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of the documents table lies in sequences of 1024 ids."""
    return pack_documents(read_documents(spark, input_dir), tokenizer_path or default_tokenizer()).drop("ids")
