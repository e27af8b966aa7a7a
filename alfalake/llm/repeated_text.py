"""Remove long passages that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere else
goes.  Sorting all suffixes of a corpus would multiply its size, so the buckets of
a suffix sort are refined only where they can still matter:

1. First buckets: of all half-length strings in a window of ``length`` bytes, the
   one with the smallest hash stands for the window.  Equal windows agree on it,
   and only about one in a hundred positions stands for any.
2. Positions whose bucket holds another one are refined by the bytes at later and
   earlier offsets: neighbouring windows share a core, and get a bucket by it.
3. Runs of windows that are equal as a whole are decided together.  What is left in
   a bucket with different runs, the edges of repeated passages, is refined once
   more, window by window.

Each step sends only the surviving positions on, with the identifiers of their
buckets, and reads the text of the documents that still have some.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.llm.common import only_keys, read_documents, stored, text_of

LENGTH = 400
RUN = 25  # windows that are decided together
_PLACE_BITS = 28  # a text may have 2**28 bytes

_RANDOM = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(values)
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions that stand for windows: hash of the half-length string there, position, first and last window start."""
    half, n = length // 2, len(data)
    if n < length:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_RANDOM[np.frombuffer(data, np.uint8)] * _powers(_BASE, n), out=sums[1:])
    grams = (sums[half:] - sums[:-half]) * _powers(_INVERSE, n - half + 1)
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(29)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    placed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # of equal strings the first one counts
    at = (_smallest(placed, length - half + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[first]], at[first], first, np.append(first[1:], len(at)) - 1


def runs(data: bytes, wanted: set[int], length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Runs of windows at the wanted anchors: first and last start, bucket of the shared core, digest of the run."""
    for gram, at, first, last in zip(*(x.tolist() for x in anchors(data, length))):
        if gram not in wanted:
            continue
        for near in range((at - last) // RUN * RUN, at - first + 1, RUN):  # distances from the anchor back to the start
            a, b = max(at - near - RUN + 1, first), min(at - near, last)
            core = xxhash.xxh3_64_intdigest(data[at - near:at - near - RUN + 1 + length], near)
            yield a, b, core - 2**63, xxhash.xxh3_128_digest(data[a:b + length], (at - a) * length + at - b)


def covered(starts: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges that the windows starting in the given ranges cover."""
    spans: list[tuple[int, int]] = []
    for a, b in sorted(starts):
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], b + length))
        else:
            spans.append((a, b + length))
    return spans


def find_repeated(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``removed``, the byte ranges that go.

    Strings are compared on the whole input and never reach over the end of a
    text.  A null text counts as empty.  Rows are texts of their own, also
    when they repeat: two equal texts of ``length`` bytes or more lose all.
    """
    def first_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                data = text.encode()
                grams, counts = np.unique(anchors(data, length)[0], return_counts=True)
                rows.append((doc_id, hashlib.sha256(data).digest(), len(data), grams.view(np.int64),
                             grams[counts > 1].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "digest", "n_bytes", "grams", "again"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    signed = stored(texts.mapInPandas(
        first_buckets, "doc_id long, digest binary, n_bytes long, grams array<long>, again array<long>"), "repeats-first")

    # Equal texts are one from here on. Buckets with two positions, in one text or in several, go on.
    one = stored(signed.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.first("grams").alias("grams"),
                                              F.first("again").alias("again"))
                 .withColumn("text_no", F.monotonically_increasing_id()), "repeats-texts")
    each = one.select("text_no", F.explode("grams").alias("gram"))
    shared = each.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    wanted = each.join(shared, "gram").select("text_no", "gram").union(one.select("text_no", F.explode("again")))
    wanted = wanted.groupBy("text_no").agg(F.collect_set("gram").alias("grams"))
    wanted = stored(one.select("text_no", "digest").join(wanted, "text_no"), "repeats-wanted")
    by_digest = texts.select(F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    suspects = stored(only_keys(by_digest, wanted, "digest").dropDuplicates(["digest"]).join(wanted, "digest")
                      .select("text_no", "text", "grams"), "repeats-suspects")

    def second_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_no, text, grams in zip(batch["text_no"], batch["text"], batch["grams"]):
                found = list(runs(text.encode(), set(grams.view(np.uint64).tolist()), length))
                yield pd.DataFrame(found, columns=["first", "last", "core", "run"]).assign(text_no=text_no)

    refined = stored(suspects.mapInPandas(
        second_buckets, "text_no long, first long, last long, core long, run binary"), "repeats-runs")
    distinct = stored(refined.groupBy("core", "run").agg(F.count(F.lit(1)).alias("n"), F.min(
        F.struct("text_no", "first", "last")).alias("at")), "repeats-distinct")
    equal = refined.join(distinct.where("n > 1"), ["core", "run"], "left_semi").select("text_no", "first", "last")
    mixed = distinct.groupBy("core").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1")
    edges = distinct.join(mixed, "core", "left_semi").groupBy("at.text_no").agg(
        F.collect_list(F.struct("at.first", "at.last")).alias("runs"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_no, text, some in zip(batch["text_no"], batch["text"], batch["runs"]):
                data = text.encode()
                starts = sorted({i for r in some for i in range(r["first"], r["last"] + 1)})
                yield pd.DataFrame({"text_no": text_no, "first": starts,
                                    "window": [xxhash.xxh3_128_digest(data[i:i + length]) for i in starts]})

    last = stored(suspects.select("text_no", "text").join(edges, "text_no").mapInPandas(
        windows, "text_no long, first long, window binary"), "repeats-windows")
    single = last.join(last.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "window", "left_semi")
    starts = equal.union(single.select("text_no", "first", F.col("first").alias("last"))).groupBy("text_no").agg(
        F.collect_list(F.struct("first", "last")).alias("starts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text_no, text, some in zip(batch["text_no"], batch["text"], batch["starts"]):
                data, kept, at = text.encode(), hashlib.sha256(), 0
                spans = covered([(s["first"], s["last"]) for s in some], length)
                for a, b in spans:
                    kept.update(data[at:a])
                    at = b
                kept.update(data[at:])
                rows.append((text_no, spans, kept.hexdigest()))
            yield pd.DataFrame([(n, [{"start": a, "end": b} for a, b in s], k) for n, s, k in rows],
                               columns=["text_no", "removed", "kept_sha256"])

    removed = suspects.select("text_no", "text").join(starts, "text_no").mapInPandas(
        cut, "text_no long, removed array<struct<start: long, end: long>>, kept_sha256 string")
    described = one.select("digest", "copies", "text_no").join(removed, "text_no", "left")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    spans = F.when(whole, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))).otherwise(
        F.coalesce("removed", F.array().cast("array<struct<start: bigint, end: bigint>>")))
    return (signed.select("doc_id", "digest", "n_bytes").join(described, "digest")
            .withColumn("removed", spans)
            .select("doc_id", "n_bytes",
                    F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
                    F.size("removed").cast("long").alias("n_spans"),
                    F.when(whole, F.sha2(F.lit(""), 256)).otherwise(
                        F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"), "removed"))


def repeated_text_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each document loses when repeated passages of 400 bytes or more go."""
    return find_repeated(read_documents(spark, input_dir))
