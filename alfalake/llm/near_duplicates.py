"""Near-duplicate documents: Jaccard similarity of their word n-grams.

1. Texts with the same set of n-grams are one class; the rest works on classes.
2. Classes that agree in a band of MinHash values are candidates.
3. Candidates are compared by more and more MinHash values. After each batch,
   the pairs whose similarity, given the matches so far, reaches the threshold
   with a probability below a tolerance are dropped.
4. The n-gram sets of the remaining pairs are compared exactly.

Pairs stay inside the task that compares them: it returns, per class, the number
of links and one path to its group, so a large group of near copies doesn't turn
into a table of all its pairs.  Large candidate buckets are compared in blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.llm.common import numbered, only_keys, read_documents, stored, text_of
from alfalake.llm.components import connected_components

WORDS, THRESHOLD = 5, 0.8
#: With 18 bands of 3 values, a pair at similarity 0.8 shares no band in one case of 400,000.
BANDS, ROWS = 18, 3
HASHES, STEP, TOLERANCE = 128, 32, 1e-6
#: Most classes and most n-grams of a block; two blocks are compared at a time.
BLOCK_CLASSES, BLOCK_NGRAMS = 1024, 2_000_000

_WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngrams(text: str, n: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of lower-cased words; a shorter text is one n-gram."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, _WORD.findall(text.lower())), np.uint64)
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * _ODD + words[k:len(words) - width + 1 + k]
    return np.unique(_mix(total))


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(grams: np.ndarray, first: int, last: int) -> np.ndarray:
    values = np.empty(last - first, np.uint64)
    for i, m in enumerate(_multipliers()[first:last]):
        x = grams * m
        values[i] = (x ^ (x >> np.uint64(29))).min()
    return values


def bands(values: np.ndarray) -> np.ndarray:
    """One hash per band of the first BANDS * ROWS values."""
    v = values[..., :BANDS * ROWS].reshape(*values.shape[:-1], BANDS, ROWS)
    total = np.zeros(v.shape[:-1], np.uint64)
    for k in range(ROWS):
        total = _mix(total * _ODD + v[..., k])
    return total.view(np.int64)


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """Per number of compared values, the fewest matches with which a pair stays.

    With a uniform prior, m matches in n give the similarity s a density in
    proportion to s^m (1-s)^(n-m).
    """
    s = (np.arange(4000) + 0.5) / 4000
    least = {}
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            density = np.exp(log - log.max())
            if density[s >= threshold].sum() / density.sum() >= tolerance:
                break
        least[n] = m
    return least


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """Per row: doc_id, grams_digest, n_grams and bands; a document without a word has only its id and no n-grams."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = ngrams(text, n)
                if not len(grams):
                    rows.append((doc_id, None, 0, None))
                else:
                    rows.append((doc_id, xxhash.xxh3_128_digest(grams.tobytes()), len(grams),
                                 bands(minhashes(grams, 0, BANDS * ROWS))))
            yield pd.DataFrame(rows, columns=["doc_id", "grams_digest", "n_grams", "bands"])

    return docs.mapInPandas(sign, "doc_id long, grams_digest binary, n_grams long, bands array<long>")


def compare_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare the classes of one bucket, or those of two of its blocks with each other.

    Returns for each linked class: node, n_links (documents in linked
    classes) and root, the smallest class it is connected to here.  A pair
    that also shares an earlier band is left to that band's bucket.
    """
    rows = rows.sort_values("rep", ignore_index=True)
    node, size, block = rows["rep"].to_numpy(), rows["size"].to_numpy(), rows["block"].to_numpy()
    band, across = int(rows["band"].iloc[0]), rows["block_a"].iloc[0] != rows["block_b"].iloc[0]
    grams = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
    length = np.array([len(g) for g in grams])
    values = np.stack([minhashes(g, 0, HASHES) for g in grams])
    banded, least = bands(values), least_matches(threshold)
    distinct, ids = np.unique(np.concatenate(grams), return_inverse=True)
    ids = np.split(ids, np.cumsum(length)[:-1])
    marked = np.zeros(len(distinct), bool)
    links, root = np.zeros(len(node), np.int64), np.arange(len(node))
    for i in range(len(node) - 1):
        j = np.arange(i + 1, len(node))
        if across:
            j = j[block[j] != block[i]]
        j = j[~(banded[j, :band] == banded[i, :band]).any(1)]
        matches = np.zeros(len(j), np.int64)
        for n, enough in least.items():
            matches += (values[j, n - STEP:n] == values[i, n - STEP:n]).sum(1)
            j, matches = j[matches >= enough], matches[matches >= enough]
        if not len(j):
            continue
        marked[ids[i]] = True
        common = np.add.reduceat(marked[np.concatenate([ids[k] for k in j])].astype(np.int64),
                                 np.cumsum(length[j]) - length[j])
        marked[ids[i]] = False
        j = j[common >= threshold * (length[i] + length[j] - common) - 1e-9]
        if len(j):
            links[i] += size[j].sum()
            links[j] += size[i]
            joined = np.unique(root[np.append(j, i)])
            root[np.isin(root, joined)] = joined[0]
    linked = links > 0
    return pd.DataFrame({"node": node[linked], "n_links": links[linked], "root": node[root[linked]]})


def find_near_duplicates(docs: DataFrame, n: int = WORDS, threshold: float = THRESHOLD, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per row: doc_id, class_id, n_links, copy_of.

    ``class_id`` is the smallest id among the documents that links connect,
    ``n_links`` the number of other documents at the threshold or above, and
    ``copy_of`` the smallest id with the same n-grams.  Documents without a
    word, and rows without an id, are on their own.  Rows that repeat an id
    count as documents of their own.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    every = stored(signatures(known, n), "near-signatures")
    signed = every.where("n_grams > 0")
    classes = stored(signed.groupBy("grams_digest").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("size")),
                     "near-classes")

    banded = (signed.join(classes, (signed["grams_digest"] == classes["grams_digest"]) & (F.col("doc_id") == F.col("rep")))
              .select("rep", "size", "n_grams", F.posexplode("bands").alias("band", "key")).distinct())
    # Buckets with the same members, the usual case for small groups, are compared once: in the first band.
    members = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("rep")).alias("x"),
               F.bit_xor(F.xxhash64(F.col("rep"), F.lit(1))).alias("y"), F.sum("n_grams").alias("total")]
    buckets = (banded.groupBy("band", "key").agg(*members).where("n > 1")
               .groupBy("n", "x", "y", "total").agg(F.min(F.struct("band", "key")).alias("b"))
               .select("b.band", "b.key", F.greatest(F.ceil(F.col("n") / BLOCK_CLASSES),
                                                     F.ceil(F.col("total") / BLOCK_NGRAMS)).alias("blocks")))
    placed = stored(banded.join(buckets, ["band", "key"])
                    .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks"))), "near-candidates")

    def grams_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"rep": batch["doc_id"], "grams": [ngrams(t, n).tobytes() for t in batch["text"]]})

    candidates = placed.select(F.col("rep").alias("doc_id")).distinct()
    grams = only_keys(known, candidates, "doc_id").dropDuplicates(["doc_id"]).mapInPandas(grams_of, "rep long, grams binary")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = placed.withColumn("other", other).select(
        "band", "key", "rep", "size", "block", F.least("block", "other").alias("block_a"),
        F.greatest("block", "other").alias("block_b"))
    found = stored(pairs.join(grams, "rep").groupBy("band", "key", "block_a", "block_b").applyInPandas(
        lambda rows: compare_block(rows, threshold), "node long, n_links long, root long"), "near-links")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("links"))
    described = (classes.join(links, F.col("rep") == F.col("node"), "left").drop("node")
                 .join(groups, F.col("rep") == F.col("node"), "left")
                 .select("grams_digest", "rep", F.coalesce("component", "rep").alias("class_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    with_words = signed.select("doc_id", "grams_digest").join(described, "grams_digest").select(
        "doc_id", "class_id", "n_links", F.col("rep").alias("copy_of"))
    alone = every.where("n_grams = 0").select("doc_id").union(texts.where("doc_id IS NULL").select("doc_id"))
    no_words = alone.select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("copy_of"))
    return with_words.unionByName(no_words)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group stays, the one with the smallest id; columns stay as they are.

    Rows are compared one by one, also when ids are missing, repeated or
    shared by different texts.
    """
    rows = numbered(docs, "__row")
    linked = (find_near_duplicates(rows, id_col="__row", text_col=text_col).where("n_links > 0")
              .select(F.col("doc_id").alias("__row"), "class_id"))
    members = stored(rows.select("__row", F.col(id_col).alias("id")).join(linked, "__row"), "near-members")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "__row"))
    kept = members.groupBy("class_id").agg(first.alias("first")).select(F.col("first.__row").alias("__row"))
    # Once stored, the numbers have a known size: while they are few, the documents needn't be moved for the join.
    dropped = stored(members.join(kept, "__row", "left_anti").select("__row"), "dropped-near-copies")
    return rows.join(dropped, "__row", "left_anti").select(docs.columns)


def near_duplicates_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every document its group of near duplicates and the number of its links."""
    return find_near_duplicates(read_documents(spark, input_dir))
