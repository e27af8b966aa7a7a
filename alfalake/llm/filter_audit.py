"""How text filters overlap: what each removes, in every order of applying them.

The corpus becomes a sparse matrix of documents by words.  Blocks of
documents are encoded with the words they hold themselves; one shuffle of
these words gives each a number that is the same in the whole corpus; and the
rows of each block then hold (word number, count), compressed by row.  Sums and
numbers of entries of the rows answer the filters on words:

* A: fewer than 50 words
* B: distinct words are under 65% of the words
* C: capital letters A-Z are over 5% of the characters
* D: holds one of ``#$%&*|``
* E: equals the text of a document with a smaller id

Every order of the filters follows from how many documents fail each set of them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.llm.common import read_documents, stored, text_of

FILTERS = "ABCDE"
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bytes of text in one block of the matrix, unless a single document is longer.
BLOCK_BYTES = 8_000_000
#: Words fall into this many slices by hash; each slice numbers its words by itself.
WORD_SLICES = 1 << 12

DOCUMENT = "doc_id long, part string, n_bytes long, n_chars long, n_capitals long, symbols boolean, digest binary"
DOCUMENT_FIELDS = [field.split()[0] for field in DOCUMENT.split(", ")]


def encode_block(texts: list[bytes]) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]:
    """The block's words by slice, and its rows compressed: where each row ends, places of its words, and their counts."""
    place: defaultdict[bytes, int] = defaultdict()
    place.default_factory = place.__len__  # an unseen word gets the next place
    rows = []
    for text in texts:
        words = text.split()  # bytes are split at space, tab, line feed, vertical tab, form feed and carriage return
        rows.append(np.fromiter(map(place.__getitem__, words), np.int64, len(words)))
    words = list(place)
    slice_of = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_SLICES
    order = np.argsort(slice_of, kind="stable")  # words change places, so that those of one slice are neighbours
    moved = np.empty(len(words), np.int64)
    moved[order] = np.arange(len(words))
    slices, starts = np.unique(slice_of[order], return_index=True)
    sliced = [{"slice": int(s), "words": b"\n".join([words[i] for i in part])}
              for s, part in zip(slices, np.split(order, starts[1:]))]

    at = np.sort(np.concatenate([moved[row] | (no << 32) for no, row in enumerate(rows)]))
    first = np.flatnonzero(np.diff(at, prepend=-1))
    entries, counts = at[first], np.diff(first, append=len(at))
    ends = np.searchsorted(entries >> 32, np.arange(len(texts)), "right")
    return sliced, ends, entries & 0xFFFFFFFF, counts


def number_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers for the words of each slice in order of appearance; rows come sorted by slice and block."""
    current, number = None, defaultdict()
    for batch in batches:
        numbers = []
        for slice_no, words in zip(batch["slice"], batch["words"]):
            if slice_no != current:
                current, number = slice_no, defaultdict()
                number.default_factory = number.__len__
            numbers.append([number[w] for w in words.split(b"\n")])
        yield pd.DataFrame({"block": batch["block"], "slice": batch["slice"], "numbers": numbers})


def number_entries(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
    """The rows of one block, with the numbers of its words in the whole corpus in place of those in the block."""
    words = words.sort_values("slice")
    lengths = words["numbers"].map(len).to_numpy(np.int64)
    number_of = np.concatenate([np.empty(0, np.int64), *words["numbers"]]) + np.repeat(words["slice"].to_numpy(np.int64) << 32, lengths)
    ends = rows["places"].map(len).cumsum()
    terms = number_of[np.concatenate([np.empty(0, np.int64), *rows["places"]])]
    return rows.drop(columns="places").assign(terms=np.split(terms, ends[:-1]), doc_id=rows["doc_id"].astype("Int64"))


def term_matrix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The document-term matrix, compressed by row.

    Per strip of the matrix: ``documents`` (what is known of each, in order), ``ends``
    (where each row ends in the entries), ``terms`` (word numbers) and ``counts``.
    A null text has no words.  Equal words have the same number in all strips.
    A strip is one document: Spark's readers and Python workers take thousands
    of rows at a time, which for whole blocks would be all that a task has.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [t.encode() for t in batch["text"]]
            block_of = np.cumsum([len(t) for t in texts]) // block_bytes
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(block_of)) + 1):
                some = [texts[i] for i in rows]
                words, ends, places, counts = encode_block(some)
                yield pd.DataFrame({
                    "block": block, "doc_id": batch["doc_id"].iloc[rows].astype("Int64").array, "part": batch["part"].iloc[rows].array,
                    "n_bytes": [len(t) for t in some], "n_chars": [len(t) for t in batch["text"].iloc[rows]],
                    "n_capitals": [len(t) - len(t.translate(None, CAPITALS)) for t in some],
                    "symbols": [bool(SYMBOLS.search(t)) for t in some], "digest": [hashlib.sha256(t).digest() for t in some],
                    "places": np.split(places, ends[:-1]), "counts": np.split(counts, ends[:-1]),
                    "words": [words] + [None] * (len(some) - 1)})  # the first row has the words of the block
                block += 1

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       text_of(text_col).alias("text"))
    # Stored, so that a block keeps its number and its order of words in every later use.
    local = stored(rows.mapInPandas(blocks, f"block long, {DOCUMENT}, places array<int>, counts array<int>, "
                                            "words array<struct<slice: int, words: binary>>"), "encoded-blocks")
    sliced = local.select("block", F.inline("words")).repartition("slice").sortWithinPartitions("slice", "block")
    known = sliced.mapInPandas(number_words, "block long, slice int, numbers array<int>")
    matrix = local.drop("words").groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        number_entries, f"block long, {DOCUMENT}, counts array<int>, terms array<long>")
    return matrix.select("block", F.array(F.struct(*DOCUMENT_FIELDS)).alias("documents"), F.array(F.size("terms")).alias("ends"),
                         "terms", "counts")


def matrix_rows(matrix: DataFrame) -> DataFrame:
    """Per document: what is known of it, its words and its distinct words."""
    def sums(document: Column, no: Column) -> Column:
        start = F.coalesce(F.get("ends", no - 1), F.lit(0))
        n = F.get("ends", no) - start
        n_words = F.aggregate(F.slice("counts", start + 1, n), F.lit(0).cast("long"), lambda total, count: total + count)
        return F.struct(*[document[f].alias(f) for f in DOCUMENT_FIELDS], n_words.alias("n_words"), n.cast("long").alias("n_distinct"))

    return matrix.select(F.inline(F.transform("documents", sums)))


def failed_filters(rows: DataFrame) -> DataFrame:
    """Per document: doc_id, part and ``failed``, in which bit k stands for the k-th filter.

    Copies are joined on text and id together, so that a text with many copies is spread over all tasks.
    """
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    failures: dict[str, Column] = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"),
        "D": F.col("symbols"),
        "E": F.col("is_first").isNull() & F.col("doc_id").isNotNull(),
    }
    failed = sum((failures[f].cast("int") * (1 << k) for k, f in enumerate(FILTERS)), F.lit(0))
    return rows.join(firsts, ["digest", "doc_id"], "left").select("doc_id", "part", failed.alias("failed"))


def every_order(counts: dict[int, tuple[int, int, int]]) -> pd.DataFrame:
    """What each step of each order does, from the documents, good ones and toxic ones for each set of failed filters."""
    n = np.zeros((1 << len(FILTERS), 3), np.int64)
    for failed, row in counts.items():
        n[failed] = row
    sets = np.arange(len(n))
    orders, size = list(permutations(range(len(FILTERS)))), np.array([max(1, bin(s).count("1")) for s in sets])
    rows = []
    for order in orders:
        before = 0
        for step, k in enumerate(order, 1):
            own, earlier = sets & (1 << k) > 0, sets & before > 0
            removed = n[own & ~earlier].sum(0)
            before |= 1 << k
            # In all orders together, each filter that a document fails comes first among them equally often.
            rows.append(("".join(FILTERS[i] for i in order), step, n[sets & before == 0, 0].sum(), removed[0],
                         n[own & earlier, 0].sum(), n[1 << k, 0], removed[1], removed[2],
                         (n[own, 0] * (len(orders) // size[own])).sum()))
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step does to the part's documents.

    ``labels`` marks documents as good (quality 1) and toxic (toxic 1).  Documents without an id have no labels.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"))
    counts = failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))  # at most 32

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, sets in zip(batch["part"], batch["sets"]):
                out = every_order({s["failed"]: (s["n"], s["good"], s["toxic"]) for s in sets})
                out.insert(0, "part", part)
                yield out

    return parts.mapInPandas(steps, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                    "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filters_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five filters on the documents table, per source."""
    rows = stored(matrix_rows(term_matrix(read_documents(spark, input_dir))), "matrix-rows")
    return audit(failed_filters(rows), spark.read.parquet(f"{input_dir.rstrip('/')}/labels.parquet"))
