"""Token ids of a corpus in binary files with constant-time access by document.

The documents are sorted by id into shards.  A shard file holds, one after
another: the raw ids of its documents, their lengths and document ids, and an
index, in which a minimal perfect hash leads from a document id to a slot with
a fingerprint and the document's place.  A JSON footer says where each part
begins; the file ends with the footer's length and a mark.

Files get names of their own and count only once they are in the manifest, so
what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alfalake.llm.common import read_documents, stored, text_of
from alfalake.llm.perfect_hash import PerfectHash, fingerprints
from alfalake.llm.tokens import default_tokenizer, tokenizer
from alfalake.session import job_folder

MARK = b"TOKENIDS"
NO_ID = np.iinfo(np.int64).min  # stands for a null document id
BATCH = 500


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, for use inside tasks."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_shard(folder: str, tokenizer_path: str, end_id: int, batches: Iterator[pd.DataFrame]) -> dict | None:
    """Encode sorted documents into one new file; its manifest row, or None without documents."""
    encoder = tokenizer(tokenizer_path)
    kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 2**16 and end_id < 2**16 else "<u4"
    end = np.array([end_id], kind).tobytes()
    files, path = open_folder(folder)
    name, keys, lengths = f"{uuid.uuid4().hex}.ids", [], []
    out = None
    for batch in batches:
        for at in range(0, len(batch), BATCH):
            some = batch.iloc[at:at + BATCH]
            out = out or files.open_output_stream(f"{path}/{name}")
            keys.append(some["doc_id"].fillna(NO_ID).to_numpy(np.int64))
            for ids in encoder.encode(some["text"]):
                lengths.append(len(ids) // 4 + 1)
                out.write(np.frombuffer(ids, "<u4").astype(kind).tobytes() + end)
    if out is None:
        return None
    key, length = np.concatenate(keys), np.array(lengths, "<u4")
    distinct, first = np.unique(key, return_index=True)
    index = PerfectHash.build(distinct)
    slots = np.zeros(len(distinct), [("fingerprint", "<u4"), ("place", "<u4")])
    slots["fingerprint"][index.slots(distinct)] = fingerprints(distinct)
    slots["place"][index.slots(distinct)] = first
    parts = {"lengths": length, "keys": key.astype("<i8"), "slots": slots, "bits": np.packbits(index.bits)}
    footer = {"ids": kind, "levels": index.sizes, "n_docs": len(key), "parts": {}}
    at = int(length.sum()) * np.dtype(kind).itemsize
    for part, values in parts.items():
        footer["parts"][part] = [at, values.nbytes]
        out.write(values.tobytes())
        at += values.nbytes
    tail = json.dumps(footer).encode()
    out.write(tail + len(tail).to_bytes(8, "little") + MARK)
    out.close()
    return {"file": name, "first_id": int(key[0]), "n_docs": len(key), "n_tokens": int(length.sum(dtype=np.int64))}


class TokenFile:
    """One shard, open for reading."""

    def __init__(self, folder: str, name: str):
        files, path = open_folder(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MARK:
            raise ValueError(f"{name} is not a complete token file")
        n = int.from_bytes(tail[:8], "little")
        footer = json.loads(self.file.read_at(n, size - 16 - n))
        part = lambda name, kind: np.frombuffer(self.file.read_at(footer["parts"][name][1], footer["parts"][name][0]), kind)
        self.ids = np.dtype(footer["ids"])
        self.lengths, self.keys = part("lengths", "<u4").astype(np.int64), part("keys", "<i8")
        self.slots = part("slots", [("fingerprint", "<u4"), ("place", "<u4")])
        bits = np.unpackbits(part("bits", np.uint8), count=sum(footer["levels"])).astype(bool)
        self.index = PerfectHash(footer["levels"], bits)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place in the file of each document id, -1 for unknown ones; of repeated ids the first."""
        slot = self.index.slots(keys)
        entry = self.slots[np.maximum(slot, 0)]
        return np.where((slot >= 0) & (entry["fingerprint"] == fingerprints(keys)), entry["place"].astype(np.int64), -1)

    def read(self, place: int) -> np.ndarray:
        """The ids of the document at a place."""
        size = self.ids.itemsize
        return np.frombuffer(self.file.read_at(int(self.lengths[place]) * size, int(self.starts[place]) * size), self.ids)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the shards of ``docs`` into ``folder``, which all tasks can reach; returns the manifest.

    The manifest has a row per shard: file, first_id, n_docs, n_tokens and
    start, the number of ids in the shards before it.  A null text counts as
    empty and has only the end id.  Rows without an id come first, and rows
    with the same id follow each other.
    """
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = write_shard(folder, tokenizer_path, end_id, batches)
        if row:
            yield pd.DataFrame([row])

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    shards = stored(ordered.mapInPandas(shard, "file string, first_id long, n_docs long, n_tokens long"), "token-shards")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard, not per document
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document as the files have it: doc_id, start, n_tokens, ids_crc32."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                file = TokenFile(folder, shard.file)
                nth = np.arange(len(file.keys)) - np.searchsorted(file.keys, file.keys)  # of the rows with one id
                places = file.places(file.keys) + nth
                yield pd.DataFrame({
                    "doc_id": pd.Series(file.keys, dtype="Int64").mask(file.keys == NO_ID),
                    "start": shard.start + file.starts[places], "n_tokens": file.lengths[places],
                    "ids_crc32": [zlib.crc32(file.read(p).astype("<u4").tobytes()) for p in places]})

    return manifest.repartition(max(1, manifest.count())).mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_report(spark: SparkSession, input_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents table as token files, each document closed by id 2, and read them back."""
    folder = f"{job_folder(spark, 'token-files')}/shards"
    manifest = write_token_files(read_documents(spark, input_dir), folder, tokenizer_path or default_tokenizer(), end_id=2)
    return read_token_files(manifest, folder)
