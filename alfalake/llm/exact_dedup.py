"""Exact de-duplication of texts with keyed state that never expires.

A structured stream reads the documents' fingerprints and keeps, in disk-backed
state, one entry per digest: the identifier of the document that stays (the
largest), the file that holds its text, and the number of copies.  New arrivals
can be streamed against the same state later.  Digests with more than one
document are hits; their full texts are compared before anything is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.llm.common import numbered, only_keys, place_in_files, read_documents, stored, text_of
from alfalake.session import job_folder

#: State on disk; without pre-allocated files, as there are many partitions with a small state each.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def fingerprints(docs: DataFrame, digest: Callable[[Column], Column], id_col: str, text_col: str,
                 row: Column) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), row.alias("row"), digest(normalised(text_of(text_col))).alias("digest"),
                       F.input_file_name().alias("content_file"))


def update_registry(spark: SparkSession, arrivals: str, registry: str, state: str, row_type: str = "long") -> None:
    """Stream the fingerprint files in ``arrivals`` that are new into the state, and write changed entries.

    ``state`` is the stream's checkpoint folder, ``row_type`` the type of the row numbers.  Each batch writes the
    entries it changed to its own folder under ``registry``, so a repeated
    batch replaces itself.
    """
    def write(entries: DataFrame, batch: int) -> None:
        entries.write.mode("overwrite").parquet(f"{registry}/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (spark.readStream.schema(f"doc_id long, row {row_type}, digest binary, content_file string").parquet(arrivals)
         .groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"),
                                F.max(F.struct("doc_id", "row", "content_file")).alias("keep"))
         .writeStream.outputMode("update").option("checkpointLocation", state)
         .trigger(availableNow=True).foreachBatch(write).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_registry(spark: SparkSession, registry: str, row_type: str = "long") -> DataFrame:
    """The newest entry of each digest: groups only grow."""
    schema = f"digest binary, group_size long, keep struct<doc_id: long, row: {row_type}, content_file: string>, batch long"
    entries = spark.read.schema(schema).parquet(registry)
    return (entries.groupBy("digest").agg(F.max(F.struct("group_size", "keep")).alias("e"))
            .select("digest", "e.group_size", F.col("e.keep.doc_id").alias("keep_id"),
                    F.col("e.keep.row").alias("keep_row"), F.col("e.keep.content_file").alias("keep_file")))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, id_col: str = "doc_id",
                text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Per row: doc_id, row, digest, keep_id, keep_file, group_size, kept.

    Null texts count as empty, and empty texts are copies of each other.
    Exactly one row of each text is ``kept``: of those with the largest id,
    the one with the largest ``row``.  That is the unique number in
    ``row_col``, or one given here.  A row without an id is kept only by a
    group in which no row has one.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "exact-dedup")
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    prints = fingerprints(docs, digest, id_col, text_col, row)
    prints.write.parquet(f"{folder}/arrivals")
    row_type = prints.schema["row"].dataType.simpleString()
    update_registry(spark, f"{folder}/arrivals", f"{folder}/registry", f"{folder}/state", row_type)
    prints = spark.read.schema(prints.schema).parquet(f"{folder}/arrivals").drop("content_file")
    entries = read_registry(spark, f"{folder}/registry", row_type)

    # Full texts of the hits, with one row per task and distinct text before the shuffle.
    texts = docs.select(F.col(id_col).alias("doc_id"), row.alias("row"), normalised(text_of(text_col)).alias("content"))
    hits = only_keys(texts.withColumn("digest", digest(F.col("content"))), entries.where("group_size > 1"), "digest")
    contents = hits.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last_id"))
    clashes = stored(contents.groupBy("digest").agg(F.count(F.lit(1)).alias("n_texts")).where("n_texts > 1")
                     .select("digest"), "digest-clashes")
    result = ["doc_id", "row", "digest", "keep_id", "keep_file", "group_size", (F.col("row") == F.col("keep_row")).alias("kept")]
    found = prints.join(entries, "digest")
    if clashes.isEmpty():
        return found.select(result)

    # Different texts with one digest: these few are grouped by the texts themselves.
    mixed = stored(texts.withColumn("digest", digest(F.col("content"))).join(clashes, "digest", "left_semi"), "digest-clashes")
    groups = mixed.groupBy("content").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))
    by_text = mixed.join(groups, "content").withColumns({
        "keep_id": F.col("keep.doc_id"), "keep_row": F.col("keep.row"), "keep_file": F.lit(None).cast("string")})
    return found.join(clashes, "digest", "left_anti").select(result).unionByName(by_text.select(result))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", from_files: bool = False) -> DataFrame:
    """One row of each text stays, with its columns as they are, whether ids are missing, repeated or shared by texts.

    Rows are told apart by a number, for which ``docs`` is stored once more.
    That isn't needed with ``from_files``, which says that ``docs`` are the
    rows of Parquet files just as they were read.
    """
    rows = docs.withColumn("__row", place_in_files(docs)) if from_files else numbered(docs, "__row")
    copies = find_copies(rows, id_col=id_col, text_col=text_col, row_col="__row").where("NOT kept")
    # Once stored, the numbers have a known size: while they are few, the documents needn't be moved for the join.
    dropped = stored(copies.select(F.col("row").alias("__row")), "dropped-copies")
    return rows.join(dropped, "__row", "left_anti").select(docs.columns)


def copies_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every document the copy that stays, itself if it is unique."""
    found = find_copies(read_documents(spark, input_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"), "keep_file")
