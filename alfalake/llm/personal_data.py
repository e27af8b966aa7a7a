"""Find personal data, and the words that give it away.

Emails, IP addresses, payment cards and phone numbers are found by their
form.  Hiding them may not be enough: a name that the corpus only ever shows
with one address reveals it.  So the corpus is searched for words that share
their documents with an item.  With IC(c) = -log2 p(c), the information in meeting
item c at all, and PMI(c, t) = log2(p(c, t) / (p(c) p(t))), the part of it
that word t gives, a word discloses PMI / IC of the item: 1 when the item is
in every document with the word.  Words above one threshold are to be removed, those
above a lower one to be generalised, in the documents that hold the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.llm.common import key_bucket, only_keys, read_documents, stored, text_of
from alfalake.llm.spans import find_spans, labelled, spans_text

# A search may start at the end of the last match, or where a run of the first part's characters begins.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"\p{L}[\p{L}\p{N}'-]*+"

KINDS = ("email", "ip", "card", "phone")

#: Different texts in which a word must be seen with an item before it counts as evidence.
MIN_TEXTS = 3
GENERALISE_AT, REMOVE_AT = 0.85, 0.97


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _is_card(span: Column) -> Column:
    return F.when(F.length(_digits(span)).between(13, 19), F.call_function("luhn_check", _digits(span))).otherwise(F.lit(False))


def item_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind: leftmost matches that pass the kind's test."""
    return {
        "email": find_spans(text, EMAIL),
        "ip": F.filter(find_spans(text, IP), lambda s: s["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        "card": F.filter(find_spans(text, CARD), _is_card),
        "phone": F.filter(find_spans(text, PHONE), lambda s: F.length(_digits(s)).between(9, 15)),
    }


def _words(text: Column) -> Column:
    """The different words of a text in lower case, without those inside emails."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.regexp_replace(text, EMAIL, " ")), F.lit(WORD), F.lit(0)))


def _with_sets(pairs: DataFrame, name: str, min_texts: int) -> DataFrame:
    """Per ``name``: the documents it is in, as their number and two hashes, if these hold ``min_texts`` different texts.

    Items, or words, with equal sets behave alike and are looked at together.
    """
    documents = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"),
                         F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
    return (pairs.groupBy(name).agg(documents.alias("documents"), F.countDistinct("text_key").alias("n_texts"))
            .where(F.col("n_texts") >= min_texts).drop("n_texts"))


def disclosing_words(items: DataFrame, docs: DataFrame, min_texts: int = MIN_TEXTS,
                     generalise_at: float = GENERALISE_AT) -> DataFrame:
    """Words that disclose an item of their document: doc_id, word, disclosed (the most for any of its items).

    A word and an item meet when one document holds both, however far apart,
    and count once for it.  Equal texts are no new evidence, so they must
    meet in ``min_texts`` different ones.
    """
    same = F.transform("found", lambda value: F.lower(F.regexp_replace(value, "[\\x20()-]", "")))
    mentions = stored(items.where("doc_id IS NOT NULL").select("doc_id", "text_key", F.explode(same).alias("item"))
                      .groupBy("doc_id", "item").agg(F.min("text_key").alias("text_key")), "items-of-documents")
    item_sets = _with_sets(mentions, "item", min_texts)
    held = stored(mentions.join(item_sets, "item").select("doc_id", "text_key", F.col("documents").alias("item_in")).distinct(),
                  "repeated-items")
    n_docs, most = items.count(), held.agg(F.max("item_in.n")).first()[0] or 0

    # A word in more documents than this discloses no item, as at most ``most`` of them hold the item.
    limit = most * (n_docs / max(most, 1)) ** (1 - generalise_at) + 1e-6
    n_word = stored(docs.where("doc_id IS NOT NULL").select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
                    .where(F.col("n_word").between(min_texts, limit)), "rare-words")
    buckets = n_word.select(key_bucket("word").alias("bucket")).distinct()
    near = (only_keys(docs, held, "doc_id").select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(_words(F.col("text"))).alias("word"))
            .join(F.broadcast(buckets), key_bucket("word") == F.col("bucket"), "left_semi")
            .groupBy("doc_id", "word").agg(F.min("text_key").alias("text_key")))
    near = stored(near, "words-of-documents")
    word_sets = _with_sets(near, "word", min_texts).join(n_word, "word")
    placed = stored(near.join(word_sets, "word").select(
        "doc_id", "word", F.struct("documents", "n_word").alias("word_in")), "rare-words-of-documents")

    both = (held.join(placed.select("doc_id", "word_in").distinct(), "doc_id").groupBy("item_in", "word_in")
            .agg(F.count(F.lit(1)).alias("n_both"), F.countDistinct("text_key").alias("n_texts")).where(F.col("n_texts") >= min_texts))
    information = F.greatest(F.log2(F.lit(n_docs) / F.col("item_in.n")), F.lit(1e-9))
    disclosed = 1 + F.log2(F.col("n_both") / F.col("word_in.n_word")) / information
    telling = both.select("item_in", "word_in", disclosed.alias("disclosed")).where(F.col("disclosed") >= generalise_at)
    most_told = held.join(telling, "item_in").groupBy("doc_id", "word_in").agg(F.max("disclosed").alias("disclosed"))
    return placed.join(most_told, ["doc_id", "word_in"]).select("doc_id", "word", "disclosed")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_texts: int = MIN_TEXTS, generalise_at: float = GENERALISE_AT,
                       remove_at: float = REMOVE_AT) -> DataFrame:
    """Per row: doc_id, the labelled spans ``base`` and those of disclosing words, ``words``.

    Null texts count as empty.  Rows that share an id share the words to hide;
    rows without an id have none.  Word spans are of kind ``word_generalise``
    or ``word_remove``, listed in this order.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    spans = texts.withColumns(item_spans(F.col("text")))
    everything = F.concat(*[F.col(k) for k in KINDS])
    items = stored(spans.select("doc_id", F.xxhash64("text").alias("text_key"), labelled({k: F.col(k) for k in KINDS}).alias("base"),
                                F.array_distinct(F.transform(everything, lambda s: s["value"])).alias("found")), "personal-data")

    to_hide = stored(disclosing_words(items, texts, min_texts, generalise_at).groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "disclosed"))).alias("hide")), "words-to-hide")

    def in_text(s: Column) -> Column:
        kind = F.when(F.col("hide")[F.lower(s["value"])] >= remove_at, "word_remove").otherwise("word_generalise")
        return F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("kind_no"), s["end"].alias("end"),
                        kind.alias("kind"))

    known = lambda s: F.map_contains_key(F.col("hide"), F.lower(s["value"]))
    hidden = (only_keys(texts, to_hide, "doc_id").distinct().join(to_hide, "doc_id")
              .select("doc_id", F.xxhash64("text").alias("text_key"), F.transform(
                  F.filter(find_spans(F.col("text"), WORD), known), in_text).alias("words"))
              .withColumn("words", F.concat(F.filter("words", lambda s: s["kind"] == "word_generalise"),
                                            F.filter("words", lambda s: s["kind"] == "word_remove"))))
    return (items.select("doc_id", "text_key", "base").join(hidden, ["doc_id", "text_key"], "left")
            .select("doc_id", "base", "words"))


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Personal data in the documents table: counts by kind, a digest of their places, and all spans."""
    found = find_personal_data(read_documents(spark, input_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.when(F.col("words").isNull(), F.col("base")).otherwise(
                            F.concat("base", "words"))).alias("spans"))
