"""Find credentials in texts: known formats, and high-entropy strings.

Known formats are patterns: assignments to credential-like names, cloud
access keys and long hexadecimal strings.  Unknown ones are found by
entropy: inside each long unbroken string a window slides over the
characters of one character class, its Shannon entropy kept up to date from
the counts of the character that enters and the one that leaves.  What the
allow-list explains (identifiers, alphabets, placeholders, words with numbers)
is left alone, but never hides a key beside it.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.llm.common import read_documents, text_of
from alfalake.llm.spans import find_spans, labelled, spans_text

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"


WINDOW = 16


@dataclass(frozen=True)
class CharacterClass:
    """Strings of ``alphabet`` are suspicious when a window has ``share`` of the entropy that random ones have."""

    name: str
    alphabet: str
    share: float = 0.88

    def bits(self, window: int) -> float:
        """Entropy per character from which a window of this length is suspicious."""
        p = 1 / len(self.alphabet)
        repeats = sum(math.comb(window, c) * p**c * (1 - p)**(window - c) * c * math.log2(c) for c in range(2, window + 1))
        return self.share * (math.log2(window) - repeats * len(self.alphabet) / window)


DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass("entropy_hex", DIGITS + "ABCDEF"),
    CharacterClass("entropy_base64", DIGITS + UPPER + LOWER + "+/_-"),
)

#: Letters and digits without a gap are harmless when they hold one of these.
ALLOWED = ("example", "placeholder", "changeme", "yourkey", "yourtoken", "yoursecret", "abcdefghij", "0123456789", "qwertyuiop")
UUID = r"(?i)(?<![0-9a-z])[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![0-9a-z])"
#: Names, paths and dates consist of such parts alone; random strings have single letters between others.
PLAIN_PART = r"[A-Z]?[a-z]{2,}+|By|Id|In|Is|Of|On|Or|To|[A-Z]{2,}+|v?[0-9]++|[+/_-]"


def without_allowed(run: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """The string with a space for each character that the allow-list explains, so that positions stay."""
    run = F.regexp_replace(run, UUID, " " * 36)
    if not allowed:
        return run
    part = "[A-Za-z0-9]"
    starts = rf"(?<!{part})(?={part}*?(?i:{'|'.join(re.escape(w) for w in allowed)}))"
    return F.regexp_replace(run, rf"(?:(?!^)\G|{starts}){part}", " ")


def _peak(chars: Column, alphabet: str, window: int, bits: float) -> Column:
    """struct<first, last> of the windows with enough entropy (start of the first, end of the last), -1 if none.

    With counts c of the w characters in a window, the entropy is
    log2(w) - sum(c * log2(c)) / w.  One step of the window changes two
    counts, so only two terms of the sum are exchanged.
    """
    terms = F.array(*[F.lit(float(c * math.log2(c)) if c else 0.0) for c in range(window + 2)])
    limit = (math.log2(window) - bits) * window + 1e-9
    zero = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                    F.lit(0).alias("at"), F.lit(-1).alias("first"), F.lit(-1).alias("last"))

    def step(s: Column, c: Column) -> Column:
        # c["new"] and c["old"] are places in the alphabet; old is 0 while the first window fills.
        n_new = F.get(s["counts"], c["new"] - 1)
        same = c["new"] == c["old"]
        n_old = F.when(c["old"] > 0, F.get(s["counts"], c["old"] - 1)).otherwise(F.lit(0))
        total = F.when(same, s["total"]).otherwise(
            s["total"] + F.get(terms, n_new + 1) - F.get(terms, n_new)
            + F.when(c["old"] > 0, F.get(terms, n_old - 1) - F.get(terms, n_old)).otherwise(F.lit(0.0)))
        counts = F.when(same, s["counts"]).otherwise(F.transform(
            s["counts"], lambda n, i: n + (i == c["new"] - 1).cast("int") - (i == c["old"] - 1).cast("int")))
        at = s["at"] + 1
        hot = (at >= window) & (total <= limit)
        return F.struct(counts.alias("counts"), total.alias("total"), at.alias("at"),
                        F.when(hot & (s["first"] < 0), at - window).otherwise(s["first"]).alias("first"),
                        F.when(hot, at).otherwise(s["last"]).alias("last"))

    return F.aggregate(chars, zero, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def high_entropy_spans(text: Column, kind: CharacterClass, allowed: tuple[str, ...] = ALLOWED,
                       window: int = WINDOW) -> Column:
    """Spans of the high-entropy part of each unbroken string of one character class."""
    inside = "".join("\\" + c if c in "+/-" else c for c in kind.alphabet)
    unbroken = f"[{inside}]{{{window},}}"

    def parts(run: Column) -> Column:
        return F.transform(find_spans(without_allowed(run["value"], allowed), unbroken), lambda s: F.struct(
            (run["start"] + s["start"]).alias("start"), s["value"].alias("value")))

    strange = F.filter(F.flatten(F.transform(find_spans(text, unbroken), parts)),
                       lambda s: F.regexp_replace(s["value"], PLAIN_PART, "") != "")

    def measured(s: Column) -> Column:
        places = F.transform(F.split(s["value"], ""), lambda c: F.instr(F.lit(kind.alphabet), c))
        steps = F.transform(F.arrays_zip(places.alias("new"), F.concat(
            F.array_repeat(F.lit(0), window), places).alias("old")), lambda z: z)
        return F.struct(s["start"].alias("start"), _peak(F.filter(steps, lambda z: z["new"] > 0), kind.alphabet,
                                                         window, kind.bits(window)).alias("peak"))

    hot = F.filter(F.transform(strange, measured), lambda s: s["peak"]["first"] >= 0)
    return F.transform(hot, lambda s: F.struct((s["start"] + s["peak"]["first"]).alias("start"),
                                               (s["start"] + s["peak"]["last"]).alias("end")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Per row: id, text and the arrays ``assign``, ``access``, ``hex`` and ``entropy`` of found spans.

    A null text counts as empty and has no spans.  An entropy span that
    touches a span of a known format is left out, as that one covers the
    same secret.  Rows are independent: repeated rows repeat their result.
    """
    rows = docs.select(F.col(id_col), text_of(text_col).alias("text"))
    known = rows.withColumns({
        "assign": F.filter(find_spans(F.col("text"), ASSIGNMENT),
                           lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 12),
        "access": find_spans(F.col("text"), ACCESS_KEY),
        "hex": find_spans(F.col("text"), HEX),
    })
    found = known.withColumns({k.name: high_entropy_spans(F.col("text"), k, allowed) for k in classes})
    base = labelled({k: F.col(k) for k in ("assign", "access", "hex")})
    extra = labelled({k.name: F.col(k.name) for k in classes})
    found = found.select(id_col, "text", "assign", "access", "hex", base.alias("base"), extra.alias("extra"))
    return found.withColumn("entropy", F.when(F.size("extra") == 0, F.col("extra")).otherwise(
        F.filter("extra", lambda e: ~F.exists("base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"])))))


def secrets_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Secrets in the documents table: counts by known format, a digest of their places, and all spans."""
    found = find_secrets(read_documents(spark, input_dir))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(spans_text(F.array_sort("base")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("base", F.transform("entropy", lambda s: F.struct(
            s["start"].alias("start"), (s["kind_no"] + 3).alias("kind_no"), s["end"].alias("end"),
            s["kind"].alias("kind")))))).alias("spans"))
