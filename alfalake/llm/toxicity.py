"""Score texts for toxicity with a small recurrent network, trained on labelled documents.

A word enters the network by what labelled documents say about it as a whole
word and about the character sequences in it, so unseen forms of a known stem
count too.  A gated recurrent network reads a window of words in both
directions, attention weighs its states, and the weighted state gives the
window's score.  Windows overlap by half and cover the whole text, whose score
is that of its worst window.

A label says that some window of a text is toxic, not which one.  Training
therefore alternates: the present network picks each text's worst window, and
then learns from these windows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alfalake.llm.common import read_documents, text_of

WINDOW, STEP = 32, 16
#: Lengths of character sequences, in bytes of UTF-8.
GRAM_SIZES = (4, 5, 6, 7)

#: Labelled documents of each class that the model learns from. More of them only make the evidence firmer.
SAMPLE_PER_CLASS = 1500
#: Standard errors by which a word's share among toxic documents must differ from that among others.
SIGNIFICANCE = 4.0
HIDDEN, ROUNDS, PASSES, BATCH = 8, 3, 8, 128
#: Windows scored at once.
SCORED_AT_ONCE = 1024

_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str) -> str:
    """The text in lower case with a space for each ASCII sign, before and after it too; a character stands for a byte."""
    return f" {text.lower().encode().translate(_LETTERS).decode('latin-1')} "


def grams(word: str) -> list[str]:
    marked = f" {word} "
    return [marked[i:i + n] for n in GRAM_SIZES for i in range(len(marked) - n + 1)]


def evidence(texts: Iterable[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """Log odds of the strings whose share among toxic texts differs clearly from that among the others."""
    counts = Counter(), Counter()
    for strings, label in zip(texts, toxic):
        counts[int(label)].update(strings)
    n = np.bincount(toxic.astype(int), minlength=2)
    found = {}
    for string in counts[0].keys() | counts[1].keys():
        clean, bad = counts[0][string], counts[1][string]
        share = (clean + bad + 1) / (n.sum() + 2)
        error = math.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
        if abs(bad / n[1] - clean / n[0]) > SIGNIFICANCE * error:
            found[string] = math.log((bad + 0.5) / (n[1] + 1)) - math.log((clean + 0.5) / (n[0] + 1))
    return found


class Reader:
    """Turns texts into windows of rows of ``inputs``; equal inputs share a row, and row 0 says nothing.

    All telling words and sequences are looked for at once, so a text is passed once, however many there are.
    """

    def __init__(self, words: dict[str, float], sequences: dict[str, float]):
        self.rows: dict[tuple[float, ...], int] = {(0.0, 0.0, 0.0): 0}
        told: dict[str, list[float]] = {f" {w} ": [v, 0.0] for w, v in words.items()}
        for sequence, value in sequences.items():
            told.setdefault(sequence, [0.0, 0.0])[1] = value
        self.search = ahocorasick.Automaton()
        for string, values in told.items():
            self.search.add_word(string, tuple(values))
        self.search.make_automaton()

    def inputs(self) -> np.ndarray:
        return np.array(list(self.rows), np.float32) / 4

    def rows_of(self, text: str) -> np.ndarray:
        """The row of each word of a plain text."""
        at = np.frombuffer(text.encode("latin-1"), np.uint8) != 32
        starts = np.flatnonzero(at[1:] & ~at[:-1]) + 1
        ids, found = np.zeros(len(starts), np.int32), {}
        hits = list(self.search.iter(text)) if len(self.search) else []
        numbers = np.searchsorted(starts, [end for end, _ in hits], "right") - 1
        for no, (_, (word, sequence)) in zip(numbers.tolist(), hits):
            old = found.get(no, (0.0, 0.0, 0.0))
            found[no] = (word or old[0], max(sequence, old[1]), min(sequence, old[2]))
        for no, value in found.items():
            ids[no] = self.rows.setdefault(value, len(self.rows))
        return ids

    def windows(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """All windows of the texts, and the number of each text's first window. A text without words has one, too."""
        parts, firsts, n = [], [], 0
        for text in texts:
            ids = self.rows_of(plain(text))
            count = max(1, math.ceil((len(ids) - WINDOW) / STEP) + 1)
            padded = np.zeros((count - 1) * STEP + WINDOW, np.int32)
            padded[:len(ids)] = ids
            parts.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP])
            firsts.append(n)
            n += count
        return (np.concatenate(parts) if parts else np.zeros((0, WINDOW), np.int32)), np.array(firsts, int)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """A gated recurrent network in both directions with attention; ``p`` holds its parameters by name."""

    def __init__(self, n_inputs: int = 3, hidden: int = HIDDEN, seed: int = 0):
        rng, h = np.random.default_rng(seed), hidden
        self.h = h
        self.p = {f"{name}{d}": (rng.normal(0, 1 / math.sqrt(size[0]), size) if name != "b" else np.zeros(size)).astype(np.float32)
                  for d in (0, 1) for name, size in (("w", (n_inputs, 3 * h)), ("u", (h, 3 * h)), ("b", (3 * h,)))}
        self.p |= {"attention": rng.normal(0, 0.3, 2 * h).astype(np.float32),
                   "out": rng.normal(0, 0.3, 2 * h).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _read(self, gates: np.ndarray, windows: np.ndarray, d: int, trace: list | None) -> np.ndarray:
        """States after each word of the windows, in direction ``d``: words, windows, hidden."""
        h, u = self.h, self.p[f"u{d}"]
        state, states = np.zeros((len(windows), h), np.float32), np.empty((windows.shape[1], len(windows), h), np.float32)
        for t in range(windows.shape[1])[::-1 if d else 1]:
            x, past = gates[windows[:, t]], state @ u
            both = sigmoid(x[:, :2 * h] + past[:, :2 * h])
            keep, reset = both[:, :h], both[:, h:]
            new = np.tanh(x[:, 2 * h:] + reset * past[:, 2 * h:])
            if trace is not None:
                trace.append((t, state, keep, reset, new, past[:, 2 * h:]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def scores(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """The log odds of each window. Windows whose words all say nothing are equal, and read once."""
        gates = [inputs @ self.p[f"w{d}"] + self.p[f"b{d}"] for d in (0, 1)]
        scores = np.full(len(windows), self._forward(gates, np.zeros((1, WINDOW), int))[0][0])
        telling = np.flatnonzero(windows.any(1))
        for i in range(0, len(telling), SCORED_AT_ONCE):
            some = telling[i:i + SCORED_AT_ONCE]
            scores[some] = self._forward(gates, windows[some])[0]
        return scores

    def _forward(self, gates, windows, traces=(None, None)):
        states = np.concatenate([self._read(gates[d], windows, d, traces[d]) for d in (0, 1)], axis=2)
        weight = np.exp(states @ self.p["attention"])
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], states, weight, pooled

    def gradients(self, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted mean log loss."""
        gates, traces, p, h = [inputs @ self.p[f"w{d}"] + self.p[f"b{d}"] for d in (0, 1)], ([], []), self.p, self.h
        score, states, weight, pooled = self._forward(gates, windows, traces)
        error = ((sigmoid(score) - labels) * weights / weights.sum()).astype(np.float32)
        grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_logit = weight * np.einsum("tnh,nh->tn", states - pooled, d_pooled)
        grad["attention"] = np.einsum("tn,tnh->h", d_logit, states)
        d_states = weight[:, :, None] * d_pooled + d_logit[:, :, None] * p["attention"]
        for d in (0, 1):
            u, after = p[f"u{d}"], np.zeros((len(windows), h), np.float32)
            grad |= {f"{name}{d}": np.zeros_like(p[f"{name}{d}"]) for name in "wub"}
            for t, before, keep, reset, new, past in reversed(traces[d]):
                state = after + d_states[t, :, d * h:(d + 1) * h]
                d_new = state * (1 - keep) * (1 - new ** 2)
                d_keep = state * (before - new) * keep * (1 - keep)
                d_reset = d_new * past * reset * (1 - reset)
                d_past = np.concatenate([d_keep, d_reset, d_new * reset], 1)
                d_x = np.concatenate([d_keep, d_reset, d_new], 1)
                grad[f"w{d}"] += inputs[windows[:, t]].T @ d_x
                grad[f"b{d}"] += d_x.sum(0)
                grad[f"u{d}"] += before.T @ d_past
                after = state * keep + d_past @ u.T
        return grad

    def learn(self, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray, seed: int) -> None:
        """Passes over the windows in random order, with steps scaled by each parameter's usual gradient."""
        rng, mean, square, step = np.random.default_rng(seed), {}, {}, 0
        for _ in range(PASSES):
            order = rng.permutation(len(windows))
            for some in np.array_split(order, max(1, len(order) // BATCH)):
                step += 1
                for name, g in self.gradients(inputs, windows[some], labels[some], weights[some]).items():
                    mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                    square[name] = 0.99 * square.get(name, 0) + 0.01 * g * g
                    self.p[name] = (self.p[name] - 0.02 * (mean[name] / (1 - 0.9 ** step))
                                    / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


class Model:
    """A trained scorer of texts."""

    def __init__(self, words: dict[str, float], sequences: dict[str, float], network: Network):
        self.words, self.sequences, self.network = words, sequences, network

    def score(self, reader: Reader, texts: Iterable[str]) -> np.ndarray:
        windows, firsts = reader.windows(texts)
        if not len(firsts):
            return np.zeros(0)
        return sigmoid(np.maximum.reduceat(self.network.scores(reader.inputs(), windows), firsts).astype(float))


def train(texts: list[str], toxic: list[int], weights: list[float] | None = None) -> Model:
    """Fit a model to labelled texts.

    The first half of the texts says what words and sequences stand for; the network learns from the other half how
    far to trust that.  Texts of one class only give a model that scores nothing but that class's share.
    """
    labels, weight = np.array(toxic, float), np.ones(len(texts)) if weights is None else np.array(weights, float)
    network, half = Network(), len(texts) // 2
    if len(set(toxic)) < 2 or len(set(toxic[:half])) < 2:
        network.p = {k: np.zeros_like(v) for k, v in network.p.items()}
        share = (weight @ labels + 0.5) / (weight.sum() + 1) if len(texts) else 0.5
        network.p["bias"][:] = math.log(share / (1 - share))
        return Model({}, {}, network)
    words = [set(plain(t).split(" ")) - {""} for t in texts[:half]]
    told = evidence(words, labels[:half]), evidence([{g for w in ws for g in grams(w)} for ws in words], labels[:half])
    reader = Reader(*told)
    windows, firsts = reader.windows(texts[half:])
    inputs, labels, weight = reader.inputs(), labels[half:], weight[half:]
    scores = np.abs(inputs).sum(1)[windows].sum(1)
    for turn in range(ROUNDS):
        worst = [a + int(np.argmax(scores[a:b])) for a, b in zip(firsts, [*firsts[1:], len(windows)])]
        network.learn(inputs, windows[worst], labels, weight, turn)
        scores = network.scores(inputs, windows)
    return Model(*told, network)


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five is kept from training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit a model to at most ``per_class`` labelled documents of each class, chosen by a hash of their ids."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    texts = docs.select(F.col("doc_id"), text_of().alias("text"))
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"]).drop_duplicates("doc_id").sample(frac=1, random_state=0)
    weights = rows["toxic"].map({c: totals[c] / max(1, int((rows["toxic"] == c).sum())) for c in totals})
    return train(rows["text"].tolist(), rows["toxic"].tolist(), weights.tolist())


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per row: doc_id and ``score`` from 0 to 1. Null texts count as empty; equal texts have equal scores."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(model.words, model.sequences)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": some["doc_id"].astype("Int64"), "score": model.score(reader, some["text"])})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).mapInPandas(
        scored, "doc_id long, score double")


def toxicity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity of each document, by a model of the labelled ones that aren't held out."""
    docs = read_documents(spark, input_dir)
    model = train_on(docs, spark.read.parquet(f"{input_dir.rstrip('/')}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
