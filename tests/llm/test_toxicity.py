"""The toxicity model: gradients, held-out accuracy, odd rows. Texts and their labels are made up for the test."""

import random

import numpy as np
import pytest
from made_up_texts import prose

from alfalake.llm.toxicity import STEP, WINDOW, Network, Reader, plain, score_toxicity, sigmoid, train, train_on


def made_up(n, seed):
    """Prose in which every third text has a few marked words, or new words of a marked stem."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = prose(rng, rng.randint(5, 300)).split()
        labels.append(int(i % 3 == 0))
        if i % 3 == 0:
            marked = rng.choice(["grumble", "zarquon"]) if i % 2 else "vexolt" + prose(rng, 1)
            for _ in range(3):
                words[rng.randrange(len(words))] = marked
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def model():
    return train(*made_up(600, 1))


def test_gradients_equal_differences():
    rng, net = np.random.default_rng(1), Network(seed=2)
    inputs, windows = rng.normal(size=(5, 3)).astype(np.float32), rng.integers(0, 5, (6, 7))
    labels, weights = rng.integers(0, 2, 6).astype(float), rng.uniform(1, 2, 6)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}

    def loss():
        p = sigmoid(np.array([net._forward([inputs @ net.p[f"w{d}"] + net.p[f"b{d}"] for d in (0, 1)], windows)[0]])[0])
        return -(weights * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / weights.sum()

    for name, grad in net.gradients(inputs, windows, labels, weights).items():
        at = tuple(rng.integers(0, s) for s in grad.shape)
        old = net.p[name][at]
        net.p[name][at] = old + 1e-2
        up = loss()
        net.p[name][at] = old - 1e-2
        down = loss()
        net.p[name][at] = old
        assert grad[at] == pytest.approx((up - down) / 2e-2, abs=2e-4), name


def test_held_out_texts_are_told_apart(model):
    texts, labels = made_up(300, 2)
    found = model.score(Reader(model.words, model.sequences), texts) >= 0.5
    assert np.mean(found == np.array(labels)) > 0.95


def test_windows_cover_every_word():
    reader = Reader({w: 1.0 + i for i, w in enumerate(f"w{i}" for i in range(100))}, {})
    for n in (0, 1, WINDOW, WINDOW + 1, 100):
        windows, firsts = reader.windows([" ".join(f"w{i}" for i in range(n)), "x"])
        rows = reader.rows_of(plain(" ".join(f"w{i}" for i in range(n))))
        own = windows[:firsts[1]]
        assert len(rows) == n and set(rows) <= set(own.ravel())
        assert all((a[STEP:] == b[:WINDOW - STEP]).all() for a, b in zip(own, own[1:]))


def test_every_row_has_a_score(model, odd_docs, no_id_docs, empty_docs):
    rows = score_toxicity(odd_docs.unionByName(no_id_docs), model).collect()
    assert len(rows) == odd_docs.count() + 2 and all(0 <= r.score <= 1 for r in rows)
    assert score_toxicity(empty_docs, model).count() == 0


def test_labels_of_one_class_or_none(spark, odd_docs, empty_docs):
    labels = spark.createDataFrame([(i, 0) for i in range(10)], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in score_toxicity(odd_docs, train_on(odd_docs, labels)).collect())
    assert score_toxicity(odd_docs, train_on(empty_docs, labels.limit(0))).first().score == 0.5
