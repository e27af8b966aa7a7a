"""Small documents made up for the tests, odd ones among them."""

import random

import pytest
from made_up_texts import prose

SCHEMA = ("doc_id long, text string, source string, digest string, rank int, text_no long, kept boolean, mixed int, "
          "words string, block string")


@pytest.fixture(scope="session")
def odd_texts():
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(4)]
    near = [t.replace(t.split()[60], "changed", 1) for t in base]
    texts = [*base, *near, base[0].upper(), base[1], base[1], None, "", " \n\t ", "one", "é ü 漢字 \U0001f600 x",
             prose(rng, 30_000), "a" * 5000, "same line of words\n" * 80, "&&& ### " * 100]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Nulls in every column, repeated rows, ties, very long texts, and columns named like those of the operators."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", 1, None, None, 2, None, "b") for i, t in odd_texts]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.fixture(scope="session")
def no_id_docs(spark):
    return spark.createDataFrame([(None, "a text without an id", "s", *[None] * 7), (None, None, None, *[None] * 7)], SCHEMA)


@pytest.fixture(scope="session")
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)
