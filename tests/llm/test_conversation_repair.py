"""The cheapest repair against a search through all repairs. The messages are made up for the test."""

import hashlib
import random
import re
from itertools import combinations_with_replacement, product

from alfalake.llm.conversation_repair import cheapest_repair, repair_conversations


def all_repairs(initials, faults):
    """(cost, letters, role initials) of every repair that costs no more than deleting all messages."""
    n = len(initials)
    for edits in product("DKR", repeat=n):
        if any(e != "D" and f in "bd" for e, f in zip(edits, faults)):
            continue
        base = sum({"D": 2, "K": 0, "R": 1}[e] + 5 * (e != "D" and f == "t") for e, f in zip(edits, faults))
        for k in range(2 * n // 5 + 1):
            for places in combinations_with_replacement(range(n + 1), k):
                letters = "".join("I" * places.count(i) + (edits[i] if i < n else "") for i in range(n + 1))
                rest, options = iter(initials), []
                for e in letters:
                    given = "" if e == "I" else next(rest)
                    options.append({"D": [""], "K": [given], "R": ["u", "a"], "I": ["u", "a"]}[e])
                if any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in product(*options)):
                    yield base + 5 * k, letters


def test_equals_a_search_through_all_repairs():
    rng = random.Random(3)
    for n in range(6):
        for _ in range(60):
            initials, faults = "".join(rng.choices("suua?", k=n)), "".join(rng.choices("....tbd", k=n))
            assert cheapest_repair(initials, faults) == min(all_repairs(initials, faults)), (initials, faults)


def test_long_conversations():
    cost, letters = cheapest_repair("ua" * 20_000 + "u", "." * 40_001)
    assert (cost, len(letters)) == (2, 40_001) and set(letters) == {"D", "K"}


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 4, "user", "Hi!"), (1, 6, "user", " "),
        (2, None, None, None), (2, 3, "assistant", "Yes. "), (2, 3, "assistant", "Yes. "), (2, 1, "user", "no stop"),
        (3, 5, "user", "A?"), (3, 5, "user", "B?"), (3, 9, "assistant", "C."),
        (None, 1, "user", "lost"),
    ]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, place string, fault int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(docs).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 1, 1, 0, 1, 4, "KKKDD", digest("system:Be brief.", "user:Hi!", "assistant:Hello.")),
        2: (1, 1, 1, 1, 2, 8, "DDDD", digest()),
        3: (3, 0, 0, 0, 1, 2, "DKK", digest("user:B?", "assistant:C.")),
    }
    assert repair_conversations(docs.limit(0)).count() == 0
