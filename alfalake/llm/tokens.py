"""Tokenizing many texts fast.

Byte-level tokenizers cut a text into words before they merge bytes, and a
word's ids depend on nothing outside it.  So texts are cut where such a
tokenizer always cuts, each distinct piece is encoded once per task, and the
ids of repeated pieces come from a dictionary.  The ids equal those of the
whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: A cut is safe before a space that a visible character follows, on both sides of a line end between visible
#: characters, and between a letter or digit and one of the signs.
_CUTS = re.compile(r"(?= [!-~À-ɏ])|(?<=[!-~À-ɏ])(?=\n[!-~À-ɏ])|(?<=[!-~À-ɏ]\n)(?=[!-~À-ɏ])|(?<=[0-9A-Za-zß-öø-ÿ])(?=[.,&%$*#])")
#: Texts without any of these can be cut at every space, line end, full stop and comma.
_UNSAFE = re.compile(r" (?![!-~À-ɏ])|\n(?![!-~À-ɏ])|\.(?<![0-9A-Za-zß-öø-ÿ]\.)|,(?<![0-9A-Za-zß-öø-ÿ],)|\0")

#: Distinct pieces remembered per process. Beyond half of them, those not seen since the last such moment are forgotten.
REMEMBERED = 1_200_000


def pieces_of(text: str) -> list[str]:
    if _UNSAFE.search(text):
        return _CUTS.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").replace(",", "\0,").replace(".", "\0.").split("\0")


class _Known(dict):
    """Ids by piece. An unseen piece gets an empty buffer, to be filled before the buffers are joined."""

    def __init__(self):
        self.new: dict[str, bytearray] = {}
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes | bytearray:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.new[piece] = bytearray()
        self[piece] = ids
        return ids

    def forget(self) -> None:
        self.older = dict(self)
        self.clear()


class WordCacheTokenizer:
    """Encodes texts to unsigned 32-bit ids. No special tokens are added; one that a text spells out gets its own id."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        self.cuts_words = _cuts_words(settings)
        self.known = _Known()
        # Pieces are encoded many at a time, with a special token between them.
        self.joined = Tokenizer.from_file(path)
        special = [t for t in settings.get("added_tokens", ()) if t.get("special")]
        self.mark, self.mark_id = (special[0]["content"], special[0]["id"]) if special else (None, None)
        self.special = [t["content"] for t in settings.get("added_tokens", ())]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED // 2:
            self.known.forget()
        def cut(text: str) -> list[str]:
            whole = not self.cuts_words or not self.mark or any(s in text for s in self.special)
            return [text] if whole else pieces_of(text)

        found = [list(map(self.known.__getitem__, cut(t))) for t in texts]
        for piece, ids in self._encoded(list(self.known.new)):
            self.known.new[piece][:] = self.known[piece] = ids
        self.known.new.clear()
        return [b"".join(ids) for ids in found]

    def _encoded(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        plain = [p for p in pieces if len(p) < 40 and "<" not in p] if self.cuts_words and self.mark else []
        for start in range(0, len(plain), 500):
            some = plain[start:start + 500]
            ids = array("I", self.joined.encode_batch_fast([self.mark.join(some)], add_special_tokens=False)[0].ids)
            data, begin = ids.tobytes(), 0
            for piece, end in zip(some, [*(np.flatnonzero(np.array(ids) == self.mark_id) * 4).tolist(), len(data)]):
                yield piece, data[begin:end]
                begin = end + 4
        others = pieces if not plain else [p for p in pieces if len(p) >= 40 or "<" in p]
        for piece, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            yield piece, array("I", e.ids).tobytes()


def _cuts_words(settings: dict) -> bool:
    """Whether the tokenizer is of the byte-level kind that cuts at words, with nothing before or after that."""
    first = settings.get("pre_tokenizer") or {}
    return (first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space")
            and settings.get("normalizer") is None)


def default_tokenizer() -> str:
    """Path of the usual tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordCacheTokenizer:
    """The tokenizer of a file, loaded once per worker process."""
    return WordCacheTokenizer(path)
