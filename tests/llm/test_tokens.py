"""Token files, packing and the perfect hash, against direct encoding."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer
from alfalake.llm.packing import pack_documents, pack_lengths, sequences
from alfalake.llm.perfect_hash import PerfectHash
from alfalake.llm.token_files import TokenFile, read_token_files, write_token_files
from alfalake.llm.tokens import WordCacheTokenizer, default_tokenizer
from alfalake.session import job_folder


@pytest.fixture(scope="module")
def direct():
    t = Tokenizer.from_file(default_tokenizer())
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(file):
    path = os.path.join(os.path.dirname(default_tokenizer()), file)
    plain = Tokenizer.from_file(path)
    rng = random.Random(1)
    signs = [*"ab Z9 .,'s  \n\t&%é  \x1c\x85ü漢!<\0", "<|endoftext|>", " 's", "'ll", "thing"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(5000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert WordCacheTokenizer(path).encode(texts) == want


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(0).integers(-2**62, 2**62, 20_000)
    index = PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))


def test_token_files_round_trip(spark, odd_docs, no_id_docs, empty_docs, odd_texts, direct):
    folder = f"{job_folder(spark, 'test-token-files')}/shards"
    manifest = write_token_files(odd_docs.union(no_id_docs), folder, default_tokenizer(), end_id=2)
    rows = sorted(read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    want = [(None, direct("a text without an id")), (None, []), (0, direct(odd_texts[0][1]))] + [
        (i, direct(t)) for i, t in odd_texts]
    assert sorted(((r.doc_id is not None, r.doc_id or 0), r.n_tokens) for r in rows) == sorted(
        ((i is not None, i or 0), len(ids) + 1) for i, ids in want)
    assert [r.start for r in rows] == list(np.cumsum([0] + [r.n_tokens for r in rows])[:-1])
    found = 0
    for shard in manifest.collect():
        file = TokenFile(folder, shard.file)
        for i, text in odd_texts:
            if (place := file.places(np.array([i]))[0]) >= 0:
                assert file.read(place).tolist() == direct(text) + [2]
                found += 1
        assert file.places(np.array([10**6]))[0] == -1
    assert found == len(odd_texts)
    folder = f"{job_folder(spark, 'test-token-files')}/shards"
    assert read_token_files(write_token_files(empty_docs, folder, default_tokenizer(), 2), folder).count() == 0


def test_patterns_use_up_the_histogram():
    rng = random.Random(4)
    histogram = {n: rng.randint(1, 50) for n in range(1, 1025)}
    patterns = pack_lengths(histogram, 1024)
    used = {n: sum(count * p.count(n) for p, count in patterns) for n in histogram}
    assert used == histogram and all(sum(p) <= 1024 for p, _ in patterns)
    assert sum(c for _, c in patterns) * 1024 < 1.02 * sum(n * c for n, c in histogram.items())


def test_packing_keeps_every_id(odd_docs, no_id_docs, empty_docs, odd_texts, direct):
    packed = pack_documents(odd_docs.union(no_id_docs), default_tokenizer()).cache()
    rows = sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset))
    at = {}
    for r in rows:
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 1024
    for i, text in odd_texts[1:]:
        ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == direct(text) + [0]
    assert {r.sequence_id: len(r.ids) // 4 for r in sequences(packed).collect()} == at
    assert pack_documents(empty_docs, default_tokenizer()).count() == 0
