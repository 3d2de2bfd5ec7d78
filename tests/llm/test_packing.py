"""Packing: every token lies in one piece, and the encoder equals the tokenizer's own library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from somnus.llm.packing import _Index, pack_documents, related_together
from somnus.llm.vocabularies import byte_level

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="needs TOKENIZER_DIR")


def whole(texts):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoder_equals_tokenizer_on_odd_white_space():
    rng = random.Random(3)
    parts = ["a", "word", "it's", "'s", "1", "23", "é", "日本", "!?", ",", ".", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "\x1c", "<|endoftext|>", "🙂"]
    texts = ["", " ", "\n", " a", "a ", "\na", "a\n", "a \nb"] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    texts += [" ".join(rng.choices(parts[:11], k=9)) for _ in range(500)]
    texts += ["x" * 5000, " " * 5000, "=" * 5000]
    assert [ids.tolist() for ids in byte_level(PATH).encode(texts)] == whole(texts)


def test_pieces_cover_every_token_once_without_padding(rows):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", f"rare{i % 7}"], k=rng.choice([0, 1, 5, 60, 300]))) for i in range(150)]
    texts += [None, "", "word " * 900]
    pieces = pack_documents(rows(list(enumerate(texts)), "doc_id long, text string"), PATH, window=256).collect()
    ids = [np.array([*x, 0], np.uint32) for x in whole(texts)]
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32 and len(p.ids) == p.length
        documents[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in [*documents.values(), *sequences.values()]:
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    assert {i: sum(n for _, n in x) for i, x in documents.items()} == {i: len(x) for i, x in enumerate(ids)}
    sizes = [sum(n for _, n in x) for x in sequences.values()]
    assert all(n & (n - 1) == 0 and n <= 256 for n in sizes)


@pytest.mark.parametrize("regroup", [True, False])
def test_no_sequence_holds_a_text_twice(rows, regroup):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(50)], k=rng.choice([5, 20, 90]))) for _ in range(60)]
    copies = [*range(60)] * 2 + [0] * 30
    pieces = pack_documents(rows([(i, texts[t]) for i, t in enumerate(copies)], "doc_id long, text string"), PATH, window=256, regroup=regroup).collect()
    held = defaultdict(list)
    for p in pieces:
        held[p.sequence_id].append(copies[p.doc_id])
    assert all(len(set(own)) == len(own) for own in held.values())
    assert sum(p.length for p in pieces) == sum(len(ids) + 1 for ids in whole([texts[t] for t in copies]))


def test_related_texts_share_a_window(rows):
    topics = {t: " ".join(f"{t}{i}" for i in range(12)) for t in ("kepler", "violin", "glacier", "tractor")}
    data = [(i, f"{topics[t]} {i}") for i, t in enumerate([*topics] * 2)]
    pieces = pack_documents(rows(data, "doc_id long, text string", 1), PATH, window=128).collect()
    seeds = [p for p in pieces if p.offset == 0 and p.length > 30]
    follow = {p.sequence_id: p.doc_id for p in pieces if 0 < p.offset <= 64 and p.start == 0}
    assert all(follow[s.sequence_id] % 4 == s.doc_id % 4 for s in seeds[:2] if s.sequence_id in follow)


def test_related_texts_meet_from_anywhere_in_the_table(rows, monkeypatch):
    monkeypatch.setattr("somnus.llm.packing.SHARD_DOCS", 8)
    rng = random.Random(2)
    common = [f"word{i}" for i in range(20)]
    data = [(i, " ".join([f"topic{i % 40}"] * 3 + rng.choices(common, k=30))) for i in range(80)]
    shared = related_together(rows(data, "doc_id long, text string", 1)).collect()
    at = {r.doc_id: k for k, r in enumerate(shared)}
    assert len(at) == 80 and all(abs(at[i] - at[i + 40]) == 1 for i in range(40))


def test_all_terms_of_a_seed_find_neighbours():
    # the last pieces share only the seed's most frequent term
    seed = np.arange(1, 18)
    pieces = [seed, seed[:8], seed[8:], *[np.array([40 + i, *seed[8:9]]) for i in range(3)]]
    found = _Index(pieces).neighbours(seed, np.array([False] + [True] * 5))
    assert sorted(found.tolist()) == [1, 2, 3, 4, 5]


def test_empty_table(rows):
    assert pack_documents(rows([], "doc_id long, text string"), PATH).count() == 0
