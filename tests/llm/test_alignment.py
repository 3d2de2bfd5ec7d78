"""Token alignment against a plain walk over both token sequences."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from somnus.llm import alignment
from somnus.llm.perfect_hash import PerfectHash
from somnus.llm.vocabularies import byte_level, sentence_pieces

# made-up texts with marks, scripts and special-token strings that tokenizers treat in their own ways
TEXTS = ["The cat sat.", "The cat sat.", "cats and  dogs\n\n\tran 1234 times", "naïve café – 漢字かな 🙂🙂", "<s> <|endoftext|> <0x41>",
         " leading", "trailing  ", "a" * 3000, " " * 500 + "x", "mark ▁ inside", "", None, "\n", "é" * 200, "x\0y"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(text, a_ids, b_ids, a_bytes, b_bytes):
    """Groups of a text: both sequences are read until their bytes end together."""
    groups, i, j = [], 0, 0
    while i < len(a_ids):
        a, b = [a_ids[i]], [b_ids[j]]
        ends = [len(a_bytes[a_ids[i]]), len(b_bytes[b_ids[j]])]
        i, j = i + 1, j + 1
        while ends[0] != ends[1]:
            if ends[0] < ends[1]:
                a.append(a_ids[i])
                ends[0] += len(a_bytes[a_ids[i]])
                i += 1
            else:
                b.append(b_ids[j])
                ends[1] += len(b_bytes[b_ids[j]])
                j += 1
        groups.append((a, b))
    return groups


@pytest.mark.parametrize("small", [False, True])
def test_counts_and_groups(rows, files, monkeypatch, small):
    if small:  # many hashes, several levels of sums, and pairs that no task holds
        for name, value in {"SHARD_KEYS": 50, "SHARD_ROWS": 3, "FAN_IN": 2, "LINK_BLOCK": 7, "BLOCK_BYTES": 100}.items():
            monkeypatch.setattr(alignment, name, value)
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choice(["sun", "moonlight", "Straße", "x7", "...", "ing"]) for _ in range(rng.randrange(1, 60))) for _ in range(20)]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    a_bytes, b_bytes = byte_level(files[0]).token_bytes, sentence_pieces(files[1]).token_bytes
    groups = [walked(t, a.encode(" " + t, add_special_tokens=False).ids, b.encode(t), a_bytes, b_bytes) if t and "▁" not in t else [] for t in texts]
    links = [[(x, y) for ga, gb in g for x in ga for y in gb] for g in groups]
    count = Counter(pair for own in links for pair in set(own))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    expected = {i: (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(own), sum(count[p] == best[p[0]] for p in own),
                    sum(count[p] for p in own), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g))
                for i, (g, own) in enumerate(zip(groups, links))}
    docs = rows([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = alignment.align_tokenizers(docs, *files, frequent=40 if small else alignment.FREQUENT)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected


def test_empty_table(rows, files):
    assert alignment.align_tokenizers(rows([], "doc_id long, text string"), *files).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(-2**63, 2**63, 20_000))
    for own in (keys, keys[:1], keys[:0]):
        assert sorted(PerfectHash(own).number(own).tolist()) == list(range(len(own)))
