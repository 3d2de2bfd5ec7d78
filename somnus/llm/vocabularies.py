"""Tokenizers as tasks use them: ids of whole texts, and the bytes of every id.

Both kinds split texts into tokens whose bytes, joined, give the text back.
Strings of special tokens inside a text are ordinary text.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor

#: How byte-level BPE splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(4)
def byte_level(path: str) -> ByteLevelTokenizer:
    """The tokenizer of a byte-level BPE file (JSON of the tokenizers library), once per process."""
    return ByteLevelTokenizer(path)


@lru_cache(4)
def sentence_pieces(path: str) -> PieceTokenizer:
    """The tokenizer of a sentencepiece model file, once per process."""
    return PieceTokenizer(path)


class ByteLevelTokenizer:
    """Ids equal those of the tokenizers library, in about a fifth of its time and without a cache that grows."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if all(c in alphabet for c in token)}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]


class PieceTokenizer:
    """Puts a space before every text by itself."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self._model.encode(texts, num_threads=1)]
