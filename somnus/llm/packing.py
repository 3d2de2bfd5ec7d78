"""Packing documents into token sequences of fixed length, related texts together.

Documents first move to where related ones are: each goes by the rarest word that
it shares with another document of the table, and words of many documents are
split. Tasks then read them in that order, in shards. A shard's whole
windows are sequences of their own. What remains of each document goes into an
inverted index with BM25 weights; each sequence starts with the longest unused
piece, all its terms rank the other unused pieces, and these fill the window
greedily, best first. The last one is cut to fit and its rest stays in the pool, so
windows are full. What can't fill one, as a shard's last tokens, forms sequences whose
lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.bit_field import bit_field, listed
from somnus.llm.storage import stored
from somnus.llm.vocabularies import byte_level
from somnus.llm.words import word_blocks

#: A shard closes at so many documents or tokens.
SHARD_DOCS, SHARD_TOKENS = 4096, 3_000_000
#: Words of more documents than a shard holds bring nothing together; those of over KEY_DOCS are split.
KEY_DOCS = 256
_K1, _B = 1.2, 0.75


def pack_documents(docs: DataFrame, tokenizer: str, *, window: int = 1024, end_id: int = 0, with_ids: bool = True, regroup: bool = True) -> DataFrame:
    """The pieces of all sequences: doc_id, start (tokens of the document before
    it), length, ids_crc32, doc_tokens, sequence_id, offset and, unless turned off, ids.

    ``docs`` has doc_id and text, ``tokenizer`` is a byte-level BPE file that every
    executor finds under that path. A document's tokens are those of its whole
    text and ``end_id``; a null text has the latter alone. ``window`` is a power of
    two. Repeated rows are packed each; no rows give no pieces. No sequence holds
    two copies of a text. Without ``regroup``, documents stay where and in which order
    they are stored, as for a mixture that is already dealt into shards.
    """
    def run(batches):
        encoder, shard, tokens, number = byte_level(tokenizer), [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for start in range(0, batch.num_rows, 256):
                encoded = encoder.encode([t or "" for t in texts.slice(start, 256).to_pylist()])
                for doc_id, content in zip(ids.slice(start, 256).to_pylist(), encoded):
                    content = np.append(content, np.uint32(end_id))
                    shard.append((doc_id, content))
                    tokens += len(content)
                    if len(shard) >= SHARD_DOCS or tokens >= SHARD_TOKENS:
                        pieces, number = _pack(shard, window, number)
                        yield from _rows(shard, pieces, with_ids)
                        shard, tokens = [], 0
        pieces, number = _pack(shard, window, number)
        yield from _rows(shard, pieces, with_ids)

    docs = docs.select("doc_id", "text")
    return (related_together(docs) if regroup else docs).mapInArrow(run, (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids))


def related_together(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt and sorted by the rarest word that each
    shares with another; those without one lie anywhere."""
    row = F.xxhash64("doc_id", "text")
    texts = docs.select(row.alias("row"), "text")
    counts = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("n").between(2, SHARD_DOCS)))
    shared = docs.sparkSession.sparkContext.broadcast(bit_field(counts.select("word")))
    rarest = (texts.mapInArrow(_shared_words(shared), "row long, word long").join(counts, "word")
              .groupBy("row").agg(F.min(F.struct("n", "word")).alias("least")))
    part = F.pmod("row", F.ceil(F.col("least.n") / KEY_DOCS))
    keys = stored(rarest.select(F.col("row").alias("_row"), F.xxhash64("least.word", part).alias("_key")))
    keyed = docs.withColumn("_own", row).join(keys, F.col("_own") == F.col("_row"), "left").withColumn("_key", F.coalesce("_key", "_own"))
    return keyed.repartition("_key").sortWithinPartitions("_key", "_own").select("doc_id", "text")


def _distinct_words(block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and rows of a block, each pair once, by word."""
    word = block.hash.view(np.int64)
    order = np.lexsort((block.row, word))
    word, row = word[order], block.row[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
    return word[new], row[new]


def _word_counts(batches):
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            word, n = np.unique(_distinct_words(block)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n.astype(np.int64))], ["word", "n"])


def _shared_words(shared):
    def run(batches):
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for block in word_blocks(batch.column("text")):
                word, row = _distinct_words(block)
                kept = listed(shared.value, word.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(ids[block.first_row + row[kept]]), pa.array(word[kept])], ["row", "word"])

    return run


class _Index:
    """BM25 weights of the terms (token ids) of a shard's pieces."""

    def __init__(self, pieces: list[np.ndarray]):
        sizes = np.array([len(p) for p in pieces])
        key, tf = np.unique(np.concatenate(pieces).astype(np.int64) << 32 | np.repeat(np.arange(len(pieces)), sizes), return_counts=True)
        term, self.piece = key >> 32, key & 0xFFFFFFFF
        self.first = np.searchsorted(term, np.arange(term[-1] + 2))
        df = np.diff(self.first)
        self.idf = np.where(df > 1, np.log1p((len(pieces) - df + 0.5) / (df + 0.5)), 0.0)
        self.weight = self.idf[term] * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * sizes[self.piece] / sizes.mean()))
        # terms of many pieces have a row with all of them, which is faster to add up
        often = np.flatnonzero(df * 8 > len(pieces))
        self.row = np.full(len(df), -1)
        self.row[often] = np.arange(len(often))
        self.rows = np.zeros((len(often), len(pieces)), np.float32)
        inside = self.row[term] >= 0
        self.rows[self.row[term[inside]], self.piece[inside]] = self.weight[inside]

    def neighbours(self, ids: np.ndarray, free: np.ndarray) -> np.ndarray:
        """Free pieces that share terms with ``ids``, best first."""
        terms = np.unique(ids)
        terms = terms[self.idf[terms] > 0]
        often = self.row[terms]
        score = self.rows[often[often >= 0]].sum(axis=0, dtype=np.float64)
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms[often < 0]]
        if spans:
            score += np.bincount(np.concatenate([self.piece[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), len(free))
        found = np.flatnonzero(score * free)
        return found[np.argsort(-score[found], kind="stable")]


def _pack(shard: list[tuple[int, np.ndarray]], window: int, number: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pieces (document, start, length, sequence, offset) of a shard, and the next free sequence number."""
    out = []
    for i, (_, ids) in enumerate(shard):
        for start in range(0, len(ids) - window + 1, window):
            out.append((i, start, window, number, 0))
            number += 1
    pool = [i for i, (_, ids) in enumerate(shard) if len(ids) % window]
    if not pool:
        return out, number
    start = np.array([len(shard[i][1]) // window * window for i in pool])
    left = np.array([len(shard[i][1]) for i in pool]) - start
    index = _Index([shard[i][1][s:] for i, s in zip(pool, start)])
    text, copies = np.unique([zlib.crc32(shard[i][1]) << 32 | len(shard[i][1]) for i in pool], return_inverse=True, return_counts=True)[1:]
    others = lambda pieces, j: pieces[text[pieces] != text[j]] if copies[text[j]] > 1 else pieces
    free = np.ones(len(pool), bool)
    order = np.argsort(-left, kind="stable")
    at = 0
    while True:
        while at < len(order) and not free[order[at]]:
            at += 1
        if at == len(order):
            return out, number
        seed = order[at]
        chosen, room = [(seed, left[seed])], window - left[seed]
        free[seed] = False
        related = others(index.neighbours(shard[pool[seed]][1][start[seed]:start[seed] + left[seed]], free), seed)
        fitting = related[left[related] <= room]
        while room and len(fitting):
            j = fitting[0]
            chosen.append((j, left[j]))
            free[j] = False
            room -= left[j]
            fitting, related = others(fitting[1:][left[fitting[1:]] <= room], j), others(related, j)
        # the best that is left is cut to fit; without a related one, whatever comes next
        rest = iter(related[free[related]] if room else ())
        ahead, inside = at, {text[j] for j, _ in chosen}
        while room:
            j = next((j for j in rest if text[j] not in inside), None)
            if j is None:
                while ahead < len(order) and (not free[order[ahead]] or text[order[ahead]] in inside):
                    ahead += 1
                if ahead == len(order):
                    break
                j = order[ahead]
            take = min(room, left[j])
            chosen.append((j, take))
            inside.add(text[j])
            room -= take
            free[j] = take < left[j]
        # a full window is one sequence; the last tokens make sequences of falling powers of two
        size, offset = 1 << int(window - room).bit_length() - 1, 0
        total = window - room
        for j, length in chosen:
            while length:
                take = min(length, size - offset)
                out.append((pool[j], int(start[j]), int(take), number, int(offset)))
                start[j] += take
                left[j] -= take
                length -= take
                offset += take
                if offset == size:
                    total -= size
                    number, offset = number + 1, 0
                    size = 1 << int(total).bit_length() - 1 if total else 0


def _rows(shard: list[tuple[int, np.ndarray]], pieces: list[tuple[int, int, int, int, int]], with_ids: bool):
    for first in range(0, len(pieces), 2000):
        part = pieces[first:first + 2000]
        content = [shard[i][1][start:start + length] for i, start, length, _, _ in part]
        columns = {
            "doc_id": pa.array([shard[p[0]][0] for p in part], pa.int64()), "start": [p[1] for p in part], "length": [p[2] for p in part],
            "ids_crc32": [zlib.crc32(c) for c in content], "doc_tokens": [len(shard[p[0]][1]) for p in part],
            "sequence_id": [p[3] for p in part], "offset": [p[4] for p in part]}
        arrays = [pa.array(c, pa.int64()) for c in columns.values()]
        if with_ids:
            ends = np.cumsum([0, *map(len, content)]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(content).view(np.int32))))
        yield pa.RecordBatch.from_arrays(arrays, [*columns, *["ids"] * with_ids])
