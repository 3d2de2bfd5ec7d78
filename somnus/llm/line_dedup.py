"""Removal of passages that an earlier document already holds.

Two things count as repeated: a whole line of at least ``min_line_words`` words,
and every run of at least ``min_words`` words, wherever in a line it starts or ends. Words are
compared with A-Z as a-z and any white space as one gap. What ranks first, by
doc_id and then position, stays; every later occurrence is cut out. Shorter
phrases that texts share within their lines stay.

A run is found by its windows of ``min_words`` words. Windows are many, so each
goes by the smallest hash of the shorter runs in it, its anchor. Equal windows
have equal anchors, and neighbours mostly share one; so only windows whose
anchor several documents have are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnus.llm.storage import stored
from somnus.llm.words import _BASE, _INVERSE, Words, _power_table, mix, word_blocks

_LAST = (1 << 63) - 1
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def drop_repeated_passages(docs: DataFrame, min_words: int = 35, min_line_words: int = 1) -> DataFrame:
    """``docs`` with ``text`` shortened and ``removed``, the cut spans as
    (start, end) character offsets into the original text, ascending.

    By default a repeated line goes however short it is. A larger
    ``min_line_words`` keeps headings, greetings and other short lines that
    texts share by chance.
    Every row stays, in the end with an empty text. Null texts stay null and
    have no spans. Rows that share a doc_id rank alike and don't cut each
    other's passages; rows without a doc_id rank last. An existing ``removed``
    column is replaced, all others are kept.
    """
    docs = docs.drop("removed")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    texts = docs.select(rank.alias("doc"), "text")
    windows = texts.mapInArrow(_anchored(min_words), "anchor long, doc long, windows array<int>")
    shared = stored(windows.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("anchor"))
    digest = F.col("anchor").bitwiseXOR(F.shiftleft(F.col("window").cast("long"), 32))
    found = windows.join(shared, "anchor").select("anchor", "doc", F.explode("windows").alias("window")).select(digest.alias("digest"), "doc")
    units = stored(found.unionByName(texts.mapInArrow(_line_digests(min_line_words), "digest long, doc long")))
    # stored, so that the join below may split a digest that many documents have
    first = stored(units.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("digest", "first"))
    repeated = (units.join(first, "digest").where("doc > first")
                .groupBy("doc").agg(F.collect_set("digest").alias("_repeated")))  # at most the units of one document
    schema = T.StructType([*docs.schema.fields, T.StructField("removed", _SPANS)])
    return docs.withColumn("_doc", rank).join(repeated.withColumnRenamed("doc", "_doc"), "_doc", "left").drop("_doc").mapInArrow(_cutter(min_words, min_line_words), schema)


def _spans(words: Words):
    """A function that gives the digests of the word runs from ``start`` to ``end``."""
    n = len(words.start)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * _power_table(_BASE, n), out=total[1:])
    inverse = _power_table(_INVERSE, n + 1)
    return lambda start, end: mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Digest of every line that has words, and the index of its first word; the
    indexes end with the number of words."""
    n = len(words.start)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    breaks = np.zeros(len(words.data) + 1, np.int32)
    np.cumsum(words.data == 10, out=breaks[1:])
    begins = np.ones(n, bool)
    begins[1:] = (breaks[words.start[1:]] != breaks[words.end[:-1]]) | (words.row[1:] != words.row[:-1])
    at = np.append(np.flatnonzero(begins), n)
    return _spans(words)(at[:-1], at[1:]), at


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, anchor and 32-bit hash of every run of ``size`` words within a row."""
    n, short = len(words.start), max(1, size // 3)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    digest = _spans(words)
    start = np.arange(n - short + 1)
    least, width, reach = digest(start, start + short), 1, size - short + 1
    while width < reach:  # the smallest of ``width`` neighbours
        step = min(width, reach - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    start = np.flatnonzero(words.row[:n - size + 1] == words.row[size - 1:])
    return start, least[start], (digest(start, start + size) >> np.uint64(32)).astype(np.uint32)


def _anchored(min_words: int):
    """Every row's windows, those in a row with the same anchor together."""
    def run(batches):
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            for block in word_blocks(batch.column("text")):
                start, anchor, window = _windows(block, min_words)
                row = block.row[start]
                new = np.ones(len(start), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(start)).astype(np.int32)), pa.array(window.view(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[first].view(np.int64)), pa.array(doc[block.first_row + row[first]]), lists],
                                                 ["anchor", "doc", "windows"])

    return run


def _line_digests(min_line_words: int):
    def run(batches):
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            for block in word_blocks(batch.column("text")):
                digest, at = _lines(block)
                row, long = block.row[at[:-1]], np.diff(at) >= min_line_words
                digest, row = digest[long], row[long]
                order = np.lexsort((row, digest))  # a line that a document repeats counts once
                digest, row = digest[order], row[order]
                new = np.ones(len(row), bool)
                new[1:] = (digest[1:] != digest[:-1]) | (row[1:] != row[:-1])
                digest, row = digest[new], row[new]
                yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64)), pa.array(doc[block.first_row + row])], ["digest", "doc"])

    return run


def _cutter(min_words: int, min_line_words: int):
    def run(batches):
        for batch in batches:
            text_at = batch.schema.get_field_index("text")
            text, repeated = batch.column(text_at), batch.column("_repeated")
            texts, removed = [], []
            for block in word_blocks(text):
                words = block.row_bounds()
                lines, line_at = _lines(block)
                start, anchor, window = _windows(block, min_words)
                windows = anchor ^ (window.astype(np.uint64) << np.uint64(32))
                line_bounds, bounds = np.searchsorted(line_at[:-1], words), np.searchsorted(start, words)
                for i in range(block.n_rows):
                    known = repeated[block.first_row + i]
                    known = known.values.to_numpy().view(np.uint64) if known.is_valid else np.zeros(0, np.uint64)
                    a, b = line_bounds[i], line_bounds[i + 1]
                    c, d = bounds[i], bounds[i + 1]
                    # +1 where a repeated line or window begins, -1 behind its end
                    change = np.zeros(words[i + 1] - words[i] + 1, np.int64)
                    again = _again(lines[a:b], line_at[a:b], known, 1) & (np.diff(line_at[a:b + 1]) >= min_line_words)
                    change[line_at[a:b][again] - words[i]] += 1
                    np.add.at(change, line_at[a + 1:b + 1][again] - words[i], -1)
                    again = start[c:d][_again(windows[c:d], start[c:d], known, min_words)] - words[i]
                    change[again] += 1
                    np.add.at(change, again + min_words, -1)
                    marked = np.cumsum(change[:-1]) > 0
                    spans = _runs(marked, words[i], block, i) if marked.any() else []
                    if spans:
                        whole = block.data[block.offsets[i]:block.offsets[i + 1]]
                        keep = np.ones(len(whole), bool)
                        for s, e in spans:
                            keep[s:e] = False
                        texts.append(whole[keep].tobytes().decode())
                        place = np.append(0, np.cumsum((whole & 0xC0) != 0x80))
                        removed.append([{"start": int(place[s]), "end": int(place[e])} for s, e in spans])
                    else:
                        texts.append(text[block.first_row + i].as_py())
                        removed.append([])
            columns = [pa.array(texts, text.type) if k == text_at else c for k, c in enumerate(batch.columns) if batch.schema.names[k] != "_repeated"]
            names = [x for x in batch.schema.names if x != "_repeated"]
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*columns, spans], [*names, "removed"])

    return run


def _again(digest: np.ndarray, at: np.ndarray, known: np.ndarray, apart: int) -> np.ndarray:
    """Which digests are known from earlier documents, or stand at least ``apart`` words before in this one."""
    _, first, same = np.unique(digest, return_index=True, return_inverse=True)
    found = at - at[first[same]] >= apart
    return found | np.isin(digest, known) if len(known) else found


def _runs(marked: np.ndarray, first: int, block: Words, row: int) -> list[tuple[int, int]]:
    """Byte spans within the row of marked words, each up to the next word that stays."""
    change = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    base, end = block.offsets[row], block.offsets[row + 1]
    return [(int(block.start[first + a] - base), int((block.start[first + b] if b < len(marked) else end) - base))
            for a, b in zip(change[::2], change[1::2])]
