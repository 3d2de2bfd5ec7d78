"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Each text is encoded twice. Byte offsets where tokens of both end cut it into
groups, and all tokens of one side of a group are linked with all of the other.
How many documents link a pair of ids is counted over all documents: the distinct
pairs get numbers from minimal perfect hashes, tasks add their documents up in dense
vectors under these numbers, and the vectors are summed in a tree. A second
pass aligns the documents again and looks up the counts of their links.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.perfect_hash import PerfectHash
from somnus.llm.storage import stored
from somnus.llm.vocabularies import byte_level, sentence_pieces

#: So many of the most frequent pairs go to every task (16 bytes each); rarer ones are looked up by a join.
FREQUENT = 1 << 21
#: A hash holds about so many pairs, and a task adds up so many rows of partial counts.
SHARD_KEYS, SHARD_ROWS = 1 << 14, 1 << 17
#: So many vectors are summed at once.
FAN_IN = 16
#: Texts are encoded, and tokens aligned, in blocks of about so many bytes.
BLOCK_BYTES = 1_000_000
#: Links are expanded so many at a time.
LINK_BLOCK = 4_000_000


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str, *, frequent: int = FREQUENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links,
    n_best, count_sum and groups.

    ``byte_bpe`` and ``pieces`` are files of a byte-level BPE (side A) and a
    sentencepiece model (side B) that every executor finds under these paths. A gets the
    text with a space before it, as B puts one there. n_links counts pairs of token
    occurrences, count_sum adds up their pairs' document counts, and n_best counts those
    whose pair has the highest count of its A id. groups has the decimal ids of
    all groups, as in ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that B changes (a text may hold U+2581, which B
    takes for a space), have no tokens: zeros and empty groups. Repeated rows and ids
    count as documents each; other columns are ignored.
    """
    encoded = encoded_texts(docs, byte_bpe, pieces)
    counts = stored(link_counts(encoded, byte_bpe, pieces))
    n_b = len(sentence_pieces(pieces).token_bytes)
    a_id = F.expr(f"pair div {n_b}").cast("int")
    highest = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("highest"))  # one row per id of A
    best = np.zeros(len(byte_level(byte_bpe).token_bytes), np.int64)
    for row in highest.collect():
        best[row.a_id] = row.highest
    all_known = counts.count() <= frequent
    table = (counts if all_known else counts.orderBy(F.desc("documents"), "pair").limit(frequent)).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((_Counts(table["pair"].to_numpy(), table["documents"].to_numpy()), best))
    zero = F.lit(0).cast("long")
    if all_known:
        encoded = encoded.withColumn("more_best", zero).withColumn("more_sum", zero)
    else:
        rare = encoded.mapInArrow(_rare_links(byte_bpe, pieces, shared), "row long, pair long, links long")
        sums = rare.join(counts, "pair").join(highest, a_id == F.col("a_id")).groupBy("row").agg(
            F.sum(F.when(F.col("documents") == F.col("highest"), F.col("links")).otherwise(0)).alias("more_best"),
            F.sum(F.col("links") * F.col("documents")).alias("more_sum"))
        encoded = encoded.join(sums, "row", "left").withColumns({c: F.coalesce(c, zero) for c in ("more_best", "more_sum")})
    return encoded.mapInArrow(_looked_up(byte_bpe, pieces, shared), (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"))


def encoded_texts(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Both tokenizers' ids of every text, packed into binary columns and
    written to shared storage, so that texts are encoded once."""
    def run(batches):
        sides = byte_level(byte_bpe), sentence_pieces(pieces)
        for batch in batches:
            texts = batch.column("text")
            sizes = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy())
            for lo, hi in _spans(sizes, BLOCK_BYTES):
                plain = [t or "" for t in texts.slice(lo, hi - lo).to_pylist()]
                whole = [(" " + t).encode() if t else b"" for t in plain]
                ids = sides[0].encode([" " + t if t else "" for t in plain]), sides[1].encode(plain)
                same = [all(b"".join(map(side.token_bytes.__getitem__, own[i].tolist())) == text for side, own in zip(sides, ids))
                        for i, text in enumerate(whole)]
                packed = [pa.array([own[i].astype(_id_type(side)).tobytes() if ok else b"" for i, ok in enumerate(same)], pa.binary())
                          for side, own in zip(sides, ids)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(lo, hi - lo) for c in ("row", "doc_id")), *packed], ["row", "doc_id", "a", "b"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(run, "row long, doc_id long, a binary, b binary"))


def link_counts(encoded: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """(pair, documents): how many documents link the two ids of a pair. A pair
    is the A id times the size of B's vocabulary, plus the B id."""
    partial = stored(encoded.mapInArrow(_partial_counts(byte_bpe, pieces), "pair long, documents long").withColumn("part", F.spark_partition_id()))
    keys = stored(partial.select("pair").distinct())
    shards = 1 + keys.count() // SHARD_KEYS
    branches = 1 + partial.count() // (shards * SHARD_ROWS)
    shard = F.pmod(F.xxhash64("pair"), F.lit(shards)).cast("int").alias("shard")
    hashes = stored(keys.groupBy(shard).applyInArrow(_numbered_keys, "shard int, hash binary, keys binary"))
    branch = F.pmod(F.xxhash64("part", F.lit(1)), F.lit(branches)).cast("int").alias("branch")
    every = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(int(branches) - 1))))
    vectors = (partial.select(shard, branch, "pair", "documents").groupBy("shard", "branch")
               .cogroup(every.groupBy("shard", "branch")).applyInArrow(_dense_counts, "shard int, branch int, totals binary"))
    while branches > 1:
        branches = -(-branches // FAN_IN)
        vectors = vectors.withColumn("branch", F.expr(f"cast(branch div {FAN_IN} as int)")).groupBy("shard", "branch").applyInArrow(
            _summed, "shard int, branch int, totals binary")
    return vectors.join(hashes.select("shard", "keys"), "shard").mapInArrow(_as_rows, "pair long, documents long")


class _Counts:
    """Document counts under the numbers of a perfect hash, with the keys to verify a look-up."""

    def __init__(self, keys: np.ndarray, documents: np.ndarray):
        self.hash = PerfectHash(keys)
        order = np.argsort(self.hash.number(keys))
        self.keys, self.documents = keys[order], documents[order]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the pairs, and whether each is known here."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        number = self.hash.number(pairs)
        return self.documents[number], self.keys[number] == pairs


class _Aligned:
    """The tokens of a block of documents, their groups and their links."""

    def __init__(self, a: np.ndarray, b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray):
        self.a, self.b, self.n_docs, self.n_b_ids = a.astype(np.int64), b.astype(np.int64), len(bounds_a) - 1, len(size_b)
        end_a, end_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
        closes_a, closes_b = self._closing(end_a, end_b), self._closing(end_b, end_a)
        self.group_a, self.group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        self.count_a, self.count_b = np.bincount(self.group_a), np.bincount(self.group_b)
        self.first_b = np.cumsum(self.count_b) - self.count_b
        self.doc_a = np.repeat(np.arange(self.n_docs), np.diff(bounds_a))
        self.closes_a, self.closes_b = closes_a, closes_b

    @staticmethod
    def _closing(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        ends = np.zeros(own[-1] + 1 if len(own) else 0, bool)
        ends[other] = True
        return ends[own]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, pair, number of links), each document's pairs once, by document."""
        n_pairs = np.int64(self.n_b_ids) * (int(self.a.max()) + 1 if len(self.a) else 1)
        width = self.count_b[self.group_a] if len(self.a) else np.zeros(0, np.int64)
        keys, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for lo, hi in _spans(np.cumsum(width), LINK_BLOCK):
            w = width[lo:hi]
            within = np.arange(w.sum()) - np.repeat(np.cumsum(w) - w, w)
            b = self.b[np.repeat(self.first_b[self.group_a[lo:hi]], w) + within]
            key, n = np.unique(np.repeat(self.doc_a[lo:hi] * n_pairs + self.a[lo:hi] * self.n_b_ids, w) + b, return_counts=True)
            keys, times = _added_up(np.concatenate([keys, key]), np.concatenate([times, n])) if len(keys) else (key, n)
        return keys // n_pairs, keys % n_pairs, times


def _spans(running: np.ndarray, size: int):
    """Slices of rows whose sizes, given as a running total, add up to about ``size``; one row at least."""
    lo, before = 0, 0
    while lo < len(running):
        hi = max(lo + 1, int(np.searchsorted(running, before + size, "right")))
        yield lo, hi
        lo, before = hi, running[hi - 1]


def _added_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def _id_type(side) -> np.dtype:
    return np.min_scalar_type(len(side.token_bytes) - 1)


def _sizes(side) -> np.ndarray:
    return np.array([len(b) for b in side.token_bytes], np.int64)


def _ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column, and where each row's begin."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data.view(kind), (offsets - offsets[0]) // kind.itemsize


def _aligned_blocks(batches, byte_bpe: str, pieces: str):
    """(rows, their aligned tokens) for blocks of whole documents."""
    a, b = byte_level(byte_bpe), sentence_pieces(pieces)
    size_a, size_b = _sizes(a), _sizes(b)
    for batch in batches:
        running = np.cumsum(pc.binary_length(batch.column("a")).to_numpy())
        for lo, hi in _spans(running, BLOCK_BYTES):
            rows = batch.slice(lo, hi - lo)
            ids_a, bounds_a = _ids(rows.column("a"), _id_type(a))
            ids_b, bounds_b = _ids(rows.column("b"), _id_type(b))
            yield rows, bounds_a, bounds_b, _Aligned(ids_a, ids_b, bounds_a, bounds_b, size_a, size_b)


def _partial_counts(byte_bpe: str, pieces: str):
    def rows(pairs, documents):
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], ["pair", "documents"])

    def run(batches):
        pairs, documents = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, _, _, block in _aligned_blocks(batches, byte_bpe, pieces):
            own, n = np.unique(block.links()[1], return_counts=True)
            pairs, documents = _added_up(np.concatenate([pairs, own]), np.concatenate([documents, n]))
            if len(pairs) > FREQUENT:
                yield rows(pairs, documents)
                pairs, documents = pairs[:0], documents[:0]
        yield rows(pairs, documents)

    return run


def _numbered_keys(key: tuple, table: pa.Table) -> pa.Table:
    pairs = table["pair"].to_numpy()
    hashed = PerfectHash(pairs)
    ordered = pairs[np.argsort(hashed.number(pairs))]
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "hash": [pickle.dumps(hashed)], "keys": [ordered.tobytes()]})


def _dense_counts(key: tuple, rows: pa.Table, hashes: pa.Table) -> pa.Table:
    hashed, keys = pickle.loads(hashes["hash"][0].as_py()), np.frombuffer(hashes["keys"][0].as_py(), np.int64)
    totals, pairs = np.zeros(len(keys), np.int64), rows["pair"].to_numpy()
    np.add.at(totals, hashed.number(pairs), rows["documents"].to_numpy())
    return _vector(key, totals)


def _summed(key: tuple, table: pa.Table) -> pa.Table:
    return _vector(key, np.sum([np.frombuffer(t.as_py(), np.int64) for t in table["totals"]], axis=0))


def _vector(key: tuple, totals: np.ndarray) -> pa.Table:
    shard, branch = (pa.array([k.as_py()], pa.int32()) for k in key)
    return pa.table({"shard": shard, "branch": branch, "totals": [totals.tobytes()]})


def _as_rows(batches):
    for batch in batches:
        for keys, totals in zip(batch.column("keys"), batch.column("totals")):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(c.as_py(), np.int64)) for c in (keys, totals)], ["pair", "documents"])


def _rare_links(byte_bpe: str, pieces: str, shared):
    def run(batches):
        counts, _ = shared.value
        for rows, _, _, block in _aligned_blocks(batches, byte_bpe, pieces):
            doc, pair, links = block.links()
            rare = ~counts.look_up(pair)[1]
            row = rows.column("row").to_numpy()[doc[rare]]
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(pair[rare]), pa.array(links[rare])], ["row", "pair", "links"])

    return run


def _looked_up(byte_bpe: str, pieces: str, shared):
    def run(batches):
        counts, best = shared.value
        spelled = _SpelledIds(len(byte_level(byte_bpe).token_bytes), len(sentence_pieces(pieces).token_bytes))
        for rows, bounds_a, bounds_b, block in _aligned_blocks(batches, byte_bpe, pieces):
            doc, pair, links = block.links()
            documents, known = counts.look_up(pair)
            documents = np.where(known, documents, 0)
            is_best = known & (documents == best[pair // block.n_b_ids])
            first = np.searchsorted(doc, np.arange(block.n_docs + 1))
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            closed = np.diff(np.concatenate([[0], np.cumsum(block.closes_a)])[bounds_a])
            more_best, more_sum = (rows.column(c).to_numpy() for c in ("more_best", "more_sum"))
            numbers = [np.diff(bounds_a), np.diff(bounds_b), closed, total(links), total(links * is_best) + more_best, total(links * documents) + more_sum]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(n.astype(np.int64)) for n in numbers), spelled.groups(block, bounds_a, bounds_b)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return run


class _SpelledIds:
    """Writes groups of ids as text: every id is looked up with the mark that follows it."""

    def __init__(self, n_a: int, n_b: int):
        self._n_a, self._n_b = n_a, n_b
        self._table = pa.array([f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, (",", ";", ""))) for mark in marks for i in range(n)], pa.string())

    def groups(self, block: _Aligned, bounds_a: np.ndarray, bounds_b: np.ndarray) -> pa.Array:
        first_a = np.cumsum(block.count_a) - block.count_a
        ends_a = np.zeros(len(block.a), np.int64)
        ends_a[first_a + block.count_a - 1] = 1
        mark_b = block.closes_b.astype(np.int64)
        mark_b[bounds_b[1:][np.diff(bounds_b) > 0] - 1] = 2
        entry = np.zeros(len(block.a) + len(block.b), np.int64)
        # a group's A tokens come after the B tokens of all groups before it, its B tokens after its A tokens
        entry[np.arange(len(block.a)) + block.first_b[block.group_a] if len(block.a) else []] = block.a + ends_a * self._n_a
        entry[np.arange(len(block.b)) + (first_a + block.count_a)[block.group_b] if len(block.b) else []] = 2 * self._n_a + block.b + mark_b * self._n_b
        text = self._table.take(pa.array(entry))
        _, offsets, data = text.buffers()
        ends = np.frombuffer(offsets, np.int32)[:len(entry) + 1][bounds_a + bounds_b]
        return pa.StringArray.from_buffers(len(bounds_a) - 1, pa.py_buffer(ends.astype(np.int32).tobytes()), data)
