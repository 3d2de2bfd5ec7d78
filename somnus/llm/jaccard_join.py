"""Exact Jaccard self-join of documents on word n-grams, by universe partition.

Two shingle sets with a Jaccard similarity of at least t differ in at most
H = (1 - t) / (1 + t) * (|x| + |y|) shingles. Shingles are hashed into more
segments than that, so at least one segment is equal in both sets (pigeonhole),
and equal segments are found by a shuffle on their hash:

* Sets are grouped into size bands; H, and so the number of segments, depends on the band.
* Long sets index whole segments, and not all of them. With V + W spare segments,
  two similar sets have V + W + 1 equal ones, so each set may leave out V and W by
  an order that depends on the segments alone: what both keep still holds an equal
  one. First go the V with the fewest shingles, then, once all are counted, the W
  that most other sets hold. So lines that many texts share cost little.
* Short sets have few segments, so a single changed word would spoil a large
  part of them. They take half as many segments and index each one's
  one-deletion neighbourhood: the segment and the segment less each shingle.

Candidates are verified on the full shingle sets. Documents with equal sets are
one node throughout. Within a signature's nodes, all are first compared with
the node that shares most signatures; only nodes that this leaves in different
components are compared with each other, after a bound on their difference from
256 parity bits. So large groups of near copies don't turn into all their
pairs, and no link between different components is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.components import connected_components
from somnus.llm.storage import stored
from somnus.llm.words import Words, mix, shingles, word_blocks

#: Size bands ending at most here index one-deletion neighbourhoods.
SHORT_SET = 48
#: Spare segments of long sets, in percent of those that the pigeonhole needs.
SMALL, FREQUENT = 15, 5
#: A Python worker sends signatures on when it holds so many.
HELD_SIGNATURES = 400_000


def similar_documents(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Documents link when 100 * |intersection| >= ``percent`` * |union| of their
    distinct shingles; component_id is the smallest doc_id reachable by links.
    A-Z count as a-z. Texts shorter than a shingle are one shingle as a whole;
    null texts and texts without words have none and are alone in their
    component. Repeated rows stay repeated. Shingles and sets are told apart by
    64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(docs.mapInArrow(_summaries(shingle_words), "doc_id long, n_shingles long, node long"))
    shared = _shared_signatures(docs, shingle_words, percent)
    # the shingle sets of the nodes that share a signature, from one document each
    first = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = first.join(shared.select("node").distinct(), "node", "left_semi").select("doc_id")
    members = stored(docs.join(wanted, "doc_id", "left_semi")
                     .mapInArrow(_full_sets(shingle_words), "node long, n long, p0 long, p1 long, p2 long, p3 long, shingles array<long>")
                     .dropDuplicates(["node"]))

    # every node against the one of its signature that shares most
    rank = F.struct(F.col("n_shared"), F.col("node"))
    weight = shared.groupBy("node").agg(F.count("*").alias("n_shared"))
    leaders = shared.join(weight, "node").groupBy("signature").agg(F.max(rank).getField("node").alias("leader"))
    pairs = (shared.join(leaders, "signature").where("node <> leader")
             .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    links = stored(_verified(_within_bound(pairs, members, percent), members, percent))
    roots = connected_components(links)

    # what is left: nodes that share a signature but lie in different components
    placed = stored(shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    open_ = placed.groupBy("signature").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi").select("signature")
    small = members.drop("shingles")
    rest = placed.join(open_, "signature", "left_semi").join(small, "node")
    x, y = (rest.select([F.col(c).alias(f"{side}_{c}") for c in rest.columns]) for side in "xy")
    pairs = (x.join(y, (F.col("x_signature") == F.col("y_signature")) & (F.col("x_root") < F.col("y_root")) & _bound("x_", "y_", percent))
             .select(F.col("x_node").alias("a"), F.col("y_node").alias("b")).distinct())
    more = _verified(pairs, members, percent)
    roots = connected_components(links.unionByName(more))

    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))
    placed = sets.join(roots, "node", "left").select("doc_id", "n_shingles", group.alias("group"))
    smallest = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _bound(x: str, y: str, percent: int):
    """Whether the parity bits, which differ in no more places than the sets do, allow a link."""
    differ = sum((F.bit_count(F.col(f"{x}p{i}").bitwiseXOR(F.col(f"{y}p{i}"))) for i in range(4)), F.lit(0))
    return differ * (100 + percent) <= (F.col(f"{x}n") + F.col(f"{y}n")) * (100 - percent)


def _within_bound(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    small = members.drop("shingles")
    x, y = (small.select([F.col(c).alias(f"{side}_{c}") for c in small.columns]) for side in "xy")
    return (pairs.join(x, F.col("a") == F.col("x_node")).join(y, F.col("b") == F.col("y_node"))
            .where(_bound("x_", "y_", percent)).select("a", "b"))


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity.

    Spark compares them row by row: in batches for Python, both sides would hold
    tens of MB of sets for every task."""
    x, y = (members.select(F.col("node").alias(node), F.col("n").alias(f"{side}_n"), F.col("shingles").alias(side)) for node, side in ("ax", "by"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(x, "a").join(y, "b")
            .where(common * (100 + percent) >= (F.col("x_n") + F.col("y_n")) * percent).select("a", "b"))


def _shared_signatures(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(signature, node) for signatures of more than one node, less each set's most frequent ones."""
    bands = _bands(percent)
    every = docs.mapInArrow(_signatures(shingle_words, bands, percent), "signature long, node long, band int")
    same, own = Window.partitionBy("signature"), Window.partitionBy("node", "band")
    met = (every.select("*", F.min("node").over(same).alias("lo"), F.max("node").over(same).alias("hi"), F.count("*").over(same).alias("cost"))
           .where("lo <> hi").select("signature", "node", "band", "cost").distinct())
    frequent = F.array(*[F.lit(int(w)) for w in bands[:, 3]])
    return stored(met.withColumn("place", F.row_number().over(own.orderBy(F.desc("cost"), "signature")))
                  .where(F.col("place") > F.get(frequent, F.col("band"))).select("signature", "node"))


def _bands(percent: int) -> np.ndarray:
    """One row per size band: first size, segments, how many to leave out as the
    smallest (V) and as the most frequent (W), whether short, H.

    A band reaches from s to s / t^2, so a partner lies in the same or the next band."""
    rows, low = [], 1
    while low < 1 << 40:
        high = max(low + 1, int(low * (100 / percent) ** 2), -(-low * 100 // percent) + 1)
        differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
        if high - 1 <= SHORT_SET and differ:
            rows.append((low, (differ + 2) // 2, 0, 0, 1, differ))
        else:
            small, frequent = (-(-(differ + 1) * share // 100) for share in (SMALL, FREQUENT))
            rows.append((low, differ + 1 + small + frequent, small, frequent, 0, differ))
        low = high
    return np.array(rows, np.int64)


def _sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a block, ascending within each row, and row offsets."""
    row, value = shingles(words, size)
    if len(row) and (np.diff(row) < 0).any():
        order = np.argsort(row, kind="stable")
        row, value = row[order], value[order]
    bounds = np.searchsorted(row, np.arange(words.n_rows + 1))
    value = value.copy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        value[a:b].sort()
    first = np.ones(len(value), bool)
    first[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[first], np.searchsorted(row[first], np.arange(words.n_rows + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _nodes(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return mix(_sums(mix(value), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _summaries(size: int):
    def run(batches):
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                value, bounds = _sets(block, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first_row, block.n_rows), pa.array(np.diff(bounds)), pa.array(_nodes(value, bounds))],
                    ["doc_id", "n_shingles", "node"])

    return run


def _full_sets(size: int):
    def run(batches):
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                value, bounds = _sets(block, size)
                bit = np.uint64(1) << (value & np.uint64(63))
                lane = (value >> np.uint64(6)) & np.uint64(3)
                parity = []
                for i in range(4):
                    total = np.zeros(len(value) + 1, np.uint64)
                    np.bitwise_xor.accumulate(np.where(lane == i, bit, np.uint64(0)), out=total[1:])
                    parity.append(pa.array((total[bounds[1:]] ^ total[bounds[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_nodes(value, bounds)), pa.array(np.diff(bounds)), *parity,
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(value.view(np.int64)))],
                    ["node", "n", "p0", "p1", "p2", "p3", "shingles"])

    return run


def _signatures(size: int, bands: np.ndarray, percent: int):
    def run(batches):
        for batch in batches:
            found, held = [], 0
            for block in word_blocks(batch.column("text")):
                parts = list(_block_signatures(*_sets(block, size), bands, percent))
                found, held = found + parts, held + sum(len(part[0]) for part in parts)
                if held > HELD_SIGNATURES:
                    yield _distinct(found)
                    found, held = [], 0
            if found:
                yield _distinct(found)

    return run


def _distinct(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The signatures of several blocks, so that copies close to each other give each only once."""
    signature, node, band = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((node, signature))
    signature, node, band = signature[order], node[order], band[order]
    first = np.ones(len(node), bool)
    first[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
    return pa.RecordBatch.from_arrays(
        [pa.array(signature[first].view(np.int64)), pa.array(node[first]), pa.array(band[first].astype(np.int32))],
        ["signature", "node", "band"])


def _block_signatures(value: np.ndarray, bounds: np.ndarray, bands: np.ndarray, percent: int):
    """(signatures, nodes, bands) of a block's sets under their own size band, and under
    the next one if a partner may lie there."""
    count, node = np.diff(bounds), _nodes(value, bounds)
    own = np.searchsorted(bands[:, 0], count, "right") - 1
    for step in (0, 1):
        band = own + step
        near = count * 100 // percent >= bands[band, 0]
        # where no difference is allowed, only equal sets link, and those are one node
        rows = np.flatnonzero((count > 0) & near & (bands[band, 5] > 0))
        if not len(rows):
            continue
        _, segments, small, _, short, _ = bands[band[rows]].T
        # the shingles of these rows, still ascending; a segment is a range of hashes
        size = count[rows]
        row = np.repeat(np.arange(len(rows)), size)
        part = value[np.repeat(bounds[rows] - np.cumsum(size) + size, size) + np.arange(len(row))]
        offset = np.append(0, np.cumsum(segments))
        flat = offset[row] + (((part >> np.uint64(32)) * segments[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(flat, np.arange(offset[-1] + 1))
        content, length = mix(part), np.diff(edges)
        total = _sums(content, edges)
        of = np.repeat(np.arange(len(rows)), segments)
        key = mix((band[rows][of] << 32 | (np.arange(offset[-1]) - offset[of])).astype(np.uint64))
        by_length = np.argsort(of << 32 | length, kind="stable")
        keep = np.ones(len(of), bool)
        keep[by_length[np.arange(len(of)) - offset[of] < small[of]]] = False
        yield mix(total + key)[keep], node[rows][of][keep], band[rows][of][keep]
        less = short[row] == 1
        yield mix(total[flat] - content + key[flat])[less], node[rows][row][less], band[rows][row][less]
