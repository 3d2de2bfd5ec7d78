"""Which documents hold passages of a benchmark, found by winnowing.

A passage counts as held when ten of its words in a row stand in the document. Of the
five-word runs inside every ten words, the one with the least hash is their
fingerprint, so equal passages have equal fingerprints wherever they stand, and few
runs are ever chosen. The benchmark's fingerprints go to all tasks as a bit field.
Where a document's fingerprint is among them, the hit is extended to the ten words
that chose it, and these are joined with the ten-word windows of the benchmark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.bit_field import bit_field, listed
from somnus.llm.storage import stored
from somnus.llm.words import Words, mix, word_blocks

#: Words are runs of digits, letters and characters beyond ASCII.
_BETWEEN_WORDS = np.ones(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _BETWEEN_WORDS[_first:_last + 1] = False


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, spans and items.

    ``benchmark`` has item_id and text. n_hit counts the document's words inside any
    occurrence of ``window`` consecutive words of an item, or of a whole item that has
    fewer. spans has these words' ranges (first and end, counted in words), items the ids of
    the items found, as text and in text order. A-Z and a-z are alike.

    Texts that are null or have no words match nothing. Repeated documents are reported
    each, items that repeat an id count as one, and an item without an id marks words
    but isn't listed. Windows are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    windows = stored(benchmark.select("item_id", "text").mapInArrow(_item_windows(window), "item string, size int, print long, window long"))
    # items with the same windows are looked up together
    of_window = stored(windows.groupBy("size", "window").agg(F.array_sort(F.collect_set("item")).alias("items")).withColumn("item_set", F.xxhash64("items")))
    sizes = sorted(r.size for r in windows.select("size").distinct().collect())  # 1 to window
    fields = spark.sparkContext.broadcast(bit_field(windows.select("print")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(rows.mapInArrow(_candidates(window, sizes, fields),
                                   "row long, doc_id long, n_words long, candidates array<struct<first:int,size:int,window:long>>"))
    hits = (found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
            .join(of_window.select("size", "window", "item_set"), ["size", "window"]))
    in_order = Window.partitionBy("row").orderBy("first", "size")
    hits = hits.withColumn("end", F.col("first") + F.col("size"))
    hits = hits.withColumn("opens", F.col("first") > F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1)))
    spans = (hits.withColumn("span", F.sum(F.col("opens").cast("int")).over(in_order)).groupBy("row", "span")
             .agg(F.struct(F.min("first").alias("first"), F.max("end").alias("end")).alias("range"), F.collect_set("item_set").alias("item_sets")))
    per_row = stored(spans.groupBy("row").agg(
        F.array_sort(F.collect_list("range")).alias("spans"), F.sum(F.col("range.end") - F.col("range.first")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_sets")))).alias("item_sets")))
    # documents that hold the same passages share one list of items
    lists = (per_row.select("item_sets").distinct().withColumn("item_set", F.explode("item_sets"))
             .join(of_window.select("item_set", "items").distinct(), "item_set").select("item_sets", F.explode("items").alias("item"))
             .groupBy("item_sets").agg(F.array_sort(F.collect_set("item")).alias("items")))
    overlap = per_row.join(lists, "item_sets", "left").select("row", "spans", "n_hit", "items")
    nothing = found.select("doc_id", "n_words", "row").join(overlap, "row", "left")
    return nothing.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.expr("cast(array() as array<struct<first:int,end:int>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def _runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from every word on, and whether they lie in one text."""
    n = max(len(words.hash) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = mix(total + words.hash[i:i + n] + np.uint64(i + 1))
    return total, words.row[:n] == words.row[size - 1:size - 1 + n]


def _fingerprints(words: Words, size: int, whole: np.ndarray, window: int) -> np.ndarray:
    """The least hash among the runs of half the length inside each window; shorter windows stand for themselves."""
    if size < window or window == 1:
        return whole
    part = (window + 1) // 2
    runs = _runs(words, part)[0]
    least = runs[:len(whole)].copy()
    for i in range(1, window - part + 1):
        np.minimum(least, runs[i:i + len(whole)], out=least)
    return least


def _item_windows(window: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("item_id").cast(pa.string())
            for block in word_blocks(batch.column("text"), separators=_BETWEEN_WORDS):
                size_of = np.minimum(np.diff(block.row_bounds()), window)
                for size in np.unique(size_of[size_of > 0]).tolist():
                    whole, inside = _runs(block, size)
                    prints = _fingerprints(block, size, whole, window)
                    at = np.flatnonzero(inside & (size_of[block.row[:len(whole)]] == size))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(block.first_row + block.row[at])), pa.array(np.full(len(at), size, np.int32)),
                         pa.array(prints[at].view(np.int64)), pa.array(whole[at].view(np.int64))], ["item", "size", "print", "window"])

    return run


def _candidates(window: int, sizes: list[int], fields):
    def run(batches):
        field = fields.value
        for batch in batches:
            for block in word_blocks(batch.column("text"), separators=_BETWEEN_WORDS):
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint64))]
                for size in sizes:
                    whole, inside = _runs(block, size)
                    prints = _fingerprints(block, size, whole, window)
                    at = np.flatnonzero(inside & listed(field, prints))
                    found.append((at, np.full(len(at), size, np.int32), whole[at]))
                at, size, whole = (np.concatenate(c) for c in zip(*found))
                order = np.argsort(at, kind="stable")
                at, size, whole = at[order], size[order], whole[order]
                bounds = block.row_bounds()
                first = (at - bounds[block.row[at]]).astype(np.int32)
                struct = pa.StructArray.from_arrays([pa.array(first), pa.array(size), pa.array(whole.view(np.int64))], ["first", "size", "window"])
                offsets = pa.array(np.searchsorted(at, bounds).astype(np.int32))
                rows = batch.slice(block.first_row, block.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, struct)],
                    ["row", "doc_id", "n_words", "candidates"])

    return run
