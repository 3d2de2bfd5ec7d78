"""Order MinHash fingerprints of texts, in built-in functions only.

A text is cut into short tokens; every run of three tokens is a k-mer, numbered
by its occurrence. K-mers are dealt to 64 buckets by hash. In each bucket the
two k-mers with the smallest hash of (k-mer, occurrence number) are selected,
put back in text order, and hashed as a tuple. Two texts agree in a bucket only
if they hold the same selected k-mers in the same order, so the share of equal
buckets falls with the edit distance, and with moved passages too, which plain
MinHash doesn't see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.storage import stored

#: Words, cut into pieces of at most so many characters where a script has no spaces.
TOKEN = r"\S{1,12}"
#: Low bits of a packed k-mer hold its position in the text; the six highest are its bucket.
_PLACE = (1 << 24) - 1


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with column ``name``: an array of up to 64 numbers, each a bucket
    (times 2^18) plus 18 bits of its tuple's hash, ascending by bucket.

    Equal texts have equal fingerprints. Null texts and those of white space
    have an empty one. The order of k-mers counts in a text's first 16.7 million
    tokens; those behind them count without it.
    """
    tokens, kmers, starts = F.col("_tokens"), F.col("_kmers"), F.col("_starts")
    bucket, kmer = (lambda x: F.shiftrightunsigned(x, 58)), (lambda x: F.shiftrightunsigned(x, 24))
    pack = lambda high, low: high.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(low.cast("long"))
    out = docs.withColumn("_tokens", F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0)))
    out = out.withColumn("_kmers", F.sort_array(F.transform(
        tokens, lambda t, i: pack(F.xxhash64(t, F.get(tokens, i + 1), F.get(tokens, i + 2)), F.least(i, F.lit(_PLACE))))))
    out = out.withColumn("_starts", F.filter(
        F.transform(kmers, lambda x, i: F.when((i == 0) | (bucket(x) != bucket(F.get(kmers, i - 1))), i)), lambda i: i.isNotNull()))

    def selected(start, k):
        end = F.coalesce(F.get(starts, k + 1), F.size(kmers))
        return let(F.slice(kmers, start + 1, end - start), code)

    def occurrence(own, x, i):
        """How many equal k-mers come before. They stand right before this one, so the first is found by halving steps."""
        same = lambda at: kmer(F.get(own, at)) == kmer(x)
        first = F.aggregate(F.lit([1 << n for n in range(30, -1, -1)]), i, lambda at, step: F.when(same(at - step), at - step).otherwise(at))
        return F.when(same(i - 1), i - first).otherwise(0).cast("long")

    def code(own):
        ranked = F.sort_array(F.transform(own, lambda x, i: pack(F.xxhash64(kmer(x), occurrence(own, x, i)), i)))
        picked = F.transform(F.slice(ranked, 1, 2), lambda r: F.get(own, r.bitwiseAND(F.lit(_PLACE)).cast("int")))
        in_order = F.sort_array(F.transform(picked, lambda x: F.shiftleft(x.bitwiseAND(F.lit(_PLACE)), 39).bitwiseOR(
            F.shiftrightunsigned(x, 25))))
        tuple_ = F.xxhash64(F.transform(in_order, lambda x: x.bitwiseAND(F.lit((1 << 39) - 1))))
        return (F.shiftleft(bucket(F.get(own, F.lit(0))), 18) + F.shiftrightunsigned(tuple_, 46)).cast("int")

    return out.withColumn(name, F.sort_array(F.transform(starts, selected))).drop("_tokens", "_kmers", "_starts")


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def likeness(x: Column, y: Column) -> Column:
    """Estimated share of k-mers that two texts have in common order, 0 to 1.

    A bucket agrees if both of its k-mers do, so the root of the share of equal
    buckets estimates the Jaccard similarity s, and 2 s / (1 + s) the common
    share. It is 1 for two empty fingerprints.
    """
    buckets = lambda a: F.transform(a, lambda v: F.shiftright(v, 18))
    used = F.size(F.array_union(buckets(x), buckets(y)))
    root = F.sqrt(F.size(F.array_intersect(x, y)) / used)
    return F.when(used == 0, 1.0).otherwise(2 * root / (1 + root))


def as_text(fingerprint: Column) -> Column:
    """Six hexadecimal digits per bucket."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 6, "0")), "")


def next_ids(ids: DataFrame) -> DataFrame:
    """``ids`` (doc_id, n_chars) with ``next_id`` in ascending order, the first
    after the last. Sorted in ranges, so no task holds all ids."""
    ranges = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    firsts = ranges.groupBy("part").agg(F.min("doc_id").alias("first"))  # one row per range
    order = Window.orderBy("part")
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy())).alias("after"))
    lead = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranges.withColumn("next_id", lead).join(firsts, "part").select("doc_id", "n_chars", F.coalesce("next_id", "after").alias("next_id"))


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id, text) and of an edited
    text, in which the beginning of the next document replaces the last half.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document). Null texts count as empty. Each doc_id should occur once; a
    repeated one is compared with every row of the next. Rows without a doc_id
    have no next document: they get their own fingerprint, and null for all that
    comes from the edited text or a comparison.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    unplaced = with_fingerprint(docs.where("doc_id is null"), "text", "own").select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.lit(None).cast("string").alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        F.lit(None).cast("string").alias("edited_fingerprint"), F.lit(None).cast("double").alias("near_edited"), F.lit(None).cast("double").alias("near_next"))
    docs = docs.where("doc_id is not null")
    order = next_ids(docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars")))
    # only the characters that the previous document takes travel to it
    need = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"))
    heads = docs.join(need, "doc_id").select(F.col("to").alias("doc_id"), "half", F.substring("text", F.lit(1), F.col("half")).alias("head"))
    n = F.char_length("text")
    edited = (docs.join(heads, "doc_id")
              .select("doc_id", "text", n.cast("long").alias("n_chars"), F.concat(F.substring("text", F.lit(1), n - F.col("half")), F.col("head")).alias("edited")))
    edited = edited.withColumn("edited_sha256", F.sha2(F.encode("edited", "UTF-8"), 256))
    prints = with_fingerprint(with_fingerprint(edited, "text", "own").drop("text"), "edited", "other").drop("edited")
    prints = stored(prints)
    after = prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next_own"))
    return (prints.join(order.select("doc_id", "next_id"), "doc_id").join(after, "next_id")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("other")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))
            .unionByName(unplaced))
