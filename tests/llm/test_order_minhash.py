"""Fingerprints against a plain-Python version of Order MinHash."""

import random
import re
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from somnus.llm.order_minhash import with_fingerprint

LOW = (1 << 64) - 1


def hashed(*values):
    """Spark's xxhash64 of strings and longs."""
    seed = 42
    for value in values:
        if value is not None:
            seed = xxhash.xxh64_intdigest(value.encode() if isinstance(value, str) else (value & LOW).to_bytes(8, "little"), seed)
    return seed


def fingerprint(text):
    tokens = re.findall(r"\S{1,12}", text or "", re.ASCII)
    seen, buckets = Counter(), defaultdict(list)
    for place in range(len(tokens)):
        kmer = hashed(*tokens[place:place + 3]) >> 24
        number = hashed(kmer, seen[kmer]) >> 24
        buckets[kmer >> 34].append((number - (1 << 40) * (number >> 39), kmer, place))  # signed order
        seen[kmer] += 1
    out = []
    for bucket, own in buckets.items():
        # equal numbers go by k-mer and then by place
        own.sort(key=lambda x: (x[0], x[1], x[2]))
        chosen = sorted(own[:2], key=lambda x: x[2])
        out.append((bucket << 18) + (hashed(*(((kmer << 24 | place) >> 25) & ((1 << 39) - 1) for _, kmer, place in chosen)) >> 46))
    return sorted(out)


def test_equals_a_plain_version(rows):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abcde") * rng.randint(1, 3) for _ in range(n)) for n in (1, 2, 3, 10, 500, 3000)]
    texts += [None, "", " \n", "same " * 700, "é" * 40, " ".join(f"w{i}" for i in range(2000))]
    got = with_fingerprint(rows(list(enumerate(texts)), "doc_id int, text string"), "text", "print").collect()
    assert {r.doc_id: r.print for r in got} == {i: fingerprint(t) for i, t in enumerate(texts)}


def test_long_texts_take_time_in_proportion(rows):
    """A text of 300,000 words with few different ones, so that k-mers repeat often."""
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(300_000)), lambda i: (F.hash(i) % 40).cast("string")), " ")
    assert len(with_fingerprint(rows([(1,)], "doc_id int").withColumn("text", text), "text", "print").first().print) == 64
