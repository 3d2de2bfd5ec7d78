"""The join against a brute-force comparison of all pairs of small texts."""

import random
import re

import pytest

from somnus.llm.components import connected_components
from somnus.llm.jaccard_join import _verified, similar_documents


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()


def brute_force(texts, size, percent):
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_components_match_all_pairs(rows, size, percent):
    rng = random.Random(size)
    texts = {}
    common = [f"c{i}" for i in range(60)]
    for base in range(25):
        length = rng.choice([1, 2, 4, 9, 15, 25, 40, 90, 200, 700])
        words = [f"w{rng.randrange(5000)}" for _ in range(length)]
        if base % 5 == 0:
            words = common + words  # a passage that many documents share
        for _ in range(rng.choice([1, 2, 12])):
            texts[len(texts)] = " ".join(edited(rng, words, rng.choice([0, 0, 1, 2, 3, length // 12])))
    texts |= {9001: None, 9002: "", 9003: " \n\t ", 9004: "ONE Two", 9005: "one two", -5: "é x y", 9007: "é x y"}
    got = similar_documents(rows(list(texts.items()), "doc_id long, text string"), shingle_words=size, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_force(texts, size, percent)


def test_empty_table_and_repeated_rows(rows):
    assert similar_documents(rows([], "doc_id long, text string")).count() == 0
    got = similar_documents(rows([(2, "a b c"), (2, "a b c"), (1, "A b c")], "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1), (2, 1, 1), (2, 1, 1)]


def test_chain_becomes_one_component(rows):
    chain = rows([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 101)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(chain).collect()}
    assert roots == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_pairs_are_compared_where_they_are_joined(spark):
    """Two sets that share 9 of 11 parts. Sending both sets of every pair to Python took memory in each task."""
    members = spark.sql("select node, 400L as n, sequence(node * 40L, node * 40L + 399L) as shingles from values (0L), (1L) as t(node)")
    pairs = spark.createDataFrame([(0, 1)], "a long, b long")
    links = _verified(pairs, members, 81)
    assert [tuple(r) for r in links.collect()] == [(0, 1)]
    assert _verified(pairs, members, 82).count() == 0
    assert "InArrow" not in links._jdf.queryExecution().toString()
