"""Benchmark passages against a search for every window in every document."""

import random
import re

from somnus.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(docs, items, window):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, passage in items:
            passage = words(passage)
            n = min(window, len(passage))
            windows = {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= {str(item_id)} - {"None"}
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_every_shared_window_is_found(rows):
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 12, 30, 80]))) for i in range(30)]
    items += [(7, text(20)), (100, None), (101, " .,- "), (102, "Only"), (None, text(15)), (103, items[0][1].upper()), (104, "ein Käse – und «mehr»")]
    docs = []
    for i in range(120):
        parts = [text(rng.randrange(30))]
        for _ in range(rng.choice([0, 1, 1, 3])):
            passage = rng.choice(items)[1] or ""
            cut = passage.split(" ")
            first = rng.randrange(max(len(cut) - 5, 1))
            parts += [" ".join(cut[first:first + rng.randrange(5, 40)]).replace(" ", rng.choice([" ", ", ", "\n"])), text(rng.randrange(4))]
        docs.append((i, " ".join(parts)))
    docs += [(500, None), (501, ""), (502, "?!"), (503, "only ONLY"), (3, items[2][1]), (3, items[2][1]), (504, (items[4][1] + " ") * 300)]
    clash = [(*d, "x") for d in docs]
    got = benchmark_overlap(rows(clash, "doc_id long, text string, row string"), rows(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == searched(docs, items, 10)
    assert all(r.n_hit == sum(s.end - s.first for s in r.spans) for r in got)


def test_empty_tables(rows):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert benchmark_overlap(rows([], docs), rows([(1, "a b c")], items)).count() == 0
    [row] = benchmark_overlap(rows([(1, "a b c")], docs), rows([], items)).collect()
    assert (row.n_words, row.n_hit, row.spans, row["items"]) == (3, 0, [], [])
