"""Repairs against a uniform-cost search over whole conversations."""

import hashlib
import heapq
import random

import pytest

from somnus.llm import conversation_repair as repair

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
WANTED = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def searched(turns):
    """(faults, cost, audit, repaired lines) of turns that are in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return faults, cost, audit, lines
        if (at, last) in done:
            continue
        done.add((at, last))
        new = WANTED[last]
        heapq.heappush(queue, (cost + 5, audit + "I", at, new[0], (*lines, f"{new}:")))
        if at < len(turns):
            _, role, text = turns[at]
            late = 5 * (faults[at] == "truncated")
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, lines))
            if faults[at] in ("", "truncated"):
                heapq.heappush(queue, (cost + 1 + late, audit + "R", at + 1, new[0], (*lines, f"{new}:{text}")))
                if (last, role[:1]) in FOLLOWS:
                    heapq.heappush(queue, (cost + late, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))


@pytest.mark.parametrize("piece_bits", [repair.PIECE_BITS, 2])
def test_repairs_are_cheapest(rows, monkeypatch, piece_bits):
    monkeypatch.setattr(repair, "PIECE_BITS", piece_bits)
    rng = random.Random(piece_bits)
    # made-up turns, deliberately out of order, cut off, repeated or blank
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", "Été. \n", "fine.\t"]
    turns = {c: [(rng.choice([None, *range(n)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  rng.choice(texts) + rng.choice(["", "", str(rng.randrange(9)) + "."])) for _ in range(n)]
             for c, n in enumerate([0, 1, 1, 2, 2, 3, 4, 5, 6, 8, 8, 13, 30, 200])}
    table = rows([(c, *t, 1) for c, own in turns.items() for t in own], "conv_id long, turn long, role string, text string, position int")
    got = {r.conv_id: r for r in repair.repair_report(table, rows([(c,) for c in turns], "conv_id long")).collect()}
    assert got.keys() == turns.keys()
    for conv_id, own in turns.items():
        own = sorted(own, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, cost, audit, lines = searched(own)
        numbers = {t for t, _, _ in own if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        row = got[conv_id]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (row.gaps, row.illegal, row.cost, row.audit) == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, illegal, cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_nulls_and_empty_tables(rows):
    schema = "conv_id long, turn long, role string, text string"
    ids = rows([(1,), (None,)], "conv_id long")
    report = repair.repair_report(rows([(None, 0, None, None), (None, 1, "user", "Hi.")], schema), ids).collect()
    assert {r.conv_id: (r.blank, r.audit) for r in report} == {1: (0, ""), None: (1, "DD")}
    assert repair.repair_report(rows([], schema), ids.limit(0)).count() == 0
