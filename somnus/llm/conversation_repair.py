"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty or has an optional system turn and then user and assistant
turns in alternation, ending with an assistant turn. Turns may be kept, given another
role, deleted or inserted. A depth-first branch and bound finds the cheapest edits.

Turns are put in order by a range sort, so a conversation of any length spreads over
tasks. It is searched in pieces of neighbouring turns, for every state that a
piece may begin and end in, and the pieces are then chained. A turn counts as one
letter there, so that pieces with the same letters are searched once.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.storage import stored

#: A piece has up to 2^10 neighbouring turns.
PIECE_BITS = 10
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
_BLANKS = " \t\n\x0b\x0c\r"
#: A turn's letter says whether it is fine, truncated or must go, each for the roles system, user, assistant and others.
_LETTERS = "suaoSUAO1234"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state that a role leads to, and the role that may be inserted or given in each state.
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_WANTED = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_ROLES = {"u": "user", "a": "assistant"}
#: Turns to insert at the end of a conversation.
_TAIL = {_START: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}


def marked_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order, with position and fault.

    The order is that of turn, nulls first, then role and text. fault is the first that
    applies: blank (nothing but ASCII white space), duplicate (role and text stood in
    the conversation before) or truncated (doesn't end with ``.``, ``!`` or ``?``).
    A null role or text is empty, a null conv_id a conversation of its own.
    """
    copy = F.monotonically_increasing_id()
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    keys = ["conv_id", "turn", "role", "_start", "_hash", "_copy"]
    placed = (plain.withColumns({"_start": F.left("text", F.lit(40)), "_hash": F.xxhash64("text"), "_copy": copy})
              .repartitionByRange(*keys).sortWithinPartitions(*keys).select(*plain.columns, F.monotonically_increasing_id().alias("position")))
    placed = stored(placed)
    same = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"))
    first = placed.groupBy("conv_id", same.alias("same")).agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    last = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return stored(placed.join(first, "position", "left").withColumn("fault", fault).drop("first"))


def repaired_turns(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of ``marked`` turns, as two tables.

    One has a row per edit: conv_id, piece and step (which order it), edit (K keep, R
    give another role, D delete, I insert), turn, role and text. Edits with equal
    costs are chosen so that their letters, read in a row, come first in ASCII order. The
    other has conv_id, cost, illegal (neighbouring turns whose roles can't follow each
    other) and audit (all letters in a row).

    Keeping costs 0, another role 1, deleting 2 and inserting 5; blank and duplicate turns
    must go, and each truncated one that stays costs 5 more. One task chains the
    pieces of a conversation, and holds a byte for each of its turns.
    """
    begins = F.col("role").startswith
    role = F.when(begins("s"), 1).when(begins("u"), 2).when(begins("a"), 3).otherwise(4)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    letter = F.substring(F.lit(_LETTERS), role + kind, F.lit(1))
    pieces = (marked.groupBy("conv_id", F.shiftright("position", PIECE_BITS).alias("piece"))
              .agg(F.min("position").alias("first"), F.array_sort(F.collect_list(F.struct("position", letter.alias("letter")))).alias("letters"))
              .withColumn("letters", F.array_join("letters.letter", "")))
    chained = stored(pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        _chain, "conv_id long, piece long, first long, letters string, state int, audit string, cost long, illegal long"))
    totals = chained.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"),
        F.array_join(F.array_sort(F.collect_list(F.struct("piece", "audit")))["audit"], "").alias("audit"))
    edits = chained.mapInArrow(_edits, "conv_id long, piece long, step int, position long, edit string, new_role string")
    texts = marked.select("position", "turn", "role", "text")
    rows = edits.join(texts, "position", "left").select(
        "conv_id", "piece", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows, totals


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conv_id of ``conversations``: gaps (missing turn numbers), blank, duplicate,
    truncated, illegal, cost, audit and repaired_sha256, the digest of the repaired
    ``role:text`` lines. A conversation without turns has zeros and an empty repair."""
    marked = marked_turns(turns)
    rows, totals = repaired_turns(marked)
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = marked.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    digests = (rows.where("edit <> 'D'").select("conv_id", "piece", "step", F.concat("role", F.lit(":"), "text").alias("line"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "piece", "step")
               .mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
    report = conversations.select("conv_id").distinct()
    for i, part in enumerate((faults, totals, digests)):
        other = part.withColumnRenamed("conv_id", f"_id{i}")
        report = report.join(other, F.col("conv_id").eqNullSafe(F.col(f"_id{i}")), "left").drop(f"_id{i}")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers), F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def _moves(letter: str, state: int):
    """(edit, turns used, next state, cost) of everything that may be done before or with a turn."""
    kind, role = divmod(_LETTERS.index(letter), 4)
    late = TRUNCATED if kind == 1 else 0
    yield "D", 1, state, DELETE
    yield "I", 0, _NEXT[state, _WANTED[state]], INSERT
    if kind < 2:
        follows = _NEXT.get((state, "suao"[role]))
        if follows is not None:
            yield "K", 1, follows, KEEP + late
        yield "R", 1, _NEXT[state, _WANTED[state]], REROLE + late


@lru_cache(50_000)
def _lower_bounds(letters: str, end: int) -> list[list[float]]:
    """For every turn and state, the least that the rest costs when it ends in state ``end``."""
    bounds = [[0 if s == end else float("inf") for s in range(4)]]
    for letter in reversed(letters):
        after, here = bounds[-1], [float("inf")] * 4
        moves = [list(_moves(letter, s)) for s in range(4)]
        for s in range(4):
            here[s] = min((cost + after[to] for _, used, to, cost in moves[s] if used), default=float("inf"))
        for _ in range(3):  # insertions lead from one state to another before the same turn
            here = [min([here[s], *(cost + here[to] for _, used, to, cost in moves[s] if not used)]) for s in range(4)]
        bounds.append(here)
    return bounds[::-1]


@lru_cache(50_000)
def cheapest_edits(letters: str, begin: int, end: int) -> tuple[int, str] | None:
    """(cost, edits) that lead through the turns from one state to another, or
    None if nothing does. Turns are inserted before others only.

    Depth-first, with the most promising edit first. A prefix is left when the least that the
    rest can cost takes it past the best solution so far, or when another prefix reached
    the same turn and state at a lower cost, or at the same with smaller letters.
    """
    bounds, best, reached = _lower_bounds(letters, end), None, {}
    if bounds[0][begin] == float("inf"):
        return None
    stack = [(0, "", 0, begin)]
    while stack:
        cost, audit, at, state = stack.pop()
        least = cost + bounds[at][state]
        if best and (least > best[0] or least == best[0] and audit >= best[1][:len(audit)]):
            continue
        if (at, state) in reached and reached[at, state] <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == len(letters):
            best = cost, audit
            continue
        ahead = [(cost + more + bounds[at + used][to], edit, (cost + more, audit + edit, at + used, to)) for edit, used, to, more in _moves(letters[at], state)]
        stack += [node for least, _, node in sorted(ahead, reverse=True) if least < float("inf")]
    return best


def _chain(batches):
    """Choose the states between the pieces of every conversation, in their order."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "first", "letters"))))
    out = []
    for conv_id, pieces in groupby(rows, key=lambda r: r[0]):
        # per state: cost so far and its place in the order of edits so far
        costs, ways, done = {_START: (0, 0)}, [], []
        for _, piece, first, letters in pieces:
            reached = {}
            for begin, (cost, place) in costs.items():
                for end in range(4):
                    found = cheapest_edits(letters, begin, end)
                    if found and (end not in reached or (cost + found[0], place, found[1]) < reached[end][0]):
                        reached[end] = (cost + found[0], place, found[1]), begin
            order = sorted(reached, key=lambda s: reached[s][0][1:])
            costs = {s: (reached[s][0][0], order.index(s)) for s in reached}
            ways.append({s: begin for s, (_, begin) in reached.items()})
            done.append((piece, first, letters))
        state = min(costs, key=lambda s: (costs[s][0] + INSERT * len(_TAIL[s]), costs[s][1]))
        total, tail, chosen = costs[state][0] + INSERT * len(_TAIL[state]), _TAIL[state], []
        for (piece, first, letters), before in zip(reversed(done), reversed(ways)):
            begin = before[state]
            chosen.append((conv_id, piece, first, letters, begin, cheapest_edits(letters, begin, state)[1] + tail))
            state, tail = begin, ""
        last = ""
        for row in reversed(chosen):
            roles = last + "".join("sua-"[_LETTERS.index(c) % 4] for c in row[3])
            out.append((*row, total, sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))))
            last, total = roles[-1], 0
            if len(out) >= 1000:
                yield _batch(out, _CHAINED)
                out = []
    yield _batch(out, _CHAINED)


_CHAINED = {"conv_id": pa.int64(), "piece": pa.int64(), "first": pa.int64(), "letters": pa.string(), "state": pa.int32(), "audit": pa.string(), "cost": pa.int64(), "illegal": pa.int64()}
_EDITS = {"conv_id": pa.int64(), "piece": pa.int64(), "step": pa.int32(), "position": pa.int64(), "edit": pa.string(), "new_role": pa.string()}


def _batch(rows: list[tuple], types: dict) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], [*types])


def _edits(batches):
    """One row per edit, with the turn that it concerns and the role that it gives."""
    columns = "conv_id", "piece", "first", "letters", "state", "audit"
    for batch in batches:
        for conv_id, piece, first, letters, state, audit in zip(*(batch.column(c).to_pylist() for c in columns)):
            out, at = [], 0
            for step, edit in enumerate(audit):
                role = _WANTED[state] if edit in "IR" else "suao"[_LETTERS.index(letters[at]) % 4]
                out.append((conv_id, piece, step, None if edit == "I" else first + at, edit, _ROLES[role] if edit in "IR" else None))
                state = state if edit == "D" else _NEXT[state, role]
                at += edit != "I"
            yield _batch(out, _EDITS)


def _digests(batches):
    """SHA-256 of every conversation's lines, read as a stream."""
    current, digest = (), None
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        for conv_id, line in zip(ids, batch.column("line")):
            if current != (conv_id,):
                if digest:
                    yield pa.RecordBatch.from_arrays([pa.array([current[0]], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
                current, digest = (conv_id,), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_py().encode())
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current[0]], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
