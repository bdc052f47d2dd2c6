"""Repair of conversations whose turns were lost, repeated, emptied, cut or given the wrong role.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns are kept (cost 0), given the role user or assistant (1), deleted (2), or inserted without text (5).
Blank and repeated turns must go; a turn that is cut short costs 5 more if it stays. The cheapest edits are
chosen, of equally cheap ones those whose initials D, I, K and R spell the least word.

What may follow depends on the last role alone, so four states tell all about the turns before. Edits are found
by divide and conquer: costs from the front and costs from the back meet in the middle turn, the best state there
splits the task in two, and no more than one cost per state is kept for each half. The same meeting of costs
joins the parts of a conversation that is too long for one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweb.session import shared_dir

BLANK = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
INSERTS_TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
RETITLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
LEGAL_PAIRS = ("su", "ua", "au")
ROWS_SENT = 20_000

Front = dict[int, tuple[int, int]]     # state: cost, and place of its edits in alphabetical order
Moves = dict[int, dict[int, tuple[int, str]]]


def follow(state: int, initial: str) -> int | None:
    """The state after a turn whose role has this initial, if it may stand there."""
    if initial == "s" and state == START:
        return SYSTEM
    role, after = NEXT[state]
    return after if initial == role[0] else None


@lru_cache(maxsize=1000)
def moves(initial: str, truncated: bool) -> Moves:
    """For each state before a turn and each one after it, the cheapest edits and their cost."""
    found: Moves = {}
    for start in range(4):
        ways = [(start, DELETE, "D")]
        state, stays = start, CUT_SHORT * truncated
        for inserted in range(3):
            kept = follow(state, initial)
            if kept is not None:
                ways.append((kept, INSERT * inserted + stays, "I" * inserted + "K"))
            ways.append((NEXT[state][1], INSERT * inserted + RETITLE + stays, "I" * inserted + "R"))
            state = NEXT[state][1]
        found[start] = {end: min(way[1:] for way in ways if way[0] == end) for end, *_ in ways}
    return found


def ranked(best: dict[int, tuple]) -> Front:
    """Costs by state, with the order of the edits that lead there."""
    order = sorted(best, key=lambda state: best[state][1:])
    return {state: (best[state][0], place) for place, state in enumerate(order)}


def forward(turns: Iterable[Moves], front: Front) -> Front:
    """Costs after the turns. Edits of different states differ before either ends, so their order decides for good."""
    for turn in turns:
        best: dict[int, tuple] = {}
        for start, (cost, place) in front.items():
            for end, (more, edits) in turn[start].items():
                way = (cost + more, place, edits)
                if end not in best or way < best[end]:
                    best[end] = way
        front = ranked(best)
    return front


def backward(turns: list[Moves], end: int) -> dict[int, int]:
    """Costs from every state before the turns to ``end`` after them."""
    costs = {end: 0}
    for turn in reversed(turns):
        costs = {s: min(more + costs[e] for e, (more, _) in ways.items() if e in costs)
                 for s, ways in turn.items() if any(e in costs for e in ways)}
    return costs


def cheapest_edits(turns: list[Moves], start: int, end: int) -> list[str]:
    """For every turn the inserts before it and its own edit, leading from one state to another."""
    if len(turns) < 2:
        return [turn[start][end][1] for turn in turns]
    middle = len(turns) // 2
    front, back = forward(turns[:middle], {start: (0, 0)}), backward(turns[middle:], end)
    cross = min((s for s in front if s in back), key=lambda s: (front[s][0] + back[s], front[s][1]))
    return cheapest_edits(turns[:middle], start, cross) + cheapest_edits(turns[middle:], cross, end)


def best_end(front: Front) -> int:
    return min(front, key=lambda s: (front[s][0] + INSERT * INSERTS_TO_END[s], front[s][1]))


def states_between(parts: list[dict[int, Front]]) -> list[int]:
    """The states at the borders of a conversation's parts, given each part's costs from every state."""
    front: Front = {START: (0, 0)}
    came: list[dict[int, int]] = []
    for part in parts:
        best: dict[int, tuple] = {}
        for start, (cost, place) in front.items():
            for end, (more, order) in part[start].items():
                way = (cost + more, place, order, start)
                if end not in best or way < best[end]:
                    best[end] = way
        came.append({end: way[3] for end, way in best.items()})
        front = ranked({end: way[:3] for end, way in best.items()})
    states = [best_end(front)]
    for step in reversed(came):
        states.append(step[states[-1]])
    return states[::-1]


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict]]]:
    """The rows of each conversation in turn; they come sorted."""
    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["conv_id"] != key:
                yield key, rows
                rows = []
            key = row["conv_id"]
            rows.append(row)
    if rows:
        yield key, rows


def stays(row: dict) -> bool:
    return not (row["blank"] or row["repeated"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """One row for all equal turns of a conversation, without its text, in order and spread over ``part``s.

    Rows are dealt by their order, so a long conversation lies in several parts. The result is checkpointed:
    later steps must find the same parts.
    """
    shared_dir(turns.sparkSession)
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANK))
    plain = turns.select("conv_id", "turn", "role", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"),
                         F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"), (said == "").alias("blank"),
                         (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    merged = plain.groupBy(*plain.columns).agg(F.count("*").alias("times"))
    same = F.struct("conv_id", "role", "text_key")
    first = (merged.groupBy(same.alias("same")).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    known = merged.join(first, same == F.col("same"), "left").withColumn(
        "repeated", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))).drop("same", "first")
    order = ["conv_id", "turn", "role", "text_key"]
    return known.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()


def border_states(ordered: DataFrame) -> dict[tuple[int | None, int], tuple[int, int, dict | None]]:
    """For each part of a divided conversation: the states before and after it, and the last turn before it.

    A border between two parts divides one conversation at most, so what is collected is as short as the list of parts.
    """
    ends = ordered.groupBy("part").agg(F.min(F.struct("conv_id")).alias("a"), F.max(F.struct("conv_id")).alias("b")).collect()
    seen, divided = set(), set()
    for row in ends:
        for conv in {row.a.conv_id, row.b.conv_id}:
            (divided if conv in seen else seen).add(conv)
    if not divided:
        return {}

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, rows in runs(batches):
            left = [moves(r["initial"], r["truncated"]) for r in rows if stays(r)]
            fronts = [[s, e, *cost] for s in range(4) for e, cost in forward(left, {s: (0, 0)}).items()]
            last = rows[-1]
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "part": last["part"], "turn": last["turn"],
                                               "initial": last["initial"], "fronts": fronts}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("turn", pa.int64()), ("initial", pa.string()),
                        ("fronts", pa.list_(pa.list_(pa.int64())))])
    few = ordered.where(F.coalesce(F.col("conv_id").isin([c for c in divided if c is not None]), F.lit(None in divided)))
    found = few.mapInArrow(summaries, "conv_id long, part int, turn long, initial string, fronts array<array<long>>").collect()
    states = {}
    for conv in divided:
        parts = sorted((r for r in found if r.conv_id == conv), key=lambda r: r.part)
        costs = [{s: {e: (c, o) for a, e, c, o in r.fronts if a == s} for s in range(4)} for r in parts]
        borders = states_between(costs)
        for at, r in enumerate(parts):
            before = {"turn": parts[at - 1].turn, "initial": parts[at - 1].initial} if at else None
            states[conv, r.part] = borders[at], borders[at + 1], before, at + 1 == len(parts)
    return states


EDITS = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("edit", pa.string()),
                   ("times", pa.int64()), ("cost", pa.int64()), ("fault", pa.string()), ("new_role", pa.string()),
                   ("turn", pa.int64()), ("role", pa.string()), ("text_key", pa.string()), ("new_turn", pa.bool_()),
                   ("misplaced", pa.int64())])
EDITS_DDL = ("conv_id long, part int, place long, edit string, times long, cost long, fault string, new_role string, "
             "turn long, role string, text_key string, new_turn boolean, misplaced long")


def edit_rows(rows: list[dict], start: int, end: int | None, before: dict | None, is_last: bool) -> Iterator[dict]:
    """The edits of one part of a conversation, in order."""
    left = [moves(r["initial"], r["truncated"]) for r in rows if stays(r)]
    end = best_end(forward(left, {start: (0, 0)})) if end is None else end
    words, state = iter(cheapest_edits(left, start, end)), start
    empty = dict.fromkeys(EDITS.names) | {"times": 1, "new_turn": False, "misplaced": 0}

    def insert(times: int) -> Iterator[dict]:
        nonlocal state
        for _ in range(times):
            role, state = NEXT[state]
            yield empty | {"edit": "I", "cost": INSERT, "new_role": role}

    for r in rows:
        is_pair = before is not None and before["initial"] + r["initial"] not in LEGAL_PAIRS
        own = empty | {"turn": r["turn"], "role": r["role"], "text_key": r["text_key"],
                       "new_turn": r["turn"] is not None and (before is None or r["turn"] != before["turn"]),
                       "misplaced": is_pair + r["times"] - 1}
        more, before = r["times"], r
        if stays(r):
            word = next(words)
            yield from insert(len(word) - 1)
            edit = word[-1]
            own |= {"edit": edit, "fault": "truncated" if r["truncated"] else None,
                    "cost": DELETE if edit == "D" else RETITLE * (edit == "R") + CUT_SHORT * r["truncated"]}
            if edit == "R":
                own["new_role"], state = NEXT[state]
            elif edit == "K":
                own["new_role"], state = r["role"], follow(state, r["initial"])
            yield own
            own, more = empty, more - 1
        if more:
            yield own | {"edit": "D", "times": more, "cost": DELETE * more, "fault": "blank" if r["blank"] else "duplicate"}
    if is_last:
        yield from insert(INSERTS_TO_END[state])


def find_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, ordered by ``part`` and ``place``.

    ``turns`` has conv_id, turn, role and text. Turns stand in order of turn, nulls first; turns with the same number
    are ordered by role, then by a digest of the text. A null role or text counts as an empty one: it fits nowhere, or is blank.
    Rows with a null conv_id form one conversation. ``edit`` is K, R, D or I, done to ``times`` equal turns, with its ``cost``.
    ``fault`` is the turn's first one: blank, duplicate (role and text stood earlier) or truncated (no ``.!?`` at the end).
    ``new_role`` is null for deleted turns. ``misplaced`` counts turns that may not follow the one before by their role.
    An empty table has no edits. Other columns are ignored.
    """
    ordered = ordered_turns(turns.select("conv_id", "turn", "role", "text"))
    borders = border_states(ordered)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, place = [], 0
        for conv, rows in runs(batches):
            part = rows[0]["part"]
            for row in edit_rows(rows, *borders.get((conv, part), (START, None, None, True))):
                place += 1
                out.append(row | {"conv_id": conv, "part": part, "place": place})
                if len(out) >= ROWS_SENT:
                    yield pa.RecordBatch.from_pylist(out, EDITS)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, EDITS)

    return ordered.mapInArrow(edits, EDITS_DDL)


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """All edits, with the ``text`` of the turns that stay and an empty one for those inserted; null for deleted ones."""
    key = lambda text: F.struct("conv_id", "turn", "role", text)
    texts = turns.select(key(F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key")).alias("key"),
                         F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["key"])
    kept = F.when(F.col("edit").isin("K", "R"), key("text_key"))
    return (edits.join(texts, kept == F.col("key"), "left").drop("key")
            .withColumn("text", F.when(F.col("edit") == "I", "").otherwise(F.col("text"))))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and initials (``audit``) of its edits, and the repaired text.

    ``gaps`` counts turn numbers that are missing between the first and the last. ``repaired`` has a line ``role:text`` for
    each turn. A conversation becomes one value here; use ``repaired_turns`` where it may be too long for that.
    """
    rows = repaired_turns(turns, find_edits(turns))
    faults = [F.coalesce(F.sum(F.when(F.col("fault") == f, F.col("times"))), F.lit(0)).alias(f)
              for f in ("blank", "duplicate", "truncated")]
    line = F.when(F.col("new_role").isNotNull(), F.concat_ws(":", "new_role", "text"))
    audit = F.expr("repeat(edit, cast(times as int))")
    per = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.sum(F.col("new_turn").cast("long"))).alias("gaps"), *faults,
        F.sum("misplaced").alias("illegal"), F.sum("cost").alias("cost"),
        F.sort_array(F.collect_list(F.struct("part", "place", audit.alias("edit"), line.alias("line")))).alias("all"))
    return per.select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost",
                      F.array_join("all.edit", "").alias("audit"), F.array_join("all.line", "\n").alias("repaired"))
