"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from tickweb.llm import conversations as repair

SCHEMA = "conv_id long, turn long, role string, text string, role_initial int"


def plain_report(rows):
    """What ``repair_reports`` should say of one conversation, by trying every edit."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        said = (text or "").strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(at, roles, inserts):
        ways = [(0, "", ())] if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []
        going = lambda r: re.fullmatch("s?(ua)*u?", r)
        if inserts < 2:
            for role in ("user", "assistant"):
                if going(roles + role[0]):
                    c, a, out = best(at, roles + role[0], inserts + 1)
                    ways.append((c + 5, "I" + a, ((role, ""),) + out))
        if at < len(rows):
            _, role, text = rows[at]
            c, a, out = best(at + 1, roles, 0)
            ways.append((c + 2, "D" + a, out))
            if faults[at] not in ("blank", "duplicate"):
                for new, cost, edit in ((role or "", 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                    if new and going(roles + new[0]):
                        c, a, out = best(at + 1, roles + new[0], 0)
                        ways.append((c + cost + 5 * (faults[at] == "truncated"), edit + a, ((new, text or ""),) + out))
        return min(ways, default=(10 ** 6, "~", ()))

    cost, audit, out = best(0, "", 0)
    turns = [t for t, *_ in rows if t is not None]
    initials = [(r or "")[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            "\n".join(f"{r}:{t}" for r, t in out))


def reports(spark, rows):
    found = repair.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.conv_id: tuple(r)[1:] for r in found}


def made_up(rng, conv, n):
    texts = ["Yes.", "No!", "Why?", "cut", "", " \n", None, "and so on", "Fine. "]
    return [(conv, rng.choice([None, *range(9)]) if rng.random() < 0.3 else t, rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
             rng.choice(texts) if rng.random() < 0.4 else f"{t} is said.", 1) for t in range(n)]


def plain(rows):
    convs = {}
    for conv, turn, role, text, _ in rows:
        convs.setdefault(conv, []).append((turn, role, text))
    return {conv: plain_report(turns) for conv, turns in convs.items()}


def without_ties(rows):
    """Turns of one number stand in an order of their own, which the plain search doesn't know."""
    kept = {}
    for row in rows:
        kept.setdefault(row[:2], row)
    return list(kept.values())


def test_edits_equal_plain_search(spark):
    rng = random.Random(5)
    rows = without_ties([row for conv in range(300) for row in made_up(rng, conv, rng.randrange(1, 9))])
    rows += [rng.choice(rows) for _ in range(200)]
    rows += [(None, 0, "assistant", "Hello.", 1), (None, 1, "user", "Hello.", 1), (None, 2, "user", "Hello.", 1)]
    assert reports(spark, rows) == plain(rows)


def test_long_conversation_is_divided(spark):
    rng = random.Random(6)
    rows = without_ties(made_up(rng, 1, 150)) + without_ties(made_up(rng, 2, 3)) + [(1, 7, "user", "Again.", 1)] * 50
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frame = spark.createDataFrame(rows, SCHEMA)
        assert repair.ordered_turns(frame).where("conv_id = 1").select("part").distinct().count() > 2
        parts = reports(spark, rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts == reports(spark, rows)
    turns = [row for row in rows if row[0] == 2]
    assert parts[2] == plain(turns)[2]


def test_division_gives_the_least_edits():
    """Costs met in parts of any length give what one pass over all turns gives."""
    rng = random.Random(7)
    for _ in range(300):
        turns = [repair.moves(rng.choice("suat"), rng.random() < 0.3) for _ in range(rng.randrange(1, 12))]
        whole = repair.forward(turns, {repair.START: (0, 0)})
        end = repair.best_end(whole)
        edits = repair.cheapest_edits(turns, repair.START, end)
        cuts = sorted(rng.sample(range(1, len(turns)), min(len(turns) - 1, 3)))
        parts = [turns[a:b] for a, b in zip([0, *cuts], [*cuts, len(turns)])]
        states = repair.states_between([{s: repair.forward(p, {s: (0, 0)}) for s in range(4)} for p in parts])
        assert states[-1] == end
        assert sum((repair.cheapest_edits(p, *s) for p, s in zip(parts, zip(states, states[1:]))), []) == edits


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_reports(empty).count() == 0 == repair.repaired_turns(empty, repair.find_edits(empty)).count()
