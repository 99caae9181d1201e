"""Turn repair against a search over all edits. All conversations here are made up, faults included."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from empcast.llm import turn_repair as repair

ROLES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Try every sequence of edits, up to four insertions, on ``(role, text, fault)``."""
    best = None
    for choice in itertools.product("KuaD", repeat=len(rows)):
        if any(c != "D" and fault in ("blank", "duplicate") for c, (_, _, fault) in zip(choice, rows)):
            continue
        cost, kept = 0, []
        for c, (role, text, fault) in zip(choice, rows):
            cost += {"K": 0, "D": 2}.get(c, 1) + (5 if fault == "truncated" and c != "D" else 0)
            kept.append(("D", None, None) if c == "D" else ("K", role, text) if c == "K" else ("R", ROLES[c], text))
        for n in range(4):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), n):
                for inserted in itertools.product("ua", repeat=n):
                    steps = []
                    for at in range(len(rows) + 1):
                        steps += [("I", ROLES[r], "") for p, r in zip(places, inserted) if p == at]
                        steps += kept[at:at + 1]
                    turns = [s for s in steps if s[1] is not None]
                    if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for _, r, _ in turns)):
                        audit = "".join(e for e, _, _ in steps)
                        found = (cost + 5 * n, audit, "\n".join(f"{r}:{t}" for _, r, t in turns))
                        best = min(best, found) if best else found
    return best


def plain_report(rows):
    """Faults and repair of one conversation's ``(turn, role, text)``."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        written = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not written else "duplicate" if (role, text) in seen
                      else "truncated" if written[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, text = plain_repair([(r, x, f) for (_, r, x), f in zip(rows, faults)])
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def test_report_equals_a_search_over_all_edits(spark):
    rnd = random.Random(2)
    conversations = {}
    for conversation in [None, *range(120)]:
        conversations[conversation] = [
            (rnd.choice([None, 0, 1, 2, 3, 7]), rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             rnd.choice(["Yes.", "No!", "Why?", "Then \n", "é. \t", "", " \x0b", None, "x"])) for _ in range(rnd.randint(1, 4))]
    rows = [(c, *r, "x", 1) for c, own in conversations.items() for r in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, at long").repartition(4)
    found = {r[0]: tuple(r[1:]) for r in repair.repair_report(turns).collect()}
    assert found == {c: plain_report(own) for c, own in conversations.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "How?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."),
            (2, 5, "assistant", "Welcome."), (3, 0, "user", " ")]
    turns = repair.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, turns.collect())) == [(1, 0, "user", "How?", "K"), (1, 1, "assistant", "So.", "K")]


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_blocks_give_the_same_repair_as_the_whole(size):
    rnd = random.Random(size)
    for _ in range(200):
        turns = "".join(rnd.choice("suaUA-xua") for _ in range(rnd.randint(0, 24)))
        blocks = [turns[i:i + size] for i in range(0, len(turns), size)]
        assert repair.lightest_of_blocks(blocks) == repair.lightest(turns)[:3]


def test_a_long_conversation_and_no_conversation(spark):
    rows = spark.range(4000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    report = repair.repair_report(rows.where("turn != 1001")).first()
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert report.audit == "K" * 1000 + "D" + "K" * 2998
    assert repair.repair_report(rows.limit(0)).count() == 0
