"""Repairs equal those of a search that keeps every path's whole edits.  All turns are made up for the tests."""

from __future__ import annotations

import random
import re

from reelscope.llm.conversation_repair import Survivors, repair_conversations, repair_summary


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the best repair, over all ways to edit few turns (role, text)."""
    faults, seen = [], set()
    for role, text in turns:
        last = text.strip()[-1:]
        faults.append("go" if not last or (role, text) in seen else "broken" if last not in ".!?" else "")
        seen.add((role, text))
    ways = [(0, "", "")]  # cost, edits, role initials
    for (role, _), fault in [*zip(turns, faults), ((None, None), None)]:
        for _ in range(2):
            ways += [(c + 2, e + "I", r + i) for c, e, r in ways for i in "ua"]
        ways = [w for w in set(ways) if re.fullmatch(r"s?(ua)*u?", w[2])]
        if role is None:
            return min((c, e) for c, e, r in ways if re.fullmatch(r"(s?(ua)+)?", r))
        taken = [(c + 3, e + "D", r) for c, e, r in ways]
        if fault != "go":
            more = fault == "broken"
            taken += [(c + more, e + "K", r + role[:1]) for c, e, r in ways if role]
            taken += [(c + 2 + more, e + "R", r + i) for c, e, r in ways for i in "ua"]
        least = min(t[0] for t in taken)
        ways = [t for t in taken if t[0] <= least + 8 and re.fullmatch(r"s?(ua)*u?", t[2])]
    raise AssertionError


def made_up_turns(pick: random.Random) -> list[tuple[str, str]]:
    roles = ["system", "user", "user", "assistant", "assistant", "tool"]
    return [(pick.choice(roles), pick.choice([f"t{k}.", f"t{k}?", f"t{k}", "again!", " "])) for k in range(pick.randint(1, 5))]


def test_equals_all_ways_to_edit(spark):
    pick = random.Random(5)
    talks = {k: made_up_turns(pick) for k in range(150)}
    rows = [(k, at, *turn) for k, turns in talks.items() for at, turn in enumerate(turns)]
    pick.shuffle(rows)
    found = repair_summary(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)).collect()
    assert {r.conv_id: (r.cost, r.audit) for r in found} == {k: cheapest(turns) for k, turns in talks.items()}


def test_edits_carry_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 2, "assistant", "Hello."), (1, 3, "user", "Why?"), (1, 3, "user", "Why?"), (1, 4, "user", "Beca")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = repair_conversations(df).orderBy("step").collect()
    assert [(r.edit, r.role, r.text, r.fault) for r in edits] == [
        ("K", "system", "Be kind.", None), ("I", "user", "", None), ("K", "assistant", "Hello.", None), ("K", "user", "Why?", None),
        ("D", None, None, "duplicate"), ("R", "assistant", "Beca", "truncated")]
    summary = repair_summary(df).first()
    assert (summary.gaps, summary.duplicate, summary.truncated, summary.illegal, summary.cost) == (1, 1, 1, 3, 8)


def test_memory_stays_bounded():
    search, most = Survivors(), 0
    for k in range(5000):
        list(search.take(k, ("a" if k % 2 else "u", False, k % 50 == 0)))
        most = max(most, len(search.open))
    assert most < 20


def test_missing_values_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string, step string"
    rows = [(None, None, None, None, "x"), (None, 1, "user", "Hi.", "x"), (2, None, "user", None, "x")]
    found = sorted((tuple(r)[:8] for r in repair_summary(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert found == [(2, 0, 1, 0, 0, 0, 3, "D"), (None, 0, 1, 0, 0, 1, 5, "DKI")]
    assert repair_summary(spark.createDataFrame([], schema)).collect() == []
