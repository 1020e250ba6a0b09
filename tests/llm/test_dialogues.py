"""Repairs of conversations equal those found by trying all edits."""

import hashlib
import random
import re

import pytest

from vigia.llm.dialogues import Costs, Repair, repair_conversations, repair_report

SOUND, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def repairs(turns, costs, inserts=4, cost=0, edits="", initials=""):
    """(cost, edits) of every way to repair `turns`, which holds (initial, fault)."""
    if not BEGUN.fullmatch(initials):
        return
    if not turns and SOUND.fullmatch(initials):
        yield cost, edits
    for role in "ua" * (inserts > 0):
        yield from repairs(turns, costs, inserts - 1, cost + costs.insert, edits + "I", initials + role)
    if turns:
        (initial, fault), *rest = turns
        yield from repairs(rest, costs, inserts, cost + costs.delete, edits + "D", initials)
        if fault not in ("blank", "duplicate"):
            stays = cost + (costs.truncated if fault else 0)
            yield from repairs(rest, costs, inserts, stays, edits + "K", initials + initial)
            for role in "ua":
                yield from repairs(rest, costs, inserts, stays + costs.rerole, edits + "R", initials + role)


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=2, delete=3, insert=1, truncated=1), Costs(rerole=1, delete=1, insert=1, truncated=0)])
def test_cheapest_edits_equal_brute_force(costs):
    rng = random.Random(1)
    for _ in range(300):
        turns = [(rng.choice("suuaat"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 5))]
        repair = Repair(costs)
        found = [e for place, (initial, fault) in enumerate(turns, 1) for e in repair.read(place, initial, fault)] + list(repair.end())
        assert (sum(e.cost for e in found), "".join(e.letter for e in found)) == min(repairs(turns, costs)), turns


def test_edits_of_long_conversations_are_handed_on_early():
    repair = Repair(Costs())
    early = [e for n in range(20_000) for e in repair.read(n + 1, "ua"[n % 2], None)]
    assert len(early) > 15_000
    assert "".join(e.letter for e in early + list(repair.end())) == "K" * 20_000


#: Made-up turns with every kind of fault, repeated and NULL turn numbers, and a long text.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
    (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", " \n"), (2, 5, "assistant", "breaks off"), (2, 6, "assistant", "Two."),
    (3, None, "user", "Late?"), (3, None, None, None), (3, 7, "assistant", "x" * 100_000 + "! "),
    (4, 1, "assistant", "Alone."), (4, 2, "assistant", "Still alone."),
]


def test_report(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as place", "'x' as edit")
    wanted = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    rows = {r.conv_id: r for r in repair_report(turns, wanted).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(rows[1]) == (1, 0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hello."))
    assert tuple(rows[2]) == (2, 2, 1, 1, 1, 3, 6, "KDDDK", digest("user:One.", "assistant:Two."))
    assert tuple(rows[3]) == (3, 0, 1, 0, 0, 1, 2, "DKK", digest("user:Late?", "assistant:" + "x" * 100_000 + "! "))
    assert tuple(rows[4]) == (4, 0, 0, 0, 0, 1, 1, "RK", digest("user:Alone.", "assistant:Still alone."))
    assert tuple(rows[5]) == (5, 0, 0, 0, 0, 0, 0, "", digest())
    assert len(rows) == 5
    assert repair_report(turns.limit(0), wanted).count() == 5


def test_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    steps = sorted(repair_conversations(turns).where("conv_id = 4").collect(), key=lambda r: r.step)
    assert [(r.step, r.edit, r.role, r.text) for r in steps] == [(1, "R", "user", "Alone."), (2, "K", "assistant", "Still alone.")]
