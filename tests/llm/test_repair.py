"""Repair of made-up, deliberately damaged conversations."""

import hashlib
import random
import re
from itertools import product

from buyline.llm import repair
from buyline.llm.repair import BLANK, DUPLICATE, TRUNCATED, cheapest_edits, repair_conversations, repair_report, row_kind

SOUND = re.compile(r"(s?(ua)+)?")


def by_trying_all(rows):
    """(cost, audit) of the best of all edits, with up to two insertions between rows."""
    inserts = [()] + [tuple(p) for n in (1, 2) for p in product("ua", repeat=n)]
    best = None
    for gaps in product(inserts, repeat=len(rows) + 1):
        for edits in product(("K", "Ru", "Ra", "D"), repeat=len(rows)):
            roles = audit = ""
            cost = 0
            for gap, edit, (initial, fault) in zip(gaps, edits, rows):
                roles, audit, cost = roles + "".join(gap), audit + "I" * len(gap) + edit[0], cost + 3 * len(gap)
                if edit == "D":
                    cost += 4
                    continue
                if fault in (BLANK, DUPLICATE):
                    break
                roles += initial if edit == "K" else edit[1]
                cost += 3 * (edit != "K") + 3 * (fault == TRUNCATED)
            else:
                roles, audit, cost = roles + "".join(gaps[-1]), audit + "I" * len(gaps[-1]), cost + 3 * len(gaps[-1])
                if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


def cost_of(rows, audit):
    kinds, total = iter(rows), 0
    for edit in audit:
        fault = None if edit == "I" else next(kinds)[1]
        total += repair.COST[edit] + 3 * (fault == TRUNCATED and edit != "D")
    return total


def test_cheapest_and_first_of_all_edits():
    rng = random.Random(1)
    for _ in range(60):
        rows = [(rng.choice("suuaa-"), rng.choice([None, None, None, BLANK, DUPLICATE, TRUNCATED])) for _ in range(rng.randrange(3))]
        audit = "".join(cheapest_edits(bytes(row_kind(*r) for r in rows)))
        assert (cost_of(rows, audit), audit) == by_trying_all(rows), rows


def test_long_ones_equal_a_walk_along_the_costs_to_the_end():
    rng = random.Random(2)
    for n in (3, 8, 60, 400):
        rows = [(rng.choice("suuaa-"), rng.choice([None] * 4 + [BLANK, TRUNCATED])) for _ in range(n)]
        # ways[row][expected]: the least (cost, edits) from here; expected is s (any start), u, a
        rest = {"s": (0, ""), "u": (0, ""), "U": (6, "II"), "a": (3, "I")}
        for initial, fault in reversed(rows):
            late, here = 3 * (fault == TRUNCATED), {}
            for state in rest:
                turn, then = ("a", "u") if state == "a" else ("u", "a")
                skipped = "u" if turn == "a" else "a"
                other = "a" if turn == "u" else "u"
                ways = [(rest[state][0] + 4, "D" + rest[state][1])]
                if fault is None or late:
                    ways.append((rest[then][0] + 3 + late, "R" + rest[then][1]))
                    if initial == turn:
                        ways.append((rest[then][0] + late, "K" + rest[then][1]))
                    if initial == other:
                        ways.append((rest["a" if skipped == "u" else "u"][0] + 3 + late, "IK" + rest["a" if other == "u" else "u"][1]))
                    if initial == "s" and state == "s":
                        ways.append((rest["U"][0] + late, "K" + rest["U"][1]))
                here[state] = min(ways)
            rest = here
        audit = "".join(cheapest_edits(bytes(row_kind(*r) for r in rows)))
        assert (cost_of(rows, audit), audit) == rest["s"]


def test_report_and_trail(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 5, "user", "And now"), (1, 6, "assistant", " \t\n"),
        (2, None, None, None), (3, 4, "assistant", "So."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    talk = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string").repartition(3)
    expected = spark.createDataFrame([(1,), (2,), (3,), (9,), (None,), (1,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(talk, expected).collect()}
    assert set(got) == {1, 2, 3, 9, None}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = "system:Be kind.\nuser:Hi!\nassistant:Hello."
    assert tuple(got[1]) == (1, 2, 1, 1, 1, 1, 12, "KKKDDD", digest(want))
    assert tuple(got[2]) == (2, 0, 1, 0, 0, 0, 4, "D", digest(""))
    assert tuple(got[3]) == (3, 0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:So."))
    assert tuple(got[9]) == (9, 0, 0, 0, 0, 0, 0, "", digest(""))
    assert got[None].audit == "KK"
    trail = repair_conversations(talk).where("conv_id = 3").orderBy("place").collect()
    assert [(r.edit, r.role, r.text, r.turn) for r in trail] == [("I", "user", "", None), ("K", "assistant", "So.", 4)]
    assert repair_report(talk.where("false")).count() == 0
