"""Conversation repair against a search over all edit sequences of small conversations."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from tachyard.llm import structure
from tachyard.llm.structure import cheapest, structure_report

SOUND = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\v\f\r"


def all_repairs(initials, faults, slack):
    """Every edit sequence up to a cost, with the roles it gives, extended turn by turn."""
    def go(row, cost, audit, roles):
        if cost > slack or not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if row == len(initials):
            if SOUND.fullmatch(roles):
                yield cost, audit
        else:
            more = 3 if faults[row] == "t" else 0
            yield from go(row + 1, cost + 4, audit + "D", roles)
            if faults[row] not in "bd":
                yield from go(row + 1, cost + more, audit + "K", roles + initials[row])
                for role in "ua":
                    yield from go(row + 1, cost + 3 + more, audit + "R", roles + role)
        for role in "ua":
            yield from go(row, cost + 3, audit + "I", roles + role)
    return go(0, 0, "", "")


def least(initials, faults):
    return min(all_repairs(initials, faults, 4 * len(initials)))


def test_search_equals_all_edit_sequences():
    rng = random.Random(4)
    for _ in range(400):
        n = rng.randint(1, 5)
        initials, faults = "".join(rng.choices("suua-a", k=n)), "".join(rng.choices("---tbd", k=n))
        assert cheapest(initials, faults, "", None) == least(initials, faults), (initials, faults)


def plainly(turns):
    """The report of one conversation by direct steps; edits by a table over all turns."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    seen, faults = set(), ""
    for _, role, text in turns:
        role, text = role or "", text or ""
        bare = text.strip(SPACE)
        faults += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-"
        seen.add((role, text))
    initials = "".join((role or "-")[0] for _, role, _ in turns)
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ())}
    for i in range(len(turns) + 1):
        for _ in range(2):  # at most two messages are ever inserted in one place
            for state, (cost, audit, lines) in list(best.items()):
                for role in set(follow[state]) & {"u", "a"}:
                    way = cost + 3, audit + "I", (*lines, structure.ROLES[role] + ":")
                    best[role] = min(best.get(role, way), way)
        if i == len(turns):
            break
        reached = {}
        for state, (cost, audit, lines) in best.items():
            ways = [(state, cost + 4, "D", ())]
            if faults[i] not in "bd":
                more, text = 3 * (faults[i] == "t"), turns[i][2]
                ways += [(initials[i], cost + more, "K", (f"{turns[i][1]}:{text}",))] if initials[i] in follow[state] else []
                ways += [(r, cost + 3 + more, "R", (f"{structure.ROLES[r]}:{text}",)) for r in "ua" if r in follow[state]]
            for to, total, edit, line in ways:
                way = total, audit + edit, lines + line
                reached[to] = min(reached.get(to, way), way)
        best = reached
    cost, audit, lines = min(best[s] for s in ("", "a") if s in best)
    numbers = {t for t, _, _ in turns if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("bits", [2, 9])
def test_report_equals_direct_steps(spark, monkeypatch, bits):
    """Invented turns, with nulls, odd roles, repeats, a long conversation and very long texts."""
    monkeypatch.setattr(structure, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    texts = ["Yes.", "No!", "Well", "a\n b? ", "", " \v", None, "é", "x. " * 50_000]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x") for c in range(120) for _ in range(rng.randint(1, 9))]
    rows += [(None, 1, "user", "Hi.", "x"), (None, 2, "assistant", "Ho.", "x")]
    rows += [(500, t, rng.choice(roles[:5]), f"Turn {t}" + rng.choice([".", "", "!"]), "x") for t in range(1500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in structure_report(turns).collect()}
    key = lambda r: (r[0] is None, r[0] or 0)
    want = {c: plainly([r[1:4] for r in own]) for c, own in groupby(sorted(rows, key=key), lambda r: r[0])}
    assert got == want


def test_no_turns(spark):
    assert structure_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
