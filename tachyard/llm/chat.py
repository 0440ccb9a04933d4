"""Conversations as chat-formatted text, with the roles repaired at least cost.

A legal conversation has at most one system message, first, and then user and
assistant messages in turn, ending with the assistant. Each turn of the input
becomes a message of its own or is merged into the message before it; it can be
relabelled, and empty messages can be inserted. Dynamic programming over the
automaton of legal turns picks the cheapest repair.

The turns are sorted across the cluster, so a very long conversation spans
several partitions. The least costs through a part of it, for every state it
can begin and end in, form a small matrix. The matrices of the parts that
touch a partition's border, at most two each, are joined in order, which fixes
the states there; each part is then repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.tables import read, stored

#: States by the role of the last message; a conversation starts in "".
STATES = ("", "system", "user", "assistant")
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
RELABEL, RELABEL_UNKNOWN, MERGE, INSERT = 3, 1, 2, 4
_NEVER = 10**12

MESSAGES = "conv_id long, place long, turn long, role string, action string, text string"


def _inserted(state: str, role: str) -> tuple[str, ...] | None:
    """The empty messages needed between ``state`` and a message of ``role``."""
    if role in NEXT[state]:
        return ()
    between = [r for r in NEXT[state] if role in NEXT[r] and r != "system"]
    return (between[0],) if between else None


def _steps(role: str) -> dict[tuple[str, str], tuple[int, str, tuple[str, ...]]]:
    """For a turn of ``role``, the cheapest way from one state to another: cost,
    whether it is merged, and the messages inserted before it."""
    out = {}
    for a in STATES:
        for b in STATES[1:]:
            relabel = 0 if role == b else RELABEL if role in STATES[1:] else RELABEL_UNKNOWN
            empty = _inserted(a, b)
            ways = [(relabel + INSERT * len(empty), "new", empty)] if empty is not None else []
            if a == b:
                ways.append((relabel + MERGE, "merge", ()))
            if ways:
                out[a, b] = min(ways)
    return out


STEPS = {role: _steps(role) for role in ("system", "user", "assistant", "unknown")}
END = {"": _NEVER, "system": _NEVER, "user": INSERT, "assistant": 0}


def _forward(roles: list[str], start: dict[str, int]) -> list[dict[str, tuple[int, str]]]:
    """Per turn, the least cost to each state and the state before it."""
    best, trail = start, []
    for role in roles:
        reached: dict[str, tuple[int, str]] = {}
        for (a, b), (cost, _, _) in STEPS[role].items():
            if a in best and (b not in reached or best[a] + cost < reached[b][0]):
                reached[b] = best[a] + cost, a
        trail.append(reached)
        best = {s: c for s, (c, _) in reached.items()}
    return trail


def repair(roles: list[str], start: str = "", end: str | None = None) -> list[tuple[str, str, tuple[str, ...]]]:
    """The cheapest legal role for each turn, whether it is merged, and the roles
    of empty messages before it. Without ``end`` the conversation ends here."""
    trail = _forward(roles, {start: 0})
    state = end if end is not None else min(trail[-1], key=lambda s: (trail[-1][s][0] + END[s], s))
    out = []
    for role, reached in zip(reversed(roles), reversed(trail)):
        before = reached[state][1]
        _, way, empty = STEPS[role][before, state]
        out.append((state, way, empty))
        state = before
    return out[::-1]


def render(role: str, text: str) -> str:
    return f"<|{role}|>\n{text}"


CLOSE = "<|end|>\n"


def _messages(rows: list[dict]) -> Iterator[tuple]:
    """The formatted text of each turn; strung together they are the conversation."""
    state, end = rows[0]["start_state"] or "", rows[0]["end_state"]
    for n, (row, (role, way, empty)) in enumerate(zip(rows, repair([r["role"] for r in rows], state, end)), 1):
        if way == "merge":
            text = "\n" + row["text"]
        else:
            text = (CLOSE if state else "") + "".join(render(r, "") + CLOSE for r in empty) + render(role, row["text"])
        if end is None and n == len(rows):
            text += CLOSE + (render("assistant", "") + CLOSE if role == "user" else "")
        action = "merge" if way == "merge" else "insert" if empty else "relabel" if role != row["role"] else "keep"
        yield row["conv_id"], row["place"], row["turn"], role, action, text
        state = role


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    out: list[tuple] = []

    def table() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)],
                                          [c.split()[0] for c in MESSAGES.split(", ")])

    for _, part in groupby(rows, lambda r: (r["conv_id"], r["part"])):
        for message in _messages(list(part)):
            out.append(message)
            if len(out) >= 2000:
                yield table()
                out = []
    if out:
        yield table()


def _costs(table: pa.Table) -> pa.Table:
    """The least cost through a part of a conversation from any state to any other."""
    rows = sorted(zip(table["place"].to_pylist(), table["role"].to_pylist()))
    found = [(a, b, cost) for a in STATES for b, (cost, _) in _forward([r for _, r in rows], {a: 0})[-1].items()]
    return pa.table({"conv_id": table["conv_id"].take([0] * len(found)), "part": table["part"].take([0] * len(found)),
                     "start_state": [a for a, _, _ in found], "end_state": [b for _, b, _ in found],
                     "cost": pa.array([c for _, _, c in found], pa.int64())})


def _joined(parts: list[dict[tuple[str, str], int]]) -> list[tuple[str, str | None]]:
    """The states in which each part of a conversation begins and ends."""
    best, trail = {"": 0}, []
    for costs in parts:
        reached: dict[str, tuple[int, str]] = {}
        for (a, b), cost in sorted(costs.items()):
            if a in best and (b not in reached or best[a] + cost < reached[b][0]):
                reached[b] = best[a] + cost, a
        trail.append(reached)
        best = {s: c for s, (c, _) in reached.items()}
    state, out = min(best, key=lambda s: (best[s] + END[s], s)), []
    for reached in reversed(trail):
        out.append((reached[state][1], state))
        state = reached[state][1]
    out[0] = out[0][0], None  # the last part ends the conversation
    return out[::-1]


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and format conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn: its legal ``role``, the ``action`` taken (keep,
    relabel, merge, or insert for empty messages before it) and its formatted
    ``text``. The texts of a conversation by ``place`` are the whole of it.
    Turns repeated exactly count once. Turns without a number come last, and
    ties are ordered by text and role. Null or unknown roles take any role,
    null texts are empty, an empty table gives no rows, and other columns are
    ignored.
    """
    role = F.lower(F.trim("role"))
    clean = turns.select("conv_id", "turn", F.when(role.isin(*STATES[1:]), role).otherwise("unknown").alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    keys = [F.asc("conv_id"), F.asc_nulls_last("turn"), F.asc("text"), F.asc("role")]
    ordered = stored(clean.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "turns")

    # A partition shares at most its first and its last conversation with others.
    divided = (ordered.groupBy("conv_id").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a < b")
               .select("conv_id"))
    costs = (ordered.drop("text").join(divided, "conv_id", "left_semi").groupBy("conv_id", "part")
             .applyInArrow(_costs, "conv_id long, part int, start_state string, end_state string, cost long"))
    states = []
    for conv_id, rows in groupby(sorted(costs.collect()), lambda r: r["conv_id"]):
        parts = [(part, {(r["start_state"], r["end_state"]): r["cost"] for r in found})
                 for part, found in groupby(rows, lambda r: r["part"])]
        states += [(conv_id, part, *s) for (part, _), s in zip(parts, _joined([c for _, c in parts]))]
    borders = turns.sparkSession.createDataFrame(states, "conv_id long, part int, start_state string, end_state string")
    return (ordered.join(F.broadcast(borders), ["conv_id", "part"], "left").repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", "place").mapInArrow(_rendered, MESSAGES))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All conversations in chat format with legal roles."""
    return format_chats(read(spark, root, "conversations"))
