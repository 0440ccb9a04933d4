"""Faulty conversations and their cheapest repair.

A sound conversation has an optional system message and then user and assistant
messages in turn. Turns can be kept, get another role or be deleted, and empty
messages can be inserted, each at a cost. A repair is a path through the
lattice of (turns read, role of the last message). Dijkstra's search runs from
both ends until the two frontiers meet, then finishes all meeting points of
equal cost, and takes the repair whose edits spell the least string.

Turns are sorted across the cluster and the search works on blocks of at most
512, so a conversation of any length is spread over many tasks. Each block of a
longer conversation gives its cheapest path between every two states, and these
are joined in order.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tachyard.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Extra cost of a message that stays cut off.
CUT_OFF = 3
#: States by the initial of the last message, and the initials that may follow.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
BLOCK_BITS = 9

ROUTES = "array<struct<start: string, end: string, cost: long, audit: string>>"
MESSAGES = "conv_id long, place long, n int, turn long, edit string, role string, text string"


def _row_edits(initial: str, fault: str) -> list[tuple[str, int, str]]:
    """What can happen to a turn: edit, cost, and the role it gets ("" for none)."""
    edits = [(DELETE, COST[DELETE], "")]
    if fault not in ("b", "d"):
        more = CUT_OFF if fault == "t" else 0
        edits += [(KEEP, COST[KEEP] + more, initial)] if initial in FOLLOW else []
        edits += [(REROLE, COST[REROLE] + more, role) for role in ROLES]
    return edits


@lru_cache(1 << 16)
def cheapest(initials: str, faults: str, start: str, end: str | None) -> tuple[int, str] | None:
    """The cost and edits of the cheapest way through turns from one state to another.

    ``end`` None is the end of the conversation. Elsewhere messages are only
    inserted before a turn, so that of two ways to a state none spells the
    beginning of the other. Returns None if there is no way.
    """
    n = len(initials)
    goals = SOUND_ENDS if end is None else (end,)
    labels = ({(0, start): (0, "")}, {(n, goal): (0, "") for goal in goals})
    heaps = ([(0, 0, start)], [(0, 0, goal) for goal in goals])
    settled: tuple[set, set] = (set(), set())

    def steps(side: int, i: int, state: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
        """Edits that lead on from a node, or back from it."""
        if i < n or end is None:
            for other in FOLLOW:
                before, after = (other, state) if side else (state, other)
                if after in ROLES and after in FOLLOW[before]:
                    yield INSERT, COST[INSERT], (i, other)
        row = i - 1 if side else i
        if 0 <= row < n:
            for edit, cost, role in _row_edits(initials[row], faults[row]):
                if not role:
                    yield edit, cost, (row if side else i + 1, state)
                elif side and role == state:
                    yield from ((edit, cost, (row, other)) for other in FOLLOW if role in FOLLOW[other])
                elif not side and role in FOLLOW[state]:
                    yield edit, cost, (i + 1, role)

    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        # Edits without cost always read a turn, so ties in cost are settled in order of turns.
        _, read, state = heapq.heappop(heaps[side])
        node = (n - read if side else read, state)
        if node in settled[side]:
            continue
        settled[side].add(node)
        cost, audit = labels[side][node]
        for edit, more, to in steps(side, *node):
            label = cost + more, edit + audit if side else audit + edit
            if to not in labels[side] or label < labels[side][to]:
                labels[side][to] = label
                heapq.heappush(heaps[side], (label[0], n - to[0] if side else to[0], to[1]))
                if to in labels[1 - side]:
                    met = label[0] + labels[1 - side][to][0]
                    best = met if best is None else min(best, met)
    crossings = [(a + labels[1][node][0], audit + labels[1][node][1])
                 for node, (a, audit) in labels[0].items() if node in labels[1]]
    return min(crossings, default=None)


def _joined(blocks: list[list[dict]]) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest way through all blocks: its cost, and each block's first state and edits."""
    best, trail = {"": (0, 0)}, []
    for routes in blocks:
        reached: dict[str, tuple] = {}
        for r in routes:
            if r["start"] in best:
                cost, rank = best[r["start"]]
                way = cost + r["cost"], rank, r["audit"], r["start"]
                reached[r["end"]] = min(way, reached.get(r["end"], way))
        # Two states' edits so far compare like their ranks: neither begins with the other.
        order = {way: k for k, way in enumerate(sorted(w[1:3] for w in reached.values()))}
        best = {state: (w[0], order[w[1:3]]) for state, w in reached.items()}
        trail.append(reached)
    state, parts = "", []
    for reached in reversed(trail):
        _, _, audit, start = reached[state]
        parts.append((start, audit))
        state = start
    return best[""][0], parts[::-1]


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for r in batch.select(["initials", "faults", "opens", "closes"]).to_pylist():
            ways = ((a, b, cheapest(r["initials"], r["faults"], a, b))
                    for a in ([""] if r["opens"] else FOLLOW) for b in ([None] if r["closes"] else FOLLOW))
            found.append([{"start": a, "end": b or "", "cost": way[0], "audit": way[1]} for a, b, way in ways if way])
        kind = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
        keep = ["conv_id", "block", "first", "initials", "faults"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found, kind)], [*keep, "routes"])


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for blocks in batch.column("blocks").to_pylist():
            blocks.sort(key=lambda b: b["block"])
            cost, parts = _joined([b["routes"] for b in blocks])
            initials, faults = ("".join(b[c] for b in blocks) for c in ("initials", "faults"))
            rows.append({
                "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                "cost": cost, "audit": "".join(audit for _, audit in parts),
                "parts": [{"block": b["block"], "first": b["first"], "initials": b["initials"], "start": start, "edits": audit}
                          for b, (start, audit) in zip(blocks, parts)]})
        part = pa.struct([("block", pa.int64()), ("first", pa.int64()), ("initials", pa.string()), ("start", pa.string()),
                          ("edits", pa.string())])
        kinds = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), pa.int64())
        kinds |= {"audit": pa.string(), "parts": pa.list_(part)}
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.array([r[c] for r in rows], kind) for c, kind in kinds.items())], ["conv_id", *kinds])


@lru_cache(1 << 16)
def _applied(initials: str, start: str, edits: str) -> list[list[tuple[str, str]]]:
    """For each turn of a block, the messages that it becomes: edit and initial, the
    inserted ones too. Those inserted after the last turn belong to it."""
    out: list[list[tuple[str, str]]] = [[]]
    state, read = start, 0
    for edit in edits:
        if edit != DELETE:
            state = initials[read] if edit == KEEP else "a" if state == "u" else "u"
            out[-1].append((edit, state))
        if edit != INSERT:
            read += 1
            out.append([])
    last = out.pop()
    out[-1] += last
    return out


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [f.split() for f in MESSAGES.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            for n, (edit, role) in enumerate(_applied(r["initials"], r["start"], r["edits"])[r["place"] - r["first"]]):
                own = edit != INSERT
                rows.append((r["conv_id"], r["place"], n, r["turn"] if own else None, edit,
                             r["role"] if edit == KEEP else ROLES[role], r["text"] if own else ""))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)],
                                         [name for name, _ in fields])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order; holds one line at a time."""
    lines = (pair for batch in batches for pair in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "line"))))
    for conv_id, own in groupby(lines, lambda pair: pair[0]):
        digest = hashlib.sha256(next(own)[1].encode())
        for _, line in own:
            digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])],
                                         ["conv_id", "repaired_sha256"])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations, with their ``place`` in the whole order and the ``block`` it is in.

    Turns without a number come first; ties are ordered by role and text. Null
    roles and texts are empty ones.
    """
    keys = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return stored(filled.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("place", F.monotonically_increasing_id())
                  .withColumn("block", F.shiftright("place", BLOCK_BITS)), "numbered-turns")


def find_repairs(numbered: DataFrame) -> DataFrame:
    """The faults of each conversation of ``numbered_turns`` and its cheapest repair.

    A turn has one fault at most: ``blank`` (no visible character), ``duplicate``
    (role and text of an earlier turn) or ``truncated`` (no sentence ends it).
    Blank and duplicate turns have to be deleted. ``gaps`` counts missing turn
    numbers, and ``illegal`` neighbours whose roles may not follow each other.
    ``cost`` is that of the repair, and ``audit`` has its edits in order: K keep,
    R new role, D delete, I insert. ``parts`` has them by block. Roles are told
    apart by their initials; any but s, u and a can only be replaced or deleted.
    """
    first = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("first"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("first").isNull(), "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-"))
    letter = F.left("role", F.lit(1))
    mark = F.struct("place", F.when(letter.isin("s", "u", "a"), letter).otherwise("-").alias("initial"), fault.alias("fault"))
    blocks = stored(
        numbered.join(first, "place", "left").select("conv_id", "block", mark.alias("mark"))
        .groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("mark")).alias("marks"))
        .select("conv_id", "block", F.col("marks")[0]["place"].alias("first"),
                F.array_join("marks.initial", "").alias("initials"), F.array_join("marks.fault", "").alias("faults")), "turn-blocks")
    spans = stored(numbered.groupBy("conv_id").agg(
        F.min("block").alias("opening"), F.max("block").alias("closing"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")), "conversation-spans")

    routes = blocks.join(spans, blocks["conv_id"].eqNullSafe(spans["conv_id"])).select(
        blocks["conv_id"], "block", "first", "initials", "faults", (F.col("block") == F.col("opening")).alias("opens"),
        (F.col("block") == F.col("closing")).alias("closes")).mapInArrow(
        _routes, f"conv_id long, block long, first long, initials string, faults string, routes {ROUTES}")
    repairs = routes.groupBy("conv_id").agg(
        F.collect_list(F.struct("block", "first", "initials", "faults", "routes")).alias("blocks")).mapInArrow(
        _repairs, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "parts array<struct<block: long, first: long, initials: string, start: string, edits: string>>")
    return stored(repairs.join(spans, repairs["conv_id"].eqNullSafe(spans["conv_id"])).select(
        repairs["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"), "repairs")


def repaired_messages(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages of the repaired conversations, ordered by ``place`` and ``n``,
    with the ``edit`` that each comes from. Inserted ones have no ``turn`` and no text."""
    parts = repairs.select(F.col("conv_id").alias("of"), F.explode("parts").alias("part")).select("of", "part.*")
    return numbered.join(parts, numbered["conv_id"].eqNullSafe(parts["of"]) & (numbered["block"] == parts["block"])).select(
        "conv_id", "turn", "role", "text", "place", "first", "initials", "start", "edits").mapInArrow(_messages, MESSAGES)


def structure_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and checksum of the repaired text of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns without a ``conv_id`` are one conversation. An empty table
    gives no rows. ``repaired_sha256`` is that of the lines ``role:text``, joined
    by newlines; SHA-256 needs them in one sequence, so one task reads the text
    of a conversation from end to end, without holding it.
    """
    numbered = numbered_turns(turns)
    repairs = find_repairs(numbered)
    lines = repaired_messages(numbered, repairs).select("conv_id", "place", "n", F.concat_ws(":", "role", "text").alias("line"))
    hashed = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "n").mapInArrow(
        _hashed, "conv_id long, repaired_sha256 string")
    return repairs.join(hashed, repairs["conv_id"].eqNullSafe(hashed["conv_id"]), "left").select(
        repairs["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
