"""Role repair against trying every repair of short conversations."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

from tachyard.llm import chat as C

SCHEMA = "conv_id long, turn long, role string, text string, place int, part string"


def cheapest(roles):
    """The least cost over all roles and merges for each turn."""
    best = None
    for plan in product(("system", "user", "assistant"), (False, True), repeat=len(roles)):
        cost, state = 0, ""
        for role, target, merged in zip(roles, plan[::2], plan[1::2]):
            cost += 0 if role == target else C.RELABEL_UNKNOWN if role == "unknown" else C.RELABEL
            if merged:
                if target != state:
                    break
                cost += C.MERGE
            elif target == "system" and state:
                break
            else:
                legal = {("", "user"), ("", "system"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
                cost += C.INSERT * ((state, target) not in legal)
            state = target
        else:
            if state != "system":
                cost += C.INSERT * (state == "user")
                best = cost if best is None else min(best, cost)
    return best


def cost(roles):
    out, state = 0, ""
    for role, (target, way, empty) in zip(roles, C.repair(roles)):
        out += C.STEPS[role][state, target][0]
        state = target
    return out + C.END[state]


def test_repair_is_cheapest():
    for n in range(1, 4):
        for roles in product(("system", "user", "assistant", "unknown"), repeat=n):
            # A lone system message needs a user message that the plans here cannot add.
            if cheapest(roles) is not None:
                assert cost(list(roles)) == cheapest(roles), roles


def legal(text):
    roles = [m.split("|>\n")[0] for m in text.split("<|end|>\n")[:-1]]
    assert all(r.startswith("<|") for r in roles) and text.endswith("<|end|>\n")
    roles = [r[2:] for r in roles]
    roles = roles[1:] if roles[0] == "system" else roles
    return roles == ["user", "assistant"] * (len(roles) // 2) and len(roles) > 0


def texts(df):
    parts = defaultdict(list)
    for r in df.collect():
        parts[r["conv_id"]].append((r["place"], r["text"]))
    return {k: "".join(t for _, t in sorted(v)) for k, v in parts.items()}


def test_conversations_are_legal_and_whole(spark):
    # Invented turns with repeated, missing and unknown roles, numbers and texts.
    odd = ["user", "assistant", "system", None, "tool", " User "]
    rows = [(c, None if (c + t) % 11 == 0 else t, odd[(c * t + c) % 6], None if t == 5 else f"c{c}t{t}", 1, "x")
            for c in range(30) for t in range(1 + c % 7)]
    rows += [(500, t, odd[t % 5], f"long {t}", 1, "x") for t in range(800)] + rows[:20]
    out = texts(C.format_chats(spark.createDataFrame(rows, SCHEMA)))
    assert out.keys() == {r[0] for r in rows}
    for conv_id, text in out.items():
        assert legal(text), text
        for r in rows:
            assert r[0] != conv_id or r[3] is None or r[3] in text


def test_long_conversation_does_not_depend_on_partitions(spark):
    odd = ["user", "user", "assistant", None, "system", "assistant"]
    df = spark.createDataFrame([(7, t, odd[t * t % 6], f"turn {t}", 1, "x") for t in range(3000)], SCHEMA)
    rows = sorted(df.collect(), key=lambda r: r["turn"])
    roles = [r["role"] or "unknown" for r in rows]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = C.format_chats(df).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    total, state = 0, ""
    for r in sorted(out, key=lambda r: r["place"]):
        total += C.STEPS[roles[r["turn"]]][state, r["role"]][0]
        state = r["role"]
    assert len({r["place"] >> 33 for r in out}) > 1
    assert total + C.END[state] == cost(roles)


def test_clean_conversation_and_empty_table(spark):
    df = spark.createDataFrame([(1, 0, "system", "Be kind.", 0, ""), (1, 1, "user", "Hi", 0, ""), (1, 2, "assistant", "Hello", 0, "")], SCHEMA)
    assert texts(C.format_chats(df))[1] == "<|system|>\nBe kind.<|end|>\n<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n"
    assert C.format_chats(df.limit(0)).count() == 0
