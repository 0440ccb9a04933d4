"""Near-duplicate groups against the comparison of all pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from tachyard.llm import near_duplicates as ND
from tachyard.llm.components import components

SCHEMA = "doc_id long, text string, node string, component int"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {(i, len(sets[i]), root[i], root[i] == i) for i in texts}


def corpus():
    """Invented texts: chains of edited copies, copies in other case and spacing, short and empty texts."""
    rng = random.Random(11)
    words = ["w%d" % i for i in range(3000)]
    texts = [None, "", " \t\n", "one", "ONE", "One two", "one\x0btwo", "é É", "É é", "é é", "a b", "x " * 3000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(base))
            texts.append("  ".join(base).upper())
            base = [rng.choice(words) if rng.random() < 0.04 else w for w in base]
    base = rng.choices(words, k=60)
    texts += [" ".join(rng.choice(words) if rng.random() < 0.06 else w for w in base) for _ in range(60)]
    ids = rng.sample(range(10_000), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize(("size", "block"), [(2, 1024), (5, 1024), (2, 7)])
def test_groups_equal_brute_force(spark, monkeypatch, size, block):
    monkeypatch.setattr(ND, "BLOCK", block)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    rows = {tuple(r) for r in ND.near_duplicates(docs, size, Fraction(4, 5)).collect()}
    assert rows == brute_force(texts, size)


def test_empty_table(spark):
    assert ND.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_paths(spark):
    edges = [(i + 1, i) for i in range(1, 60)] + [(100, 200), (300, 200), (300, 5000)] + [(9000 + i, 8999) for i in range(50)]
    random.Random(1).shuffle(edges)
    rows = {tuple(r) for r in components(spark.createDataFrame(edges, "node long, near long")).collect()}
    assert rows == ({(i, 1) for i in range(2, 61)} | {(i, 100) for i in (200, 300, 5000)}
                    | {(9000 + i, 8999) for i in range(50)})
