"""Repeated passages against the direct definition."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tachyard.llm import repeated_spans as R

SCHEMA = "doc_id long, text string, start int, kept string"


def plain(texts, length):
    seen, out = set(), {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        strings = [raw[s:s + length] for s in range(len(raw) - length + 1)]
        gone = np.zeros(len(raw) + 1, bool)
        for s, x in enumerate(strings):
            if x in seen:
                gone[s:s + length] = True
        seen.update(strings)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = (len(raw), int(gone.sum()), int((gone[1:] > gone[:-1]).sum() + gone[0]), hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    """Invented texts with shared passages, copies, runs of one word, and lengths about the limit."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(6, 60))) for _ in range(12)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 200, "y" * 50, "y" * 50, "the " * 400, "the " * 300]
    for _ in range(150):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            a = rng.randrange(len(p) // 2)
            parts.insert(rng.randrange(4), p[a:a + rng.randint(30, 300)] if rng.random() < 0.6 else p)
        texts.append(rng.choice(["", " "]).join(parts))
    texts += rng.choices(texts, k=30)
    return dict(zip(rng.sample(range(10**12), len(texts)), texts))


def result(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], SCHEMA).repartition(5)
    rows = R.without_repeats(docs).collect()
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows}


def test_equals_definition(spark):
    texts = corpus()
    assert result(spark, texts) == plain(texts, 50)


def test_equals_definition_with_crowded_strings_and_small_buckets(spark, monkeypatch):
    # All counted hashes of every other text, so that some strings have no other.
    hashes = np.unique(np.concatenate([R._grams(np.frombuffer(t.encode(), np.uint8))
                                       for t in list(corpus().values())[::2] if t and len(t) > 60]))
    monkeypatch.setattr(R, "_crowded", lambda docs: hashes[hashes < R.COUNTED])
    monkeypatch.setattr(R, "BUCKET_TEXT", 3000)
    texts = corpus()
    assert result(spark, texts) == plain(texts, 50)


def test_empty_table(spark):
    assert R.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
