"""Mixture packing: an exact round trip, full windows, and the shares in them."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tachyard.llm import mixture
from tachyard.llm.mixture import Shares, fill, pack_mixture, window_lengths
from tachyard.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, source string, length long, span string"


def checked(rows, expected, window):
    """Every id lies in one piece; windows have no gaps. Returns the tokens by window and source."""
    by_doc, by_window, shares = defaultdict(list), defaultdict(list), defaultdict(Counter)
    for r in rows:
        by_doc[r["doc_id"]].append((r["start"], r["ids"], r["doc_tokens"]))
        by_window[r["sequence_id"]].append((r["offset"], r["length"]))
        shares[r["sequence_id"]][r["source"]] += r["length"]
        assert len(r["ids"]) == 4 * r["length"]
    assert by_doc.keys() == expected.keys()
    for doc_id, ids in expected.items():
        pieces = sorted(by_doc[doc_id])
        assert b"".join(raw for _, raw, _ in pieces) == ids.tobytes()
        assert {n for _, _, n in pieces} == {len(ids)}
        assert [s for s, _, _ in pieces] == list(np.cumsum([0] + [len(raw) // 4 for _, raw, _ in pieces[:-1]]))
    for places in by_window.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == window or end & (end - 1) == 0 and end < window  # nothing to pad
    return shares


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: one source has a third of the words, one is nameless, one tiny."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        source = "hot" if i % 3 else rng.choice(["a", "b", "c"])
        words = int(rng.integers(0, 60)) if i else 30_000
        rows.append((i, " ".join(f"w{x}" for x in rng.integers(0, 50, words)), source, 1, None))
    rows += [(600, None, "a", 1, None), (601, "", None, 1, None), (602, "only one", "tiny", 1, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def encoded(docs):
    raw = TextEncoder(tokenizer_file()).tokenizer
    return {r["doc_id"]: np.array(raw.encode(r["text"] or "", add_special_tokens=False).ids + [1], "<u4")
            for r in docs.collect()}


@pytest.mark.parametrize("span", [4096, 1 << 20])
def test_round_trip_and_shares(docs, monkeypatch, span):
    monkeypatch.setattr(mixture, "SPAN_TOKENS", span)
    expected = encoded(docs)
    shares = checked(pack_mixture(docs, tokenizer_file(), window=512).collect(), expected, 512)
    totals = Counter()
    for taken in shares.values():
        totals.update(taken)
    everything = sum(totals.values())
    full = [taken for taken in shares.values() if sum(taken.values()) == 512]
    assert len(full) > 100
    for taken in full:
        for source, n in totals.items():
            assert abs(taken[source] - 512 * n / everything) <= 2 * mixture.SHORTEST


def test_given_targets_hold_until_a_source_ends(docs):
    rows = pack_mixture(docs, tokenizer_file(), window=512, targets={"a": 0.5, "b": 0.5}).collect()
    shares = checked(rows, encoded(docs), 512)
    assert len(shares) > 100


def test_shares_by_target():
    s = Shares({"a": 100, "b": 300, "c": 50}, 9, {"a": 1, "b": 1})
    assert [s.until("a", g) for g in (0, 2, 4, 9)] == [0, 50, 100, 100]
    assert [s.until("b", g) for g in (0, 2, 4, 8, 9)] == [0, 50, 100, 300, 300]
    assert [s.until("c", g) for g in (0, 8, 9)] == [0, 0, 50]
    assert [s.span_of("b", x) for x in (0, 49, 50, 299)] == [0, 1, 2, 7]


def test_spans_take_every_token_once():
    totals = {"a": 1, "b": 7, "c": 99_991}
    s = Shares(totals, 13)
    for source, n in totals.items():
        ends = [s.until(source, g) for g in range(14)]
        assert ends == sorted(ends) and ends[0] == 0 and ends[-1] == n
        assert all(ends[s.span_of(source, x)] <= x < ends[s.span_of(source, x) + 1] for x in range(0, n, 37))


def test_deficits_are_carried_between_windows():
    queued = {f"s{i}": 700 + i for i in range(300)}  # each has 3.3 tokens of a window, fewer than it may give
    given = Counter()
    lengths = window_lengths(sum(queued.values()), 1024)
    assert sum(lengths) == sum(queued.values())
    for k, taken in enumerate(fill(queued, 1024)):
        assert sum(n for _, n in taken) == lengths[k]
        given.update(dict(taken))
        done = sum(lengths[:k + 1]) / sum(lengths)
        assert all(abs(given[s] - done * n) <= 2 * mixture.SHORTEST for s, n in queued.items())
    assert given == queued


def test_empty_table(spark):
    assert pack_mixture(spark.createDataFrame([], SCHEMA), tokenizer_file()).count() == 0
