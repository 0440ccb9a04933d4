"""Token files and packing against whole-text encoding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tachyard.llm.packing import pack_documents, plan
from tachyard.llm.token_files import decode_ids, encode_ids, read_token_index, write_token_segments
from tachyard.llm.tokens import TextEncoder, tokenizer_file

# Invented texts: contractions, marks, separators, marks that look like special tokens, other scripts.
TEXTS = [None, "", " \n\t ", "Hello, WORLD!! it's we'll 3.5kg", "a\x1cb c\x1fd", "<|endoftext|> x<|ENDOFTEXT|>,",
         "É́tion İstanbul ΣΑΣ ß ﬁ é!", "word " * 9000, "漢字 かな,.. 123 ##%% ''s 's", "x", "x", "don't!?;: (a) [b], c_d-e",
         "a b c\u0085d", "'sx 'llama y'rezz."]
SCHEMA = "doc_id long, text string, start string, part string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 1000, t, "extra", None) for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def expected(docs):
    raw = TextEncoder(tokenizer_file()).tokenizer
    return {r["doc_id"]: np.array(raw.encode(r["text"] or "", add_special_tokens=False).ids + [1], "<u4")
            for r in docs.collect()}


def test_blocks_round_trip():
    rng = np.random.default_rng(5)
    for n in (0, 1, 255, 256, 257, 5000):
        for top in (1, 2, 50_000, 2**32):
            ids = rng.integers(0, top, n, dtype=np.uint32)
            ids[::97] = top - 1
            assert np.array_equal(decode_ids(encode_ids(ids)), ids)


def test_token_files_hold_whole_texts_in_order(docs, expected):
    rows = {r["doc_id"]: r for r in read_token_index(write_token_segments(docs, tokenizer_file())).collect()}
    start = 0
    for doc_id, ids in sorted(expected.items()):
        r = rows.pop(doc_id)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not rows


def test_packing_places_every_token_once(docs, expected):
    rows = pack_documents(docs, tokenizer_file(), capacity=100).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert by_doc.keys() == expected.keys()
    for doc_id, ids in expected.items():
        pieces = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"]) for r in pieces] == [
            (k, k * 100, min(100, len(ids) - k * 100)) for k in range(-(-len(ids) // 100))]
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in pieces)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100


def best_fit_decreasing(counts, capacity):
    rooms = []
    for n in sorted(counts.elements(), reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return len(rooms)


def test_plan_is_no_worse_than_best_fit_alone():
    rng = np.random.default_rng(3)
    for top in (30, 100):
        counts = Counter(rng.integers(1, top + 1, 4000).tolist())
        filled = plan(counts, 100)
        used = Counter()
        for times, lengths in filled:
            assert sum(lengths) <= 100
            for n in lengths:
                used[n] += times
        assert used == counts
        least = max(-(-sum(n * c for n, c in counts.items()) // 100), sum(c for n, c in counts.items() if n > 50))
        assert sum(t for t, _ in filled) <= min(1.02 * least + 1, best_fit_decreasing(counts, 100))


def test_plan_of_small_cases_is_best():
    assert sum(t for t, _ in plan({6: 2, 4: 2}, 10)) == 2
    assert sum(t for t, _ in plan({10: 3}, 10)) == 3
    assert sum(t for t, _ in plan({5: 3}, 10)) == 2
    assert plan({}, 10) == []


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pack_documents(none, tokenizer_file()).count() == 0
    assert read_token_index(write_token_segments(none, tokenizer_file())).count() == 0
