"""Passages that already occur in an earlier document, byte for byte.

Every byte inside a ``length``-byte string that also starts in a document with
a smaller ``doc_id`` is removed; the first document with a passage keeps it.

Strings of that length are compared in small suffix arrays, one per bucket. A
string goes to the bucket of the smallest hash among its 8-byte substrings,
so equal strings always meet, and runs of neighbouring strings share a bucket
and travel as one piece of text. In suffix order, strings with a common prefix
are neighbours: the longest previous factor of a suffix reaches ``length`` if
one with a smaller document precedes or follows it within that common prefix.

Each task first settles the runs that it holds several times itself and sends
on only those of the smallest document. Runs around substrings that very many
documents have would still crowd one bucket, so a sample of the documents
tells which those are, and they decide only where a string has no other. Such
strings, mostly parts of very common passages, are dealt out one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.shingles import mix, text_slices
from tachyard.llm.tables import read

GRAM = 8
#: Text for one bucket, about a quarter of what its runs amount to.
BUCKET_TEXT = 3 << 20
SLICE = 6 << 20
#: Compression of what moves; a higher level costs time and saves shuffled bytes.
LEVEL = 6
#: Documents sampled to find crowded substrings, and their least share of these.
SAMPLE_DOCS, CROWDED = 5000, 0.01
#: Only substring hashes below this are counted; all but one in 7000 strings have such a substring.
COUNTED = np.uint32(3 << 28)

PIECES = ("bucket int, docs binary, starts binary, sizes binary, content binary, "
          "known_docs binary, known_starts binary, known_sizes binary")
SPANS = "doc_id long, start int, size int"

_CODES = np.random.default_rng(77).integers(1, 2**32, 256, dtype=np.uint32)


def _grams(data: np.ndarray) -> np.ndarray:
    """The hashes of all substrings of ``GRAM`` bytes."""
    grams = _CODES[data]
    for step in (1, 2, 4):  # to 2, 4 and 8 bytes
        grams = grams[:-step] * np.uint32(pow(0x85EBCA6B, step, 2**32)) + grams[step:]
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return grams ^ (grams >> np.uint32(13))


def _windows(data: np.ndarray, offsets: np.ndarray, length: int,
             crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string start: whether the string lies in one text, its smallest
    substring hash with the crowded ones last, and the hashes of the substrings."""
    grams = _grams(data)
    least, width, want = grams, 1, length - GRAM + 1
    if len(crowded):
        low = np.flatnonzero(grams < COUNTED)
        at = np.minimum(np.searchsorted(crowded, grams[low]), len(crowded) - 1)
        least = grams.copy()
        least[low[crowded[at] == grams[low]]] = 0xFFFFFFFF
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.ones(len(least), bool)
    for end in offsets[1:].tolist():
        inside[max(0, end - length + 1):end] = False
    return inside, least, grams


def _pack(x: np.ndarray, kind: str) -> bytes:
    """Compressed numbers: first the lowest byte of each, then the next one and so on."""
    planes = np.ascontiguousarray(x, kind).view("u1").reshape(len(x), np.dtype(kind).itemsize).T
    return pa.Codec("zstd", compression_level=LEVEL).compress(planes.tobytes(), asbytes=True) if len(x) else b""


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    if not packed:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(packed), "zstd").read(), "u1")
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given ranges of ``data`` one after the other."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _settled(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, grams: np.ndarray,
             length: int) -> np.ndarray:
    """Which runs of strings also lie in a smaller document of the same slice."""
    last = starts + sizes - 1
    print_ = mix(grams[starts].astype(np.uint64) << np.uint64(32) | grams[last + length - GRAM])
    print_ = mix(print_ + (grams[starts + length // 2].astype(np.uint64) << np.uint64(16)) + sizes.astype(np.uint64))
    order = np.lexsort((docs, print_))
    first = np.ones(len(order), bool)
    first[1:] = print_[order][1:] != print_[order][:-1]
    head = np.empty(len(order), np.int64)
    head[order] = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
    found = np.flatnonzero((docs > docs[head]) & (sizes == sizes[head]))
    for at in range(0, len(found), 1 << 15):
        x = found[at:at + (1 << 15)]
        own, other = (_gather(data, s[x], sizes[x] + length - 1) for s in (starts, starts[head]))
        cuts = np.cumsum(sizes[x] + length - 1) - (sizes[x] + length - 1)
        found[at:at + len(x)] = np.where(np.logical_and.reduceat(own == other, cuts), x, -1)
    out = np.zeros(len(docs), bool)
    out[found[found >= 0]] = True
    return out


def _deal(length: int, buckets: int, crowded: np.ndarray):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_id").to_numpy()
            for first, last, data, offsets in text_slices(batch.column("text"), SLICE):
                if len(data) < length:
                    continue
                inside, least, grams = _windows(data, offsets, length, crowded)
                alone = least >= COUNTED
                begins = inside.copy()
                begins[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | alone[1:]
                starts = np.flatnonzero(begins)
                if not len(starts):
                    continue
                sizes = np.add.reduceat(inside, starts, dtype=np.int64)
                place = np.searchsorted(offsets, starts, "right") - 1
                docs, inner = keys[first:last][place], starts - offsets[place]
                key = least[starts].astype(np.uint64)
                whole = alone[starts]
                key[whole] = mix(key[whole] + (grams[starts[whole]].astype(np.uint64) << np.uint64(32))
                                 + grams[starts[whole] + length - GRAM] + (grams[starts[whole] + GRAM].astype(np.uint64)
                                                                           << np.uint64(16)))
                bucket = (mix(key) % np.uint64(buckets)).astype(np.int64)
                known = np.flatnonzero(_settled(data, starts, sizes, docs, grams, length))
                # Neighbouring runs that are settled make one range, and all go along with the first bucket.
                heads = np.ones(len(known), bool)
                heads[1:] = starts[known][1:] != (starts + sizes)[known][:-1]
                heads = np.flatnonzero(heads)
                done = known[heads]
                lengths = np.add.reduceat(sizes[known], heads) if len(heads) else sizes[:0]
                order = np.argsort(bucket, kind="stable")
                order = order[~np.isin(order, known)]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(cuts)).tolist() or [0]:
                    rows = order[cuts[b]:cuts[b + 1]]
                    content = _gather(data, starts[rows], sizes[rows] + length - 1)
                    yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *(pa.array([x], pa.binary()) for x in (
                        _pack(np.diff(docs[rows], prepend=0), "<i8"), _pack(inner[rows], "<u4"), _pack(sizes[rows], "<u4"),
                        _pack(content, "u1"),
                        _pack(np.diff(docs[done], prepend=0), "<i8"), _pack(inner[done], "<u4"),
                        _pack(lengths, "<u4")))], [c.split()[0] for c in PIECES.split(", ")])
                    done, lengths = done[:0], lengths[:0]
    return deal


def _merged(docs: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Removed ranges from the starts of repeated strings, given in order."""
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    return docs[at], starts[at], np.diff(at, append=len(docs)) + length - 1


def _compare(length: int):
    def compare(table: pa.Table) -> pa.Table:
        def column(name: str, kind: str, delta: bool = False) -> np.ndarray:
            parts = [_unpack(x, kind) for x in table[name].to_pylist()]
            return np.concatenate([np.cumsum(p) if delta else p for p in parts])

        docs, sizes = column("docs", "<i8", True), column("sizes", "<u4").astype(np.int64)
        starts, data = column("starts", "<u4").astype(np.int64), column("content", "u1")
        out = [(column("known_docs", "<i8", True), column("known_starts", "<u4").astype(np.int64),
                column("known_sizes", "<u4").astype(np.int64) + length - 1)]
        if len(docs):
            ends = np.cumsum(sizes + length - 1)
            run = np.repeat(np.arange(len(sizes)), sizes)
            inner = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = (ends - sizes - length + 1)[run] + inner
            at, run, inner = _repeated(data, at, run, inner, length)
            if len(at):
                strings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[at]
                order = np.argsort(strings, kind="stable")
                strings = strings[order]
                same = np.zeros(len(order), bool)
                same[1:] = strings[1:] == strings[:-1]
                heads = np.flatnonzero(~same)
                owner = docs[run]
                least = np.minimum.reduceat(owner[order], heads)[np.cumsum(~same) - 1]
                later = np.zeros(len(order), bool)
                later[order] = owner[order] > least
                out.append(_merged(owner[later], (starts[run] + inner)[later], length))
        return pa.table([np.concatenate(x).astype(kind) for x, kind in zip(zip(*out), ("i8", "i4", "i4"))],
                        ["doc_id", "start", "size"])
    return compare


def _repeated(data: np.ndarray, at: np.ndarray, run: np.ndarray, inner: np.ndarray, length: int):
    """Leave out most strings that occur once: a hash of their start, middle and
    end must occur twice."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(at), np.uint64)
    for k in (0, (length - 8) // 2, length - 8):
        hashes = (hashes ^ words[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    for shift in (0, 24):
        slot = ((hashes >> np.uint64(shift)) & np.uint64((1 << 23) - 1)).view(np.int64)
        keep = np.bincount(slot, minlength=1 << 23)[slot] > 1
        at, run, inner, hashes = at[keep], run[keep], inner[keep], hashes[keep]
    return at, run, inner


def _crowded(docs: DataFrame) -> np.ndarray:
    """The counted substring hashes that over a hundredth of the sampled documents have."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text"), SLICE):
                if len(data) >= GRAM:
                    grams = _grams(data)
                    low = np.flatnonzero(grams < COUNTED)
                    place = np.searchsorted(offsets, low, "right").astype(np.uint64)
                    pairs = np.unique(place << np.uint64(32) | grams[low])
                    found, n = np.unique(pairs & np.uint64(0xFFFFFFFF), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["h", "n"])

    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    rows = (docs.sample(share, seed=1).select("text").mapInArrow(hashes, "h long, n long")
            .groupBy("h").agg(F.sum("n").alias("n")).filter(F.col("n") >= CROWDED * SAMPLE_DOCS).select("h").collect())
    return np.array(sorted(r["h"] for r in rows), np.uint32)


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Ranges of bytes that lie in strings of ``length`` bytes found in an
    earlier document: ``doc_id``, ``start`` and ``size``. Ranges can overlap."""
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_TEXT
    return (docs.mapInArrow(_deal(length, buckets, _crowded(docs)), PIECES)
            .groupBy("bucket").applyInArrow(_compare(length), SPANS))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, sizes in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "sizes"))):
            text, spans, last, kept = text or b"", 0, -1, []
            for start, size in sorted(zip(starts or (), sizes or ())):
                if start > last:
                    spans += 1
                    kept.append(text[max(last, 0):start])
                last = max(last, start + size)
            kept = b"".join(kept) + text[max(last, 0):]
            rows.append((len(text), len(text) - len(kept), spans, kept))
        n, removed, spans, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
            pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document's bytes without repeated passages as ``kept``, with
    ``n_bytes`` before, ``n_removed``, ``n_spans`` and a checksum.

    Null texts are empty; texts shorter than ``length`` stay whole; cuts can
    fall inside a character, so ``kept`` is binary. An empty table gives no
    rows; other columns than ``doc_id`` and ``text`` are ignored.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                                               F.collect_list("size").alias("sizes"))
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a checksum of the rest."""
    return without_repeats(read(spark, root, "documents")).drop("kept")
