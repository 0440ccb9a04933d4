"""Packing token sequences of fixed capacity with as few as possible.

Only the number of pieces of each length matters, so the plan is made on at
most ``capacity`` counts however many documents there are, and every piece
then finds its place by its rank among the pieces of its length.

Martello and Toth's dominance rule comes first. If every way to fill up a
sequence around a piece can be exchanged for one small set without needing
more sequences, that set is fixed for good: a piece that nothing fits beside,
a piece and another that fills the sequence exactly, and a piece with its
largest fitting partner where no two pieces fit beside it. The rest is packed
best-fit decreasing: the longest piece next, into the fullest sequence with room.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tachyard.llm.tables import read, stored
from tachyard.llm.tokens import ENCODED_AT_ONCE, encoder, text_groups, tokenizer_file

PIECES = "part int, doc_id long, piece int, start long, length long, ids_crc32 long, place long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def _highest(mask: int, most: int) -> int:
    """The highest set bit up to ``most``, or 0."""
    return max(0, (mask & ((2 << most) - 1)).bit_length() - 1) if most > 0 else 0


def _lowest(mask: int, least: int) -> int:
    """The lowest set bit from ``least`` on, or -1."""
    rest = mask >> least
    return least + (rest & -rest).bit_length() - 1 if rest else -1


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How to fill sequences: pairs of a number of sequences and the lengths in each.

    ``counts`` has the number of pieces by length, from 1 to ``capacity``.
    """
    left = {n: c for n, c in counts.items() if c}
    mask = sum(1 << n for n in left)
    out: list[tuple[int, tuple[int, ...]]] = []

    def fix(times: int, lengths: tuple[int, ...]) -> None:
        nonlocal mask
        out.append((times, lengths))
        for n in lengths:
            left[n] -= times
            if not left[n]:
                mask &= ~(1 << n)

    for n in sorted(left, reverse=True):
        while left[n]:
            room = capacity - n
            partner = _highest(mask, room)
            if partner == n and left[n] == 1:
                partner = _highest(mask & ~(1 << n), room)
            if not partner:
                fix(left[n], (n,))
                continue
            least = _lowest(mask, 1)
            two = 2 * least if left[least] > 1 + (least == n) else least + _lowest(mask & ~(1 << least), 1)
            if partner != room and two <= room:
                break  # other sets may do better: left for best fit
            times = left[n] // 2 if partner == n else min(left[n], left[partner])
            fix(times, (n, partner))

    open_by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms = 0
    for n in sorted((n for n in left if left[n]), reverse=True):
        count = left[n]
        while count:
            room = _lowest(rooms, n)
            if room < 0:
                each = min(capacity // n, count)
                times, lengths, room = count // each, (n,) * each, capacity - n * each
                count -= times * each
            else:
                times, lengths = open_by_room[room].pop()
                if times > count:
                    open_by_room[room].append((times - count, lengths))
                    times = count
                if not open_by_room[room]:
                    rooms &= ~(1 << room)
                count -= times
                lengths, room = (*lengths, n), room - n
            open_by_room.setdefault(room, []).append((times, lengths))
            rooms |= 1 << room if room else 0
    return out + [x for group in open_by_room.values() for x in group]


def places(filled: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by rank: sorted arrays of the key
    ``length << 40 | first rank``, the sequence of that rank and the offset."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for times, lengths in filled:
        offset = 0
        for n in lengths:
            rows.append((n << 40 | ranks[n], sequence, offset))
            ranks[n] += times
            offset += n
        sequence += times
    key, first, offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return {"key": key, "sequence": first, "offset": offset}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode whole texts and cut only those longer than ``capacity``. ``place``
    counts the pieces of equal length within a partition."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for first, texts in text_groups(batch.column("text"), ENCODED_AT_ONCE):
                rows = []
                for k, encoded in enumerate(encoder(tokenizer).encode(texts)):
                    raw = encoded + end
                    for piece, at in enumerate(range(0, len(raw), 4 * capacity)):
                        ids = raw[at:at + 4 * capacity]
                        n = len(ids) // 4
                        rows.append((part, keys[first + k], piece, at // 4, n, zlib.crc32(ids), seen[n]))
                        seen[n] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i in (0, 2) else pa.int64()) for i, c in enumerate(zip(*rows))],
                    ["part", "doc_id", "piece", "start", "length", "ids_crc32", "place"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Every text is encoded whole and ended with ``end_id``; a null or empty
    text is that one id. Returns one row per piece with its ids' checksum, its
    sequence and its offset there; offsets have no gaps. An empty table gives
    no rows; other columns than ``doc_id`` and ``text`` are ignored.
    """
    cut = stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    sizes = cut.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    where = docs.sparkSession.sparkContext.broadcast(places(plan(counts, capacity)))
    before = sizes.select("part", "length", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
                          .alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sequence, offset = (where.value[k] for k in ("key", "sequence", "offset"))
        for batch in batches:
            own = (batch.column("length").to_numpy() << 40) + batch.column("before").to_numpy() \
                + batch.column("place").to_numpy()
            at = np.searchsorted(key, own, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array(sequence[at] + own - key[at]), pa.array(offset[at])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return cut.join(before, ["part", "length"]).mapInArrow(place, PLACED)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(read(spark, root, "documents"), tokenizer_file())
