"""Token ids of a corpus in compact binary blocks, in document order.

Ids are stored by patched frame of reference. A block holds 256 ids less the
block's smallest id, packed at the bit width that covers nine tenths of them.
The few wider ones keep their low bits there and their high bits in an
exception list. An index of block starts lets a reader decode any range.

A table of segments holds the blocks: one row has the blocks of consecutive
documents, about a million ids, with the documents' ids and lengths. Spark
writes it as Parquet files whose order is that of the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tachyard.llm.tables import read, stored
from tachyard.llm.tokens import ENCODED_AT_ONCE, encoder, text_groups, tokenizer_file

BLOCK = 256
_LANES, _ROWS = 4, 64
COVERED = 0.9
SEGMENT_IDS = 1 << 20

SEGMENTS = "part int, segment int, doc_ids array<long>, lengths array<long>, payload binary"


def _bits(x: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(x.astype(np.float64) + 1)).astype(np.uint8)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Blocks of 256 numbers below ``2 ** width`` as rows of 64-bit words;
    four lanes of 64 numbers lie side by side."""
    out = np.zeros((len(values), max(width, 1), _LANES), np.uint64)
    values = values.reshape(len(values), _ROWS, _LANES)
    for row in range(_ROWS if width else 0):
        word, shift = divmod(row * width, 64)
        out[:, word] |= values[:, row] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= values[:, row] >> np.uint64(64 - shift)
    return out[:, :width].reshape(len(values), width * _LANES)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(words), _ROWS, _LANES), np.uint64)
    words = words.reshape(len(words), width, _LANES)
    for row in range(_ROWS if width else 0):
        word, shift = divmod(row * width, 64)
        out[:, row] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, row] |= words[:, word + 1] << np.uint64(64 - shift)
    return (out & np.uint64((1 << width) - 1)).reshape(len(words), BLOCK)


def encode_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as patched frame-of-reference blocks.

    Layout: number of ids, number of exceptions (64 bits each), then per block
    its start in 64-bit words, smallest id and width, the packed words, and
    the exceptions' places and high bits.
    """
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint64)
    padded[:len(ids)] = ids
    padded = padded.reshape(blocks, BLOCK)
    least = padded.min(axis=1) if blocks else np.zeros(0, np.uint64)
    rest = padded - least[:, None]
    place = int(COVERED * (BLOCK - 1))
    width = _bits(np.partition(rest, place, axis=1)[:, place]) if blocks else np.zeros(0, np.uint8)
    high = rest >> width[:, None].astype(np.uint64)
    where = np.flatnonzero(high)
    low = rest & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))[:, None]
    starts = np.zeros(blocks + 1, np.uint64)
    starts[1:] = np.cumsum(width.astype(np.uint64) * np.uint64(_LANES))
    words = np.zeros(int(starts[-1]), np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        words[starts[rows, None].astype(np.int64) + np.arange(w * _LANES)] = _pack(low[rows], w)
    head = np.array([len(ids), len(where)], "<u8")
    return b"".join(x.tobytes() for x in (
        head, starts.astype("<u8"), least.astype("<u4"), width, words.astype("<u8"),
        where.astype("<u4"), high.reshape(-1)[where].astype("<u4")))


def decode_ids(payload: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` stored."""
    n, exceptions = (int(x) for x in np.frombuffer(payload, "<u8", 2))
    blocks, at = -(-n // BLOCK), 16

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, count, at)
        at += out.nbytes
        return out

    starts, least, width = take("<u8", blocks + 1), take("<u4", blocks), take("u1", blocks)
    words, where, high = take("<u8", int(starts[-1])), take("<u4", exceptions), take("<u4", exceptions)
    out = np.zeros((blocks, BLOCK), np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        out[rows] = _unpack(words[starts[rows, None].astype(np.int64) + np.arange(w * _LANES)], w)
    flat = out.reshape(-1)
    flat[where] |= high.astype(np.uint64) << width[where // BLOCK].astype(np.uint64)
    return (out + least[:, None]).reshape(-1)[:n].astype("<u4")


def write_token_segments(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and store the ids in
    ascending ``doc_id`` order in the shared work folder.

    Returns the stored segments. A null text is an empty one; an empty table
    gives no segments; other columns than ``doc_id`` and ``text`` are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int] = []

        def close() -> pa.RecordBatch:
            payload = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
                ["part", "segment", "doc_ids", "lengths", "payload"])

        held = 0
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for first, texts in text_groups(batch.column("text"), ENCODED_AT_ONCE):
                for k, encoded in enumerate(encoder(tokenizer).encode(texts)):
                    ids.append(encoded + end)
                    doc_ids.append(keys[first + k])
                    held += len(ids[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield close()
                        number, held, ids, doc_ids = number + 1, 0, [], []
        if ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(segments, SEGMENTS), "token-segments")


def read_token_index(segments: DataFrame) -> DataFrame:
    """Decode stored segments and describe each document: ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32``."""
    # One row per file and segment of a million ids, summed per file first.
    sizes = segments.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
                            .alias("n"))
    per_part = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before_part = per_part.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment")
    starts = (sizes.withColumn("inner_start", F.sum("n").over(within) - F.col("n")).join(before_part, "part")
              .select("part", "segment", (F.col("part_start") + F.col("inner_start")).alias("first")))

    index = "part int, segment int, doc_id long, inner long, n_tokens long, ids_crc32 long"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lengths = np.array(batch.column("lengths")[row].as_py(), np.int64)
                raw = decode_ids(batch.column("payload")[row].as_buffer()).tobytes()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                place = [pa.array([batch.column(c)[row].as_py()] * len(lengths), pa.int32()) for c in ("part", "segment")]
                yield pa.RecordBatch.from_arrays(
                    [*place, batch.column("doc_ids")[row].values, pa.array(ends - lengths), pa.array(lengths),
                     pa.array(sums, pa.int64())], [c.split()[0] for c in index.split(", ")])

    return segments.mapInArrow(describe, index).join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents as compact files and list, from those
    files, where each document lies."""
    return read_token_index(write_token_segments(read(spark, root, "documents"), tokenizer_file()))
