"""Packing documents into token windows that all hold the sources in the same shares.

The documents of each source form a queue of tokens. Deficit round robin fills
a window: every source is credited its share of the window and gives as many
tokens as its credit covers; what it gives too few or too many is carried to
the next window. The queues can be cut anywhere, so windows are always full.

The windows are filled in spans of about a million tokens, side by side. Span
``g`` of ``n`` takes the tokens of a queue up to its share at ``g + 1`` out of
``n``, rounded down; the fraction is carried to the next span. A span is as
large for a source that has a third of all tokens as for any other data. What
is left over at its end is cut into windows whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tachyard.llm.tables import read, stored
from tachyard.llm.tokens import ENCODED_AT_ONCE, encoder, text_groups, tokenizer_file

SPAN_TOKENS = 1 << 20
#: A source gives no fewer tokens at a time, unless it has or the window takes no more.
SHORTEST = 64

ENCODED = "part int, source string, before long, doc_id long, doc_tokens long, ids binary"
CUT = "span long, source string, place long, length long, doc_id long, start long, doc_tokens long, ids binary"
PIECES = "sequence_id long, offset long, length long, doc_id long, start long, doc_tokens long, source string, ids binary"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)],
                                      [name for name, _ in fields])


class Shares:
    """How many tokens each source has given when some of all tokens are packed.

    Without ``targets`` the shares are those of the sources in the documents.
    With them, a source that runs out leaves its share to the others.
    """

    def __init__(self, totals: dict[str, int], spans: int, targets: dict[str, float] | None = None):
        self.totals, self.spans = totals, spans
        weights = {s: float((targets or totals).get(s, 0)) for s in totals}
        left, given = {s: float(n) for s, n in totals.items() if n}, dict.fromkeys(totals, 0.0)
        self.at, self.given = [0.0], {s: [0.0] for s in totals}
        while left:
            weight = sum(weights[s] for s in left)
            if not weight:  # none of the rest has a target: they share by size
                weights = {s: float(n) for s, n in totals.items()}
                continue
            step = min(left[s] * weight / weights[s] for s in left if weights[s])
            gone = {s for s in left if weights[s] and left[s] * weight / weights[s] <= step * (1 + 1e-12)}
            for s in left:
                given[s] = float(totals[s]) if s in gone else given[s] + step * weights[s] / weight
            left = {s: totals[s] - given[s] for s in left if s not in gone}
            self.at.append(sum(given.values()))
            for s in totals:
                self.given[s].append(given[s])

    def until(self, source: str, span: int) -> int:
        """The tokens that a source has given before a span."""
        if span >= self.spans:
            return self.totals[source]
        return min(int(np.interp(self.at[-1] * span / self.spans, self.at, self.given[source])), self.totals[source])

    def span_of(self, source: str, place: int) -> int:
        """The span that takes the token at a place of a source's queue."""
        return bisect_right(range(1, self.spans + 1), place, key=lambda span: self.until(source, span))


def window_lengths(tokens: int, window: int) -> list[int]:
    """Full windows, and the rest as powers of two."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def fill(queued: dict[str, int], window: int) -> Iterator[list[tuple[str, int]]]:
    """Deficit round robin: how many tokens each window takes from which source.

    Credit is counted in ``tokens * total``, which keeps it whole.
    """
    left, total = dict(queued), sum(queued.values())
    credit = dict.fromkeys(queued, 0)
    for length in window_lengths(total, window):
        taken: list[tuple[str, int]] = []
        room = length

        def take(source: str, tokens: int) -> None:
            nonlocal room
            tokens = min(tokens, left[source], room)
            if tokens > 0:
                taken.append((source, tokens))
                left[source] -= tokens
                credit[source] -= tokens * total
                room -= tokens

        for source, tokens in queued.items():
            credit[source] += tokens * length
            if credit[source] >= min(SHORTEST, left[source]) * total:
                take(source, credit[source] // total)
        while room:  # what short turns and fractions left free goes to those owed most
            source = max((s for s in left if left[s]), key=credit.__getitem__)
            take(source, max(SHORTEST, credit[source] // total))
        yield taken


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of whole texts, in two bytes each where the vocabulary allows, and
    how many tokens of their source a partition holds before them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, code = TaskContext.get().partitionId(), Counter(), encoder(tokenizer)
        kind = "<u2" if max(end_id, code.tokenizer.get_vocab_size()) <= 1 << 16 else "<u4"
        end = np.array([end_id], kind).tobytes()
        for batch in batches:
            keys, sources = batch.column("doc_id").to_pylist(), batch.column("source").to_pylist()
            for first, texts in text_groups(batch.column("text"), ENCODED_AT_ONCE):
                rows = []
                for k, raw in enumerate(code.encode(texts), first):
                    ids = np.frombuffer(raw, "<u4").astype(kind).tobytes() + end
                    n = len(raw) // 4 + 1
                    rows.append((part, sources[k], before[sources[k]], keys[k], n, ids))
                    before[sources[k]] += n
                yield _batch(rows, ENCODED)

    return docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")).mapInArrow(
        encode, ENCODED)


def pack_mixture(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                 targets: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents into windows of ``window`` tokens with sources in fixed shares.

    Every text is encoded whole and ended with ``end_id``; a null or empty text
    is that one id. Returns one row per piece: its window (``sequence_id``), the
    ``offset`` and ``length`` there, its document, the ``start`` in it,
    ``doc_tokens`` of the whole document, ``source``, and the ``ids`` as
    little-endian unsigned 32-bit integers. ``targets`` are shares by source;
    those left out come last. Rows without a source are a source of their own,
    and rows that repeat a ``doc_id``, or have none, are documents of their own.
    An empty table gives no rows; other columns are ignored.
    """
    encoded = stored(_encoded(docs, tokenizer, end_id), "encoded-documents")
    queued = encoded.groupBy("part", "source").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part")
    # Stored, so that Spark knows its size and need not move the ids if it is small.
    starts = stored(queued.select("part", "source", (F.sum("n").over(earlier) - F.col("n")).alias("first")), "queue-starts")
    totals = {r["source"]: r["n"] for r in queued.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    shares = Shares(totals, -(-sum(totals.values()) // SPAN_TOKENS), targets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                place, source, n, ids = r["first"] + r["before"], r["source"], r["doc_tokens"], r["ids"]
                size, start, span = len(ids) // n, 0, shares.span_of(source, place)
                while start < n:
                    end = min(n, shares.until(source, span + 1) - place)
                    if end > start:
                        rows.append((span, source, place + start, end - start, r["doc_id"], start, n,
                                     ids[start * size:end * size]))
                        start = end
                    span += 1
            yield _batch(rows, CUT)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = (row for batch in batches for row in batch.to_pylist())
        for span, rows in groupby(cuts, lambda r: r["span"]):
            queues: dict[str, deque] = defaultdict(deque)
            held: Counter = Counter()
            for r in rows:
                ids = np.frombuffer(r["ids"], f"<u{len(r['ids']) // r['length']}").astype("<u4")
                queues[r["source"]].append((r, ids.tobytes()))
                held[r["source"]] += r["length"]
            out, used = [], Counter()  # used: the tokens that the first in each queue has given
            for number, taken in enumerate(fill(held, window)):
                offset = 0
                for source, tokens in taken:
                    while tokens:
                        r, ids = queues[source][0]
                        at = used[source]
                        n = min(tokens, r["length"] - at)
                        out.append((span << 32 | number, offset, n, r["doc_id"], r["start"] + at, r["doc_tokens"], source,
                                    ids[4 * at:4 * (at + n)]))
                        used[source] = at + n
                        if used[source] == r["length"]:
                            queues[source].popleft()
                            used[source] = 0
                        tokens, offset = tokens - n, offset + n
            yield _batch(out, PIECES)

    return (encoded.join(starts, ["part", "source"]).mapInArrow(cut, CUT).repartition("span")
            .sortWithinPartitions("span", "source", "place").mapInArrow(windows, PIECES))


def mixed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 2048 tokens
    that all have the sources' shares of the corpus."""
    pieces = pack_mixture(read(spark, root, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
