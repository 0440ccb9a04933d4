"""Text quality from statistics of the whole text, learned from labelled rows.

Random Fourier features turn ridge regression into one with a Gaussian kernel
over the statistics. Every task sums its part of the normal equations, so the
fit sees all labelled rows and only sums of fixed size move. Isotonic
regression, on labelled rows kept out of that fit, turns the raw scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.shingles import text_slices, words
from tachyard.llm.tables import read, stored

FEATURES = 256
#: Width of the Gaussian kernel in standard deviations of the statistics.
WIDTH = 4.0
RIDGE = 1e-3
#: Raw scores are calibrated in steps of this size.
STEP = 0.002


def _class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, np.int64)
    for a, b in ranges:
        table[a:b + 1] = 1
    return table


_UPPER, _LOWER, _DIGIT = _class((65, 90)), _class((97, 122)), _class((48, 57))
_SPACE, _LINE, _FOREIGN = _class((9, 13), (32, 32)), _class((10, 10)), _class((128, 255))
_STOP, _CALL = _class((44, 44), (46, 46)), _class((33, 33), (63, 63))
_SIGN = _class((34, 43), (45, 45), (47, 47), (58, 62), (64, 64), (91, 96), (123, 126))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of statistics per text: shares of kinds of characters, lengths, and
    how much of it repeats itself."""
    size = np.maximum(np.diff(offsets), 1)
    counts = [_sums(table[data], offsets) for table in
              (_UPPER, _LOWER, _DIGIT, _SPACE, _LINE, _FOREIGN, _STOP, _CALL, _SIGN)]
    upper, lower, digit, space, line, foreign, stop, call, sign = counts
    hashes, first = words(data, offsets)
    n = np.diff(first)
    some = np.maximum(n, 1)
    again = np.zeros(len(hashes), np.int64)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first[:-1][n > 0]] = 0
    owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    keys = np.unique((hashes & ~np.uint64((1 << 24) - 1)) | owner)
    distinct = np.bincount((keys & np.uint64((1 << 24) - 1)).astype(np.int64), minlength=len(n))[:len(n)]
    return np.stack([
        upper / np.maximum(upper + lower, 1), digit / size, space / size, foreign / size, stop / some, call / some,
        sign / some, np.log1p(n), (size - space) / some, line / some, _sums(again, first) / some,
        distinct / some, np.log1p(np.diff(offsets))], axis=1).astype(np.float64)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            x = statistics(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.ListArray.from_arrays(
                np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))], ["doc_id", "x"])


def _rows(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


@dataclass
class QualityModel:
    """Scores statistics; ``steps`` and ``levels`` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.cos((x - self.mean) / self.scale @ self.waves + self.shifts)
        return np.concatenate([z, np.ones((len(z), 1))], axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.steps, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling neighbours out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            p = pools[-1]
            pools[-1] = [(p[0] * p[1] + v * w) / (p[1] + w), p[1] + w, p[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics ``x`` of every whole text."""
    return docs.select("doc_id", "text").mapInArrow(_described, "doc_id long, x array<double>")


def fit(described: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from the rows of ``labels`` (``doc_id``, ``quality``) that have a
    label of 0 or 1. A quarter of them, by a hash of the id, calibrates.
    Without any labelled rows there is no model."""
    known = stored(described.join(labels.filter("quality in (0, 1)").select("doc_id", "quality"), "doc_id").select(
        "x", F.col("quality").cast("double").alias("y"), (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held")),
        "labelled")
    width = len(statistics(np.zeros(0, np.uint8), np.zeros(1, np.int64)).T)
    moments = known.agg(F.count("*").alias("n"), *(f(F.col("x")[i]).alias(f"{k}{i}") for i in range(width)
                                                   for k, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    if not moments["n"]:
        return None
    rng = np.random.default_rng(12)
    model = QualityModel(
        np.array([moments[f"m{i}"] for i in range(width)]), np.array([moments[f"s{i}"] or 1.0 for i in range(width)]),
        rng.normal(size=(width, FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(0), np.zeros(0),
        np.zeros(0))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(_rows(batch.column("x")))
                total += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], ["i", "row"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"i": table["i"][:1], "row": pa.array([np.sum(table["row"].to_pylist(), axis=0)])})

    parts = known.filter(~F.col("held")).mapInArrow(equations, "i long, row array<double>")
    rows = sorted(parts.groupBy("i").applyInArrow(add, "i long, row array<double>").collect())
    sums = np.array([r["row"] for r in rows]) if rows else np.zeros((FEATURES + 1, FEATURES + 2))
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * max(1.0, sums[-1, -2]) / 100 * np.eye(FEATURES + 1), sums[:, -1])

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                bins = np.round(model.raw(_rows(batch.column("x"))).clip(-1, 2) / STEP).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("y")], ["bin", "y"])

    held = known.filter("held").mapInArrow(raw_scores, "bin long, y double")
    curve = held.groupBy("bin").agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("bin").collect()
    if curve:
        model.steps = np.array([r["bin"] for r in curve]) * STEP
        model.levels = isotonic(np.array([r["y"] for r in curve]), np.array([r["n"] for r in curve]))
    else:
        model.steps, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def classify(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5.

    Without a model every document scores 0.5. Null and empty texts are scored
    by their statistics like any other; an empty table gives no rows.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = model.score(_rows(batch.column("x"))) if model else np.full(len(batch), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return described.mapInArrow(scores, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def labelled_for_training(labels: DataFrame) -> DataFrame:
    """The labels to learn from; a third, by checksum of the id, is held out."""
    return labels.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality scores of all documents from a model fitted on their labels."""
    described = stored(describe(docs), "statistics")
    return classify(described, fit(described, labelled_for_training(labels)))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents; ``held_out`` marks those no label was learned from."""
    scored = score_documents(read(spark, root, "documents"), read(spark, root, "labels"))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
                         "predicted")
