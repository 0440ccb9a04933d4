"""Exact, repeatable sampling and splitting without a global sort.

Each item gets a seeded 64-bit hash (``xxhash64`` of the seed and the item's
identity); the sample is the items with the lowest hashes, so the draw does
not depend on partitioning. To find the cut, items are counted per hash
bucket (the top 16 bits: at most 65,536 counts reach the driver); buckets
wholly below a cut are taken whole and only the bucket a cut falls into is
ranked, with a window over that one bucket.

Repeated rows are separate items: copies are numbered ``1..c`` after
grouping on every column, which keeps the identity stable.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tachyard.operators.materialize import materialize

BUCKET_SHIFT = 48
#: Up to so many copies of a row are looked at one by one before rows are grouped.
MOST_COPIES = 8


def itemize(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per item: exact copies collapse into a count and explode back
    with an occurrence number ``_copy``."""
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).drop("_n")


def item_hash(seed: int, id_cols: list[str], purpose: str, copy: Column) -> Column:
    return F.xxhash64(F.lit(purpose), F.lit(int(seed)), *[F.col(c) for c in id_cols], copy)


def with_hash(items: DataFrame, seed: int, id_cols: list[str], purpose: str) -> DataFrame:
    """Seeded item hash. ``purpose`` names the draw, so that two draws with
    the same seed (balancing, then splitting the balanced rows) are
    independent: without it the rows kept for their low hashes would also
    be the ones drawn first by the split."""
    return items.withColumn("_h", item_hash(seed, id_cols, purpose, F.col("_copy")))


def rank_segments(items: DataFrame, cuts: list[int], tiebreak: list[str]) -> DataFrame:
    """Add ``_segment``: the number of cut positions at or below the item's
    rank in ascending ``(_h, *tiebreak)`` order. ``cuts`` are ascending
    counts; ``_segment`` 0 holds the first ``cuts[0]`` items."""
    bucket = F.shiftright(F.col("_h"), BUCKET_SHIFT)
    b = items.withColumn("_b", bucket)
    counts = sorted((r["_b"], r["count"]) for r in b.groupBy("_b").count().collect())
    before, acc = {}, 0
    boundary = []
    for k, c in counts:
        before[k] = acc
        if any(acc < cut < acc + c for cut in cuts):
            boundary.append(k)
        acc += c

    spark = items.sparkSession
    # One row per non-empty bucket; bounded by 2**16.
    offsets = spark.createDataFrame([(int(k), int(v)) for k, v in before.items()], "_b long, _before long")

    def seg_expr(rank):
        return sum((F.when(rank >= F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0))

    with_off = b.join(F.broadcast(offsets), "_b")
    whole = with_off.filter(~F.col("_b").isin(boundary) if boundary else F.lit(True)).withColumn(
        "_segment", seg_expr(F.col("_before"))
    )
    if not boundary:
        return whole.drop("_b", "_before")
    w = Window.partitionBy("_b").orderBy("_h", *tiebreak, "_copy")
    edge = (
        with_off.filter(F.col("_b").isin(boundary))
        .withColumn("_rank", F.col("_before") + F.row_number().over(w) - 1)
        .withColumn("_segment", seg_expr(F.col("_rank")))
        .drop("_rank")
    )
    return whole.unionByName(edge).drop("_b", "_before")


def lowest_n(items: DataFrame, n: int, tiebreak: list[str]) -> DataFrame:
    """The ``n`` items with the lowest hashes."""
    return rank_segments(items, [n], tiebreak).filter(F.col("_segment") == 0).drop("_segment")


def undersample(df: DataFrame, label: str, id_cols: list[str], seed: int = 42,
                positive: int = 1) -> DataFrame:
    """Every positive item once plus exactly as many negative items drawn
    uniformly without replacement; too few negatives is an error."""
    is_pos = F.coalesce(F.col(label) == positive, F.lit(False))
    bucket = F.shiftright(F.col("_h"), BUCKET_SHIFT)
    ids = df.select(*id_cols, is_pos.alias("_pos")).groupBy(*id_cols, "_pos").agg(F.count("*").alias("_n"))
    numbered = ids.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    counts = with_hash(numbered, seed, id_cols, "balance").groupBy("_pos", bucket.alias("_b")).agg(
        F.count("*").alias("rows"), F.max("_copy").alias("copies")).collect()
    p = sum(r["rows"] for r in counts if r["_pos"])
    negative = sorted((r["_b"], r["rows"], r["copies"]) for r in counts if not r["_pos"])
    n_neg = sum(rows for _, rows, _ in negative)
    if n_neg < p:
        raise ValueError(f"cannot balance: {p} positive rows but only {n_neg} negative rows")

    # The counts tell up to which bucket rows can be drawn. Others are left out before
    # whole rows are grouped, as long as few copies have to be tried.
    copies = max((n for _, _, n in negative), default=0)
    chosen = df
    if 0 < copies <= MOST_COPIES:
        ends = list(accumulate(rows for _, rows, _ in negative))
        last = negative[bisect_left(ends, p)][0]
        tried = [item_hash(seed, id_cols, "balance", F.lit(k)) for k in range(1, copies + 1)]
        chosen = df.filter(is_pos | reduce(Column.__or__, (F.shiftright(h, BUCKET_SHIFT) <= F.lit(last) for h in tried)))
    items = with_hash(materialize(itemize(chosen), "balance"), seed, id_cols, "balance")
    if chosen is not df and items.filter(~is_pos & (bucket <= F.lit(last))).count() < p:
        # Different rows share ids: their copies are numbered apart, which moves the cut.
        items = with_hash(materialize(itemize(df), "balance"), seed, id_cols, "balance")
    return items.filter(is_pos).unionByName(lowest_n(items.filter(~is_pos), p, id_cols))


def split_train_test(df: DataFrame, id_cols: list[str], test_size: float = 0.2, seed: int = 42,
                     validation: float | None = None) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_size * n)`` items are ``test``;
    with ``validation``, the last ``m - floor((1 - validation) * m)`` of the
    ``m`` training items in shuffled order become ``validation``."""
    import math

    items = with_hash(itemize(df), seed, id_cols, "split")
    n = items.count()
    t = math.ceil(round(test_size * n, 9))
    cuts = [t]
    if validation is not None:
        m = n - t
        cuts.append(t + math.floor(round((1 - validation) * m, 9)))
    seg = rank_segments(items, cuts, id_cols)
    names = F.when(F.col("_segment") == 0, F.lit("test")).when(F.col("_segment") == 1, F.lit("train")).otherwise(
        F.lit("validation")
    )
    return seg.withColumn("split", names).drop("_segment")
