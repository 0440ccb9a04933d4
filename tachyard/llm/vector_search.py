"""Exact top-k search by inner product over whole numbers, pruned by MaxScore.

The dimensions of a query are its terms, and each has a least and a greatest
contribution within a shard of vectors. Against the k-th score found so far,
terms split in two: those whose contributions together cannot lift a vector over
it from its least score are non-essential. A block of vectors is scored on the
essential terms; the others are only probed for vectors that still compete. Each
block may raise the k-th score and so move terms to the non-essential side. The
shards' results are merged.

Vectors and queries meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tachyard.llm.tables import read

SHARD_ROWS, QUERY_ROWS = 16_384, 1024
#: Vectors scored between two updates of the score to beat, and terms probed between two looks at who competes.
BLOCK_ROWS, PROBED_TERMS = 2048, 16


def top_of_shard(ids: np.ndarray, postings: np.ndarray, query_id: int, query: np.ndarray, k: int,
                 low: np.ndarray, high: np.ndarray) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, id)`` of a shard, ties to the smaller id.

    ``postings`` holds one row of values per term; ``low`` and ``high`` are
    their least and greatest.
    """
    ends = np.stack([query * low, query * high])
    least, most = ends.min(axis=0), ends.max(axis=0)
    order = np.argsort(least - most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # the most that terms from here on can add
    gain = np.append(np.cumsum((most - least)[order][::-1])[::-1], 0)

    def of_block(terms: np.ndarray, block: slice) -> np.ndarray:
        wanted = np.zeros_like(query)
        wanted[terms] = query[terms]
        return wanted @ postings[:, block]

    scores, found = np.empty(0, postings.dtype), np.empty(0, np.int64)
    for start in range(0, len(ids), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        at = start + np.flatnonzero(ids[block] != query_id)
        bar = scores.min() if len(scores) == k else None
        essential = len(order) if bar is None else int(np.count_nonzero(least.sum() + gain[:-1] >= bar))
        score = of_block(order[:essential], block)[at - start]
        for n in range(essential, len(order), PROBED_TERMS):
            compete = score + rest[n] >= bar
            at, score = at[compete], score[compete]
            if not len(at):
                break
            terms = order[n:n + PROBED_TERMS]
            # Picking vectors out costs more than scoring the block while many compete.
            score = score + (of_block(terms, block)[at - start] if 4 * len(at) > BLOCK_ROWS
                             else query[terms] @ postings[terms[:, None], at])
        scores, found = np.append(scores, score), np.append(found, ids[at])
        best = np.lexsort((found, -scores))[:k]
        scores, found = scores[best], found[best]
    return [(int(score), vec_id) for score, vec_id in zip(scores, found.tolist())]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components are 0."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            width = max(len(x) for t in (queries, vectors) for c in t["vector"].chunks for x in c)
            ids, postings = vectors["vec_id"].to_numpy(), np.ascontiguousarray(_matrix(vectors["vector"], width).T)
            asked = _matrix(queries["vector"], width)
            # Doubles are faster to multiply, and exact as long as no sum can reach 2 ** 53.
            if width * float(np.abs(asked).max(initial=0)) * float(np.abs(postings).max(initial=0)) < 2 ** 52:
                asked, postings = asked.astype(np.float64), postings.astype(np.float64)
            low, high = postings.min(axis=1), postings.max(axis=1)
            for query_id, query in zip(queries["vec_id"].to_pylist(), asked):
                found += [(query_id, vec_id, score) for score, vec_id in
                          top_of_shard(ids, postings, query_id, query, k, low, high)]
        return pa.table([pa.array([r[i] for r in found], pa.int64()) for i in range(3)], ["query_id", "vec_id", "score"])
    return search


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product, other than itself.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers;
    shorter arrays count as ending in zeros. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a
    query has fewer rows if there are fewer vectors. Rows without an id or a vector,
    or with a null component, take no part. Rows repeated under one ``vec_id`` are
    each a candidate, but not for their own id; repeated queries share one answer.
    Other columns are ignored.
    """
    whole = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    queries, vectors = queries.filter(whole).dropDuplicates(["vec_id"]), vectors.filter(whole)
    shards = 1 + vectors.count() // SHARD_ROWS
    blocks = 1 + queries.count() // QUERY_ROWS
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "vector", deal(blocks).alias("block"), every(shards).alias("shard"))
    right = vectors.select("vec_id", "vector", deal(shards).alias("shard"), every(blocks).alias("block"))
    found = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column) -> Column:
    """Each component as ``floor(256 * x)``; null if the vector or any component
    is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * 256)))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding, the five most similar of all others."""
    vectors = read(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).filter(
        "vector is not null")
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors)
