"""How document filters act on each other, in every order they can be applied.

Each document gets a mask with one bit for each filter that it fails. The masks
are counted once; everything else works on these counts. A recursive query
extends each sequence of filters by the filters it does not have yet, carries
the bits of those applied, and counts what every step removes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.tables import read, stored

WORDS = "filter(split(text, r'[\\x20\\x09-\\x0D]+'), w -> w != '')"

#: A document fails a filter if its condition holds; ``words`` are those of its ``text``.
FILTERS = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter for documents whose text an earlier document has.
COPIES = "E"

STEPS = """
WITH RECURSIVE steps AS (
  SELECT '' AS prefix, 0 AS applied, 0 AS bit, 0 AS step, part,
         CAST(0 AS LONG) AS kept, CAST(0 AS LONG) AS removed, CAST(0 AS LONG) AS redundant,
         CAST(0 AS LONG) AS unique_fails, CAST(0 AS LONG) AS good_lost, CAST(0 AS LONG) AS toxic_lost
  FROM {cells}
  UNION ALL
  SELECT concat(s.prefix, f.letter), s.applied | f.bit, f.bit, s.step + 1, s.part,
         aggregate(c.masks, 0L, (n, m) -> n + if(m.mask & (s.applied | f.bit) = 0, m.documents, 0)),
         aggregate(c.masks, 0L, (n, m) -> n + if(m.mask & s.applied = 0 AND m.mask & f.bit != 0, m.documents, 0)),
         aggregate(c.masks, 0L, (n, m) -> n + if(m.mask & s.applied != 0 AND m.mask & f.bit != 0, m.documents, 0)),
         aggregate(c.masks, 0L, (n, m) -> n + if(m.mask = f.bit, m.documents, 0)),
         aggregate(c.masks, 0L, (n, m) -> n + if(m.mask & s.applied = 0 AND m.mask & f.bit != 0, m.good, 0)),
         aggregate(c.masks, 0L, (n, m) -> n + if(m.mask & s.applied = 0 AND m.mask & f.bit != 0, m.toxic, 0))
  FROM steps s
  JOIN {cells} c ON c.part = s.part
  LATERAL VIEW explode(filter(from_json(:filters, 'array<struct<letter: string, bit: int>>'),
                              x -> s.applied & x.bit = 0)) AS f
)
SELECT * FROM steps WHERE step > 0
"""

#: What ``filter_interactions`` returns, for DuckDB: each document in each step of each order.
FILTER_INTERACTIONS_SQL = """
WITH d AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t,
         list_filter(regexp_split_to_array(t, '[\\x20\\x09-\\x0D]+'), lambda w: w <> '') AS w
  FROM documents
), failing AS (
  SELECT part, quality = 1 AS good, toxic = 1 AS toxic,
         if(len(w) < 100, 'A', '') || if(100 * len(list_distinct(w)) < 80 * len(w), 'B', '')
         || if(100 * length(regexp_replace(t, '[^A-Z]+', '', 'g')) > 10 * length(t), 'C', '')
         || if(regexp_matches(t, '[#$%&*|]'), 'D', '')
         || if(doc_id > min(doc_id) OVER (PARTITION BY t), 'E', '') AS fails
  FROM d LEFT JOIN labels USING (doc_id)
), letter AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letter a, letter b, letter c, letter d, letter e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), met AS (
  SELECT *, list_min(list_transform(string_split(fails, ''), lambda x: nullif(strpos(filter_order, x), 0))) AS removed_at
  FROM (SELECT part, good, toxic, fails, count(*) AS n FROM failing GROUP BY ALL), orders
), steps AS (
  SELECT part, filter_order, step, filter_order[step] AS x,
         sum(n) FILTER (fails = '' OR removed_at > step) AS kept,
         sum(n) FILTER (fails <> '' AND removed_at = step) AS removed,
         sum(n) FILTER (contains(fails, filter_order[step]) AND removed_at < step) AS redundant,
         sum(n) FILTER (fails = filter_order[step]) AS unique_fails,
         sum(n) FILTER (fails <> '' AND removed_at = step AND good) AS good_lost,
         sum(n) FILTER (fails <> '' AND removed_at = step AND toxic) AS toxic_lost
  FROM met, range(1, 6) AS r(step) GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, x), 0)::BIGINT AS shapley
FROM steps
"""


def failed_filters(docs: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """``doc_id``, ``part`` (the language) and the ``mask`` of the filters that a
    document fails, the one for copies last.

    A null text is an empty one. A copy is a document whose whole text is that
    of a smaller ``doc_id``; one without a ``doc_id`` comes after all others,
    and rows that repeat a ``doc_id`` are not copies of each other.
    """
    failed = sum((F.expr(rule).cast("int") * (1 << i) for i, rule in enumerate(filters.values())), F.lit(0))
    masks = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                               F.coalesce("text", F.lit("")).alias("text"))
                   .withColumn("words", F.expr(WORDS))
                   .select("doc_id", "part", F.sha2("text", 256).alias("digest"), failed.alias("mask")), "filter-masks")
    # The first of each text is looked up by its own id too, so many copies of a text do not meet in one task.
    first = masks.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumn("first", F.lit(True))
    same = (masks["digest"] == first["digest"]) & masks["doc_id"].eqNullSafe(first["first_id"])
    copy = F.when(F.col("first"), 0).otherwise(1 << len(filters))
    return masks.join(first, same, "left").select("doc_id", "part", (masks["mask"] + copy).alias("mask"))


def audit(masks: DataFrame, letters: str) -> DataFrame:
    """Apply filters in every order and report each step of it, by part.

    ``masks`` has a row per document: ``part``, ``mask`` (bit ``i`` for failing
    the filter ``letters[i]``), ``good`` and ``toxic`` (booleans). Columns:
    ``filter_order`` and ``step`` (from 1), the documents ``kept`` after the
    step and ``removed`` in it, those failing its filter that were removed
    before (``redundant``) or fail no other (``unique_fails``), the ``good_lost``
    and ``toxic_lost`` in it, and ``shapley``, what its filter removes summed
    over all orders. The report has ``n * n!`` rows a part for ``n`` filters, and
    Spark's limit on the rows of a recursion (a million, unless set otherwise)
    allows some 3,000 parts with five. No documents give no rows.
    """
    spark = masks.sparkSession
    counts = masks.groupBy("part", "mask").agg(F.count("*").alias("documents"), F.count_if("good").alias("good"),
                                               F.count_if("toxic").alias("toxic"))
    cells = stored(counts.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic"))
                                              .alias("masks")), "filter-cells")
    filters = json.dumps([{"letter": letter, "bit": 1 << i} for i, letter in enumerate(letters)])
    steps = stored(spark.sql(STEPS, {"filters": filters}, cells=cells), "filter-steps")
    orders = steps.filter(F.col("step") == len(letters)).select(
        "part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), "step")).alias("step"))
    each = orders.withColumn("prefix", F.expr("left(filter_order, step)")).join(steps, ["part", "step", "prefix"])
    by_filter = each.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return each.join(by_filter, ["part", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def labelled(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """``masks`` with the labels of its documents; of several for one document, any counts."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return masks.join(marks, "doc_id", "left")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Five quality filters on all documents, in all 120 orders, by language."""
    masks = labelled(failed_filters(read(spark, root, "documents")), read(spark, root, "labels"))
    return audit(masks, "".join(FILTERS) + COPIES)
