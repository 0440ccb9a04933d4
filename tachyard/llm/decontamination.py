"""Benchmark passages in training documents.

A document is contaminated by a benchmark item if some run of as many words as
the item has resembles it: the weighted Jaccard similarity of their five-word
shingles, weights being how often each occurs, is at least 0.8.

1. A run can only qualify if the document holds at least 0.8 of the item's
   shingles. The places of the shingles they share also say where such runs end.
2. Those runs get a SimHash fingerprint. Fingerprints are cut into one block
   more than the radius, so any two within the radius agree in some block,
   and a join on equal blocks finds, among all items, every one near a run.
3. The exact similarity decides, for these and for the item that the run was cut
   for. Fingerprints never rule an item out: repeated shingles weigh so much in
   them that similar texts can have distant ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.tables import read, stored

SHINGLE = 5
SIMILARITY = 0.8
#: Differing bits of 64 up to which a run is held against other items than its own.
RADIUS = 7
#: Most benchmark shingles to send to every task, 16 bytes each.
BROADCAST_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    bare = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    return F.filter(F.split(bare, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _hashes(words: str, size: str) -> Column:
    """The hashes of all runs of ``size`` words."""
    return F.expr(f"if(size({words}) < {size}, array(), "
                  f"transform(sequence(0, size({words}) - {size}), i -> xxhash64(slice({words}, i + 1, {size}))))")


def _simhash(hashes: str) -> Column:
    """Each bit is the one that most of the hashes have."""
    return F.expr(f"aggregate(sequence(0, 63), 0L, (print, bit) -> print | shiftleft(cast("
                  f"2 * aggregate({hashes}, 0L, (n, h) -> n + (shiftright(h, bit) & 1L)) > size({hashes}) as long), bit))")


def _blocks(fingerprint: str) -> Column:
    """The fingerprint cut into ``RADIUS + 1`` numbered blocks."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"),
                              F.expr(f"shiftrightunsigned({fingerprint}, {a}) & {(1 << (b - a)) - 1}L").alias("bits"))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, with the best ``similarity`` for
    each item and the ``first_word`` of the first run that has it.

    Items of fewer words than a shingle have all of them as their one shingle.
    Null or empty texts and items match nothing, items of equal text count
    each, and empty tables give no rows. Rows that share a ``doc_id``, or have
    none, count as one document. Columns other than ``doc_id``,
    ``item_id`` and ``text`` are ignored.
    """
    items = (benchmark.select("item_id", _words(F.col("text")).alias("words")).filter("size(words) > 0").distinct()
             .withColumn("shingle", F.least(F.lit(SHINGLE), F.size("words")))
             .select("item_id", "shingle", _hashes("words", "shingle").alias("item")))
    # Fingerprints are written once; else each of their blocks would compute them anew.
    items = stored(items.withColumn("fingerprint", _simhash("item")), "benchmark-items")
    parts = items.select("item_id", "shingle", F.size("item").alias("m"), F.posexplode("item").alias("at", "hash"))
    sizes = {r["shingle"]: r["n"] for r in parts.groupBy("shingle").agg(F.count("*").alias("n")).collect()}
    if sum(sizes.values()) <= BROADCAST_SHINGLES:
        parts = F.broadcast(parts)

    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    found = None
    for size in sorted(sizes) or [SHINGLE]:
        runs = words.filter(F.size("words") >= size).select(
            "doc_id", "words", F.explode(F.expr(f"sequence(0, size(words) - {size})")).alias("place")).select(
            "doc_id", "place", F.lit(size).alias("shingle"),
            F.xxhash64(F.array(*(F.expr(f"words[place + {k}]") for k in range(size)))).alias("hash"))
        hits = runs.join(parts, ["shingle", "hash"]).select("doc_id", "item_id", "shingle", "m", "at", "place")
        found = hits if found is None else found.unionByName(hits)
    # A run whose last shingle is not shared can move left and lose nothing. So the
    # first of the best runs ends at a shared shingle or is the document's first run,
    # and of these only runs over enough shared places can qualify, in whatever order.
    need = f"greatest(1, int(floor({SIMILARITY} * (m + least(m, place + 1)) / (1 + {SIMILARITY}))))"
    ends = F.expr(f"filter(places, (place, i) -> get(places, i + 1 - {need}) > place - m)")
    near = (found.groupBy("doc_id", "item_id", "shingle", "m")
            .agg(F.count_distinct("at").alias("held"), F.array_sort(F.collect_set("place")).alias("places"))
            .filter(F.col("held") >= SIMILARITY * F.col("m")).select("doc_id", "item_id", "shingle", "m", ends.alias("ends"))
            .filter(F.size("ends") > 0))

    own = near.withColumnRenamed("doc_id", "in_doc")
    windows = (words.join(own, F.col("doc_id").eqNullSafe(F.col("in_doc"))).withColumn("hashes", _hashes("words", "shingle"))
               .select("doc_id", F.col("item_id").alias("cut_for"), "hashes", "m", "shingle", F.explode(F.array_distinct(F.expr(
                   "transform(ends, place -> greatest(0, least(place + 1, size(hashes)) - m))"))).alias("first_word"))
               .select("doc_id", "cut_for", "shingle", "first_word", F.expr("slice(hashes, first_word + 1, m)").alias("run")))
    windows = stored(windows.withColumn("run_print", _simhash("run")), "benchmark-runs")
    compared = ["doc_id", "item_id", "first_word", "item", "run"]
    by_cut = windows.join(items.drop("shingle"), F.col("cut_for").eqNullSafe(F.col("item_id"))).select(*compared)
    by_block = windows.select("*", F.explode(_blocks("run_print")).alias("b")).select("*", "b.*").drop("b")
    items_by_block = (items.select("item_id", "item", "shingle", "fingerprint", F.explode(_blocks("fingerprint")).alias("b"))
                      .select("item_id", "item", "shingle", "fingerprint", "b.*"))
    # Of all blocks in which two fingerprints agree, the first speaks for the pair.
    agree = F.expr("run_print ^ fingerprint")
    first = F.array_position(F.transform(_blocks("differ"), lambda b: b["bits"] == 0), True) - 1
    by_print = (by_block.join(items_by_block, ["shingle", "block", "bits"]).withColumn("differ", agree)
                .filter((F.bit_count("differ") <= RADIUS) & (first == F.col("block")) & (F.size("item") == F.size("run"))
                        & ~F.col("cut_for").eqNullSafe(F.col("item_id"))).select(*compared))
    shared = F.expr("""aggregate(array_distinct(item), 0, (n, h) -> n + least(
        size(filter(item, x -> x = h)), size(filter(run, x -> x = h))))""")
    return (by_cut.unionByName(by_print)
            .withColumn("shared", shared)
            .withColumn("similarity", F.col("shared") / (F.size("item") + F.size("run") - F.col("shared")))
            .filter(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.max_by(
                "first_word", F.struct("similarity", -F.col("first_word"))).alias("first_word")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold passages of the benchmark, and which."""
    return contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))
