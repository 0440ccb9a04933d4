"""Lines that recur across documents, as compressed bitmaps of what to drop.

Only hashes of lines move between machines. They are dealt out by line and
sorted by document, and the first documents of each line tell whether it
recurs and which document keeps it. Spark cuts every task's rows to those
first documents before the shuffle, so a line that many documents share costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tachyard.llm.tables import read, stored

_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """The line without blanks around it, A to Z in lower case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    # lower() also folds other letters, so it serves only lines of ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines of which documents to drop.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold stays only in the largest ``doc_id`` holding it. Returns
    the documents that lose lines, with ``dropped``: a map from a number ``w``
    to the bits of lines ``64 * w`` to ``64 * w + 63``, without empty words.
    Null texts lose nothing; an empty table gives no rows.
    """
    key = _key(F.col("line"))
    lines = stored(
        docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("place", "line"))
        .select("doc_id", "place", key.alias("key")).filter(F.length("key") >= min_chars)
        # Two hashes with different seeds: 128 bits.
        .select("doc_id", "place", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")), "lines")
    latest = Window.partitionBy("a", "b").orderBy(F.desc("doc_id"))
    recurring = stored(
        lines.select("a", "b", "doc_id", F.dense_rank().over(latest).alias("nth")).filter(F.col("nth") <= min_docs)
        .groupBy("a", "b").agg(F.max("doc_id").alias("keeper"), F.max("nth").alias("docs"))
        .filter(F.col("docs") == min_docs).drop("docs"), "recurring-lines")
    bit = F.expr("shiftleft(1L, place % 64)")
    return (lines.join(recurring, ["a", "b"]).filter("doc_id <> keeper")
            .groupBy("doc_id", F.floor(F.col("place") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def without_dropped(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with only the lines that stay in ``text``, their number before
    as ``n_lines`` and the number dropped as ``n_dropped``."""
    lines = _lines(F.col("text"))
    kept = F.array_join(F.expr("filter(split(text, '\\n', -1), (line, i) -> "
                               "(shiftright(coalesce(dropped[cast(i div 64 as int)], 0L), i % 64) & 1L) = 0L)"), "\n")
    count = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return (docs.join(dropped, "doc_id", "left")
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(count, F.lit(0).cast("long")))
            .withColumn("text", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept)).drop("dropped"))


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document the lines it has and loses, and a checksum of what stays."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return without_dropped(docs, dropped_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
