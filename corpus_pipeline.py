"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor costs one stage at most:

1. quality: documents that the classifier rejects go
2. lines: lines that recur across documents stay in one of them
3. near duplicates: one document of each group stays
4. benchmark: documents that hold benchmark passages go
5. packing: the rest is packed into sequences of 4096 tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.decontamination import contaminated
from tachyard.llm.near_duplicates import near_duplicates
from tachyard.llm.packing import pack_documents
from tachyard.llm.quality import score_documents
from tachyard.llm.repeated_lines import dropped_lines, without_dropped
from tachyard.llm.tables import read, stored
from tachyard.llm.tokens import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality by a classifier learned from the labelled ones."""
    rejected = score_documents(docs, read(spark, sf_dir, "labels")).filter("predicted = 0")
    return docs.join(rejected, "doc_id", "left_anti")


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur elsewhere; ``n_chars`` follows the text."""
    return without_dropped(docs, dropped_lines(docs)).selectExpr(
        *("length(text) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns)).to(docs.schema)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each ``doc_id``.

    Rows without a ``doc_id`` are documents of their own unless their texts are equal.
    """
    first = docs.join(near_duplicates(docs).filter("not kept"), "doc_id", "left_anti")
    return (first.withColumn("unnamed", F.expr("if(doc_id is null, text, null)"))
            .dropDuplicates(["doc_id", "unnamed"]).drop("unnamed"))


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return docs.join(contaminated(docs, read(spark, sf_dir, "benchmark")), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("benchmark", clean_of_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
