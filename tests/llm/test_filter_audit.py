"""The filter audit against plain SQL over every document and order."""

from __future__ import annotations

import os

import duckdb
import pytest

from tachyard.llm.filter_audit import COPIES, FILTER_INTERACTIONS_SQL, FILTERS, audit, failed_filters, filter_interactions, labelled


def plain(root: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return sorted(con.execute(FILTER_INTERACTIONS_SQL).fetchall())


def test_equals_plain_sql(spark, sf01):
    got = filter_interactions(spark, sf01)
    assert sorted(map(tuple, got.collect())) == plain(sf01)


def test_odd_rows(spark, tmp_path):
    """Invented texts: nulls, blanks, equal texts, marks, capitals, and a very long one."""
    long = "many words " * 40_000
    rows = [(3, "x y", None), (1, "x y", "en"), (2, "x y", "en"), (5, None, "en"), (4, "", ""), (6, " \t\v ", "de"),
            (7, "ABC $", "de"), (8, long, "de"), (9, long, "en"), (10, "É a b", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (7, 1, 1), (9, None, None)], "doc_id long, quality int, toxic int")
    for name, table in (("documents", docs), ("labels", labels)):
        table.toPandas().to_parquet(os.path.join(tmp_path, f"{name}.parquet"))
    got = audit(labelled(failed_filters(docs), labels), "".join(FILTERS) + COPIES)
    assert sorted(map(tuple, got.collect())) == plain(str(tmp_path))


def test_copies_by_document_id(spark):
    """A row without an id comes after all others; rows that repeat an id are not copies of each other."""
    rows = [(None, "a"), (4, "a"), (4, "a"), (9, "a"), (None, "b"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "1 as digest", "2 as words")
    got = sorted((str(r["doc_id"]), r["mask"] >> len(FILTERS)) for r in failed_filters(docs).collect())
    assert got == [("4", 0), ("4", 0), ("9", 1), ("None", 0), ("None", 0), ("None", 1)]


@pytest.mark.parametrize("letters", ["A", "XYZ"])
def test_no_documents(spark, letters):
    assert audit(spark.createDataFrame([], "part string, mask int, good boolean, toxic boolean"), letters).count() == 0
