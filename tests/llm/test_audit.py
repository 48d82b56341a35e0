"""Filter overlaps against their SQL and against hand-made cases. All texts are made up for the tests."""

from __future__ import annotations

import duckdb
import pytest

from farelens.llm import audit, queries


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_overlaps_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    with duckdb.connect() as duck:
        for name in ("documents", "labels"):
            duck.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        want = duck.sql(queries.FILTER_OVERLAPS_SQL)
        got = queries.filter_overlaps(spark, folder)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_failed_filters_of_odd_rows(spark):
    varied = " ".join(f"w{i}" for i in range(120))
    rows = [(1, "de", varied), (2, "de", varied), (2, "de", varied), (3, None, None), (4, "", ""), (5, "de", varied + " $"),
            (6, "de", "w " * 200), (7, "de", varied.upper())]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, lang string, text string, toxic int, id int")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (2, 1, None)], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["failed"], r["good"], r["toxic"]): r["rows"] for r in audit.failed_filters(docs, labels).collect()}
    a, b, c, d, e = audit.SHORT, audit.REPETITIVE, audit.SHOUTING, audit.SYMBOLS, audit.REPEATED
    assert got == {("de", 0, 1, 0): 1, ("de", e, 1, 1): 2, ("", a, 0, 0): 1, ("", a | e, 0, 0): 1, ("de", d, 0, 0): 1,
                   ("de", b, 0, 0): 1, ("de", c, 0, 0): 1}


def test_a_very_common_text_is_one_original(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'en' AS lang", "if(id % 3 = 0, concat('t', id), 'common') AS text")
    rows = docs.selectExpr("doc_id AS id", "text")
    assert audit.repeats(rows).agg({"id": "count"}).first()[0] == 19_999
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    table = audit.filter_audit(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["part"], r["removed"], r["kept"], r["redundant"]) for r in table] == [("en", 19_999, 10_001, 0)]
    assert audit.filter_audit(docs.limit(0), labels).count() == 0
