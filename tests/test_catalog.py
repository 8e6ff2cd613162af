"""Catalog jobs over built nested records, including null and empty arrays."""

import pytest
from pyspark.sql import types as T

from helpers import rows, write_tables
from panelkit.plans import catalog

PROBLEM = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "difficulty", "url")])
LINK = T.StructType([T.StructField(n, T.StringType()) for n in ("subject", "concept", "title", "url")])
WEEK = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("problems", T.ArrayType(PROBLEM)),
    ]
)
SESSION = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("session", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("sqlSummary", T.StringType()),
        T.StructField("pythonSummary", T.StringType()),
        T.StructField("sql", T.ArrayType(LINK)),
        T.StructField("python", T.ArrayType(LINK)),
        T.StructField("mockFormat", T.ArrayType(T.StringType())),
    ]
)


@pytest.fixture
def folder(spark, scratch):
    weeks = [
        (1, 1, "Python Basics  + Big O", "d", ["Lists", "Sets", "Loops"], [("Two Sum", "Easy", "u1"), ("Dup", "medium ", "u2")]),
        (1, 2, "Hashing", "d", None, [("Two Sum", "Easy", "u1")]),
        (1, 3, "Review", "d", [], []),
        (2, 1, "Solo", "d", ["Only"], [("X", None, None)]),
    ]
    sessions = [
        (1, 1, "t", "d", "s", "p", [], [("Py", "", "T1", "p1"), ("Py", None, "T2", None)], None),
        (1, 2, "t2", "d2", "s", "p", [("SQL", " ", "Q", "q1")], [], ["Warm up", "Solve"]),
    ]
    return write_tables(
        spark,
        scratch,
        {"course_week": spark.createDataFrame(weeks, WEEK), "course_session": spark.createDataFrame(sessions, SESSION)},
    )


def test_overview_labels_and_totals(spark, folder):
    overview = {(r[0], r[1]): r[2:] for r in rows(catalog.catalog_overview(spark, folder))}
    assert overview[(1, 1)] == ("Week 1. Python Basics  + Big O", 2, "Lists, Sets")
    assert overview[(1, 2)] == ("Week 2. Hashing", 1, None)
    assert overview[(1, 3)] == ("Week 3. Review", 0, "")
    labels = {(r[0], r[1]): r[2] for r in rows(catalog.catalog_tab_labels(spark, folder))}
    assert labels[(1, 1)] == "1 Python Basics "
    assert sorted(rows(catalog.course_problem_totals(spark, folder))) == [(1, 3, 3), (2, 1, 1)]


def test_problem_tables(spark, folder):
    assert rows(catalog.week_detail(spark, folder, 1, 1)) == [(1, "Two Sum", "Easy", "u1"), (2, "Dup", "medium ", "u2")]
    assert rows(catalog.week_detail(spark, folder, 1, 3)) == []
    mix = sorted(rows(catalog.catalog_difficulty_mix(spark, folder)), key=str)
    assert (1, "easy", 2, 2) in mix and (1, "medium", 1, 1) in mix and (2, None, 1, 1) in mix
    assert rows(catalog.repeated_problem_links(spark, folder)) == [(1, "u1", 2, 1, 2)]


def test_session_links(spark, folder):
    links = sorted(rows(catalog.session_practice_links(spark, folder)), key=str)
    assert (1, 1, "python", 1, "Py", "—", "T1", "p1") in links
    assert (1, 1, "python", 2, "Py", "—", "T2", None) in links
    assert (1, 2, "sql", 1, "SQL", " ", "Q", "q1") in links
    counts = {r[1]: r[2:] for r in rows(catalog.session_link_counts(spark, folder))}
    assert counts[1] == (0, 2, "0 links", "2 links", False)
    assert counts[2] == (1, 0, "1 link", "0 links", True)
    assert rows(catalog.session_mock_formats(spark, folder)) == [(1, 2, 1, "Warm up"), (1, 2, 2, "Solve")]
    assert [r[1] for r in rows(catalog.session_lookup(spark, folder, 1, "session-2"))] == [2]
    assert rows(catalog.session_lookup(spark, folder, 1, "session-02")) == []
