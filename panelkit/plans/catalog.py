"""Course catalog jobs over nested records.

``course_week`` has one row per course and week with a ``topics`` string
array and a ``problems`` array of ``(name, difficulty, url)`` structs;
``course_session`` has one row per course and session with ``sql`` and
``python`` arrays of ``(subject, concept, title, url)`` structs and an
optional ``mockFormat`` string array.  Arrays are read with Spark's array
functions and exploded only where the answer has one row per element, so
nothing is regrouped that was already grouped by row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.nested import (
    array_preview,
    child_count,
    exploded,
    find_first,
    flatten_tracks,
)
from panelkit.sources.tables import read_table
from panelkit.sources.versions import served

WEEK_TABLE = "course_week"
SESSION_TABLE = "course_session"


def load_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEEK_TABLE)


def load_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SESSION_TABLE)


def _first_course(df: DataFrame, course_id: int | None):
    """The given course, or the smallest course id as a scalar subquery."""
    if course_id is not None:
        return F.lit(course_id).cast("long")
    return df.select(F.min("course_id")).scalar()


def catalog_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Overview line per course week: heading, number of problems, first two topics."""
    weeks = load_weeks(spark, folder)
    return weeks.select(
        "course_id",
        "week",
        F.concat(F.lit("Week "), F.col("week").cast("string"), F.lit(". "), F.col("title")).alias("heading"),
        child_count(F.col("problems")).alias("n_problems"),
        array_preview(F.col("topics"), 2, ", ").alias("topics_preview"),
    )


def course_problem_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per course, the number of weeks and of problems over all its weeks."""
    return load_weeks(spark, folder).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.sum(child_count(F.col("problems"))).cast("long").alias("n_problems")
    )


def catalog_tab_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Tab label per course week: the week number and the first three words of its title."""
    return load_weeks(spark, folder).select(
        "course_id",
        "week",
        F.concat(F.col("week").cast("string"), F.lit(" "), F.substring_index("title", " ", 3)).alias("label"),
    )


def week_detail(spark: SparkSession, folder: str, course_id: int | None = None, week: int = 1) -> DataFrame:
    """One course week's problems in order with difficulty and link.

    ``course_id=None`` picks the smallest course id.
    """
    weeks = load_weeks(spark, folder)
    row = find_first(weeks, (F.col("course_id") == _first_course(weeks, course_id)) & (F.col("week") == week))
    items = exploded(row, "problems", [])
    return items.select(
        F.col("position").cast("int"), "item.name", "item.difficulty", "item.url"
    )


def session_practice_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every practice link of every session, tagged by track and position."""
    sessions = load_sessions(spark, folder)
    links = flatten_tracks(sessions, ["course_id", "session"], {"sql": "sql", "python": "python"})
    concept = F.col("item.concept")
    return links.select(
        "course_id",
        "session",
        "track",
        F.col("position").cast("int"),
        "item.subject",
        F.when(concept.isNull() | (concept == ""), F.lit("—")).otherwise(concept).alias("concept"),
        "item.title",
        "item.url",
    )


def session_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, the link count of each track and its display text."""
    sessions = load_sessions(spark, folder)

    def text(n):
        return F.concat(n.cast("string"), F.when(n == 1, F.lit(" link")).otherwise(F.lit(" links")))

    n_sql, n_python = child_count(F.col("sql")), child_count(F.col("python"))
    return sessions.select(
        "course_id",
        "session",
        n_sql.alias("n_sql"),
        n_python.alias("n_python"),
        text(n_sql).alias("sql_text"),
        text(n_python).alias("python_text"),
        F.col("mockFormat").isNotNull().alias("has_mock_format"),
    )


def session_lookup(
    spark: SparkSession, folder: str, course_id: int | None = None, tab: str = "session-1"
) -> DataFrame:
    """Find one session of a course by its tab id ``session-<n>`` (exact match).

    ``course_id=None`` picks the smallest course id.
    """
    sessions = load_sessions(spark, folder)
    key = F.concat(F.lit("session-"), F.col("session").cast("string"))
    row = find_first(sessions, (F.col("course_id") == _first_course(sessions, course_id)) & (key == tab))
    return row.select("course_id", "session", "title", "description", "sqlSummary", "pythonSummary")


def catalog_difficulty_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Problems per course and difficulty (trimmed, lower-cased), with the weeks they appear in."""
    items = exploded(load_weeks(spark, folder), "problems", ["course_id", "week"])
    difficulty = F.lower(F.regexp_replace(F.col("item.difficulty"), r"(?U)^\s+|\s+$", ""))
    return items.groupBy("course_id", difficulty.alias("difficulty")).agg(
        F.count(F.lit(1)).alias("n_problems"), F.countDistinct("week").alias("n_weeks")
    )


def repeated_problem_links(spark: SparkSession, folder: str) -> DataFrame:
    """Problem links that appear in more than one week of the same course."""
    items = exploded(load_weeks(spark, folder), "problems", ["course_id", "week"])
    links = items.where(F.col("item.url").isNotNull()).groupBy("course_id", F.col("item.url").alias("url")).agg(
        F.countDistinct("week").alias("n_weeks"), F.min("week").alias("first_week"), F.max("week").alias("last_week")
    )
    return links.where("n_weeks >= 2")


def session_mock_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The mock-interview format steps of each session that has them, one row per step."""
    steps = exploded(load_sessions(spark, folder), "mockFormat", ["course_id", "session"])
    return steps.select("course_id", "session", F.col("position").cast("int"), F.col("item").alias("step"))


@F.pandas_udf(T.StringType())
def _composed(words: pd.Series) -> pd.Series:
    return words.map(lambda word: unicodedata.normalize("NFC", word))


def index_pages(pages: DataFrame) -> DataFrame:
    """Word index of ``pages`` (``course_id, kind, number, text``): hits, and a score that is higher for rarer words.

    Words are counted per page before their accents are put into one form, which
    only words with letters beyond ASCII need.
    """
    page = ["course_id", "kind", "number"]
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))
    found = pages.select(*page, words.alias("word")).groupBy("word", *page).agg(F.count(F.lit(1)).alias("hits"))
    plain = F.col("word").rlike("^[a-z0-9]+$")
    composed = found.where(plain).unionByName(found.where(~plain).withColumn("word", _composed("word")))
    hits = composed.groupBy("word", *page).agg(F.sum("hits").alias("hits"))
    holders = hits.groupBy("word").agg(F.count(F.lit(1)).alias("_pages"))
    everything = pages.agg(F.count(F.lit(1)).alias("n")).scalar()
    return hits.join(holders, "word").select("word", *page, "hits", (F.col("hits") * F.log(everything / F.col("_pages"))).alias("score"))


def catalog_search_index(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the word index behind a search box over the weeks and sessions of all courses."""
    text = lambda *parts: F.concat_ws("\n", *parts).alias("text")  # a line break keeps words of two texts apart
    links = [F.col(f"{track}.{field}") for track in ("sql", "python") for field in ("subject", "concept", "title")]

    def write(path: str) -> None:
        weeks = load_weeks(spark, folder).select(
            "course_id", F.lit("week").alias("kind"), F.col("week").cast("int").alias("number"), text("title", "description", "topics", "problems.name")
        )
        sessions = load_sessions(spark, folder).select(
            "course_id", F.lit("session").alias("kind"), F.col("session").cast("int").alias("number"),
            text("title", "description", "sqlSummary", "pythonSummary", *links),
        )
        index_pages(weeks.union(sessions)).write.parquet(path)

    return spark.read.parquet(served(spark, "catalog_search_index", folder, [WEEK_TABLE, SESSION_TABLE], write, output))


def curriculum_topic_order(spark: SparkSession, folder: str) -> DataFrame:
    """For topics that courses teach together, how many start the one before the other."""
    starts = (
        load_weeks(spark, folder)
        .select("course_id", "week", F.explode("topics").alias("topic"))
        .where("topic IS NOT NULL")
        .groupBy("course_id", "topic")
        .agg(F.min("week").alias("start"))
    )
    course = starts.groupBy("course_id").agg(F.sort_array(F.collect_list(F.struct("topic", "start"))).alias("taught"))
    pairs = course.select("taught", F.posexplode("taught").alias("at", "a")).select(
        "a", F.explode(F.slice("taught", F.col("at") + 2, F.size("taught"))).alias("b")
    )
    return pairs.groupBy(F.col("a.topic").alias("topic_a"), F.col("b.topic").alias("topic_b")).agg(
        F.count(F.lit(1)).alias("courses"),
        F.count_if(F.col("a.start") < F.col("b.start")).alias("a_first"),
        F.count_if(F.col("a.start") > F.col("b.start")).alias("b_first"),
        F.count_if(F.col("a.start") == F.col("b.start")).alias("together"),
    )


# ------------------------------------------------- reference SQL (DuckDB)

CATALOG_OVERVIEW_SQL = """
SELECT course_id, week, 'Week ' || week || '. ' || title AS heading,
       CAST(COALESCE(len(problems), 0) AS INTEGER) AS n_problems,
       array_to_string(topics[1:2], ', ') AS topics_preview
FROM course_week
"""

COURSE_PROBLEM_TOTALS_SQL = """
SELECT course_id, COUNT(*) AS n_weeks, SUM(COALESCE(len(problems), 0))::BIGINT AS n_problems
FROM course_week GROUP BY course_id
"""

CATALOG_TAB_LABELS_SQL = """
SELECT course_id, week, week || ' ' || array_to_string(string_split(title, ' ')[1:3], ' ') AS label
FROM course_week
"""

WEEK_DETAIL_SQL = """
SELECT CAST(position AS INTEGER) AS position, p.name, p.difficulty, p.url FROM (
  SELECT unnest(problems) AS p, generate_subscripts(problems, 1) AS position
  FROM course_week WHERE course_id = (SELECT MIN(course_id) FROM course_week) AND week = 1)
"""

SESSION_PRACTICE_LINKS_SQL = """
WITH s AS (
  SELECT course_id, session, 'sql' AS track, unnest(sql) AS l, generate_subscripts(sql, 1) AS position FROM course_session
  UNION ALL
  SELECT course_id, session, 'python', unnest(python), generate_subscripts(python, 1) FROM course_session
)
SELECT course_id, session, track, CAST(position AS INTEGER) AS position, l.subject,
       CASE WHEN l.concept IS NULL OR l.concept = '' THEN '—' ELSE l.concept END AS concept,
       l.title, l.url
FROM s
"""

SESSION_LINK_COUNTS_SQL = """
SELECT course_id, session,
       CAST(COALESCE(len(sql), 0) AS INTEGER) AS n_sql, CAST(COALESCE(len(python), 0) AS INTEGER) AS n_python,
       COALESCE(len(sql), 0) || CASE WHEN COALESCE(len(sql), 0) = 1 THEN ' link' ELSE ' links' END AS sql_text,
       COALESCE(len(python), 0) || CASE WHEN COALESCE(len(python), 0) = 1 THEN ' link' ELSE ' links' END AS python_text,
       mockFormat IS NOT NULL AS has_mock_format
FROM course_session
"""

SESSION_LOOKUP_SQL = """
SELECT course_id, session, title, description, sqlSummary, pythonSummary FROM course_session
WHERE course_id = (SELECT MIN(course_id) FROM course_session) AND 'session-' || session = 'session-1'
LIMIT 1
"""

CATALOG_DIFFICULTY_MIX_SQL = """
WITH p AS (SELECT course_id, week, unnest(problems) AS p FROM course_week)
SELECT course_id, lower(regexp_replace(p.difficulty, '^\\s+|\\s+$', '', 'g')) AS difficulty,
       COUNT(*) AS n_problems, COUNT(DISTINCT week) AS n_weeks
FROM p GROUP BY 1, 2
"""

REPEATED_PROBLEM_LINKS_SQL = """
WITH p AS (SELECT course_id, week, unnest(problems) AS p FROM course_week)
SELECT course_id, p.url AS url, COUNT(DISTINCT week) AS n_weeks, MIN(week) AS first_week, MAX(week) AS last_week
FROM p WHERE p.url IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT week) >= 2
"""

SESSION_MOCK_FORMATS_SQL = """
SELECT course_id, session, CAST(position AS INTEGER) AS position, step FROM (
  SELECT course_id, session, unnest(mockFormat) AS step, generate_subscripts(mockFormat, 1) AS position
  FROM course_session)
"""

CATALOG_SEARCH_INDEX_SQL = r"""
WITH pages AS (
  SELECT course_id, 'week' AS kind, CAST(week AS INTEGER) AS number,
         concat_ws(chr(10), title, description, array_to_string(topics, chr(10)), array_to_string([p.name for p in problems], chr(10))) AS text
  FROM course_week
  UNION ALL
  SELECT course_id, 'session', CAST(session AS INTEGER),
         concat_ws(chr(10), title, description, sqlSummary, pythonSummary,
                   array_to_string(flatten([[l.subject, l.concept, l.title] for l in sql]), chr(10)),
                   array_to_string(flatten([[l.subject, l.concept, l.title] for l in python]), chr(10)))
  FROM course_session
),
w AS (SELECT course_id, kind, number, unnest(regexp_extract_all(nfc_normalize(lower(text)), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM pages),
h AS (SELECT word, course_id, kind, number, COUNT(*) AS hits FROM w GROUP BY ALL)
SELECT *, hits * ln((SELECT COUNT(*) FROM pages) / COUNT(*) OVER (PARTITION BY word)) AS score FROM h
"""

CURRICULUM_TOPIC_ORDER_SQL = """
WITH t AS (SELECT course_id, week, unnest(topics) AS topic FROM course_week),
s AS (SELECT course_id, topic, MIN(week) AS start FROM t WHERE topic IS NOT NULL GROUP BY ALL)
SELECT a.topic AS topic_a, b.topic AS topic_b, COUNT(*) AS courses, COUNT(*) FILTER (WHERE a.start < b.start) AS a_first,
       COUNT(*) FILTER (WHERE a.start > b.start) AS b_first, COUNT(*) FILTER (WHERE a.start = b.start) AS together
FROM s a JOIN s b ON a.course_id = b.course_id AND a.topic < b.topic GROUP BY ALL
"""
