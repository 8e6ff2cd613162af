"""Landing jobs: write tidy and long tables and the stored panel.

Every job writes below an output folder (by default its own folder under the
session's shared folder, see :mod:`panelkit.session`) and returns the table as
read back from storage.  Each state of the input gets a version of its own
(see :mod:`panelkit.sources.versions`): running a job again over unchanged
input serves the stored table, and tables returned earlier stay readable.

Partitioned writes sort rows by the partition column within each task
instead of shuffling them: each task then keeps one open file at a time
and writes at most one file per partition value, and no single task has
to receive a whole (possibly very large) partition value.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.names import col, quote
from panelkit.operators.enrich import latest_delivery
from panelkit.plans.cases import CASE_TABLE, tidy
from panelkit.plans.indicators import EXTRACT_TABLE, PANEL_TABLES, build_panel, load_extract, long_values
from panelkit.session import job_folder
from panelkit.sources import schemas
from panelkit.sources.tables import read_table
from panelkit.sources.versions import served

ROWS_A_TASK = 50_000


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    df.sortWithinPartitions(column).write.partitionBy(column).parquet(path)


def by_year(wide: DataFrame, rows: int = ROWS_A_TASK) -> DataFrame:
    """Deal wide case rows by year into tasks of about ``rows`` rows, so that each can sort its tidy rows in memory.

    A year has few files, and a heavy year is split.
    """
    valid = wide.where("country IS NOT NULL AND year IS NOT NULL")
    return valid.repartitionByRange(valid.count() // rows + 1, "year", F.xxhash64(*map(col, wide.columns)))


def quarantine_cases(wide: DataFrame) -> DataFrame:
    """Rows without country or year with the reason and their non-null count cells."""
    measures = wide.columns[4:]
    n_values = " + ".join(f"CASE WHEN {quote(m)} IS NULL THEN 0 ELSE 1 END" for m in measures)
    reason = (
        "CASE WHEN country IS NULL AND year IS NULL THEN 'no_country_no_year' "
        "WHEN country IS NULL THEN 'no_country' ELSE 'no_year' END"
    )
    return wide.where("country IS NULL OR year IS NULL").selectExpr(
        f"{reason} AS reason", "*", f"CAST({n_values} AS INT) AS n_values"
    )


def _landed_cases(spark: SparkSession, folder: str, output: str | None) -> str:
    wide = read_table(spark, folder, CASE_TABLE, schemas.CASE_WIDE)

    def write(path: str) -> None:
        quarantine_cases(wide).write.parquet(f"{path}/quarantine")
        write_partitioned(tidy(by_year(wide)), f"{path}/tidy", "year")

    return served(spark, "ingest_case_wide", folder, [CASE_TABLE], write, output)


def ingest_case_wide(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Land the wide case table as a tidy long table, partitioned by year.

    Reads with the declared schema (4 ids, then bigint counts) and sets rows
    without country or year aside (see :func:`rejected_cases`).  Returns the
    tidy table.
    """
    path = _landed_cases(spark, folder, output)
    stored = spark.read.schema(schemas.TIDY_CASES).parquet(f"{path}/tidy")
    return stored.select(*schemas.TIDY_CASES.fieldNames())


def rejected_cases(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The rows that the landing of the case table set aside, with the reason."""
    return spark.read.parquet(f"{_landed_cases(spark, folder, output)}/quarantine")


def ingest_indicator_extract(
    spark: SparkSession,
    folder: str,
    series: Sequence[str] = tuple(schemas.CO2_SERIES),
    output: str | None = None,
) -> DataFrame:
    """Land the chosen series of the wide extract as a long table partitioned by series.

    One row per input row and year cell holding a value; NaN counts as
    missing.  Only the chosen series are read from storage.
    """

    def write(path: str) -> None:
        long = long_values(load_extract(spark, folder, list(series)).hint("rebalance", "series"))
        write_partitioned(long.select("economy", "series", F.col("year").cast("int"), "value"), path, "series")

    path = served(spark, "ingest_indicator_extract", folder, [EXTRACT_TABLE], write, output, sorted(series))
    schema = "economy string, series string, year int, value double"
    return spark.read.schema(schema).parquet(path).select("economy", "series", "year", "value")


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the panel sorted by Country (nulls last), then Year and ISO3.

    The sort is a distributed range sort, so the files hold the panel in
    order without any single task seeing all of it.
    """
    panel.orderBy(F.col("Country").asc_nulls_last(), F.col("Year").asc(), F.col("ISO3").asc()).write.parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PANEL).parquet(path).select(*schemas.PANEL_COLUMNS)


def panel_version(spark: SparkSession, folder: str, output: str | None = None) -> str:
    """Folder of the stored panel for the present input, built if there is none yet."""
    return served(spark, "panel", folder, PANEL_TABLES, lambda path: write_panel(build_panel(spark, folder), path), output)


def indicator_panel(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the annual emissions panel and write it as a table; return the stored table."""
    return materialized_panel(spark, folder, output)


@contextmanager
def stored_panel(spark: SparkSession, folder: str, output: str | None = None):
    """Serve questions from one stored and cached copy of the panel until the block ends.

    The panel is a written table, so executors that are lost can re-read it
    rather than rebuild it from the extract; the cache is released when the
    block ends.
    """
    panel = materialized_panel(spark, folder, output).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield panel
    finally:
        panel.unpersist()


def materialized_panel(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The panel, computed once for each state of its input and then served from storage.

    Only the first call after a change of the input reads the extract.  Use
    :func:`stored_panel` to keep the table cached while several questions are
    asked of it.
    """
    return read_panel(spark, panel_version(spark, folder, output))


def panel_from_deliveries(spark: SparkSession, folder: str, deliveries: DataFrame, number: str, output: str | None = None) -> DataFrame:
    """The panel with an economy dimension that came in several deliveries, counted in the column ``number``.

    The current dimension, one row per economy, is written first, as a version of its own.
    """
    path = f"{output or job_folder(spark, 'current_economies', folder)}/{uuid.uuid4().hex}"
    latest_delivery(deliveries, "id", number).write.parquet(path)
    return build_panel(spark, folder, economies=spark.read.parquet(path))


# ------------------------------------------------- reference SQL (DuckDB)

INGEST_INDICATOR_EXTRACT_SQL = """
WITH long AS (
  UNPIVOT (SELECT * FROM indicator_extract WHERE series IN ('EN.GHG.CO2.MT.CE.AR5', 'EN.GHG.CO2.PC.CE.AR5'))
  ON COLUMNS(* EXCLUDE (economy, series)) INTO NAME label VALUE value
)
SELECT economy, series, CAST(replace(label, 'YR', '') AS INTEGER) AS year, value
FROM long WHERE NOT isnan(value)
"""
