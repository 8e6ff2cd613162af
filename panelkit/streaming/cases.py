"""Streaming case totals: all-years totals per country while returns arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.names import quote
from panelkit.plans.cases import CASE_TABLE
from panelkit.session import job_folder
from panelkit.sources import schemas
from panelkit.sources.tables import stream_table
from panelkit.streaming.tables import current_rows, keep_current

TOTALS_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("cases", T.LongType())]
)


def country_totals(returns: DataFrame) -> DataFrame:
    """All-years case total per country of some wide returns.

    Follows the tidy rules: rows without country or year add nothing, nor do
    rows without any count; repeated rows count each time.
    """
    quoted = [quote(m) for m in returns.columns[4:]]
    total = " + ".join(f"coalesce({q}, 0)" for q in quoted)
    rows = (
        returns.where("country IS NOT NULL AND year IS NOT NULL")
        .where(f"coalesce({', '.join(quoted)}) IS NOT NULL")
        .selectExpr("country", f"CAST({total} AS BIGINT) AS row_cases")
    )
    return rows.groupBy("country").agg(F.sum("row_cases").cast("long").alias("cases"))


def case_totals_stream(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read case returns as a stream with the declared schema and keep country totals."""

    def merge(current: DataFrame, returns: DataFrame, _: int) -> DataFrame:
        return current.union(country_totals(returns)).groupBy("country").agg(F.sum("cases").alias("cases"))

    state = state or job_folder(spark, "case_totals_stream", folder)
    stream = stream_table(spark, folder, CASE_TABLE, schemas.CASE_WIDE, max_files_per_trigger)
    keep_current(stream, f"{state}/table", f"{state}/checkpoint", TOTALS_SCHEMA, merge)
    return current_rows(spark, f"{state}/table", TOTALS_SCHEMA)
