"""Streaming jobs over the indicator release records.

The records arrive as Parquet files in ``loaded_at`` order.  The jobs read
them with the declared schema as a file stream and keep a keyed result
table up to date (see :mod:`panelkit.streaming.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.enrich import decode_dimension
from panelkit.plans.indicators import ECONOMY_TABLE
from panelkit.plans.observations import (
    KEY,
    LATEST_OBSERVATIONS_SQL,
    OBS_TABLE,
    clean_records,
    is_late,
    release_day,
    release_order,
)
from panelkit.session import job_folder
from panelkit.sources import schemas
from panelkit.sources.loaders import load_code_labels
from panelkit.sources.tables import read_table, stream_table
from panelkit.streaming.tables import current_rows, keep_current

TOTAL_SERIES = "EN.GHG.CO2.MT.CE.AR5"

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("economy", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("n_late", T.LongType()),
    ]
)


def _merge_latest(current: DataFrame, records: DataFrame, _: int) -> DataFrame:
    """The latest record of every key, with its arrival, which decides between releases of one moment."""
    both = current.unionByName(clean_records(records).select(*LATEST_SCHEMA.fieldNames()))
    return both.groupBy(*KEY).agg(F.max(release_order()).alias("_latest")).select(*KEY, "_latest.value", "_latest.last_updated", "_latest.loaded_at")


def latest_table(spark: SparkSession, folder: str, state: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Read the records that have arrived since the last run; return the folder of the table of latest values."""
    state = state or job_folder(spark, "latest_observations_stream", folder)
    stream = stream_table(spark, folder, OBS_TABLE, schemas.INDICATOR_OBS, max_files_per_trigger)
    keep_current(stream, f"{state}/table", f"{state}/checkpoint", LATEST_SCHEMA, _merge_latest)
    return f"{state}/table"


def latest_observations_stream(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the records as a stream and keep the latest value of every key.

    ``state`` is the folder for the result table and the query checkpoint
    (default: this job's folder under the session's shared folder).  The
    call processes all available records, then returns the current table.
    """
    table = latest_table(spark, folder, state, max_files_per_trigger)
    return current_rows(spark, table, LATEST_SCHEMA).drop("loaded_at")


def release_counts_by_day(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per series and release day: records published and records that arrived late.

    Exact repeats count once, however late they come, and no record is ever
    too late.  So the records are kept, by month of release, and a batch has
    the months that it touches counted again; the counts of others stay.
    """
    state = state or job_folder(spark, "release_counts_by_day", folder)
    records = f"{state}/records"
    day = release_day(F.col("last_updated"))

    def merge(current: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        month = F.date_format(day, "yyyy-MM")
        by_month = batch.distinct().withColumn("month", month).hint("rebalance", "month")
        by_month.sortWithinPartitions("month").write.mode("overwrite").partitionBy("month").parquet(f"{records}/batch={batch_id}")
        schema = T.StructType([*schemas.INDICATOR_OBS, T.StructField("batch", T.IntegerType()), T.StructField("month", T.StringType())])
        landed = spark.read.schema(schema).parquet(records).where(F.col("batch") <= batch_id)
        touched = [row["month"] for row in landed.where(F.col("batch") == batch_id).select("month").distinct().collect()]
        again = landed.where(F.col("month").isin(touched)).select(*schemas.INDICATOR_OBS.fieldNames()).distinct()
        counts = again.groupBy("series", day.alias("day")).agg(
            F.count(F.lit(1)).alias("n_records"), F.count_if(is_late(F.col("loaded_at"), F.col("last_updated"))).alias("n_late")
        )
        return current.where(~F.date_format("day", "yyyy-MM").isin(touched)).union(counts)

    stream = stream_table(spark, folder, OBS_TABLE, schemas.INDICATOR_OBS, max_files_per_trigger)
    keep_current(stream, f"{state}/table", f"{state}/checkpoint", DAY_COUNTS_SCHEMA, merge)
    return current_rows(spark, f"{state}/table", DAY_COUNTS_SCHEMA)


def live_region_totals(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Yearly emission total and reporting economies of each region, as released so far.

    The stream keeps the latest value of every economy and year, and the
    totals are added up from those.  So a revision replaces the earlier value
    and a withdrawn value leaves its total.
    """
    state = state or job_folder(spark, "live_region_totals", folder)
    latest = latest_observations_stream(spark, folder, state, max_files_per_trigger)
    totals = latest.where((F.col("series") == TOTAL_SERIES) & F.col("value").isNotNull())
    dimension = read_table(spark, folder, ECONOMY_TABLE, schemas.ECONOMY_META).select("id", "aggregate", "region")
    labels = load_code_labels(spark, folder, {"region": "region_label"})
    regions = decode_dimension(dimension, labels, {"Region": ("region", "region")}).select("id", "aggregate", "Region")
    joined = totals.join(regions, F.col("economy") == F.col("id"), "left").where("aggregate IS NOT TRUE")
    return joined.groupBy("Region", "year").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("reporting"))


# ------------------------------------------------- reference SQL (DuckDB)

LIVE_REGION_TOTALS_SQL = f"""
SELECT CASE WHEN region = '' THEN '' ELSE COALESCE(label, region) END AS Region, year, SUM(value) AS total, COUNT(*) AS reporting
FROM ({LATEST_OBSERVATIONS_SQL}) o LEFT JOIN economy_meta e ON e.id = o.economy LEFT JOIN region_label r ON r.code = e.region
WHERE series = '{TOTAL_SERIES}' AND value IS NOT NULL AND aggregate IS NOT TRUE GROUP BY 1, 2
"""
