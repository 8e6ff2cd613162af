"""Indicator release records: latest values, revisions, delays and coverage.

``indicator_obs`` has one row per published value: ``economy, series,
time`` (a year label, ``YR2015`` or ``2015``), ``value`` and two UTC
timestamps, ``last_updated`` (release) and ``loaded_at`` (arrival).  A
value can be released several times and rows can repeat exactly.

Record order follows the release: the latest record of a key has the
largest ``last_updated``, then the largest ``loaded_at``, then the larger
value with null lowest.  Spark orders structs field by field with nulls
first, so ``max(struct(last_updated, loaded_at, value))`` picks exactly
that record and ``min`` of the same struct the earliest one; both are
ordinary aggregates, combined partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.numbers import nan_to_null, try_parse_period
from panelkit.operators.repeats import repeated_rows
from panelkit.sources import schemas
from panelkit.sources.tables import read_table

OBS_TABLE = "indicator_obs"
KEY = ["economy", "series", "year"]
_DAY_MICROS = 86_400 * 1_000_000
LATE_AFTER_DAYS = 7


def load_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OBS_TABLE, schemas.INDICATOR_OBS)


def clean_records(records: DataFrame) -> DataFrame:
    """Records with a parsed year; other labels are skipped and NaN becomes null."""
    return records.select(
        "economy",
        "series",
        "time",
        try_parse_period(F.col("time")).alias("year"),
        nan_to_null(F.col("value")).alias("value"),
        "last_updated",
        "loaded_at",
    ).where(F.col("year").isNotNull())


def release_order(prefix: str = "") -> Column:
    """Struct whose ordering is the release order of records."""
    return F.struct(
        F.col(prefix + "last_updated").alias("last_updated"),
        F.col(prefix + "loaded_at").alias("loaded_at"),
        F.col(prefix + "value").alias("value"),
    )


def latest_values(records: DataFrame) -> DataFrame:
    """The latest record's value and release time per economy, series and year.

    Late arrivals are not dropped; they win only if their release is the
    latest.  Exact repeats change nothing, as max is idempotent.
    """
    latest = records.groupBy(*KEY).agg(F.max(release_order()).alias("w"))
    return latest.select(*KEY, F.col("w.value").alias("value"), F.col("w.last_updated").alias("last_updated"))


def delay_days(loaded: Column, released: Column) -> Column:
    """Arrival delay in days as a fraction (86,400 s a day), independent of time zone."""
    return (F.unix_micros(loaded) - F.unix_micros(released)) / F.lit(float(_DAY_MICROS))


def is_late(loaded: Column, released: Column, days: int = LATE_AFTER_DAYS) -> Column:
    return (F.unix_micros(loaded) - F.unix_micros(released)) > F.lit(days * _DAY_MICROS)


def release_day(released: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(released) / F.lit(_DAY_MICROS)).cast("int"))


def repeat_extras(records: DataFrame, keys: list[str], flags: dict[str, Column] | None = None) -> DataFrame:
    """Per group, how many rows are extra copies of an identical row.

    Counting a group's rows and subtracting its extra copies gives the count
    of distinct rows without shuffling every row: only fingerprints, then
    the rows that repeat, are shuffled (see ``repeated_rows``).  ``flags``
    adds, per flag, the extra copies among rows where the flag holds.
    """
    flags = flags or {}
    reps = repeated_rows(records, "_copies")
    extra = F.col("_copies") - 1
    return reps.groupBy(*keys).agg(
        F.sum(extra).alias("_extra"),
        *[F.sum(F.when(flag, extra).otherwise(0)).alias(f"_extra_{name}") for name, flag in flags.items()],
    )


def _less(df: DataFrame, extras: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(extras, keys, "left")


# ---------------------------------------------------------------- jobs


def latest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Latest released value of every economy, series and year (batch form)."""
    return latest_values(clean_records(load_records(spark, folder)))


def observation_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """How often each value was revised and how the first and latest releases compare."""
    records = clean_records(load_records(spark, folder))
    per_key = records.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.countDistinct("last_updated").alias("n_releases"),
        F.min(release_order()).alias("first"),
        F.max(release_order()).alias("latest"),
    )
    counted = _less(per_key, repeat_extras(records, KEY), KEY)
    return counted.select(
        *KEY,
        (F.col("_n") - F.coalesce("_extra", F.lit(0))).cast("long").alias("n_records"),
        "n_releases",
        F.col("first.value").alias("first_value"),
        F.col("latest.value").alias("latest_value"),
        (~F.col("first.value").eqNullSafe(F.col("latest.value"))).alias("changed"),
    )


def late_record_report(spark: SparkSession, folder: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per series: records, records arriving more than ``days`` after release, longest delay."""
    records = load_records(spark, folder)
    late = is_late(F.col("loaded_at"), F.col("last_updated"), days)
    totals = records.groupBy("series").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(late).alias("_late"),
        F.max(delay_days(F.col("loaded_at"), F.col("last_updated"))).alias("max_delay_days"),
    )
    counted = _less(totals, repeat_extras(records, ["series"], {"late": late}), ["series"])
    return counted.select(
        "series",
        (F.col("_n") - F.coalesce("_extra", F.lit(0))).cast("long").alias("n_records"),
        (F.col("_late") - F.coalesce("_extra_late", F.lit(0))).cast("long").alias("n_late"),
        "max_delay_days",
    )


def release_counts_by_day_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the per-day release counts (exact repeats once)."""
    records = load_records(spark, folder).withColumn("day", release_day(F.col("last_updated")))
    late = is_late(F.col("loaded_at"), F.col("last_updated"))
    totals = records.groupBy("series", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late")
    )
    counted = _less(totals, repeat_extras(records, ["series", "day"], {"late": late}), ["series", "day"])
    return counted.select(
        "series",
        "day",
        (F.col("_n") - F.coalesce("_extra", F.lit(0))).cast("long").alias("n_records"),
        (F.col("_late") - F.coalesce("_extra_late", F.lit(0))).cast("long").alias("n_late"),
    )


def approx_reporting_economies(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct economies reporting a value per series and year.

    One HyperLogLog sketch per group (mergeable, built partially before the
    shuffle); ``lg_config_k = 14`` gives a relative standard error under 1%.
    """
    valued = clean_records(load_records(spark, folder)).where(F.col("value").isNotNull())
    sketches = valued.groupBy("series", "year").agg(F.hll_sketch_agg("economy", lg_config_k).alias("s"))
    return sketches.select("series", "year", F.hll_sketch_estimate("s").alias("n_economies"))


# ------------------------------------------------- reference SQL (DuckDB)

_CLEAN_SQL = """
SELECT economy, series, time,
       CAST(regexp_extract(time, '^(?:YR)?([0-9]{4})$', 1) AS INTEGER) AS year,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, last_updated, loaded_at
FROM indicator_obs WHERE regexp_full_match(time, '(YR)?[0-9]{4}')
"""

LATEST_OBSERVATIONS_SQL = f"""
SELECT economy, series, year,
       arg_max_null(value, (last_updated, loaded_at, CASE WHEN value IS NULL THEN 0 ELSE 1 END, value)) AS value,
       MAX(last_updated) AS last_updated
FROM ({_CLEAN_SQL}) GROUP BY 1, 2, 3
"""

OBSERVATION_REVISION_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({_CLEAN_SQL}))
SELECT economy, series, year, COUNT(*) AS n_records, COUNT(DISTINCT last_updated) AS n_releases,
       arg_min_null(value, (last_updated, loaded_at, CASE WHEN value IS NULL THEN 0 ELSE 1 END, value)) AS first_value,
       arg_max_null(value, (last_updated, loaded_at, CASE WHEN value IS NULL THEN 0 ELSE 1 END, value)) AS latest_value,
       first_value IS DISTINCT FROM latest_value AS changed
FROM d GROUP BY 1, 2, 3
"""

LATE_RECORD_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM indicator_obs)
SELECT series, COUNT(*) AS n_records,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(last_updated) > 7 * 86400000000) AS n_late,
       MAX((epoch_us(loaded_at) - epoch_us(last_updated)) / 86400000000.0) AS max_delay_days
FROM d GROUP BY series
"""

RELEASE_COUNTS_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM indicator_obs)
SELECT series, CAST(to_timestamp(floor(epoch_us(last_updated) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(*) AS n_records,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(last_updated) > 7 * 86400000000) AS n_late
FROM d GROUP BY 1, 2
"""

APPROX_REPORTING_ECONOMIES_EXACT_SQL = f"""
SELECT series, year, COUNT(DISTINCT economy) AS n_economies
FROM ({_CLEAN_SQL}) WHERE value IS NOT NULL GROUP BY 1, 2
"""
