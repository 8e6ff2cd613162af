"""Histories built from the indicator release records: value periods, reconciliation and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.enrich import exclude_keys
from panelkit.operators.filters import flagged_keys
from panelkit.plans.indicators import ECONOMY_TABLE, INDICATOR_PANEL_SQL, build_panel
from panelkit.plans.observations import (
    _CLEAN_SQL,
    KEY,
    LATEST_OBSERVATIONS_SQL,
    OBS_TABLE,
    clean_records,
    latest_observations,
    load_records,
    release_day,
    release_order,
)
from panelkit.sources import schemas
from panelkit.sources.tables import read_table
from panelkit.sources.versions import served

QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def value_periods(records: DataFrame) -> DataFrame:
    """The unbroken periods in which each value was the current one.

    At any moment the current record is the latest released one among those
    that have arrived.  The last period is open (``valid_to`` is null).
    """
    arrivals = clean_records(records).groupBy(*KEY, "loaded_at").agg(F.max(release_order()).alias("w"))
    by_arrival = Window.partitionBy(*KEY).orderBy("loaded_at")
    so_far = by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = arrivals.select(*KEY, "loaded_at", F.max("w").over(so_far)["value"].alias("value"))
    first = F.row_number().over(by_arrival) == 1
    changed = states.withColumn("_new", first | ~F.col("value").eqNullSafe(F.lag("value").over(by_arrival)))
    return changed.where("_new").select(
        *KEY, "value", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_arrival).alias("valid_to")
    )


def indicator_value_periods(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the history of current values, so that an earlier report can be reproduced as known then."""
    write = lambda path: value_periods(load_records(spark, folder)).write.parquet(path)
    return spark.read.parquet(served(spark, "indicator_value_periods", folder, [OBS_TABLE], write, output))


def edition_values(records: DataFrame) -> DataFrame:
    """Per key and calendar year (UTC) of arrival, the value current at the year's end (``value``) and the one before (``old``).

    Arrivals of a year are reduced to their latest release first, so a key has at
    most one row per year.
    """
    arrived = F.year(release_day(F.col("loaded_at"))).alias("edition")
    latest = clean_records(records).groupBy(*KEY, arrived).agg(F.max(release_order()).alias("w"))
    years = Window.partitionBy(*KEY).orderBy("edition")
    current = latest.select(*KEY, "edition", F.max("w").over(years)["value"].alias("value"))
    return current.withColumn("old", F.lag("value").over(years)).withColumn("next", F.lead("edition").over(years))


def _published_editions(spark: SparkSession, folder: str, output: str | None) -> str:
    def write(path: str) -> None:
        records = load_records(spark, folder)
        last = records.select(F.max(F.year(release_day(F.col("loaded_at"))))).first()[0] or 0
        edition_values(records).write.parquet(f"{path}/values")
        values = spark.read.parquet(f"{path}/values")
        held = F.explode(F.sequence("edition", F.coalesce(F.col("next") - 1, F.lit(last))))
        whole = values.where("value IS NOT NULL").select(*KEY, "value", held.alias("edition"))
        whole.hint("rebalance", "edition").sortWithinPartitions("edition").write.partitionBy("edition").parquet(f"{path}/editions")

    return served(spark, "emission_data_editions", folder, [OBS_TABLE], write, output)


def emission_data_editions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish a yearly edition of the released values and list what each one changed.

    Every edition is stored as a table (see :func:`edition`).  Unchanged records
    serve the stored editions again, and new records give new ones beside them.
    """
    values = spark.read.parquet(f"{_published_editions(spark, folder, output)}/values")
    change = F.when(F.col("old").isNull(), "added").when(F.col("value").isNull(), "withdrawn").otherwise("revised")
    changed = values.where(~F.col("value").eqNullSafe(F.col("old")))
    return changed.select("edition", *KEY, change.alias("change"), F.col("old").alias("old_value"), F.col("value").alias("new_value"))


def edition(spark: SparkSession, folder: str, year: int, output: str | None = None) -> DataFrame:
    """The values of one yearly edition, as they were known at its end."""
    editions = spark.read.schema("economy string, series string, year int, value double, edition int")
    stored = editions.parquet(f"{_published_editions(spark, folder, output)}/editions")
    return stored.where(F.col("edition") == year).drop("edition")


def panel_feed_reconciliation(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    """Latest released values against the panel: close, apart, or on one side only, per metric and year."""
    metrics = list(schemas.CO2_SERIES.values())
    items = ", ".join(f"struct('{m}' AS metric, {m} AS stored)" for m in metrics)
    stored = build_panel(spark, folder).selectExpr("ISO3 AS economy", "Year AS year", f"inline(array({items}))")
    dimension = read_table(spark, folder, ECONOMY_TABLE, schemas.ECONOMY_META)
    names = F.create_map(*[F.lit(x) for pair in schemas.CO2_SERIES.items() for x in pair])
    latest = latest_observations(spark, folder).where(
        F.col("series").isin(list(schemas.CO2_SERIES)) & F.col("value").isNotNull()
    )
    feed = exclude_keys(latest, "economy", flagged_keys(dimension, "id", "aggregate"), "id").select(
        "economy", "year", names[F.col("series")].alias("metric"), F.col("value").alias("released")
    )
    both = stored.where("stored IS NOT NULL").join(feed, ["economy", "year", "metric"], "full_outer")
    gap = F.abs(F.col("released") - F.col("stored"))
    close = gap <= F.lit(tolerance) * F.abs("stored")
    return both.groupBy("metric", "year").agg(
        F.count_if(close).alias("n_close"),
        F.count_if(~close).alias("n_apart"),
        F.count_if(F.col("released").isNull()).alias("only_panel"),
        F.count_if(F.col("stored").isNull()).alias("only_feed"),
        F.max(gap).alias("largest_gap"),
    )


def release_lag_by_series(spark: SparkSession, folder: str, accuracy: int = 20_000) -> DataFrame:
    """Seconds from release to arrival per series and month of release.

    Quantiles come from mergeable summaries whose rank is off by at most
    ``1 / accuracy`` of the group, so small groups are exact.  Exact repeats
    count once.
    """
    lags = load_records(spark, folder).distinct().select(
        "series",
        F.trunc(release_day(F.col("last_updated")), "month").alias("month"),
        (F.unix_micros("loaded_at") - F.unix_micros("last_updated")).alias("lag"),
    )
    wanted = F.array(*[F.lit(q) for q in QUANTILES.values()])
    per = lags.groupBy("series", "month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.percentile_approx("lag", wanted, accuracy).alias("q"),
        F.max("lag").alias("longest"),
    )
    return per.select(
        "series",
        "month",
        "n_records",
        *[(F.col("q")[i] / 1e6).alias(name) for i, name in enumerate(QUANTILES)],
        (F.col("longest") / 1e6).alias("max_lag"),
    )


# ------------------------------------------------- reference SQL (DuckDB)

INDICATOR_VALUE_PERIODS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({_CLEAN_SQL})),
t AS (SELECT DISTINCT economy, series, year, loaded_at AS moment FROM r),
s AS (
  SELECT t.economy, t.series, t.year, t.moment,
         arg_max_null(r.value, (r.last_updated, r.loaded_at, CASE WHEN r.value IS NULL THEN 0 ELSE 1 END, r.value)) AS value
  FROM t JOIN r ON r.economy = t.economy AND r.series = t.series AND r.year = t.year AND r.loaded_at <= t.moment
  GROUP BY ALL
), c AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS fresh
  FROM s WINDOW w AS (PARTITION BY economy, series, year ORDER BY moment)
)
SELECT economy, series, year, value, moment AS valid_from,
       lead(moment) OVER (PARTITION BY economy, series, year ORDER BY moment) AS valid_to
FROM c WHERE fresh
"""

PANEL_FEED_RECONCILIATION_SQL = f"""
WITH p AS (
  SELECT ISO3 AS economy, Year AS year, 'CO2_Total' AS metric, CO2_Total AS a FROM ({INDICATOR_PANEL_SQL}) WHERE CO2_Total IS NOT NULL
  UNION ALL SELECT ISO3, Year, 'CO2_PerCapita', CO2_PerCapita FROM ({INDICATOR_PANEL_SQL}) WHERE CO2_PerCapita IS NOT NULL
), f AS (
  SELECT economy, year, CASE WHEN series = 'EN.GHG.CO2.MT.CE.AR5' THEN 'CO2_Total' ELSE 'CO2_PerCapita' END AS metric, value AS b
  FROM ({LATEST_OBSERVATIONS_SQL})
  WHERE value IS NOT NULL AND series IN ('EN.GHG.CO2.MT.CE.AR5', 'EN.GHG.CO2.PC.CE.AR5')
    AND economy NOT IN (SELECT id FROM economy_meta WHERE aggregate)
)
SELECT metric, year, COUNT(*) FILTER (WHERE abs(b - a) <= 0.01 * abs(a)) AS n_close,
       COUNT(*) FILTER (WHERE abs(b - a) > 0.01 * abs(a)) AS n_apart, COUNT(*) FILTER (WHERE b IS NULL) AS only_panel,
       COUNT(*) FILTER (WHERE a IS NULL) AS only_feed, MAX(abs(b - a)) AS largest_gap
FROM p FULL JOIN f USING (economy, year, metric) GROUP BY metric, year
"""

RELEASE_LAG_BY_SERIES_SQL = """
WITH l AS (
  SELECT series, CAST(date_trunc('month', last_updated) AS DATE) AS month, (epoch_us(loaded_at) - epoch_us(last_updated)) / 1e6 AS lag
  FROM (SELECT DISTINCT * FROM indicator_obs)
)
SELECT series, month, COUNT(*) AS n_records, quantile_disc(lag, 0.5) AS p50, quantile_disc(lag, 0.9) AS p90,
       quantile_disc(lag, 0.95) AS p95, quantile_disc(lag, 0.99) AS p99, MAX(lag) AS max_lag
FROM l GROUP BY series, month
"""

EMISSION_DATA_EDITIONS_SQL = f"""
WITH r AS ({_CLEAN_SQL}),
e AS (
  SELECT unnest(range((SELECT MIN(year(loaded_at)) FROM indicator_obs), (SELECT MAX(year(loaded_at)) FROM indicator_obs) + 1)) AS edition
),
v AS (
  SELECT CAST(edition AS INTEGER) AS edition, economy, series, year, value FROM r JOIN e ON year(loaded_at) <= edition
  QUALIFY row_number() OVER (PARTITION BY edition, economy, series, year ORDER BY last_updated DESC, loaded_at DESC, value DESC NULLS LAST) = 1
),
c AS (SELECT *, lag(value) OVER (PARTITION BY economy, series, year ORDER BY edition) AS old_value FROM v)
SELECT edition, economy, series, year,
       CASE WHEN old_value IS NULL THEN 'added' WHEN value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change, old_value, value AS new_value
FROM c WHERE value IS DISTINCT FROM old_value
"""
