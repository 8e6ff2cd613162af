"""Profiles of economies, years and series: the year book, peaks, neighbours and correlations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.enrich import exclude_keys
from panelkit.operators.filters import flagged_keys
from panelkit.operators.nearest import nearest_on_sphere
from panelkit.operators.summarize import top_k_per_group
from panelkit.plans.indicators import (
    ECONOMY_TABLE,
    INDICATOR_PANEL_SQL,
    build_panel,
    load_extract,
    long_values,
)
from panelkit.plans.ingest import materialized_panel
from panelkit.plans.panel import DEFAULT_YEAR_SQL, panel_in_year, snapshot
from panelkit.sources import schemas
from panelkit.sources.tables import read_table

PER_CAPITA_SERIES = "EN.GHG.CO2.PC.CE.AR5"


def year_book(panel: DataFrame, k: int = 10) -> DataFrame:
    """Headline figure, reporting count and ``k`` largest economies per scope, region, year and metric.

    The ``Global`` scope holds every row, ``Filtered`` those of one named
    region.  Totals are summed, per-capita values averaged without weights.
    """
    values = panel.selectExpr(
        "ISO3",
        "Region",
        "Year",
        "inline(array(struct('CO2_Total' AS metric, CO2_Total AS value), "
        "struct('CO2_PerCapita' AS metric, CO2_PerCapita AS value)))",
    ).where("value IS NOT NULL")
    scoped = values.selectExpr(
        "inline(array(struct('Global' AS scope, CAST(NULL AS STRING) AS region), "
        "struct('Filtered' AS scope, Region AS region)))",
        "Year",
        "metric",
        "ISO3",
        "value",
    ).where("scope = 'Global' OR region <> ''")
    keys = ["scope", "region", "Year", "metric"]
    figures = scoped.groupBy(*keys).agg(
        F.when(F.col("metric") == "CO2_Total", F.sum("value")).otherwise(F.avg("value")).alias("value"),
        F.count(F.lit(1)).alias("reporting"),
    )
    largest = top_k_per_group(scoped, keys, [F.col("value").desc(), F.col("ISO3")], k).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", "ISO3"))).alias("_top")
    )
    tops = largest.select(*[F.col(c).alias(f"_{c}") for c in keys], F.col("_top.ISO3").alias("top"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return figures.join(tops, same).select(*keys, "value", "reporting", "top")


def dashboard_year_book(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's answers for every year, metric and region, read from one stored panel."""
    return year_book(materialized_panel(spark, folder))


def emission_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Year and height of each economy's largest total (the latest if equal) and the change since."""
    rows = build_panel(spark, folder).where("CO2_Total IS NOT NULL")
    per = rows.groupBy("ISO3").agg(
        F.max(F.struct("CO2_Total", "Year")).alias("top"), F.max(F.struct("Year", "CO2_Total")).alias("end")
    )
    peak, last = F.col("top.CO2_Total"), F.col("end.CO2_Total")
    return per.select(
        "ISO3",
        F.col("top.Year").alias("peak_year"),
        peak.alias("peak"),
        F.col("end.Year").alias("last_year"),
        last.alias("last"),
        (F.col("end.Year") - F.col("top.Year")).alias("years_since"),
        F.when(peak > 0, (last - peak) / peak).alias("change"),
    )


def neighbour_emission_gap(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each economy's per-capita emissions against its ``k`` nearest on the map, in the default year."""
    panel, year = panel_in_year(spark, folder, None, None)
    reporting = snapshot(panel, "CO2_PerCapita", year).select("ISO3", "CO2_PerCapita")
    places = read_table(spark, folder, ECONOMY_TABLE, schemas.ECONOMY_META).where(
        "longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)"
    )
    points = reporting.join(places, reporting["ISO3"] == places["id"]).select(
        "ISO3", "longitude", "latitude", "CO2_PerCapita"
    )
    near = nearest_on_sphere(points, "ISO3", k, carry="CO2_PerCapita")
    lists = near.groupBy("ISO3").agg(
        F.sort_array(F.collect_list(F.struct("km", "neighbour"))).alias("_near"),
        F.max("km").alias("farthest_km"),
        F.avg("carried").alias("neighbour_mean"),
    )
    return points.join(lists, "ISO3", "left").select(
        "ISO3",
        F.coalesce(F.col("_near.neighbour"), F.array().cast("array<string>")).alias("neighbours"),
        "farthest_km",
        "neighbour_mean",
        (F.col("CO2_PerCapita") - F.col("neighbour_mean")).alias("gap"),
    )


def series_emission_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every other series with per-capita emissions over economies and years."""
    extract = load_extract(spark, folder)
    dimension = read_table(spark, folder, ECONOMY_TABLE, schemas.ECONOMY_META)
    means = (
        long_values(exclude_keys(extract, "economy", flagged_keys(dimension, "id", "aggregate"), "id"))
        .groupBy("economy", "year", "series")
        .agg(F.avg("value").alias("value"))
    )
    emissions = means.where(F.col("series") == PER_CAPITA_SERIES).select("economy", "year", F.col("value").alias("y"))
    others = means.where(F.col("series") != PER_CAPITA_SERIES).withColumnRenamed("value", "x")
    stats = others.join(emissions, ["economy", "year"]).groupBy("series").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("together"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    every = extract.where(F.col("series") != PER_CAPITA_SERIES).select("series").distinct()
    return every.join(stats, "series", "left").select(
        "series",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("varies"), F.try_divide(F.try_divide("together", "sx"), F.col("sy"))).alias("correlation"),
    )


# ------------------------------------------------- reference SQL (DuckDB)

DASHBOARD_YEAR_BOOK_SQL = f"""
WITH p AS ({INDICATOR_PANEL_SQL}),
v AS (
  SELECT ISO3, Region, Year, 'CO2_Total' AS metric, CO2_Total AS value FROM p WHERE CO2_Total IS NOT NULL
  UNION ALL SELECT ISO3, Region, Year, 'CO2_PerCapita', CO2_PerCapita FROM p WHERE CO2_PerCapita IS NOT NULL
), s AS (
  SELECT 'Global' AS scope, NULL AS region, * EXCLUDE (Region) FROM v
  UNION ALL SELECT 'Filtered', Region, * EXCLUDE (Region) FROM v WHERE Region <> ''
)
SELECT scope, region, Year, metric, CASE WHEN metric = 'CO2_Total' THEN SUM(value) ELSE AVG(value) END AS value,
       COUNT(*) AS reporting, list(ISO3 ORDER BY value DESC, ISO3)[1:10] AS top
FROM s GROUP BY scope, region, Year, metric
"""

EMISSION_PEAKS_SQL = f"""
WITH p AS (SELECT * FROM ({INDICATOR_PANEL_SQL}) WHERE CO2_Total IS NOT NULL),
a AS (
  SELECT ISO3, arg_max(Year, (CO2_Total, Year)) AS peak_year, MAX(CO2_Total) AS peak,
         MAX(Year) AS last_year, arg_max(CO2_Total, Year) AS last FROM p GROUP BY ISO3
)
SELECT *, last_year - peak_year AS years_since, CASE WHEN peak > 0 THEN (last - peak) / peak END AS change FROM a
"""

_RADIANS = math.pi / 180
NEIGHBOUR_EMISSION_GAP_SQL = f"""
WITH r AS (
  SELECT ISO3, CO2_PerCapita AS v, longitude * {_RADIANS} AS lon, latitude * {_RADIANS} AS lat
  FROM ({INDICATOR_PANEL_SQL}) JOIN economy_meta ON id = ISO3
  WHERE Year = (SELECT default_year FROM ({DEFAULT_YEAR_SQL})) AND CO2_PerCapita IS NOT NULL
    AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
), d AS (
  SELECT a.ISO3, b.ISO3 AS other, b.v,
         2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
  FROM r a JOIN r b ON a.ISO3 <> b.ISO3
), k AS (SELECT * FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY ISO3 ORDER BY km, other) <= 5),
l AS (SELECT ISO3, list(other ORDER BY km, other) AS neighbours, MAX(km) AS farthest_km, AVG(v) AS neighbour_mean FROM k GROUP BY ISO3)
SELECT r.ISO3, COALESCE(neighbours, []) AS neighbours, farthest_km, neighbour_mean, r.v - neighbour_mean AS gap
FROM r LEFT JOIN l ON l.ISO3 = r.ISO3
"""

SERIES_EMISSION_CORRELATION_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT * FROM indicator_extract WHERE economy NOT IN (SELECT id FROM economy_meta WHERE aggregate))
  ON COLUMNS(* EXCLUDE (economy, series)) INTO NAME label VALUE value
), m AS (SELECT economy, series, label, AVG(value) AS v FROM long WHERE NOT isnan(value) GROUP BY ALL),
s AS (
  SELECT x.series, COUNT(*) AS n, CASE WHEN MIN(x.v) < MAX(x.v) AND MIN(y.v) < MAX(y.v) THEN corr(x.v, y.v) END AS correlation
  FROM m x JOIN m y ON x.economy = y.economy AND x.label = y.label AND y.series = '{PER_CAPITA_SERIES}' GROUP BY x.series
)
SELECT e.series, COALESCE(n, 0) AS n, correlation
FROM (SELECT DISTINCT series FROM indicator_extract WHERE series <> '{PER_CAPITA_SERIES}') e LEFT JOIN s ON s.series = e.series
"""
