"""Merging the latest released indicator values into the stored panel.

The feed is the latest value of every economy, series and year, kept up to
date by :func:`panelkit.streaming.observations.latest_observations_stream`
(whose checkpoint is the saved progress).  A non-null feed value replaces
that metric of the panel row ``(ISO3 = economy, Year)``; null feed values
change nothing; feed keys missing from the panel are inserted with the
dimension's attributes unless the economy is an aggregate.

The panel as built from the extract stays stored beside the merged one, and
every merge starts from it.  So a value that is withdrawn later gives way to the
panel's own again, and the result does not depend on when the runs happened.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.indicators import DECODED_DIMENSION_SQL, INDICATOR_PANEL_SQL, decoded_dimension
from panelkit.plans.ingest import panel_version, read_panel, write_panel
from panelkit.plans.observations import LATEST_OBSERVATIONS_SQL
from panelkit.session import job_folder
from panelkit.sources import schemas
from panelkit.sources.versions import stored_version
from panelkit.streaming.observations import LATEST_SCHEMA, latest_table
from panelkit.streaming.tables import current_rows, newest_version


def feed_values(feed: DataFrame, series: Mapping[str, str] = schemas.CO2_SERIES) -> DataFrame:
    """Per economy and year, the feed value of each metric (null where none); pairs without any are absent."""
    valued = feed.where(F.col("value").isNotNull() & F.col("series").isin(list(series)))
    return valued.groupBy("economy", "year").agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(m) for s, m in series.items()]
    )


def merge_feed(
    panel: DataFrame, feed: DataFrame, dimension: DataFrame, series: Mapping[str, str] = schemas.CO2_SERIES
) -> DataFrame:
    """The panel with the feed's values in place of its own, and with the feed's new economy-years.

    New keys take their attributes from ``dimension``; those of aggregate
    economies are not inserted.
    """
    released = feed_values(feed, series).select(
        F.col("economy").alias("ISO3"), F.col("year").cast("int").alias("Year"), *[F.col(m).alias(f"_{m}") for m in series.values()]
    )
    own = panel.withColumn("_own", F.lit(True))
    both = own.join(released, ["ISO3", "Year"], "full_outer").select(
        *[c for c in panel.columns if c not in series.values()], *[F.coalesce(f"_{m}", m).alias(m) for m in series.values()], "_own"
    )
    known = both.where("_own").select(*panel.columns)
    attributes = dimension.select(F.col("id").alias("ISO3"), F.col("name").alias("Country"), "Region", "IncomeGroup", "aggregate")
    new = both.where("_own IS NULL").drop("Country", "Region", "IncomeGroup").join(attributes, "ISO3", "left")
    return known.unionByName(new.where("aggregate IS NOT TRUE").select(*panel.columns))


def panel_upsert_from_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge newly released indicator values into the stored panel and return it.

    Every run reads the feed on from where it stopped.  Without new releases and
    with an unchanged extract it serves the merged panel that is stored already.
    """
    output = output or job_folder(spark, "panel_upsert_from_feed", folder)
    own = panel_version(spark, folder, f"{output}/own")
    feed = latest_table(spark, folder, f"{output}/feed")

    def write(path: str) -> None:
        merged = merge_feed(read_panel(spark, own), current_rows(spark, feed, LATEST_SCHEMA), decoded_dimension(spark, folder))
        write_panel(merged, path)

    return read_panel(spark, stored_version(spark, f"{output}/merged", f"{own} {newest_version(spark, feed)}", write))


# ------------------------------------------------- reference SQL (DuckDB)

PANEL_UPSERT_FROM_FEED_SQL = f"""
WITH p AS ({INDICATOR_PANEL_SQL}),
f AS ({LATEST_OBSERVATIONS_SQL}),
fv AS (
  SELECT economy, year,
         MAX(value) FILTER (WHERE series = 'EN.GHG.CO2.MT.CE.AR5') AS t,
         MAX(value) FILTER (WHERE series = 'EN.GHG.CO2.PC.CE.AR5') AS pc
  FROM f WHERE value IS NOT NULL AND series IN ('EN.GHG.CO2.MT.CE.AR5', 'EN.GHG.CO2.PC.CE.AR5')
  GROUP BY 1, 2
),
d AS ({DECODED_DIMENSION_SQL}),
fd AS (SELECT fv.*, d.name, d.Region, d.IncomeGroup, d.aggregate FROM fv LEFT JOIN d ON d.id = fv.economy)
SELECT COALESCE(p.ISO3, fd.economy) AS ISO3,
       CASE WHEN p.ISO3 IS NULL THEN fd.name ELSE p.Country END AS Country,
       CASE WHEN p.ISO3 IS NULL THEN fd.Region ELSE p.Region END AS Region,
       CASE WHEN p.ISO3 IS NULL THEN fd.IncomeGroup ELSE p.IncomeGroup END AS IncomeGroup,
       CAST(COALESCE(p.Year, fd.year) AS INTEGER) AS Year,
       COALESCE(fd.t, p.CO2_Total) AS CO2_Total,
       COALESCE(fd.pc, p.CO2_PerCapita) AS CO2_PerCapita
FROM p FULL OUTER JOIN fd ON p.ISO3 = fd.economy AND p.Year = fd.year
WHERE p.ISO3 IS NOT NULL OR fd.aggregate IS NOT TRUE
"""
