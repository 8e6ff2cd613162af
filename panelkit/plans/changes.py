"""What moved emissions from year to year, and which economies ran alike.

Answers are given worldwide (scope ``Global``, null Region) and for each named
region (scope ``Filtered``).  Windows run over the years of one economy or of one
scope, so they hold a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.blocks import nearest_points
from panelkit.plans.indicators import INDICATOR_PANEL_SQL, build_panel
from panelkit.plans.panel import DEFAULT_YEAR_SQL, year_bounds
from panelkit.plans.population import load_population, with_population

def in_scopes(rows: DataFrame) -> DataFrame:
    """Each row in the ``Global`` scope and, if its region has a name, in that of its region."""
    both = rows.withColumn("scope", F.explode(F.array(F.lit("Global"), F.lit("Filtered"))))
    region = F.when(F.col("scope") == "Filtered", F.col("Region"))
    return both.where("scope = 'Global' OR Region <> ''").withColumn("Region", region)


def _year_before(column: str):
    """The economy's value in the year before; null if that year has no row."""
    years = Window.partitionBy("ISO3").orderBy("Year")
    return F.when(F.lag("Year").over(years) == F.col("Year") - 1, F.lag(column).over(years))


def chain_index(panel: DataFrame) -> DataFrame:
    """Emissions of the economies that report in both of two years, chained to an index that starts at 100."""
    rows = panel.where("CO2_Total IS NOT NULL").withColumn("before", _year_before("CO2_Total"))
    matched = F.col("before").isNotNull()
    per_year = in_scopes(rows).groupBy("scope", "Region", "Year").agg(
        F.count(F.lit(1)).alias("reporting"),
        F.sum("CO2_Total").alias("total"),
        F.count_if(matched).alias("matched"),
        F.sum(F.when(matched, F.col("CO2_Total"))).alias("now"),
        F.sum("before").alias("before"),
    )
    years = Window.partitionBy("scope", "Region").orderBy("Year")
    factors = per_year.withColumn("factor", F.when(F.col("before") > 0, F.col("now") / F.col("before")))
    runs = factors.withColumn("_run", F.count_if(F.col("factor").isNull()).over(years))
    so_far = Window.partitionBy("scope", "Region", "_run").orderBy("Year")
    index = F.lit(100.0) * F.product(F.coalesce("factor", F.lit(1.0))).over(so_far)
    return runs.select("scope", "Region", "Year", "reporting", "total", "matched", "factor", index.alias("index"))


def emission_chain_index(spark: SparkSession, folder: str) -> DataFrame:
    """How emissions moved, whichever economies start or stop reporting."""
    return chain_index(build_panel(spark, folder))


def change_drivers(rows: DataFrame) -> DataFrame:
    """Split yearly changes between population and emissions per head, weighting by the logarithmic mean.

    ``rows`` has ``ISO3, Region, Year, CO2_Total, population``.  The two effects add up to the change.
    """
    known = rows.where("CO2_Total > 0 AND population > 0 AND NOT isnan(CO2_Total)")
    both = known.withColumns({"e0": _year_before("CO2_Total"), "p0": _year_before("population")}).where("e0 IS NOT NULL")
    change, grown = F.col("CO2_Total") - F.col("e0"), F.log(F.col("CO2_Total") / F.col("e0"))
    weight = F.when(grown == 0, F.col("CO2_Total")).otherwise(change / F.nullif(grown, F.lit(0.0)))
    people = F.log(F.col("population") / F.col("p0"))
    parts = both.select(
        "Region", "Year", change.alias("change"), (weight * people).alias("by_people"), (weight * (grown - people)).alias("by_head")
    )
    return in_scopes(parts).groupBy("scope", "Region", "Year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("change").alias("change"), F.sum("by_people").alias("population_effect"), F.sum("by_head").alias("per_head_effect")
    )


def emission_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each year's change in emissions is due to population, and how much to emissions per head."""
    panel = build_panel(spark, folder).select("ISO3", "Region", "Year", "CO2_Total")
    return change_drivers(with_population(panel, load_population(spark, folder), "ISO3", "Year"))


def profiles(panel: DataFrame, last: int, spans: int = 4, years: int = 5) -> DataFrame:
    """Mean per-capita emissions of each economy in ``spans`` spans up to ``last``; economies silent in a span are left out."""
    start = lambda k: last - years * (spans - k) + 1
    means = {f"span_{k}": F.avg(F.when(F.col("Year").between(start(k), start(k) + years - 1), F.col("CO2_PerCapita"))) for k in range(spans)}
    return panel.groupBy("ISO3").agg(*[mean.alias(name) for name, mean in means.items()]).dropna()


def peer_economies(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every economy the ``k`` others whose per-capita emissions ran most like its own in twenty years."""
    panel = build_panel(spark, folder)
    last = year_bounds(panel).first()
    found = profiles(panel, last["default_year"] if last else 0)
    return nearest_points(found, "ISO3", [c for c in found.columns if c != "ISO3"], k)


# ------------------------------------------------- reference SQL (DuckDB)

_SCOPES_SQL = "(SELECT 'Global' AS scope UNION ALL SELECT 'Filtered') s WHERE (scope = 'Global' OR Region <> '')"

EMISSION_CHAIN_INDEX_SQL = f"""
WITH RECURSIVE p AS (SELECT * FROM ({INDICATOR_PANEL_SQL}) WHERE CO2_Total IS NOT NULL),
m AS (SELECT p.*, q.CO2_Total AS before FROM p LEFT JOIN p q ON q.ISO3 = p.ISO3 AND q.Year = p.Year - 1),
y AS (
  SELECT scope, CASE WHEN scope = 'Filtered' THEN Region END AS Region, Year, COUNT(*) AS reporting, SUM(CO2_Total) AS total,
         COUNT(before) AS matched, SUM(CO2_Total) FILTER (WHERE before IS NOT NULL) AS now, SUM(before) AS past
  FROM m, {_SCOPES_SQL} GROUP BY 1, 2, 3
),
f AS (SELECT *, CASE WHEN past > 0 THEN now / past END AS factor FROM y),
c AS (
  SELECT scope, Region, Year, CAST(100 AS DOUBLE) AS index FROM f WHERE factor IS NULL
  UNION ALL
  SELECT f.scope, f.Region, f.Year, c.index * f.factor FROM c JOIN f
  ON f.scope = c.scope AND f.Region IS NOT DISTINCT FROM c.Region AND f.Year = c.Year + 1 AND f.factor IS NOT NULL
)
SELECT f.scope, f.Region, f.Year, reporting, total, matched, factor, index
FROM f JOIN c ON f.scope = c.scope AND f.Region IS NOT DISTINCT FROM c.Region AND f.Year = c.Year
"""

EMISSION_CHANGE_DRIVERS_SQL = f"""
WITH p AS (
  SELECT i.ISO3, i.Region, i.Year, CO2_Total AS e, population AS p FROM ({INDICATOR_PANEL_SQL}) i
  JOIN population o ON o.economy = i.ISO3 AND o.year = i.Year WHERE CO2_Total > 0 AND population > 0
),
c AS (
  SELECT b.Region, b.Year, b.e - a.e AS change, CASE WHEN a.e = b.e THEN b.e ELSE (b.e - a.e) / ln(b.e / a.e) END AS w,
         ln(b.p / a.p) AS people, ln((b.e / b.p) / (a.e / a.p)) AS head
  FROM p b JOIN p a ON a.ISO3 = b.ISO3 AND a.Year = b.Year - 1
)
SELECT scope, CASE WHEN scope = 'Filtered' THEN Region END AS Region, Year, COUNT(*) AS n, SUM(change) AS change,
       SUM(w * people) AS population_effect, SUM(w * head) AS per_head_effect
FROM c, {_SCOPES_SQL} GROUP BY 1, 2, 3
"""

PEER_ECONOMIES_SQL = f"""
WITH l AS (SELECT default_year AS y FROM ({DEFAULT_YEAR_SQL})),
f AS (
  SELECT ISO3, AVG(v) FILTER (WHERE Year BETWEEN y - 19 AND y - 15) AS a, AVG(v) FILTER (WHERE Year BETWEEN y - 14 AND y - 10) AS b,
         AVG(v) FILTER (WHERE Year BETWEEN y - 9 AND y - 5) AS c, AVG(v) FILTER (WHERE Year BETWEEN y - 4 AND y) AS d
  FROM (SELECT ISO3, Year, CO2_PerCapita AS v FROM ({INDICATOR_PANEL_SQL})), l GROUP BY ISO3
),
n AS (
  SELECT p.ISO3, q.ISO3 AS peer, sqrt((p.a - q.a) ** 2 + (p.b - q.b) ** 2 + (p.c - q.c) ** 2 + (p.d - q.d) ** 2) AS distance
  FROM f p JOIN f q ON p.ISO3 <> q.ISO3
)
SELECT ISO3, CAST(row_number() OVER (PARTITION BY ISO3 ORDER BY distance, peer) AS INTEGER) AS rank, peer, distance
FROM n WHERE distance IS NOT NULL QUALIFY rank <= 5
"""
