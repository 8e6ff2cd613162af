"""Questions that relate case returns and emissions to the number of people.

``population`` has one row per economy and year.  It is joined only after
the facts are aggregated to one row per economy and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.names import quote
from panelkit.operators.sorted_groups import BEFORE, WHOLE, split_groups, within_part
from panelkit.plans.cases import CASE_TABLE, load_cases
from panelkit.plans.indicators import INDICATOR_PANEL_SQL, build_panel
from panelkit.sources.tables import read_table
from panelkit.sources.versions import served

POPULATION_TABLE = "population"


def load_population(spark: SparkSession, folder: str) -> DataFrame:
    """Columns ``_economy, _year, population``."""
    return read_table(spark, folder, POPULATION_TABLE).select(
        F.col("economy").alias("_economy"), F.col("year").alias("_year"), F.col("population").cast("long")
    )


def with_population(df: DataFrame, people: DataFrame, economy: str, year: str) -> DataFrame:
    """Add ``population`` of the same code and year; null where there is none."""
    same = (F.col(economy) == F.col("_economy")) & (F.col(year) == F.col("_year"))
    return df.join(people, same, "left").drop("_economy", "_year")


def case_rate_panel(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """New cases per 100,000 people for every country code and year.

    Returns that repeat another in every column count once.  Returns without
    a year or without any count are stored beside the panel, under
    ``quarantine``, with the reason.
    """

    def write(path: str) -> None:
        rejected, panel = case_rates(spark, folder)
        rejected.write.parquet(f"{path}/quarantine")
        panel.write.parquet(f"{path}/panel")

    path = served(spark, "case_rate_panel", folder, [CASE_TABLE, POPULATION_TABLE], write, output)
    return spark.read.parquet(f"{path}/panel")


def case_rates(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Returns that count for nothing, with the reason, and the cases per 100,000 people of all others."""
    wide = load_cases(spark, folder)
    measures = [quote(m) for m in wide.columns[4:]]
    counted = f"coalesce({', '.join(measures)}) IS NOT NULL"
    reason = "CASE WHEN year IS NULL THEN 'no_year' ELSE 'no_count' END AS reason"
    rejected = wide.where(f"year IS NULL OR NOT ({counted})").distinct()

    cases = " + ".join(f"coalesce({m}, 0)" for m in measures)
    per_year = (
        wide.where(f"year IS NOT NULL AND {counted}")
        .distinct()
        .selectExpr("iso3", "CAST(year AS INT) AS year", f"{cases} AS cases")
        .groupBy("iso3", "year")
        .agg(F.count(F.lit(1)).alias("returns"), F.sum("cases").alias("cases"))
    )
    rate = F.when(F.col("population") > 0, F.col("cases") * F.lit(100_000.0) / F.col("population"))
    panel = with_population(per_year, load_population(spark, folder), "iso3", "year").select(
        "iso3", "year", "returns", "cases", "population", rate.alias("rate")
    )
    return rejected.selectExpr(reason, "*"), panel


def per_capita_with_population(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows that report per-capita emissions, with their population."""
    panel = build_panel(spark, folder).where("CO2_PerCapita IS NOT NULL")
    return with_population(panel, load_population(spark, folder), "ISO3", "Year")


def population_weighted_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capita emissions weighted by population, worldwide and by region, beside the plain mean.

    The worldwide rows are added up from the regional ones.
    """
    weighed = F.col("population") > 0
    by_region = per_capita_with_population(spark, folder).groupBy("Region", "Year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("CO2_PerCapita").alias("_sum"),
        F.count_if(weighed).alias("n_weighted"),
        F.sum(F.when(weighed, F.col("population"))).alias("people"),
        F.sum(F.when(weighed, F.col("CO2_PerCapita") * F.col("population"))).alias("_emitted"),
    )
    sums = ["n", "_sum", "n_weighted", "people", "_emitted"]
    world = by_region.groupBy("Year").agg(*[F.sum(c).alias(c) for c in sums])
    both = by_region.withColumn("scope", F.lit("Filtered")).unionByName(
        world.withColumns({"scope": F.lit("Global"), "Region": F.lit(None).cast("string")})
    )
    return both.select(
        "scope",
        "Region",
        "Year",
        "n",
        (F.col("_sum") / F.col("n")).alias("plain_mean"),
        "n_weighted",
        "people",
        (F.col("_emitted") / F.col("people")).alias("weighted_mean"),
    )


def emission_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Gini coefficient of emissions over the world's people and the share of the top tenth, per year.

    Economies are put in order of per-capita emissions.  With ``below`` people
    before an economy of ``p`` people emitting ``x`` each, the differences
    over all pairs add up to ``2 * sum(p * x * (2 * below + p - P))``.
    """
    rows = per_capita_with_population(spark, folder).where("population > 0").select(
        "Year", "ISO3", F.col("CO2_PerCapita").alias("x"), F.col("population").alias("p")
    )
    order = [F.col("x"), F.col("ISO3")]
    split = split_groups(rows, "Year", order, F.col("p"))
    earlier = within_part("Year", order).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col(BEFORE) + F.coalesce(F.sum("p").over(earlier), F.lit(0))
    placed = split.select("Year", "x", "p", F.col(WHOLE).alias("people"), below.alias("below"))
    above = F.col("people") - F.col("below") - F.col("p")
    top = F.greatest(F.lit(0.0), F.least(F.col("p").cast("double"), F.col("people") / 10 - above))
    emitted = F.col("p") * F.col("x")
    spread = emitted * (2 * F.col("below") + F.col("p") - F.col("people"))
    sums = placed.groupBy("Year").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("people").alias("people"),
        F.sum(emitted).alias("emitted"),
        F.sum(spread).alias("spread"),
        F.sum(top * F.col("x")).alias("top"),
    )
    some = F.col("emitted") > 0
    return sums.select(
        "Year",
        "n",
        F.when(some, F.col("spread") / F.col("people") / F.col("emitted")).alias("gini"),
        F.when(some, F.col("top") / F.col("emitted")).alias("top_tenth_share"),
    )


# ------------------------------------------------- reference SQL (DuckDB)

CASE_RATE_PANEL_SQL = """
WITH d AS (SELECT ROW_NUMBER() OVER () AS id, * FROM (SELECT DISTINCT * FROM case_wide) WHERE year IS NOT NULL),
long AS (UNPIVOT d ON COLUMNS(* EXCLUDE (id, country, iso2, iso3, year)) INTO NAME measure VALUE v),
sums AS (SELECT iso3, year, COUNT(DISTINCT id) AS returns, CAST(SUM(v) AS BIGINT) AS cases FROM long GROUP BY ALL)
SELECT iso3, s.year, returns, cases, population, CASE WHEN population > 0 THEN cases * 100000.0::DOUBLE / population END AS rate
FROM sums s LEFT JOIN population p ON p.economy = s.iso3 AND p.year = s.year
"""

_PEOPLE_SQL = f"""
SELECT i.*, p.population FROM ({INDICATOR_PANEL_SQL}) i
LEFT JOIN population p ON p.economy = i.ISO3 AND p.year = i.Year WHERE CO2_PerCapita IS NOT NULL
"""

_WEIGHTED_SQL = """
COUNT(*) AS n, AVG(CO2_PerCapita) AS plain_mean, COUNT(*) FILTER (WHERE population > 0) AS n_weighted,
CAST(SUM(population) FILTER (WHERE population > 0) AS BIGINT) AS people,
SUM(CO2_PerCapita * population) FILTER (WHERE population > 0)
  / SUM(population) FILTER (WHERE population > 0) AS weighted_mean
"""

POPULATION_WEIGHTED_PER_CAPITA_SQL = f"""
WITH r AS ({_PEOPLE_SQL})
SELECT 'Global' AS scope, NULL AS Region, Year, {_WEIGHTED_SQL} FROM r GROUP BY Year
UNION ALL
SELECT 'Filtered', Region, Year, {_WEIGHTED_SQL} FROM r GROUP BY Region, Year
"""

EMISSION_INEQUALITY_SQL = f"""
WITH r AS (SELECT Year, ISO3, CO2_PerCapita AS x, population::DOUBLE AS p FROM ({_PEOPLE_SQL}) WHERE population > 0),
t AS (SELECT Year, COUNT(*) AS n, SUM(p) AS people, SUM(p * x) AS m FROM r GROUP BY Year),
g AS (SELECT a.Year, SUM(a.p * b.p * abs(a.x - b.x)) AS s FROM r a JOIN r b ON a.Year = b.Year GROUP BY a.Year),
c AS (SELECT *, SUM(p) OVER (PARTITION BY Year ORDER BY x DESC, ISO3) - p AS above FROM r),
h AS (SELECT c.Year, SUM(x * greatest(0, least(p, people / 10 - above))) AS s FROM c JOIN t ON c.Year = t.Year GROUP BY c.Year)
SELECT t.Year, n, CASE WHEN m > 0 THEN g.s / (2 * people * m) END AS gini, CASE WHEN m > 0 THEN h.s / m END AS top_tenth_share
FROM t JOIN g ON g.Year = t.Year JOIN h ON h.Year = t.Year
"""
