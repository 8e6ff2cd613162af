"""Questions asked of the emissions panel.

Each job answers one dashboard question: scope options, the default year, a
year's snapshot, KPIs, rankings and trends.  It asks the panel given as
``stored`` (see :func:`panelkit.plans.ingest.stored_panel`), or else builds
one lazily from the folder's tables.  Scalars that depend on the data (the default year, a row count)
enter the plan as scalar subqueries, never as values collected by the
caller.

Scope filters follow the dashboard: an empty region or income-group list
means no filter on that column; a non-empty list keeps only rows whose
value is in it, so a null never matches.

Windows partitioned by economy hold at most one row per year.  Ranks within a
year are computed in several tasks, as a year has a row for every economy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.names import col
from panelkit.functions.numbers import default_period, format_metric
from panelkit.operators.filters import filter_optional
from panelkit.operators.ordering import with_position
from panelkit.operators.sorted_groups import BEFORE, WHOLE, split_groups, within_part
from panelkit.operators.summarize import bar_order, distinct_labels, top_k
from panelkit.plans.indicators import INDICATOR_PANEL_SQL, build_panel, latest_year

METRICS = ("CO2_Total", "CO2_PerCapita")

# Dashboard labels of the two metrics and the panel column each one selects.
METRIC_OPTIONS = {
    "Total Emissions (Mt)": "CO2_Total",
    "Emissions Per Capita (metric tons)": "CO2_PerCapita",
}


def select_metric(metric: str) -> str:
    """Panel column for a metric given by column name or dashboard label."""
    column = METRIC_OPTIONS.get(metric, metric)
    if column not in METRICS:
        raise ValueError(f"metric must be one of {METRICS} or {list(METRIC_OPTIONS)}, got {metric!r}")
    return column


def in_scope(panel: DataFrame, regions: Sequence[str] = (), income_groups: Sequence[str] = ()) -> DataFrame:
    return filter_optional(panel, {"Region": list(regions), "IncomeGroup": list(income_groups)})


def year_bounds(panel: DataFrame, cutoff: int = 2020, lag: int = 3) -> DataFrame:
    """One row ``min_year, max_year, default_year``; no row for an empty panel."""
    bounds = panel.agg(F.min("Year").alias("min_year"), F.max("Year").alias("max_year"))
    return bounds.where(F.col("max_year").isNotNull()).select(
        "min_year", "max_year", default_period(F.col("max_year"), cutoff, lag).cast("int").alias("default_year")
    )


def _year_or_default(panel: DataFrame, year: int | None):
    """The given year, or the panel's default year as a scalar subquery.

    The subquery runs as its own small aggregate and its one value is
    substituted into the plan, so nothing is collected by the caller.
    """
    if year is not None:
        return F.lit(year)
    return year_bounds(panel).select("default_year").scalar()


def snapshot(
    panel: DataFrame,
    metric: str,
    year: int | None = None,
    regions: Sequence[str] = (),
    income_groups: Sequence[str] = (),
) -> DataFrame:
    """Rows in scope reporting ``metric`` in ``year`` (default: the panel's default year)."""
    scoped = in_scope(panel, regions, income_groups).where(col(select_metric(metric)).isNotNull())
    return scoped.where(F.col("Year") == _year_or_default(panel, year))


def top_in_year(
    panel: DataFrame,
    metric: str,
    year: int | None,
    regions: Sequence[str] = (),
    income_groups: Sequence[str] = (),
    k: int = 5,
) -> DataFrame:
    """The first ``k`` rows in scope for a year by ``metric`` descending.

    Rows with a null metric rank after all others but can still be picked;
    ties, nulls included, go to the smaller ISO3.  Columns ``rank, ISO3,
    Country, value``.
    """
    m = select_metric(metric)
    scoped = in_scope(panel, regions, income_groups)
    scoped = scoped.where(F.col("Year") == _year_or_default(panel, year))
    ranked = top_k(
        scoped.select("ISO3", "Country", F.col(m).alias("value")),
        [F.col("value").desc_nulls_last(), F.col("ISO3").asc()],
        k,
    )
    return ranked.select(F.col("rank").cast("int"), "ISO3", "Country", "value")


def trends(panel: DataFrame, metric: str, names: DataFrame | Sequence[str] | None) -> DataFrame:
    """Every year of ``metric`` for economies whose Country is among ``names``.

    ``names`` is a list, a one-column DataFrame of names (kept distributed,
    joined as a semi join that Spark broadcasts when it is small) or None for
    every named economy.  Null metric values stay.
    """
    m = select_metric(metric)
    rows = panel.select("Country", "ISO3", "Year", F.col(m).alias("value"))
    if names is None:
        return rows.where(F.col("Country").isNotNull())
    if isinstance(names, DataFrame):
        chosen = names.select(F.col(names.columns[0]).alias("_name")).distinct()
        return rows.join(chosen, F.col("Country") == F.col("_name"), "left_semi")
    return rows.where(F.col("Country").isin(list(names)))


# ---------------------------------------------------------------- jobs


def panel_of(spark: SparkSession, folder: str, stored: DataFrame | None, year: int | None = None) -> DataFrame:
    """The stored panel when there is one, else a panel built from the folder's tables (only ``year`` if given)."""
    return build_panel(spark, folder, year=year) if stored is None else stored


def panel_in_year(spark: SparkSession, folder: str, stored: DataFrame | None, year: int | None) -> tuple[DataFrame, int | None]:
    """A panel for a question about one year, and that year.

    Without a stored panel the default year is found first, from the wide
    extract, so that the panel is then built from that year's column alone.
    """
    if stored is None and year is None:
        last = latest_year(spark, folder).where("year IS NOT NULL")
        found = last.select(default_period(F.col("year")).cast("int")).first()
        year = found[0] if found else None
    return panel_of(spark, folder, stored, year), year


def panel_scope_options(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Region and income-group choices without null or blank values, sorted."""
    panel = panel_of(spark, folder, stored)
    return panel.agg(distinct_labels("Region").alias("regions"), distinct_labels("IncomeGroup").alias("income_groups"))


def default_year(spark: SparkSession, folder: str, cutoff: int = 2020, lag: int = 3, stored: DataFrame | None = None) -> DataFrame:
    """Year bounds of the whole panel and the default year allowing for reporting lag."""
    return year_bounds(panel_of(spark, folder, stored), cutoff, lag)


def scope_country_options(
    spark: SparkSession, folder: str, regions: Sequence[str] = (), income_groups: Sequence[str] = (), stored: DataFrame | None = None
) -> DataFrame:
    """Sorted distinct country names in scope, null last, with their position."""
    names = in_scope(panel_of(spark, folder, stored), regions, income_groups).select("Country").distinct()
    return with_position(names, [F.col("Country").asc_nulls_last()]).select("position", "Country")


def period_snapshot(
    spark: SparkSession,
    folder: str,
    metric: str = "CO2_Total",
    year: int | None = None,
    regions: Sequence[str] = (),
    income_groups: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Panel rows in scope that report the metric in one year."""
    panel, year = panel_in_year(spark, folder, stored, year)
    return snapshot(panel, metric, year, regions, income_groups)


def kpi_summary(
    spark: SparkSession,
    folder: str,
    metric: str = "CO2_Total",
    year: int | None = None,
    regions: Sequence[str] = (),
    income_groups: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Headline figure of a snapshot: total or plain mean, its text and the reporting count.

    ``CO2_Total`` is summed and shown as a whole number with thousands
    separators; ``CO2_PerCapita`` is an unweighted mean over countries shown
    with two decimals.  An empty snapshot gives no row.
    """
    m = select_metric(metric)
    panel, year = panel_in_year(spark, folder, stored, year)
    snap = snapshot(panel, m, year, regions, income_groups)
    reducer = F.sum(m) if m == "CO2_Total" else F.avg(m)
    scope = "Filtered" if (regions or income_groups) else "Global"
    summary = snap.agg(
        F.first("Year").alias("year"), reducer.alias("value"), F.count(F.lit(1)).alias("reporting")
    ).where(F.col("reporting") > 0)
    text = format_metric(F.col("value"), 0, True) if m == "CO2_Total" else format_metric(F.col("value"), 2, False)
    return summary.select(
        F.lit(scope).alias("scope"),
        F.col("year").cast("int"),
        F.lit(m).alias("metric"),
        F.col("value").cast("double"),
        text.alias("value_text"),
        "reporting",
    )


def choropleth_layer(
    spark: SparkSession,
    folder: str,
    metric: str = "CO2_Total",
    year: int | None = None,
    regions: Sequence[str] = (),
    income_groups: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Economy code, name and metric of every reporting country in scope for the map."""
    m = select_metric(metric)
    panel, year = panel_in_year(spark, folder, stored, year)
    snap = snapshot(panel, m, year, regions, income_groups)
    return snap.select("ISO3", "Country", F.col(m).alias("value"))


def top_emitters(
    spark: SparkSession,
    folder: str,
    metric: str = "CO2_Total",
    year: int | None = None,
    regions: Sequence[str] = (),
    income_groups: Sequence[str] = (),
    k: int = 5,
    stored: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` largest countries in scope for a year by the metric: the default comparison set."""
    panel, year = panel_in_year(spark, folder, stored, year)
    return top_in_year(panel, metric, year, regions, income_groups, k)


def top_reporting_ranked(
    spark: SparkSession,
    folder: str,
    metric: str = "CO2_Total",
    year: int | None = None,
    regions: Sequence[str] = (),
    income_groups: Sequence[str] = (),
    k: int = 10,
    stored: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` largest reporting countries with their bar order by ascending total."""
    m = select_metric(metric)
    panel, year = panel_in_year(spark, folder, stored, year)
    snap = snapshot(panel, m, year, regions, income_groups)
    ranked = top_k(
        snap.select("ISO3", "Country", F.col(m).alias("value")),
        [F.col("value").desc(), F.col("ISO3").asc()],
        k,
    )
    with_bars = bar_order(ranked, "Country", "value")
    return with_bars.select(
        F.col("rank").cast("int"), "ISO3", "Country", "value", F.col("bar_position").cast("int")
    )


def entity_trends(
    spark: SparkSession, folder: str, metric: str = "CO2_Total", names: Sequence[str] | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """All years of the metric for the named countries from the unfiltered panel.

    ``names=None`` shows every named economy; an empty list shows none.
    """
    return trends(panel_of(spark, folder, stored), metric, names)


def default_comparison(
    spark: SparkSession,
    folder: str,
    metric: str = "CO2_Total",
    regions: Sequence[str] = (),
    income_groups: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Trends of the five top countries in scope at the panel's default year."""
    panel, year = panel_in_year(spark, folder, stored, None)
    top = top_in_year(panel, metric, year, regions, income_groups, 5).select("Country")
    return trends(panel_of(spark, folder, stored), metric, top)


def panel_smoke_report(spark: SparkSession, folder: str, n: int = 5, stored: DataFrame | None = None) -> DataFrame:
    """First rows in name and year order with the panel's row and column counts."""
    panel = panel_of(spark, folder, stored)
    first = top_k(
        panel,
        [F.col("Country").asc_nulls_last(), F.col("Year").asc(), F.col("ISO3").asc()],
        n,
        "position",
    )
    n_rows = panel.select(F.count(F.lit(1))).scalar()
    return first.select(
        F.col("position").cast("int"),
        *panel.columns,
        n_rows.alias("n_rows"),
        F.lit(len(panel.columns)).cast("int").alias("n_columns"),
    )


def panel_coverage(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Reporting counts per metric for every year of the panel's span, gaps included."""
    panel = panel_of(spark, folder, stored)
    per_year = panel.groupBy("Year").agg(
        F.count("CO2_Total").alias("n_total"), F.count("CO2_PerCapita").alias("n_per_capita")
    )
    span = panel.agg(F.min("Year").alias("lo"), F.max("Year").alias("hi")).where(F.col("hi").isNotNull())
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("Year"))
    return years.join(per_year, "Year", "left").select(
        F.col("Year").cast("int"),
        F.coalesce("n_total", F.lit(0)).cast("long").alias("n_total"),
        F.coalesce("n_per_capita", F.lit(0)).cast("long").alias("n_per_capita"),
        F.col("n_total").isNotNull().alias("has_rows"),
    )


def _group_year_summary(panel: DataFrame, group: str) -> DataFrame:
    return panel.groupBy(group, "Year").agg(
        F.sum("CO2_Total").alias("total"),
        F.avg("CO2_PerCapita").alias("mean_per_capita"),
        F.count("CO2_Total").alias("n_total"),
        F.count("CO2_PerCapita").alias("n_per_capita"),
    )


def region_year_totals(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Per region and year: total, unweighted mean per capita and reporting counts."""
    return _group_year_summary(panel_of(spark, folder, stored), "Region")


def income_group_year_summary(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Per income group and year: total, unweighted mean per capita and reporting counts."""
    return _group_year_summary(panel_of(spark, folder, stored), "IncomeGroup")


def region_share_of_total(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Each region's share of the year's summed total emissions."""
    rows = panel_of(spark, folder, stored).where(F.col("CO2_Total").isNotNull())
    totals = rows.groupBy("Region", "Year").agg(F.sum("CO2_Total").alias("total"))
    year_sum = F.sum("total").over(Window.partitionBy("Year"))
    return totals.select(
        "Region", "Year", "total", F.when(year_sum != 0, F.col("total") / year_sum).alias("share")
    )


def panel_yoy_change(spark: SparkSession, folder: str, metric: str = "CO2_Total", stored: DataFrame | None = None) -> DataFrame:
    """Change of the metric against the same economy's value one year earlier."""
    m = select_metric(metric)
    panel = panel_of(spark, folder, stored)
    prev = F.max(m).over(Window.partitionBy("ISO3").orderBy("Year").rangeBetween(-1, -1))
    out = panel.select("ISO3", "Year", F.col(m).alias("value"), prev.alias("previous"))
    change = F.col("value") - F.col("previous")
    return out.select(
        "ISO3",
        "Year",
        "value",
        "previous",
        change.alias("change"),
        F.when(F.col("previous") != 0, change / F.col("previous")).alias("pct_change"),
    )


def panel_rank_by_year(
    spark: SparkSession, folder: str, metric: str = "CO2_Total", stored: DataFrame | None = None
) -> DataFrame:
    """Rank of every reporting country within its year; ties share a rank.

    A year with many countries is ranked in several tasks.
    """
    m = select_metric(metric)
    rows = panel_of(spark, folder, stored).where(F.col(m).isNotNull()).select("Year", "ISO3", F.col(m).alias("value"))
    largest_first = [F.col("value").desc()]
    split = split_groups(rows, "Year", largest_first, F.lit(1))
    rank = F.col(BEFORE) + F.rank().over(within_part("Year", largest_first))
    return split.select("Year", "ISO3", "value", rank.cast("int").alias("rank"), F.col(WHOLE).alias("n"))


def panel_missing_years(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """First and last year of each economy and how many years between lack a row."""
    per = panel_of(spark, folder, stored).groupBy("ISO3").agg(
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"), F.count(F.lit(1)).alias("n_years")
    )
    return per.withColumn(
        "missing", (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("long")
    )


def cumulative_emissions(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Running total of emissions of each economy over its years."""
    w = Window.partitionBy("ISO3").orderBy("Year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel_of(spark, folder, stored).select(
        "ISO3", "Year", "CO2_Total", F.sum("CO2_Total").over(w).alias("cumulative")
    )


def latest_reported_values(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Most recent year reporting each metric per economy, with that value."""
    panel = panel_of(spark, folder, stored)

    def latest(m: str):
        year = F.when(F.col(m).isNotNull(), F.col("Year"))
        return F.max(year), F.max_by(F.col(m), year)

    ty, tv = latest("CO2_Total")
    py, pv = latest("CO2_PerCapita")
    return panel.groupBy("ISO3").agg(
        F.max("Country").alias("Country"),
        ty.alias("total_year"),
        tv.alias("total"),
        py.alias("per_capita_year"),
        pv.alias("per_capita"),
    )


def emission_trend_slope(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Least-squares line of total emissions on year per economy (two years at least)."""
    rows = panel_of(spark, folder, stored).where(F.col("CO2_Total").isNotNull())
    y, x = F.col("CO2_Total"), F.col("Year").cast("double")
    fit = rows.groupBy("ISO3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )
    return fit.where(F.col("first_year") < F.col("last_year"))


def approx_metric_quantiles(
    spark: SparkSession, folder: str, metric: str = "CO2_PerCapita", accuracy: int = 10000, stored: DataFrame | None = None
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the metric across countries per year.

    ``percentile_approx`` keeps a mergeable sketch per year (partial
    aggregation before the shuffle); its rank error is at most
    ``n / accuracy``.
    """
    m = select_metric(metric)
    rows = panel_of(spark, folder, stored).where(F.col(m).isNotNull())
    q = F.percentile_approx(m, [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("Year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "Year", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


ROLLUP_LEVELS = {0: "region_income", 1: "region", 2: "income", 3: "all"}


def region_income_rollup(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Per year: totals by region and income group, by region, by income group and overall.

    One grouping-sets aggregate (each row is expanded once per level before
    the partial aggregation).  ``level`` tells the levels apart, so a null
    Region of unknown economies is not confused with the all-regions total.
    """
    rows = panel_of(spark, folder, stored)
    sets = [["Year", "Region", "IncomeGroup"], ["Year", "Region"], ["Year", "IncomeGroup"], ["Year"]]
    level = F.grouping_id("Year", "Region", "IncomeGroup")
    names = F.create_map(*[x for k, v in ROLLUP_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    agg = rows.groupingSets(sets, "Year", "Region", "IncomeGroup").agg(
        level.alias("_level"),
        F.sum("CO2_Total").alias("total"),
        F.avg("CO2_PerCapita").alias("mean_per_capita"),
        F.count("CO2_Total").alias("n_total"),
        F.count("CO2_PerCapita").alias("n_per_capita"),
    )
    return agg.select(
        "Year", names[F.col("_level")].alias("level"), "Region", "IncomeGroup",
        "total", "mean_per_capita", "n_total", "n_per_capita",
    )


# ------------------------------------------------- reference SQL (DuckDB)

_PANEL = f"({INDICATOR_PANEL_SQL})"

PANEL_SCOPE_OPTIONS_SQL = f"""
SELECT list_sort(list_distinct(list(Region) FILTER (WHERE Region IS NOT NULL AND Region <> ''))) AS regions,
       list_sort(list_distinct(list(IncomeGroup) FILTER (WHERE IncomeGroup IS NOT NULL AND IncomeGroup <> ''))) AS income_groups
FROM {_PANEL}
"""

DEFAULT_YEAR_SQL = f"""
SELECT MIN(Year) AS min_year, MAX(Year) AS max_year,
       CAST(CASE WHEN MAX(Year) > 2020 THEN MAX(Year) - 3 ELSE MAX(Year) END AS INTEGER) AS default_year
FROM {_PANEL} HAVING COUNT(*) > 0
"""

_DEFAULT_YEAR = f"(SELECT default_year FROM ({DEFAULT_YEAR_SQL}))"

SCOPE_COUNTRY_OPTIONS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Country NULLS LAST) AS INTEGER) AS position, Country
FROM (SELECT DISTINCT Country FROM {_PANEL})
"""

PERIOD_SNAPSHOT_SQL = f"""
SELECT * FROM {_PANEL} WHERE Year = {_DEFAULT_YEAR} AND CO2_Total IS NOT NULL
"""

KPI_SUMMARY_SQL = f"""
SELECT 'Global' AS scope, CAST(MIN(Year) AS INTEGER) AS year, 'CO2_Total' AS metric,
       SUM(CO2_Total) AS value, format('{{:,.0f}}', SUM(CO2_Total)) AS value_text, COUNT(*) AS reporting
FROM ({PERIOD_SNAPSHOT_SQL}) HAVING COUNT(*) > 0
"""

CHOROPLETH_LAYER_SQL = f"""
SELECT ISO3, Country, CO2_Total AS value FROM ({PERIOD_SNAPSHOT_SQL})
"""

TOP_EMITTERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CO2_Total DESC NULLS LAST, ISO3) AS INTEGER) AS rank,
       ISO3, Country, CO2_Total AS value
FROM {_PANEL} WHERE Year = {_DEFAULT_YEAR}
ORDER BY CO2_Total DESC NULLS LAST, ISO3 LIMIT 5
"""

TOP_REPORTING_RANKED_SQL = f"""
WITH top AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY CO2_Total DESC, ISO3) AS INTEGER) AS rank,
         ISO3, Country, CO2_Total AS value
  FROM ({PERIOD_SNAPSHOT_SQL}) ORDER BY CO2_Total DESC, ISO3 LIMIT 10
), bars AS (
  SELECT Country, CAST(ROW_NUMBER() OVER (ORDER BY SUM(value), Country NULLS LAST) AS INTEGER) AS bar_position
  FROM top GROUP BY Country
)
SELECT t.rank, t.ISO3, t.Country, t.value, b.bar_position
FROM top t JOIN bars b ON t.Country IS NOT DISTINCT FROM b.Country
"""

ENTITY_TRENDS_SQL = f"""
SELECT Country, ISO3, Year, CO2_Total AS value FROM {_PANEL} WHERE Country IS NOT NULL
"""

DEFAULT_COMPARISON_SQL = f"""
SELECT Country, ISO3, Year, CO2_Total AS value FROM {_PANEL}
WHERE Country IN (SELECT Country FROM ({TOP_EMITTERS_SQL}))
"""

PANEL_SMOKE_REPORT_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Country NULLS LAST, Year, ISO3) AS INTEGER) AS position, p.*,
       (SELECT COUNT(*) FROM {_PANEL}) AS n_rows, 7 AS n_columns
FROM {_PANEL} p ORDER BY Country NULLS LAST, Year, ISO3 LIMIT 5
"""

PANEL_COVERAGE_SQL = f"""
WITH p AS (SELECT * FROM {_PANEL}),
years AS (SELECT CAST(range AS INTEGER) AS Year FROM range((SELECT MIN(Year) FROM p), (SELECT MAX(Year) FROM p) + 1))
SELECT y.Year, COUNT(p.CO2_Total) AS n_total, COUNT(p.CO2_PerCapita) AS n_per_capita, COUNT(p.ISO3) > 0 AS has_rows
FROM years y LEFT JOIN p ON p.Year = y.Year GROUP BY y.Year
"""

REGION_YEAR_TOTALS_SQL = f"""
SELECT Region, Year, SUM(CO2_Total) AS total, AVG(CO2_PerCapita) AS mean_per_capita,
       COUNT(CO2_Total) AS n_total, COUNT(CO2_PerCapita) AS n_per_capita
FROM {_PANEL} GROUP BY 1, 2
"""

INCOME_GROUP_YEAR_SUMMARY_SQL = f"""
SELECT IncomeGroup, Year, SUM(CO2_Total) AS total, AVG(CO2_PerCapita) AS mean_per_capita,
       COUNT(CO2_Total) AS n_total, COUNT(CO2_PerCapita) AS n_per_capita
FROM {_PANEL} GROUP BY 1, 2
"""

REGION_SHARE_OF_TOTAL_SQL = f"""
SELECT Region, Year, SUM(CO2_Total) AS total,
       CASE WHEN SUM(SUM(CO2_Total)) OVER (PARTITION BY Year) = 0 THEN NULL
            ELSE SUM(CO2_Total) / SUM(SUM(CO2_Total)) OVER (PARTITION BY Year) END AS share
FROM {_PANEL} WHERE CO2_Total IS NOT NULL GROUP BY 1, 2
"""

PANEL_YOY_CHANGE_SQL = f"""
WITH p AS (SELECT * FROM {_PANEL})
SELECT a.ISO3, a.Year, a.CO2_Total AS value, b.CO2_Total AS previous,
       a.CO2_Total - b.CO2_Total AS change,
       CASE WHEN b.CO2_Total = 0 THEN NULL ELSE (a.CO2_Total - b.CO2_Total) / b.CO2_Total END AS pct_change
FROM p a LEFT JOIN p b ON a.ISO3 = b.ISO3 AND b.Year = a.Year - 1
"""

PANEL_RANK_BY_YEAR_SQL = f"""
SELECT Year, ISO3, CO2_Total AS value,
       CAST(RANK() OVER (PARTITION BY Year ORDER BY CO2_Total DESC) AS INTEGER) AS rank,
       COUNT(*) OVER (PARTITION BY Year) AS n
FROM {_PANEL} WHERE CO2_Total IS NOT NULL
"""

PANEL_MISSING_YEARS_SQL = f"""
SELECT ISO3, MIN(Year) AS first_year, MAX(Year) AS last_year, COUNT(*) AS n_years,
       CAST(MAX(Year) - MIN(Year) + 1 - COUNT(*) AS BIGINT) AS missing
FROM {_PANEL} GROUP BY ISO3
"""

CUMULATIVE_EMISSIONS_SQL = f"""
SELECT ISO3, Year, CO2_Total,
       SUM(CO2_Total) OVER (PARTITION BY ISO3 ORDER BY Year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM {_PANEL}
"""

LATEST_REPORTED_VALUES_SQL = f"""
SELECT ISO3, MAX(Country) AS Country,
       MAX(Year) FILTER (WHERE CO2_Total IS NOT NULL) AS total_year,
       arg_max(CO2_Total, Year) FILTER (WHERE CO2_Total IS NOT NULL) AS total,
       MAX(Year) FILTER (WHERE CO2_PerCapita IS NOT NULL) AS per_capita_year,
       arg_max(CO2_PerCapita, Year) FILTER (WHERE CO2_PerCapita IS NOT NULL) AS per_capita
FROM {_PANEL} GROUP BY ISO3
"""

EMISSION_TREND_SLOPE_SQL = f"""
SELECT ISO3, COUNT(*) AS n, MIN(Year) AS first_year, MAX(Year) AS last_year,
       regr_slope(CO2_Total, Year) AS slope, regr_intercept(CO2_Total, Year) AS intercept
FROM {_PANEL} WHERE CO2_Total IS NOT NULL GROUP BY ISO3 HAVING MIN(Year) < MAX(Year)
"""

REGION_INCOME_ROLLUP_SQL = f"""
SELECT Year,
       CASE GROUPING(Region, IncomeGroup) WHEN 0 THEN 'region_income' WHEN 1 THEN 'region'
            WHEN 2 THEN 'income' ELSE 'all' END AS level,
       Region, IncomeGroup, SUM(CO2_Total) AS total, AVG(CO2_PerCapita) AS mean_per_capita,
       COUNT(CO2_Total) AS n_total, COUNT(CO2_PerCapita) AS n_per_capita
FROM {_PANEL}
GROUP BY GROUPING SETS ((Year, Region, IncomeGroup), (Year, Region), (Year, IncomeGroup), (Year))
"""
