"""Case-count jobs: tidy the wide case table and answer the case dashboard.

The wide table has ids at positions 1-4 (``country, iso2, iso3, year``) and
one count column per case type, sex and age band from position 5 on, named
``new_<type>_<sex><age>`` or ``newrel_<sex><age>``.

Every aggregate question starts from :func:`country_year_sums`: one partial
aggregate per ``(country, year)`` over the wide rows, unpivoted only after
that.  Whatever the number of returns, the aggregate collapses them
map-side to one row per country and year before anything is shuffled, so a
country holding a large share of the rows costs no more than any other, and
the unpivot multiplies only those few rows by the number of measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.names import col, quote
from panelkit.functions.text import decode_measure_sql
from panelkit.operators.enrich import join_top_groups
from panelkit.operators.ordering import with_position
from panelkit.operators.reshape import melt_decoded
from panelkit.operators.sketches import heavy_hitters
from panelkit.operators.summarize import stacked_bands, top_k, top_k_per_group
from panelkit.sources.tables import read_table

CASE_TABLE = "case_wide"
COUNTRY, YEAR = "country", "year"


def load_cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CASE_TABLE)


def _positions(wide: DataFrame) -> tuple[str, str, list[str]]:
    """Country and year ids (positions 1 and 4) and the measures (5 on)."""
    names = wide.columns
    return names[0], names[3], names[4:]


def tidy(wide: DataFrame) -> DataFrame:
    """One row per non-null count cell of a row with country and year.

    Columns ``country, year, cases, type, sex, age``.  Nothing is
    deduplicated and the country is kept verbatim.  Rows without country or
    year are filtered in the scan; the measure names are decoded once, at
    planning time.
    """
    country, year, measures = _positions(wide)
    kept = wide.where(col(country).isNotNull() & col(year).isNotNull())
    long = melt_decoded(kept, [country, year], measures, decode_measure_sql, "cases", "cases IS NOT NULL")
    return long.select(
        col(country).alias("country"),
        col(year).cast("int").alias("year"),
        F.col("cases").cast("long").alias("cases"),
        "type",
        "sex",
        "age",
    )


def country_year_sums(wide: DataFrame) -> DataFrame:
    """One row per country and year with rows: each measure's sum, plus totals.

    Columns ``country, year``, one column per measure (the sum of its
    non-null cells, null when all are null), ``cases`` (all measures) and
    ``rows`` (non-null cells, that is tidy rows).  Pairs without any
    non-null cell are dropped, as they have no tidy row.
    """
    country, year, measures = _positions(wide)
    kept = wide.where(col(country).isNotNull() & col(year).isNotNull())
    n_cells = " + ".join(f"count({quote(m)})" for m in measures)
    per_key = kept.groupBy(col(country).alias("country"), col(year).cast("int").alias("year")).agg(
        *[F.expr(f"sum({quote(m)}) AS {quote(m)}") for m in measures],
        F.expr(f"CAST({n_cells} AS BIGINT) AS rows"),
    )
    cases = " + ".join(f"coalesce({quote(m)}, 0)" for m in measures)
    return per_key.where("rows > 0").selectExpr("*", f"CAST({cases} AS BIGINT) AS cases")


def cell_totals(wide: DataFrame) -> DataFrame:
    """Case sum per country, year and decoded measure present in the tidy rows.

    Columns ``country, year, type, sex, age, cases``.  Equal to grouping
    :func:`tidy` by those keys, but aggregated before the unpivot.
    """
    _, _, measures = _positions(wide)
    per_key = country_year_sums(wide)
    long = melt_decoded(per_key, ["country", "year"], measures, decode_measure_sql, "cases", "cases IS NOT NULL")
    return long.select("country", "year", "type", "sex", "age", F.col("cases").cast("long").alias("cases"))


def country_year_totals(wide: DataFrame) -> DataFrame:
    """Yearly case total per country present in the tidy rows."""
    return country_year_sums(wide).select("country", "year", "cases")


def top_breakdown(wide: DataFrame, k: int = 4) -> DataFrame:
    """Year and sex totals of the ``k`` countries with the most cases overall.

    Columns ``country, year, sex, agg_sum, cases`` where ``cases`` is the
    country's all-years total.  Ties at the cut go to the smaller country by
    code point.  The country totals are derived from the same year-sex
    aggregate, and the ``k``-row ranking is broadcast back onto it.
    """
    by_sex = cell_totals(wide).groupBy("country", "year", "sex").agg(F.sum("cases").alias("agg_sum"))
    totals = by_sex.groupBy("country").agg(F.sum("agg_sum").alias("cases"))
    top = totals.orderBy(F.col("cases").desc(), F.col("country").asc()).limit(k)
    return join_top_groups(by_sex, top, "country").select("country", "year", "sex", "agg_sum", "cases")


def narrow_breakdown(
    breakdown: DataFrame,
    countries: Sequence[str] | None = None,
    sexes: Sequence[str] | None = None,
    year_from: int = 1995,
    year_to: int = 2015,
) -> DataFrame:
    """Keep breakdown rows in the chosen countries, sexes and inclusive years.

    ``None`` means every value; an empty list keeps nothing.  The ranking is
    not redone, so leaving out a country never brings in the next one.
    """
    out = breakdown
    if countries is not None:
        out = out.where(F.col("country").isin(list(countries)))
    if sexes is not None:
        out = out.where(F.col("sex").isin(list(sexes)))
    return out.where(F.col("year").between(year_from, year_to))


# ---------------------------------------------------------------- jobs


def tidy_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Wide case counts to one row per country, year and decoded measure."""
    return tidy(load_cases(spark, folder))


def top_group_breakdown(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Yearly totals by sex for the countries with the most cases over all years."""
    return top_breakdown(load_cases(spark, folder), k)


def filtered_breakdown(
    spark: SparkSession,
    folder: str,
    countries: Sequence[str] | None = None,
    sexes: Sequence[str] | None = None,
    year_from: int = 1995,
    year_to: int = 2015,
) -> DataFrame:
    """The top-country breakdown narrowed to chosen countries, sexes and years."""
    return narrow_breakdown(top_group_breakdown(spark, folder), countries, sexes, year_from, year_to)


def case_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Choices offered for the breakdown: sorted countries and sexes, first and last year."""
    return top_group_breakdown(spark, folder).agg(
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.sort_array(F.collect_set("sex")).alias("sexes"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
    )


def case_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of the filtered breakdown in country, year and sex order."""
    order = [F.col("country").asc(), F.col("year").asc(), F.col("sex").asc()]
    ranked = top_k(filtered_breakdown(spark, folder), order, n, "position")
    return ranked.select("position", "country", "year", "sex", "agg_sum", "cases")


def stacked_case_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Lower and upper band of each sex in the stacked yearly chart per country."""
    bands = stacked_bands(filtered_breakdown(spark, folder), ["country", "year"], "sex", "agg_sum")
    return bands.select("country", "year", "sex", "agg_sum", "lower", "upper")


def country_case_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-years case total and tidy row count of every country, ranked."""
    totals = country_year_sums(load_cases(spark, folder)).groupBy("country").agg(
        F.sum("cases").alias("cases"), F.sum("rows").alias("rows")
    )
    ranked = with_position(totals, [F.col("cases").desc(), F.col("country").asc()], "rank")
    return ranked.select("country", "cases", "rows", "rank")


def case_breakdown_by_type_age(spark: SparkSession, folder: str) -> DataFrame:
    """Case totals and contributing countries per year, type, sex and age band."""
    cells = cell_totals(load_cases(spark, folder))
    # cell_totals has one row per country within each (year, type, sex, age)
    return cells.groupBy("year", "type", "sex", "age").agg(
        F.sum("cases").alias("cases"), F.count(F.lit(1)).alias("countries")
    )


def top_countries_per_year(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """For each year, the ``k`` countries with the most cases that year."""
    totals = country_year_totals(load_cases(spark, folder))
    top = top_k_per_group(totals, ["year"], [F.col("cases").desc(), F.col("country").asc()], k)
    return top.select("year", "rank", "country", "cases")


def case_sex_share(spark: SparkSession, folder: str) -> DataFrame:
    """Cases of each sex and the female share per country and year."""
    cells = cell_totals(load_cases(spark, folder))
    shares = cells.groupBy("country", "year").agg(
        F.coalesce(F.sum(F.when(F.col("sex") == "f", F.col("cases"))), F.lit(0)).alias("female"),
        F.coalesce(F.sum(F.when(F.col("sex") == "m", F.col("cases"))), F.lit(0)).alias("male"),
    )
    both = F.col("female") + F.col("male")
    return shares.withColumn(
        "share_female", F.when(both != 0, F.col("female") / both)
    )


def case_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's yearly total against the total of the year before."""
    totals = country_year_totals(load_cases(spark, folder))
    w = Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    prev = F.sum("cases").over(w)
    return totals.select(
        "country", "year", "cases", prev.alias("previous")
    ).withColumn("change", F.col("cases") - F.col("previous"))


def case_rolling_mean_3yr(spark: SparkSession, folder: str, span: int = 3) -> DataFrame:
    """Mean of each country's yearly totals over the present years of a trailing span."""
    totals = country_year_totals(load_cases(spark, folder))
    w = Window.partitionBy("country").orderBy("year").rangeBetween(-(span - 1), 0)
    return totals.select(
        "country",
        "year",
        "cases",
        F.avg("cases").over(w).alias("rolling_mean"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_years"),
    )


def case_age_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per country, year, sex and age band with the band's share of the country-year.

    The data behind a population pyramid; types are summed.  The share
    window covers one country and year, at most one row per sex and band.
    """
    cells = cell_totals(load_cases(spark, folder))
    bands = cells.groupBy("country", "year", "sex", "age").agg(F.sum("cases").alias("cases"))
    total = F.sum("cases").over(Window.partitionBy("country", "year"))
    return bands.select(
        "country", "year", "sex", "age", "cases", F.when(total != 0, F.col("cases") / total).alias("share")
    )


def approx_top_case_countries(
    spark: SparkSession, folder: str, share: float = 0.05, error: float = 0.01
) -> DataFrame:
    """Countries carrying at least ``share`` of all cases, found with bounded memory.

    Rows follow the tidy rules (country and year present, at least one
    count); each task keeps a weighted Misra-Gries summary of the rows'
    case totals and the summaries are merged.  No country with less than
    ``share - error`` of all cases is returned.
    """
    wide = load_cases(spark, folder)
    country, year, measures = _positions(wide)
    quoted = [quote(m) for m in measures]
    total = " + ".join(f"coalesce({q}, 0)" for q in quoted)
    rows = wide.where(col(country).isNotNull() & col(year).isNotNull()).where(
        f"coalesce({', '.join(quoted)}) IS NOT NULL"
    ).selectExpr(f"{quote(country)} AS country", f"CAST({total} AS BIGINT) AS cases")
    found = heavy_hitters(rows, "country", ["cases"], share, error)
    return found.select(
        "country",
        F.col("estimate").cast("long").alias("approx_cases"),
        F.try_divide("estimate", "total").alias("share"),
    )


# ------------------------------------------------- reference SQL (DuckDB)

# Tidy rows over the wide table; the other statements build on it.
TIDY_CASES_SQL = """
WITH u AS (
  UNPIVOT (SELECT * EXCLUDE (iso2, iso3) FROM case_wide
           WHERE country IS NOT NULL AND year IS NOT NULL)
  ON COLUMNS(* EXCLUDE (country, year)) INTO NAME key VALUE cases
), k AS (
  SELECT country, year, cases,
         regexp_replace(replace(key, 'newrel', 'new_rel'), '^\\s+|\\s+$', '', 'g') AS key
  FROM u
)
SELECT country, CAST(year AS INTEGER) AS year, CAST(cases AS BIGINT) AS cases,
       split_part(key, '_', 2) AS type,
       substr(split_part(key, '_', 3), 1, 1) AS sex,
       substr(split_part(key, '_', 3), 2) AS age
FROM k
"""

TOP_GROUP_BREAKDOWN_SQL = f"""
WITH t AS ({TIDY_CASES_SQL}),
by_sex AS (SELECT country, year, sex, SUM(cases) AS agg_sum FROM t GROUP BY 1, 2, 3),
totals AS (SELECT country, SUM(agg_sum) AS cases FROM by_sex GROUP BY 1),
top AS (SELECT * FROM totals ORDER BY cases DESC, country LIMIT 4)
SELECT b.country, b.year, b.sex, CAST(b.agg_sum AS BIGINT) AS agg_sum, CAST(top.cases AS BIGINT) AS cases
FROM by_sex b JOIN top USING (country)
"""

FILTERED_BREAKDOWN_SQL = f"""
SELECT * FROM ({TOP_GROUP_BREAKDOWN_SQL}) WHERE year BETWEEN 1995 AND 2015
"""

CASE_FILTER_OPTIONS_SQL = f"""
SELECT list_sort(list_distinct(list(country))) AS countries,
       list_sort(list_distinct(list(sex))) AS sexes,
       MIN(year) AS year_min, MAX(year) AS year_max
FROM ({TOP_GROUP_BREAKDOWN_SQL})
"""

CASE_PREVIEW_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY country, year, sex) AS INTEGER) AS position, *
FROM ({FILTERED_BREAKDOWN_SQL}) ORDER BY country, year, sex LIMIT 20
"""

STACKED_CASE_BANDS_SQL = f"""
SELECT country, year, sex, agg_sum,
       CAST(SUM(agg_sum) OVER w - agg_sum AS BIGINT) AS lower,
       CAST(SUM(agg_sum) OVER w AS BIGINT) AS upper
FROM ({FILTERED_BREAKDOWN_SQL})
WINDOW w AS (PARTITION BY country, year ORDER BY sex ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COUNTRY_CASE_TOTALS_SQL = f"""
SELECT country, CAST(SUM(cases) AS BIGINT) AS cases, COUNT(*) AS rows,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(cases) DESC, country) AS INTEGER) AS rank
FROM ({TIDY_CASES_SQL}) GROUP BY country
"""

CASE_BREAKDOWN_BY_TYPE_AGE_SQL = f"""
SELECT year, type, sex, age, CAST(SUM(cases) AS BIGINT) AS cases, COUNT(DISTINCT country) AS countries
FROM ({TIDY_CASES_SQL}) GROUP BY 1, 2, 3, 4
"""

_COUNTRY_YEAR_SQL = f"""
SELECT country, year, CAST(SUM(cases) AS BIGINT) AS cases FROM ({TIDY_CASES_SQL}) GROUP BY 1, 2
"""

TOP_COUNTRIES_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, country, cases FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY cases DESC, country) AS rank
  FROM ({_COUNTRY_YEAR_SQL})) WHERE rank <= 4
"""

CASE_SEX_SHARE_SQL = f"""
SELECT country, year,
       CAST(COALESCE(SUM(cases) FILTER (WHERE sex = 'f'), 0) AS BIGINT) AS female,
       CAST(COALESCE(SUM(cases) FILTER (WHERE sex = 'm'), 0) AS BIGINT) AS male,
       CASE WHEN COALESCE(SUM(cases) FILTER (WHERE sex IN ('f', 'm')), 0) = 0 THEN NULL
            ELSE COALESCE(SUM(cases) FILTER (WHERE sex = 'f'), 0)
                 / COALESCE(SUM(cases) FILTER (WHERE sex IN ('f', 'm')), 0) END AS share_female
FROM ({TIDY_CASES_SQL}) GROUP BY 1, 2
"""

CASE_YOY_CHANGE_SQL = f"""
SELECT a.country, a.year, a.cases, b.cases AS previous, a.cases - b.cases AS change
FROM ({_COUNTRY_YEAR_SQL}) a LEFT JOIN ({_COUNTRY_YEAR_SQL}) b
  ON a.country = b.country AND b.year = a.year - 1
"""

CASE_ROLLING_MEAN_3YR_SQL = f"""
SELECT a.country, a.year, a.cases, AVG(b.cases) AS rolling_mean, CAST(COUNT(*) AS INTEGER) AS n_years
FROM ({_COUNTRY_YEAR_SQL}) a JOIN ({_COUNTRY_YEAR_SQL}) b
  ON a.country = b.country AND b.year BETWEEN a.year - 2 AND a.year
GROUP BY 1, 2, 3
"""


# Country totals only, as kept by the streaming job.
COUNTRY_CASE_TOTALS_CASES_SQL = f"""
SELECT country, cases FROM ({COUNTRY_CASE_TOTALS_SQL})
"""

CASE_AGE_PYRAMID_SQL = f"""
SELECT country, year, sex, age, CAST(SUM(cases) AS BIGINT) AS cases,
       CASE WHEN SUM(SUM(cases)) OVER (PARTITION BY country, year) = 0 THEN NULL
            ELSE SUM(cases) / SUM(SUM(cases)) OVER (PARTITION BY country, year) END AS share
FROM ({TIDY_CASES_SQL}) GROUP BY 1, 2, 3, 4
"""
