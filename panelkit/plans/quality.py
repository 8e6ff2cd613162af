"""Checks of the landed tables that the case and panel jobs depend on.

Each check is one distributed aggregate (plus a lookup where a dimension is
involved); per-row tests over many columns are written as one SQL
expression so that wide tables stay cheap to plan.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.names import quote
from panelkit.functions.text import sql_literal
from panelkit.operators.ordering import with_position
from panelkit.operators.repeats import repeated_rows
from panelkit.plans.cases import load_cases
from panelkit.plans.indicators import (
    DECODED_DIMENSION_SQL,
    decoded_dimension,
    load_extract,
    year_columns,
    year_of_label_sql,
)
from panelkit.sources import schemas
from panelkit.sources.tables import read_table

# ---------------------------------------------------------------- case table


def case_duplicate_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the wide case table occurring more than once, equal in every column."""
    copies = repeated_rows(load_cases(spark, folder))
    return copies.select("country", "iso3", F.col("year").cast("int"), "copies")


def case_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside by the case ingest: no country, no year, or neither.

    ``n_values`` counts the row's non-null count cells, the counts lost.
    """
    wide = load_cases(spark, folder)
    measures = wide.columns[4:]
    n_values = " + ".join(f"CASE WHEN {quote(m)} IS NULL THEN 0 ELSE 1 END" for m in measures)
    reason = (
        "CASE WHEN country IS NULL AND year IS NULL THEN 'no_country_no_year' "
        "WHEN country IS NULL THEN 'no_country' ELSE 'no_year' END"
    )
    return wide.where("country IS NULL OR year IS NULL").selectExpr(
        f"{reason} AS reason", "country", "iso3", "CAST(year AS INT) AS year", f"CAST({n_values} AS INT) AS n_values"
    )


@F.pandas_udf(T.StringType())
def _normalised_name(names: pd.Series) -> pd.Series:
    # NFC, then white space stripped at both ends (case kept)
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings that become one name after Unicode NFC and trimming white space.

    The distinct spellings are counted first, so the normalisation (a
    vectorised pandas UDF, as Spark has no Unicode normal form function)
    runs once per spelling, not once per row.
    """
    spellings = (
        load_cases(spark, folder)
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = spellings.withColumn("name", _normalised_name("country"))
    groups = named.groupBy("name").agg(
        F.sort_array(F.collect_list("country")).alias("variants"), F.sum("n").alias("rows")
    )
    return groups.where(F.size("variants") >= 2).select("name", "variants", "rows")


# ---------------------------------------------------------------- extract


def _valid(c: str) -> str:
    return f"({quote(c)} IS NOT NULL AND NOT isnan({quote(c)}))"


def extract_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(economy, series) pairs with several rows, and whether the copies agree.

    Rows are compared on every year column with null equal to null and NaN
    equal to NaN (Spark's grouping semantics).  Pairs with several rows are
    found by a count per pair first (a small shuffle); only their rows are
    then grouped on all columns into versions and rolled up per pair.
    """
    ext = load_extract(spark, folder)
    keys = ext.groupBy("economy", "series").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    repeated = ext.join(keys.select("economy", "series"), ["economy", "series"], "left_semi")
    versions = repeated.groupBy(*[F.col(quote(c)) for c in ext.columns]).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("economy", "series").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("distinct_versions")
    )
    return per_key.where("n_rows >= 2").select(
        "economy", "series", "n_rows", (F.col("distinct_versions") == 1).alias("identical"), "distinct_versions"
    )


def nan_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, how many year cells hold NaN, null or a value."""
    ext = load_extract(spark, folder)
    years = year_columns(ext)
    n_nan = " + ".join(f"CASE WHEN isnan({quote(c)}) THEN 1 ELSE 0 END" for c in years)
    n_null = " + ".join(f"CASE WHEN {quote(c)} IS NULL THEN 1 ELSE 0 END" for c in years)
    per_row = ext.selectExpr("series", f"{n_nan} AS nan_cells", f"{n_null} AS null_cells")
    return per_row.groupBy("series").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("nan_cells").cast("long").alias("n_nan"),
        F.sum("null_cells").cast("long").alias("n_null"),
        (F.count(F.lit(1)) * len(years) - F.sum("nan_cells") - F.sum("null_cells")).cast("long").alias("n_values"),
    )


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: rows, distinct economies, valued cells and the years they span."""
    ext = load_extract(spark, folder)
    years = year_columns(ext)
    n_values = " + ".join(f"CASE WHEN {_valid(c)} THEN 1 ELSE 0 END" for c in years)
    year_when = ", ".join(f"CASE WHEN {_valid(c)} THEN {year_of_label_sql(c)} END" for c in years)
    per_row = ext.selectExpr(
        "series",
        "economy",
        f"{n_values} AS n_values",
        f"least({year_when}) AS first_year",
        f"greatest({year_when}) AS last_year",
    )
    return per_row.groupBy("series").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("economy").alias("n_economies"),
        F.sum("n_values").cast("long").alias("n_values"),
        F.min("first_year").cast("int").alias("first_year"),
        F.max("last_year").cast("int").alias("last_year"),
    )


def unmatched_economies(spark: SparkSession, folder: str) -> DataFrame:
    """Economy codes of the emission series that the economy dimension does not know."""
    ext = load_extract(spark, folder, list(schemas.CO2_SERIES))
    years = year_columns(ext)
    n_values = " + ".join(f"CASE WHEN {_valid(c)} THEN 1 ELSE 0 END" for c in years)
    ids = read_table(spark, folder, "economy_meta", schemas.ECONOMY_META).select(F.col("id"))
    unknown = ext.join(ids, ext["economy"] == ids["id"], "left_anti")
    return unknown.selectExpr("economy", f"{n_values} AS cells").groupBy("economy").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("cells").cast("long").alias("n_values")
    )


# ---------------------------------------------------------------- dimension


def decode_economy_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Real economies with name and decoded region and income group."""
    dim = decoded_dimension(spark, folder)
    return dim.where(~F.coalesce(F.col("aggregate"), F.lit(False))).select(
        F.col("id").alias("ISO3"), F.col("name").alias("Country"), "Region", "IncomeGroup"
    )


def income_region_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Countries of the decoded dimension per region and income group."""
    return decode_economy_dim(spark, folder).groupBy("Region", "IncomeGroup").agg(
        F.count(F.lit(1)).alias("n_economies"), F.countDistinct("Country").alias("n_names")
    )


ECONOMY_CHECKS = [
    "repeated_id",
    "null_aggregate",
    "blank_region",
    "unlabelled_region",
    "unlabelled_income",
    "repeated_name",
]


def economy_dim_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of dimension rows that would break or weaken the panel's lookups.

    Always one row per check, zero allowed.  Row-level checks share one
    aggregate; the two repeat checks are aggregates per key whose totals
    enter as scalar subqueries.
    """
    dim = read_table(spark, folder, "economy_meta", schemas.ECONOMY_META)
    region = read_table(spark, folder, "region_label", schemas.CODE_LABEL)
    income = read_table(spark, folder, "income_label", schemas.CODE_LABEL)
    real = ~F.coalesce(F.col("aggregate"), F.lit(False))
    flagged = (
        dim.join(region.select(F.col("code").alias("_rc")), F.col("region") == F.col("_rc"), "left")
        .join(income.select(F.col("code").alias("_ic")), F.col("incomeLevel") == F.col("_ic"), "left")
    )
    row_checks = flagged.agg(
        F.count_if(F.col("aggregate").isNull()).alias("null_aggregate"),
        F.count_if((F.col("region") == "") & real).alias("blank_region"),
        F.count_if((F.col("region") != "") & F.col("_rc").isNull()).alias("unlabelled_region"),
        F.count_if((F.col("incomeLevel") != "") & F.col("_ic").isNull()).alias("unlabelled_income"),
    )
    ids = dim.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    repeated_id = ids.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).scalar()
    names = dim.where(real).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    repeated_name = names.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).scalar()
    wide = row_checks.select(
        repeated_id.cast("long").alias("repeated_id"),
        *[F.col(c).cast("long").alias(c) for c in ECONOMY_CHECKS[1:5]],
        repeated_name.cast("long").alias("repeated_name"),
    )
    pairs = ", ".join(f"'{c}', {c}" for c in ECONOMY_CHECKS)
    return wide.selectExpr(f"stack({len(ECONOMY_CHECKS)}, {pairs}) AS (check, n)")


# ---------------------------------------------------------------- records


def period_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Classify indicator record year labels as prefixed, bare or malformed."""
    obs = read_table(spark, folder, "indicator_obs", schemas.INDICATOR_OBS)
    kinds = obs.selectExpr(
        "CASE WHEN time RLIKE '^YR[0-9]{4}$' THEN 'prefixed' "
        "WHEN time RLIKE '^[0-9]{4}$' THEN 'bare' ELSE 'malformed' END AS kind",
        "CAST(regexp_extract(time, '^(?:YR)?([0-9]{4})$', 1) AS STRING) AS digits",
    )
    year = F.when(F.col("kind") != "malformed", F.col("digits").cast("int"))
    return kinds.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"), F.min(year).alias("min_year"), F.max(year).alias("max_year")
    )


def _typical_counts(wide: DataFrame) -> DataFrame:
    """Median of every measure per country code (``_iso3``, ``_<measure>``)."""
    medians = [F.expr(f"median({quote(m)}) AS {quote('_' + m)}") for m in wide.columns[4:]]
    return wide.groupBy(F.col("iso3").alias("_iso3")).agg(*medians)


def case_keying_errors(spark: SparkSession, folder: str, factor: int = 100) -> DataFrame:
    """Counts above ``factor`` times the median of their country code and measure, and above 100.

    All medians of a code come from one aggregate that counts equal cells in
    each task first.
    """
    wide = load_cases(spark, folder)
    measures = wide.columns[4:]
    medians = _typical_counts(wide)
    cells = ", ".join(
        f"struct({sql_literal(m)} AS measure, CAST({quote(m)} AS BIGINT) AS cases, {quote('_' + m)} AS typical)" for m in measures
    )
    suspect = f"filter(array({cells}), c -> c.cases > 100 AND c.cases > {factor} * c.typical)"
    joined = wide.join(medians, wide["iso3"].eqNullSafe(medians["_iso3"]))
    return joined.selectExpr("iso3", "country", "CAST(year AS INT) AS year", f"inline({suspect})")


def case_total_corrections(spark: SparkSession, folder: str, factor: int = 100) -> DataFrame:
    """Per country code, what faults in the returns add to its case total or hide from it.

    ``shown`` is the total of the spelling with most cases.  Cases under other
    spellings and in returns without country or year are missing from it;
    repeated returns and mistyped counts (see :func:`case_keying_errors`) are too much.
    Returns are grouped by all columns once, with copies counted before the shuffle.
    """
    wide = load_cases(spark, folder)
    measures = wide.columns[4:]
    medians = _typical_counts(wide)
    total = " + ".join(f"coalesce({quote(m)}, 0)" for m in measures)
    mistyped = " + ".join(
        f"CASE WHEN {quote(m)} > 100 AND {quote(m)} > {factor} * {quote('_' + m)} THEN {quote(m)} ELSE 0 END" for m in measures
    )
    distinct = wide.groupBy(*[F.col(quote(c)) for c in wide.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    rows = distinct.join(medians, distinct["iso3"].eqNullSafe(medians["_iso3"])).selectExpr(
        "iso3", "country", "country IS NOT NULL AND year IS NOT NULL AS placed", f"CAST({total} AS BIGINT) AS total", f"CAST({mistyped} AS BIGINT) AS mistyped", "_copies"
    )
    spellings = rows.groupBy("iso3", "placed", "country").agg(
        F.sum(F.col("total") * F.col("_copies")).alias("total"),
        F.sum(F.col("total") * (F.col("_copies") - 1)).alias("repeats"),
        F.sum("mistyped").alias("suspect"),
    )
    placed = F.when(F.col("placed"), F.col("total"))
    codes = spellings.groupBy("iso3").agg(
        F.coalesce(F.max(placed), F.lit(0)).alias("shown"),
        (F.coalesce(F.sum(placed), F.lit(0)) - F.coalesce(F.max(placed), F.lit(0))).alias("other_spellings"),
        F.coalesce(F.sum(F.when(~F.col("placed"), F.col("total"))), F.lit(0)).alias("unplaced"),
        F.sum("repeats").alias("repeats"),
        F.sum("suspect").alias("suspect"),
    )
    corrected = F.expr("shown + other_spellings + unplaced - repeats - suspect")
    ranked = with_position(codes.withColumn("corrected", corrected), [F.col("shown").desc(), F.col("iso3")], "rank_shown")
    return with_position(ranked, [F.col("corrected").desc(), F.col("iso3")], "rank_corrected")


# ------------------------------------------------- reference SQL (DuckDB)

CASE_DUPLICATE_RETURNS_SQL = """
SELECT country, iso3, CAST(year AS INTEGER) AS year, copies
FROM (SELECT *, COUNT(*) AS copies FROM case_wide GROUP BY ALL) WHERE copies > 1
"""

CASE_REJECTED_ROWS_SQL = """
WITH c AS (
  SELECT country, iso3, year, [*COLUMNS(* EXCLUDE (country, iso2, iso3, year))] AS cells
  FROM case_wide WHERE country IS NULL OR year IS NULL
)
SELECT CASE WHEN country IS NULL AND year IS NULL THEN 'no_country_no_year'
            WHEN country IS NULL THEN 'no_country' ELSE 'no_year' END AS reason,
       country, iso3, CAST(year AS INTEGER) AS year,
       CAST(len(list_filter(cells, lambda x: x IS NOT NULL)) AS INTEGER) AS n_values
FROM c
"""

COUNTRY_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT country, COUNT(*) AS n,
         regexp_replace(nfc_normalize(country), '^\\s+|\\s+$', '', 'g') AS name
  FROM case_wide WHERE country IS NOT NULL GROUP BY country
)
SELECT name, list_sort(list(country)) AS variants, SUM(n) AS rows
FROM s GROUP BY name HAVING COUNT(*) >= 2
"""

EXTRACT_DUPLICATE_KEYS_SQL = """
WITH v AS (SELECT *, COUNT(*) AS n FROM indicator_extract GROUP BY ALL)
SELECT economy, series, SUM(n)::BIGINT AS n_rows, COUNT(*) = 1 AS identical, COUNT(*) AS distinct_versions
FROM v GROUP BY economy, series HAVING SUM(n) >= 2
"""

NAN_CELL_REPORT_SQL = """
WITH c AS (SELECT series, [*COLUMNS(* EXCLUDE (economy, series))] AS cells FROM indicator_extract)
SELECT series, COUNT(*) AS n_rows,
       SUM(len(list_filter(cells, lambda x: isnan(x))))::BIGINT AS n_nan,
       SUM(len(list_filter(cells, lambda x: x IS NULL)))::BIGINT AS n_null,
       SUM(len(list_filter(cells, lambda x: x IS NOT NULL AND NOT isnan(x))))::BIGINT AS n_values
FROM c GROUP BY series
"""

DECODE_ECONOMY_DIM_SQL = f"""
SELECT id AS ISO3, name AS Country, Region, IncomeGroup FROM ({DECODED_DIMENSION_SQL})
WHERE aggregate IS NOT TRUE
"""

INCOME_REGION_MATRIX_SQL = f"""
SELECT Region, IncomeGroup, COUNT(*) AS n_economies, COUNT(DISTINCT Country) AS n_names
FROM ({DECODE_ECONOMY_DIM_SQL}) GROUP BY 1, 2
"""

ECONOMY_DIM_CHECKS_SQL = """
WITH e AS (SELECT *, aggregate IS NOT TRUE AS real FROM economy_meta)
SELECT 'repeated_id' AS "check",
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM e GROUP BY id) WHERE n > 1), 0)::BIGINT AS n
UNION ALL SELECT 'null_aggregate', COUNT(*) FILTER (WHERE aggregate IS NULL) FROM e
UNION ALL SELECT 'blank_region', COUNT(*) FILTER (WHERE region = '' AND real) FROM e
UNION ALL SELECT 'unlabelled_region', COUNT(*) FROM e
  WHERE region <> '' AND region NOT IN (SELECT code FROM region_label)
UNION ALL SELECT 'unlabelled_income', COUNT(*) FROM e
  WHERE incomeLevel <> '' AND incomeLevel NOT IN (SELECT code FROM income_label)
UNION ALL SELECT 'repeated_name',
       COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM e WHERE real GROUP BY name) WHERE n > 1), 0)::BIGINT
"""

PERIOD_LABEL_CHECK_SQL = """
SELECT kind, COUNT(*) AS n,
       MIN(CASE WHEN kind <> 'malformed' THEN CAST(regexp_extract(time, '([0-9]{4})$', 1) AS INTEGER) END) AS min_year,
       MAX(CASE WHEN kind <> 'malformed' THEN CAST(regexp_extract(time, '([0-9]{4})$', 1) AS INTEGER) END) AS max_year
FROM (SELECT time, CASE WHEN regexp_full_match(time, 'YR[0-9]{4}') THEN 'prefixed'
                        WHEN regexp_full_match(time, '[0-9]{4}') THEN 'bare' ELSE 'malformed' END AS kind
      FROM indicator_obs) GROUP BY kind
"""

UNMATCHED_ECONOMIES_SQL = """
WITH c AS (
  SELECT economy, [*COLUMNS(* EXCLUDE (economy, series))] AS cells FROM indicator_extract
  WHERE series IN ('EN.GHG.CO2.MT.CE.AR5', 'EN.GHG.CO2.PC.CE.AR5')
    AND economy NOT IN (SELECT id FROM economy_meta)
)
SELECT economy, COUNT(*) AS n_rows,
       SUM(len(list_filter(cells, lambda x: x IS NOT NULL AND NOT isnan(x))))::BIGINT AS n_values
FROM c GROUP BY economy
"""

SERIES_COVERAGE_SQL = """
WITH u AS (
  UNPIVOT (SELECT * FROM indicator_extract) ON COLUMNS(* EXCLUDE (economy, series)) INTO NAME label VALUE v
), valued AS (
  SELECT series, CAST(replace(label, 'YR', '') AS INTEGER) AS year FROM u WHERE NOT isnan(v)
), cells AS (
  SELECT series, COUNT(*) AS n_values, MIN(year) AS first_year, MAX(year) AS last_year FROM valued GROUP BY series
)
SELECT e.series, COUNT(*) AS n_rows, COUNT(DISTINCT e.economy) AS n_economies,
       COALESCE(ANY_VALUE(c.n_values), 0)::BIGINT AS n_values,
       ANY_VALUE(c.first_year) AS first_year, ANY_VALUE(c.last_year) AS last_year
FROM indicator_extract e LEFT JOIN cells c ON c.series = e.series GROUP BY e.series
"""

CASE_KEYING_ERRORS_SQL = """
WITH long AS (UNPIVOT case_wide ON COLUMNS(* EXCLUDE (country, iso2, iso3, year)) INTO NAME measure VALUE cases),
t AS (SELECT iso3, measure, median(cases) AS typical FROM long GROUP BY ALL)
SELECT l.iso3, country, year, l.measure, cases, typical
FROM long l JOIN t ON t.iso3 = l.iso3 AND t.measure = l.measure WHERE cases > 100 AND cases > 100 * typical
"""

CASE_TOTAL_CORRECTIONS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS id FROM case_wide),
long AS (UNPIVOT r ON COLUMNS(* EXCLUDE (country, iso2, iso3, year, id)) INTO NAME measure VALUE cases),
totals AS (SELECT id, SUM(cases) AS total FROM long GROUP BY id),
t AS (SELECT r.iso3, r.country, r.year, COALESCE(total, 0) AS total FROM r LEFT JOIN totals USING (id)),
spelled AS (SELECT iso3, country, SUM(total) AS total FROM t WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
s AS (SELECT iso3, MAX(total) AS shown, SUM(total) - MAX(total) AS other_spellings FROM spelled GROUP BY iso3),
u AS (SELECT iso3, SUM(total) AS unplaced FROM t WHERE country IS NULL OR year IS NULL GROUP BY iso3),
once AS (SELECT DISTINCT * FROM case_wide),
once_long AS (
  UNPIVOT (SELECT *, row_number() OVER () AS id FROM once) ON COLUMNS(* EXCLUDE (country, iso2, iso3, year, id)) INTO NAME measure VALUE cases
),
o AS (SELECT iso3, SUM(cases) AS total FROM once_long GROUP BY iso3),
everything AS (SELECT iso3, SUM(total) AS total FROM t GROUP BY iso3),
typical AS (SELECT iso3, measure, median(cases) AS typical FROM long GROUP BY ALL),
k AS (
  SELECT l.iso3, SUM(cases) AS suspect FROM once_long l JOIN typical y ON y.iso3 = l.iso3 AND y.measure = l.measure
  WHERE cases > 100 AND cases > 100 * typical GROUP BY l.iso3
),
c AS (
  SELECT e.iso3, COALESCE(shown, 0) AS shown, COALESCE(other_spellings, 0) AS other_spellings, COALESCE(unplaced, 0) AS unplaced,
         e.total - COALESCE(o.total, 0) AS repeats, COALESCE(suspect, 0) AS suspect
  FROM everything e LEFT JOIN s USING (iso3) LEFT JOIN u USING (iso3) LEFT JOIN o USING (iso3) LEFT JOIN k USING (iso3)
),
d AS (SELECT *, shown + other_spellings + unplaced - repeats - suspect AS corrected FROM c)
SELECT iso3, CAST(COLUMNS(* EXCLUDE (iso3)) AS BIGINT),
       CAST(row_number() OVER (ORDER BY shown DESC, iso3) AS INTEGER) AS rank_shown,
       CAST(row_number() OVER (ORDER BY corrected DESC, iso3) AS INTEGER) AS rank_corrected
FROM d
"""
