"""Building the annual emissions panel from a wide indicator extract.

The extract has one row per economy and series and one column per year
(``YR1960`` ... or bare ``1960``).  The panel has one row per real economy
and year with its name, decoded region and income group and one column per
chosen series:

    ISO3, Country, Region, IncomeGroup, Year, CO2_Total, CO2_PerCapita

Plan: the series filter is pushed into the Parquet scan; the year columns
are unpivoted with their labels parsed at planning time; NaN and null cells
are dropped in the same stage; one conditional aggregate per series
averages repeated rows (a single shuffle on economy and year); and one left
join to the decoded dimension both drops aggregate economies and attaches
the attributes.  The dimension has no broadcast hint: Spark broadcasts it
while it is under the broadcast threshold and sort-merge joins it beyond.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.names import quote
from panelkit.functions.text import sql_literal
from panelkit.operators.columns import conform_schema, rename_columns
from panelkit.operators.enrich import decode_dimension, exclude_keys, one_row_each
from panelkit.operators.filters import flagged_keys
from panelkit.operators.reshape import pivot_mean
from panelkit.sources import schemas
from panelkit.sources.loaders import load_code_labels
from panelkit.sources.tables import read_table

EXTRACT_TABLE = "indicator_extract"
ECONOMY_TABLE = "economy_meta"
PANEL_TABLES = (EXTRACT_TABLE, ECONOMY_TABLE, "region_label", "income_label")
ID_COLUMNS = ("economy", "series")
ROWS_A_TASK = 5_000


def load_extract(spark: SparkSession, folder: str, series: Sequence[str] | None = None) -> DataFrame:
    """The wide extract, restricted to ``series`` in the scan when given."""
    ext = read_table(spark, folder, EXTRACT_TABLE)
    if series is not None:
        ext = ext.where(F.col("series").isin(list(series)))
    return ext


def year_columns(extract: DataFrame) -> list[str]:
    """Every column after the ids is a year column."""
    return [c for c in extract.columns if c not in ID_COLUMNS]


def year_of_label_sql(label: str) -> str:
    """SQL for the year in a column label (``YR2019`` or ``2019``); folds to a constant.

    The cast is strict: a malformed label fails the job.
    """
    return f"CAST(replace({sql_literal(label)}, 'YR', '') AS INT)"


def of_year(extract: DataFrame, year: int) -> DataFrame:
    """The extract with one year's column only, so that a scan reads no other; no rows if it has no such year."""
    chosen = [c for c in year_columns(extract) if c.replace("YR", "") == str(year)]
    return extract.select(*ID_COLUMNS, *map(quote, chosen)) if chosen else extract.where("false")


def long_values(extract: DataFrame) -> DataFrame:
    """One row per extract row and year cell holding a value (not null, not NaN).

    Columns ``economy, series, year, value``.  Repeated input rows give
    repeated output rows.
    """
    items = ", ".join(
        f"struct({year_of_label_sql(c)} AS year, "
        f"CASE WHEN isnan({quote(c)}) THEN NULL ELSE CAST({quote(c)} AS DOUBLE) END AS value)"
        for c in year_columns(extract)
    )
    long = extract.selectExpr("economy", "series", f"inline(array({items}))")
    return long.where("value IS NOT NULL")


def latest_year(spark: SparkSession, folder: str, series: Sequence[str] = tuple(schemas.CO2_SERIES)) -> DataFrame:
    """One row with the last year (``year``) in which a real economy has a value in one of the series; null if none has.

    It is found per row of the wide extract, so no cell becomes a row of its own.
    """
    extract = load_extract(spark, folder, list(series))
    aggregates = flagged_keys(read_table(spark, folder, ECONOMY_TABLE), "id", "aggregate")
    valued = ", ".join(
        f"CASE WHEN {quote(c)} IS NOT NULL AND NOT isnan({quote(c)}) THEN {year_of_label_sql(c)} END" for c in year_columns(extract)
    )
    per_row = exclude_keys(extract, "economy", aggregates, "id").selectExpr(f"greatest(NULL, NULL, {valued}) AS year")
    return per_row.agg(F.max("year").alias("year"))


def series_values(extract: DataFrame, series: Mapping[str, str] = schemas.CO2_SERIES) -> DataFrame:
    """Per economy and year, the mean value of each series over its extract rows.

    Columns ``economy, Year`` and one column per entry of ``series``
    (series id -> column).  A pair with no value in any series is absent;
    a series with no value for a pair is null there.
    """
    long = long_values(extract.where(F.col("series").isin(list(series))))
    return pivot_mean(long, ["economy", "year"], "series", "value", dict(series)).withColumnRenamed(
        "year", "Year"
    )


def decoded_dimension(spark: SparkSession, folder: str, economies: DataFrame | None = None) -> DataFrame:
    """Every economy with its name, flag and decoded region and income group.

    Columns ``id, name, aggregate, Region, IncomeGroup``.  A code with a
    label becomes the label, an unknown code stays the code, ``''`` stays
    ``''``, and a code column that the table lacks reads as ``''``.  If either
    label table cannot be read, all codes stay codes.
    """
    dim = read_table(spark, folder, ECONOMY_TABLE) if economies is None else economies
    dim = dim.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ECONOMY_DIM if f.name in dim.columns])
    labels = load_code_labels(spark, folder)
    decoded = decode_dimension(
        dim, labels, {"Region": ("region", "region"), "IncomeGroup": ("incomeLevel", "income")}
    )
    return decoded.select("id", "name", "aggregate", "Region", "IncomeGroup")


def assemble_panel(values: DataFrame, dimension: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Attach the decoded dimension and drop aggregate economies in one join.

    Economies missing from the dimension stay, with null attributes; a null
    aggregate flag is not true.  An economy that the dimension holds more than
    once fails the job with its id.  Metrics absent from ``values`` are added as
    null doubles so the output always has the panel's columns.
    """
    dimension = one_row_each(dimension, "id")
    joined = values.join(dimension, values["economy"] == dimension["id"], "left").where(
        ~F.coalesce(dimension["aggregate"], F.lit(False))
    )
    named = rename_columns(joined, {"economy": "ISO3", "name": "Country"})
    schema = T.StructType(
        schemas.PANEL.fields[:5] + [T.StructField(m, T.DoubleType()) for m in metrics]
    )
    return conform_schema(named, schema)


def build_panel(
    spark: SparkSession,
    folder: str,
    series: Mapping[str, str] = schemas.CO2_SERIES,
    extract: DataFrame | None = None,
    year: int | None = None,
    economies: DataFrame | None = None,
) -> DataFrame:
    """The annual panel of real economies (lazy; nothing is written), or just one ``year`` of it.

    ``economies`` takes the place of the folder's economy dimension.
    """
    ext = extract if extract is not None else load_extract(spark, folder, list(series))
    if year is not None:
        ext = of_year(ext, year)
    values = series_values(ext, series)
    return assemble_panel(values, decoded_dimension(spark, folder, economies), list(series.values()))


def series_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every series of the extract side by side: one row per economy and year.

    One column per series id (sorted), holding the mean of that economy's
    valued cells for the year; economies and years with no value in any
    series are absent.  The series are discovered from the data by Spark's
    pivot (one small distinct job, capped at ``spark.sql.pivotMaxValues``).
    The wide rows are dealt by economy before they are unpivoted, into tasks of
    about ``ROWS_A_TASK`` rows, so that a task's memory does not grow with the extract.
    """
    extract = load_extract(spark, folder)
    long = long_values(extract.repartition(extract.count() // ROWS_A_TASK + 1, "economy"))
    wide = long.groupBy("economy", F.col("year").alias("Year")).pivot("series").agg(F.avg("value"))
    return wide


# ------------------------------------------------- reference SQL (DuckDB)

_SERIES_IN = ", ".join(sql_literal(s) for s in schemas.CO2_SERIES)

DECODED_DIMENSION_SQL = """
SELECT e.id, e.name, e.aggregate,
       CASE WHEN e.region = '' THEN '' ELSE COALESCE(r.label, e.region) END AS Region,
       CASE WHEN e.incomeLevel = '' THEN '' ELSE COALESCE(i.label, e.incomeLevel) END AS IncomeGroup
FROM economy_meta e
LEFT JOIN region_label r ON r.code = e.region
LEFT JOIN income_label i ON i.code = e.incomeLevel
"""

INDICATOR_PANEL_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT * FROM indicator_extract WHERE series IN ({_SERIES_IN}))
  ON COLUMNS(* EXCLUDE (economy, series)) INTO NAME label VALUE value
), vals AS (
  SELECT economy, series, CAST(replace(label, 'YR', '') AS INTEGER) AS Year, value
  FROM long WHERE value IS NOT NULL AND NOT isnan(value)
), wide AS (
  SELECT economy, Year,
         AVG(value) FILTER (WHERE series = 'EN.GHG.CO2.MT.CE.AR5') AS CO2_Total,
         AVG(value) FILTER (WHERE series = 'EN.GHG.CO2.PC.CE.AR5') AS CO2_PerCapita
  FROM vals GROUP BY 1, 2
), dim AS ({DECODED_DIMENSION_SQL})
SELECT w.economy AS ISO3, d.name AS Country, d.Region, d.IncomeGroup,
       CAST(w.Year AS INTEGER) AS Year, w.CO2_Total, w.CO2_PerCapita
FROM wide w LEFT JOIN dim d ON d.id = w.economy
WHERE d.aggregate IS NOT TRUE
"""

SERIES_PANEL_SQL = """
WITH long AS (
  UNPIVOT (SELECT * FROM indicator_extract) ON COLUMNS(* EXCLUDE (economy, series))
  INTO NAME label VALUE value
), vals AS (
  SELECT economy, series, CAST(replace(label, 'YR', '') AS INTEGER) AS Year, value
  FROM long WHERE NOT isnan(value)
)
PIVOT vals ON series USING AVG(value) GROUP BY economy, Year
"""
