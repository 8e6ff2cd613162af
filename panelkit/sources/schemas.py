"""Declared schemas of the landed source tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Count columns of the case table: case type prefix, then sex, then age band.
CASE_PREFIXES = ["new_sp_", "new_sn_", "new_ep_", "newrel_"]
CASE_SEXES = ["m", "f"]
CASE_AGE_BANDS = ["014", "1524", "2534", "3544", "4554", "5564", "65"]

CASE_MEASURES = [p + s + a for p in CASE_PREFIXES for s in CASE_SEXES for a in CASE_AGE_BANDS]

CASE_ID_FIELDS = [
    T.StructField("country", T.StringType()),
    T.StructField("iso2", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("year", T.IntegerType()),
]

CASE_WIDE = T.StructType(CASE_ID_FIELDS + [T.StructField(m, T.LongType()) for m in CASE_MEASURES])

ECONOMY_META = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("aggregate", T.BooleanType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("adminregion", T.StringType()),
        T.StructField("lendingType", T.StringType()),
        T.StructField("incomeLevel", T.StringType()),
        T.StructField("capitalCity", T.StringType()),
    ]
)

ECONOMY_DIM = T.StructType(
    [ECONOMY_META[n] for n in ("id", "name", "aggregate", "region", "incomeLevel")]
)

CODE_LABEL = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("label", T.StringType())]
)

CODE_LABELS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

INDICATOR_OBS = T.StructType(
    [
        T.StructField("economy", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TIDY_CASES = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("cases", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.StringType()),
    ]
)

PANEL = T.StructType(
    [
        T.StructField("ISO3", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("IncomeGroup", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("CO2_Total", T.DoubleType()),
        T.StructField("CO2_PerCapita", T.DoubleType()),
    ]
)

PANEL_COLUMNS = PANEL.fieldNames()

# Series of the emissions panel and the panel column each one fills.
CO2_SERIES = {
    "EN.GHG.CO2.MT.CE.AR5": "CO2_Total",
    "EN.GHG.CO2.PC.CE.AR5": "CO2_PerCapita",
}


def indicator_extract(year_labels: list[str]) -> T.StructType:
    """Schema of a wide indicator extract with the given year columns."""
    return T.StructType(
        [T.StructField("economy", T.StringType()), T.StructField("series", T.StringType())]
        + [T.StructField(y, T.DoubleType()) for y in year_labels]
    )
