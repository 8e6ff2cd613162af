"""Hand-worked cases for the case and indicator dashboards.

The tables are small and built here; they include missing cells, a row
without a country, repeated keys, an unknown economy and an aggregate.
"""

import pytest
from pyspark.sql import types as T

from helpers import assert_same_rows, rows, write_tables
from panelkit.plans import cases, panel
from panelkit.plans.indicators import build_panel
from panelkit.sources import schemas

CASE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("code2", T.StringType()),
        T.StructField("code3", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("new_sp_m014", T.LongType()),
        T.StructField("new_sp_f014", T.LongType()),
        T.StructField("newrel_f65", T.LongType()),
    ]
)

CASE_ROWS = [
    ("A", None, "aa", 1994, 10, 5, None),
    ("A", None, "aa", 1995, 20, None, 7),
    ("B", "b", "bb", 1995, 0, 30, None),
    ("C", "c", "cc", 2015, 12, 8, 5),
    ("D", "d", "dd", 2016, 9, 9, 2),
    ("E", "e", "ee", 1995, 1, 2, None),
    ("F", "f", "ff", 1995, None, None, None),
    (None, "x", "xx", 1995, 99, 99, 99),
]


@pytest.fixture
def case_folder(spark, scratch):
    return write_tables(spark, scratch, {"case_wide": spark.createDataFrame(CASE_ROWS, CASE_SCHEMA)})


def test_tidy_rows_and_decoding(spark, case_folder):
    tidy = rows(cases.tidy_cases(spark, case_folder))
    assert len(tidy) == 14
    assert ("A", 1995, 7, "rel", "f", "65") in tidy
    assert ("B", 1995, 0, "sp", "m", "014") in tidy
    assert all(r[0] not in ("F", None) for r in tidy)


def test_top_group_breakdown(spark, case_folder):
    expected = [
        ("A", 1994, "f", 5, 42),
        ("A", 1994, "m", 10, 42),
        ("A", 1995, "f", 7, 42),
        ("A", 1995, "m", 20, 42),
        ("B", 1995, "f", 30, 30),
        ("B", 1995, "m", 0, 30),
        ("C", 2015, "f", 13, 25),
        ("C", 2015, "m", 12, 25),
        ("D", 2016, "f", 11, 20),
        ("D", 2016, "m", 9, 20),
    ]
    assert_same_rows(rows(cases.top_group_breakdown(spark, case_folder)), expected)


def test_filtered_breakdown_keeps_the_ranking(spark, case_folder):
    default = rows(cases.filtered_breakdown(spark, case_folder))
    assert len(default) == 6
    assert {r[0] for r in default} == {"A", "B", "C"}
    assert all(r[4] == 42 for r in default if r[0] == "A")
    no_d = rows(cases.filtered_breakdown(spark, case_folder, countries=["A", "B", "C"], year_from=1990, year_to=2020))
    assert "E" not in {r[0] for r in no_d}
    assert rows(cases.filtered_breakdown(spark, case_folder, countries=[])) == []


def test_country_totals_rank_and_bands(spark, case_folder):
    totals = {r[0]: r for r in rows(cases.country_case_totals(spark, case_folder))}
    assert totals["A"][1:] == (42, 4, 1)
    assert totals["E"][3] == 5
    bands = {(r[0], r[1], r[2]): (r[4], r[5]) for r in rows(cases.stacked_case_bands(spark, case_folder))}
    assert bands[("A", 1995, "f")] == (0, 7)
    assert bands[("A", 1995, "m")] == (7, 27)


ECONOMY_ROWS = [
    ("AAA", "Alpha", False, None, None, "R1", "", "L", "HIC", "x"),
    ("BBB", "Beta", False, None, None, "R9", "", "L", "LIC", "y"),
    ("WLD", "World", True, None, None, "", "", "", "", ""),
]


@pytest.fixture
def panel_folder(spark, scratch):
    total, pc = "EN.GHG.CO2.MT.CE.AR5", "EN.GHG.CO2.PC.CE.AR5"
    extract_schema = schemas.indicator_extract(["YR2020", "YR2021", "YR2023"])
    extract = [
        ("AAA", total, 90.0, 110.0, None),
        ("AAA", total, 110.0, None, None),
        ("AAA", pc, 10.0, 11.0, None),
        ("BBB", total, 50.0, None, 60.0),
        ("BBB", pc, 2.0, 3.0, None),
        ("WLD", total, 150.0, 110.0, 60.0),
        ("ZZZ", total, 7.0, None, None),
        ("ZZZ", "OTHER.SERIES", 1.0, 1.0, 1.0),
    ]
    return write_tables(
        spark,
        scratch,
        {
            "indicator_extract": spark.createDataFrame(extract, extract_schema),
            "economy_meta": spark.createDataFrame(ECONOMY_ROWS, schemas.ECONOMY_META),
            "region_label": spark.createDataFrame([("R1", "North")], schemas.CODE_LABEL),
            "income_label": spark.createDataFrame([("HIC", "High"), ("LIC", "Low")], schemas.CODE_LABEL),
        },
    )


def test_panel(spark, panel_folder):
    expected = [
        ("AAA", "Alpha", "North", "High", 2020, 100.0, 10.0),
        ("AAA", "Alpha", "North", "High", 2021, 110.0, 11.0),
        ("BBB", "Beta", "R9", "Low", 2020, 50.0, 2.0),
        ("BBB", "Beta", "R9", "Low", 2021, None, 3.0),
        ("BBB", "Beta", "R9", "Low", 2023, 60.0, None),
        ("ZZZ", None, None, None, 2020, 7.0, None),
    ]
    assert_same_rows(rows(build_panel(spark, panel_folder)), expected)


def test_panel_questions(spark, panel_folder):
    assert rows(panel.default_year(spark, panel_folder)) == [(2020, 2023, 2020)]
    kpi = rows(panel.kpi_summary(spark, panel_folder, "CO2_Total", 2020))
    assert kpi == [("Global", 2020, "CO2_Total", 157.0, "157", 3)]
    kpi_pc = rows(panel.kpi_summary(spark, panel_folder, "CO2_PerCapita", 2020))
    assert kpi_pc == [("Global", 2020, "CO2_PerCapita", 6.0, "6.00", 2)]
    north = rows(panel.kpi_summary(spark, panel_folder, "CO2_Total", 2020, regions=["North"]))
    assert north == [("Filtered", 2020, "CO2_Total", 100.0, "100", 1)]
    assert rows(panel.kpi_summary(spark, panel_folder, "CO2_Total", 2022)) == []
    assert rows(panel.period_snapshot(spark, panel_folder, "CO2_Total", 2022)) == []
    top = rows(panel.top_emitters(spark, panel_folder, "CO2_Total", 2021))
    assert [r[2] for r in top] == ["Alpha", "Beta"]
    top10 = rows(panel.top_reporting_ranked(spark, panel_folder, "CO2_Total", 2021))
    assert [r[2] for r in top10] == ["Alpha"]
    beta = rows(panel.entity_trends(spark, panel_folder, "CO2_Total", ["Beta"]))
    assert sorted((r[2], r[3]) for r in beta) == [(2020, 50.0), (2021, None), (2023, 60.0)]
    assert rows(panel.entity_trends(spark, panel_folder, "CO2_Total", [])) == []
    comparison = rows(panel.default_comparison(spark, panel_folder, "CO2_Total", regions=["North"]))
    assert sorted((r[0], r[2], r[3]) for r in comparison) == [("Alpha", 2020, 100.0), ("Alpha", 2021, 110.0)]


def test_metric_labels_select_columns(spark, panel_folder):
    by_label = rows(panel.kpi_summary(spark, panel_folder, "Emissions Per Capita (metric tons)", 2020))
    assert by_label == [("Global", 2020, "CO2_PerCapita", 6.0, "6.00", 2)]
    with pytest.raises(ValueError):
        panel.select_metric("CO2_Unknown")
