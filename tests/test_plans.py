"""Plan checks: filters reach the scan, no Python in the hot path, no cartesian products."""

import pytest

from panelkit.plans import cases, panel
from panelkit.plans.indicators import build_panel


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_series_filter_and_columns_reach_the_scan(spark, folder):
    p = plan(build_panel(spark, folder))
    assert "PushedFilters: [IsNotNull(series), In(series" in p or "In(series" in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_case_scan_prunes_unused_ids(spark, folder):
    p = plan(cases.top_group_breakdown(spark, folder))
    assert "iso2" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert "IsNotNull(country)" in p and "IsNotNull(year)" in p


@pytest.mark.parametrize(
    "job",
    [cases.top_group_breakdown, cases.case_preview, panel.top_emitters, panel.top_reporting_ranked, panel.kpi_summary],
)
def test_no_cartesian_product_or_python(spark, folder, job):
    p = plan(job(spark, folder))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_top_k_is_planned_as_partial_top_k(spark, folder):
    df = cases.load_cases(spark, folder).orderBy("country").limit(5)
    assert "TakeOrderedAndProject" in plan(df)


def test_measure_names_are_decoded_at_planning_time(spark, folder):
    p = plan(cases.tidy_cases(spark, folder))
    assert "Generate" in p
    assert "regexp_replace" not in p and "split(" not in p


def test_partial_aggregation_before_the_case_shuffle(spark, folder):
    p = plan(cases.case_sex_share(spark, folder))
    assert "partial_sum" in p


@pytest.mark.parametrize(
    "question", [panel.period_snapshot, panel.kpi_summary, panel.choropleth_layer, panel.top_emitters, panel.top_reporting_ranked]
)
def test_a_given_year_reads_one_year_column(spark, folder, question):
    scan = plan(question(spark, folder, year=2019))
    assert "YR2019" in scan and "YR2018" not in scan


def test_a_given_year_gives_the_same_rows(spark, folder):
    whole = panel.snapshot(build_panel(spark, folder), "CO2_Total", 2010).collect()
    assert whole and sorted(panel.period_snapshot(spark, folder, year=2010).collect()) == sorted(whole)
    assert panel.period_snapshot(spark, folder, year=1800).collect() == []


@pytest.mark.parametrize(
    "question", [panel.period_snapshot, panel.kpi_summary, panel.choropleth_layer, panel.top_emitters, panel.top_reporting_ranked]
)
def test_the_default_year_reads_one_year_column(spark, folder, question):
    year = panel.default_year(spark, folder).first()["default_year"]
    scan = plan(question(spark, folder))
    assert f"YR{year}" in scan and f"YR{year - 1}" not in scan and f"YR{year + 1}" not in scan
    assert sorted(question(spark, folder).collect()) == sorted(question(spark, folder, year=year).collect())
