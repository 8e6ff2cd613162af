"""A stored panel answers questions without the extract and takes in released values."""

import datetime as dt

import pytest
from helpers import assert_same_rows, rows, write_tables
from panelkit.plans import ingest, panel
from panelkit.plans.indicators import build_panel
from panelkit.plans.ingest import materialized_panel, stored_panel
from panelkit.plans.profiles import dashboard_year_book
from panelkit.plans.upsert import panel_upsert_from_feed
from panelkit.sources import schemas
from panelkit.sources.versions import stored_version

QUESTIONS = [
    (panel.period_snapshot, {}),
    (panel.kpi_summary, {"metric": "CO2_PerCapita"}),
    (panel.choropleth_layer, {"year": 2010}),
    (panel.top_emitters, {}),
    (panel.top_reporting_ranked, {}),
    (panel.entity_trends, {}),
    (panel.default_comparison, {}),
]


def test_questions_need_only_the_stored_panel(spark, data_root):
    folder = f"{data_root}/sf0.001"
    with stored_panel(spark, folder) as kept:
        for job, options in QUESTIONS:
            answer = job(spark, "/no/such/folder", stored=kept, **options)
            assert_same_rows(rows(answer), rows(job(spark, folder, **options)))


def test_yearly_ranks_with_ties(spark):
    values = [("A", 2000, 5.0), ("B", 2000, 7.0), ("C", 2000, 5.0), ("D", 2000, 1.0), ("E", 2000, None), ("A", 2001, 2.0)]
    kept = spark.createDataFrame([(i, i, None, None, y, v, None) for i, y, v in values], schemas.PANEL)
    assert_same_rows(
        rows(panel.panel_rank_by_year(spark, "", stored=kept)),
        [(2000, "B", 7.0, 1, 4), (2000, "A", 5.0, 2, 4), (2000, "C", 5.0, 2, 4), (2000, "D", 1.0, 4, 4), (2001, "A", 2.0, 1, 1)],
    )


TOTAL = "EN.GHG.CO2.MT.CE.AR5"
ECONOMIES = [("AAA", "Aland", False, None, None, "R1", "", "", "I1", ""), ("SUM", "All", True, None, None, "", "", "", "", "")]


def _land(spark, folder, values=(1.0, 2.0), economies=ECONOMIES):
    """Tables of one economy with a total for 2000 and 2001, and an aggregate."""
    tables = {
        "indicator_extract": spark.createDataFrame([("AAA", TOTAL, *values)], schemas.indicator_extract(["YR2000", "YR2001"])),
        "economy_meta": spark.createDataFrame(economies, schemas.ECONOMY_META),
        "region_label": spark.createDataFrame([("R1", "North")], schemas.CODE_LABEL),
        "income_label": spark.createDataFrame([("I1", "High")], schemas.CODE_LABEL),
    }
    return write_tables(spark, folder, tables)


def _totals(df):
    return {(r["ISO3"], r["Year"]): r["CO2_Total"] for r in df.collect()}


def test_each_state_of_the_input_is_computed_once(spark, scratch, monkeypatch):
    landing, output = _land(spark, f"{scratch}/landing"), f"{scratch}/panel"
    first = materialized_panel(spark, landing, output)
    assert _totals(first) == {("AAA", 2000): 1.0, ("AAA", 2001): 2.0}
    with monkeypatch.context() as without:
        without.setattr(ingest, "build_panel", None)  # an unchanged extract is not read again
        assert materialized_panel(spark, landing, output).inputFiles() == first.inputFiles()
    _land(spark, landing, (5.0, None))
    assert _totals(materialized_panel(spark, landing, output)) == {("AAA", 2000): 5.0}
    assert _totals(first) == {("AAA", 2000): 1.0, ("AAA", 2001): 2.0}


def test_an_interrupted_version_is_not_served(spark, scratch):
    def stop(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        stored_version(spark, f"{scratch}/t", "now", stop)
    path = stored_version(spark, f"{scratch}/t", "now", lambda path: spark.range(5).write.parquet(path))
    assert spark.read.parquet(path).count() == 5 and stored_version(spark, f"{scratch}/t", "now", stop) == path


def test_a_panel_outlives_the_year_book(spark, scratch):
    landing = _land(spark, f"{scratch}/landing")
    kept = materialized_panel(spark, landing)
    assert dashboard_year_book(spark, landing).count() == 4
    _land(spark, landing, (7.0, 8.0))
    assert {r["value"] for r in dashboard_year_book(spark, landing).collect()} == {7.0, 8.0}
    assert kept.count() == 2


def test_a_repeated_economy_fails_with_its_name(spark, scratch):
    landing = _land(spark, scratch, economies=[*ECONOMIES, ECONOMIES[0]])
    for job in (build_panel, materialized_panel, panel.kpi_summary):
        with pytest.raises(Exception, match="id must not repeat in a lookup table, got AAA"):
            job(spark, landing).collect()


def test_upsert_resumes_and_leaves_earlier_panels_readable(spark, scratch):
    total = TOTAL
    landing, output = _land(spark, f"{scratch}/landing"), f"{scratch}/panel"

    def release(day, *values):
        at = dt.datetime(2024, 1, day)
        records = [(economy, total, f"YR{year}", value, at, at) for economy, year, value in values]
        table = spark.createDataFrame(records, schemas.INDICATOR_OBS)
        table.write.mode("append").parquet(f"{landing}/indicator_obs.parquet")

    def merged():
        return panel_upsert_from_feed(spark, landing, output)

    totals = _totals
    release(1, ("AAA", 2000, 10.0), ("AAA", 2001, None), ("SUM", 2000, 99.0))
    first = merged()
    assert totals(first) == {("AAA", 2000): 10.0, ("AAA", 2001): 2.0}
    release(2, ("AAA", 2000, 11.0), ("AAA", 2002, 3.0))
    second = merged()
    expected = {("AAA", 2000): 11.0, ("AAA", 2001): 2.0, ("AAA", 2002): 3.0}
    assert totals(second) == expected
    assert {r["Region"] for r in second.collect()} == {"North"}
    assert totals(merged()) == expected
    assert first.count() == 2
    release(3, ("AAA", 2000, None), ("AAA", 2002, None), ("AAA", 2001, 20.0))  # two values are withdrawn
    assert totals(merged()) == {("AAA", 2000): 1.0, ("AAA", 2001): 20.0}
    assert totals(second) == expected
    _land(spark, landing, (4.0, None))
    assert totals(merged()) == {("AAA", 2000): 4.0, ("AAA", 2001): 20.0}
