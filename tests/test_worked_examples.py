"""Small tables with results worked out by hand, nulls and ties included."""

import datetime as dt
import math
import random

from helpers import assert_same_rows, rows, write_tables
from panelkit.operators import blocks
from panelkit.operators.blocks import nearest_points
from panelkit.operators.enrich import latest_delivery
from panelkit.plans import catalog, panel, quality, releases
from panelkit.plans.changes import chain_index, change_drivers, profiles
from panelkit.sources import schemas

TOTAL = "EN.GHG.CO2.MT.CE.AR5"


def _panel(spark, values):
    """Panel rows (ISO3, Region, Year, CO2_Total, CO2_PerCapita)."""
    return spark.createDataFrame([(i, i, region, None, year, total, head) for i, region, year, total, head in values], schemas.PANEL)


def test_an_economy_that_starts_reporting_moves_the_total_only(spark):
    panel = _panel(spark, [
        ("A", "N", 2000, 10.0, None), ("A", "N", 2001, 20.0, None), ("B", None, 2001, 70.0, None), ("A", "N", 2002, 10.0, None),
        ("B", None, 2002, 35.0, None), ("A", "N", 2004, 0.0, None), ("A", "N", 2005, 5.0, None), ("B", None, 2005, None, 1.0),
    ])
    want = [
        ("Global", None, 2000, 1, 10.0, 0, None, 100.0), ("Global", None, 2001, 2, 90.0, 1, 2.0, 200.0), ("Global", None, 2002, 2, 45.0, 2, 0.5, 100.0),
        ("Global", None, 2004, 1, 0.0, 0, None, 100.0), ("Global", None, 2005, 1, 5.0, 1, None, 100.0),
        ("Filtered", "N", 2000, 1, 10.0, 0, None, 100.0), ("Filtered", "N", 2001, 1, 20.0, 1, 2.0, 200.0), ("Filtered", "N", 2002, 1, 10.0, 1, 0.5, 100.0),
        ("Filtered", "N", 2004, 1, 0.0, 0, None, 100.0), ("Filtered", "N", 2005, 1, 5.0, 1, None, 100.0),
    ]
    assert_same_rows(rows(chain_index(panel)), want)


def test_drivers_add_up_to_the_change(spark):
    schema = "ISO3 string, Region string, Year int, CO2_Total double, population long"
    data = [("A", "N", 2000, 10.0, 100), ("A", "N", 2001, 20.0, 200), ("B", "", 2000, 5.0, 10), ("B", "", 2001, 5.0, 20), ("C", "N", 2000, 1.0, None), ("C", "N", 2001, 9.0, 5), ("D", "N", 2001, 3.0, 5)]
    got = {r["scope"]: r for r in change_drivers(spark.createDataFrame(data, schema)).collect()}
    assert len(got) == 2 and (got["Filtered"]["Region"], got["Filtered"]["n"], got["Global"]["n"]) == ("N", 1, 2)
    assert math.isclose(got["Filtered"]["population_effect"], 10) and abs(got["Filtered"]["per_head_effect"]) < 1e-9
    assert math.isclose(got["Global"]["population_effect"], 10 + 5 * math.log(2)) and math.isclose(got["Global"]["per_head_effect"], -5 * math.log(2))


def test_profiles_need_every_span(spark):
    panel = _panel(spark, [("A", None, year, None, float(year)) for year in (2001, 2003, 2006, 2011, 2016, 2020, 2021)] + [("B", None, 2001, None, 1.0)])
    assert_same_rows(rows(profiles(panel, 2020)), [("A", 2002.0, 2006.0, 2011.0, 2018.0)])


def test_nearest_points_compare_few_blocks(spark, monkeypatch):
    """However many blocks there are, a point meets its own and the few around it; half of the points share a coordinate."""
    met = []
    nearest = blocks._nearest
    compared = spark.sparkContext.accumulator(0)

    def counting(k):
        run = nearest(k)
        return lambda asking, others: compared.add(asking.num_rows * others.num_rows) or run(asking, others)

    monkeypatch.setattr(blocks, "_nearest", counting)
    for n in (1000, 4000):
        table = spark.range(n).selectExpr("CAST(id AS STRING) AS name", "CAST(if(id % 2 = 0, 0, id) AS DOUBLE) AS x", "CAST(id AS DOUBLE) AS y")
        before = compared.value
        assert blocks.nearest_points(table, "name", ["x", "y"], 3, block_points=50).count() == 3 * n
        met.append(compared.value - before)
    assert met[1] < 6 * met[0] and met[1] < 4000 * 4000 / 5


def test_nearest_points_match_brute_force(spark):
    draw = random.Random(4)
    points = [(f"p{k:03}", float(draw.randint(0, 6)), float(draw.randint(0, 6))) for k in range(150)]  # many ties and equal places
    table = spark.createDataFrame(points, "name string, x double, y double")
    want = []
    for name, x, y in points:
        near = sorted((math.hypot(x - u, y - v), other) for other, u, v in points if other != name)[:5]
        want += [(name, rank, other, distance) for rank, (distance, other) in enumerate(near, 1)]
    assert_same_rows(rows(nearest_points(table, "name", ["x", "y"], 5, block_points=40)), want)
    assert rows(nearest_points(table.limit(1), "name", ["x", "y"], 5)) == rows(nearest_points(table.limit(0), "name", ["x", "y"], 5)) == []


def test_the_latest_delivery_counts_as_a_whole(spark):
    data = [(1, "A", "old", "x"), (2, "A", "new", None), (2, "A", "new", None), (1, "B", "old", "y")]
    got = latest_delivery(spark.createDataFrame(data, "delivery int, id string, name string, region string"), "id", "delivery")
    assert_same_rows(rows(got), [("A", "new", None), ("B", "old", "y")])


def test_corrections_of_case_totals(spark, scratch):
    columns = [f.name for f in schemas.CASE_WIDE]
    row = lambda country, iso3, year, *counts: (country, None, iso3, year, *counts, *[None] * (len(columns) - 4 - len(counts)))
    data = [row("Aland", "AAA", 2000, 10, 5), row("Aland", "AAA", 2000, 10, 5), row("Aland ", "AAA", 2001, 4), row(None, "AAA", 2001, 3), row("Aland", "AAA", None, 2)]
    data += [row("Bland", "BBB", 2000 + k, 10) for k in range(4)] + [row("Bland", "BBB", 2005, 5000)] * 2 + [row("Cland", "CCC", 2000)]
    folder = write_tables(spark, scratch, {"case_wide": spark.createDataFrame(data, schemas.CASE_WIDE)})
    want = [("AAA", 30, 4, 5, 15, 0, 24, 2, 2), ("BBB", 10040, 0, 0, 5000, 5000, 40, 1, 1), ("CCC", 0, 0, 0, 0, 0, 0, 3, 3)]
    assert_same_rows(rows(quality.case_total_corrections(spark, folder)), want)


def test_editions_stay_readable(spark, scratch):
    day = lambda year, month: dt.datetime(year, month, 1)
    land = lambda *records: spark.createDataFrame([("A", TOTAL, f"YR{y}", v, up, at) for y, v, up, at in records], schemas.INDICATOR_OBS).write.mode("append").parquet(f"{scratch}/indicator_obs.parquet")
    land((2000, 1.0, day(2019, 1), day(2019, 2)), (2000, 2.0, day(2019, 3), day(2021, 1)), (2001, None, day(2019, 1), day(2019, 2)), (2000, 9.0, day(2018, 1), day(2021, 5)))
    first = [(2019, "A", TOTAL, 2000, "added", None, 1.0), (2021, "A", TOTAL, 2000, "revised", 1.0, 2.0)]
    kept = releases.emission_data_editions(spark, scratch)
    assert_same_rows(rows(kept), first)
    assert [rows(releases.edition(spark, scratch, y)) for y in (2019, 2020, 2021)] == [[("A", TOTAL, 2000, v)] for v in (1.0, 1.0, 2.0)]
    assert releases.emission_data_editions(spark, scratch).inputFiles() == kept.inputFiles()
    land((2000, None, day(2022, 1), day(2022, 1)))
    assert_same_rows(rows(releases.emission_data_editions(spark, scratch)), [*first, (2022, "A", TOTAL, 2000, "withdrawn", 2.0, None)])
    assert_same_rows(rows(kept), first)


def test_word_index_joins_forms_of_one_accent(spark):
    pages = [(1, "week", 1, "Caf\u00e9 CAFE\u0301 x1, a-b"), (1, "week", 2, "a\nb _"), (2, "session", 1, None)]
    got = catalog.index_pages(spark.createDataFrame(pages, "course_id long, kind string, number int, text string"))
    rare, common = math.log(3), math.log(3 / 2)
    want = [("caf\u00e9", 1, "week", 1, 2, 2 * rare), ("x1", 1, "week", 1, 1, rare)]
    want += [(word, 1, "week", number, 1, common) for word in "ab" for number in (1, 2)]
    assert_same_rows(rows(got), want)


def test_topic_order(spark, scratch):
    weeks = [(1, 1, ["b", None, "b"]), (1, 2, ["a", "b"]), (2, 1, ["a", "b"]), (2, 2, ["C"]), (3, 1, None), (3, 2, ["a"])]
    table = spark.createDataFrame(weeks, "course_id long, week int, topics array<string>")
    got = catalog.curriculum_topic_order(spark, write_tables(spark, scratch, {"course_week": table}))
    assert_same_rows(rows(got), [("a", "b", 2, 0, 1, 1), ("C", "a", 1, 0, 1, 0), ("C", "b", 1, 0, 1, 0)])


def test_panel_histories(spark):
    kept = _panel(spark, [
        ("A", "N", 2000, 10.0, 1.0), ("A", "N", 2001, None, 2.0), ("A", "N", 2002, 30.0, None), ("A", "N", 2004, 0.0, None), ("A", "N", 2005, 5.0, None),
        ("A", "N", 2006, 8.0, None), ("B", None, 2000, 30.0, None), ("B", None, 2002, 30.0, None), ("C", "N", 2001, None, None),
    ])
    answer = lambda question: rows(question(spark, "", stored=kept))
    shares = [("N", 2000, 10.0, 0.25), (None, 2000, 30.0, 0.75), ("N", 2002, 30.0, 0.5), (None, 2002, 30.0, 0.5), ("N", 2004, 0.0, None)]
    assert_same_rows(answer(panel.region_share_of_total), [*shares, ("N", 2005, 5.0, 1.0), ("N", 2006, 8.0, 1.0)])
    assert_same_rows(answer(panel.panel_yoy_change), [
        ("A", 2000, 10.0, None, None, None), ("A", 2001, None, 10.0, None, None), ("A", 2002, 30.0, None, None, None), ("A", 2004, 0.0, None, None, None),
        ("A", 2005, 5.0, 0.0, 5.0, None), ("A", 2006, 8.0, 5.0, 3.0, 0.6), ("B", 2000, 30.0, None, None, None), ("B", 2002, 30.0, None, None, None),
        ("C", 2001, None, None, None, None),
    ])
    assert_same_rows(answer(panel.cumulative_emissions), [
        ("A", 2000, 10.0, 10.0), ("A", 2001, None, 10.0), ("A", 2002, 30.0, 40.0), ("A", 2004, 0.0, 40.0), ("A", 2005, 5.0, 45.0), ("A", 2006, 8.0, 53.0),
        ("B", 2000, 30.0, 30.0), ("B", 2002, 30.0, 60.0), ("C", 2001, None, None),
    ])
    latest = [("A", "A", 2006, 8.0, 2001, 2.0), ("B", "B", 2002, 30.0, None, None), ("C", "C", None, None, None, None)]
    assert_same_rows(answer(panel.latest_reported_values), latest)
    assert_same_rows(answer(panel.panel_missing_years), [("A", 2000, 2006, 6, 1), ("B", 2000, 2002, 2, 1), ("C", 2001, 2001, 1, 0)])
    slope = -47.2 / 23.2
    assert_same_rows(answer(panel.emission_trend_slope), [("A", 5, 2000, 2006, slope, 10.6 - slope * 2003.4), ("B", 2, 2000, 2002, 0.0, 30.0)])
    coverage = [(2000, 2, 1, True), (2001, 0, 1, True), (2002, 2, 0, True), (2003, 0, 0, False), *[(year, 1, 0, True) for year in (2004, 2005, 2006)]]
    assert_same_rows(answer(panel.panel_coverage), coverage)
