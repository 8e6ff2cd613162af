"""Every job with a reference SQL statement returns what DuckDB returns over the same tables.

Run over the smallest scale and over the copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from helpers import assert_same_rows, duck, rows
from panelkit.plans import (
    cases,
    catalog,
    changes,
    indicators,
    ingest,
    loading,
    observations,
    panel,
    population,
    profiles,
    quality,
    releases,
    trends,
    upsert,
)
from panelkit.plans.indicators import INDICATOR_PANEL_SQL
from panelkit.streaming import cases as stream_cases
from panelkit.streaming import observations as stream_observations


def _pairs(module, skip=()):
    out = []
    for attr in sorted(dir(module)):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            if name in skip or not hasattr(module, name):
                continue
            out.append((name, getattr(module, name), getattr(module, attr)))
    return out


CASES = (
    _pairs(cases)
    + _pairs(panel)
    + _pairs(quality)
    + _pairs(catalog)
    + _pairs(observations)
    + _pairs(trends)
    + _pairs(loading, skip=("load_economy_dim",))
    + _pairs(upsert)
    + _pairs(indicators)
    + _pairs(population)
    + _pairs(profiles, skip=("default_year", "indicator_panel"))
    + _pairs(releases)
    + _pairs(changes)
    + [
        ("indicator_panel", ingest.indicator_panel, INDICATOR_PANEL_SQL),
        ("materialized_panel", ingest.materialized_panel, INDICATOR_PANEL_SQL),
        ("ingest_case_wide", ingest.ingest_case_wide, cases.TIDY_CASES_SQL),
        ("ingest_indicator_extract", ingest.ingest_indicator_extract, ingest.INGEST_INDICATOR_EXTRACT_SQL),
        ("release_counts_by_day_batch", observations.release_counts_by_day_batch, observations.RELEASE_COUNTS_BY_DAY_SQL),
        ("latest_observations_stream", stream_observations.latest_observations_stream, observations.LATEST_OBSERVATIONS_SQL),
        ("release_counts_by_day", stream_observations.release_counts_by_day, observations.RELEASE_COUNTS_BY_DAY_SQL),
        ("live_region_totals", stream_observations.live_region_totals, stream_observations.LIVE_REGION_TOTALS_SQL),
        ("case_totals_stream", stream_cases.case_totals_stream, cases.COUNTRY_CASE_TOTALS_CASES_SQL),
        (
            "approx_reporting_economies",
            observations.approx_reporting_economies,
            observations.APPROX_REPORTING_ECONOMIES_EXACT_SQL,
        ),
    ]
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, con, name, job, sql):
    df = job(spark, folder)
    expected = con.sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(rows(df), expected.fetchall())


def test_load_economy_dim_checks_its_key(spark, folder, con):
    repeated = con.execute("SELECT COUNT(*) - COUNT(DISTINCT id) + COUNT(*) - COUNT(id) FROM economy_meta").fetchall()[0][0]
    df = loading.load_economy_dim(spark, folder)
    if repeated:
        with pytest.raises(Exception):
            df.collect()
    else:
        assert_same_rows(rows(df), con.sql(loading.LOAD_ECONOMY_DIM_SQL).fetchall())
