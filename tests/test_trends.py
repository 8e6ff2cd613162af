"""Gap filling, forecasts and clusters against exact answers on built panels."""

import pytest

from helpers import rows
from panelkit.plans.trends import cluster_trajectories, forecast, gap_fill, trajectory_features
from panelkit.sources import schemas


def _panel(spark, data):
    return spark.createDataFrame(
        [(iso, None, None, None, y, t, p) for iso, y, t, p in data], schemas.PANEL
    )


def test_gap_fill_interpolates_interior_years_only(spark):
    panel = _panel(
        spark,
        [("A", 2000, 10.0, None), ("A", 2001, None, 1.0), ("A", 2003, 40.0, None), ("A", 2004, 50.0, None),
         ("B", 2010, 5.0, None), ("C", 2010, None, 2.0)],
    )
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(gap_fill(panel))}
    assert got == {
        ("A", 2000): (10.0, False),
        ("A", 2001): (20.0, True),
        ("A", 2002): (30.0, True),
        ("A", 2003): (40.0, False),
        ("A", 2004): (50.0, False),
        ("B", 2010): (5.0, False),
    }


def test_forecast_recovers_an_exact_line(spark):
    data = [("L", y, 3.0 * (y - 2000) + 7.0, None) for y in range(2000, 2010)]
    data += [("N", 2000, 1.0, None), ("N", 2001, 2.0, None), ("N", 2002, 4.0, None)]
    out = {(r[0], r[2]): r for r in rows(forecast(_panel(spark, data), horizon=2))}
    assert out[("L", 2010)][3] == pytest.approx(37.0)
    assert out[("L", 2011)][3] == pytest.approx(40.0)
    assert out[("L", 2010)][4] == pytest.approx(37.0, abs=1e-6)
    lo, hi = out[("N", 2003)][4], out[("N", 2003)][5]
    assert lo < out[("N", 2003)][3] < hi


def test_clusters_group_trajectories_by_shape(spark):
    data, truth = [], {}
    for i in range(30):
        level = 1.0 + i
        for shape, f in [("up", lambda t: 1 + 0.08 * t), ("down", lambda t: 2 - 0.08 * t), ("flat", lambda t: 1.0 + 0.01 * (t % 2))]:
            iso = f"{shape}{i}"
            truth[iso] = shape
            data += [(iso, 2000 + t, None, level * f(t)) for t in range(12)]
    clustered = rows(cluster_trajectories(trajectory_features(_panel(spark, data)), k=3).select("ISO3", "cluster"))
    by_cluster = {}
    for iso, c in clustered:
        by_cluster.setdefault(c, set()).add(truth[iso])
    assert len(clustered) == 90
    assert all(len(shapes) == 1 for shapes in by_cluster.values())


def test_gap_fill_against_brute_force(spark):
    import random

    rnd = random.Random(5)
    data, known = [], {}
    for e in range(6):
        iso = f"E{e}"
        for y in range(2000, 2015):
            roll = rnd.random()
            if roll < 0.4:
                continue
            value = None if roll < 0.55 else round(rnd.uniform(0, 100), 3)
            data.append((iso, y, value, None))
            if value is not None:
                known.setdefault(iso, {})[y] = value
    expected = {}
    for iso, points in known.items():
        ys = sorted(points)
        for y in range(ys[0], ys[-1] + 1):
            if y in points:
                expected[(iso, y)] = (points[y], False)
            else:
                lo = max(k for k in ys if k < y)
                hi = min(k for k in ys if k > y)
                expected[(iso, y)] = (points[lo] + (points[hi] - points[lo]) * (y - lo) / (hi - lo), True)
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(gap_fill(_panel(spark, data)))}
    assert got.keys() == expected.keys()
    for k, (v, filled) in expected.items():
        assert got[k][1] == filled and got[k][0] == pytest.approx(v)


def test_forecast_follows_recent_years_and_stays_above_zero(spark):
    bent = [("B", y, 100.0 if y < 2010 else 100.0 + 10.0 * (y - 2009), None) for y in range(1990, 2020)]
    falling = [("F", y, max(0.0, 50.0 - 10.0 * (y - 2000)), None) for y in range(2000, 2006)]
    out = {(r[0], r[2]): r for r in rows(forecast(_panel(spark, bent + falling), horizon=3))}
    assert 190.0 < out[("B", 2020)][3] < 210.0  # a line through equal weights gives 162
    assert all(r[3] >= 0 and r[4] >= 0 for r in out.values())


def test_forecast_beats_the_last_value(spark, data_root):
    from pyspark.sql import functions as F

    from panelkit.plans.trends import emission_forecast_backtest

    scores = emission_forecast_backtest(spark, f"{data_root}/sf0.1")
    ours, last = scores.agg(F.sum("mae"), F.sum("mae_last_value")).first()
    assert ours < last
