"""Properties checked against brute-force versions on generated small tables."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows
from panelkit.operators.ordering import with_position
from panelkit.operators.reshape import melt, pivot_mean
from panelkit.operators.sketches import heavy_hitters

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

cells = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), cells, cells), min_size=1, max_size=12, unique_by=lambda r: r[0]))
def test_pivot_undoes_melt_on_non_null_cells(spark, data):
    wide = spark.createDataFrame(data, "k string, x double, y double")
    long = melt(wide, ["k"], ["x", "y"], "series", "v")
    back = pivot_mean(long, ["k"], "series", "v", {"x": "x", "y": "y"})
    expected = [r for r in data if r[1] is not None or r[2] is not None]
    assert_same_rows(rows(back.select("k", "x", "y")), expected)


@SETTINGS
@given(st.lists(st.tuples(st.text(alphabet="ab ", min_size=0, max_size=3), st.integers(0, 3)), min_size=1, max_size=40))
def test_positions_follow_the_order_whatever_the_partitioning(spark, data):
    df = spark.createDataFrame(data, "name string, n int").repartition(5)
    got = rows(with_position(df, [F.col("name").asc(), F.col("n").asc()], partitions=3))
    ordered = sorted(data, key=lambda r: (r[0].encode("utf-8"), r[1]))
    assert sorted(r[2] for r in got) == list(range(1, len(data) + 1))
    assert [tuple(r[:2]) for r in sorted(got, key=lambda r: r[2])] == [tuple(r) for r in ordered]


def test_heavy_hitters_against_exact_totals(spark):
    rng = random.Random(3)
    # one key holds a third of the weight, a few hold around 5-10%, a long tail holds the rest
    data = [("hot", rng.randint(50, 150)) for _ in range(2000)]
    for key, n in [("k1", 700), ("k2", 500), ("k3", 380), ("k4", 300)]:
        data += [(key, rng.randint(50, 150)) for _ in range(n)]
    data += [(f"t{i}", rng.randint(1, 150)) for i in range(2500)]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "key string, w bigint").repartition(7)
    total = sum(w for _, w in data)
    exact = {}
    for k, w in data:
        exact[k] = exact.get(k, 0) + w
    found = {r[0]: r[1] for r in rows(heavy_hitters(df, "key", ["w"], 0.05, 0.01))}
    for k, w in exact.items():
        if w >= 0.05 * total:
            assert k in found
        if w < 0.04 * total:
            assert k not in found
    for k, est in found.items():
        assert exact[k] - 0.01 * total <= est <= exact[k]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from panelkit.plans.cases import country_year_sums

    folder = f"{data_root}/sf0.001"
    wide = spark.read.parquet(f"{folder}/case_wide.parquet")
    a = rows(country_year_sums(wide).select("country", "year", "cases", "rows"))
    b = rows(country_year_sums(wide.repartition(11)).select("country", "year", "cases", "rows"))
    assert_same_rows(a, b)


def test_detail_sums_equal_country_totals(spark, data_root):
    from panelkit.plans.cases import top_group_breakdown

    df = top_group_breakdown(spark, f"{data_root}/sf0.001")
    per_country = df.groupBy("country").agg(F.sum("agg_sum").alias("s"), F.max("cases").alias("c"))
    assert all(r["s"] == r["c"] for r in per_country.collect())


def test_repeated_rows_is_exact_despite_shared_fingerprints(spark):
    from collections import Counter

    from panelkit.operators.repeats import repeated_rows

    # (1, null) and (null, 1) share a fingerprint, as xxhash64 skips nulls, but are different rows
    data = [(1, None), (None, 1), (2, 3), (2, 3), (2, 3), (None, None), (None, None), (3, 2)]
    df = spark.createDataFrame(data, "a int, b int").repartition(3)
    expected = [(*row, n) for row, n in Counter(data).items() if n > 1]
    assert_same_rows(rows(repeated_rows(df)), expected)
