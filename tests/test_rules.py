"""One test per semantic rule where the obvious Spark call gives a different answer."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import rows, write_tables
from panelkit.functions import default_period, format_metric, nan_to_null, quote
from panelkit.functions.text import decode_measure, decode_measure_sql, sql_literal
from panelkit.operators.enrich import decode_with_fallback, exclude_keys
from panelkit.operators.filters import filter_optional, flagged_keys
from panelkit.operators.reshape import melt, pivot_mean
from panelkit.operators.summarize import top_k
from panelkit.plans.indicators import year_of_label_sql
from panelkit.sources.csv import NA_TOKENS, scan_csv, write_csv


def test_nan_becomes_null_before_sums_and_sorts(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    total = df.select(F.sum(nan_to_null(F.col("v")))).first()[0]
    assert total == 1.0
    assert math.isnan(df.select(F.sum("v")).first()[0])


def test_csv_tokens_are_null_and_other_text_stays(spark, scratch):
    # made-up rows covering every missing-value token and white space that must survive
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    tokens = [(t, None) for t in NA_TOKENS if t != ""]
    text = spark.createDataFrame(tokens + [(" kept ", 1), ('say "hi"', 2), ("NA ", 3)], "name string, n bigint")
    write_csv(text, f"{scratch}/t")
    back = {r[0]: r[1] for r in rows(scan_csv(spark, f"{scratch}/t", schema))}
    assert back[None] is None
    assert back[" kept "] == 1 and back['say "hi"'] == 2 and back["NA "] == 3
    assert len([r for r in rows(scan_csv(spark, f"{scratch}/t", schema)) if r[0] is None]) == len(tokens)


def test_dotted_names_are_quoted(spark):
    df = spark.createDataFrame([(1.0, 2.0)], ["sepal.length", "petal width"])
    assert df.select(F.col(quote("sepal.length"))).first()[0] == 1.0
    long = melt(df, [], ["sepal.length", "petal width"], "key", "value")
    assert sorted(rows(long)) == [("petal width", 2.0), ("sepal.length", 1.0)]


def test_melt_keeps_null_cells(spark):
    df = spark.createDataFrame([("a", 1, None)], "id string, x bigint, y bigint")
    assert sorted(rows(melt(df, ["id"], ["x", "y"])), key=str) == [("a", "x", 1), ("a", "y", None)]


def test_pivot_averages_and_drops_null_values(spark):
    long = spark.createDataFrame(
        [("A", 1, "s", 1.0), ("A", 1, "s", 3.0), ("A", 1, "t", None), ("B", 1, "t", None), (None, 1, "s", 5.0)],
        "k string, y int, series string, v double",
    )
    wide = rows(pivot_mean(long, ["k", "y"], "series", "v", {"s": "S", "t": "T"}))
    assert wide == [("A", 1, 2.0, None)]


def test_measure_decoding(spark):
    df = spark.createDataFrame([("newrel_f65",), (" new_sp_m014 ",), ("new_ep_f1524",)], "k string")
    d = decode_measure("k")
    got = rows(df.select(d["type"], d["sex"], d["age"]))
    assert got == [("rel", "f", "65"), ("sp", "m", "014"), ("ep", "f", "1524")]
    lit = decode_measure_sql(sql_literal("new_sn_f2534"))
    assert spark.range(1).selectExpr(lit["type"], lit["sex"], lit["age"]).first() == ("sn", "f", "2534")


def test_year_labels_prefixed_or_bare_and_strict(spark):
    assert spark.range(1).selectExpr(year_of_label_sql("YR1990"), year_of_label_sql("2015")).first() == (1990, 2015)
    with pytest.raises(Exception):
        spark.range(1).selectExpr(year_of_label_sql("YRxx")).collect()


def test_anti_join_keeps_null_and_unknown_keys(spark):
    facts = spark.createDataFrame([("AAA",), ("WLD",), (None,), ("ZZZ",)], "k string")
    dim = spark.createDataFrame([("AAA", False), ("WLD", True), ("NUL", None)], "id string, agg boolean")
    kept = rows(exclude_keys(facts, "k", flagged_keys(dim, "id", "agg"), "id"))
    assert sorted(kept, key=str) == [("AAA",), ("ZZZ",), (None,)]


def test_decode_falls_back_to_code_and_keeps_blank(spark):
    df = spark.createDataFrame([("R1",), ("R9",), ("",), (None,)], "r string")
    labels = spark.createDataFrame([("R1", "North"), ("", "Blank label")], "code string, label string")
    got = sorted(rows(decode_with_fallback(df, "r", labels, "Region")), key=str)
    assert got == [("", ""), ("R1", "North"), ("R9", "R9"), (None, None)]


def test_top_k_breaks_ties_by_key_and_puts_nulls_last(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", None), ("d", 1.0)], "k string, v double")
    top = rows(top_k(df, [F.col("v").desc_nulls_last(), F.col("k").asc()], 4))
    assert [r[0] for r in top] == ["a", "b", "d", "c"]
    assert [r[2] for r in top] == [1, 2, 3, 4]


def test_membership_filters(spark):
    df = spark.createDataFrame([("x",), (None,)], "r string")
    assert len(rows(filter_optional(df, {"r": []}))) == 2
    assert rows(filter_optional(df, {"r": ["x"]})) == [("x",)]


def test_default_year_is_not_monotonic(spark):
    df = spark.createDataFrame([(2020,), (2021,), (2023,)], "y int")
    assert [r[0] for r in rows(df.select(default_period(F.col("y"))))] == [2020, 2018, 2020]


def test_rounding_is_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(2.5,), (0.125,), (2.675,), (1234567.5,)], "v double")
    whole = [r[0] for r in rows(df.select(format_metric(F.col("v"), 0, True)))]
    two = [r[0] for r in rows(df.select(format_metric(F.col("v"), 2, False)))]
    assert whole == [f"{x:,.0f}" for x in (2.5, 0.125, 2.675, 1234567.5)]
    assert two == [f"{x:.2f}" for x in (2.5, 0.125, 2.675, 1234567.5)]


def test_failed_loads(spark, scratch):
    from panelkit.sources import schemas
    from panelkit.sources.loaders import load_code_labels, load_or_empty

    empty = load_or_empty(spark, f"{scratch}/missing.parquet", schemas.ECONOMY_META)
    assert empty.schema == schemas.ECONOMY_META and empty.count() == 0
    write_tables(spark, scratch, {"region_label": spark.createDataFrame([("R1", "North")], "code string, label string")})
    assert load_code_labels(spark, scratch).count() == 0
    write_tables(spark, scratch, {"income_label": spark.createDataFrame([("I1", "High")], "code string, label string")})
    assert sorted(rows(load_code_labels(spark, scratch))) == [("income", "I1", "High"), ("region", "R1", "North")]
