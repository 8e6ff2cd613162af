"""Small operators on built rows."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import rows
from panelkit.operators.columns import conform_schema, rename_columns
from panelkit.operators.nested import array_preview, child_count, find_first
from panelkit.operators.summarize import distinct_labels


def test_distinct_labels(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("",), ("a",)], "r string")
    assert df.agg(distinct_labels("r")).first()[0] == ["a", "b"]


def test_column_steps(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", "b", "c.d"])
    swapped = rename_columns(df, {"a": "b", "b": "a", "missing": "x"})
    assert swapped.columns == ["b", "a", "c.d"] and rows(swapped) == [(1, 2, 3)]
    schema = T.StructType([T.StructField("c.d", T.LongType()), T.StructField("z", T.DoubleType())])
    conformed = conform_schema(df, schema)
    assert conformed.schema == schema and rows(conformed) == [(3, None)]


def test_nested_helpers(spark):
    df = spark.createDataFrame(
        [(1, ["x", "y", "z"]), (2, []), (3, None)], "id int, a array<string>"
    )
    got = rows(df.select("id", child_count(F.col("a")), array_preview(F.col("a"), 2, ", ")).orderBy("id"))
    assert got == [(1, 3, "x, y"), (2, 0, ""), (3, 0, None)]
    assert rows(find_first(df, F.col("id") == 2).select("id")) == [(2,)]
