"""Wide <-> long reshaping."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import col, quote
from panelkit.functions.text import sql_literal


def melt(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    var_name: str = "key",
    value_name: str = "value",
    value_type: str | None = None,
) -> DataFrame:
    """Wide to long: one row per input row and measure column, null cells kept.

    Measures are cast to one type first (``value_type`` or the first
    measure's type), since mixed measure types cannot share a column.  The
    measure list is written as one SQL expression, so a wide table costs one
    planning call rather than one per column.
    """
    kind = value_type or df.schema[measures[0]].dataType.simpleString()
    items = ", ".join(
        f"struct({sql_literal(m)} AS {quote(var_name)}, CAST({quote(m)} AS {kind}) AS {quote(value_name)})"
        for m in measures
    )
    return df.selectExpr(*[quote(c) for c in ids], f"inline(array({items}))")


def melt_decoded(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    decode_sql: Callable[[str], dict[str, str]],
    value_name: str,
    keep_sql: str | None = None,
) -> DataFrame:
    """Wide to long where each measure name is decoded into attribute columns.

    ``decode_sql`` maps an SQL expression for a name to SQL expressions of its
    attributes.  It is applied to the literal column names, so the decoding
    folds to constants when the plan is optimised and costs nothing per row.
    ``keep_sql`` is a condition on the value column (for example
    ``'cases IS NOT NULL'``) applied in the same stage.
    """
    attr_names = list(decode_sql(sql_literal(measures[0])))
    items = []
    for m in measures:
        attrs = decode_sql(sql_literal(m))
        fields = ", ".join(f"{e} AS {quote(a)}" for a, e in attrs.items())
        items.append(f"struct({fields}, {quote(m)} AS {quote(value_name)})")
    long = df.selectExpr(*[quote(c) for c in ids], f"inline(array({', '.join(items)}))")
    if keep_sql is not None:
        long = long.where(keep_sql)
    return long.selectExpr(*[quote(c) for c in ids], *[quote(a) for a in attr_names], quote(value_name))


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    pivot: str,
    value: str,
    columns: dict[str, str],
) -> DataFrame:
    """Long to wide, one column per known pivot value, duplicates averaged.

    ``columns`` maps each pivot value to its output column name.  Null values
    and null keys are dropped first and groups with no value at all vanish;
    a known pivot value that never occurs still gives an (all-null) column.
    Conditional averages plan a single shuffle, where ``GroupedData.pivot``
    without values needs a second job to discover them.
    """
    clean = df.where(F.col(value).isNotNull())
    for k in keys:
        clean = clean.where(col(k).isNotNull())
    clean = clean.where(col(pivot).isin(list(columns)))
    aggs = [
        F.avg(F.when(col(pivot) == F.lit(v), col(value))).alias(name) for v, name in columns.items()
    ]
    return clean.groupBy(*[col(k) for k in keys]).agg(*aggs)
