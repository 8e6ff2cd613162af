"""Headed CSV with the common spreadsheet missing-value tokens.

Spark's CSV reader takes a single ``nullValue``, and an ``NA`` cell makes an
integer column infer as text.  So the scan reads every column as a string,
turns any of the tokens below into null in every column, and only then
casts to the declared types (strictly: a malformed number fails the job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.names import col

# Cell texts read as missing, as spreadsheet tools and pandas treat them.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Dialect shared by the writer and the reader: comma separated, a header
# line, text quoted with '"' and inner quotes doubled, white space kept.
_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


_MALFORMED = "_malformed_line"


def write_csv(df: DataFrame, path: str) -> None:
    """Land a table as headed CSV part files; nulls become empty cells."""
    df.write.mode("overwrite").options(**_DIALECT).option("nullValue", "").csv(path)


def null_tokens(value, tokens: list[str] = NA_TOKENS):
    """Null when the cell text is one of the missing-value tokens."""
    return F.when(value.isin(tokens), F.lit(None).cast("string")).otherwise(value)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text cell holds a line break, which rules out reading the table's CSV line by line."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    found = [col(c).contains("\n") | col(c).contains("\r") for c in texts]
    return bool(texts) and bool(df.where(F.coalesce(*[F.when(x, True) for x in found], F.lit(False))).take(1))


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema])


def scan_csv(
    spark: SparkSession, path: str, schema: T.StructType, tokens: list[str] = NA_TOKENS, line_breaks: bool = True
) -> DataFrame:
    """Read headed CSV into ``schema``: tokens become null, then cells are cast.

    Quoted text may hold line breaks, so a file is read by one task.  Where it
    holds none, ``line_breaks=False`` lets several tasks share a file.  Columns
    are taken by position from the declared schema, which must list them in
    header order.  Text other than the tokens is kept exactly, white space
    included.  A malformed line fails the job; :func:`scan_csv_lines` sets such
    lines aside instead.
    """
    reader = spark.read.options(**_DIALECT).option("multiLine", line_breaks).option("mode", "FAILFAST")
    raw = reader.option("columnPruning", "false").schema(_as_text(schema)).csv(path)
    return raw.select(
        [null_tokens(col(f.name), tokens).cast(f.dataType).alias(f.name) for f in schema]
    )


def scan_csv_lines(
    spark: SparkSession, path: str, schema: T.StructType, tokens: list[str] = NA_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """Read headed CSV without quoted line breaks: the rows, and the lines that don't fit the schema.

    Large files are split over tasks.  A line is set aside (column ``line``) if it
    has too few or too many cells, or a cell that its column's type can't hold;
    in the latter case its text is put together again from the cells.
    """
    text_schema = _as_text(schema).add(_MALFORMED, "string")
    reader = spark.read.options(**_DIALECT).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _MALFORMED)
    raw = reader.option("columnPruning", "false").schema(text_schema).csv(path)
    cells = {f.name: null_tokens(col(f.name), tokens) for f in schema}
    unfit = [cells[f.name].isNotNull() & cells[f.name].try_cast(f.dataType).isNull() for f in schema]
    bad = col(_MALFORMED).isNotNull() | F.exists(F.array(*unfit), lambda x: x)
    text = F.to_csv(F.struct(*[col(f.name) for f in schema]), {"quote": '"', "escape": '"'})
    rows = raw.where(~bad).select([cells[f.name].cast(f.dataType).alias(f.name) for f in schema])
    return rows, raw.where(bad).select(F.coalesce(col(_MALFORMED), text).alias("line"))


def scan_csv_inferred(spark: SparkSession, path: str, tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Read headed CSV whose types are not declared.

    Every column is read as text, tokens are nulled and each column is then
    given the narrowest of int, bigint, double or string that holds all its
    remaining cells.  The type choice costs one extra pass over the file.
    """
    raw = spark.read.options(**_DIALECT).option("multiLine", "true").option("mode", "FAILFAST").option("inferSchema", "false").csv(path)
    cleaned = raw.select([null_tokens(col(c), tokens).alias(c) for c in raw.columns])
    checks = []
    for c in raw.columns:
        v = col(c)
        for kind in ("int", "bigint", "double"):
            ok = F.bool_and(v.isNull() | v.try_cast(kind).isNotNull())
            checks.append(F.coalesce(ok, F.lit(True)).alias(f"{c}\u0000{kind}"))
    fits = cleaned.agg(*checks).first().asDict()
    out = []
    for c in raw.columns:
        kind = next((k for k in ("int", "bigint", "double") if fits[f"{c}\u0000{k}"]), "string")
        out.append(col(c).cast(kind).alias(c) if kind != "string" else col(c))
    return cleaned.select(out)
