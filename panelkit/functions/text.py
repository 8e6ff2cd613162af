"""String expressions: measure-name decoding, labels and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_EDGE_SPACE_SQL = _EDGE_SPACE.replace("\\", "\\\\")


def decode_measure_sql(name_sql: str) -> dict[str, str]:
    """SQL expressions decoding a count column name such as ``new_sp_m014``.

    ``name_sql`` is an SQL expression for the name: a quoted literal (the
    decoding then folds to constants when the plan is optimised) or a
    column.  ``newrel`` becomes ``new_rel``, the name is stripped of white
    space and split on ``_`` at most three times: piece 2 is the case type,
    piece 3 the sex and age band.  The sex is its first character and the
    age band the rest, kept as text so leading zeros stay (``'014'``).
    """
    key = f"regexp_replace(replace({name_sql}, 'newrel', 'new_rel'), '{_EDGE_SPACE_SQL}', '')"
    parts = f"split({key}, '_', 4)"
    sexage = f"get({parts}, 2)"
    return {
        "type": f"get({parts}, 1)",
        "sex": f"substring({sexage}, 1, 1)",
        "age": f"substr({sexage}, 2)",
    }


def decode_measure(column: str) -> dict[str, Column]:
    """Column version of :func:`decode_measure_sql` for a column of names."""
    name_sql = "`" + column.replace("`", "``") + "`"
    return {k: F.expr(v) for k, v in decode_measure_sql(name_sql).items()}


def sql_literal(text: str) -> str:
    """Quote text as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
