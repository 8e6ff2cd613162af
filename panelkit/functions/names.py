"""Safe column references.

Series ids and CSV headers contain dots, spaces and brackets
(``EN.GHG.CO2.MT.CE.AR5``, ``sepal.length``, ``Annual Income (k$)``).  A bare
``F.col('a.b')`` reads that as a struct field, so every name taken from data
or a schema goes through :func:`quote`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference for a name that may contain dots or spaces."""
    return F.col(quote(name))
