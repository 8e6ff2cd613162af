"""Numeric expressions: NaN handling, year labels, reporting lag, display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """NaN becomes null.

    In Spark one NaN turns a sum into NaN and sorts above every number;
    treating it as missing keeps sums, means and rankings meaningful.
    """
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def try_parse_period(label: Column) -> Column:
    """Year of a label that is ``YR`` plus four digits or four digits; else null."""
    digits = F.regexp_extract(label, r"^(?:YR)?([0-9]{4})$", 1)
    return F.when(digits != "", digits.cast("int"))


def default_period(max_year: Column, cutoff: int = 2020, lag: int = 3) -> Column:
    """Default year allowing for reporting lag.

    ``max_year - lag`` when ``max_year > cutoff``, else ``max_year``; it is
    deliberately not monotonic (2020 stays 2020, 2021 gives 2018) and is not
    clamped to the first year.
    """
    return F.when(max_year > cutoff, max_year - lag).otherwise(max_year)


def format_metric(value: Column, decimals: int, thousands: bool) -> Column:
    """Display text of a headline figure.

    ``thousands=True`` groups digits with commas (``'1,234'``); otherwise the
    number is written with exactly ``decimals`` decimals and no grouping
    (``'6.00'``).  Both round half-even on the exact binary value.
    """
    if thousands:
        return F.format_number(value, decimals)
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", value, F.lit(pattern))
