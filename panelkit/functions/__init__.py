"""Column expressions shared by the operators."""

from panelkit.functions.names import col, quote
from panelkit.functions.numbers import default_period, format_metric, nan_to_null
from panelkit.functions.text import decode_measure

__all__ = [
    "col",
    "decode_measure",
    "default_period",
    "format_metric",
    "nan_to_null",
    "quote",
]
