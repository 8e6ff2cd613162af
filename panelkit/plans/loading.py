"""Guarded loads of the economy dimension and its label tables, as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources import loaders, schemas
from panelkit.sources.tables import table_path


def load_economy_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The economy dimension with a checked unique, non-null id (the job fails otherwise)."""
    return loaders.load_economy_dim(spark, folder)


def load_code_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Region and income labels read together; both empty if either cannot be read."""
    return loaders.load_code_labels(spark, folder)


def load_economy_meta_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The economy table by path with its declared ten columns, or a typed empty table."""
    return loaders.load_or_empty(spark, table_path(folder, "economy_meta"), schemas.ECONOMY_META)


LOAD_ECONOMY_DIM_SQL = "SELECT id, name, aggregate, region, incomeLevel FROM economy_meta"

LOAD_CODE_LABELS_SQL = """
SELECT 'region' AS kind, code, label FROM region_label
UNION ALL SELECT 'income', code, label FROM income_label
"""

LOAD_ECONOMY_META_OR_EMPTY_SQL = "SELECT * FROM economy_meta"
