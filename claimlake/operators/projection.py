"""Projection helpers that avoid re-evaluating expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new ``columns``, each evaluated exactly once per row.

    Predicate pushdown through a regular projection inlines the expression at every reference to the column, so
    parsing or regex matching can run many times. A generator prevents this, even if it emits only one row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )
