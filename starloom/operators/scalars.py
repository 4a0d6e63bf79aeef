"""Whole-table scalars used as parameters of a later step.

A grand total or a global moment is one aggregate row. It is computed by one
distributed aggregate and only that row reaches the driver, where it becomes
a literal in the next plan; no table is joined to every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_row(df: DataFrame, *aggs: Column) -> dict:
    """Evaluate ``aggs`` over ``df`` and return them as a dict (one small row)."""
    return df.agg(*aggs).first().asDict()


def lit_or_null(value, dtype: str) -> Column:
    """A typed literal, null when ``value`` is None."""
    return F.lit(value).cast(dtype)
