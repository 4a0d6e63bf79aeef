"""Bands of a number: right-closed ranges with a label, counted with the empty ones among them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_counts(df: DataFrame, value: Column, edges: Sequence[float], labels: Sequence[str], count: str) -> DataFrame:
    """``band, label`` and the number of rows whose ``value`` lies above one edge and up to and including the next.

    Bands are numbered from 1. Nulls and values beyond the outer edges fall in none.
    """
    inside = [F.count_if((value > low) & (value <= high)) for low, high in zip(edges, edges[1:])]
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.lit(label).alias("label"), n.alias(count)) for i, (label, n) in enumerate(zip(labels, inside), 1)])
    return df.agg(bands.alias("bands")).select(F.inline("bands"))
