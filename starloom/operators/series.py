"""Scans along ordered series that are too long for one task.

A series is cut into blocks of time. Each block is scanned by itself, and only
its first and last value are carried to the blocks after it. So the result is the
same however the series is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(points: DataFrame, key: str, time: str, value: str, block: Column) -> DataFrame:
    """``points`` with the series' value before each point (``previous``, null at the start) and its ``first`` value.

    ``points`` has one row for each ``key`` and ``time``, and no null values.
    ``block`` must not fall as ``time`` rises. Blocks with the same number of each
    series are scanned by one task; those without points may be left out.
    """
    points = points.withColumn("_block", block)
    ends = points.groupBy(key, "_block").agg(F.min_by(value, time).alias("_first"), F.max_by(value, time).alias("_last"))
    blocks = Window.partitionBy(key).orderBy("_block")  # one row for each block
    ends = ends.select(key, "_block", F.lag("_last").over(blocks).alias("_before"), F.first("_first").over(blocks).alias("first"))
    inside = Window.partitionBy(key, "_block").orderBy(time)
    found = points.withColumn("previous", F.lag(value).over(inside)).join(ends, [key, "_block"])
    return found.withColumn("previous", F.coalesce("previous", "_before")).drop("_block", "_before")
