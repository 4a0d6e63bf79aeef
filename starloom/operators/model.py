"""Generic dimensional-model builders: dimensions, facts, bridges and calendars.

Keys are hashes of natural keys (:func:`starloom.functions.keys.folded_key`),
so a fact computes its foreign keys from its own columns and never joins a
dimension to find them. Dimensions keep one row per natural key, chosen by an
explicit order, so facts never multiply.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.keys import folded_key
from starloom.functions.text import split_tokens
from starloom.operators.pick import OrderItem, pick_per_key


def create_dimension(
    df: DataFrame,
    name: str,
    natural_key: Sequence[str],
    attributes: Sequence[str],
    order: Sequence[OrderItem] = (),
    source: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """One row per natural key with a hashed ``<name>_key``, attributes, ``_loaded_at`` and ``_source``.

    When a natural key has several attribute versions, ``order`` picks one
    (default: attributes ascending, nulls last).
    """
    pick_order = list(order) or [(a, False) for a in attributes]
    dim = pick_per_key(df.select(*natural_key, *attributes), list(natural_key), pick_order, list(attributes))
    dim = dim.withColumn(f"{name}_key", folded_key(*[F.col(c) for c in natural_key]))
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    return dim.select(f"{name}_key", *natural_key, *attributes).withColumn("_loaded_at", stamp).withColumn(
        "_source", F.lit(source or name)
    )


def create_fact(
    df: DataFrame,
    dimension_keys: Mapping[str, Sequence[str]],
    measures: Sequence[str],
    degenerate: Sequence[str] = (),
) -> DataFrame:
    """Fact rows with hashed foreign keys; ``dimension_keys`` maps key column -> natural-key columns.

    The fact keeps its input row count: keys are computed, not looked up.
    """
    keys = [folded_key(*[F.col(c) for c in cols]).alias(k) for k, cols in dimension_keys.items()]
    return df.select(*keys, *degenerate, *measures)


def create_bridge(df: DataFrame, left: tuple[str, Sequence[str]], right: tuple[str, Sequence[str]]) -> DataFrame:
    """Distinct (left key, right key) pairs for a many-to-many link; rows with a null side are left out."""
    (lname, lcols), (rname, rcols) = left, right
    present = F.lit(True)
    for c in list(lcols) + list(rcols):
        present = present & F.col(c).isNotNull()
    return df.where(present).select(
        folded_key(*[F.col(c) for c in lcols]).alias(lname), folded_key(*[F.col(c) for c in rcols]).alias(rname)
    ).distinct()


def multi_value_dimension(df: DataFrame, id_cols: Sequence[str], text_col: str, name: str, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """A dimension of the distinct values of a delimited column and the bridge from ``id_cols`` to it."""
    exploded = df.select(*id_cols, F.explode(split_tokens(F.col(text_col), sep)).alias(name))
    dim = exploded.select(name).distinct().withColumn(f"{name}_key", folded_key(F.col(name)))
    bridge = create_bridge(exploded, ("parent_key", id_cols), (f"{name}_key", [name]))
    return dim, bridge


def date_dimension(spark: SparkSession, start: dt.date = dt.date(2020, 1, 1), end: dt.date = dt.date(2030, 12, 31)) -> DataFrame:
    """A daily calendar from ``start`` to ``end`` inclusive.

    Columns: date_key (yyyyMMdd), date, year, quarter, month, month_name, day,
    weekday (Monday 0), day_name, iso_week, is_weekend and month, quarter and
    year start and end flags. Built from ``spark.range`` so it is generated in
    parallel rather than on the driver.
    """
    days = (end - start).days + 1
    d = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return d.select(
        date_key(F.col("date")).alias("date_key"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.date_format("date", "MMMM").alias("month_name"), F.dayofmonth("date").alias("day"),
        F.weekday("date").alias("weekday"), F.date_format("date", "EEEE").alias("day_name"), F.weekofyear("date").alias("iso_week"),
        (F.weekday("date") >= 5).alias("is_weekend"),
        (F.dayofmonth("date") == 1).alias("is_month_start"), (F.col("date") == F.last_day("date")).alias("is_month_end"),
        (F.col("date") == F.trunc("date", "quarter")).alias("is_quarter_start"),
        (F.col("date") == F.date_sub(F.add_months(F.trunc("date", "quarter"), 3), 1)).alias("is_quarter_end"),
        ((F.month("date") == 1) & (F.dayofmonth("date") == 1)).alias("is_year_start"),
        ((F.month("date") == 12) & (F.dayofmonth("date") == 31)).alias("is_year_end"),
    )


def observed_calendar(df: DataFrame, ts_col: str, grain: str = "hour", peak_hours: tuple[int, int] = (14, 19)) -> DataFrame:
    """Calendar rows for the distinct ``grain`` periods (hour, day, month or year) seen in ``ts_col``."""
    unit = {"hour": "hour", "day": "day", "month": "month", "year": "year"}[grain]
    p = df.select(F.date_trunc(unit, F.col(ts_col)).alias("period")).where(F.col("period").isNotNull()).distinct()
    out = p.select(
        "period", F.year("period").alias("year"), F.quarter("period").alias("quarter"), F.month("period").alias("month"),
        F.dayofmonth("period").alias("day"), F.weekday("period").alias("weekday"),
    )
    if grain == "hour":
        out = out.withColumn("hour", F.hour("period")).withColumn("is_peak", F.col("hour").between(*peak_hours))
    return out
