"""Currency conversion through cross rates via a base currency.

A rate table lists (currency, units per base unit, source). The rate from A to
B is units(B) / units(A), and exactly 1 when the codes match; codes compare
upper-cased. Rates are reduced to one row per currency, a set bounded by the
number of currencies, and broadcast to the amounts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.scalars import scalar_row


def convert(amounts: DataFrame, rates: DataFrame, amount: str, from_col: str, to_col: str) -> DataFrame:
    """Add rate (6 dp), converted amount (4 dp, from the unrounded rate) and the source of the target's rate.

    Amounts in or to an unknown currency drop out. A currency listed more than
    once counts with its smallest rate, so it never repeats an amount.
    """
    r = rates.groupBy(F.upper("currency").alias("_cur")).agg(F.min(F.struct("units_per_base", "source")).alias("_rate"))
    a = amounts.withColumn("_from", F.upper(F.col(from_col))).withColumn("_to", F.upper(F.col(to_col)))
    j = a.join(F.broadcast(r.select(F.col("_cur").alias("_from"), F.col("_rate.units_per_base").alias("_fu"))), "_from").join(
        F.broadcast(r.select(F.col("_cur").alias("_to"), F.col("_rate.units_per_base").alias("_tu"), F.col("_rate.source").alias("source"))), "_to"
    )
    rate = F.when(F.col("_from") == F.col("_to"), F.lit(1.0)).otherwise(F.try_divide("_tu", "_fu"))
    return j.withColumn("_rate", rate).withColumn("converted", F.round(F.col(amount) * F.col("_rate"), 4)).withColumn(
        "rate", F.round("_rate", 6)
    ).drop("_from", "_to", "_fu", "_tu", "_rate")


def rates_in_force(rates: DataFrame, until: dt.date) -> DataFrame:
    """``currency, day, rate, rate_date, source``: the rate of each source that holds on any day up to ``until``.

    A rate holds until the next one of its source. The table has a row for each
    currency, source and day, so dated amounts find their rate by an equi-join,
    however many there are of a currency.
    """
    later = F.lead("rate_date").over(Window.partitionBy("currency", "source").orderBy("rate_date"))
    last = F.coalesce(F.date_sub("later", 1), F.greatest(F.lit(until), "rate_date"))
    return rates.withColumn("later", later).withColumn("day", F.explode(F.sequence("rate_date", last))).drop("later")


def in_euros(facts: DataFrame, rates: DataFrame, sources: Sequence[str] = ("central", "fallback")) -> DataFrame:
    """Dated figures with their ``value_eur`` at the rate of their period end.

    ``rates`` has ``currency, rate_date, rate, source``, with units for one euro.
    The first of ``sources`` with a rate on or before the period end counts.
    Figures without a rate, such as share counts, are left out.
    """
    f = facts.where(F.col("value").isNotNull() & F.col("end_date").isNotNull()).withColumn("currency", F.upper(F.substring_index("unit", "/", 1)))
    until = scalar_row(f, F.max("end_date").alias("d"))["d"] or dt.date(1970, 1, 1)
    place = F.array_position(F.array(*map(F.lit, sources)), F.col("source"))
    best = F.min_by(F.struct("rate", "rate_date", F.col("source").alias("rate_source")), place)
    held = rates_in_force(rates.where(F.col("source").isin(*sources)), until).groupBy("currency", F.col("day").alias("end_date")).agg(best.alias("r"))
    own = F.struct(F.lit(1.0).alias("rate"), F.lit(None).cast("date").alias("rate_date"), F.lit("identity").alias("rate_source"))
    rated = f.join(held, ["currency", "end_date"], "left").withColumn("r", F.when(F.col("currency") == "EUR", own).otherwise(F.col("r")))
    return rated.where(F.col("r").isNotNull()).select(*facts.columns, "currency", "r.*", F.round(F.col("value") / F.col("r.rate"), 4).alias("value_eur"))
