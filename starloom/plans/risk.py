"""Risk metrics for many price series at once, in two conventions.

* arithmetic: annual return = mean daily return x 252, risk-free 2% a year,
  VaR negated, drawdown reported positive;
* geometric: compounded annual return, risk-free 0, VaR as the raw 5% quantile,
  drawdown reported negative, plus day statistics.

A series is one close per day, ordered by day; returns link consecutive
points of the series. All series are computed together: one window pass per
series for returns and running maxima, then one aggregate per series.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.series import with_previous
from starloom.plans.crypto import _bars, calendar_returns

TRADING_DAYS = 252
# The standard normal quantile at 95%, for parametric VaR.
Z_95 = 1.6448536


def series_points(bars: DataFrame, series: str = "coin_id", time: str = "day", price: str = "close") -> DataFrame:
    """(series, time, price) with returns against the previous point and the running maximum."""
    p = bars.where(F.col(price).isNotNull()).select(F.col(series).alias("series"), F.col(time).alias("t"), F.col(price).alias("p"))
    w = Window.partitionBy("series").orderBy("t")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return p.withColumn("r", F.try_divide("p", F.lag("p").over(w)) - 1).withColumn("peak", F.max("p").over(running)).withColumn(
        "dd", F.try_divide("p", "peak") - 1
    )


def return_series(bars: DataFrame, block: Column | None = None) -> DataFrame:
    """Simple, logarithmic and cumulative return at every close of each coin.

    Returns link a close with the one before it, however many days back, and with
    the coin's first. A return on a price of 0 is null, and so is the logarithm of
    a ratio that isn't positive. Series are scanned in blocks, by default of a
    year.
    """
    closes = bars.where(F.col("close").isNotNull()).select("coin_id", "day", "close")
    p = with_previous(closes, "coin_id", "day", "close", F.year("day") if block is None else block)
    ratio = F.try_divide("close", "previous")
    return p.select(
        "coin_id", "day", "close", (ratio - 1).alias("simple_return"), F.when(ratio > 0, F.log(ratio)).alias("log_return"),
        (F.try_divide("close", "first") - 1).alias("cumulative_return"),
    )


def _std_or_zero_ratio(num: Column, den: Column) -> Column:
    return F.when((den.isNull()) | (den == 0), F.lit(0.0)).otherwise(num / den)


def arithmetic(points: DataFrame, risk_free: float = 0.02) -> DataFrame:
    ex = F.col("r") - risk_free / TRADING_DAYS
    g = points.groupBy("series").agg(
        F.count("r").alias("n"),
        F.min_by("p", "t").alias("_first"),
        F.max_by("p", "t").alias("_last"),
        F.avg("r").alias("_mean"),
        F.stddev_samp("r").alias("_std"),
        F.avg(ex).alias("_ex"),
        F.stddev_samp(F.when(F.col("r") < 0, F.col("r"))).alias("_down"),
        F.count_if(F.col("r") < 0).alias("_neg"),
        F.percentile("r", 0.05).alias("_q05"),
        F.min("dd").alias("_dd"),
    ).where(F.col("n") >= 2)
    root = math.sqrt(TRADING_DAYS)
    sortino = F.when(F.col("_neg") < 2, F.when(F.col("_ex") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))).otherwise(
        _std_or_zero_ratio(F.col("_ex"), F.col("_down")) * root
    )
    return g.select(
        F.col("series").alias("coin_id"), "n", (F.try_divide("_last", "_first") - 1).alias("total_return"),
        (F.col("_mean") * TRADING_DAYS).alias("annual_return"), (F.col("_std") * root).alias("volatility"),
        (_std_or_zero_ratio(F.col("_ex"), F.col("_std")) * root).alias("sharpe"), sortino.alias("sortino"),
        (-F.col("_q05")).alias("var_hist_95"), (-(F.col("_mean") - Z_95 * F.col("_std"))).alias("var_param_95"),
        (-F.col("_dd")).alias("max_drawdown"),
    )


def geometric(points: DataFrame) -> DataFrame:
    g = points.groupBy("series").agg(
        F.count("r").alias("n"),
        F.product(F.col("r") + 1).alias("_growth"),
        F.stddev_samp("r").alias("_std"),
        F.stddev_samp(F.when(F.col("r") < 0, F.col("r"))).alias("_down"),
        F.count_if(F.col("r") < 0).alias("_neg"),
        F.percentile("r", 0.05).alias("var_95"),
        F.min("dd").alias("max_drawdown"),
        (F.count_if(F.col("r") > 0) / F.count("r")).alias("positive_share"),
        F.max("r").alias("best_day"),
        F.min("r").alias("worst_day"),
    ).where(F.col("n") >= 2)
    root = math.sqrt(TRADING_DAYS)
    annual = F.pow(F.col("_growth"), TRADING_DAYS / F.col("n")) - 1
    vol = F.col("_std") * root
    g = g.withColumn("annual_return", annual).withColumn("volatility", vol)
    sortino = F.when(F.col("_neg") < 2, F.lit(float("inf"))).otherwise(_std_or_zero_ratio(F.col("annual_return"), F.col("_down") * root))
    return g.select(
        F.col("series").alias("coin_id"), "n", "annual_return", "volatility",
        _std_or_zero_ratio(F.col("annual_return"), F.col("volatility")).alias("sharpe"), sortino.alias("sortino"), "var_95",
        "max_drawdown", "positive_share", "best_day", "worst_day",
    )


def drawdown_periods(points: DataFrame) -> DataFrame:
    """Maximum drawdown per series with the days of its peak and trough."""
    trough = points.groupBy("series").agg(
        F.min("dd").alias("_min"),
        F.min_by(F.struct("t", "peak"), F.struct("dd", "t")).alias("_tr"),
    )
    j = points.join(trough, "series").where((F.col("t") <= F.col("_tr.t")) & (F.col("p") == F.col("_tr.peak")))
    peaks = j.groupBy("series").agg(F.min("t").alias("peak_day"), F.first("_min").alias("_min"), F.first("_tr.t").alias("trough_day"))
    return peaks.select(F.col("series").alias("coin_id"), (-F.col("_min")).alias("max_drawdown"), "peak_day", "trough_day")


def beta_to_market(returns: DataFrame) -> DataFrame:
    """Beta of each series against the equal-weight mean return of all series per day.

    ``returns`` holds (coin_id, day, ret). The market table has one row per day.
    """
    market = returns.groupBy("day").agg(F.avg("ret").alias("mkt"))
    j = returns.join(market, "day")
    g = j.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("shared_days"), F.covar_samp("ret", "mkt").alias("_cov"), F.var_samp("mkt").alias("_var")
    )
    beta = F.when((F.col("shared_days") < 2) | F.col("_var").isNull() | (F.col("_var") == 0), F.lit(1.0)).otherwise(
        F.col("_cov") / F.col("_var")
    )
    return g.select("coin_id", "shared_days", beta.alias("beta"))


def _points(spark, base_dir):
    return series_points(_bars(spark, base_dir))


def arithmetic_job(spark, base_dir):
    """Arithmetic-convention risk metrics per coin."""
    return arithmetic(_points(spark, base_dir))


def geometric_job(spark, base_dir):
    """Geometric-convention risk metrics per coin."""
    return geometric(_points(spark, base_dir))


def drawdown_periods_job(spark, base_dir):
    """Maximum drawdown with peak and trough days per coin."""
    return drawdown_periods(_points(spark, base_dir))


def beta_job(spark, base_dir):
    """Beta of each coin against the equal-weight market."""
    bars = _bars(spark, base_dir).where(F.col("close") != 0)
    return beta_to_market(calendar_returns(bars).select("coin_id", "day", "ret"))


def drawdown_recovery(points: DataFrame) -> DataFrame:
    """Per series, the maximum drawdown's peak and trough and the first later day whose price is back at
    the peak; ``recovery_days`` counts days from the trough, null when not yet recovered."""
    dd = drawdown_periods(points)
    peak_price = points.join(dd.withColumnRenamed("coin_id", "series"), "series").where(F.col("t") == F.col("peak_day")).select(
        "series", F.col("p").alias("_peak_price")
    )
    later = points.join(dd.withColumnRenamed("coin_id", "series"), "series").join(peak_price, "series").where(
        (F.col("t") > F.col("trough_day")) & (F.col("p") >= F.col("_peak_price"))
    ).groupBy("series").agg(F.min("t").alias("recovery_day"))
    out = dd.join(later.withColumnRenamed("series", "coin_id"), "coin_id", "left")
    return out.select(
        "coin_id", "max_drawdown", "peak_day", "trough_day", "recovery_day",
        F.datediff("recovery_day", "trough_day").alias("recovery_days"),
    )


def drawdown_recovery_job(spark, base_dir):
    """Days from each coin's deepest trough back to its prior peak."""
    return drawdown_recovery(_points(spark, base_dir))


def return_series_job(spark, base_dir):
    """Daily returns of every coin."""
    return return_series(_bars(spark, base_dir))
