"""Hourly balancing-authority readings: star schema, demand and generation KPIs,
renewable penetration, forecast accuracy, coverage and quality gates.

Readings are revised: a (respondent, period, series) can carry several values.
Exact repeated rows are removed; revisions stay. Hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import exact_key
from starloom.operators.ranking import top_k_per_group
from starloom.operators.scalars import lit_or_null, scalar_row
from starloom.session import configure, output_dir
from starloom.sources.sinks import stage, write_tables
from starloom.sources.tables import read_table

# Fuel categories of the star schema, by fuel code.
FUEL_CATEGORY = {
    "COL": "Fossil", "NG": "Fossil", "OIL": "Fossil",
    "NUC": "Nuclear",
    "SUN": "Renewable", "WND": "Renewable", "WAT": "Renewable", "BIO": "Renewable", "GEO": "Renewable",
    "PS": "Storage", "BAT": "Storage",
}
RENEWABLE = ("SUN", "WND", "WAT", "BIO", "GEO")
CLEAN = ("NUC", "SUN", "WND", "WAT", "GEO", "BAT")

# Fuel classes of the daily penetration report (this preset counts OTH as renewable and PET as fossil).
PENETRATION_CLASSES = {
    "renewable": ("SUN", "WND", "WAT", "GEO", "BIO", "OTH"),
    "fossil": ("COL", "NG", "OIL", "PET"),
    "nuclear": ("NUC",),
}

# Regions a complete feed covers.
EXPECTED_REGIONS = ("CAL", "CAR", "CENT", "FLA", "MIDA", "MIDW", "NE", "NY", "NW", "SE", "SW", "TEN", "TEX")


def load(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "grid_readings")


def distinct_rows(readings: DataFrame) -> DataFrame:
    return readings.dropDuplicates()


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def fuel_category(code: Column) -> Column:
    expr = None
    for k, v in FUEL_CATEGORY.items():
        expr = F.when(code == k, v) if expr is None else expr.when(code == k, v)
    return expr.otherwise("Other")


# ---------------------------------------------------------------- star


def _star_rows(readings: DataFrame) -> DataFrame:
    return distinct_rows(readings).where(F.col("data_type").isin("demand", "generation"))


def model(readings: DataFrame, prepared: bool = False) -> dict[str, DataFrame]:
    """Authority, fuel and hour dimensions and the grid fact.

    ``prepared`` means ``readings`` already holds distinct demand and generation rows.
    """
    r = readings if prepared else _star_rows(readings)
    gen = F.col("data_type") == "generation"
    base = (
        r.withColumn("authority_key", exact_key(F.col("respondent")))
        .withColumn("fuel_key", F.when(gen, exact_key(F.col("fueltype"))))
        .withColumn("hour_key", F.date_format(F.col("period"), "yyyyMMddHH").cast("bigint"))
        .withColumn("fuel_category", F.when(gen, fuel_category(F.col("fueltype"))))
        .withColumn("is_renewable", F.when(gen, F.coalesce(F.col("fueltype").isin(*RENEWABLE), F.lit(False))))
        .withColumn("is_clean", F.when(gen, F.coalesce(F.col("fueltype").isin(*CLEAN), F.lit(False))))
        .withColumn("demand_mwh", F.when(~gen, F.col("value")))
        .withColumn("generation_mwh", F.when(gen, F.col("value")))
        .withColumn("day", F.to_date(F.col("period")))
    )
    fact = base.select(
        "authority_key", "fuel_key", "hour_key", "respondent", "region", "period", "fueltype", "fuel_category",
        "is_renewable", "is_clean", "demand_mwh", "generation_mwh", "day",
    )
    dim_authority = base.groupBy("authority_key", "respondent").agg(
        F.min("respondent_name").alias("respondent_name"), F.min("region").alias("region")
    )
    dim_fuel = base.where(gen).select("fuel_key", "fueltype", "fuel_category", "is_renewable", "is_clean").dropDuplicates(["fuel_key"])
    dim_hour = base.select("hour_key", "period").dropDuplicates(["hour_key"]).select(
        "hour_key", "period", F.to_date("period").alias("day"), F.hour("period").alias("hour"),
        F.hour("period").between(14, 19).alias("is_peak"), F.weekday("period").alias("weekday"),
    )
    return {"dim_authority": dim_authority, "dim_fuel": dim_fuel, "dim_hour": dim_hour, "fact_grid": fact}


def star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the grid star, the fact partitioned by day; returns the written fact."""
    out = output_dir(spark, "grid_star_schema")
    star = model(stage(_star_rows(load(spark, base_dir)), out), prepared=True)
    write_tables(star, out, partition_by={"fact_grid": ["day"]})
    return spark.read.parquet(f"{out}/fact_grid").drop("day")


# ---------------------------------------------------------------- KPIs


def demand_by_authority(readings: DataFrame) -> DataFrame:
    d = distinct_rows(readings).where((F.col("data_type") == "demand") & F.col("value").isNotNull())
    g = d.groupBy("respondent").agg(
        F.avg("value").alias("mean"), F.max("value").alias("peak"), F.min("value").alias("min"),
        F.stddev_samp("value").alias("stddev"), F.sum("value").alias("total"), F.count(F.lit(1)).alias("readings"),
    )
    return g.withColumn("load_factor", F.when(F.col("peak") == 0, F.lit(0.0)).otherwise(F.col("mean") / F.col("peak")))


def generation_mix(readings: DataFrame) -> DataFrame:
    g = distinct_rows(readings).where(F.col("data_type") == "generation").groupBy("fueltype").agg(
        _sum0(F.col("value")).alias("total"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.count("value").alias("readings"),
    )
    grand = scalar_row(g, F.sum("total").alias("t"))["t"]
    t = lit_or_null(grand, "double")
    return g.withColumn("pct_of_total", F.when(t != 0, F.col("total") / t * 100))


def renewable_share(readings: DataFrame) -> DataFrame:
    g = distinct_rows(readings).where((F.col("data_type") == "generation") & F.col("value").isNotNull()).groupBy("respondent").agg(
        _sum0(F.when(F.col("fueltype").isin(*RENEWABLE), F.col("value"))).alias("renewable_mwh"),
        F.sum("value").alias("total_mwh"),
    )
    return g.withColumn(
        "renewable_pct", F.when(F.col("total_mwh") == 0, F.lit(0.0)).otherwise(F.col("renewable_mwh") / F.col("total_mwh") * 100)
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    d = distinct_rows(readings).where((F.col("data_type") == "demand") & F.col("value").isNotNull())
    g = d.groupBy(F.hour("period").alias("hour")).agg(F.avg("value").alias("mean_demand"), F.count(F.lit(1)).alias("readings"))
    # At most 24 rows: the mean of hourly means is a window over the whole small table.
    m = F.avg("mean_demand").over(Window.partitionBy(F.lit(1)))
    return g.withColumn("peak_factor", F.when(m != 0, F.col("mean_demand") / m))


def regional_summary(readings: DataFrame) -> DataFrame:
    r = distinct_rows(readings)
    dem = F.col("data_type") == "demand"
    return r.groupBy("region").agg(
        _sum0(F.when(dem, F.col("value"))).alias("demand_mwh"),
        _sum0(F.when(F.col("data_type") == "generation", F.col("value"))).alias("generation_mwh"),
        F.max(F.when(dem, F.col("value"))).alias("peak_demand"),
        F.count_distinct("respondent").alias("authorities"),
    )


def daily_by_class(readings: DataFrame, classes: dict[str, tuple[str, ...]] = PENETRATION_CLASSES) -> DataFrame:
    """Generation per authority and UTC day, pivoted wide by fuel class with percentages."""
    g = distinct_rows(readings).where((F.col("data_type") == "generation") & F.col("value").isNotNull())
    sums = [
        _sum0(F.when(F.col("fueltype").isin(*codes), F.col("value"))).alias(f"{name}_mwh") for name, codes in classes.items()
    ]
    known = [c for codes in classes.values() for c in codes]
    other = _sum0(F.when(~F.coalesce(F.col("fueltype").isin(*known), F.lit(False)), F.col("value"))).alias("other_mwh")
    d = g.groupBy("respondent", F.to_date("period").alias("day")).agg(*sums, other)
    total = sum((F.col(f"{n}_mwh") for n in list(classes) + ["other"]), F.lit(0.0))
    d = d.withColumn("total_mwh", total)
    return d.withColumn(
        "renewable_pct", F.when(F.col("total_mwh") != 0, F.col("renewable_mwh") / F.col("total_mwh") * 100)
    ).withColumn("fossil_pct", F.when(F.col("total_mwh") != 0, F.col("fossil_mwh") / F.col("total_mwh") * 100))


def top_renewable_days(readings: DataFrame, k: int = 10) -> DataFrame:
    d = daily_by_class(readings).where(F.col("total_mwh") > 0)
    return d.orderBy(F.col("renewable_pct").desc(), F.col("respondent"), F.col("day")).limit(k).select(
        "respondent", "day", "renewable_pct", "total_mwh"
    )


def renewable_day_stats(readings: DataFrame) -> DataFrame:
    """Mean, lowest and highest daily renewable percentage per authority, and over all of them in the row without one."""
    g = distinct_rows(readings).where((F.col("data_type") == "generation") & F.col("value").isNotNull())
    days = g.groupBy("respondent", F.to_date("period").alias("day")).agg(
        F.sum("value").alias("total"), _sum0(F.when(F.col("fueltype").isin(*PENETRATION_CLASSES["renewable"]), F.col("value"))).alias("renewable")
    ).where(F.col("total") != 0)
    pct = F.col("renewable") / F.col("total") * 100
    found = days.rollup("respondent").agg(
        F.count(F.lit(1)).alias("days"), F.avg(pct).alias("mean_pct"), F.min(pct).alias("min_pct"), F.max(pct).alias("max_pct"),
        F.sum("total").alias("total_mwh"),
    )
    return found.where(F.col("days") > 0)


def demand_peak_days(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with the highest total demand in each region; the earlier of equal ones comes first."""
    d = distinct_rows(readings).where((F.col("data_type") == "demand") & F.col("value").isNotNull())
    days = d.groupBy("region", F.to_date("period").alias("day")).agg(F.sum("value").alias("demand_mwh"))
    top = top_k_per_group(days, ["region"], [("demand_mwh", True), ("day", False)], k)
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("demand_mwh"), "day"))
    return top.select("region", rank.alias("rank"), "day", "demand_mwh")


def regional_demand_hourly(readings: DataFrame) -> DataFrame:
    d = distinct_rows(readings).where(F.col("data_type") == "demand")
    return d.groupBy("region", F.to_date("period").alias("day"), F.hour("period").alias("hour")).agg(
        _sum0(F.col("value")).alias("demand_mwh"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("respondent"))).alias("authorities"),
    )


def quality_gates(readings: DataFrame) -> DataFrame:
    """Regional coverage and non-negative values, penalty-scored: 100 - 25 per failed gate."""
    s = scalar_row(
        readings,
        F.count_distinct(F.when(F.col("region").isin(*EXPECTED_REGIONS), F.col("region"))).alias("regions"),
        F.count("value").alias("values"),
        F.count_if(F.col("value") >= 0).alias("non_negative"),
    )
    regions = s["regions"] / float(len(EXPECTED_REGIONS))
    nonneg = (s["non_negative"] / s["values"]) if s["values"] else 1.0
    rows = [("regions_seen", regions, 0.5), ("non_negative", nonneg, 0.9)]
    failed = sum(1 for _, v, t in rows if v < t)
    return readings.sparkSession.createDataFrame(
        [(g, float(v), t, v >= t, 100 - 25 * failed) for g, v, t in rows],
        "gate string, value double, threshold double, passed boolean, score int",
    )


def forecast_accuracy(readings: DataFrame) -> DataFrame:
    r = distinct_rows(readings).where(F.col("data_type").isin("demand", "forecast"))
    hourly = r.groupBy("respondent", "period").agg(
        F.avg(F.when(F.col("data_type") == "demand", F.col("value"))).alias("actual"),
        F.avg(F.when(F.col("data_type") == "forecast", F.col("value"))).alias("forecast"),
    ).where(F.col("actual").isNotNull() & F.col("forecast").isNotNull() & (F.col("actual") != 0))
    return hourly.groupBy("respondent").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(F.col("forecast") - F.col("actual")) / F.abs(F.col("actual")) * 100).alias("mape"),
        F.avg(F.col("forecast") - F.col("actual")).alias("bias"),
    )


def gap_report(readings: DataFrame) -> DataFrame:
    r = readings.where(F.col("value").isNotNull())
    g = r.groupBy("respondent", "data_type", "fueltype").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count_distinct("period").alias("observed_hours"),
    )
    expected = ((F.unix_seconds("last_period") - F.unix_seconds("first_period")) / 3600).cast("bigint") + 1
    return g.withColumn("expected_hours", expected).select(
        "respondent", "data_type", "fueltype", "first_period", "last_period", "expected_hours", "observed_hours",
        (F.col("expected_hours") - F.col("observed_hours")).alias("missing_hours"),
        (F.col("observed_hours") / F.col("expected_hours")).alias("coverage"),
    )


def demand_by_authority_job(spark, base_dir):
    """Demand statistics and load factor per authority."""
    return demand_by_authority(load(spark, base_dir))


def generation_mix_job(spark, base_dir):
    """Generation per fuel code with share."""
    return generation_mix(load(spark, base_dir))


def renewable_share_job(spark, base_dir):
    """Renewable share per authority."""
    return renewable_share(load(spark, base_dir))


def hourly_profile_job(spark, base_dir):
    """Mean demand by hour of day."""
    return hourly_profile(load(spark, base_dir))


def regional_summary_job(spark, base_dir):
    """Demand and generation per region."""
    return regional_summary(load(spark, base_dir))


def daily_penetration_job(spark, base_dir):
    """Daily generation by fuel class per authority."""
    return daily_by_class(load(spark, base_dir))


def top_renewable_days_job(spark, base_dir):
    """Ten authority-days with the highest renewable share."""
    return top_renewable_days(load(spark, base_dir))


def regional_demand_hourly_job(spark, base_dir):
    """Demand per region, day and hour."""
    return regional_demand_hourly(load(spark, base_dir))


def quality_gates_job(spark, base_dir):
    """Penalty-scored grid gates."""
    return quality_gates(load(spark, base_dir))


def forecast_accuracy_job(spark, base_dir):
    """Forecast accuracy per authority."""
    return forecast_accuracy(load(spark, base_dir))


def gap_report_job(spark, base_dir):
    """Series coverage per authority."""
    return gap_report(load(spark, base_dir))


def forecast_bias_by_hour(readings: DataFrame) -> DataFrame:
    """Per authority and UTC hour of day: paired hours, mean forecast error and mean absolute percentage error.

    Pairs are formed as in :func:`forecast_accuracy` (revisions averaged, actual non-zero).
    """
    r = distinct_rows(readings).where(F.col("data_type").isin("demand", "forecast"))
    hourly = r.groupBy("respondent", "period").agg(
        F.avg(F.when(F.col("data_type") == "demand", F.col("value"))).alias("actual"),
        F.avg(F.when(F.col("data_type") == "forecast", F.col("value"))).alias("forecast"),
    ).where(F.col("actual").isNotNull() & F.col("forecast").isNotNull() & (F.col("actual") != 0))
    return hourly.groupBy("respondent", F.hour("period").alias("hour")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.col("forecast") - F.col("actual")).alias("bias"),
        F.avg(F.abs(F.col("forecast") - F.col("actual")) / F.abs(F.col("actual")) * 100).alias("mape"),
    )


def forecast_bias_by_hour_job(spark, base_dir):
    """Forecast error per authority and hour of day."""
    return forecast_bias_by_hour(load(spark, base_dir))


def renewable_day_stats_job(spark, base_dir):
    """Daily renewable percentages of every authority in short."""
    return renewable_day_stats(load(spark, base_dir))


def demand_peak_days_job(spark, base_dir):
    """Peak demand days of every region."""
    return demand_peak_days(load(spark, base_dir))


#: Hours that a demand forecast covers.
FORECAST_HOURS = 168
#: Readings of one hour of day that an authority needs to count as much as the pattern of all authorities.
PATTERN_READINGS = 20


def demand_forecast(readings: DataFrame, out_dir: str, hours: int = FORECAST_HOURS) -> DataFrame:
    """Forecast the last ``hours`` hours of demand from what came before them, beside what was observed.

    An authority's forecast is its mean demand plus its daily pattern. Patterns are
    measured in standard deviations, so that authorities of any size share one; an
    authority departs from it the more, the more readings it has at that hour.
    """
    demand = distinct_rows(readings).where((F.col("data_type") == "demand") & F.col("value").isNotNull())
    hourly = stage(demand.groupBy("respondent", F.date_trunc("hour", "period").alias("hour")).agg(F.avg("value").alias("actual")), out_dir)
    last = lit_or_null(scalar_row(hourly, F.max("hour").alias("last"))["last"], "timestamp")
    start = last - F.make_dt_interval(hours=F.lit(hours - 1))

    past = hourly.where(F.col("hour") < start)
    levels = past.groupBy("respondent").agg(F.avg("actual").alias("mean"), F.stddev_pop("actual").alias("spread"))
    stray = F.coalesce(F.try_divide(F.col("actual") - F.col("mean"), F.col("spread")), F.lit(0.0))
    own = past.join(levels, "respondent").groupBy("respondent", F.hour("hour").alias("hour_of_day")).agg(
        F.sum(stray).alias("total"), F.count(F.lit(1)).alias("n")
    )
    shared = own.groupBy("hour_of_day").agg((F.sum("total") / F.sum("n")).alias("usual"))
    covered = levels.select("*", F.explode(F.sequence(start, last, F.make_dt_interval(hours=F.lit(1)))).alias("hour"))
    usual = F.coalesce(F.col("usual"), F.lit(0.0))
    pattern = usual + F.coalesce((F.col("total") - F.col("n") * usual) / (F.col("n") + PATTERN_READINGS), F.lit(0.0))
    return (
        covered.withColumn("hour_of_day", F.hour("hour")).join(shared, "hour_of_day", "left")
        .join(own, ["respondent", "hour_of_day"], "left").join(hourly, ["respondent", "hour"], "left")
        .select("respondent", "hour", "actual", (F.col("mean") + F.col("spread") * pattern).alias("forecast"))
    )


def demand_forecast_job(spark, base_dir):
    """Hourly demand of every authority in the last week, forecast and observed."""
    return demand_forecast(load(spark, base_dir), output_dir(spark, "grid_demand_forecast"))


def totals(readings: DataFrame) -> DataFrame:
    """One row on the whole feed: readings, authorities, regions, days, and total demand and generation in MWh."""
    of = lambda kind: _sum0(F.when(F.col("data_type") == kind, F.col("value")))
    days = distinct_rows(readings).groupBy("respondent", "region", F.to_date("period").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), of("demand").alias("demand"), of("generation").alias("generation")
    )
    return days.agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), F.count_distinct("respondent").alias("authorities"),
        F.count_distinct("region").alias("regions"), F.count_distinct("day").alias("days"),
        _sum0(F.col("demand")).alias("demand_mwh"), _sum0(F.col("generation")).alias("generation_mwh"),
    )


def totals_job(spark, base_dir):
    """Totals of all grid readings in one row."""
    return totals(load(spark, base_dir))
