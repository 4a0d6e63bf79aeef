"""Hospital quality: clean facility and measure records, number hospitals, build
the measure fact, score four gates and summarise ratings.

Inputs are two tables: facilities (facility_id, facility_name, citytown, state,
hospital_type, hospital_ownership, hospital_overall_rating as text) and
measures (facility_id, measure_id, score as text). Ratings and scores arrive
as text with placeholders such as ``Not Available``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import record_hash
from starloom.functions.text import blank_to_null, strip_all
from starloom.operators.ranking import dense_ids
from starloom.sources.sinks import write_tables

# Text the sources use for a suppressed or missing value.
MISSING_TOKENS = ("Not Available", "N/A", "Not Applicable")


def _number(c: Column) -> Column:
    return blank_to_null(c, MISSING_TOKENS).try_cast("double")


def clean_facilities(facilities: DataFrame) -> DataFrame:
    """Trimmed ids and names, upper-cased state, numeric rating (placeholders become null)."""
    return facilities.select(
        strip_all(F.col("facility_id")).alias("facility_id"),
        strip_all(F.col("facility_name")).alias("facility_name"),
        strip_all(F.col("citytown")).alias("citytown"),
        F.upper(strip_all(F.col("state"))).alias("state"),
        blank_to_null(F.col("hospital_type")).alias("hospital_type"),
        blank_to_null(F.col("hospital_ownership")).alias("hospital_ownership"),
        _number(F.col("hospital_overall_rating")).alias("rating"),
    )


def clean_measures(measures: DataFrame) -> DataFrame:
    """Trimmed ids and numeric scores (placeholders become null)."""
    return measures.select(
        strip_all(F.col("facility_id")).alias("facility_id"),
        strip_all(F.col("measure_id")).alias("measure_id"),
        _number(F.col("score")).alias("score"),
    )


def hospital_dim(facilities: DataFrame) -> DataFrame:
    """Facilities numbered 1..n by facility id (every row kept, repeats included)."""
    return dense_ids(facilities, [("facility_id", False), ("facility_name", False), ("state", False), ("rating", False)], id_col="hospital_id")


def quality_fact(measures: DataFrame, measure_type: str, snapshot: dt.date) -> DataFrame:
    """Measure fact with its type, snapshot date and a hashed row id."""
    return measures.withColumn("measure_type", F.lit(measure_type)).withColumn("snapshot_date", F.lit(snapshot)).withColumn(
        "fact_id", record_hash(F.col("facility_id"), F.col("measure_id"), F.lit(measure_type), F.lit(snapshot.isoformat()), sep="_", length=12)
    )


def gates(facilities: DataFrame, measures: DataFrame) -> DataFrame:
    """Completeness, uniqueness, rating range and suppression gates, one row each."""
    f = facilities.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("facility_id").alias("ids"),
        F.count("facility_name").alias("names"),
        F.count("state").alias("states"),
        F.count_distinct("facility_id").alias("distinct_ids"),
        F.count("rating").alias("rated"),
        F.count_if(F.col("rating").between(1, 5)).alias("in_range"),
    )
    m = measures.agg(F.count(F.lit(1)).alias("m_rows"), F.count("score").alias("scored"))
    both = f.unionByName(m, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in f.columns + m.columns])
    completeness = F.try_divide(F.col("ids") + F.col("names") + F.col("states"), 3.0 * F.col("rows"))
    uniqueness = F.try_divide("distinct_ids", "rows")
    in_range = F.try_divide("in_range", "rated")
    suppression = F.try_divide("scored", "m_rows")
    rows = F.array(
        F.struct(F.lit("completeness").alias("gate"), completeness.alias("score"), F.lit(0.95).alias("threshold")),
        F.struct(F.lit("uniqueness").alias("gate"), uniqueness.alias("score"), F.lit(0.99).alias("threshold")),
        F.struct(F.lit("rating_range").alias("gate"), in_range.alias("score"), F.lit(0.95).alias("threshold")),
        F.struct(F.lit("suppression").alias("gate"), suppression.alias("score"), F.lit(0.60).alias("threshold")),
    )
    out = both.select(F.inline(rows))
    passed = F.when(F.col("gate") == "suppression", F.coalesce(F.col("score") >= F.col("threshold"), F.lit(True))).otherwise(
        F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    )
    return out.withColumn("passed", passed)


def rating_summaries(hospitals: DataFrame) -> dict[str, DataFrame]:
    """Summary, rating distribution, state comparison, ownership, top and bottom ten."""
    summary = hospitals.agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.count_distinct("state").alias("states"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
    )
    distribution = hospitals.where(F.col("rating").isNotNull()).groupBy("rating").agg(F.count(F.lit(1)).alias("hospitals"))
    by_state = hospitals.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("hospitals"), F.avg("rating").alias("mean_rating"), F.median("rating").alias("median_rating")
    ).orderBy(F.col("hospitals").desc(), F.col("state")).limit(10)
    by_ownership = hospitals.groupBy("hospital_ownership").agg(
        F.count(F.lit(1)).alias("hospitals"), F.avg("rating").alias("mean_rating")
    )
    rated = hospitals.where(F.col("rating").isNotNull())
    top = rated.orderBy(F.col("rating").desc(), F.col("hospital_id")).limit(10)
    bottom = rated.orderBy(F.col("rating").asc(), F.col("hospital_id")).limit(10)
    return {
        "summary": summary, "ratings_distribution": distribution, "state_comparison": by_state,
        "ownership": by_ownership, "top_hospitals": top, "bottom_hospitals": bottom,
    }


def quality_run(spark: SparkSession, facilities: DataFrame, measures: DataFrame, snapshot: dt.date, out: str) -> DataFrame:
    """Clean, number, build the fact, gate and summarise; writes everything and returns the gates."""
    fac = clean_facilities(facilities)
    meas = clean_measures(measures)
    dim = hospital_dim(fac)
    fact = quality_fact(meas, "quality_measure", snapshot)
    report = gates(fac, meas)
    tables = {"dim_hospital": dim, "fact_quality": fact, "gates": report}
    tables.update({f"kpi_{k}": v for k, v in rating_summaries(dim).items()})
    write_tables(tables, out)
    return spark.read.parquet(f"{out}/gates")
