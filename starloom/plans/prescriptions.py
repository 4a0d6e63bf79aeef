"""Prescriber-by-drug summaries: star schema, utilisation KPIs and a suppression gate.

Beneficiary counts under 11 are suppressed at the source (null); sums treat
them as unknown (left out), never as zero rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.classify import keyword_classify
from starloom.functions.keys import exact_key
from starloom.functions.text import folded, strip_all
from starloom.operators.quality import star_validation
from starloom.operators.ranking import percentiles_by_group
from starloom.session import configure, output_dir
from starloom.sources.sinks import stage, write_tables
from starloom.sources.tables import read_table

# Generic-name substrings that mark a drug as an opioid.
OPIOIDS = (
    "hydrocodone", "oxycodone", "morphine", "fentanyl", "codeine", "tramadol", "methadone",
    "buprenorphine", "hydromorphone", "oxymorphone",
)
# Generic-name substrings that mark a drug as an antibiotic.
ANTIBIOTICS = (
    "amoxicillin", "azithromycin", "ciprofloxacin", "doxycycline", "cephalexin", "metronidazole",
    "clindamycin", "sulfamethoxazole", "levofloxacin", "penicillin",
)
# Provider-name words that mark an organisation rather than a person.
ORGANISATION_WORDS = ("clinic", "center", "hospital", "health", "medical")


def load(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "prescriptions").dropDuplicates()


def contains_any(text: Column, words) -> Column:
    low = F.lower(text)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(low.contains(w), F.lit(False))
    return cond


def _per(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def _beneficiaries() -> Column:
    return F.coalesce(F.sum("total_beneficiaries"), F.lit(0)).cast("bigint")


def model(rx: DataFrame) -> dict[str, DataFrame]:
    """Prescriber, drug, location and year dimensions and the prescription fact."""
    name = strip_all(F.concat_ws(" ", F.coalesce(F.col("provider_first_name"), F.lit("")), F.coalesce(F.col("provider_last_name"), F.lit(""))))
    base = (
        rx.withColumn("provider_name", name)
        .withColumn("entity_type", keyword_classify(F.col("provider_name"), [(ORGANISATION_WORDS, "Organization")], "Individual"))
        .withColumn("generic", folded(F.col("generic_name")))
        .withColumn("is_opioid", contains_any(F.col("generic"), OPIOIDS))
        .withColumn("is_antibiotic", contains_any(F.col("generic"), ANTIBIOTICS))
        .withColumn("prescriber_key", exact_key(F.col("npi")))
        .withColumn("drug_key", exact_key(F.col("generic"), F.col("brand_name")))
        .withColumn("location_key", exact_key(F.col("state"), F.col("city")))
        .withColumn("cost_per_claim", _per(F.col("total_drug_cost"), F.col("total_claims")))
    )
    fact = base.select(
        "prescriber_key", "drug_key", "location_key", "npi", "provider_name", "entity_type", "generic",
        "brand_name", "is_opioid", "is_antibiotic", "year", "total_claims", "total_day_supply",
        "total_drug_cost", "total_beneficiaries", "cost_per_claim",
    )
    dim_prescriber = base.groupBy("prescriber_key", "npi").agg(
        F.min("provider_name").alias("provider_name"),
        F.min("entity_type").alias("entity_type"),
        F.min(strip_all(F.col("specialty"))).alias("specialty"),
    )
    dim_drug = base.groupBy("drug_key", "generic", "brand_name").agg(
        F.max("is_opioid").alias("is_opioid"), F.max("is_antibiotic").alias("is_antibiotic")
    )
    dim_location = base.select("location_key", "state", "city").dropDuplicates(["location_key"])
    dim_year = base.select("year").distinct()
    return {
        "dim_prescriber": dim_prescriber,
        "dim_drug": dim_drug,
        "dim_location": dim_location,
        "dim_year": dim_year,
        "fact_prescriptions": fact,
    }


def star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, validate and write the prescriptions star; returns the written fact."""
    out = output_dir(spark, "prescriptions_star_schema")
    star = model(stage(load(spark, base_dir), out))
    report = star_validation(
        star["fact_prescriptions"], ["prescriber_key", "drug_key", "location_key"],
        ["total_claims", "total_drug_cost"], 0.05, 0.05,
    )
    write_tables({**star, "validation": report}, out)
    return spark.read.parquet(f"{out}/fact_prescriptions")


def prescriber_summary(rx: DataFrame) -> DataFrame:
    g = rx.groupBy("npi").agg(
        F.sum("total_claims").alias("claims"),
        F.sum("total_drug_cost").alias("cost"),
        _beneficiaries().alias("beneficiaries"),
        F.sum("total_day_supply").alias("day_supply"),
        F.count_distinct(folded(F.col("generic_name"))).alias("drugs"),
    )
    return g.select(
        "npi", "claims", "cost", "beneficiaries", "day_supply", "drugs",
        _per(F.col("cost"), F.col("beneficiaries")).alias("cost_per_beneficiary"),
        _per(F.col("claims"), F.col("beneficiaries")).alias("claims_per_beneficiary"),
        _per(F.col("cost"), F.col("claims")).alias("cost_per_claim"),
    )


def drug_utilization(rx: DataFrame) -> DataFrame:
    g = rx.groupBy(folded(F.col("generic_name")).alias("drug")).agg(
        F.sum("total_claims").alias("claims"),
        F.sum("total_drug_cost").alias("cost"),
        _beneficiaries().alias("beneficiaries"),
        F.sum("total_day_supply").alias("day_supply"),
        F.count_distinct("npi").alias("prescribers"),
    )
    return g.select(
        "drug", "claims", "cost", "beneficiaries", "day_supply", "prescribers",
        _per(F.col("cost"), F.col("claims")).alias("cost_per_claim"),
        _per(F.col("day_supply"), F.col("claims")).alias("days_per_claim"),
    )


def opioid_prescribers(rx: DataFrame) -> DataFrame:
    op = contains_any(F.col("generic_name"), OPIOIDS)
    g = rx.withColumn("_op", op).groupBy("npi").agg(
        F.min(F.upper(strip_all(F.col("state")))).alias("state"),
        F.sum(F.when(F.col("_op"), F.col("total_claims"))).alias("opioid_claims"),
        F.sum(F.when(F.col("_op"), F.col("total_drug_cost"))).alias("opioid_cost"),
        F.sum("total_claims").alias("all_claims"),
        F.max("_op").alias("_any"),
    ).where(F.col("_any"))
    return g.select(
        "npi", "state", "opioid_claims", "opioid_cost", "all_claims",
        (_per(F.col("opioid_claims"), F.col("all_claims")) * 100).alias("opioid_pct"),
    )


def _with_specialty(rx: DataFrame) -> DataFrame:
    s = F.lower(strip_all(F.col("specialty")))
    return rx.withColumn("_spec", s).where(F.col("_spec").isNotNull() & (F.col("_spec") != ""))


def specialty_summary(rx: DataFrame) -> DataFrame:
    g = _with_specialty(rx).groupBy(F.col("_spec").alias("specialty")).agg(
        F.sum("total_claims").alias("claims"),
        F.sum("total_drug_cost").alias("cost"),
        F.count_distinct("npi").alias("prescribers"),
        F.count_distinct(folded(F.col("generic_name"))).alias("drugs"),
    )
    return g.select(
        "specialty", "claims", "cost", "prescribers", "drugs",
        (F.col("claims") / F.col("prescribers")).alias("claims_per_prescriber"),
        _per(F.col("cost"), F.col("claims")).alias("cost_per_claim"),
    )


def specialty_year_view(rx: DataFrame) -> DataFrame:
    ratio = F.when(F.col("total_claims") > 0, F.col("total_drug_cost") / F.col("total_claims"))
    return _with_specialty(rx).groupBy(F.col("_spec").alias("specialty"), "year").agg(
        F.count_distinct("npi").alias("prescribers"),
        F.sum("total_claims").alias("claims"),
        F.sum("total_drug_cost").alias("cost"),
        F.avg(ratio).alias("avg_cost_per_claim"),
    )


def state_summary(rx: DataFrame) -> DataFrame:
    st = F.upper(strip_all(F.col("state")))
    g = rx.withColumn("_st", st).where(F.col("_st").isNotNull() & (F.col("_st") != "")).groupBy(
        F.col("_st").alias("state")
    ).agg(
        F.sum("total_claims").alias("claims"),
        F.sum("total_drug_cost").alias("cost"),
        _beneficiaries().alias("beneficiaries"),
        F.count_distinct("npi").alias("prescribers"),
    )
    return g.select(
        "state", "claims", "cost", "beneficiaries", "prescribers",
        _per(F.col("cost"), F.col("beneficiaries")).alias("cost_per_beneficiary"),
        _per(F.col("claims"), F.col("beneficiaries")).alias("claims_per_beneficiary"),
    )


def prescribers_per_drug_approx(rx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct prescribers per drug (HyperLogLog++, relative std. error ``rsd``)."""
    return rx.groupBy(folded(F.col("generic_name")).alias("drug")).agg(
        F.approx_count_distinct("npi", rsd).cast("double").alias("prescribers_est"),
        F.sum("total_claims").alias("claims"),
    )


def suppression_gate(rx: DataFrame, threshold: float = 0.60) -> DataFrame:
    """Share of rows whose beneficiary count is reported; an empty table passes."""
    g = rx.agg(F.count(F.lit(1)).alias("rows"), F.count("total_beneficiaries").alias("reported"))
    share = F.try_divide(F.col("reported").cast("double"), F.col("rows").cast("double"))
    return g.select(
        "rows", "reported", share.alias("share"), F.lit(threshold).alias("threshold"),
        F.coalesce(share >= threshold, F.lit(True)).alias("passed"),
    )


def prescriber_summary_job(spark, base_dir):
    """Per-prescriber utilisation."""
    return prescriber_summary(load(spark, base_dir))


def drug_utilization_job(spark, base_dir):
    """Per-drug utilisation."""
    return drug_utilization(load(spark, base_dir))


def opioid_prescribers_job(spark, base_dir):
    """Opioid claims per prescriber."""
    return opioid_prescribers(load(spark, base_dir))


def specialty_summary_job(spark, base_dir):
    """Per-specialty utilisation."""
    return specialty_summary(load(spark, base_dir))


def specialty_year_view_job(spark, base_dir):
    """Specialty by year with mean per-row cost per claim."""
    return specialty_year_view(load(spark, base_dir))


def state_summary_job(spark, base_dir):
    """Per-state utilisation."""
    return state_summary(load(spark, base_dir))


def prescribers_per_drug_approx_job(spark, base_dir):
    """Approximate distinct prescribers per drug over all rows."""
    configure(spark)
    return prescribers_per_drug_approx(read_table(spark, base_dir, "prescriptions"))


def suppression_gate_job(spark, base_dir):
    """Beneficiary suppression gate over all rows."""
    configure(spark)
    return suppression_gate(read_table(spark, base_dir, "prescriptions"))


def cost_outliers(rows: DataFrame) -> DataFrame:
    """Prescribers whose cost per claim is far above the quartiles of their specialty in the same year."""
    specialty = F.lower(strip_all(F.col("specialty")))
    p = rows.withColumn("specialty", specialty).where(F.col("specialty") != "").groupBy("specialty", "year", "npi").agg(
        F.sum("total_claims").alias("claims"), F.sum("total_drug_cost").alias("cost")
    ).where(F.col("claims") > 0).withColumn("cost_per_claim", F.col("cost") / F.col("claims"))
    p = stage(p, output_dir(rows.sparkSession, "prescriber_costs"))
    peers = p.groupBy("specialty", "year").agg(F.count(F.lit(1)).alias("peers"))
    quartiles = percentiles_by_group(p, ["specialty", "year"], "cost_per_claim", {"q1": 0.25, "peer_median": 0.5, "q3": 0.75})
    far = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    return p.join(quartiles.join(peers, ["specialty", "year"]), ["specialty", "year"]).where(F.col("cost_per_claim") > far).select(
        "specialty", "year", "npi", "claims", "cost", "cost_per_claim", "peers", "peer_median",
        F.try_divide("cost_per_claim", "peer_median").alias("ratio"),
    )


def cost_outliers_job(spark, base_dir):
    """Prescribers with unusually high cost per claim."""
    return cost_outliers(load(spark, base_dir))
