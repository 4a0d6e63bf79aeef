"""Vulnerability records: flatten payloads, enrich with exploitation feeds,
score priority, and report severities, weaknesses and quality gates.

Each record's payload is JSON text parsed with a declared schema; text that is
not a JSON object is counted and skipped, never fatal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.pick import pick_per_key
from starloom.operators.scalars import scalar_row
from starloom.session import configure, output_dir
from starloom.sources.sinks import write_tables
from starloom.sources.tables import read_table

_CVSS = "array<struct<cvssData: struct<baseScore: double, baseSeverity: string>, baseSeverity: string>>"
PAYLOAD_SCHEMA = (
    "descriptions array<struct<lang: string, value: string>>, "
    f"metrics struct<cvssMetricV31: {_CVSS}, cvssMetricV30: {_CVSS}, cvssMetricV2: {_CVSS}>, "
    "weaknesses array<struct<description: array<struct<lang: string, value: string>>>>"
)
VALID_SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "NONE", "UNKNOWN")
DESCRIPTION_CHARS = 500


def load(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, base_dir, "cves"), read_table(spark, base_dir, "cve_signals")


def latest_records(cves: DataFrame) -> DataFrame:
    """Latest record per cve_id (then smallest payload), with a validity flag."""
    rows = pick_per_key(cves, ["cve_id"], [("last_modified", True), ("payload", False)])
    return rows.withColumn("_valid", F.json_object_keys(F.col("payload")).isNotNull())


def flatten(records: DataFrame) -> DataFrame:
    """Typed columns from valid payloads."""
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    r = records.where("_valid").withColumn("_p", p)
    v3 = F.coalesce(F.try_element_at("_p.metrics.cvssMetricV31", F.lit(1)), F.try_element_at("_p.metrics.cvssMetricV30", F.lit(1)))
    v2 = F.try_element_at("_p.metrics.cvssMetricV2", F.lit(1))
    en = F.try_element_at(F.filter("_p.descriptions", lambda d: d["lang"] == "en"), F.lit(1))
    values = F.flatten(F.transform(F.coalesce("_p.weaknesses", F.array()), lambda w: F.transform(F.coalesce(w["description"], F.array()), lambda d: F.trim(d["value"]))))
    cwes = F.filter(values, lambda v: v.startswith("CWE-"))
    return r.select(
        "cve_id", "published", "last_modified",
        v3["cvssData"]["baseScore"].alias("cvss_v3"),
        v2["cvssData"]["baseScore"].alias("cvss_v2"),
        F.coalesce(v3["cvssData"]["baseSeverity"], v3["baseSeverity"], F.lit("UNKNOWN")).alias("severity"),
        F.substring(en["value"], 1, DESCRIPTION_CHARS).alias("description"),
        F.array_sort(F.array_distinct(cwes)).alias("cwe_ids"),
        cwes.alias("_cwe_all"),
    )


def exploited(signals: DataFrame) -> DataFrame:
    return signals.where(F.col("feed") == "kev").groupBy("cve_id").agg(F.min("date_added").alias("kev_added")).withColumn(
        "in_kev", F.lit(True)
    )


def exploit_probability(signals: DataFrame) -> DataFrame:
    e = signals.where((F.col("feed") == "epss") & F.col("epss").isNotNull())
    return pick_per_key(e, ["cve_id"], [("scored_on", True), ("epss", True)], ["epss"])


def priority(cvss_v3: Column, cvss_v2: Column, epss: Column, in_kev: Column) -> Column:
    return F.round(
        0.5 * F.coalesce(cvss_v3, cvss_v2, F.lit(5.0)) + 3 * F.coalesce(epss, F.lit(0.01)) + 3 * F.when(in_kev, 1).otherwise(0), 2
    )


def enrich(cves: DataFrame, signals: DataFrame) -> DataFrame:
    flat = flatten(latest_records(cves))
    j = flat.join(exploited(signals), "cve_id", "left").join(exploit_probability(signals), "cve_id", "left")
    j = j.withColumn("in_kev", F.coalesce(F.col("in_kev"), F.lit(False)))
    return j.withColumn("priority", priority(F.col("cvss_v3"), F.col("cvss_v2"), F.col("epss"), F.col("in_kev")))


def enrichment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich, count malformed payloads, write; returns the written table."""
    cves, signals = load(spark, base_dir)
    records = latest_records(cves)
    malformed = records.agg(F.count_if(~F.col("_valid")).alias("malformed_payloads"), F.count(F.lit(1)).alias("records"))
    out = output_dir(spark, "cve_enrichment")
    e = enrich(cves, signals).select(
        "cve_id", "published", "cvss_v3", "cvss_v2", "severity", "description", "cwe_ids", "in_kev", "kev_added", "epss", "priority"
    )
    write_tables({"vulnerabilities": e, "load_report": malformed}, out)
    return spark.read.parquet(f"{out}/vulnerabilities")


def priority_top(enriched: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("priority").desc(), F.col("cve_id").asc()]
    top = enriched.orderBy(*order).limit(k)
    # At most k rows: numbering them in one task is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "cve_id", "priority", "cvss_v3", "epss", "in_kev")


def severity_kpis(cves: DataFrame, signals: DataFrame, as_of: dt.date) -> DataFrame:
    flat = flatten(latest_records(cves)).join(exploit_probability(signals), "cve_id", "left")
    g = flat.groupBy("severity").agg(
        F.count(F.lit(1)).alias("cves"), F.avg("cvss_v3").alias("mean_cvss_v3"), F.avg("epss").alias("mean_epss")
    )
    k = exploited(signals)
    s = scalar_row(
        k, F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("kev_added").between(F.date_sub(F.lit(as_of), 30), F.lit(as_of))).alias("recent"),
    )
    return g.withColumn("kev_total", F.lit(s["total"]).cast("bigint")).withColumn("kev_recent", F.lit(s["recent"]).cast("bigint"))


def top_weaknesses(cves: DataFrame, k: int = 10) -> DataFrame:
    flat = flatten(latest_records(cves))
    counts = flat.select(F.explode("_cwe_all").alias("cwe_id")).groupBy("cwe_id").agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("occurrences").desc(), F.col("cwe_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "cwe_id", "occurrences")


def quality_gates(cves: DataFrame) -> DataFrame:
    flat = flatten(latest_records(cves))
    s = scalar_row(
        flat, F.count(F.lit(1)).alias("n"), F.count("cvss_v3").alias("v3"),
        F.count_if(F.col("severity").isin(*VALID_SEVERITIES)).alias("valid"),
    )
    n = s["n"]
    rows = [("cvss3_present", (s["v3"] / n) if n else 0.0, 0.5), ("severity_valid", (s["valid"] / n) if n else 0.0, 1.0)]
    failed = sum(1 for _, v, t in rows if v < t)
    return cves.sparkSession.createDataFrame(
        [(g, float(v), t, v >= t, 100 - 25 * failed) for g, v, t in rows],
        "gate string, value double, threshold double, passed boolean, score int",
    )


AS_OF = dt.date(2025, 1, 1)


def priority_top_job(spark, base_dir):
    """Ten highest-priority vulnerabilities."""
    cves, signals = load(spark, base_dir)
    return priority_top(enrich(cves, signals))


def severity_kpis_job(spark, base_dir):
    """Counts and scores per severity with exploited-catalogue figures."""
    cves, signals = load(spark, base_dir)
    return severity_kpis(cves, signals, AS_OF)


def top_weaknesses_job(spark, base_dir):
    """Ten most frequent weakness ids."""
    cves, _ = load(spark, base_dir)
    return top_weaknesses(cves)


def quality_gates_job(spark, base_dir):
    """Penalty-scored vulnerability gates."""
    cves, _ = load(spark, base_dir)
    return quality_gates(cves)
