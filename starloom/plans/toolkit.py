"""General table jobs: profile manifest, verified fingerprint, rule sets,
orphan-key reports, a generic load template and a cross-domain KPI summary.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.profile import fingerprint, profile
from starloom.operators.quality import orphan_report
from starloom.operators.rules import Rule, validate
from starloom.session import configure, output_dir
from starloom.sources.sinks import write_table
from starloom.sources.tables import read_any, read_table

# ---------------------------------------------------------------- profile and fingerprint


def profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile the awards table and write the profile as a manifest table."""
    configure(spark)
    awards = read_any(spark, base_dir, "awards")
    out = output_dir(spark, "table_profile")
    write_table(profile(awards), f"{out}/awards_profile")
    return spark.read.parquet(f"{out}/awards_profile")


def write_and_verify(df: DataFrame, path: str) -> DataFrame:
    """Fingerprint ``df``, write it, fingerprint the re-read copy and compare."""
    before = fingerprint(df).first()
    write_table(df, path)
    after = fingerprint(df.sparkSession.read.parquet(path)).first()
    return df.sparkSession.createDataFrame(
        [(before["rows"], before["fingerprint"], before["fingerprint"] == after["fingerprint"] and before["rows"] == after["rows"])],
        "rows bigint, fingerprint string, verified boolean",
    )


def fingerprint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the filing facts and verify the re-read copy by fingerprint."""
    configure(spark)
    facts = read_any(spark, base_dir, "filing_facts")
    return write_and_verify(facts, f"{output_dir(spark, 'table_fingerprint')}/filing_facts")


# ---------------------------------------------------------------- rules and integrity

# The prescriptions rule set: required columns, identifier checks, plausible values, unique rows.
PRESCRIPTION_RULES = [
    Rule("required", "npi", "error"),
    Rule("required", "generic_name", "error"),
    Rule("required", "total_claims", "error"),
    Rule("required", "year", "error"),
    Rule("not_null", "npi", "error"),
    Rule("pattern", "npi", "warning", "[0-9]{10}"),
    Rule("range", "total_claims", "warning", (11, 1_000_000)),
    Rule("allowed", "year", "warning", (2019, 2020, 2021, 2022, 2023)),
    Rule("unique", "npi+generic_name+brand_name+year", "error"),
]


def rule_set_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prescriptions rule set with affected rows and score."""
    configure(spark)
    return validate(read_any(spark, base_dir, "prescriptions"), PRESCRIPTION_RULES, value_rules=3)


def orphan_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan keys of credits against titles and of exploitation signals against records."""
    configure(spark)
    credits, titles = read_table(spark, base_dir, "credits"), read_table(spark, base_dir, "titles")
    signals, cves = read_table(spark, base_dir, "cve_signals"), read_table(spark, base_dir, "cves")
    return orphan_report(credits, "tconst", titles, "tconst", "credits.tconst -> titles.tconst").unionByName(
        orphan_report(signals, "cve_id", cves, "cve_id", "cve_signals.cve_id -> cves.cve_id")
    )


# ---------------------------------------------------------------- load template


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case, stripped column names with spaces and dashes as underscores."""
    return df.toDF(*[re.sub(r"[\s\-]+", "_", c.strip().lower()) for c in df.columns])


_TYPES = {"int": "bigint", "float": "double", "str": "string", "bool": "boolean", "datetime": "timestamp", "date": "date"}


def enforce_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Coerce listed columns to logical types; values that do not convert become null."""
    out = df
    for c, t in types.items():
        if c not in df.columns:
            continue
        target = _TYPES.get(t, t)
        col = F.col(c)
        if target == "boolean":
            s = F.lower(F.trim(col.cast("string")))
            conv = F.when(s.isin("true", "1", "yes", "y", "t"), True).when(s.isin("false", "0", "no", "n", "f"), False)
        elif target == "bigint":
            text = col.cast("string")
            conv = F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
        else:
            conv = col.cast("string").try_cast(target) if target != "string" else col.cast("string")
        out = out.withColumn(c, conv)
    return out


def _any_null(keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def load_gate(df: DataFrame, keys: Sequence[str], completeness: float = 0.95, uniqueness: float = 0.99) -> DataFrame:
    """Completeness (non-null share over all cells of ``keys``) and uniqueness (distinct keys over rows)."""
    n_keys = len(keys)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        sum((F.count(k) for k in keys), F.lit(0)).alias("filled"),
        F.count_if(_any_null(keys)).alias("_incomplete"),
    )
    distinct = df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
    both = stats.unionByName(distinct, allowMissingColumns=True).agg(
        F.max("rows").alias("rows"), F.max("filled").alias("filled"), F.max("distinct_keys").alias("distinct_keys"),
        F.max("_incomplete").alias("incomplete_rows"),
    )
    comp = F.when(F.col("rows") > 0, F.col("filled") / (F.col("rows") * n_keys)).otherwise(F.lit(0.0))
    uniq = F.when(F.col("rows") > 0, F.col("distinct_keys") / F.col("rows")).otherwise(F.lit(0.0))
    return both.select(
        "rows", comp.alias("completeness"), uniq.alias("uniqueness"), (F.col("rows") - F.col("incomplete_rows")).alias("complete_key_rows"),
        ((comp >= completeness) & (uniq >= uniqueness) & (F.col("rows") > 0)).alias("passed"),
    )


def template_run(
    df: DataFrame,
    types: dict[str, str],
    steps: Sequence[Callable[[DataFrame], DataFrame]],
    out: str,
    keys: Sequence[str] | None = None,
    fail_on_gate: bool = False,
) -> DataFrame:
    """Normalise names, coerce types, apply ``steps`` in order, gate, then write.

    Keys default to the first three columns. A failed gate stops the write only
    when ``fail_on_gate`` is set; the gate report is returned either way.
    """
    shaped = enforce_types(normalize_columns(df), types)
    for step in steps:
        shaped = shaped.transform(step)
    keys = list(keys) if keys else shaped.columns[:3]
    gate = load_gate(shaped, keys).first()
    if gate["passed"] or not fail_on_gate:
        write_table(shaped, f"{out}/data")
    return df.sparkSession.createDataFrame(
        [(gate["rows"], float(gate["completeness"]), float(gate["uniqueness"]), gate["complete_key_rows"], bool(gate["passed"]), ",".join(keys))],
        "rows bigint, completeness double, uniqueness double, complete_key_rows bigint, passed boolean, keys string",
    )


def template_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the awards feed through the generic template with two user steps."""
    configure(spark)
    awards = read_table(spark, base_dir, "awards")
    types = {"award_id": "str", "award_amount": "float", "total_outlays": "float", "start_date": "date", "last_modified": "datetime"}

    def strip_names(df: DataFrame) -> DataFrame:
        return df.withColumn("recipient_name", F.upper(F.regexp_replace("recipient_name", r"(?U)^\s+|\s+$", "")))

    def positive_only(df: DataFrame) -> DataFrame:
        return df.withColumn("award_amount", F.when(F.col("award_amount") >= 0, F.col("award_amount")))

    return template_run(awards, types, [strip_names, positive_only], output_dir(spark, "etl_template_run"), keys=["award_id", "last_modified"])
