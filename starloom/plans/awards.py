"""Public spending awards: current versions, star schema, KPIs and quality gates.

An award is delivered once per version; every analysis starts from the
current version of each award (latest ``last_modified``, then the largest
amount). Fiscal years start in October.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.classify import keyword_classify, lookup
from starloom.functions.dates import fiscal_quarter, fiscal_year
from starloom.functions.geo import STATE_NAMES
from starloom.functions.keys import folded_key
from starloom.functions.text import acronym, strip_all, upper_name
from starloom.operators.components import connected_components
from starloom.operators.pick import latest_version
from starloom.operators.quality import orphan_report, star_validation
from starloom.operators.ranking import exact_percentiles, rank_within, top_k_per_group
from starloom.operators.scalars import lit_or_null, scalar_row
from starloom.session import configure, output_dir
from starloom.sources.sinks import stage, write_tables
from starloom.sources.tables import read_any, read_table

# Recipient type by the first keyword found in the recipient name (case-insensitive).
RECIPIENT_TYPE_RULES = [
    (("llc", "inc", "corp", "ltd", "company"), "Corporation"),
    (("university", "college", "school"), "Educational"),
    (("hospital", "medical", "health"), "Healthcare"),
    (("state of", "county", "city of", "government"), "Government"),
    (("foundation", "nonprofit", "association"), "Nonprofit"),
]

# Award type codes of procurement contracts; every other code is assistance.
CONTRACT_TYPES = ("A", "B", "C", "D")


def current_awards(awards: DataFrame) -> DataFrame:
    """The current version of every award, with its fiscal year and quarter."""
    cur = latest_version(awards, "award_id")
    return cur.withColumn("fiscal_year", fiscal_year(F.col("start_date"))).withColumn(
        "fiscal_quarter", fiscal_quarter(F.col("start_date"))
    )


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


# ---------------------------------------------------------------- star schema


def model(current: DataFrame) -> dict[str, DataFrame]:
    """Agency, recipient, location and period dimensions plus the award fact."""
    base = (
        current.withColumn("recipient", upper_name(F.col("recipient_name")))
        .withColumn("recipient_type", keyword_classify(F.col("recipient"), RECIPIENT_TYPE_RULES))
        .withColumn("agency_acronym", acronym(F.col("awarding_agency")))
        .withColumn("_st", F.upper(strip_all(F.col("place_state"))))
        .withColumn("state", F.when(F.col("_st") == "", None).otherwise(F.col("_st")))
        .withColumn("agency_key", folded_key(F.col("awarding_agency")))
        .withColumn("recipient_key", folded_key(F.col("recipient")))
        .withColumn("location_key", folded_key(F.col("state")))
        .withColumn("period_key", folded_key(F.col("fiscal_year"), F.col("fiscal_quarter")))
    )
    fact = base.select(
        "award_id", "agency_key", "recipient_key", "location_key", "period_key", "recipient",
        "recipient_type", "agency_acronym", "state", "fiscal_year", "fiscal_quarter", "award_type",
        "award_amount", "total_outlays",
    )
    dim_agency = base.groupBy("agency_key").agg(
        F.min(strip_all(F.col("awarding_agency"))).alias("awarding_agency"),
        F.min("agency_acronym").alias("agency_acronym"),
    )
    dim_recipient = base.groupBy("recipient_key").agg(
        F.min("recipient").alias("recipient"), F.min("recipient_type").alias("recipient_type")
    )
    dim_location = base.groupBy("location_key").agg(F.min("state").alias("state")).withColumn(
        "state_name", lookup(F.col("state"), STATE_NAMES)
    )
    dim_period = (
        base.groupBy("period_key")
        .agg(F.min("fiscal_year").alias("fiscal_year"), F.min("fiscal_quarter").alias("fiscal_quarter"))
        .withColumn(
            "label",
            F.when(
                F.col("fiscal_year").isNotNull(),
                F.format_string("FY%d-Q%d", F.col("fiscal_year"), F.col("fiscal_quarter")),
            ),
        )
    )
    return {
        "dim_agency": dim_agency,
        "dim_recipient": dim_recipient,
        "dim_location": dim_location,
        "dim_period": dim_period,
        "fact_awards": fact,
    }


def validate(star: dict[str, DataFrame]) -> DataFrame:
    """Null foreign keys and null amounts in the award fact, each allowed under 5%."""
    return star_validation(
        star["fact_awards"],
        ["agency_key", "recipient_key", "location_key", "period_key"],
        ["award_amount"],
        0.05,
        0.05,
    )


def star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, validate and write the awards star; returns the written fact."""
    configure(spark)
    out = output_dir(spark, "awards_star_schema")
    star = model(stage(current_awards(read_table(spark, base_dir, "awards")), out))
    write_tables({**star, "validation": validate(star)}, out)
    return spark.read.parquet(f"{out}/fact_awards")


# ---------------------------------------------------------------- KPI tables


def spend_trends(current: DataFrame) -> DataFrame:
    """Totals, counts and means by agency, by fiscal year and by fiscal quarter."""
    quarter = F.when(
        F.col("fiscal_year").isNotNull(), F.format_string("%d-Q%d", F.col("fiscal_year"), F.col("fiscal_quarter"))
    )
    labels = {"agency": F.col("awarding_agency"), "year": F.col("fiscal_year").cast("string"), "quarter": quarter}
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), label.alias("label")) for g, label in labels.items()])
    return current.select("award_amount", F.inline(grains)).groupBy("grain", "label").agg(
        _sum0("award_amount").alias("total"), F.count(F.lit(1)).alias("awards"), F.avg("award_amount").alias("mean")
    )


def _vendor_year_totals(current: DataFrame) -> DataFrame:
    return current.groupBy("fiscal_year", upper_name(F.col("recipient_name")).alias("vendor")).agg(
        F.sum("award_amount").alias("vendor_total")
    )


def vendor_concentration(current: DataFrame) -> DataFrame:
    """Top-10 and top-20 vendor shares, HHI and its band per fiscal year."""
    vt = _vendor_year_totals(current).where(F.col("vendor_total") > 0)
    per_year = vt.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("vendors"),
        F.sum("vendor_total").alias("total"),
        F.sum(F.col("vendor_total") * F.col("vendor_total")).alias("_sq"),
    )
    top = top_k_per_group(vt, ["fiscal_year"], [("vendor_total", True), ("vendor", False)], 20)
    w = Window.partitionBy("fiscal_year").orderBy(F.col("vendor_total").desc(), F.col("vendor"))
    top = top.withColumn("_pos", F.row_number().over(w)).groupBy("fiscal_year").agg(
        F.sum(F.when(F.col("_pos") <= 10, F.col("vendor_total"))).alias("_top10"),
        F.sum("vendor_total").alias("_top20"),
    )
    res = per_year.join(top, "fiscal_year", "left")
    hhi = 10000.0 * F.col("_sq") / (F.col("total") * F.col("total"))
    return res.select(
        "fiscal_year",
        "vendors",
        "total",
        (F.col("_top10") / F.col("total") * 100).alias("top10_share"),
        (F.col("_top20") / F.col("total") * 100).alias("top20_share"),
        hhi.alias("hhi"),
    ).withColumn(
        "band",
        F.when(F.col("hhi") < 1500, "unconcentrated")
        .when(F.col("hhi") <= 2500, "moderately concentrated")
        .otherwise("highly concentrated"),
    )


def quarter_change(current: DataFrame) -> DataFrame:
    """Total per observed fiscal quarter against the previous observed quarter."""
    q = current.where(F.col("fiscal_year").isNotNull()).groupBy("fiscal_year", "fiscal_quarter").agg(
        _sum0("award_amount").alias("total")
    )
    # One row per observed quarter: a small table, ordered in one task.
    w = Window.orderBy("fiscal_year", "fiscal_quarter")
    q = q.withColumn("prev_total", F.lag("total").over(w))
    return q.withColumn(
        "change",
        F.when(F.col("prev_total") != 0, (F.col("total") - F.col("prev_total")) / F.col("prev_total")),
    )


def vendor_movers(current: DataFrame, top: int = 5) -> DataFrame:
    """Vendors whose average-tie rank improved most from the prior to the latest fiscal year."""
    vt = _vendor_year_totals(current).where(F.col("fiscal_year").isNotNull())
    y = scalar_row(vt, F.max("fiscal_year").alias("y"))["y"]
    if y is None:
        y = 0
    two = vt.where(F.col("fiscal_year").isin(y, y - 1)).withColumn("_recent", F.col("fiscal_year") == y)
    ranked = rank_within(two, ["fiscal_year"], "vendor_total", descending=True, rank_col="_rank", method="average")
    both = ranked.groupBy("vendor").agg(
        F.max(F.when(~F.col("_recent"), F.col("_rank"))).alias("prior_rank"),
        F.max(F.when(F.col("_recent"), F.col("_rank"))).alias("recent_rank"),
        F.max(F.when(F.col("_recent"), F.col("vendor_total"))).alias("recent_total"),
    ).where(F.col("prior_rank").isNotNull() & F.col("recent_rank").isNotNull())
    res = both.withColumn("improvement", F.col("prior_rank") - F.col("recent_rank"))
    return res.orderBy(F.col("improvement").desc(), F.col("vendor").asc()).limit(top).select(
        "vendor", "prior_rank", "recent_rank", "improvement", "recent_total"
    )


def summary_stats(current: DataFrame) -> DataFrame:
    """One-row distribution of award amounts with award, vendor and agency counts.

    Quantiles are exact order statistics computed by a distributed sort, so no
    single task holds every distinct amount.
    """
    a = F.col("award_amount")
    median, p25, p75, p95 = exact_percentiles(current, "award_amount", [0.5, 0.25, 0.75, 0.95])
    return current.agg(
        F.sum(a).alias("total"),
        F.avg(a).alias("mean"),
        F.stddev_samp(a).alias("stddev"),
        F.min(a).alias("min"),
        F.max(a).alias("max"),
        F.count(F.lit(1)).alias("awards"),
        F.count_distinct(upper_name(F.col("recipient_name"))).alias("vendors"),
        F.count_distinct("awarding_agency").alias("agencies"),
    ).select(
        "total", "mean", lit_or_null(median, "double").alias("median"), "stddev", "min", "max",
        lit_or_null(p25, "double").alias("p25"), lit_or_null(p75, "double").alias("p75"), lit_or_null(p95, "double").alias("p95"),
        "awards", "vendors", "agencies",
    )


def agency_year_growth(current: DataFrame) -> DataFrame:
    """Obligations, mean award, count and outlays per agency and fiscal year, with growth."""
    g = current.groupBy("awarding_agency", "fiscal_year").agg(
        _sum0("award_amount").alias("obligations"),
        F.avg("award_amount").alias("mean_award"),
        F.count(F.lit(1)).alias("awards"),
        _sum0("total_outlays").alias("outlays"),
    )
    w = Window.partitionBy("awarding_agency").orderBy(F.col("fiscal_year").asc_nulls_first())
    prev = F.lag("obligations").over(w)
    return g.withColumn(
        "growth_pct",
        F.when(F.col("fiscal_year").isNotNull() & (prev != 0), (F.col("obligations") - prev) / prev * 100),
    )


def recipient_rankings(current: DataFrame) -> DataFrame:
    """Total per recipient with a dense rank by amount."""
    g = current.groupBy(upper_name(F.col("recipient_name")).alias("recipient")).agg(
        _sum0("award_amount").alias("total"),
        F.count(F.lit(1)).alias("awards"),
        F.avg("award_amount").alias("mean_award"),
    )
    from starloom.operators.ranking import global_rank

    return global_rank(g, "total", descending=True, method="dense").withColumn("rank", F.col("rank").cast("int"))


def state_distribution(current: DataFrame) -> DataFrame:
    """Spending per mapped state and fiscal year with its share of the year."""
    st = F.upper(strip_all(F.col("place_state")))
    g = (
        current.withColumn("state", st)
        .where(F.col("state").isin(list(STATE_NAMES)))
        .groupBy("state", "fiscal_year")
        .agg(
            _sum0("award_amount").alias("total"),
            F.count(F.lit(1)).alias("awards"),
            F.avg("award_amount").alias("mean_award"),
        )
    )
    year_total = F.sum("total").over(Window.partitionBy("fiscal_year"))
    return g.withColumn("share_pct", F.when(year_total != 0, F.col("total") / year_total * 100))


def _with_share_of_all(g: DataFrame) -> DataFrame:
    """Each row's share of the sum of ``total``, for tables of one row per code."""
    grand = F.sum("total").over(Window.partitionBy(F.lit(0)))
    return g.withColumn("pct_of_total", F.when(grand != 0, F.col("total") / grand * 100))


def type_mix(current: DataFrame) -> DataFrame:
    """Spending per award type, its family (contract or assistance) and share of the total."""
    g = current.groupBy("award_type").agg(_sum0("award_amount").alias("total"), F.count(F.lit(1)).alias("awards"))
    g = g.withColumn(
        "family",
        F.when(F.col("award_type").isin(*CONTRACT_TYPES), "Contract").when(
            F.col("award_type").isNotNull(), "Assistance"
        ),
    )
    return _with_share_of_all(g).select("award_type", "family", "total", "awards", "pct_of_total")


def industry_mix(current: DataFrame) -> DataFrame:
    """Spending per two-digit industry prefix with its share of the total."""
    g = current.groupBy(F.substring(strip_all(F.col("naics_code")), 1, 2).alias("sector")).agg(
        _sum0("award_amount").alias("total"), F.count(F.lit(1)).alias("awards")
    )
    return _with_share_of_all(g).select("sector", "total", "awards", "pct_of_total")


# ---------------------------------------------------------------- quality gates

# Columns the awards feed must carry, and the identifying columns among them.
EXPECTED_COLUMNS = ("award_id", "recipient_name", "awarding_agency", "award_amount", "start_date", "place_state", "award_type")
KEY_COLUMNS = ("award_id", "recipient_name", "awarding_agency")


def freshness_gate(awards: DataFrame, as_of: dt.date, max_age_days: int = 730, threshold: float = 0.8) -> DataFrame:
    """Freshness from the latest start date: ``max(0, 1 - age/max_age)``; 0.5 without dates."""
    latest = awards.agg(F.max("start_date").alias("latest"))
    age = F.datediff(F.lit(as_of), F.col("latest"))
    score = F.when(F.col("latest").isNull(), F.lit(0.5)).otherwise(
        F.greatest(F.lit(0.0), 1 - age / float(max_age_days))
    )
    return latest.select(
        "latest", age.cast("int").alias("age_days"), score.alias("score"), (score >= threshold).alias("passed")
    )


def value_sanity_gate(current: DataFrame, z_limit: float = 5.0) -> DataFrame:
    """Negative share and extreme z-score share of award amounts, penalty-scored."""
    vals = current.select(F.col("award_amount").alias("x")).where(F.col("x").isNotNull())
    m = scalar_row(vals, F.avg("x").alias("mu"), F.stddev_samp("x").alias("sd"))
    mu, sd = lit_or_null(m["mu"], "double"), lit_or_null(m["sd"], "double")
    z = F.abs((F.col("x") - mu) / sd)
    extreme = F.when(sd.isNull() | (sd == 0), F.lit(False)).otherwise(z > z_limit)
    res = vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.count_if(F.col("x") < 0).cast("double"), F.count(F.lit(1)).cast("double")).alias("negative_share"),
        F.try_divide(F.count_if(extreme).cast("double"), F.count(F.lit(1)).cast("double")).alias("extreme_share"),
    )
    res = res.withColumn("negative_share", F.coalesce("negative_share", F.lit(0.0))).withColumn(
        "extreme_share", F.coalesce("extreme_share", F.lit(0.0))
    )
    issues = (F.col("negative_share") > 0.05).cast("int") + (
        (F.col("n") > 100) & (F.col("extreme_share") > 0.01)
    ).cast("int")
    return res.withColumn("issues", issues).withColumn("score", 1 - 0.15 * F.col("issues")).withColumn(
        "passed", F.col("score") >= 0.85 - 1e-12
    )


def schema_drift_gate(
    awards: DataFrame,
    expected: tuple[str, ...] = EXPECTED_COLUMNS,
    keys: tuple[str, ...] = KEY_COLUMNS,
    max_null_share: float = 0.01,
) -> DataFrame:
    """An issue per missing expected column and per key column with too many nulls.

    The null shares come from one aggregate row; the report is at most one row
    per expected column.
    """
    spark = awards.sparkSession
    present = set(awards.columns)
    issues: list[tuple] = [("missing", c, None) for c in expected if c not in present]
    checked = [k for k in keys if k in present]
    if checked:
        row = awards.agg(
            *[
                F.try_divide(F.count_if(F.col(k).isNull()).cast("double"), F.count(F.lit(1)).cast("double")).alias(k)
                for k in checked
            ]
        ).first()
        issues += [("nulls", k, float(row[k])) for k in checked if row[k] is not None and row[k] > max_null_share]
    n = len(issues)
    rows = [(kind, col, share, n, 1 - 0.1 * n, n == 0) for kind, col, share in issues] or [
        (None, None, None, 0, 1.0, True)
    ]
    return spark.createDataFrame(
        rows, "kind string, column string, null_share double, issues int, score double, passed boolean"
    )


def completeness_gate(awards: DataFrame, columns=KEY_COLUMNS + ("award_amount", "start_date"), threshold: float = 0.90) -> DataFrame:
    """Mean non-null share over ``columns``."""
    shares = [F.try_divide(F.count(c).cast("double"), F.count(F.lit(1)).cast("double")) for c in columns]
    mean = sum(shares[1:], shares[0]) / float(len(shares))
    return awards.agg(F.coalesce(mean, F.lit(0.0)).alias("score")).withColumn("passed", F.col("score") >= threshold)


def uniqueness_gate(df: DataFrame, keys=("award_id",), threshold: float = 0.99) -> DataFrame:
    """Distinct keys over rows."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.try_divide(F.count(F.lit(1)).cast("double"), F.sum("_n").cast("double")), F.lit(0.0)).alias("score")
    ).withColumn("passed", F.col("score") >= threshold)


# Gate weights in the overall score.
GATE_WEIGHTS = {
    "schema_drift": 0.15,
    "freshness": 0.15,
    "completeness": 0.20,
    "uniqueness": 0.15,
    "value_sanity": 0.20,
    "referential_integrity": 0.15,
}


def gated_run(spark: SparkSession, awards: DataFrame, as_of: dt.date, out: str, feed: DataFrame | None = None) -> DataFrame:
    """Clean, model, score six gates, compute the KPI bundle and write everything.

    ``feed`` is the table as delivered, whose own columns the drift gate checks;
    it defaults to ``awards``. Gates never block the later stages; their report is returned with the
    weighted overall score as the ``overall`` row.
    """
    current = current_awards(awards).persist()
    star = model(current)
    fact = star["fact_awards"]
    integrity = [
        orphan_report(fact, k, star[d], k, f"fact_awards.{k} -> {d}")
        for k, d in (
            ("agency_key", "dim_agency"),
            ("recipient_key", "dim_recipient"),
            ("location_key", "dim_location"),
            ("period_key", "dim_period"),
        )
    ]
    integ = integrity[0]
    for r in integrity[1:]:
        integ = integ.unionByName(r)
    gates = (
        schema_drift_gate(awards if feed is None else feed).agg(F.min("score").alias("score")).select(F.lit("schema_drift").alias("gate"), "score")
        .unionByName(freshness_gate(awards, as_of).select(F.lit("freshness").alias("gate"), "score"))
        .unionByName(completeness_gate(awards).select(F.lit("completeness").alias("gate"), "score"))
        .unionByName(uniqueness_gate(fact).select(F.lit("uniqueness").alias("gate"), "score"))
        .unionByName(value_sanity_gate(current).select(F.lit("value_sanity").alias("gate"), "score"))
        .unionByName(integ.agg(F.avg("score").alias("score")).select(F.lit("referential_integrity").alias("gate"), "score"))
    )
    thresholds = {"schema_drift": 1.0, "freshness": 0.8, "completeness": 0.9, "uniqueness": 0.99, "value_sanity": 0.85, "referential_integrity": 0.95}
    gates = gates.withColumn("threshold", lookup(F.col("gate"), thresholds)).withColumn(
        "passed", F.col("score") >= F.col("threshold") - 1e-12
    )
    kpis = {
        "kpi_spend_trends": spend_trends(current),
        "kpi_vendor_concentration": vendor_concentration(current),
        "kpi_quarter_change": quarter_change(current),
        "kpi_vendor_movers": vendor_movers(current),
        "kpi_summary_stats": summary_stats(current),
    }
    write_tables({**star, **kpis, "gates": gates}, out)
    written = spark.read.parquet(f"{out}/gates")
    from starloom.operators.quality import weighted_score

    overall = weighted_score(written, GATE_WEIGHTS, 0.10).select(
        F.lit("overall").alias("gate"), F.col("overall_score").alias("score"), F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("boolean").alias("passed"),
    )
    current.unpersist()
    return written.unionByName(overall)


# ---------------------------------------------------------------- jobs over a table folder

AS_OF = dt.date(2024, 12, 31)


# What the reports use, in table order. All reports read the same columns, so that they pick the
# same version of an award where versions tie, and their totals agree.
REPORT_COLUMNS = (
    "award_id", "last_modified", "award_amount", "recipient_name", "awarding_agency", "award_type", "place_state",
    "naics_code", "total_outlays", "start_date",
)


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every award with the columns that reports use."""
    configure(spark)
    return current_awards(read_table(spark, base_dir, "awards").select(*REPORT_COLUMNS))


def saved_for_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What :func:`summary_stats` reads, written once since it reads it several times."""
    current = _current(spark, base_dir)
    return stage(current, output_dir(spark, "awards_summary_stats"))


def spend_trends_job(spark, base_dir):
    """Spending by agency, fiscal year and fiscal quarter."""
    return spend_trends(_current(spark, base_dir))


def vendor_concentration_job(spark, base_dir):
    """Vendor concentration per fiscal year."""
    return vendor_concentration(_current(spark, base_dir))


def quarter_change_job(spark, base_dir):
    """Quarter-over-quarter spending change."""
    return quarter_change(_current(spark, base_dir))


def vendor_movers_job(spark, base_dir):
    """Top rank improvers between the last two fiscal years."""
    return vendor_movers(_current(spark, base_dir))


def summary_stats_job(spark, base_dir):
    """Award amount distribution summary."""
    return summary_stats(saved_for_summary(spark, base_dir))


def agency_year_growth_job(spark, base_dir):
    """Agency obligations per fiscal year with growth."""
    return agency_year_growth(_current(spark, base_dir))


def recipient_rankings_job(spark, base_dir):
    """Recipient totals with dense ranks."""
    return recipient_rankings(_current(spark, base_dir))


def state_distribution_job(spark, base_dir):
    """Spending per state and fiscal year."""
    return state_distribution(_current(spark, base_dir))


def type_mix_job(spark, base_dir):
    """Spending per award type."""
    return type_mix(_current(spark, base_dir))


def industry_mix_job(spark, base_dir):
    """Spending per two-digit industry prefix."""
    return industry_mix(_current(spark, base_dir))


def freshness_gate_job(spark, base_dir):
    """Freshness gate as of the end of 2024."""
    configure(spark)
    return freshness_gate(read_table(spark, base_dir, "awards"), AS_OF)


def value_sanity_gate_job(spark, base_dir):
    """Value sanity gate on current award amounts."""
    return value_sanity_gate(stage(_current(spark, base_dir).select("award_amount"), output_dir(spark, "awards_value_sanity")))


def schema_drift_gate_job(spark, base_dir):
    """Schema drift gate on the raw feed."""
    configure(spark)
    return schema_drift_gate(read_any(spark, base_dir, "awards"))


def gated_run_job(spark, base_dir):
    """The full gated awards run; returns the gate report."""
    configure(spark)
    out = output_dir(spark, "awards_gated_run")
    return gated_run(spark, read_table(spark, base_dir, "awards"), AS_OF, out, read_any(spark, base_dir, "awards"))


# ---------------------------------------------------------------- incremental current versions


def merge_award_versions(spark: SparkSession, target_dir: str, batch: DataFrame) -> str:
    """Merge a batch of award rows into the keyed target holding each award's current version.

    Safe to rerun after a stop; merging the same batch twice, or batches in any
    order, yields the same target. Returns the committed snapshot path.
    """
    from starloom.operators.upsert import merge_batch

    return merge_batch(spark, target_dir, batch, lambda df: latest_version(df, "award_id"), ["award_id"])


def current_versions_table(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The target table as of its newest committed merge."""
    from starloom.operators.upsert import read_current

    return read_current(spark, target_dir)


def recipient_state_mix(current: DataFrame) -> DataFrame:
    """Spending per recipient and place-of-performance state, with each state's share of the recipient's total.

    States are trimmed and upper-cased; a missing or blank state is its own row (null).
    """
    st = F.upper(strip_all(F.col("place_state")))
    g = current.groupBy(
        upper_name(F.col("recipient_name")).alias("recipient"), F.when(st != "", st).alias("state")
    ).agg(_sum0("award_amount").alias("total"), F.count(F.lit(1)).alias("awards"))
    # One row per (recipient, state): at most one row per state for each recipient.
    rec_total = F.sum("total").over(Window.partitionBy("recipient"))
    return g.withColumn("share_pct", F.when(rec_total != 0, F.col("total") / rec_total * 100))


def recipient_state_mix_job(spark, base_dir):
    """Recipient spending split by state."""
    return recipient_state_mix(_current(spark, base_dir))


def agency_vendor_concentration(current: DataFrame) -> DataFrame:
    """Herfindahl index of vendor spending within each awarding agency and fiscal year.

    Vendors are upper-cased, stripped recipient names; only vendors with a positive
    total count, as in :func:`vendor_concentration`.
    """
    vt = current.groupBy("awarding_agency", "fiscal_year", upper_name(F.col("recipient_name")).alias("vendor")).agg(
        F.sum("award_amount").alias("vendor_total")
    ).where(F.col("vendor_total") > 0)
    g = vt.groupBy("awarding_agency", "fiscal_year").agg(
        F.count(F.lit(1)).alias("vendors"), F.sum("vendor_total").alias("total"),
        F.sum(F.col("vendor_total") * F.col("vendor_total")).alias("_sq"), F.max("vendor_total").alias("_top"),
    )
    hhi = 10000.0 * F.col("_sq") / (F.col("total") * F.col("total"))
    return g.select(
        "awarding_agency", "fiscal_year", "vendors", "total", (F.col("_top") / F.col("total") * 100).alias("top_share"),
        hhi.alias("hhi"),
    )


def agency_vendor_concentration_job(spark, base_dir):
    """Vendor concentration per agency and fiscal year."""
    return agency_vendor_concentration(_current(spark, base_dir))


def organisations(awards: DataFrame) -> DataFrame:
    """The organisation of every recipient name: names that share a registration id, directly or through others.

    An organisation is called by the smallest of its names. Each id links its names
    to the smallest one, so an id with very many names gives one link for each.
    """
    uei = F.upper(strip_all(F.col("recipient_uei")))
    rows = awards.select(upper_name(F.col("recipient_name")).alias("name"), F.when(uei != "", uei).alias("uei"), "award_id").distinct()
    rows = stage(rows, output_dir(awards.sparkSession, "organisations"))
    pairs = rows.where(F.col("uei").isNotNull()).select("name", "uei").distinct()
    links = pairs.join(pairs.groupBy("uei").agg(F.min("name").alias("first_name")), "uei").select(F.col("first_name").alias("a"), F.col("name").alias("b"))
    found = connected_components(links.where("a <> b")).select(F.col("node").alias("name"), "component")
    named = rows.join(found, "name", "left").withColumn("organisation", F.coalesce("component", "name"))
    sizes = named.groupBy("organisation").agg(
        F.count_distinct("name").alias("names"), F.count_distinct("uei").alias("ueis"), F.count_distinct("award_id").alias("awards")
    )
    return named.select("name", "organisation").distinct().join(sizes, "organisation").select("name", "organisation", "names", "ueis", "awards")


def cost_growth(awards: DataFrame) -> DataFrame:
    """How each award's amount has changed over its versions, for awards with two or more."""
    versions = awards.where(F.col("award_amount").isNotNull()).groupBy("award_id", "last_modified").agg(F.max("award_amount").alias("amount"))
    before = F.lag("amount").over(Window.partitionBy("award_id").orderBy("last_modified"))
    g = versions.withColumn("step", F.col("amount") - before).groupBy("award_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("last_modified").alias("first_modified"), F.max("last_modified").alias("last_modified"),
        F.min_by("amount", "last_modified").alias("first_amount"), F.max_by("amount", "last_modified").alias("current_amount"),
        F.max("amount").alias("peak_amount"), F.max("step").alias("largest_step"),
    ).where(F.col("versions") > 1)
    change = F.col("current_amount") - F.col("first_amount")
    return g.select(
        "award_id", "versions", "first_modified", "last_modified", "first_amount", "current_amount", "peak_amount", change.alias("change"),
        (F.try_divide(change, F.abs("first_amount")) * 100).alias("growth_pct"), "largest_step",
    )


def organisations_job(spark, base_dir):
    """Recipients resolved into organisations."""
    configure(spark)
    return organisations(read_table(spark, base_dir, "awards").select("recipient_name", "recipient_uei", "award_id"))


def cost_growth_job(spark, base_dir):
    """Growth of every award since its first version."""
    configure(spark)
    return cost_growth(read_table(spark, base_dir, "awards").select("award_id", "last_modified", "award_amount"))
