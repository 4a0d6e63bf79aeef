"""Company filings: cleaning, star schema, period KPIs, company metrics and gates.

Filing facts arrive long (one row per reported observation). Each metric is
found through an ordered list of concept aliases; when several rows qualify,
the pick is an explicit total order (alias rank, latest period end, latest
filing, greatest accession number, smallest value) computed as one skew-safe
aggregate per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.classify import exact_lookup_rank, keyword_classify
from starloom.functions.keys import exact_key
from starloom.functions.text import strip_all
from starloom.operators.pick import order_key, pick_per_key
from starloom.operators.quality import star_validation, weighted_score
from starloom.operators.ranking import dense_ids, percentiles_by_group
from starloom.operators.scalars import lit_or_null, scalar_row
from starloom.session import configure, output_dir
from starloom.sources.sinks import stage, write_tables
from starloom.sources.tables import read_table

# Periodic report forms and their amendments.
PERIODIC_FORMS = ("10-K", "10-Q", "10-K/A", "10-Q/A")

# Canonical metric -> concept aliases, used when cleaning facts.
CLEAN_METRICS = [
    ("revenue", ["Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet", "RevenuesNetOfInterestExpense"]),
    ("cost_of_revenue", ["CostOfGoodsAndServicesSold", "CostOfRevenue", "CostOfGoodsSold"]),
    ("gross_profit", ["GrossProfit"]),
    ("operating_income", ["OperatingIncomeLoss", "OperatingIncome"]),
    ("net_income", ["NetIncomeLoss", "NetIncome", "ProfitLoss"]),
    ("eps", ["EarningsPerShareDiluted", "EarningsPerShareBasic"]),
    ("assets", ["Assets"]),
    ("liabilities", ["Liabilities"]),
    ("equity", ["StockholdersEquity", "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest"]),
    ("cash", ["CashAndCashEquivalentsAtCarryingValue", "Cash"]),
    ("current_assets", ["AssetsCurrent"]),
    ("current_liabilities", ["LiabilitiesCurrent"]),
    ("operating_cash_flow", ["NetCashProvidedByUsedInOperatingActivities"]),
    ("investing_cash_flow", ["NetCashProvidedByUsedInInvestingActivities"]),
    ("financing_cash_flow", ["NetCashProvidedByUsedInFinancingActivities"]),
    ("capex", ["PaymentsToAcquirePropertyPlantAndEquipment"]),
]

# Metric -> aliases in preference order, for the per-period ratios.
KPI_METRICS = [
    ("revenue", ["Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet", "RevenueNet"]),
    ("gross", ["GrossProfit"]),
    ("operating", ["OperatingIncomeLoss"]),
    ("net", ["NetIncomeLoss", "ProfitLoss"]),
    ("assets", ["Assets"]),
    ("equity", ["StockholdersEquity"]),
    ("current_assets", ["AssetsCurrent"]),
    ("current_liabilities", ["LiabilitiesCurrent"]),
    ("cash", ["CashAndCashEquivalentsAtCarryingValue", "Cash"]),
    ("inventory", ["InventoryNet"]),
    ("debt", ["DebtLongtermAndShorttermCombinedAmount", "LongTermDebt"]),
]

# Metric -> aliases for company-level metrics, coverage and cohort statistics.
COMPANY_METRICS = [
    ("revenue", ["Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet"]),
    ("net_income", ["NetIncomeLoss", "ProfitLoss"]),
    ("gross_profit", ["GrossProfit"]),
    ("operating_income", ["OperatingIncomeLoss"]),
    ("total_assets", ["Assets"]),
    ("total_liabilities", ["Liabilities"]),
    ("equity", ["StockholdersEquity"]),
    ("cash", ["CashAndCashEquivalentsAtCarryingValue"]),
]

COVERAGE_METRICS = [
    ("revenue", ["Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet"]),
    ("net_income", ["NetIncomeLoss", "ProfitLoss"]),
    ("total_assets", ["Assets"]),
    ("total_liabilities", ["Liabilities"]),
    ("equity", ["StockholdersEquity"]),
    ("cash", ["CashAndCashEquivalentsAtCarryingValue"]),
    ("operating_income", ["OperatingIncomeLoss"]),
    ("gross_profit", ["GrossProfit"]),
    ("eps_basic", ["EarningsPerShareBasic"]),
    ("eps_diluted", ["EarningsPerShareDiluted"]),
]

COHORT_METRICS = [
    ("revenue", ["Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet"]),
    ("net_income", ["NetIncomeLoss", "ProfitLoss"]),
    ("total_assets", ["Assets"]),
]

HEADLINE_METRICS = [
    ("revenue", ["Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet"]),
    ("net_income", ["NetIncomeLoss"]),
    ("total_assets", ["Assets"]),
    ("equity", ["StockholdersEquity"]),
    ("eps", ["EarningsPerShareBasic"]),
]

CORE_METRICS = [
    ("revenue", ["Revenues", "RevenueFromContractWithCustomerExcludingAssessedTax", "SalesRevenueNet", "RevenuesNetOfInterestExpense"]),
    ("net_income", ["NetIncomeLoss", "NetIncome", "ProfitLoss"]),
    ("assets", ["Assets"]),
    ("equity", ["StockholdersEquity", "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest"]),
]

# Statement category by the first keyword found in the concept (case-insensitive).
CATEGORY_RULES = [
    (("revenue", "sales", "income", "expense", "cost", "profit", "loss", "earning"), "Income Statement"),
    (("asset", "cash", "inventory", "receivable", "property", "equipment"), "Balance Sheet - Assets"),
    (("liabilit", "payable", "debt", "obligation"), "Balance Sheet - Liabilities"),
    (("equity", "stock", "retain", "capital"), "Balance Sheet - Equity"),
    (("cashflow", "operating", "investing", "financing"), "Cash Flow"),
    (("share", "eps", "dilut"), "Per Share Data"),
]


def load(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "filing_facts")


def without_repeats(facts: DataFrame) -> DataFrame:
    """Facts with exact repeated rows removed."""
    return facts.dropDuplicates()


def period_type(start: Column, end: Column, with_unknown: bool = False) -> Column:
    """instant (no start), quarterly (< 100 days), annual (< 400), else multi-year."""
    days = F.datediff(end, start)
    expr = F.when(start.isNull(), "instant")
    if with_unknown:
        expr = F.when(end.isNull(), "unknown").when(start.isNull(), "instant").when(days < 0, "unknown")
    return expr.when(days < 100, "quarterly").when(days < 400, "annual").otherwise("multi-year")


def metric_category(concept: Column) -> Column:
    return keyword_classify(concept, CATEGORY_RULES)


def _after_end_filed_acc(rank: Column | None = None):
    """Order items: latest end, latest filed, (alias rank), greatest accession, smallest value."""
    return [("end_date", True), ("filed", True)] + ([(rank, False)] if rank is not None else []) + [
        ("accession_number", True),
        ("value", False),
    ]


# ---------------------------------------------------------------- cleaning and star


def clean_facts(facts: DataFrame) -> DataFrame:
    """Facts with a value and period end, typed period and canonical metric."""
    label, _ = exact_lookup_rank(F.col("concept"), CLEAN_METRICS)
    f = without_repeats(facts.where(F.col("value").isNotNull() & F.col("end_date").isNotNull()))
    return f.select(
        "cik", "concept", label.alias("metric"), "unit", "value", "start_date", "end_date",
        period_type(F.col("start_date"), F.col("end_date")).alias("period_type"),
        "form", "accession_number", "filed",
    )


def periodic_facts(facts: DataFrame) -> DataFrame:
    """Periodic-report facts with a value, exact repeats removed."""
    return without_repeats(facts.where(F.col("form").isin(*PERIODIC_FORMS) & F.col("value").isNotNull()))


def company_names(facts: DataFrame) -> DataFrame:
    """One name per company: the trimmed name of its latest filing."""
    named = facts.withColumn("company_name", strip_all(F.col("entity_name")))
    return pick_per_key(
        named,
        ["cik"],
        [("filed", True), ("accession_number", True), ("company_name", False)],
        ["company_name"],
    )


def model(facts: DataFrame, prepared: bool = False) -> dict[str, DataFrame]:
    """Company, metric and period dimensions and the financial fact.

    ``prepared`` means ``facts`` already holds only periodic facts without repeats.
    """
    f = facts if prepared else periodic_facts(facts)
    base = (
        f.withColumn("company_key", exact_key(F.col("cik")))
        .withColumn("metric_key", exact_key(F.col("taxonomy"), F.col("concept")))
        .withColumn("period_key", exact_key(F.col("fiscal_year"), F.col("fiscal_period")))
        .withColumn("metric_category", metric_category(F.col("concept")))
    )
    fact = base.select(
        "company_key", "metric_key", "period_key", "cik", "concept", "metric_category", "unit", "form",
        "accession_number", "fiscal_year", "fiscal_period", "filed", "start_date", "end_date", "value",
    )
    dim_company = company_names(f).withColumn("company_key", exact_key(F.col("cik")))
    dim_metric = (
        base.select("metric_key", "taxonomy", "concept", "metric_category").dropDuplicates(["metric_key"])
    )
    dim_period = (
        base.select("period_key", "fiscal_year", "fiscal_period")
        .dropDuplicates(["period_key"])
        .withColumn("period_label", _period_label())
    )
    return {"dim_company": dim_company, "dim_metric": dim_metric, "dim_period": dim_period, "fact_financials": fact}


def _period_label() -> Column:
    return F.when(
        F.col("fiscal_period").isNotNull() & F.col("fiscal_year").isNotNull(),
        F.concat_ws(" ", F.col("fiscal_period"), F.col("fiscal_year").cast("string")),
    )


def validate(star: dict[str, DataFrame]) -> DataFrame:
    """No null foreign keys; null values under 10%."""
    return star_validation(star["fact_financials"], ["company_key", "metric_key", "period_key"], ["value"], 0.0, 0.10)


def star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, validate and write the filings star; returns the written fact."""
    out = output_dir(spark, "filings_star_schema")
    star = model(stage(periodic_facts(load(spark, base_dir)), out), prepared=True)
    write_tables({**star, "validation": validate(star)}, out)
    return spark.read.parquet(f"{out}/fact_financials")


def fact_view(facts: DataFrame) -> DataFrame:
    """Periodic facts with company name, statement category and period label."""
    f = periodic_facts(facts)
    names = company_names(f)
    return f.join(names, "cik", "left").select(
        "cik", "company_name", "concept", metric_category(F.col("concept")).alias("metric_category"),
        _period_label().alias("period_label"), "unit", "value", "form", "filed",
    )


# ---------------------------------------------------------------- metric picks


def period_kpis(facts: DataFrame) -> DataFrame:
    """Eleven ratios per company and filing period."""
    label, rank = exact_lookup_rank(F.col("concept"), KPI_METRICS)
    # Repeated facts stay: the picks below give the same values with them.
    f = facts.where(F.col("form").isin(*PERIODIC_FORMS) & F.col("value").isNotNull())
    f = f.withColumn("_metric", label).withColumn("_rank", rank).where(F.col("_metric").isNotNull())
    order = [("_rank", False), ("end_date", True), ("filed", True), ("accession_number", True), ("value", False)]
    ok = order_key(f, order)
    aggs = [F.min_by(F.col("value"), F.when(F.col("_metric") == m, ok)).alias(m) for m, _ in KPI_METRICS]
    g = f.groupBy("cik", "fiscal_year", "fiscal_period").agg(*aggs)

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b)

    rev, net, assets, equity = F.col("revenue"), F.col("net"), F.col("assets"), F.col("equity")
    cl = F.col("current_liabilities")
    out = g.select(
        "cik", "fiscal_year", "fiscal_period",
        F.round(ratio(F.col("gross"), rev) * 100, 2).alias("gross_margin"),
        F.round(ratio(F.col("operating"), rev) * 100, 2).alias("operating_margin"),
        F.round(ratio(net, rev) * 100, 2).alias("net_margin"),
        F.round(ratio(net, assets) * 100, 2).alias("roa"),
        F.round(ratio(net, equity) * 100, 2).alias("roe"),
        F.round(ratio(F.col("current_assets"), cl), 2).alias("current_ratio"),
        F.round(ratio(F.col("current_assets") - F.coalesce(F.col("inventory"), F.lit(0.0)), cl), 2).alias("quick_ratio"),
        F.round(ratio(F.col("cash"), cl), 2).alias("cash_ratio"),
        F.round(ratio(F.col("debt"), equity), 2).alias("debt_to_equity"),
        F.round(ratio(F.col("debt"), assets) * 100, 2).alias("debt_to_assets"),
        F.round(ratio(equity, assets) * 100, 2).alias("equity_ratio"),
    )
    ratios = out.columns[3:]
    return out.where(F.coalesce(*[F.col(c) for c in ratios]).isNotNull())


def latest_year_metrics(facts: DataFrame) -> DataFrame:
    """Each company's latest fiscal year: eight amounts and four margins as fractions."""
    label, rank = exact_lookup_rank(F.col("concept"), COMPANY_METRICS)
    f = facts.where(
        F.col("value").isNotNull() & F.col("fiscal_year").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("unit") == "USD")
    ).withColumn("_metric", label).withColumn("_rank", rank)
    # The fiscal year leads the order, so each metric's pick carries its own latest year;
    # it counts only when that is the company's latest year.
    order = [("fiscal_year", True)] + _after_end_filed_acc(F.col("_rank"))
    ok = order_key(f, order)
    aggs = [F.max("fiscal_year").alias("latest_year")] + [
        F.min_by(F.struct("fiscal_year", "value"), F.when(F.col("_metric") == m, ok)).alias(f"_{m}")
        for m, _ in COMPANY_METRICS
    ]
    g = f.groupBy("cik").agg(*aggs)
    cols = [
        F.when(F.col(f"_{m}.fiscal_year") == F.col("latest_year"), F.col(f"_{m}.value")).alias(m)
        for m, _ in COMPANY_METRICS
    ]
    g = g.select("cik", "latest_year", *cols)

    def frac(a: str, b: str) -> Column:
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))

    return g.select(
        "cik", "latest_year", *[m for m, _ in COMPANY_METRICS],
        frac("net_income", "revenue").alias("net_margin"),
        frac("gross_profit", "revenue").alias("gross_margin"),
        frac("net_income", "total_assets").alias("roa"),
        frac("net_income", "equity").alias("roe"),
    )


def cohort_benchmarks(facts: DataFrame) -> DataFrame:
    """Distribution of revenue, net income and assets across companies in the latest year."""
    label, rank = exact_lookup_rank(F.col("concept"), COHORT_METRICS)
    f = facts.where(F.col("value").isNotNull() & F.col("fiscal_year").isNotNull() & (F.col("unit") == "USD"))
    y = scalar_row(f, F.max("fiscal_year").alias("y"))["y"]
    f = f.where(F.col("fiscal_year") == lit_or_null(y, "int")).withColumn("metric", label).withColumn("_rank", rank)
    f = f.where(F.col("metric").isNotNull())
    per_company = pick_per_key(f, ["metric", "cik"], _after_end_filed_acc(F.col("_rank")), ["value"])
    per_company = stage(per_company, output_dir(facts.sparkSession, "filings_cohorts"))
    quartiles = percentiles_by_group(per_company, ["metric"], "value", {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return per_company.groupBy("metric").agg(
        F.count(F.lit(1)).alias("companies"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    ).join(quartiles, "metric").select(
        "metric", lit_or_null(y, "int").alias("fiscal_year"), "companies", "min", "p25", "median", "p75", "max", "mean", "stddev",
    )


def headline_metrics(facts: DataFrame) -> DataFrame:
    """Five headline annual metrics per company from 10-K facts."""
    label, rank = exact_lookup_rank(F.col("concept"), HEADLINE_METRICS)
    f = facts.where((F.col("form") == "10-K") & F.col("value").isNotNull())
    f = f.withColumn("metric", label).withColumn("_rank", rank).where(F.col("metric").isNotNull())
    unit_rank = F.when(F.col("unit") == "USD", 0).when(F.col("unit") == "USD/shares", 1).otherwise(2)
    f = f.withColumn("_unit_rank", unit_rank)
    order = [("_rank", False), ("_unit_rank", False), ("end_date", True), ("filed", True),
             ("accession_number", True), ("value", False)]
    return pick_per_key(f, ["cik", "metric"], order, ["concept", "unit", "value", "end_date", "accession_number"])


def coverage_stats(facts: DataFrame) -> DataFrame:
    """Companies reporting each canonical metric, and the share of facts that map to one."""
    label, _ = exact_lookup_rank(F.col("concept"), COVERAGE_METRICS)
    f = without_repeats(facts).withColumn("metric", label)
    totals = scalar_row(
        f,
        F.count_distinct("cik").alias("ciks"),
        F.count(F.lit(1)).alias("rows"),
        F.count("metric").alias("mapped"),
    )
    mapped_share = (totals["mapped"] / totals["rows"]) if totals["rows"] else None
    g = f.where(F.col("metric").isNotNull()).groupBy("metric").agg(F.count_distinct("cik").alias("companies"))
    return g.select(
        "metric",
        "companies",
        (F.col("companies") / F.lit(totals["ciks"] or None).cast("double")).alias("company_share"),
        lit_or_null(mapped_share, "double").alias("mapped_share"),
    )


# ---------------------------------------------------------------- gates and checks


def outlier_facts(facts: DataFrame, z_limit: float = 5.0, min_group: int = 3) -> DataFrame:
    """Facts more than ``z_limit`` sample deviations from their company-and-concept mean."""
    f = without_repeats(facts.where(F.col("value").isNotNull()))
    stats = f.groupBy("cik", "concept").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")
    )
    # Only groups that can hold an outlier are joined back.
    stats = stats.where((F.col("n") >= min_group) & (F.col("stddev") > 0))
    j = f.join(stats, ["cik", "concept"])
    z = (F.col("value") - F.col("mean")) / F.col("stddev")
    return j.select("cik", "concept", "accession_number", "end_date", "value", "n", "mean", "stddev", z.alias("z")).where(
        F.abs(F.col("z")) > z_limit
    )


def restatement_rate(facts: DataFrame) -> DataFrame:
    """Per company, the share of (concept, unit, period end) groups with several values."""
    f = facts.where(F.col("value").isNotNull() & F.col("end_date").isNotNull())
    groups = f.groupBy("cik", "concept", "unit", "end_date").agg(F.count_distinct("value").alias("_values"))
    per = groups.groupBy("cik").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(F.col("_values") >= 2).alias("restated")
    )
    rate = F.col("restated") / F.col("groups")
    return per.select("cik", "groups", "restated", rate.alias("rate"), (1 - F.least(F.lit(0.5), rate)).alias("score"))


#: What tells one reported figure from another.
FIGURE = ["cik", "taxonomy", "concept", "unit", "start_date", "end_date"]


def figure_versions(facts: DataFrame) -> DataFrame:
    """Each reported figure as it was known over time: one row from every filing that changed its value to the next.

    ``valid_from`` is the day of that filing, ``valid_to`` that of the next change
    or null. Of several rows filed on one day the greatest accession number counts,
    then the greatest value. A figure has a row for each filing day at most, so the
    windows are small.
    """
    f = facts.where(F.col("value").isNotNull() & F.col("end_date").isNotNull())
    filed = f.groupBy(*FIGURE, "filed").agg(F.max(F.struct("accession_number", "value")).alias("last")).select(*FIGURE, "filed", "last.*")
    w = Window.partitionBy(*FIGURE).orderBy("filed")
    before = F.lag("value").over(w)
    starts = filed.withColumn("changed", before.isNull() | (before != F.col("value"))).where("changed")
    return starts.select(
        *FIGURE, F.row_number().over(w).alias("version"), "value", "accession_number", F.col("filed").alias("valid_from"),
        F.lead("filed").over(w).alias("valid_to"),
    )


def known_on(asked: DataFrame, versions: DataFrame, day: str) -> DataFrame:
    """``asked`` with the ``value`` and ``accession_number`` of each figure as known on its ``day``; rows before the first filing drop out."""
    v = versions.withColumnsRenamed({c: f"_{c}" for c in FIGURE})
    same = F.lit(True)
    for c in FIGURE:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    holds = (F.col("valid_from") <= F.col(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(day)))
    return asked.join(v, same & holds).select(*[asked[c] for c in asked.columns], "value", "accession_number")


def unit_consistency(facts: DataFrame, threshold: float = 0.90) -> DataFrame:
    """Per concept, distinct units and rows; gate share of single-unit concepts."""
    g = facts.where(F.col("value").isNotNull()).groupBy("concept").agg(
        F.count_distinct("unit").alias("units"), F.count(F.lit(1)).alias("rows")
    ).withColumn("consistent", F.col("units") == 1)
    s = scalar_row(g, F.avg(F.col("consistent").cast("double")).alias("share"))["share"]
    return g.withColumn("share", lit_or_null(s, "double")).withColumn("gate_passed", F.col("share") >= threshold)


def period_logic(facts: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Facts per period type with the share of known types, before unknown periods are dropped."""
    f = without_repeats(facts.where(F.col("value").isNotNull()))
    g = f.groupBy(period_type(F.col("start_date"), F.col("end_date"), with_unknown=True).alias("period_type")).agg(
        F.count(F.lit(1)).alias("facts")
    )
    t = scalar_row(
        g,
        F.sum("facts").alias("all"),
        F.sum(F.when(F.col("period_type") != "unknown", F.col("facts")).otherwise(0)).alias("known"),
    )
    known = (t["known"] / t["all"]) if t["all"] else None
    return g.withColumn("known_share", lit_or_null(known, "double")).withColumn(
        "passed", F.col("known_share") >= threshold
    )


def metric_coverage_gate(facts: DataFrame, threshold: float = 0.80) -> DataFrame:
    """Per company, how many of the four core metrics it reports; gate on the mean share."""
    label, _ = exact_lookup_rank(F.col("concept"), CORE_METRICS)
    f = facts.where(F.col("value").isNotNull()).withColumn("_m", label)
    per = f.groupBy("cik").agg(F.count_distinct("_m").cast("int").alias("core_metrics"))
    per = per.withColumn("coverage", F.col("core_metrics") / 4.0)
    m = scalar_row(per, F.avg("coverage").alias("m"))["m"]
    return per.withColumn("mean_coverage", lit_or_null(m, "double")).withColumn(
        "passed", F.col("mean_coverage") >= threshold
    )


# Gate weights in the overall filings score.
GATE_WEIGHTS = {"unit_consistency": 0.20, "period_logic": 0.20, "metric_coverage": 0.25, "restatements": 0.15, "outliers": 0.20}


def quality_gates(facts: DataFrame) -> DataFrame:
    """Score each filings gate and the weighted overall score.

    Rows: gate, score, threshold, passed; the last row is ``overall``.
    """
    spark = facts.sparkSession
    facts = facts.persist()
    unit = unit_consistency(facts).first()
    period = period_logic(facts).first()
    cov = metric_coverage_gate(facts).first()
    rest = restatement_rate(facts)
    r = scalar_row(rest, F.sum("restated").alias("restated"), F.sum("groups").alias("groups"))
    rest_rate = (r["restated"] / r["groups"]) if r["groups"] else 0.0
    clean = without_repeats(facts.where(F.col("value").isNotNull()))
    n = clean.count()
    outliers = outlier_facts(facts).count()
    out_rate = outliers / n if n else 0.0
    rows = [
        ("unit_consistency", float(unit["share"]) if unit else 0.0, 0.90),
        ("period_logic", float(period["known_share"]) if period else 0.0, 0.95),
        ("metric_coverage", float(cov["mean_coverage"]) if cov else 0.0, 0.80),
        ("restatements", 1 - min(0.5, rest_rate), 0.0),
        ("outliers", 1 - min(0.3, 10 * out_rate), 0.85),
    ]
    facts.unpersist()
    gates = spark.createDataFrame(
        [(g, s, t, s >= t) for g, s, t in rows], "gate string, score double, threshold double, passed boolean"
    )
    overall = weighted_score(gates, GATE_WEIGHTS, 0.10).select(
        F.lit("overall").alias("gate"), F.col("overall_score").alias("score"),
        F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("boolean").alias("passed"),
    )
    return gates.unionByName(overall)


def dense_company_ids(facts: DataFrame) -> DataFrame:
    """Company ids 1..n in first-seen order (earliest filing, then cik)."""
    per = facts.groupBy("cik").agg(F.min("filed").alias("first_filed"), F.count(F.lit(1)).alias("facts"))
    numbered = dense_ids(per, [("first_filed", False), ("cik", False)], id_col="company_id")
    return numbered.select("cik", "company_id", "first_filed", "facts")


def star_conventions(star: dict[str, DataFrame]) -> DataFrame:
    """Naming and key conventions of a star: dimension keys present and unique,
    fact foreign keys present and non-null, measures numeric."""
    spark = next(iter(star.values())).sparkSession
    rows = []
    for name, df in star.items():
        keys = [c for c in df.columns if c.endswith("_key") or c.endswith("_sk")]
        if name.startswith("dim_"):
            if not keys:
                rows.append((name, "key_present", None, False, "no *_key column"))
                continue
            k = keys[0]
            st = scalar_row(df, F.count(F.lit(1)).alias("rows"), F.count_distinct(k).alias("keys"), F.count_if(F.col(k).isNull()).alias("nulls"))
            rows.append((name, "key_present", k, True, None))
            rows.append((name, "key_unique", k, st["rows"] == st["keys"] and st["nulls"] == 0, f"{st['rows']} rows, {st['keys']} keys"))
        elif name.startswith("fact_"):
            for k in keys:
                nulls = scalar_row(df, F.count_if(F.col(k).isNull()).alias("n"))["n"]
                rows.append((name, "foreign_key_not_null", k, nulls == 0, f"{nulls} nulls"))
            numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "long", "integer", "decimal", "float")]
            rows.append((name, "numeric_measure", ",".join(numeric) or None, bool(numeric), None))
            rows.append((name, "keys_present", ",".join(keys) or None, bool(keys), None))
    return spark.createDataFrame(rows, "table string, check string, column string, passed boolean, detail string")


# ---------------------------------------------------------------- jobs


def clean_facts_job(spark, base_dir):
    """Cleaned facts with period type and canonical metric."""
    return clean_facts(load(spark, base_dir))


def fact_view_job(spark, base_dir):
    """Denormalised periodic-report facts."""
    return fact_view(load(spark, base_dir))


def period_kpis_job(spark, base_dir):
    """Financial ratios per company and filing period."""
    return period_kpis(load(spark, base_dir))


def latest_year_metrics_job(spark, base_dir):
    """Latest-year amounts and margins per company."""
    return latest_year_metrics(load(spark, base_dir))


def cohort_benchmarks_job(spark, base_dir):
    """Cohort distribution in the latest fiscal year."""
    return cohort_benchmarks(load(spark, base_dir))


def headline_metrics_job(spark, base_dir):
    """Five headline annual metrics per company."""
    return headline_metrics(load(spark, base_dir))


def coverage_stats_job(spark, base_dir):
    """Canonical metric coverage across companies."""
    return coverage_stats(load(spark, base_dir))


def outlier_facts_job(spark, base_dir):
    """Facts far from their company-and-concept mean."""
    return outlier_facts(load(spark, base_dir))


def restatement_rate_job(spark, base_dir):
    """Restatement rate per company."""
    return restatement_rate(load(spark, base_dir))


def figure_versions_job(spark, base_dir):
    """History of every reported figure as known at each date."""
    return figure_versions(load(spark, base_dir))


def unit_consistency_job(spark, base_dir):
    """Unit consistency gate per concept."""
    return unit_consistency(load(spark, base_dir))


def period_logic_job(spark, base_dir):
    """Period logic gate per period type."""
    return period_logic(load(spark, base_dir))


def metric_coverage_gate_job(spark, base_dir):
    """Core metric coverage gate per company."""
    return metric_coverage_gate(load(spark, base_dir))


def quality_gates_job(spark, base_dir):
    """The gated filings run: gate scores and the overall score."""
    return quality_gates(load(spark, base_dir))


def dense_company_ids_job(spark, base_dir):
    """Dense first-seen company ids."""
    return dense_company_ids(load(spark, base_dir))


def star_conventions_job(spark, base_dir):
    """Convention checks on the filings star."""
    return star_conventions(model(load(spark, base_dir)))


def annual_ratio_trends(facts: DataFrame) -> DataFrame:
    """Year-over-year change of each ratio for annual (FY) periods, against the company's previous observed FY.

    One row per company and (known) fiscal year with an FY period in :func:`period_kpis`;
    ``<ratio>_change`` is the difference from the previous observed fiscal year
    (null for the first year or when either value is missing).
    """
    k = period_kpis(facts).where((F.col("fiscal_period") == "FY") & F.col("fiscal_year").isNotNull())
    ratios = [c for c in k.columns if c not in ("cik", "fiscal_year", "fiscal_period")]
    # Rows per company are its fiscal years: a small, bounded window partition.
    w = Window.partitionBy("cik").orderBy("fiscal_year")
    out = k
    for c in ratios:
        out = out.withColumn(f"{c}_change", F.col(c) - F.lag(c).over(w))
    return out.drop("fiscal_period")


def annual_ratio_trends_job(spark, base_dir):
    """Year-over-year ratio changes per company."""
    return annual_ratio_trends(load(spark, base_dir))


def company_kpi_view(facts: DataFrame) -> DataFrame:
    """The period ratios with each company's name (from its latest periodic filing)."""
    names = company_names(periodic_facts(facts))
    k = period_kpis(facts)
    return k.join(names, "cik", "left").select("cik", "company_name", *[c for c in k.columns if c != "cik"])


def company_kpi_view_job(spark, base_dir):
    """Period ratios with company names."""
    return company_kpi_view(load(spark, base_dir))


def form_mix(facts: DataFrame) -> DataFrame:
    """What arrives on each form for each fiscal period: facts, filings, companies and the share of all facts in percent.

    Filings are counted before companies, so that the heaviest filer's facts shrink to one row per filing first.
    """
    by = ["form", "fiscal_period"]
    filed = without_repeats(facts).groupBy(*by, "cik", "accession_number").agg(F.count(F.lit(1)).alias("facts"))
    companies = filed.groupBy(*by, "cik").agg(F.sum("facts").alias("facts"), F.count(F.lit(1)).alias("filings"))
    mix = companies.groupBy(*by).agg(F.sum("facts").alias("facts"), F.sum("filings").alias("filings"), F.count(F.lit(1)).alias("companies"))
    # One row per form and period: a bounded table, so a single-task window is fine here.
    return mix.withColumn("fact_share_pct", F.col("facts") / F.sum("facts").over(Window.partitionBy(F.lit(0))) * 100)


def form_mix_job(spark, base_dir):
    """Facts, filings and companies per form and fiscal period."""
    return form_mix(load(spark, base_dir))
