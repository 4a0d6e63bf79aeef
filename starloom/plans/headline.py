"""Headline KPIs of every domain as (domain, name, value, description) rows.

Each domain contributes a few one-row aggregates computed by its own jobs;
the bundle unpivots them into one long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import awards, crypto, filings, games, grid, media, prescriptions, sports, vulns


def _rows(domain: str, one_row: DataFrame, items: list[tuple[str, str, str]]) -> DataFrame:
    structs = [
        F.struct(F.lit(domain).alias("domain"), F.lit(name).alias("name"), F.col(col).cast("double").alias("value"), F.lit(desc).alias("description"))
        for name, col, desc in items
    ]
    return one_row.select(F.inline(F.array(*structs)))


def headline_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    aw = awards.summary_stats(awards.saved_for_summary(spark, base_dir))
    rx = prescriptions.load(spark, base_dir).agg(
        F.sum("total_claims").alias("claims"), F.sum("total_drug_cost").alias("cost"), F.count_distinct("npi").alias("prescribers")
    )
    gr = grid.distinct_rows(grid.load(spark, base_dir)).agg(
        F.sum(F.when(F.col("data_type") == "demand", F.col("value"))).alias("demand"),
        F.sum(F.when(F.col("data_type") == "generation", F.col("value"))).alias("generation"),
        F.count_distinct("respondent").alias("authorities"),
    )
    ga = games.financials(games._latest_metrics(spark, base_dir))
    sp = sports._games(spark, base_dir).agg(
        F.count(F.lit(1)).alias("games"), F.avg(F.col("home_score") + F.col("away_score")).alias("mean_total"),
        (F.count_if(F.col("home_score") > F.col("away_score")) / F.count(F.lit(1)) * 100).alias("home_win_pct"),
    )
    me = media.load_titles(spark, base_dir).agg(
        F.count(F.lit(1)).alias("titles"), F.count("average_rating").alias("rated"), F.avg("average_rating").alias("mean_rating")
    )
    cr = crypto.market_overview_job(spark, base_dir)
    amount = lambda metric: F.sum(F.when((F.col("metric") == metric) & (F.col("unit") == "USD"), F.col("value")))
    fi = filings.headline_metrics_job(spark, base_dir).agg(
        F.count_distinct("cik").alias("companies"), amount("revenue").alias("revenue"), amount("net_income").alias("net_income")
    )
    vu = vulns.severity_kpis_job(spark, base_dir).agg(
        F.coalesce(F.sum("cves"), F.lit(0)).alias("cves"),
        F.coalesce(F.sum(F.when(F.col("severity") == "CRITICAL", F.col("cves"))), F.lit(0)).alias("critical"),
        F.max("kev_total").alias("exploited"),
    )
    parts = [
        _rows("awards", aw, [("total_obligations", "total", "Sum of current award amounts"), ("awards", "awards", "Current awards"),
                             ("vendors", "vendors", "Distinct recipients"), ("median_award", "median", "Median award amount")]),
        _rows("prescriptions", rx, [("total_claims", "claims", "Claims"), ("total_cost", "cost", "Drug cost"),
                                    ("prescribers", "prescribers", "Distinct prescribers")]),
        _rows("grid", gr, [("demand_mwh", "demand", "Total demand"), ("generation_mwh", "generation", "Total generation"),
                           ("authorities", "authorities", "Balancing authorities")]),
        _rows("games", ga, [("paid_games", "paid_games", "Paid games"), ("total_revenue", "total_revenue", "Estimated revenue"),
                            ("revenue_per_owner", "revenue_per_owner", "Revenue per owner")]),
        _rows("sports", sp, [("games", "games", "Final games"), ("mean_total_score", "mean_total", "Mean combined score"),
                             ("home_win_pct", "home_win_pct", "Home win percentage")]),
        _rows("media", me, [("titles", "titles", "Titles"), ("rated_titles", "rated", "Rated titles"),
                            ("mean_rating", "mean_rating", "Mean rating")]),
        _rows("crypto", cr, [("assets", "assets", "Assets on the latest day"), ("total_market_cap", "total_market_cap", "Market cap"),
                             ("btc_dominance", "btc_dominance", "Bitcoin dominance")]),
        _rows("filings", fi, [("companies", "companies", "Companies with annual reports"),
                              ("total_revenue", "revenue", "Latest annual revenue of all companies"),
                              ("total_net_income", "net_income", "Latest annual net income of all companies")]),
        _rows("vulnerabilities", vu, [("vulnerabilities", "cves", "Published vulnerabilities"), ("critical", "critical", "Critical vulnerabilities"),
                                      ("exploited", "exploited", "Vulnerabilities known to be exploited")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
