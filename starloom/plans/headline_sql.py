"""SQL of the expected results (DuckDB dialect) for the headline KPI bundle, compared with the Spark job in tests."""

from starloom.plans import awards_sql, crypto_sql, filings_sql, games_sql, sports_sql, vulns_sql

HEADLINE_SUMMARY = (
    "WITH aw AS (" + awards_sql.SUMMARY_STATS + "),\n"
    "ga AS (" + games_sql.FINANCIALS + "),\n"
    "cr AS (" + crypto_sql.MARKET_OVERVIEW + "),\n"
    "fm AS (" + filings_sql.HEADLINE_METRICS + "),\n"
    "vs AS (" + vulns_sql.SEVERITY_KPIS + "),\n"
    "sp AS (WITH " + sports_sql.FINAL_GAMES + " SELECT count(*) AS games, avg(home_score + away_score) AS mean_total, "
    "(count(*) FILTER (WHERE home_score > away_score)) * 100.0 / count(*) AS home_win_pct FROM g),\n"
    """rx AS (SELECT sum(total_claims) AS claims, sum(total_drug_cost) AS cost, count(DISTINCT npi) AS prescribers
       FROM (SELECT DISTINCT * FROM prescriptions)),
gr AS (SELECT sum(CASE WHEN data_type = 'demand' THEN value END) AS demand, sum(CASE WHEN data_type = 'generation' THEN value END) AS generation,
         count(DISTINCT respondent) AS authorities FROM (SELECT DISTINCT * FROM grid_readings)),
me AS (SELECT count(*) AS titles, count(average_rating) AS rated, avg(average_rating) AS mean_rating FROM titles),
fi AS (SELECT count(DISTINCT cik) AS companies, sum(value) FILTER (WHERE metric = 'revenue' AND unit = 'USD') AS revenue,
         sum(value) FILTER (WHERE metric = 'net_income' AND unit = 'USD') AS net_income FROM fm),
vu AS (SELECT coalesce(sum(cves), 0) AS cves, coalesce(sum(cves) FILTER (WHERE severity = 'CRITICAL'), 0) AS critical,
         max(kev_total) AS exploited FROM vs)
SELECT 'awards' AS domain, 'total_obligations' AS name, CAST(total AS DOUBLE) AS value, 'Sum of current award amounts' AS description FROM aw
UNION ALL SELECT 'awards', 'awards', CAST(awards AS DOUBLE), 'Current awards' FROM aw
UNION ALL SELECT 'awards', 'vendors', CAST(vendors AS DOUBLE), 'Distinct recipients' FROM aw
UNION ALL SELECT 'awards', 'median_award', CAST(median AS DOUBLE), 'Median award amount' FROM aw
UNION ALL SELECT 'prescriptions', 'total_claims', CAST(claims AS DOUBLE), 'Claims' FROM rx
UNION ALL SELECT 'prescriptions', 'total_cost', CAST(cost AS DOUBLE), 'Drug cost' FROM rx
UNION ALL SELECT 'prescriptions', 'prescribers', CAST(prescribers AS DOUBLE), 'Distinct prescribers' FROM rx
UNION ALL SELECT 'grid', 'demand_mwh', CAST(demand AS DOUBLE), 'Total demand' FROM gr
UNION ALL SELECT 'grid', 'generation_mwh', CAST(generation AS DOUBLE), 'Total generation' FROM gr
UNION ALL SELECT 'grid', 'authorities', CAST(authorities AS DOUBLE), 'Balancing authorities' FROM gr
UNION ALL SELECT 'games', 'paid_games', CAST(paid_games AS DOUBLE), 'Paid games' FROM ga
UNION ALL SELECT 'games', 'total_revenue', CAST(total_revenue AS DOUBLE), 'Estimated revenue' FROM ga
UNION ALL SELECT 'games', 'revenue_per_owner', CAST(revenue_per_owner AS DOUBLE), 'Revenue per owner' FROM ga
UNION ALL SELECT 'sports', 'games', CAST(games AS DOUBLE), 'Final games' FROM sp
UNION ALL SELECT 'sports', 'mean_total_score', CAST(mean_total AS DOUBLE), 'Mean combined score' FROM sp
UNION ALL SELECT 'sports', 'home_win_pct', CAST(home_win_pct AS DOUBLE), 'Home win percentage' FROM sp
UNION ALL SELECT 'media', 'titles', CAST(titles AS DOUBLE), 'Titles' FROM me
UNION ALL SELECT 'media', 'rated_titles', CAST(rated AS DOUBLE), 'Rated titles' FROM me
UNION ALL SELECT 'media', 'mean_rating', CAST(mean_rating AS DOUBLE), 'Mean rating' FROM me
UNION ALL SELECT 'crypto', 'assets', CAST(assets AS DOUBLE), 'Assets on the latest day' FROM cr
UNION ALL SELECT 'crypto', 'total_market_cap', CAST(total_market_cap AS DOUBLE), 'Market cap' FROM cr
UNION ALL SELECT 'crypto', 'btc_dominance', CAST(btc_dominance AS DOUBLE), 'Bitcoin dominance' FROM cr
UNION ALL SELECT 'filings', 'companies', CAST(companies AS DOUBLE), 'Companies with annual reports' FROM fi
UNION ALL SELECT 'filings', 'total_revenue', CAST(revenue AS DOUBLE), 'Latest annual revenue of all companies' FROM fi
UNION ALL SELECT 'filings', 'total_net_income', CAST(net_income AS DOUBLE), 'Latest annual net income of all companies' FROM fi
UNION ALL SELECT 'vulnerabilities', 'vulnerabilities', CAST(cves AS DOUBLE), 'Published vulnerabilities' FROM vu
UNION ALL SELECT 'vulnerabilities', 'critical', CAST(critical AS DOUBLE), 'Critical vulnerabilities' FROM vu
UNION ALL SELECT 'vulnerabilities', 'exploited', CAST(exploited AS DOUBLE), 'Vulnerabilities known to be exploited' FROM vu
"""
)
