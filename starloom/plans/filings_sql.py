"""SQL of the expected results (DuckDB dialect) for filings reports, compared with the Spark jobs in tests."""

RESTATEMENT_RATE = """
WITH g AS (
  SELECT cik, concept, unit, end_date, count(DISTINCT value) AS v
  FROM filing_facts WHERE value IS NOT NULL AND end_date IS NOT NULL
  GROUP BY cik, concept, unit, end_date)
SELECT cik, count(*) AS groups, count(*) FILTER (WHERE v >= 2) AS restated,
  (count(*) FILTER (WHERE v >= 2)) / count(*) AS rate,
  1 - least(0.5, (count(*) FILTER (WHERE v >= 2)) / count(*)) AS score
FROM g GROUP BY cik
"""

UNIT_CONSISTENCY = """
WITH c AS (SELECT concept, count(DISTINCT unit) AS units, count(*) AS rows
           FROM filing_facts WHERE value IS NOT NULL GROUP BY concept),
s AS (SELECT avg(CASE WHEN units = 1 THEN 1.0 ELSE 0.0 END) AS share FROM c)
SELECT concept, units, rows, units = 1 AS consistent, share, share >= 0.90 AS gate_passed FROM c, s
"""

PERIOD_LOGIC = """
WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE value IS NOT NULL),
t AS (SELECT CASE WHEN end_date IS NULL THEN 'unknown' WHEN start_date IS NULL THEN 'instant'
                  WHEN end_date - start_date < 0 THEN 'unknown' WHEN end_date - start_date < 100 THEN 'quarterly'
                  WHEN end_date - start_date < 400 THEN 'annual' ELSE 'multi-year' END AS period_type FROM d),
g AS (SELECT period_type, count(*) AS facts FROM t GROUP BY period_type),
s AS (SELECT sum(CASE WHEN period_type <> 'unknown' THEN facts ELSE 0 END) / sum(facts) AS known_share FROM g)
SELECT period_type, facts, known_share, known_share >= 0.95 AS passed FROM g, s
"""

METRIC_COVERAGE_GATE = """
WITH f AS (
  SELECT cik, CASE
    WHEN concept IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet', 'RevenuesNetOfInterestExpense') THEN 'revenue'
    WHEN concept IN ('NetIncomeLoss', 'NetIncome', 'ProfitLoss') THEN 'net_income'
    WHEN concept = 'Assets' THEN 'assets'
    WHEN concept IN ('StockholdersEquity', 'StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest') THEN 'equity'
  END AS m FROM filing_facts WHERE value IS NOT NULL),
p AS (SELECT cik, CAST(count(DISTINCT m) AS INTEGER) AS core_metrics, count(DISTINCT m) / 4.0 AS coverage FROM f GROUP BY cik),
s AS (SELECT avg(coverage) AS mean_coverage FROM p)
SELECT cik, core_metrics, coverage, mean_coverage, mean_coverage >= 0.80 AS passed FROM p, s
"""

HEADLINE_METRICS = """
WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE form = '10-K' AND value IS NOT NULL),
m AS (
  SELECT *, CASE
      WHEN concept IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet') THEN 'revenue'
      WHEN concept = 'NetIncomeLoss' THEN 'net_income' WHEN concept = 'Assets' THEN 'total_assets'
      WHEN concept = 'StockholdersEquity' THEN 'equity' WHEN concept = 'EarningsPerShareBasic' THEN 'eps' END AS metric,
    CASE concept WHEN 'RevenueFromContractWithCustomerExcludingAssessedTax' THEN 1 WHEN 'SalesRevenueNet' THEN 2 ELSE 0 END AS alias_rank,
    CASE unit WHEN 'USD' THEN 0 WHEN 'USD/shares' THEN 1 ELSE 2 END AS unit_rank
  FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY cik, metric ORDER BY alias_rank, unit_rank, end_date DESC NULLS LAST,
        filed DESC NULLS LAST, accession_number DESC NULLS LAST, value) AS rn FROM m WHERE metric IS NOT NULL)
SELECT cik, metric, concept, unit, value, end_date, accession_number FROM r WHERE rn = 1
"""

LATEST_YEAR_METRICS = """
WITH d AS (SELECT DISTINCT * FROM filing_facts
           WHERE value IS NOT NULL AND fiscal_year IS NOT NULL AND end_date IS NOT NULL AND unit = 'USD'),
ly AS (SELECT cik, max(fiscal_year) AS latest_year FROM d GROUP BY cik),
m AS (
  SELECT d.*, CASE
      WHEN concept IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet') THEN 'revenue'
      WHEN concept IN ('NetIncomeLoss', 'ProfitLoss') THEN 'net_income' WHEN concept = 'GrossProfit' THEN 'gross_profit'
      WHEN concept = 'OperatingIncomeLoss' THEN 'operating_income' WHEN concept = 'Assets' THEN 'total_assets'
      WHEN concept = 'Liabilities' THEN 'total_liabilities' WHEN concept = 'StockholdersEquity' THEN 'equity'
      WHEN concept = 'CashAndCashEquivalentsAtCarryingValue' THEN 'cash' END AS metric,
    CASE concept WHEN 'RevenueFromContractWithCustomerExcludingAssessedTax' THEN 1 WHEN 'SalesRevenueNet' THEN 2
                 WHEN 'ProfitLoss' THEN 1 ELSE 0 END AS alias_rank
  FROM d JOIN ly ON d.cik = ly.cik AND d.fiscal_year = ly.latest_year),
r AS (SELECT *, row_number() OVER (PARTITION BY cik, metric ORDER BY end_date DESC, filed DESC NULLS LAST, alias_rank,
        accession_number DESC NULLS LAST, value) AS rn FROM m WHERE metric IS NOT NULL),
w AS (SELECT cik,
        max(CASE WHEN metric = 'revenue' THEN value END) AS revenue, max(CASE WHEN metric = 'net_income' THEN value END) AS net_income,
        max(CASE WHEN metric = 'gross_profit' THEN value END) AS gross_profit,
        max(CASE WHEN metric = 'operating_income' THEN value END) AS operating_income,
        max(CASE WHEN metric = 'total_assets' THEN value END) AS total_assets,
        max(CASE WHEN metric = 'total_liabilities' THEN value END) AS total_liabilities,
        max(CASE WHEN metric = 'equity' THEN value END) AS equity, max(CASE WHEN metric = 'cash' THEN value END) AS cash
      FROM r WHERE rn = 1 GROUP BY cik)
SELECT ly.cik, ly.latest_year, revenue, net_income, gross_profit, operating_income, total_assets, total_liabilities, equity, cash,
  net_income / nullif(revenue, 0) AS net_margin, gross_profit / nullif(revenue, 0) AS gross_margin,
  net_income / nullif(total_assets, 0) AS roa, net_income / nullif(equity, 0) AS roe
FROM ly LEFT JOIN w ON ly.cik = w.cik
"""

DENSE_COMPANY_IDS = """
WITH p AS (SELECT cik, min(filed) AS first_filed, count(*) AS facts FROM filing_facts GROUP BY cik)
SELECT cik, row_number() OVER (ORDER BY first_filed, cik) AS company_id, first_filed, facts FROM p
"""

_CATEGORY = """CASE
    WHEN regexp_matches(lower(concept), 'revenue|sales|income|expense|cost|profit|loss|earning') THEN 'Income Statement'
    WHEN regexp_matches(lower(concept), 'asset|cash|inventory|receivable|property|equipment') THEN 'Balance Sheet - Assets'
    WHEN regexp_matches(lower(concept), 'liabilit|payable|debt|obligation') THEN 'Balance Sheet - Liabilities'
    WHEN regexp_matches(lower(concept), 'equity|stock|retain|capital') THEN 'Balance Sheet - Equity'
    WHEN regexp_matches(lower(concept), 'cashflow|operating|investing|financing') THEN 'Cash Flow'
    WHEN regexp_matches(lower(concept), 'share|eps|dilut') THEN 'Per Share Data'
    ELSE 'Other' END"""

FACT_VIEW = f"""
WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE form IN ('10-K', '10-Q', '10-K/A', '10-Q/A') AND value IS NOT NULL),
n AS (SELECT cik, company_name FROM (
  SELECT cik, regexp_replace(entity_name, '^\\s+|\\s+$', '', 'g') AS company_name,
    row_number() OVER (PARTITION BY cik ORDER BY filed DESC NULLS LAST, accession_number DESC NULLS LAST,
                       regexp_replace(entity_name, '^\\s+|\\s+$', '', 'g')) AS rn FROM d) WHERE rn = 1)
SELECT d.cik, n.company_name, concept, {_CATEGORY} AS metric_category,
  CASE WHEN fiscal_period IS NOT NULL AND fiscal_year IS NOT NULL THEN fiscal_period || ' ' || fiscal_year END AS period_label,
  unit, value, form, filed
FROM d LEFT JOIN n ON d.cik = n.cik
"""

CLEAN_FACTS = """
WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE value IS NOT NULL AND end_date IS NOT NULL)
SELECT cik, concept, CASE
    WHEN concept IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet', 'RevenuesNetOfInterestExpense') THEN 'revenue'
    WHEN concept IN ('CostOfGoodsAndServicesSold', 'CostOfRevenue', 'CostOfGoodsSold') THEN 'cost_of_revenue'
    WHEN concept = 'GrossProfit' THEN 'gross_profit' WHEN concept IN ('OperatingIncomeLoss', 'OperatingIncome') THEN 'operating_income'
    WHEN concept IN ('NetIncomeLoss', 'NetIncome', 'ProfitLoss') THEN 'net_income'
    WHEN concept IN ('EarningsPerShareDiluted', 'EarningsPerShareBasic') THEN 'eps' WHEN concept = 'Assets' THEN 'assets'
    WHEN concept = 'Liabilities' THEN 'liabilities'
    WHEN concept IN ('StockholdersEquity', 'StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest') THEN 'equity'
    WHEN concept IN ('CashAndCashEquivalentsAtCarryingValue', 'Cash') THEN 'cash' WHEN concept = 'AssetsCurrent' THEN 'current_assets'
    WHEN concept = 'LiabilitiesCurrent' THEN 'current_liabilities'
    WHEN concept = 'NetCashProvidedByUsedInOperatingActivities' THEN 'operating_cash_flow'
    WHEN concept = 'NetCashProvidedByUsedInInvestingActivities' THEN 'investing_cash_flow'
    WHEN concept = 'NetCashProvidedByUsedInFinancingActivities' THEN 'financing_cash_flow'
    WHEN concept = 'PaymentsToAcquirePropertyPlantAndEquipment' THEN 'capex' END AS metric,
  unit, value, start_date, end_date,
  CASE WHEN start_date IS NULL THEN 'instant' WHEN end_date - start_date < 100 THEN 'quarterly'
       WHEN end_date - start_date < 400 THEN 'annual' ELSE 'multi-year' END AS period_type,
  form, accession_number, filed
FROM d
"""

COVERAGE_STATS = """
WITH d AS (SELECT DISTINCT * FROM filing_facts),
m AS (SELECT *, CASE
    WHEN concept IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet') THEN 'revenue'
    WHEN concept IN ('NetIncomeLoss', 'ProfitLoss') THEN 'net_income' WHEN concept = 'Assets' THEN 'total_assets'
    WHEN concept = 'Liabilities' THEN 'total_liabilities' WHEN concept = 'StockholdersEquity' THEN 'equity'
    WHEN concept = 'CashAndCashEquivalentsAtCarryingValue' THEN 'cash' WHEN concept = 'OperatingIncomeLoss' THEN 'operating_income'
    WHEN concept = 'GrossProfit' THEN 'gross_profit' WHEN concept = 'EarningsPerShareBasic' THEN 'eps_basic'
    WHEN concept = 'EarningsPerShareDiluted' THEN 'eps_diluted' END AS metric FROM d),
t AS (SELECT count(DISTINCT cik) AS ciks, count(metric) / count(*) AS mapped_share FROM m)
SELECT metric, count(DISTINCT cik) AS companies, count(DISTINCT cik) / ciks AS company_share, mapped_share
FROM m, t WHERE metric IS NOT NULL GROUP BY metric, ciks, mapped_share
"""

OUTLIER_FACTS = """
WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE value IS NOT NULL),
s AS (SELECT cik, concept, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev FROM d GROUP BY cik, concept)
SELECT d.cik, d.concept, accession_number, end_date, value, n, mean, stddev, (value - mean) / stddev AS z
FROM d JOIN s ON d.cik = s.cik AND d.concept = s.concept
WHERE n >= 3 AND stddev > 0 AND abs((value - mean) / stddev) > 5
"""

COHORT_BENCHMARKS = """
WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE value IS NOT NULL AND fiscal_year IS NOT NULL AND unit = 'USD'),
y AS (SELECT max(fiscal_year) AS y FROM d),
m AS (SELECT d.*, CASE
      WHEN concept IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet') THEN 'revenue'
      WHEN concept IN ('NetIncomeLoss', 'ProfitLoss') THEN 'net_income' WHEN concept = 'Assets' THEN 'total_assets' END AS metric,
    CASE concept WHEN 'RevenueFromContractWithCustomerExcludingAssessedTax' THEN 1 WHEN 'SalesRevenueNet' THEN 2
                 WHEN 'ProfitLoss' THEN 1 ELSE 0 END AS alias_rank
  FROM d, y WHERE d.fiscal_year = y.y),
p AS (SELECT metric, value FROM (SELECT *, row_number() OVER (PARTITION BY metric, cik ORDER BY end_date DESC NULLS LAST,
        filed DESC NULLS LAST, alias_rank, accession_number DESC NULLS LAST, value) AS rn FROM m WHERE metric IS NOT NULL) WHERE rn = 1)
SELECT metric, (SELECT y FROM y) AS fiscal_year, count(*) AS companies, min(value) AS min, quantile_cont(value, 0.25) AS p25,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75, max(value) AS max, avg(value) AS mean,
  stddev_samp(value) AS stddev
FROM p GROUP BY metric
"""

PERIOD_KPIS = """
WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE value IS NOT NULL AND form IN ('10-K', '10-Q', '10-K/A', '10-Q/A')),
m AS (SELECT *, CASE
    WHEN concept IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet', 'RevenueNet') THEN 'revenue'
    WHEN concept = 'GrossProfit' THEN 'gross' WHEN concept = 'OperatingIncomeLoss' THEN 'operating'
    WHEN concept IN ('NetIncomeLoss', 'ProfitLoss') THEN 'net' WHEN concept = 'Assets' THEN 'assets'
    WHEN concept = 'StockholdersEquity' THEN 'equity' WHEN concept = 'AssetsCurrent' THEN 'current_assets'
    WHEN concept = 'LiabilitiesCurrent' THEN 'current_liabilities'
    WHEN concept IN ('CashAndCashEquivalentsAtCarryingValue', 'Cash') THEN 'cash' WHEN concept = 'InventoryNet' THEN 'inventory'
    WHEN concept IN ('DebtLongtermAndShorttermCombinedAmount', 'LongTermDebt') THEN 'debt' END AS metric,
  CASE concept WHEN 'RevenueFromContractWithCustomerExcludingAssessedTax' THEN 1 WHEN 'SalesRevenueNet' THEN 2 WHEN 'RevenueNet' THEN 3
               WHEN 'ProfitLoss' THEN 1 WHEN 'Cash' THEN 1 WHEN 'LongTermDebt' THEN 1 ELSE 0 END AS alias_rank FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY cik, fiscal_year, fiscal_period, metric ORDER BY alias_rank, end_date DESC NULLS LAST,
        filed DESC NULLS LAST, accession_number DESC NULLS LAST, value) AS rn FROM m WHERE metric IS NOT NULL),
w AS (SELECT cik, fiscal_year, fiscal_period,
        max(CASE WHEN metric = 'revenue' THEN value END) AS revenue, max(CASE WHEN metric = 'gross' THEN value END) AS gross,
        max(CASE WHEN metric = 'operating' THEN value END) AS operating, max(CASE WHEN metric = 'net' THEN value END) AS net,
        max(CASE WHEN metric = 'assets' THEN value END) AS assets, max(CASE WHEN metric = 'equity' THEN value END) AS equity,
        max(CASE WHEN metric = 'current_assets' THEN value END) AS ca, max(CASE WHEN metric = 'current_liabilities' THEN value END) AS cl,
        max(CASE WHEN metric = 'cash' THEN value END) AS cash, max(CASE WHEN metric = 'inventory' THEN value END) AS inventory,
        max(CASE WHEN metric = 'debt' THEN value END) AS debt
      FROM r WHERE rn = 1 GROUP BY cik, fiscal_year, fiscal_period),
k AS (SELECT cik, fiscal_year, fiscal_period,
  round(gross / nullif(revenue, 0) * 100, 2) AS gross_margin, round(operating / nullif(revenue, 0) * 100, 2) AS operating_margin,
  round(net / nullif(revenue, 0) * 100, 2) AS net_margin, round(net / nullif(assets, 0) * 100, 2) AS roa,
  round(net / nullif(equity, 0) * 100, 2) AS roe, round(ca / nullif(cl, 0), 2) AS current_ratio,
  round((ca - coalesce(inventory, 0)) / nullif(cl, 0), 2) AS quick_ratio, round(cash / nullif(cl, 0), 2) AS cash_ratio,
  round(debt / nullif(equity, 0), 2) AS debt_to_equity, round(debt / nullif(assets, 0) * 100, 2) AS debt_to_assets,
  round(equity / nullif(assets, 0) * 100, 2) AS equity_ratio FROM w)
SELECT * FROM k WHERE coalesce(gross_margin, operating_margin, net_margin, roa, roe, current_ratio, quick_ratio, cash_ratio,
  debt_to_equity, debt_to_assets, equity_ratio) IS NOT NULL
"""

_RATIOS = ["gross_margin", "operating_margin", "net_margin", "roa", "roe", "current_ratio", "quick_ratio", "cash_ratio",
           "debt_to_equity", "debt_to_assets", "equity_ratio"]

RATIO_TRENDS = (
    "SELECT cik, fiscal_year, " + ", ".join(_RATIOS) + ", "
    + ", ".join(f"{c} - lag({c}) OVER (PARTITION BY cik ORDER BY fiscal_year) AS {c}_change" for c in _RATIOS)
    + " FROM (" + PERIOD_KPIS + ") k WHERE fiscal_period = 'FY' AND fiscal_year IS NOT NULL"
)

COMPANY_KPIS = (
    """WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE form IN ('10-K', '10-Q', '10-K/A', '10-Q/A') AND value IS NOT NULL),
n AS (SELECT cik, company_name FROM (
  SELECT cik, regexp_replace(entity_name, '^\\s+|\\s+$', '', 'g') AS company_name,
    row_number() OVER (PARTITION BY cik ORDER BY filed DESC NULLS LAST, accession_number DESC NULLS LAST,
                       regexp_replace(entity_name, '^\\s+|\\s+$', '', 'g')) AS rn FROM d) WHERE rn = 1)
SELECT k.cik, n.company_name, k.fiscal_year, k.fiscal_period, """ + ", ".join(f"k.{c}" for c in _RATIOS)
    + " FROM (" + PERIOD_KPIS + ") k LEFT JOIN n ON k.cik = n.cik"
)

QUALITY_GATES = (
    "WITH u AS (SELECT max(share) AS v FROM (" + UNIT_CONSISTENCY + ")),\n"
    "p AS (SELECT max(known_share) AS v FROM (" + PERIOD_LOGIC + ")),\n"
    "c AS (SELECT max(mean_coverage) AS v FROM (" + METRIC_COVERAGE_GATE + ")),\n"
    "r AS (SELECT coalesce(sum(restated) / nullif(sum(groups), 0), 0.0) AS v FROM (" + RESTATEMENT_RATE + ")),\n"
    "o AS (SELECT count(*) AS n FROM (" + OUTLIER_FACTS + ")),\n"
    "f AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM filing_facts WHERE value IS NOT NULL)),\n"
    """g AS (SELECT 'unit_consistency' AS gate, coalesce((SELECT v FROM u), 0.0) AS score, 0.90 AS threshold
      UNION ALL SELECT 'period_logic', coalesce((SELECT v FROM p), 0.0), 0.95
      UNION ALL SELECT 'metric_coverage', coalesce((SELECT v FROM c), 0.0), 0.80
      UNION ALL SELECT 'restatements', 1 - least(0.5, (SELECT v FROM r)), 0.0
      UNION ALL SELECT 'outliers', 1 - least(0.3, 10 * coalesce((SELECT n FROM o) / nullif((SELECT n FROM f), 0), 0.0)), 0.85),
w AS (SELECT gate, score, CASE gate WHEN 'unit_consistency' THEN 0.20 WHEN 'period_logic' THEN 0.20 WHEN 'metric_coverage' THEN 0.25
                               WHEN 'restatements' THEN 0.15 WHEN 'outliers' THEN 0.20 ELSE 0.10 END AS weight FROM g)
SELECT gate, score, threshold, score >= threshold AS passed FROM g
UNION ALL
SELECT 'overall', sum(weight * score) / sum(weight), NULL, NULL FROM w
"""
)

STAR_CONVENTIONS = """
WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE form IN ('10-K', '10-Q', '10-K/A', '10-Q/A') AND value IS NOT NULL),
c AS (SELECT count(DISTINCT cik) AS n FROM d),
m AS (SELECT count(*) AS n FROM (SELECT DISTINCT taxonomy, concept FROM d)),
p AS (SELECT count(*) AS n FROM (SELECT DISTINCT fiscal_year, fiscal_period FROM d))
SELECT 'dim_company' AS "table", 'key_present' AS "check", 'company_key' AS "column", true AS passed, NULL AS detail
UNION ALL SELECT 'dim_company', 'key_unique', 'company_key', true, n || ' rows, ' || n || ' keys' FROM c
UNION ALL SELECT 'dim_metric', 'key_present', 'metric_key', true, NULL
UNION ALL SELECT 'dim_metric', 'key_unique', 'metric_key', true, n || ' rows, ' || n || ' keys' FROM m
UNION ALL SELECT 'dim_period', 'key_present', 'period_key', true, NULL
UNION ALL SELECT 'dim_period', 'key_unique', 'period_key', true, n || ' rows, ' || n || ' keys' FROM p
UNION ALL SELECT 'fact_financials', 'foreign_key_not_null', 'company_key', true, '0 nulls'
UNION ALL SELECT 'fact_financials', 'foreign_key_not_null', 'metric_key', true, '0 nulls'
UNION ALL SELECT 'fact_financials', 'foreign_key_not_null', 'period_key', true, '0 nulls'
UNION ALL SELECT 'fact_financials', 'numeric_measure', 'fiscal_year,value', true, NULL
UNION ALL SELECT 'fact_financials', 'keys_present', 'company_key,metric_key,period_key', true, NULL
"""

POINT_IN_TIME = """
WITH filed AS (
  SELECT * FROM filing_facts WHERE value IS NOT NULL AND end_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, taxonomy, concept, unit, start_date, end_date, filed ORDER BY accession_number DESC, value DESC) = 1
), starts AS (
  SELECT * FROM filed
  WINDOW w AS (PARTITION BY cik, taxonomy, concept, unit, start_date, end_date ORDER BY filed)
  QUALIFY lag(value) OVER w IS DISTINCT FROM value
)
SELECT cik, taxonomy, concept, unit, start_date, end_date, CAST(row_number() OVER w AS INTEGER) AS version, value, accession_number,
  filed AS valid_from, lead(filed) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY cik, taxonomy, concept, unit, start_date, end_date ORDER BY filed)
"""

FORM_MIX = """
SELECT form, fiscal_period, count(*) AS facts, count(DISTINCT (cik, accession_number)) AS filings, count(DISTINCT cik) AS companies,
  count(*) / sum(count(*)) OVER () * 100 AS fact_share_pct
FROM (SELECT DISTINCT * FROM filing_facts) GROUP BY form, fiscal_period
"""
