"""SQL of the expected results (DuckDB dialect) for the prescription reports, compared with the Spark jobs in tests."""

_DISTINCT = "WITH d AS (SELECT DISTINCT * FROM prescriptions)"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

PRESCRIBER_SUMMARY = _DISTINCT + f""",
g AS (SELECT npi, sum(total_claims) AS claims, sum(total_drug_cost) AS cost,
        CAST(coalesce(sum(total_beneficiaries), 0) AS BIGINT) AS beneficiaries, sum(total_day_supply) AS day_supply,
        count(DISTINCT lower({_TRIM.format(c='generic_name')})) AS drugs FROM d GROUP BY npi)
SELECT npi, claims, cost, beneficiaries, day_supply, drugs, cost / nullif(beneficiaries, 0) AS cost_per_beneficiary,
  claims / nullif(beneficiaries, 0) AS claims_per_beneficiary, cost / nullif(claims, 0) AS cost_per_claim FROM g
"""

DRUG_UTILIZATION = _DISTINCT + f""",
g AS (SELECT lower({_TRIM.format(c='generic_name')}) AS drug, sum(total_claims) AS claims, sum(total_drug_cost) AS cost,
        CAST(coalesce(sum(total_beneficiaries), 0) AS BIGINT) AS beneficiaries, sum(total_day_supply) AS day_supply,
        count(DISTINCT npi) AS prescribers FROM d GROUP BY drug)
SELECT drug, claims, cost, beneficiaries, day_supply, prescribers, cost / nullif(claims, 0) AS cost_per_claim,
  day_supply / nullif(claims, 0) AS days_per_claim FROM g
"""

OPIOID_PRESCRIBERS = _DISTINCT + f""",
o AS (SELECT *, regexp_matches(lower(generic_name),
        'hydrocodone|oxycodone|morphine|fentanyl|codeine|tramadol|methadone|buprenorphine|hydromorphone|oxymorphone') AS op FROM d),
g AS (SELECT npi, min(upper({_TRIM.format(c='state')})) AS state, sum(CASE WHEN op THEN total_claims END) AS opioid_claims,
        sum(CASE WHEN op THEN total_drug_cost END) AS opioid_cost, sum(total_claims) AS all_claims, bool_or(op) AS any_op
      FROM o GROUP BY npi)
SELECT npi, state, opioid_claims, opioid_cost, all_claims, opioid_claims / nullif(all_claims, 0) * 100 AS opioid_pct
FROM g WHERE any_op
"""

SPECIALTY_SUMMARY = _DISTINCT + f""",
s AS (SELECT *, lower({_TRIM.format(c='specialty')}) AS spec FROM d),
g AS (SELECT spec AS specialty, sum(total_claims) AS claims, sum(total_drug_cost) AS cost, count(DISTINCT npi) AS prescribers,
        count(DISTINCT lower({_TRIM.format(c='generic_name')})) AS drugs FROM s WHERE spec IS NOT NULL AND spec <> '' GROUP BY spec)
SELECT specialty, claims, cost, prescribers, drugs, claims / prescribers AS claims_per_prescriber,
  cost / nullif(claims, 0) AS cost_per_claim FROM g
"""

STATE_SUMMARY = _DISTINCT + f""",
s AS (SELECT *, upper({_TRIM.format(c='state')}) AS st FROM d),
g AS (SELECT st AS state, sum(total_claims) AS claims, sum(total_drug_cost) AS cost,
        CAST(coalesce(sum(total_beneficiaries), 0) AS BIGINT) AS beneficiaries, count(DISTINCT npi) AS prescribers
      FROM s WHERE st IS NOT NULL AND st <> '' GROUP BY st)
SELECT state, claims, cost, beneficiaries, prescribers, cost / nullif(beneficiaries, 0) AS cost_per_beneficiary,
  claims / nullif(beneficiaries, 0) AS claims_per_beneficiary FROM g
"""

SPECIALTY_YEAR_VIEW = _DISTINCT + f""",
s AS (SELECT *, lower({_TRIM.format(c='specialty')}) AS spec FROM d)
SELECT spec AS specialty, year, count(DISTINCT npi) AS prescribers, sum(total_claims) AS claims, sum(total_drug_cost) AS cost,
  avg(CASE WHEN total_claims > 0 THEN total_drug_cost / total_claims END) AS avg_cost_per_claim
FROM s WHERE spec IS NOT NULL AND spec <> '' GROUP BY spec, year
"""

SUPPRESSION_GATE = """
SELECT count(*) AS rows, count(total_beneficiaries) AS reported, count(total_beneficiaries) / nullif(count(*), 0) AS share,
  0.60 AS threshold, coalesce(count(total_beneficiaries) / nullif(count(*), 0) >= 0.60, true) AS passed
FROM prescriptions
"""

COST_OUTLIERS = r"""
WITH costs AS (
  SELECT lower(regexp_replace(specialty, '^\s+|\s+$', '', 'g')) AS specialty, year, npi, CAST(sum(total_claims) AS BIGINT) AS claims, sum(total_drug_cost) AS cost,
    sum(total_drug_cost) / sum(total_claims) AS cost_per_claim
  FROM (SELECT DISTINCT * FROM prescriptions) WHERE trim(specialty) <> '' GROUP BY 1, 2, 3 HAVING sum(total_claims) > 0
), peers AS (
  SELECT specialty, year, count(*) AS peers, quantile_cont(cost_per_claim, [0.25, 0.5, 0.75]) AS q FROM costs GROUP BY ALL
)
SELECT specialty, year, npi, claims, cost, cost_per_claim, peers, q[2] AS peer_median, cost_per_claim / nullif(q[2], 0) AS ratio
FROM costs JOIN peers USING (specialty, year) WHERE cost_per_claim > q[3] + 1.5 * (q[3] - q[1])
"""
