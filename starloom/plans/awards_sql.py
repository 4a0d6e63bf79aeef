"""SQL of the expected results (DuckDB dialect) for the awards KPI tables.

Each statement reads the raw ``awards`` table and states the same result as
the Spark job of the same name; the tests run both and compare.
"""

# Current version per award with its fiscal year and quarter (October start); ties on the
# version order fall back to the remaining columns, ascending with nulls last.
CURRENT_AWARDS = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY award_id
      ORDER BY last_modified DESC NULLS LAST, award_amount DESC NULLS LAST, description ASC NULLS LAST,
        generated_internal_id, recipient_name, recipient_uei, awarding_agency, awarding_sub_agency, award_type,
        place_state, place_city, place_zip, naics_code, cfda_number, total_outlays, start_date, end_date) AS rn
    FROM awards) WHERE rn = 1),
f AS (
  SELECT *,
    CAST(year(start_date) + CASE WHEN month(start_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
    CAST(((month(start_date) - 10 + 12) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
    upper(regexp_replace(recipient_name, '^\\s+|\\s+$', '', 'g')) AS vendor
  FROM cur)
"""

SPEND_TRENDS = "WITH " + CURRENT_AWARDS + """
SELECT 'agency' AS grain, awarding_agency AS label, coalesce(sum(award_amount), 0) AS total,
       count(*) AS awards, avg(award_amount) AS mean FROM f GROUP BY awarding_agency
UNION ALL
SELECT 'year', CAST(fiscal_year AS VARCHAR), coalesce(sum(award_amount), 0), count(*), avg(award_amount)
FROM f GROUP BY fiscal_year
UNION ALL
SELECT 'quarter', CASE WHEN fiscal_year IS NOT NULL THEN fiscal_year || '-Q' || fiscal_quarter END,
       coalesce(sum(award_amount), 0), count(*), avg(award_amount)
FROM f GROUP BY fiscal_year, fiscal_quarter
"""

VENDOR_CONCENTRATION = "WITH " + CURRENT_AWARDS + """,
vt AS (SELECT fiscal_year, vendor, sum(award_amount) AS vendor_total FROM f GROUP BY fiscal_year, vendor),
pos AS (SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY vendor_total DESC, vendor) AS p
        FROM vt WHERE vendor_total > 0)
SELECT fiscal_year, count(*) AS vendors, sum(vendor_total) AS total,
  sum(CASE WHEN p <= 10 THEN vendor_total END) / sum(vendor_total) * 100 AS top10_share,
  sum(CASE WHEN p <= 20 THEN vendor_total END) / sum(vendor_total) * 100 AS top20_share,
  10000 * sum(vendor_total * vendor_total) / (sum(vendor_total) * sum(vendor_total)) AS hhi,
  CASE WHEN 10000 * sum(vendor_total * vendor_total) / (sum(vendor_total) * sum(vendor_total)) < 1500 THEN 'unconcentrated'
       WHEN 10000 * sum(vendor_total * vendor_total) / (sum(vendor_total) * sum(vendor_total)) <= 2500 THEN 'moderately concentrated'
       ELSE 'highly concentrated' END AS band
FROM pos GROUP BY fiscal_year
"""

QUARTER_CHANGE = "WITH " + CURRENT_AWARDS + """,
q AS (SELECT fiscal_year, fiscal_quarter, coalesce(sum(award_amount), 0) AS total
      FROM f WHERE fiscal_year IS NOT NULL GROUP BY fiscal_year, fiscal_quarter),
l AS (SELECT *, lag(total) OVER (ORDER BY fiscal_year, fiscal_quarter) AS prev_total FROM q)
SELECT fiscal_year, fiscal_quarter, total, prev_total,
       CASE WHEN prev_total <> 0 THEN (total - prev_total) / prev_total END AS change FROM l
"""

VENDOR_MOVERS = "WITH " + CURRENT_AWARDS + """,
vt AS (SELECT fiscal_year, vendor, sum(award_amount) AS vendor_total FROM f
       WHERE fiscal_year IS NOT NULL GROUP BY fiscal_year, vendor),
y AS (SELECT max(fiscal_year) AS y FROM vt),
r AS (SELECT vt.*, vt.fiscal_year = y.y AS recent,
        rank() OVER (PARTITION BY fiscal_year ORDER BY vendor_total DESC NULLS LAST)
        + (count(*) OVER (PARTITION BY fiscal_year, vendor_total) - 1) / 2.0 AS rk
      FROM vt, y WHERE vt.fiscal_year IN (y.y, y.y - 1)),
b AS (SELECT vendor, max(CASE WHEN NOT recent THEN rk END) AS prior_rank,
             max(CASE WHEN recent THEN rk END) AS recent_rank,
             max(CASE WHEN recent THEN vendor_total END) AS recent_total
      FROM r GROUP BY vendor)
SELECT vendor, prior_rank, recent_rank, prior_rank - recent_rank AS improvement, recent_total
FROM b WHERE prior_rank IS NOT NULL AND recent_rank IS NOT NULL
ORDER BY improvement DESC, vendor LIMIT 5
"""

SUMMARY_STATS = "WITH " + CURRENT_AWARDS + """
SELECT sum(award_amount) AS total, avg(award_amount) AS mean, quantile_cont(award_amount, 0.5) AS median,
  stddev_samp(award_amount) AS stddev, min(award_amount) AS min, max(award_amount) AS max,
  quantile_cont(award_amount, 0.25) AS p25, quantile_cont(award_amount, 0.75) AS p75,
  quantile_cont(award_amount, 0.95) AS p95, count(*) AS awards, count(DISTINCT vendor) AS vendors,
  count(DISTINCT awarding_agency) AS agencies
FROM f
"""

AGENCY_YEAR_GROWTH = "WITH " + CURRENT_AWARDS + """,
g AS (SELECT awarding_agency, fiscal_year, coalesce(sum(award_amount), 0) AS obligations,
        avg(award_amount) AS mean_award, count(*) AS awards, coalesce(sum(total_outlays), 0) AS outlays
      FROM f GROUP BY awarding_agency, fiscal_year),
l AS (SELECT *, lag(obligations) OVER (PARTITION BY awarding_agency ORDER BY fiscal_year NULLS FIRST) AS prev FROM g)
SELECT awarding_agency, fiscal_year, obligations, mean_award, awards, outlays,
  CASE WHEN fiscal_year IS NOT NULL AND prev <> 0 THEN (obligations - prev) / prev * 100 END AS growth_pct
FROM l
"""

RECIPIENT_RANKINGS = "WITH " + CURRENT_AWARDS + """,
g AS (SELECT vendor AS recipient, coalesce(sum(award_amount), 0) AS total, count(*) AS awards,
        avg(award_amount) AS mean_award FROM f GROUP BY vendor)
SELECT *, CAST(dense_rank() OVER (ORDER BY total DESC) AS INTEGER) AS rank FROM g
"""

STATE_DISTRIBUTION = "WITH " + CURRENT_AWARDS + """,
s AS (SELECT *, upper(regexp_replace(place_state, '^\\s+|\\s+$', '', 'g')) AS state FROM f),
g AS (SELECT state, fiscal_year, coalesce(sum(award_amount), 0) AS total, count(*) AS awards,
        avg(award_amount) AS mean_award FROM s
      WHERE state IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY',
        'LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR',
        'PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC','PR','GU','VI','AS','MP')
      GROUP BY state, fiscal_year)
SELECT *, CASE WHEN sum(total) OVER (PARTITION BY fiscal_year) <> 0
               THEN total / sum(total) OVER (PARTITION BY fiscal_year) * 100 END AS share_pct FROM g
"""

TYPE_MIX = "WITH " + CURRENT_AWARDS + """,
g AS (SELECT award_type, coalesce(sum(award_amount), 0) AS total, count(*) AS awards FROM f GROUP BY award_type),
t AS (SELECT sum(award_amount) AS grand FROM f)
SELECT award_type,
  CASE WHEN award_type IN ('A','B','C','D') THEN 'Contract' WHEN award_type IS NOT NULL THEN 'Assistance' END AS family,
  total, awards, CASE WHEN grand <> 0 THEN total / grand * 100 END AS pct_of_total
FROM g, t
"""

INDUSTRY_MIX = "WITH " + CURRENT_AWARDS + """,
g AS (SELECT substr(regexp_replace(naics_code, '^\\s+|\\s+$', '', 'g'), 1, 2) AS sector,
        coalesce(sum(award_amount), 0) AS total, count(*) AS awards FROM f GROUP BY sector),
t AS (SELECT sum(award_amount) AS grand FROM f)
SELECT sector, total, awards, CASE WHEN grand <> 0 THEN total / grand * 100 END AS pct_of_total FROM g, t
"""

FRESHNESS_GATE = """
WITH m AS (SELECT max(start_date) AS latest FROM awards)
SELECT latest, CAST(DATE '2024-12-31' - latest AS INTEGER) AS age_days,
  CASE WHEN latest IS NULL THEN 0.5 ELSE greatest(0.0, 1 - (DATE '2024-12-31' - latest) / 730.0) END AS score,
  CASE WHEN latest IS NULL THEN 0.5 ELSE greatest(0.0, 1 - (DATE '2024-12-31' - latest) / 730.0) END >= 0.8 AS passed
FROM m
"""

VALUE_SANITY_GATE = "WITH " + CURRENT_AWARDS + """,
v AS (SELECT award_amount AS x FROM f WHERE award_amount IS NOT NULL),
m AS (SELECT avg(x) AS mu, stddev_samp(x) AS sd FROM v),
s AS (SELECT count(*) AS n,
        coalesce(avg(CASE WHEN x < 0 THEN 1.0 ELSE 0.0 END), 0) AS negative_share,
        coalesce(avg(CASE WHEN sd IS NULL OR sd = 0 THEN 0.0 WHEN abs((x - mu) / sd) > 5 THEN 1.0 ELSE 0.0 END), 0)
          AS extreme_share
      FROM v, m),
i AS (SELECT *, CAST((negative_share > 0.05) AS INTEGER) + CAST((n > 100 AND extreme_share > 0.01) AS INTEGER) AS issues FROM s)
SELECT n, negative_share, extreme_share, issues, 1 - 0.15 * issues AS score, 1 - 0.15 * issues >= 0.85 - 1e-12 AS passed FROM i
"""

RECIPIENT_STATE_MIX = "WITH " + CURRENT_AWARDS + """,
s AS (SELECT *, upper(regexp_replace(place_state, '^\\s+|\\s+$', '', 'g')) AS st FROM f),
g AS (SELECT vendor AS recipient, CASE WHEN st <> '' THEN st END AS state, coalesce(sum(award_amount), 0) AS total,
        count(*) AS awards FROM s GROUP BY 1, 2)
SELECT *, CASE WHEN sum(total) OVER (PARTITION BY recipient) <> 0
               THEN total / sum(total) OVER (PARTITION BY recipient) * 100 END AS share_pct FROM g
"""

# Folded key: value stripped and lower-cased (null as __NULL__), parts joined by '|', first 16 hex digits of MD5.
_FOLD = "coalesce(lower(regexp_replace(CAST({c} AS VARCHAR), '^\\s+|\\s+$', '', 'g')), '__NULL__')"

STAR_SCHEMA_FACT = "WITH " + CURRENT_AWARDS + """,
s AS (SELECT *, CASE WHEN upper(regexp_replace(place_state, '^\\s+|\\s+$', '', 'g')) = '' THEN NULL
                     ELSE upper(regexp_replace(place_state, '^\\s+|\\s+$', '', 'g')) END AS state,
        list_filter(string_split_regex(regexp_replace(awarding_agency, '^\\s+|\\s+$', '', 'g'), '\\s+'), lambda w: w <> '') AS words
      FROM f)
SELECT award_id,
  substr(md5(""" + _FOLD.format(c="awarding_agency") + """), 1, 16) AS agency_key,
  substr(md5(""" + _FOLD.format(c="vendor") + """), 1, 16) AS recipient_key,
  substr(md5(""" + _FOLD.format(c="state") + """), 1, 16) AS location_key,
  substr(md5(""" + _FOLD.format(c="fiscal_year") + " || '|' || " + _FOLD.format(c="fiscal_quarter") + """), 1, 16) AS period_key,
  vendor AS recipient,
  CASE WHEN regexp_matches(lower(vendor), 'llc|inc|corp|ltd|company') THEN 'Corporation'
       WHEN regexp_matches(lower(vendor), 'university|college|school') THEN 'Educational'
       WHEN regexp_matches(lower(vendor), 'hospital|medical|health') THEN 'Healthcare'
       WHEN regexp_matches(lower(vendor), 'state of|county|city of|government') THEN 'Government'
       WHEN regexp_matches(lower(vendor), 'foundation|nonprofit|association') THEN 'Nonprofit'
       ELSE 'Other' END AS recipient_type,
  upper(array_to_string(list_transform(words[1:3], lambda w: w[1]), '')) AS agency_acronym,
  state, fiscal_year, fiscal_quarter, award_type, award_amount, total_outlays
FROM s
"""

SCHEMA_DRIFT_GATE = """
WITH s AS (SELECT count(*) FILTER (WHERE award_id IS NULL) / nullif(count(*), 0) AS award_id,
             count(*) FILTER (WHERE recipient_name IS NULL) / nullif(count(*), 0) AS recipient_name,
             count(*) FILTER (WHERE awarding_agency IS NULL) / nullif(count(*), 0) AS awarding_agency FROM awards),
i AS (SELECT 'nulls' AS kind, 'award_id' AS "column", award_id AS null_share FROM s WHERE award_id > 0.01
      UNION ALL SELECT 'nulls', 'recipient_name', recipient_name FROM s WHERE recipient_name > 0.01
      UNION ALL SELECT 'nulls', 'awarding_agency', awarding_agency FROM s WHERE awarding_agency > 0.01),
n AS (SELECT count(*) AS issues FROM i)
SELECT kind, "column", null_share, CAST(issues AS INTEGER) AS issues, 1 - 0.1 * issues AS score, issues = 0 AS passed FROM i, n
UNION ALL
SELECT NULL, NULL, NULL, 0, 1.0, true FROM n WHERE issues = 0
"""

GATED_RUN = (
    "WITH sd AS (SELECT min(score) AS v FROM (" + SCHEMA_DRIFT_GATE + ")),\n"
    "fr AS (SELECT max(score) AS v FROM (" + FRESHNESS_GATE + ")),\n"
    "vs AS (SELECT max(score) AS v FROM (" + VALUE_SANITY_GATE + ")),\n"
    "fk AS (SELECT agency_key, recipient_key, location_key, period_key, award_id FROM (" + STAR_SCHEMA_FACT + ")),\n"
    """co AS (SELECT coalesce((count(award_id) + count(recipient_name) + count(awarding_agency) + count(award_amount)
                         + count(start_date)) / nullif(count(*) * 5.0, 0), 0.0) AS v FROM awards),
un AS (SELECT coalesce(count(DISTINCT award_id) / nullif(count(*), 0), 0.0) AS v FROM fk),
ri AS (SELECT avg(1 - orphan) AS v FROM (
  SELECT count(*) FILTER (WHERE agency_key NOT IN (SELECT DISTINCT agency_key FROM fk) OR agency_key IS NULL) / count(*) AS orphan FROM fk
  UNION ALL SELECT count(*) FILTER (WHERE recipient_key NOT IN (SELECT DISTINCT recipient_key FROM fk) OR recipient_key IS NULL) / count(*) FROM fk
  UNION ALL SELECT count(*) FILTER (WHERE location_key NOT IN (SELECT DISTINCT location_key FROM fk) OR location_key IS NULL) / count(*) FROM fk
  UNION ALL SELECT count(*) FILTER (WHERE period_key NOT IN (SELECT DISTINCT period_key FROM fk) OR period_key IS NULL) / count(*) FROM fk)),
g AS (SELECT 'schema_drift' AS gate, (SELECT v FROM sd) AS score, 1.0 AS threshold
      UNION ALL SELECT 'freshness', (SELECT v FROM fr), 0.8
      UNION ALL SELECT 'completeness', (SELECT v FROM co), 0.9
      UNION ALL SELECT 'uniqueness', (SELECT v FROM un), 0.99
      UNION ALL SELECT 'value_sanity', (SELECT v FROM vs), 0.85
      UNION ALL SELECT 'referential_integrity', (SELECT v FROM ri), 0.95),
w AS (SELECT score, CASE gate WHEN 'schema_drift' THEN 0.15 WHEN 'freshness' THEN 0.15 WHEN 'completeness' THEN 0.20
                              WHEN 'uniqueness' THEN 0.15 WHEN 'value_sanity' THEN 0.20 WHEN 'referential_integrity' THEN 0.15
                              ELSE 0.10 END AS weight FROM g)
SELECT gate, score, threshold, score >= threshold - 1e-12 AS passed FROM g
UNION ALL
SELECT 'overall', sum(weight * score) / sum(weight), NULL, NULL FROM w
"""
)

AGENCY_VENDOR_CONCENTRATION = "WITH " + CURRENT_AWARDS + """,
vt AS (SELECT awarding_agency, fiscal_year, vendor, sum(award_amount) AS vendor_total FROM f GROUP BY 1, 2, 3)
SELECT awarding_agency, fiscal_year, count(*) AS vendors, sum(vendor_total) AS total, max(vendor_total) / sum(vendor_total) * 100 AS top_share,
  10000 * sum(vendor_total * vendor_total) / (sum(vendor_total) * sum(vendor_total)) AS hhi
FROM vt WHERE vendor_total > 0 GROUP BY 1, 2
"""

COST_GROWTH = """
WITH versions AS (
  SELECT award_id, last_modified, max(award_amount) AS amount FROM awards WHERE award_amount IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT *, amount - lag(amount) OVER (PARTITION BY award_id ORDER BY last_modified) AS step FROM versions
), growth AS (
  SELECT award_id, count(*) AS versions, min(last_modified) AS first_modified, max(last_modified) AS last_version, arg_min(amount, last_modified) AS first_amount,
    arg_max(amount, last_modified) AS current_amount, max(amount) AS peak_amount, max(step) AS largest_step
  FROM steps GROUP BY award_id HAVING count(*) > 1
)
SELECT award_id, versions, first_modified, last_version AS last_modified, first_amount, current_amount, peak_amount, current_amount - first_amount AS change,
  (current_amount - first_amount) / nullif(abs(first_amount), 0) * 100 AS growth_pct, largest_step
FROM growth
"""

# Links are followed from every name to all that it reaches.
ORGANISATIONS = r"""
WITH RECURSIVE named AS (
  SELECT DISTINCT upper(regexp_replace(recipient_name, '^\s+|\s+$', '', 'g')) AS name,
    nullif(upper(regexp_replace(recipient_uei, '^\s+|\s+$', '', 'g')), '') AS uei, award_id FROM awards
), links AS (
  SELECT DISTINCT a.name AS a, b.name AS b FROM named a JOIN named b USING (uei)
), reached AS (
  SELECT name AS a, name AS b FROM named UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), organisations AS (
  SELECT a AS name, min(b) AS organisation FROM reached GROUP BY a
), sizes AS (
  SELECT organisation, count(DISTINCT name) AS names, count(DISTINCT uei) AS ueis, count(DISTINCT award_id) AS awards
  FROM named JOIN organisations USING (name) GROUP BY organisation
)
SELECT name, organisation, names, ueis, awards FROM organisations JOIN sizes USING (organisation)
"""
