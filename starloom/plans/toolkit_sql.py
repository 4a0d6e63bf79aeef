"""SQL of the expected results (DuckDB dialect) for the general table reports, compared with the Spark jobs in tests."""

from starloom.sources.tables import SCHEMAS

ORPHAN_KEY_REPORT = """
WITH rel AS (
  SELECT 'credits.tconst -> titles.tconst' AS relation, c.tconst AS k, c.tconst IS NULL OR c.tconst NOT IN (SELECT tconst FROM titles WHERE tconst IS NOT NULL) AS orphan FROM credits c
  UNION ALL
  SELECT 'cve_signals.cve_id -> cves.cve_id', s.cve_id, s.cve_id IS NULL OR s.cve_id NOT IN (SELECT cve_id FROM cves WHERE cve_id IS NOT NULL) FROM cve_signals s),
g AS (SELECT relation, count(*) AS child_rows, count(*) FILTER (WHERE orphan) AS orphan_rows,
        count(DISTINCT k) FILTER (WHERE orphan AND k IS NOT NULL) AS orphan_keys,
        coalesce(list_sort(list_distinct(list(k) FILTER (WHERE orphan AND k IS NOT NULL)))[1:10], []) AS samples FROM rel GROUP BY relation)
SELECT relation, child_rows, orphan_rows, coalesce(orphan_rows / nullif(child_rows, 0), 0.0) AS orphan_rate, orphan_keys, samples,
  1 - coalesce(orphan_rows / nullif(child_rows, 0), 0.0) AS score, 1 - coalesce(orphan_rows / nullif(child_rows, 0), 0.0) >= 0.95 AS passed
FROM g
"""

PRESCRIPTION_RULE_SET = """
WITH c AS (
  SELECT count(*) FILTER (WHERE npi IS NULL) AS not_null_npi,
    count(*) FILTER (WHERE npi IS NULL OR NOT regexp_matches(npi, '^(?:[0-9]{10})')) AS pattern_npi,
    count(*) FILTER (WHERE total_claims IS NOT NULL AND (total_claims < 11 OR total_claims > 1000000)) AS range_claims,
    count(*) FILTER (WHERE year IS NOT NULL AND year NOT IN (2019, 2020, 2021, 2022, 2023)) AS allowed_year FROM prescriptions),
u AS (SELECT coalesce(sum(n), 0) AS dup FROM (SELECT count(*) AS n FROM prescriptions GROUP BY npi, generic_name, brand_name, year HAVING count(*) > 1)),
r AS (
  SELECT 'required' AS rule, 'npi' AS "column", 'error' AS severity, 0 AS affected
  UNION ALL SELECT 'required', 'generic_name', 'error', 0
  UNION ALL SELECT 'required', 'total_claims', 'error', 0
  UNION ALL SELECT 'required', 'year', 'error', 0
  UNION ALL SELECT 'not_null', 'npi', 'error', not_null_npi FROM c
  UNION ALL SELECT 'pattern', 'npi', 'warning', pattern_npi FROM c
  UNION ALL SELECT 'range', 'total_claims', 'warning', range_claims FROM c
  UNION ALL SELECT 'allowed', 'year', 'warning', allowed_year FROM c
  UNION ALL SELECT 'unique', 'npi+generic_name+brand_name+year', 'error', dup FROM u),
s AS (SELECT greatest(0.0, 1 - 0.1 * (2 * count(*) FILTER (WHERE affected > 0 AND severity = 'error')
                                      + count(*) FILTER (WHERE affected > 0 AND severity = 'warning')) / 6.0) AS score FROM r)
SELECT rule, "column", severity, CAST(affected AS BIGINT) AS affected, affected = 0 AS passed, score FROM r, s
"""


def _profile_sql(table: str) -> str:
    # The declared schema text of a flat table: "name type, name type, ...".
    fields = [part.strip().split(" ", 1) for part in SCHEMAS[table].split(",")]
    parts = []
    for name, t in fields:
        t = t.strip()
        c = f'"{name}"'
        distinct = f"count(DISTINCT {c})" if t == "string" else "CAST(NULL AS BIGINT)"
        numeric = t in ("double", "float", "int", "bigint", "smallint")
        lo = f"CAST(min({c}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        hi = f"CAST(max({c}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        mu = f"avg({c})" if numeric else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{name}' AS \"column\", '{t}' AS data_type, count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"{distinct} AS \"distinct\", {lo} AS min, {hi} AS max, {mu} AS mean FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


# Profile of the awards table: one row per declared column.
AWARDS_PROFILE = _profile_sql("awards")

# Gate report of the awards load through the template, keyed by (award_id, last_modified).
TEMPLATE_GATE = """
WITH s AS (SELECT count(*) AS rows, count(award_id) + count(last_modified) AS filled,
             count(*) FILTER (WHERE award_id IS NOT NULL AND last_modified IS NOT NULL) AS complete_key_rows FROM awards),
d AS (SELECT count(*) AS distinct_keys FROM (SELECT DISTINCT award_id, last_modified FROM awards))
SELECT rows, CASE WHEN rows > 0 THEN filled / (rows * 2.0) ELSE 0.0 END AS completeness,
  CASE WHEN rows > 0 THEN distinct_keys / rows ELSE 0.0 END AS uniqueness, complete_key_rows,
  rows > 0 AND filled / (rows * 2.0) >= 0.95 AND distinct_keys / rows >= 0.99 AS passed, 'award_id,last_modified' AS keys
FROM s, d
"""
