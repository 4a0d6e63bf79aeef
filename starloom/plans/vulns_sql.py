"""SQL of the expected results (DuckDB dialect) for the vulnerability reports, compared with the Spark jobs in tests."""

# Latest record per id (then smallest payload), valid JSON objects only, with CVSS and severity fields.
RECORDS = """
r AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY last_modified DESC NULLS LAST, payload) AS rn FROM cves) WHERE rn = 1),
v AS (SELECT cve_id, published, CAST(payload AS JSON) AS j FROM r WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'),
f AS (SELECT cve_id, published, j,
        CASE WHEN coalesce(json_array_length(j, '$.metrics.cvssMetricV31'), 0) > 0 THEN j -> '$.metrics.cvssMetricV31[0]'
             WHEN coalesce(json_array_length(j, '$.metrics.cvssMetricV30'), 0) > 0 THEN j -> '$.metrics.cvssMetricV30[0]' END AS v3,
        j -> '$.metrics.cvssMetricV2[0]' AS v2 FROM v),
x AS (SELECT cve_id, published, j, CAST(v3 ->> '$.cvssData.baseScore' AS DOUBLE) AS cvss_v3,
        CAST(v2 ->> '$.cvssData.baseScore' AS DOUBLE) AS cvss_v2,
        coalesce(v3 ->> '$.cvssData.baseSeverity', v3 ->> '$.baseSeverity', 'UNKNOWN') AS severity FROM f),
ep AS (SELECT cve_id, epss FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY scored_on DESC NULLS LAST, epss DESC) AS rn
        FROM cve_signals WHERE feed = 'epss' AND epss IS NOT NULL) WHERE rn = 1),
kev AS (SELECT cve_id, min(date_added) AS kev_added FROM cve_signals WHERE feed = 'kev' GROUP BY cve_id)
"""

PRIORITY_TOP = "WITH " + RECORDS + """,
p AS (SELECT x.cve_id, cvss_v3, epss, kev.cve_id IS NOT NULL AS in_kev,
        round(0.5 * coalesce(cvss_v3, cvss_v2, 5) + 3 * coalesce(epss, 0.01) + 3 * CASE WHEN kev.cve_id IS NOT NULL THEN 1 ELSE 0 END, 2) AS priority
      FROM x LEFT JOIN ep USING (cve_id) LEFT JOIN kev USING (cve_id))
SELECT CAST(row_number() OVER (ORDER BY priority DESC, cve_id) AS INTEGER) AS rank, cve_id, priority, cvss_v3, epss, in_kev
FROM p ORDER BY priority DESC, cve_id LIMIT 10
"""

SEVERITY_KPIS = "WITH " + RECORDS + """,
g AS (SELECT severity, count(*) AS cves, avg(cvss_v3) AS mean_cvss_v3, avg(epss) AS mean_epss
      FROM x LEFT JOIN ep USING (cve_id) GROUP BY severity)
SELECT g.*, (SELECT count(*) FROM kev) AS kev_total,
  (SELECT count(*) FROM kev WHERE kev_added BETWEEN DATE '2025-01-01' - 30 AND DATE '2025-01-01') AS kev_recent
FROM g
"""

TOP_WEAKNESSES = "WITH " + RECORDS + """,
w AS (SELECT trim(unnest(json_extract_string(j, '$.weaknesses[*].description[*].value'))) AS cwe_id FROM x),
c AS (SELECT cwe_id, count(*) AS occurrences FROM w WHERE starts_with(cwe_id, 'CWE-') GROUP BY cwe_id)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, cwe_id) AS INTEGER) AS rank, cwe_id, occurrences
FROM c ORDER BY occurrences DESC, cwe_id LIMIT 10
"""

QUALITY_GATES = "WITH " + RECORDS + """,
s AS (SELECT count(*) AS n, count(cvss_v3) AS v3,
        count(*) FILTER (WHERE severity IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'NONE', 'UNKNOWN')) AS valid FROM x),
g AS (SELECT 'cvss3_present' AS gate, coalesce(v3 / nullif(n, 0), 0.0) AS value, 0.5 AS threshold FROM s
      UNION ALL SELECT 'severity_valid', coalesce(valid / nullif(n, 0), 0.0), 1.0 FROM s)
SELECT gate, value, threshold, value >= threshold AS passed,
  CAST(100 - 25 * (SELECT count(*) FROM g WHERE value < threshold) AS INTEGER) AS score FROM g
"""

ENRICHMENT = "WITH " + RECORDS + """,
e AS (SELECT x.*, kev.cve_id IS NOT NULL AS in_kev, kev.kev_added, ep.epss,
        substr(list_filter(CAST(j -> '$.descriptions' AS STRUCT(lang VARCHAR, value VARCHAR)[]), lambda d: d.lang = 'en')[1].value, 1, 500)
          AS description,
        list_sort(list_distinct(list_filter(list_transform(coalesce(json_extract_string(j, '$.weaknesses[*].description[*].value'), []),
          lambda v: trim(v)), lambda v: starts_with(v, 'CWE-')))) AS cwe_ids
      FROM x LEFT JOIN ep USING (cve_id) LEFT JOIN kev USING (cve_id))
SELECT cve_id, published, cvss_v3, cvss_v2, severity, description, cwe_ids, in_kev, kev_added, epss,
  round(0.5 * coalesce(cvss_v3, cvss_v2, 5) + 3 * coalesce(epss, 0.01) + 3 * CASE WHEN in_kev THEN 1 ELSE 0 END, 2) AS priority
FROM e
"""
