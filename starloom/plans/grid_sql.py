"""SQL of the expected results (DuckDB dialect) for the grid reports, compared with the Spark jobs in tests."""

_D = "WITH d AS (SELECT DISTINCT * FROM grid_readings)"

DEMAND_BY_AUTHORITY = _D + """
SELECT respondent, avg(value) AS mean, max(value) AS peak, min(value) AS min, stddev_samp(value) AS stddev,
  sum(value) AS total, count(*) AS readings, CASE WHEN max(value) = 0 THEN 0.0 ELSE avg(value) / max(value) END AS load_factor
FROM d WHERE data_type = 'demand' AND value IS NOT NULL GROUP BY respondent
"""

GENERATION_MIX = _D + """,
g AS (SELECT fueltype, coalesce(sum(value), 0) AS total, avg(value) AS mean, max(value) AS max, count(value) AS readings
      FROM d WHERE data_type = 'generation' GROUP BY fueltype),
t AS (SELECT sum(total) AS grand FROM g)
SELECT fueltype, total, mean, max, readings, CASE WHEN grand <> 0 THEN total / grand * 100 END AS pct_of_total FROM g, t
"""

RENEWABLE_SHARE = _D + """,
g AS (SELECT respondent, coalesce(sum(CASE WHEN fueltype IN ('SUN','WND','WAT','BIO','GEO') THEN value END), 0) AS renewable_mwh,
        sum(value) AS total_mwh FROM d WHERE data_type = 'generation' AND value IS NOT NULL GROUP BY respondent)
SELECT respondent, renewable_mwh, total_mwh, CASE WHEN total_mwh = 0 THEN 0.0 ELSE renewable_mwh / total_mwh * 100 END AS renewable_pct FROM g
"""

HOURLY_PROFILE = _D + """,
h AS (SELECT CAST(hour(period) AS INTEGER) AS hour, avg(value) AS mean_demand, count(*) AS readings
      FROM d WHERE data_type = 'demand' AND value IS NOT NULL GROUP BY 1),
m AS (SELECT avg(mean_demand) AS mm FROM h)
SELECT hour, mean_demand, readings, CASE WHEN mm <> 0 THEN mean_demand / mm END AS peak_factor FROM h, m
"""

REGIONAL_SUMMARY = _D + """
SELECT region, coalesce(sum(CASE WHEN data_type = 'demand' THEN value END), 0) AS demand_mwh,
  coalesce(sum(CASE WHEN data_type = 'generation' THEN value END), 0) AS generation_mwh,
  max(CASE WHEN data_type = 'demand' THEN value END) AS peak_demand, count(DISTINCT respondent) AS authorities
FROM d GROUP BY region
"""

DAILY_PENETRATION = _D + """,
g AS (SELECT respondent, CAST(period AS DATE) AS day,
        coalesce(sum(CASE WHEN fueltype IN ('SUN','WND','WAT','GEO','BIO','OTH') THEN value END), 0) AS renewable_mwh,
        coalesce(sum(CASE WHEN fueltype IN ('COL','NG','OIL','PET') THEN value END), 0) AS fossil_mwh,
        coalesce(sum(CASE WHEN fueltype = 'NUC' THEN value END), 0) AS nuclear_mwh,
        coalesce(sum(CASE WHEN fueltype IS NULL OR fueltype NOT IN ('SUN','WND','WAT','GEO','BIO','OTH','COL','NG','OIL','PET','NUC')
                          THEN value END), 0) AS other_mwh
      FROM d WHERE data_type = 'generation' AND value IS NOT NULL GROUP BY 1, 2)
SELECT *, renewable_mwh + fossil_mwh + nuclear_mwh + other_mwh AS total_mwh,
  CASE WHEN renewable_mwh + fossil_mwh + nuclear_mwh + other_mwh <> 0
       THEN renewable_mwh / (renewable_mwh + fossil_mwh + nuclear_mwh + other_mwh) * 100 END AS renewable_pct,
  CASE WHEN renewable_mwh + fossil_mwh + nuclear_mwh + other_mwh <> 0
       THEN fossil_mwh / (renewable_mwh + fossil_mwh + nuclear_mwh + other_mwh) * 100 END AS fossil_pct
FROM g
"""

REGIONAL_DEMAND_HOURLY = _D + """
SELECT region, CAST(period AS DATE) AS day, CAST(hour(period) AS INTEGER) AS hour, coalesce(sum(value), 0) AS demand_mwh,
  count(DISTINCT CASE WHEN value IS NOT NULL THEN respondent END) AS authorities
FROM d WHERE data_type = 'demand' GROUP BY 1, 2, 3
"""

FORECAST_ACCURACY = _D + """,
h AS (SELECT respondent, period, avg(CASE WHEN data_type = 'demand' THEN value END) AS actual,
        avg(CASE WHEN data_type = 'forecast' THEN value END) AS forecast FROM d GROUP BY 1, 2)
SELECT respondent, count(*) AS hours, avg(abs(forecast - actual) / abs(actual) * 100) AS mape, avg(forecast - actual) AS bias
FROM h WHERE actual IS NOT NULL AND forecast IS NOT NULL AND actual <> 0 GROUP BY respondent
"""

GAP_REPORT = """
WITH g AS (SELECT respondent, data_type, fueltype, min(period) AS first_period, max(period) AS last_period,
             count(DISTINCT period) AS observed_hours
           FROM grid_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT respondent, data_type, fueltype, first_period, last_period,
  CAST(date_diff('hour', first_period, last_period) + 1 AS BIGINT) AS expected_hours, observed_hours,
  CAST(date_diff('hour', first_period, last_period) + 1 AS BIGINT) - observed_hours AS missing_hours,
  observed_hours / (date_diff('hour', first_period, last_period) + 1) AS coverage
FROM g
"""

TOP_RENEWABLE_DAYS = _D + """,
g AS (SELECT respondent, CAST(period AS DATE) AS day,
        coalesce(sum(CASE WHEN fueltype IN ('SUN','WND','WAT','GEO','BIO','OTH') THEN value END), 0) AS ren, sum(value) AS total_mwh
      FROM d WHERE data_type = 'generation' AND value IS NOT NULL GROUP BY 1, 2)
SELECT respondent, day, ren / total_mwh * 100 AS renewable_pct, total_mwh FROM g WHERE total_mwh > 0
ORDER BY renewable_pct DESC, respondent, day LIMIT 10
"""

FORECAST_BIAS_BY_HOUR = _D + """,
h AS (SELECT respondent, period, avg(CASE WHEN data_type = 'demand' THEN value END) AS actual,
        avg(CASE WHEN data_type = 'forecast' THEN value END) AS forecast FROM d GROUP BY 1, 2)
SELECT respondent, CAST(hour(period) AS INTEGER) AS hour, count(*) AS hours, avg(forecast - actual) AS bias,
  avg(abs(forecast - actual) / abs(actual) * 100) AS mape
FROM h WHERE actual IS NOT NULL AND forecast IS NOT NULL AND actual <> 0 GROUP BY 1, 2
"""

QUALITY_GATES = """
WITH s AS (SELECT count(DISTINCT CASE WHEN region IN ('CAL','CAR','CENT','FLA','MIDA','MIDW','NE','NY','NW','SE','SW','TEN','TEX')
                                      THEN region END) / 13.0 AS regions,
             coalesce((count(*) FILTER (WHERE value >= 0)) / nullif(count(value), 0), 1.0) AS nonneg FROM grid_readings),
g AS (SELECT 'regions_seen' AS gate, regions AS value, 0.5 AS threshold FROM s
      UNION ALL SELECT 'non_negative', nonneg, 0.9 FROM s)
SELECT gate, value, threshold, value >= threshold AS passed,
  CAST(100 - 25 * (SELECT count(*) FROM g WHERE value < threshold) AS INTEGER) AS score FROM g
"""

RENEWABLE_DAY_STATS = """
WITH days AS (
  SELECT respondent, CAST(period AS DATE) AS day, sum(value) AS total,
    coalesce(sum(value) FILTER (fueltype IN ('SUN', 'WND', 'WAT', 'GEO', 'BIO', 'OTH')), 0) / nullif(sum(value), 0) * 100 AS pct
  FROM (SELECT DISTINCT * FROM grid_readings WHERE data_type = 'generation' AND value IS NOT NULL) GROUP BY ALL
)
SELECT respondent, count(*) AS days, avg(pct) AS mean_pct, min(pct) AS min_pct, max(pct) AS max_pct, sum(total) AS total_mwh
FROM days WHERE total <> 0 GROUP BY respondent
UNION ALL SELECT NULL, count(*), avg(pct), min(pct), max(pct), sum(total) FROM days WHERE total <> 0 HAVING count(*) > 0
"""

DEMAND_PEAK_DAYS = """
WITH days AS (
  SELECT region, CAST(period AS DATE) AS day, sum(value) AS demand_mwh
  FROM (SELECT DISTINCT * FROM grid_readings WHERE data_type = 'demand' AND value IS NOT NULL) GROUP BY ALL
)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY demand_mwh DESC, day) AS INTEGER) AS rank, day, demand_mwh
FROM days QUALIFY row_number() OVER (PARTITION BY region ORDER BY demand_mwh DESC, day) <= 10
"""

TOTALS = """
SELECT count(*) AS readings, count(DISTINCT respondent) AS authorities, count(DISTINCT region) AS regions,
  count(DISTINCT CAST(period AS DATE)) AS days, coalesce(sum(value) FILTER (data_type = 'demand'), 0) AS demand_mwh,
  coalesce(sum(value) FILTER (data_type = 'generation'), 0) AS generation_mwh
FROM (SELECT DISTINCT * FROM grid_readings)
"""
