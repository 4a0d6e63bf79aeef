"""SQL of the expected results (DuckDB dialect) for the batch monitoring reports, compared with the Spark jobs in tests."""

STUCK_JOBS = """
WITH j AS (SELECT DISTINCT ON (event_id) * FROM service_events WHERE kind = 'job'),
l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, event_id DESC) AS rn FROM j) WHERE rn = 1),
a AS (SELECT max(ts) AS as_of FROM service_events)
SELECT job_id, job_event AS state, ts AS last_update, (epoch_us(as_of) - epoch_us(ts)) / 60e6 AS minutes_idle
FROM l, a WHERE job_event IN ('processing', 'validating') AND ts < as_of - INTERVAL 30 MINUTE
"""

AUDIT_LOG_QUERY = """
WITH a AS (SELECT DISTINCT ON (event_id) * FROM service_events WHERE kind = 'audit')
SELECT event_id, ts, actor, action FROM a
WHERE action = 'delete_record' AND ts >= TIMESTAMPTZ '2024-03-03 00:00:00+00'
ORDER BY ts DESC, event_id DESC LIMIT 100
"""

RUN_LOG_SUMMARY = """
WITH j AS (SELECT DISTINCT ON (event_id) * FROM service_events WHERE kind = 'job'),
p AS (SELECT job_id, bool_or(job_event = 'completed') AS c, bool_or(job_event = 'failed') AS f,
        sum(CASE WHEN job_event = 'completed' THEN duration_ms END) AS d FROM j GROUP BY job_id)
SELECT count(*) AS runs, count(*) FILTER (WHERE c) AS completed, count(*) FILTER (WHERE f AND NOT c) AS failed,
  count(*) FILTER (WHERE NOT c AND NOT f) AS unfinished, coalesce(sum(d), 0) AS completed_duration_ms FROM p
"""

SLO_STATUS = """
WITH q AS (SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM service_events WHERE kind = 'request')
           ORDER BY ts DESC, event_id DESC LIMIT 10000),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE status >= 500) AS errors, quantile_cont(duration_ms, 0.95) AS p95 FROM q),
a AS (SELECT CASE WHEN n > 0 THEN (1 - errors / n) * 100 ELSE 100.0 END AS availability,
        CASE WHEN n > 0 THEN errors / n * 100 ELSE 0.0 END AS error_rate, coalesce(p95, 0.0) AS p95 FROM s),
o AS (SELECT 'availability' AS objective, 99.5 AS target, availability AS actual, availability >= 99.5 AS met, 0.5 AS budget_total,
        greatest(0.0, 99.5 - availability) AS budget_used FROM a
      UNION ALL SELECT 'latency_p95', 500.0, p95, p95 <= 500, 500.0, p95 FROM a
      UNION ALL SELECT 'error_rate', 1.0, error_rate, error_rate <= 1, 1.0, error_rate FROM a),
b AS (SELECT *, budget_used / budget_total * 100 AS burn_pct FROM o)
SELECT objective, target, actual, met, budget_total, budget_used, burn_pct,
  CASE WHEN burn_pct < 50 THEN 'ok' WHEN burn_pct < 80 THEN 'warning' ELSE 'critical' END AS status,
  (SELECT bool_and(met) FROM o) AS healthy
FROM b
"""

EVENTS_INGEST = """
SELECT *, CAST(ts AS DATE) AS day FROM (SELECT DISTINCT ON (event_id) * FROM service_events)
"""

JOB_QUEUE_STATE = """
WITH j AS (SELECT DISTINCT ON (event_id) * FROM service_events WHERE kind = 'job'),
l AS (SELECT job_id, arg_max(job_event, (ts, event_id)) AS state FROM j GROUP BY job_id),
a AS (SELECT max(ts) AS as_of FROM j),
s AS (SELECT count(*) FILTER (WHERE job_event = 'completed' AND ts > as_of - INTERVAL 1 HOUR AND ts <= as_of) AS c,
        count(*) FILTER (WHERE job_event = 'failed' AND ts > as_of - INTERVAL 1 HOUR AND ts <= as_of) AS f,
        avg(duration_ms) FILTER (WHERE job_event = 'completed') AS mean,
        quantile_cont(duration_ms, 0.95) FILTER (WHERE job_event = 'completed') AS p95 FROM j, a)
SELECT state, count(*) AS jobs, c AS completed_last_hour, f AS failed_last_hour, mean AS mean_duration_ms, p95 AS p95_duration_ms
FROM l, s GROUP BY state, c, f, mean, p95
"""

ERROR_SPIKE_WINDOWS = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM service_events WHERE kind = 'error'),
w AS (SELECT e.*, time_bucket(INTERVAL 1 MINUTE, ts) - INTERVAL (k) MINUTE AS window_start FROM e, range(0, 10) r(k)),
c AS (SELECT window_start, error_type, count(*) AS n FROM w GROUP BY window_start, error_type),
t AS (SELECT window_start, sum(n) AS errors, arg_min(error_type, (-n, error_type)) FILTER (WHERE error_type IS NOT NULL) AS top_type,
        max(n) FILTER (WHERE error_type IS NOT NULL) AS top_count FROM c GROUP BY window_start)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, CAST(errors AS BIGINT) AS errors, top_type, top_count
FROM t WHERE errors >= 10
"""
