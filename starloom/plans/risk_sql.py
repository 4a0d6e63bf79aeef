"""SQL of the expected results (DuckDB dialect) for the risk metrics, compared with the Spark jobs in tests."""

from starloom.plans.crypto_sql import BARS

# Points per coin in day order with returns against the previous point and the running maximum.
POINTS = BARS + """,
p AS (SELECT coin_id, day, close AS price FROM b WHERE close IS NOT NULL),
r AS (SELECT *, price / lag(price) OVER (PARTITION BY coin_id ORDER BY day) - 1 AS ret,
        price / max(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd FROM p)
"""

ARITHMETIC = "WITH " + POINTS + """,
g AS (SELECT coin_id, count(ret) AS n, arg_min(price, day) AS first_p, arg_max(price, day) AS last_p, avg(ret) AS mu,
        stddev_samp(ret) AS sd, avg(ret - 0.02 / 252) AS ex, stddev_samp(CASE WHEN ret < 0 THEN ret END) AS down,
        count(*) FILTER (WHERE ret < 0) AS neg, quantile_cont(ret, 0.05) AS q05, min(dd) AS mdd FROM r GROUP BY coin_id)
SELECT coin_id, n, last_p / first_p - 1 AS total_return, mu * 252 AS annual_return, sd * sqrt(252) AS volatility,
  CASE WHEN sd IS NULL OR sd = 0 THEN 0.0 ELSE ex / sd * sqrt(252) END AS sharpe,
  CASE WHEN neg < 2 THEN CASE WHEN ex > 0 THEN 'Infinity'::DOUBLE ELSE 0.0 END
       WHEN down IS NULL OR down = 0 THEN 0.0 ELSE ex / down * sqrt(252) END AS sortino,
  -q05 AS var_hist_95, -(mu - 1.6448536 * sd) AS var_param_95, -mdd AS max_drawdown
FROM g WHERE n >= 2
"""

GEOMETRIC = "WITH " + POINTS + """,
g AS (SELECT coin_id, count(ret) AS n, exp(sum(ln(1 + ret))) AS growth, stddev_samp(ret) AS sd,
        stddev_samp(CASE WHEN ret < 0 THEN ret END) AS down, count(*) FILTER (WHERE ret < 0) AS neg,
        quantile_cont(ret, 0.05) AS var_95, min(dd) AS max_drawdown, (count(*) FILTER (WHERE ret > 0)) / count(ret) AS positive_share,
        max(ret) AS best_day, min(ret) AS worst_day FROM r GROUP BY coin_id),
a AS (SELECT *, pow(growth, 252.0 / n) - 1 AS annual_return, sd * sqrt(252) AS volatility FROM g WHERE n >= 2)
SELECT coin_id, n, annual_return, volatility,
  CASE WHEN volatility IS NULL OR volatility = 0 THEN 0.0 ELSE annual_return / volatility END AS sharpe,
  CASE WHEN neg < 2 THEN 'Infinity'::DOUBLE WHEN down IS NULL OR down = 0 THEN 0.0 ELSE annual_return / (down * sqrt(252)) END AS sortino,
  var_95, max_drawdown, positive_share, best_day, worst_day
FROM a
"""

ASSET_BETA = "WITH " + BARS + """,
c AS (SELECT coin_id, day, close FROM b WHERE close IS NOT NULL AND close <> 0),
r AS (SELECT c.coin_id, c.day, c.close / p.close - 1 AS ret FROM c JOIN c p ON p.coin_id = c.coin_id AND p.day = c.day - 1),
m AS (SELECT day, avg(ret) AS mkt FROM r GROUP BY day),
g AS (SELECT coin_id, count(*) AS shared_days, covar_samp(ret, mkt) AS cv, var_samp(mkt) AS vm FROM r JOIN m USING (day) GROUP BY coin_id)
SELECT coin_id, shared_days, CASE WHEN shared_days < 2 OR vm IS NULL OR vm = 0 THEN 1.0 ELSE cv / vm END AS beta FROM g
"""

DRAWDOWN_PERIODS = "WITH " + POINTS + """,
pk AS (SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM r),
tr AS (SELECT coin_id, min(dd) AS mdd, arg_min(day, (dd, day)) AS trough_day, arg_min(peak, (dd, day)) AS trough_peak FROM pk GROUP BY coin_id)
SELECT tr.coin_id, -tr.mdd AS max_drawdown, min(pk.day) AS peak_day, tr.trough_day
FROM tr JOIN pk ON pk.coin_id = tr.coin_id AND pk.day <= tr.trough_day AND pk.price = tr.trough_peak
GROUP BY tr.coin_id, tr.mdd, tr.trough_day
"""

DRAWDOWN_RECOVERY = "WITH " + POINTS + """,
pk AS (SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM r),
tr AS (SELECT coin_id, min(dd) AS mdd, arg_min(day, (dd, day)) AS trough_day, arg_min(peak, (dd, day)) AS trough_peak FROM pk GROUP BY coin_id),
dp AS (SELECT tr.coin_id, -tr.mdd AS max_drawdown, min(pk.day) AS peak_day, tr.trough_day, tr.trough_peak
       FROM tr JOIN pk ON pk.coin_id = tr.coin_id AND pk.day <= tr.trough_day AND pk.price = tr.trough_peak
       GROUP BY tr.coin_id, tr.mdd, tr.trough_day, tr.trough_peak),
rc AS (SELECT dp.coin_id, min(p.day) AS recovery_day FROM dp JOIN p ON p.coin_id = dp.coin_id AND p.day > dp.trough_day AND p.price >= dp.trough_peak
       GROUP BY dp.coin_id)
SELECT dp.coin_id, max_drawdown, peak_day, trough_day, recovery_day, CAST(recovery_day - trough_day AS INTEGER) AS recovery_days
FROM dp LEFT JOIN rc ON dp.coin_id = rc.coin_id
"""

RETURN_SERIES = """
WITH bars AS (
  SELECT coin_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, close FROM coin_history
  QUALIFY row_number() OVER (PARTITION BY coin_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) ORDER BY ts_ms DESC, close DESC NULLS LAST) = 1
), points AS (
  SELECT coin_id, day, close, nullif(lag(close) OVER w, 0) AS previous, nullif(first_value(close) OVER w, 0) AS first_close
  FROM bars WHERE close IS NOT NULL WINDOW w AS (PARTITION BY coin_id ORDER BY day)
)
SELECT coin_id, day, close, close / previous - 1 AS simple_return, CASE WHEN close / previous > 0 THEN ln(close / previous) END AS log_return,
  close / first_close - 1 AS cumulative_return
FROM points
"""
