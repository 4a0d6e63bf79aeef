"""SQL of the expected results (DuckDB dialect) for the crypto market reports, compared with the Spark jobs in tests."""

# One bar per (coin, UTC day): greatest ts_ms, then greatest close, then the other columns.
BARS = """
b0 AS (SELECT *, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM coin_history),
b AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id, day ORDER BY ts_ms DESC NULLS LAST, close DESC NULLS LAST,
    symbol, name, platform, open, high, low, market_cap, total_volume) AS rn FROM b0) WHERE rn = 1),
d AS (SELECT max(day) AS dmax FROM b),
t AS (SELECT b.*, p.close AS prev_close,
        CASE WHEN p.close <> 0 THEN (b.close / p.close - 1) * 100 END AS change_pct
      FROM b JOIN d ON b.day = d.dmax LEFT JOIN b p ON p.coin_id = b.coin_id AND p.day = d.dmax - 1)
"""

MARKET_OVERVIEW = "WITH " + BARS + """
SELECT (SELECT dmax FROM d) AS day, count(*) AS assets, sum(market_cap) AS total_market_cap, sum(total_volume) AS total_volume,
  CASE WHEN sum(market_cap) <> 0 THEN coalesce(sum(CASE WHEN upper(symbol) = 'BTC' THEN market_cap END), 0) / sum(market_cap) * 100 END
    AS btc_dominance,
  count(*) FILTER (WHERE close > prev_close) AS up_assets, (count(*) FILTER (WHERE close > prev_close)) * 100.0 / count(*) AS up_pct
FROM t
"""

CAP_TIERS = "WITH " + BARS + """
SELECT CASE WHEN market_cap IS NULL THEN 'Unknown' WHEN market_cap < 1e8 THEN 'Micro' WHEN market_cap < 1e9 THEN 'Small'
            WHEN market_cap < 1e10 THEN 'Mid' ELSE 'Large' END AS tier,
  count(*) AS coins, coalesce(sum(market_cap), 0) AS market_cap, sum(total_volume) AS volume, avg(change_pct) AS mean_change
FROM t GROUP BY 1
"""

CATEGORY_SUMMARY = "WITH " + BARS + """,
c AS (SELECT t.*, CASE WHEN len(list_distinct(coalesce(categories, []))) > 0 THEN list_distinct(categories) ELSE ['Uncategorized'] END AS cats FROM t),
e AS (SELECT *, unnest(cats) AS category FROM c)
SELECT category, count(*) AS coins, sum(market_cap) AS market_cap, sum(total_volume) AS volume, avg(change_pct) AS mean_change
FROM e GROUP BY category
"""

DOMINANCE_DAILY = "WITH " + BARS + """,
p AS (SELECT * FROM b WHERE market_cap > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY market_cap DESC, coin_id) AS rk,
        sum(market_cap) OVER (PARTITION BY day) AS tot FROM p)
SELECT day, count(*) AS coins, sum(market_cap) AS total_cap, max(CASE WHEN rk = 1 THEN coin_id END) AS top_coin,
  max(CASE WHEN rk = 1 THEN market_cap END) / sum(market_cap) * 100 AS top_share,
  10000 * sum(market_cap * market_cap) / (sum(market_cap) * sum(market_cap)) AS hhi
FROM r GROUP BY day
"""

TOP_MOVERS = "WITH " + BARS + """,
c AS (SELECT * FROM t WHERE change_pct IS NOT NULL),
pool AS (SELECT * FROM c WHERE market_cap > 1e6 OR NOT EXISTS (SELECT 1 FROM c WHERE market_cap > 1e6)),
g AS (SELECT 'gainers' AS list, CAST(row_number() OVER (ORDER BY change_pct DESC, coin_id) AS INTEGER) AS rank, coin_id,
        upper(symbol) AS symbol, change_pct, market_cap FROM pool),
l AS (SELECT 'losers' AS list, CAST(row_number() OVER (ORDER BY change_pct ASC, coin_id) AS INTEGER) AS rank, coin_id,
        upper(symbol) AS symbol, change_pct, market_cap FROM pool)
SELECT * FROM g WHERE rank <= 10 UNION ALL SELECT * FROM l WHERE rank <= 10
"""

VOLATILITY_30D = "WITH " + BARS + """,
c AS (SELECT coin_id, day, close FROM b WHERE close IS NOT NULL),
r AS (SELECT c.coin_id, c.day, c.close / p.close - 1 AS ret FROM c JOIN c p ON p.coin_id = c.coin_id AND p.day = c.day - 1 AND p.close <> 0),
l AS (SELECT coin_id, max(day) AS last FROM c GROUP BY coin_id),
v AS (SELECT r.coin_id, count(*) AS returns, stddev_samp(ret) AS volatility FROM r JOIN l USING (coin_id)
      WHERE r.day > l.last - 30 AND r.day <= l.last GROUP BY r.coin_id HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY volatility DESC, coin_id) AS INTEGER) AS rank, coin_id, returns, volatility
FROM v ORDER BY volatility DESC, coin_id LIMIT 50
"""

TOP_BY_MARKET_CAP = "WITH " + BARS + """
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, coin_id) AS INTEGER) AS rank, coin_id, upper(symbol) AS symbol, name,
  close, market_cap, total_volume
FROM b, d WHERE b.day = d.dmax AND market_cap IS NOT NULL ORDER BY market_cap DESC, coin_id LIMIT 100
"""

CHANGE_BANDS = """
WITH bars AS (
  SELECT coin_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, close FROM coin_history
  QUALIFY row_number() OVER (PARTITION BY coin_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) ORDER BY ts_ms DESC, close DESC NULLS LAST) = 1
), changes AS (
  SELECT coalesce((t.close / nullif(y.close, 0) - 1) * 100, 0) AS change
  FROM bars t LEFT JOIN bars y ON y.coin_id = t.coin_id AND y.day = t.day - 1 WHERE t.day = (SELECT max(day) FROM bars)
), bands(band, label, low, high) AS (
  VALUES (1, '<-10%', -100, -10), (2, '-10% to -5%', -10, -5), (3, '-5% to 0%', -5, 0), (4, '0% to 5%', 0, 5), (5, '5% to 10%', 5, 10), (6, '>10%', 10, 100)
)
SELECT band, label, count(change) AS coins FROM bands LEFT JOIN changes ON change > low AND change <= high GROUP BY band, label
"""
