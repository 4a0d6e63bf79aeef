"""SQL of the expected results (DuckDB dialect) for the games reports, compared with the Spark jobs in tests."""

# Latest snapshot per app with owners midpoint, price in dollars and estimated revenue.
LATEST = """
l AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY snapshot_date DESC NULLS LAST, positive DESC NULLS LAST,
    name, type, release_date, is_free, price_cents, owners, metacritic_score, players_2weeks, average_forever,
    median_forever, ccu, negative, tags) AS rn FROM games) WHERE rn = 1),
o AS (SELECT *, regexp_extract(owners, '^\\s*([0-9][0-9,]*)\\s*\\.\\.\\s*([0-9][0-9,]*)\\s*$', 1) AS a,
        regexp_extract(owners, '^\\s*([0-9][0-9,]*)\\s*\\.\\.\\s*([0-9][0-9,]*)\\s*$', 2) AS b FROM l),
m AS (SELECT *, CASE WHEN a <> '' AND b <> '' THEN CAST(floor((CAST(replace(a, ',', '') AS BIGINT) + CAST(replace(b, ',', '') AS BIGINT)) / 2) AS BIGINT)
                     ELSE 0 END AS owners_mid,
        CASE WHEN coalesce(is_free, false) OR price_cents IS NULL THEN 0.0 ELSE price_cents / 100.0 END AS price_usd,
        coalesce(positive, 0) AS pos0, coalesce(negative, 0) AS neg0 FROM o),
g AS (SELECT *, owners_mid * price_usd * 0.7 AS est_revenue,
        CASE WHEN pos0 + neg0 <> 0 THEN pos0 * 100.0 / (pos0 + neg0) END AS review_pct FROM m)
"""

PLAYER_METRICS = "WITH " + LATEST + """
SELECT count(*) AS games, CAST(coalesce(sum(owners_mid), 0) AS BIGINT) AS total_owners,
  CAST(coalesce(sum(coalesce(players_2weeks, 0)), 0) AS BIGINT) AS active_players,
  CAST(coalesce(sum(coalesce(ccu, 0)), 0) AS BIGINT) AS concurrent_players,
  coalesce(sum(coalesce(average_forever, 0) / 60.0 * owners_mid), 0) AS playtime_hours,
  avg(CASE WHEN owners_mid > 0 THEN coalesce(players_2weeks, 0) * 100.0 / owners_mid END) AS mean_activity_pct
FROM g
"""

CRITIC_BANDS = "WITH " + LATEST + """,
s AS (SELECT * FROM g WHERE metacritic_score IS NOT NULL),
bands AS (SELECT * FROM (VALUES ('<70'), ('70-80'), ('80-90'), ('90+')) v(band)),
c AS (SELECT CASE WHEN metacritic_score < 70 THEN '<70' WHEN metacritic_score < 80 THEN '70-80'
                  WHEN metacritic_score < 90 THEN '80-90' ELSE '90+' END AS band, count(*) AS games FROM s GROUP BY 1)
SELECT bands.band, coalesce(c.games, 0) AS games, (SELECT count(*) FROM s) AS scored_games,
  (SELECT avg(metacritic_score) FROM s) AS mean_score
FROM bands LEFT JOIN c USING (band)
"""

REVIEW_METRICS = "WITH " + LATEST + """,
bands AS (SELECT * FROM (VALUES ('<40'), ('40-70'), ('70-80'), ('80-95'), ('95+')) v(band)),
c AS (SELECT CASE WHEN review_pct < 40 THEN '<40' WHEN review_pct < 70 THEN '40-70' WHEN review_pct < 80 THEN '70-80'
                  WHEN review_pct < 95 THEN '80-95' ELSE '95+' END AS band, count(*) AS games
      FROM g WHERE review_pct IS NOT NULL GROUP BY 1)
SELECT bands.band, coalesce(c.games, 0) AS games,
  (SELECT sum(pos0) * 100.0 / nullif(sum(pos0 + neg0), 0) FROM g) AS pooled_positive_pct,
  (SELECT avg(review_pct) FROM g) AS mean_review_pct, (SELECT quantile_cont(review_pct, 0.5) FROM g) AS median_review_pct
FROM bands LEFT JOIN c USING (band)
"""

FINANCIALS = "WITH " + LATEST + """
SELECT count(*) FILTER (WHERE price_usd <= 0) AS free_games, count(*) FILTER (WHERE price_usd > 0) AS paid_games,
  avg(price_usd) FILTER (WHERE price_usd > 0) AS mean_price, quantile_cont(price_usd, 0.5) FILTER (WHERE price_usd > 0) AS median_price,
  max(price_usd) FILTER (WHERE price_usd > 0) AS max_price, sum(est_revenue) AS total_revenue, avg(est_revenue) AS mean_revenue,
  (SELECT sum(est_revenue) FROM (SELECT est_revenue FROM g ORDER BY est_revenue DESC LIMIT 10)) AS top10_revenue,
  sum(est_revenue) / nullif(sum(owners_mid), 0) AS revenue_per_owner
FROM g
"""

TOP_REVENUE = "WITH " + LATEST + """
SELECT CAST(row_number() OVER (ORDER BY est_revenue DESC, appid) AS INTEGER) AS rank, appid, name, price_usd, owners_mid, est_revenue
FROM g ORDER BY est_revenue DESC, appid LIMIT 100
"""

GENRE_LEADERS = "WITH " + LATEST + """,
br AS (SELECT DISTINCT appid, unnest(genres) AS genre, owners_mid, est_revenue FROM g),
per AS (SELECT genre, CAST(count(*) AS DOUBLE) AS games, CAST(sum(owners_mid) AS DOUBLE) AS owners, sum(est_revenue) AS revenue
        FROM br WHERE genre IS NOT NULL GROUP BY genre),
lng AS (SELECT 'games' AS measure, genre, games AS value FROM per UNION ALL SELECT 'owners', genre, owners FROM per
        UNION ALL SELECT 'revenue', genre, revenue FROM per),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, genre) AS INTEGER) AS rank FROM lng)
SELECT measure, rank, genre, value FROM r WHERE rank <= 5
"""

PLAYER_ENGAGEMENT = "WITH " + LATEST + """
SELECT appid, name, owners_mid, coalesce(players_2weeks, 0) AS players_2weeks,
  CASE WHEN owners_mid > 0 THEN coalesce(players_2weeks, 0) * 100.0 / owners_mid END AS activity_pct,
  coalesce(average_forever, 0) / 60.0 * owners_mid AS hours_played
FROM g
"""

TAG_BRIDGE = "WITH " + LATEST + """,
k AS (SELECT appid, tags, unnest(json_keys(tags)) AS tag, generate_subscripts(json_keys(tags), 1) AS position
      FROM l WHERE json_valid(tags) AND json_type(tags) = 'OBJECT')
SELECT appid, tag, CAST(position AS INTEGER) AS position, TRY_CAST(json_extract(tags, '$."' || tag || '"') AS BIGINT) AS votes
FROM k WHERE position <= 20
"""

RELEASE_DATES = "WITH " + LATEST + """,
t AS (SELECT appid, release_date AS release_text, regexp_replace(release_date, '^\\s+|\\s+$', '', 'g') AS s FROM l),
p AS (SELECT appid, release_text, CAST(coalesce(try_strptime(s, '%b %-d, %Y'), try_strptime(s, '%-d %b, %Y'),
        try_strptime(s, '%Y-%m-%d'), try_strptime(s, '%b %Y')) AS DATE) AS release_day FROM t)
SELECT appid, release_text, release_day, CAST(year(release_day) AS INTEGER) AS year, CAST(month(release_day) AS INTEGER) AS month,
  CAST(quarter(release_day) AS INTEGER) AS quarter, CAST(isodow(release_day) - 1 AS INTEGER) AS weekday
FROM p
"""
