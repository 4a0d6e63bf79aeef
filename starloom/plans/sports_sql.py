"""SQL of the expected results (DuckDB dialect) for the sports reports, compared with the Spark jobs in tests."""

# Final games with a valid kickoff, one row per game (more scores, then larger attendance, then the other columns).
FINAL_GAMES = """
v AS (SELECT *, try_strptime(date, '%Y-%m-%dT%H:%MZ') AS game_time,
        CAST(home_score IS NOT NULL AS INTEGER) + CAST(away_score IS NOT NULL AS INTEGER) AS scored
      FROM matches WHERE status = 'STATUS_FINAL'),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY scored DESC, attendance DESC NULLS LAST, league, date, status,
        home_team_id, home_team_name, away_team_id, away_team_name, venue_id, venue_name, home_score, away_score,
        is_neutral_site, spread, over_under, home_moneyline, away_moneyline) AS rn
      FROM v WHERE game_time IS NOT NULL),
g AS (SELECT * EXCLUDE (home_score, away_score, rn), coalesce(home_score, 0) AS home_score, coalesce(away_score, 0) AS away_score,
        CAST(year(game_time) AS INTEGER) AS season FROM r WHERE rn = 1),
s AS (SELECT game_id, league, season, attendance, true AS is_home, home_team_id AS team_id, home_score AS pf, away_score AS pa FROM g
      UNION ALL
      SELECT game_id, league, season, attendance, false, away_team_id, away_score, home_score FROM g)
"""

TEAM_PERFORMANCE = "WITH " + FINAL_GAMES + """
SELECT league, team_id, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
  count(*) FILTER (WHERE pf = pa) AS ties,
  (count(*) FILTER (WHERE pf > pa)) * 100.0 / nullif(count(*) FILTER (WHERE pf <> pa), 0) AS win_pct,
  count(*) FILTER (WHERE pf > pa AND is_home) AS home_wins, count(*) FILTER (WHERE pf < pa AND is_home) AS home_losses,
  count(*) FILTER (WHERE pf > pa AND NOT is_home) AS away_wins, count(*) FILTER (WHERE pf < pa AND NOT is_home) AS away_losses,
  avg(pf) AS points_for_avg, avg(pa) AS points_against_avg
FROM s GROUP BY league, team_id
"""

TEAM_SEASON_VIEW = "WITH " + FINAL_GAMES + """
SELECT league, season, team_id, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
  count(*) FILTER (WHERE pf < pa) AS losses, count(*) FILTER (WHERE pf = pa) AS ties,
  (count(*) FILTER (WHERE pf > pa)) * 100.0 / count(*) AS win_pct, CAST(sum(pf) AS BIGINT) AS points_for,
  CAST(sum(pa) AS BIGINT) AS points_against, avg(CASE WHEN is_home THEN attendance END) AS avg_home_attendance
FROM s GROUP BY league, season, team_id
"""

BETTING_TRENDS = "WITH " + FINAL_GAMES + """,
o AS (SELECT *, sign(home_score - away_score + spread) AS sc, sign(home_score + away_score - over_under) AS tc FROM g)
SELECT league, count(spread) AS spread_games, count(*) FILTER (WHERE sc > 0) AS home_covers,
  count(*) FILTER (WHERE sc < 0) AS away_covers, count(*) FILTER (WHERE sc = 0) AS spread_pushes,
  (count(*) FILTER (WHERE sc > 0)) * 100.0 / nullif(count(*) FILTER (WHERE sc <> 0), 0) AS home_cover_pct,
  count(over_under) AS total_games, count(*) FILTER (WHERE tc > 0) AS overs, count(*) FILTER (WHERE tc < 0) AS unders,
  count(*) FILTER (WHERE tc = 0) AS total_pushes,
  (count(*) FILTER (WHERE tc > 0)) * 100.0 / nullif(count(*) FILTER (WHERE tc <> 0), 0) AS over_pct,
  avg(spread) AS mean_spread, avg(over_under) AS mean_total_line
FROM o GROUP BY league
"""

SCORING_TRENDS = "WITH " + FINAL_GAMES + """
SELECT league, count(*) AS games, avg(home_score) AS mean_home, avg(away_score) AS mean_away,
  avg(home_score + away_score) AS mean_total, max(home_score + away_score) AS max_total, min(home_score + away_score) AS min_total,
  (count(*) FILTER (WHERE abs(home_score - away_score) <= 3)) * 100.0 / count(*) AS close_share
FROM g GROUP BY league
"""

UPSET_RATE = "WITH " + FINAL_GAMES + """,
p AS (SELECT *, home_moneyline IS NOT NULL AND away_moneyline IS NOT NULL AND home_moneyline <> away_moneyline AS priced FROM g)
SELECT league, count(*) FILTER (WHERE priced) AS priced_games,
  count(*) FILTER (WHERE priced AND ((home_moneyline < away_moneyline AND away_score > home_score)
                                   OR (home_moneyline > away_moneyline AND home_score > away_score))) AS upsets,
  (count(*) FILTER (WHERE priced AND ((home_moneyline < away_moneyline AND away_score > home_score)
                                    OR (home_moneyline > away_moneyline AND home_score > away_score)))) * 100.0
    / nullif(count(*) FILTER (WHERE priced), 0) AS upset_pct,
  avg(CASE WHEN spread IS NOT NULL THEN home_score - away_score + spread END) AS ats_margin
FROM p GROUP BY league
"""

HOME_ADVANTAGE = "WITH " + FINAL_GAMES + """
SELECT league, count(*) AS games, count(*) FILTER (WHERE home_score > away_score) AS home_wins,
  (count(*) FILTER (WHERE home_score > away_score)) * 100.0 / count(*) AS home_win_pct, avg(home_score - away_score) AS mean_margin
FROM g WHERE NOT is_neutral_site GROUP BY ROLLUP (league)
"""

TEAM_KEYS = """
WITH p AS (SELECT DISTINCT league, home_team_id AS team_id FROM matches UNION SELECT DISTINCT league, away_team_id FROM matches)
SELECT league, team_id,
  substr(md5(coalesce(lower(regexp_replace(league, '^\\s+|\\s+$', '', 'g')), '__NULL__') || '|' ||
             coalesce(lower(regexp_replace(team_id, '^\\s+|\\s+$', '', 'g')), '__NULL__')), 1, 16) AS key_folded,
  substr(md5(concat_ws('|', 'team', league, team_id)), 1, 16) AS key_tagged
FROM p
"""

# A streak is a run of equal results: the numbers of its games less the numbers among equal results are one value.
STANDINGS_HISTORY = """
WITH final AS (
  SELECT *, try_strptime(date, '%Y-%m-%dT%H:%MZ') AS t FROM matches WHERE status = 'STATUS_FINAL' AND try_strptime(date, '%Y-%m-%dT%H:%MZ') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY (home_score IS NOT NULL)::INT + (away_score IS NOT NULL)::INT DESC,
    attendance DESC NULLS LAST, date DESC, home_score DESC NULLS LAST, away_score DESC NULLS LAST) = 1
), sides AS (
  SELECT league, home_team_id AS team_id, game_id, t, coalesce(home_score, 0) AS pf, coalesce(away_score, 0) AS pa FROM final
  UNION ALL SELECT league, away_team_id, game_id, t, coalesce(away_score, 0), coalesce(home_score, 0) FROM final
), results AS (
  SELECT *, CAST(year(t) AS INTEGER) AS season, CAST(t AS DATE) AS day, CASE WHEN pf > pa THEN 'W' WHEN pf < pa THEN 'L' ELSE 'T' END AS r FROM sides
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team_id ORDER BY t, game_id) - row_number() OVER (PARTITION BY league, season, team_id, r ORDER BY t, game_id) AS run
  FROM results
), running AS (
  SELECT *, count(*) FILTER (r = 'W') OVER w AS wins, count(*) FILTER (r = 'L') OVER w AS losses, count(*) FILTER (r = 'T') OVER w AS ties,
    CAST(sum(pf) OVER w AS BIGINT) AS points_for, CAST(sum(pa) OVER w AS BIGINT) AS points_against,
    count(*) OVER (PARTITION BY league, season, team_id, r, run ORDER BY t, game_id) AS streak_length
  FROM runs WINDOW w AS (PARTITION BY league, season, team_id ORDER BY t, game_id)
)
SELECT league, season, team_id, day, wins, losses, ties, points_for, points_against, points_for - points_against AS point_differential,
  r AS streak_type, streak_length
FROM running QUALIFY row_number() OVER (PARTITION BY league, season, team_id, day ORDER BY t DESC, game_id DESC) = 1
"""

TOTAL_BANDS = """
WITH final AS (
  SELECT coalesce(home_score, 0) + coalesce(away_score, 0) AS total FROM matches
  WHERE status = 'STATUS_FINAL' AND try_strptime(date, '%Y-%m-%dT%H:%MZ') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY (home_score IS NOT NULL)::INT + (away_score IS NOT NULL)::INT DESC,
    attendance DESC NULLS LAST, home_score + away_score DESC NULLS LAST) = 1
), bands(band, label, low, high) AS (
  VALUES (1, '<150', 0, 150), (2, '150-180', 150, 180), (3, '180-200', 180, 200), (4, '200-220', 200, 220), (5, '220-240', 220, 240),
    (6, '240-260', 240, 260), (7, '260+', 260, 500)
)
SELECT band, label, count(total) AS games FROM bands LEFT JOIN final ON total > low AND total <= high GROUP BY band, label
"""
