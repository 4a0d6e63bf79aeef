"""SQL of the expected results (DuckDB dialect) for the star-schema facts, compared with the Spark jobs in tests."""


def exact_key(*cols: str) -> str:
    """The SQL form of the exact key: length-prefixed text of each value (N for null), joined by '|', MD5, 16 digits."""
    parts = [f"CASE WHEN {c} IS NULL THEN 'N' ELSE length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR) END" for c in cols]
    return "substr(md5(" + " || '|' || ".join(parts) + "), 1, 16)"


_CATEGORY = """CASE
    WHEN regexp_matches(lower(concept), 'revenue|sales|income|expense|cost|profit|loss|earning') THEN 'Income Statement'
    WHEN regexp_matches(lower(concept), 'asset|cash|inventory|receivable|property|equipment') THEN 'Balance Sheet - Assets'
    WHEN regexp_matches(lower(concept), 'liabilit|payable|debt|obligation') THEN 'Balance Sheet - Liabilities'
    WHEN regexp_matches(lower(concept), 'equity|stock|retain|capital') THEN 'Balance Sheet - Equity'
    WHEN regexp_matches(lower(concept), 'cashflow|operating|investing|financing') THEN 'Cash Flow'
    WHEN regexp_matches(lower(concept), 'share|eps|dilut') THEN 'Per Share Data'
    ELSE 'Other' END"""

FILINGS_FACT = f"""
WITH d AS (SELECT DISTINCT * FROM filing_facts WHERE form IN ('10-K', '10-Q', '10-K/A', '10-Q/A') AND value IS NOT NULL)
SELECT {exact_key('cik')} AS company_key, {exact_key('taxonomy', 'concept')} AS metric_key,
  {exact_key('fiscal_year', 'fiscal_period')} AS period_key, cik, concept, {_CATEGORY} AS metric_category, unit, form,
  accession_number, fiscal_year, fiscal_period, filed, start_date, end_date, value
FROM d
"""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_OPIOID = "hydrocodone|oxycodone|morphine|fentanyl|codeine|tramadol|methadone|buprenorphine|hydromorphone|oxymorphone"
_ANTIBIOTIC = "amoxicillin|azithromycin|ciprofloxacin|doxycycline|cephalexin|metronidazole|clindamycin|sulfamethoxazole|levofloxacin|penicillin"

PRESCRIPTIONS_FACT = f"""
WITH d AS (SELECT DISTINCT * FROM prescriptions),
x AS (SELECT *, {_TRIM.format(c="coalesce(provider_first_name, '') || ' ' || coalesce(provider_last_name, '')")} AS provider_name,
        lower({_TRIM.format(c="generic_name")}) AS generic FROM d)
SELECT {exact_key('npi')} AS prescriber_key, {exact_key('generic', 'brand_name')} AS drug_key, {exact_key('state', 'city')} AS location_key,
  npi, provider_name,
  CASE WHEN regexp_matches(lower(provider_name), 'clinic|center|hospital|health|medical') THEN 'Organization' ELSE 'Individual' END AS entity_type,
  generic, brand_name, coalesce(regexp_matches(generic, '{_OPIOID}'), false) AS is_opioid,
  coalesce(regexp_matches(generic, '{_ANTIBIOTIC}'), false) AS is_antibiotic, year, total_claims, total_day_supply, total_drug_cost,
  total_beneficiaries, CASE WHEN total_claims <> 0 THEN total_drug_cost / total_claims END AS cost_per_claim
FROM x
"""

GRID_FACT = f"""
WITH d AS (SELECT DISTINCT * FROM grid_readings WHERE data_type IN ('demand', 'generation'))
SELECT {exact_key('respondent')} AS authority_key, CASE WHEN data_type = 'generation' THEN {exact_key('fueltype')} END AS fuel_key,
  CAST(strftime(period, '%Y%m%d%H') AS BIGINT) AS hour_key, respondent, region, period, fueltype,
  CASE WHEN data_type = 'generation' THEN CASE WHEN fueltype IN ('COL', 'NG', 'OIL') THEN 'Fossil' WHEN fueltype = 'NUC' THEN 'Nuclear'
       WHEN fueltype IN ('SUN', 'WND', 'WAT', 'BIO', 'GEO') THEN 'Renewable' WHEN fueltype IN ('PS', 'BAT') THEN 'Storage' ELSE 'Other' END
  END AS fuel_category,
  CASE WHEN data_type = 'generation' THEN coalesce(fueltype IN ('SUN', 'WND', 'WAT', 'BIO', 'GEO'), false) END AS is_renewable,
  CASE WHEN data_type = 'generation' THEN coalesce(fueltype IN ('NUC', 'SUN', 'WND', 'WAT', 'GEO', 'BAT'), false) END AS is_clean,
  CASE WHEN data_type = 'demand' THEN value END AS demand_mwh, CASE WHEN data_type = 'generation' THEN value END AS generation_mwh
FROM d
"""

SPORTS_FACT = """WITH v AS (SELECT *, try_strptime(date, '%Y-%m-%dT%H:%MZ') AS game_time,
        CAST(home_score IS NOT NULL AS INTEGER) + CAST(away_score IS NOT NULL AS INTEGER) AS scored
      FROM matches WHERE status = 'STATUS_FINAL'),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY scored DESC, attendance DESC NULLS LAST, league, date, status,
        home_team_id, home_team_name, away_team_id, away_team_name, venue_id, venue_name, home_score, away_score,
        is_neutral_site, spread, over_under, home_moneyline, away_moneyline) AS rn
      FROM v WHERE game_time IS NOT NULL),
g AS (SELECT * EXCLUDE (home_score, away_score, rn), coalesce(home_score, 0) AS home_score, coalesce(away_score, 0) AS away_score,
        CAST(year(game_time) AS INTEGER) AS season FROM r WHERE rn = 1)
SELECT game_id, league, season, game_time, """ + exact_key("league", "home_team_id") + " AS home_team_key, " + exact_key("league", "away_team_id") + """ AS away_team_key,
  home_score, away_score, home_score - away_score AS margin, home_score + away_score AS total,
  CASE WHEN home_score > away_score THEN 'home' WHEN home_score < away_score THEN 'away' ELSE 'tie' END AS winner,
  CASE WHEN spread IS NULL THEN NULL WHEN home_score - away_score + spread > 0 THEN 'home' WHEN home_score - away_score + spread < 0 THEN 'away' ELSE 'push' END AS spread_result,
  CASE WHEN over_under IS NULL THEN NULL WHEN home_score + away_score > over_under THEN 'over' WHEN home_score + away_score < over_under THEN 'under' ELSE 'push' END AS total_result,
  CASE WHEN home_score > away_score THEN 'home' WHEN home_score < away_score THEN 'away' ELSE 'push' END AS moneyline_result
FROM g
"""

GAMES_FACT = """WITH l AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY appid ORDER BY snapshot_date DESC NULLS LAST, positive DESC NULLS LAST,
    name, type, release_date, is_free, price_cents, owners, metacritic_score, players_2weeks, average_forever,
    median_forever, ccu, negative, tags) AS rn FROM games) WHERE rn = 1),
o AS (SELECT *, regexp_extract(owners, '^\\s*([0-9][0-9,]*)\\s*\\.\\.\\s*([0-9][0-9,]*)\\s*$', 1) AS a,
        regexp_extract(owners, '^\\s*([0-9][0-9,]*)\\s*\\.\\.\\s*([0-9][0-9,]*)\\s*$', 2) AS b FROM l),
m AS (SELECT *, CASE WHEN a <> '' AND b <> '' THEN CAST(replace(a, ',', '') AS BIGINT) ELSE 0 END AS lo,
        CASE WHEN a <> '' AND b <> '' THEN CAST(replace(b, ',', '') AS BIGINT) ELSE 0 END AS hi,
        CASE WHEN coalesce(is_free, false) OR price_cents IS NULL THEN 0.0 ELSE price_cents / 100.0 END AS price_usd,
        coalesce(positive, 0) AS pos0, coalesce(negative, 0) AS neg0 FROM o)
SELECT """ + exact_key("appid") + """ AS game_key, appid, snapshot_date, lo AS owners_low, hi AS owners_high,
  CAST(floor((lo + hi) / 2) AS BIGINT) AS owners_mid, price_usd, pos0 + neg0 AS reviews,
  CASE WHEN pos0 + neg0 <> 0 THEN pos0 * 100.0 / (pos0 + neg0) END AS review_pct,
  CAST(floor((lo + hi) / 2) AS BIGINT) * price_usd * 0.7 AS est_revenue, players_2weeks, ccu
FROM m
"""

CRYPTO_FACT = """WITH b0 AS (SELECT *, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM coin_history),
b AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id, day ORDER BY ts_ms DESC NULLS LAST, close DESC NULLS LAST,
    symbol, name, platform, open, high, low, market_cap, total_volume) AS rn FROM b0) WHERE rn = 1),
a AS (SELECT coin_id, arg_max(upper(symbol), day) AS sym, arg_max(platform IS NOT NULL, day) AS has_platform FROM b GROUP BY coin_id),
c AS (SELECT coin_id, CASE WHEN sym IN ('USDT', 'USDC', 'DAI', 'BUSD', 'TUSD') THEN 'stablecoin'
                           WHEN sym IN ('UNI', 'AAVE', 'MKR', 'COMP', 'CRV', 'SUSHI') THEN 'defi'
                           WHEN sym = 'BTC' THEN 'bitcoin' WHEN sym = 'ETH' THEN 'ethereum'
                           WHEN has_platform THEN 'token' ELSE 'cryptocurrency' END AS asset_category FROM a)
SELECT """ + exact_key("b.coin_id") + """ AS asset_key, b.coin_id, day, open, high, low, coalesce(close, 0.0) AS close, market_cap,
  total_volume, CASE WHEN open <> 0 THEN round((high - low) / open * 100, 4) END AS range_pct, asset_category
FROM b JOIN c ON b.coin_id = c.coin_id
"""

MEDIA_TITLE_DIM = """WITH t AS (SELECT *,
    list_filter(list_transform(string_split(CASE WHEN genres = '\\N' THEN NULL ELSE genres END, ','),
                               lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '' AND x <> '\\N') AS gl
  FROM titles)
SELECT """ + exact_key("tconst") + """ AS title_key, tconst, CASE WHEN title_type = '\\N' THEN NULL ELSE title_type END AS title_type,
  CASE WHEN primary_title = '\\N' THEN NULL ELSE primary_title END AS primary_title,
  TRY_CAST(CASE WHEN start_year = '\\N' THEN NULL ELSE start_year END AS INTEGER) AS start_year,
  TRY_CAST(CASE WHEN runtime_minutes = '\\N' THEN NULL ELSE runtime_minutes END AS INTEGER) AS runtime_minutes,
  coalesce(gl, [])[1] AS primary_genre, CAST(len(coalesce(gl, [])) AS INTEGER) AS genre_count, average_rating, num_votes,
  round((num_votes * average_rating + 25000 * 7.0) / (num_votes + 25000), 2) AS weighted_rating
FROM t
"""
