"""Payload parsers on documents made up for the test, including broken and short ones."""

import json

from pyspark.sql import functions as F

from starloom.sources.flatten import (
    award_rows, box_score_rows, parse_streak, price_history, rate_table, recent_filings, scoreboard_games, standings_rows, team_rows, zipped_rows,
)


def _docs(spark, objs):
    return spark.createDataFrame([(o if isinstance(o, str) else json.dumps(o),) for o in objs], "value string")


def test_zipped_rows(spark):
    df = spark.createDataFrame([("a", [1, 2, 3], ["x", "y"])], "k string, n array<int>, s array<string>")
    got = [tuple(r) for r in zipped_rows(df, {"n": "n", "s": "s"}, keep=("k",)).collect()]
    assert got == [("a", 1, "x"), ("a", 2, "y"), ("a", 3, None)]


def test_price_history_drops_rows_without_closes(spark):
    bars = {"meta": {"symbol": "ABC"}, "timestamp": [1704067200, 1704153600, 1704240000],
           "indicators": {"quote": [{"open": [1.0, 2.0, 3.0], "high": [1.5, 2.5, 3.5], "low": [0.5, 1.5, 2.5],
                                     "close": [1.2, None, 3.2], "volume": [10, 20, 30]}],
                          "adjclose": [{"adjclose": [1.1, 2.1, None]}]}}
    rows = price_history(_docs(spark, [{"chart": {"result": [bars]}}, {"chart": {"result": None}}, "{broken"])).collect()
    assert len(rows) == 1 and rows[0]["symbol"] == "ABC" and rows[0]["close"] == 1.2 and str(rows[0]["ts"]).startswith("2024-01-01")


def test_rate_table(spark):
    rows = rate_table(_docs(spark, [{"base": "eur", "rates": {"usd": 1.1, "gbp": 0.85, "xxx": None}}])).collect()
    assert sorted((r["base"], r["quote"], r["rate"]) for r in rows) == [("EUR", "GBP", 0.85), ("EUR", "USD", 1.1)]


def test_standings_with_aliases_and_streak(spark):
    entries = [{"team": {"id": "7", "displayName": "Sevens"},
                                        "stats": [{"name": "wins", "value": 10}, {"name": "runsScored", "value": 55},
                                                  {"name": "streak", "value": 3, "displayValue": "W3"}]}]
    docs = _docs(spark, [{"children": [{"name": "East", "standings": {"entries": entries}}]}]).withColumn("league", F.lit("mlb"))
    r = standings_rows(docs).first()
    assert (r["league"], r["division"], r["team_id"], r["wins"], r["points_for"], r["losses"]) == ("mlb", "East", "7", 10.0, 55.0, None)
    assert r["streak"] == "W3"
    df = spark.createDataFrame([("W3",), ("L",), ("Lx",)], "s string")
    kind, length = parse_streak(F.col("s"))
    assert [tuple(x) for x in df.select(kind, length).collect()] == [("W", 3), ("L", 0), ("L", 0)]


def test_box_scores_zip_labels_with_values(spark):
    athletes = [{"athlete": {"id": "a1", "displayName": "Player One", "position": {"abbreviation": "QB"}}, "starter": True, "stats": ["250", "2"]},
                {"athlete": {"id": "a2", "displayName": "Player Two"}, "stats": ["10"]}]
    doc = {"boxscore": {"players": [{"team": {"id": "t1"}, "statistics": [{"name": "passing", "names": ["YDS", "TD"], "athletes": athletes}]}]}}
    rows = {r["athlete_id"]: r for r in box_score_rows(_docs(spark, [doc, "{broken"]).withColumn("game_id", F.lit("g1"))).collect()}
    assert rows["a1"]["stats"] == {"YDS": "250", "TD": "2"} and rows["a2"]["stats"] == {"YDS": "10", "TD": None}
    assert (rows["a1"]["game_id"], rows["a1"]["team_id"], rows["a1"]["position"], rows["a1"]["is_starter"]) == ("g1", "t1", "QB", True)
    assert (rows["a2"]["position"], rows["a2"]["is_starter"]) == (None, False)


def test_scoreboard_reads_moneylines_under_each_side(spark):
    sides = [{"homeAway": "away", "score": "3", "team": {"id": "2", "displayName": "Twos"}},
             {"homeAway": "home", "score": "7", "team": {"id": "1", "displayName": "Ones"}}]
    odds = [{"spread": -1.5, "overUnder": 44.5, "homeTeamOdds": {"moneyLine": -120}, "awayTeamOdds": {"moneyLine": 105}}]
    event = {"id": "g1", "date": "2024-01-02T18:00Z", "status": {"type": {"name": "STATUS_FINAL"}}, "competitions": [{"competitors": sides, "odds": odds}]}
    bare = event | {"id": "g2", "competitions": [{"competitors": sides}]}
    rows = {r["game_id"]: r for r in scoreboard_games(_docs(spark, [{"events": [event, bare]}]).withColumn("league", F.lit("nfl"))).collect()}
    r = rows["g1"]
    assert (r["league"], r["home_score"], r["away_score"], r["home_moneyline"], r["away_moneyline"]) == ("nfl", 7, 3, -120, 105)
    assert rows["g2"]["home_moneyline"] is None and rows["g2"]["home_team_name"] == "Ones"


def test_team_lists(spark):
    teams = [{"team": {"id": "1", "displayName": "Ones", "abbreviation": "ONE", "location": "Oneville", "logos": [{"href": "one.png"}]}},
             {"team": {"id": "2", "displayName": "Twos"}}]
    docs = _docs(spark, [{"sports": [{"leagues": [{"teams": teams}]}]}, {}]).withColumn("league", F.lit("nfl"))
    got = sorted((r["league"], r["team_id"], r["city"], r["logo_url"]) for r in team_rows(docs).fillna("-").collect())
    assert got == [("nfl", "1", "Oneville", "one.png"), ("nfl", "2", "-", "-")]


def test_award_search_results(spark):
    results = [{"generated_internal_id": "X1", "Award ID": "A1", "Award Amount": 12.5, "Start Date": "2024-03-01", "NAICS Code": 541},
               {"Award ID": "A2", "Award Amount": "n/a", "Recipient Name": "Example Co"}]
    rows = {r["award_id"]: r for r in award_rows(_docs(spark, [{"results": results}, "{broken"])).collect()}
    assert (rows["X1"]["award_amount"], str(rows["X1"]["start_date"]), rows["X1"]["naics_code"]) == (12.5, "2024-03-01", "541")
    assert rows["A2"]["award_amount"] is None and rows["A2"]["recipient_name"] == "Example Co"


def test_recent_filings_keeps_all_of_the_listed_forms(spark):
    n = 60
    doc = {"cik": "320193", "name": "Example Co", "sic": "3571", "sicDescription": "Computers", "filings": {"recent": {
        "accessionNumber": [f"acc-{i}" for i in range(n)], "form": ["10-K" if i % 3 == 0 else ("4" if i % 3 == 1 else "8-K") for i in range(n)],
        "filingDate": ["2024-01-02"] * n, "reportDate": ["2023-12-31"] * n}}}
    rows = recent_filings(_docs(spark, [doc])).collect()
    assert all((r["cik"], r["sic"], r["industry"]) == ("0000320193", "3571", "Computers") for r in rows)
    assert len(rows) == sum(1 for i in range(60) if i % 3 != 1)
