"""Scoreboard games: star schema, betting outcomes, team records and league profiles.

Only final games with a valid kickoff time count. A game delivered several
times collapses to one row (the version with more scores, then the larger
attendance). A team is (league, team id): ids repeat across leagues. Each game
is seen from both sides by exploding it into a home row and an away row, so
"team against either side" is an equi-join, never a join on ``home OR away``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.bands import band_counts
from starloom.functions.keys import exact_key, folded_key, tagged_key
from starloom.operators.pick import OrderItem, pick_per_key
from starloom.session import configure, output_dir
from starloom.sources.sinks import stage, write_tables
from starloom.sources.tables import read_any, read_table

KICKOFF_FORMAT = "yyyy-MM-dd'T'HH:mm'Z'"


def load(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "matches")


def final_games(matches: DataFrame, ties: Sequence[OrderItem] = ()) -> DataFrame:
    """Final games with a valid time, one row per game_id, null scores as 0.

    Of several rows the one with more scores counts, then the greater attendance,
    then the first in the order of ``ties`` and of the other columns.
    """
    t = F.try_to_timestamp(F.col("date"), F.lit(KICKOFF_FORMAT))
    m = matches.where(F.col("status") == "STATUS_FINAL").withColumn("game_time", t).where(F.col("game_time").isNotNull())
    scored = F.col("home_score").isNotNull().cast("int") + F.col("away_score").isNotNull().cast("int")
    m = m.withColumn("_scored", scored)
    rest = [c for c in matches.columns if c not in ("game_id",)]
    order = [("_scored", True), ("attendance", True), *ties] + [(c, False) for c in rest if c != "attendance" and c not in [t for t, _ in ties if isinstance(t, str)]]
    one = pick_per_key(m, ["game_id"], order, rest + ["game_time"])
    return one.withColumn("home_score", F.coalesce("home_score", F.lit(0))).withColumn(
        "away_score", F.coalesce("away_score", F.lit(0))
    ).withColumn("season", F.year("game_time"))


def _sign_result(x: Column, pos: str, neg: str) -> Column:
    return F.when(x > 0, pos).when(x < 0, neg).when(x == 0, "push")


def with_outcomes(g: DataFrame) -> DataFrame:
    margin = F.col("home_score") - F.col("away_score")
    total = F.col("home_score") + F.col("away_score")
    winner = F.when(margin > 0, "home").when(margin < 0, "away").otherwise("tie")
    return (
        g.withColumn("margin", margin)
        .withColumn("total", total)
        .withColumn("winner", winner)
        .withColumn("spread_result", _sign_result(margin + F.col("spread"), "home", "away"))
        .withColumn("total_result", _sign_result(total - F.col("over_under"), "over", "under"))
        .withColumn("moneyline_result", F.when(winner == "tie", "push").otherwise(winner))
    )


def team_sides(g: DataFrame) -> DataFrame:
    """Each game twice: once for the home team, once for the away team."""
    sides = F.array(
        F.struct(F.lit(True).alias("is_home"), F.col("home_team_id").alias("team_id"), F.col("home_score").alias("pf"), F.col("away_score").alias("pa")),
        F.struct(F.lit(False).alias("is_home"), F.col("away_team_id").alias("team_id"), F.col("away_score").alias("pf"), F.col("home_score").alias("pa")),
    )
    return g.select("game_id", "game_time", "league", "season", "attendance", F.inline(sides))


# ---------------------------------------------------------------- star


def model(matches: DataFrame, prepared: bool = False) -> dict[str, DataFrame]:
    """Team, league, venue and season dimensions with the game and odds facts.

    ``prepared`` means ``matches`` already holds the cleaned final games.
    """
    g = with_outcomes(matches if prepared else final_games(matches))
    g = (
        g.withColumn("home_team_key", exact_key(F.col("league"), F.col("home_team_id")))
        .withColumn("away_team_key", exact_key(F.col("league"), F.col("away_team_id")))
        .withColumn("venue_key", exact_key(F.col("venue_id"), F.col("venue_name")))
        .withColumn("season_key", exact_key(F.col("league"), F.col("season")))
    )
    fact_games = g.select(
        "game_id", "league", "season", "game_time", "home_team_key", "away_team_key", "home_score", "away_score",
        "margin", "total", "winner", "spread_result", "total_result", "moneyline_result",
    )
    fact_odds = g.select(
        "game_id", "spread", "over_under", "home_moneyline", "away_moneyline", "spread_result", "total_result", "moneyline_result"
    )
    teams = g.select("league", F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("team_name")).unionByName(
        g.select("league", F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("team_name"))
    )
    dim_team = teams.groupBy("league", "team_id").agg(F.min("team_name").alias("team_name")).withColumn(
        "team_key", exact_key(F.col("league"), F.col("team_id"))
    )
    dim_league = g.select("league").distinct().withColumn("league_key", exact_key(F.col("league")))
    dim_venue = g.groupBy("venue_key").agg(F.min("venue_id").alias("venue_id"), F.min("venue_name").alias("venue_name"))
    dim_season = g.select("season_key", "league", "season").distinct()
    return {
        "dim_team": dim_team, "dim_league": dim_league, "dim_venue": dim_venue, "dim_season": dim_season,
        "fact_games": fact_games, "fact_odds": fact_odds,
    }


def star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the sports star; returns the written game fact."""
    out = output_dir(spark, "sports_star_schema")
    star = model(stage(final_games(load(spark, base_dir)), out), prepared=True)
    write_tables(star, out)
    return spark.read.parquet(f"{out}/fact_games")


# ---------------------------------------------------------------- KPIs


def team_performance(g: DataFrame) -> DataFrame:
    s = team_sides(g)
    win, loss = F.col("pf") > F.col("pa"), F.col("pf") < F.col("pa")
    h = F.col("is_home")
    r = s.groupBy("league", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(win).alias("wins"),
        F.count_if(loss).alias("losses"),
        F.count_if(F.col("pf") == F.col("pa")).alias("ties"),
        F.count_if(win & h).alias("home_wins"),
        F.count_if(loss & h).alias("home_losses"),
        F.count_if(win & ~h).alias("away_wins"),
        F.count_if(loss & ~h).alias("away_losses"),
        F.avg("pf").alias("points_for_avg"),
        F.avg("pa").alias("points_against_avg"),
    )
    decided = F.col("wins") + F.col("losses")
    return r.select(
        "league", "team_id", "games", "wins", "losses", "ties",
        F.when(decided > 0, F.col("wins") / decided * 100).alias("win_pct"),
        "home_wins", "home_losses", "away_wins", "away_losses", "points_for_avg", "points_against_avg",
    )


def team_season_view(g: DataFrame) -> DataFrame:
    s = team_sides(g)
    r = s.groupBy("league", "season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pf") > F.col("pa")).alias("wins"),
        F.count_if(F.col("pf") < F.col("pa")).alias("losses"),
        F.count_if(F.col("pf") == F.col("pa")).alias("ties"),
        F.sum("pf").cast("bigint").alias("points_for"),
        F.sum("pa").cast("bigint").alias("points_against"),
        F.avg(F.when(F.col("is_home"), F.col("attendance"))).alias("avg_home_attendance"),
    )
    return r.select(
        "league", "season", "team_id", "games", "wins", "losses", "ties", (F.col("wins") / F.col("games") * 100).alias("win_pct"),
        "points_for", "points_against", "avg_home_attendance",
    )


def standings_history(g: DataFrame) -> DataFrame:
    """Standing of each team after every day on which it played, with its current streak.

    Games are numbered by time within team and season, a few hundred at most. The
    streak reaches back to the last game with another result.
    """
    result = F.when(F.col("pf") > F.col("pa"), "W").when(F.col("pf") < F.col("pa"), "L").otherwise("T")
    s = team_sides(g).withColumn("result", result).withColumn("day", F.to_date("game_time"))
    order = Window.partitionBy("league", "season", "team_id").orderBy("game_time", "game_id", "is_home")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("n", F.row_number().over(order))
    last = {r: F.coalesce(F.max(F.when(F.col("result") == r, F.col("n"))).over(upto), F.lit(0)) for r in "WLT"}
    other = F.when(F.col("result") == "W", F.greatest(last["L"], last["T"])).when(
        F.col("result") == "L", F.greatest(last["W"], last["T"])).otherwise(F.greatest(last["W"], last["L"]))
    running = s.select(
        "league", "season", "team_id", "day", "n",
        *[F.count_if(F.col("result") == r).over(upto).alias(name) for r, name in (("W", "wins"), ("L", "losses"), ("T", "ties"))],
        F.sum("pf").over(upto).cast("bigint").alias("points_for"), F.sum("pa").over(upto).cast("bigint").alias("points_against"),
        F.col("result").alias("streak_type"), (F.col("n") - other).cast("bigint").alias("streak_length"),
        F.lead("day").over(order).alias("next_day"),
    )
    return running.where(F.col("next_day").isNull() | (F.col("next_day") > F.col("day"))).select(
        "league", "season", "team_id", "day", "wins", "losses", "ties", "points_for", "points_against",
        (F.col("points_for") - F.col("points_against")).alias("point_differential"), "streak_type", "streak_length",
    )


MEAN_RATING = 100.0


def _fit_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares ratings of one league and season from the summed margins of each pair of teams.

    Conjugate gradients need only sums over the pairs. They start with equal
    ratings, and no step changes the sum of ratings among linked teams.
    """
    codes, teams = pd.factorize(pd.concat([pairs["a"], pairs["b"]]))
    a, b = codes[: len(pairs)], codes[len(pairs) :]
    games = pairs["games"].to_numpy(float)
    sides = lambda x: np.bincount(a, x, len(teams)) - np.bincount(b, x, len(teams))
    above = np.zeros(len(teams))
    left = step = sides(pairs["margin"].to_numpy(float))
    error = first = left @ left
    for _ in range(10 * len(teams)):
        if error <= 1e-24 * first:
            break
        pull = sides(games * (step[a] - step[b]))
        size = error / (step @ pull)
        above, left = above + size * step, left - size * pull
        error, before = left @ left, error
        step = left + error / before * step
    played = np.bincount(a, games, len(teams)) + np.bincount(b, games, len(teams))
    return pd.DataFrame({
        "league": pairs["league"].iloc[0], "season": pairs["season"].iloc[0], "team_id": teams,
        "games": played.astype(int), "rating": MEAN_RATING + above,
    })


def team_ratings(g: DataFrame) -> DataFrame:
    """Strength of each team in a season, so that differences of ratings fit the winning margins best.

    Teams linked by games have a mean of 100. Games are summed by pair of teams
    first, so a fit reads one row per pair that met in the season.
    """
    home, away = F.col("home_team_id"), F.col("away_team_id")
    margin = (F.col("home_score") - F.col("away_score")).cast("bigint")
    pairs = g.where(home != away).groupBy("league", "season", F.least(home, away).alias("a"), F.greatest(home, away).alias("b")).agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.when(home < away, margin).otherwise(-margin)).alias("margin")
    )
    return pairs.groupBy("league", "season").applyInPandas(_fit_ratings, "league string, season int, team_id string, games bigint, rating double")


def betting_trends(g: DataFrame) -> DataFrame:
    o = with_outcomes(g)
    sr, tr = F.col("spread_result"), F.col("total_result")
    r = o.groupBy("league").agg(
        F.count("spread").alias("spread_games"),
        F.count_if(sr == "home").alias("home_covers"),
        F.count_if(sr == "away").alias("away_covers"),
        F.count_if(sr == "push").alias("spread_pushes"),
        F.count("over_under").alias("total_games"),
        F.count_if(tr == "over").alias("overs"),
        F.count_if(tr == "under").alias("unders"),
        F.count_if(tr == "push").alias("total_pushes"),
        F.avg("spread").alias("mean_spread"),
        F.avg("over_under").alias("mean_total_line"),
    )
    hc = F.col("home_covers") + F.col("away_covers")
    ou = F.col("overs") + F.col("unders")
    return r.select(
        "league", "spread_games", "home_covers", "away_covers", "spread_pushes",
        F.when(hc > 0, F.col("home_covers") / hc * 100).alias("home_cover_pct"),
        "total_games", "overs", "unders", "total_pushes",
        F.when(ou > 0, F.col("overs") / ou * 100).alias("over_pct"),
        "mean_spread", "mean_total_line",
    )


def home_advantage(g: DataFrame) -> DataFrame:
    n = g.where(~F.col("is_neutral_site"))
    r = n.rollup("league").agg(
        F.grouping("league").alias("_all"),
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("home_score") > F.col("away_score")).alias("home_wins"),
        F.avg(F.col("home_score") - F.col("away_score")).alias("mean_margin"),
    )
    # A league whose name is null is a group of its own; the rollup total is the row with _all = 1.
    return r.select("league", "games", "home_wins", (F.col("home_wins") / F.col("games") * 100).alias("home_win_pct"), "mean_margin")


def scoring_trends(g: DataFrame) -> DataFrame:
    total = F.col("home_score") + F.col("away_score")
    return g.groupBy("league").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("home_score").alias("mean_home"),
        F.avg("away_score").alias("mean_away"),
        F.avg(total).alias("mean_total"),
        F.max(total).alias("max_total"),
        F.min(total).alias("min_total"),
        (F.count_if(F.abs(F.col("home_score") - F.col("away_score")) <= 3) / F.count(F.lit(1)) * 100).alias("close_share"),
    )


TOTAL_EDGES = (0, 150, 180, 200, 220, 240, 260, 500)
TOTAL_BANDS = ("<150", "150-180", "180-200", "200-220", "220-240", "240-260", "260+")


def upset_rate(g: DataFrame) -> DataFrame:
    hm, am = F.col("home_moneyline"), F.col("away_moneyline")
    priced = hm.isNotNull() & am.isNotNull() & (hm != am)
    home_fav = hm < am
    upset = priced & ((home_fav & (F.col("away_score") > F.col("home_score"))) | (~home_fav & (F.col("home_score") > F.col("away_score"))))
    r = g.groupBy("league").agg(
        F.count_if(priced).alias("priced_games"),
        F.count_if(upset).alias("upsets"),
        F.avg(F.when(F.col("spread").isNotNull(), F.col("home_score") - F.col("away_score") + F.col("spread"))).alias("ats_margin"),
    )
    return r.select(
        "league", "priced_games", "upsets",
        F.when(F.col("priced_games") > 0, F.col("upsets") / F.col("priced_games") * 100).alias("upset_pct"), "ats_margin",
    )


def team_keys(matches: DataFrame) -> DataFrame:
    """Both key dialects for every (league, team id) seen on either side."""
    pairs = matches.select("league", F.col("home_team_id").alias("team_id")).unionByName(
        matches.select("league", F.col("away_team_id").alias("team_id"))
    ).distinct()
    return pairs.select(
        "league", "team_id", folded_key(F.col("league"), F.col("team_id")).alias("key_folded"),
        tagged_key("team", F.col("league"), F.col("team_id")).alias("key_tagged"),
    )


def _games(spark, base_dir, *columns):
    """Final games with their scores and those ``columns`` that a report names."""
    return final_games(load(spark, base_dir).select("game_id", "league", "date", "status", "home_score", "away_score", "attendance", *columns))


def team_performance_job(spark, base_dir):
    """Team records over all final games."""
    return team_performance(_games(spark, base_dir, "home_team_id", "away_team_id"))


def team_season_view_job(spark, base_dir):
    """Team records per league and season."""
    return team_season_view(_games(spark, base_dir, "home_team_id", "away_team_id"))


def betting_trends_job(spark, base_dir):
    """Cover and over rates per league."""
    return betting_trends(_games(spark, base_dir, "spread", "over_under"))


def home_advantage_job(spark, base_dir):
    """Home win rate per league and overall."""
    return home_advantage(_games(spark, base_dir, "is_neutral_site"))


def scoring_trends_job(spark, base_dir):
    """Scoring profile per league."""
    return scoring_trends(_games(spark, base_dir))


def upset_rate_job(spark, base_dir):
    """Moneyline upsets per league."""
    return upset_rate(_games(spark, base_dir, "home_moneyline", "away_moneyline", "spread"))


def team_keys_job(spark, base_dir):
    """Surrogate keys of every team in both dialects."""
    return team_keys(load(spark, base_dir))


def player_leaders(box_scores: DataFrame, least_games: int = 10) -> DataFrame:
    """Points, rebounds and assists per game of athletes with at least ``least_games`` games.

    An athlete is an id within a league; repeated rows count once, games without
    points are games not played. The name is the one spelt with lower case where there is one.
    """
    played = box_scores.where(F.col("points").isNotNull()).groupBy("league", "athlete_id", "game_id").agg(
        F.max("athlete_name").alias("name"), *[F.max(c).alias(c) for c in ("points", "rebounds", "assists")]
    )
    return played.groupBy("league", "athlete_id").agg(
        F.max("name").alias("athlete_name"), F.count(F.lit(1)).alias("games"),
        *[F.avg(c).alias(f"{c}_per_game") for c in ("points", "rebounds", "assists")],
    ).where(F.col("games") >= least_games)


def player_leaders_job(spark, base_dir):
    """Scoring averages of all athletes with ten games or more."""
    configure(spark)
    return player_leaders(read_any(spark, base_dir, "box_scores"))


def _team_games(spark, base_dir):
    """Final games with teams and scores; rows that tie are told apart by the later date, then the higher scores."""
    matches = load(spark, base_dir).select("game_id", "league", "date", "status", "home_score", "away_score", "attendance", "home_team_id", "away_team_id")
    return final_games(matches, [("date", True), ("home_score", True), ("away_score", True)])


def team_ratings_job(spark, base_dir):
    """Ratings of all teams in each league and season."""
    return team_ratings(_team_games(spark, base_dir))


def standings_history_job(spark, base_dir):
    """Write the standings fact, partitioned by season; returns it."""
    found = standings_history(_team_games(spark, base_dir))
    out = output_dir(spark, "standings_history")
    write_tables({"fact_standings": found}, out, {"fact_standings": ["season"]})
    return spark.read.parquet(f"{out}/fact_standings").select(*found.columns)


def total_bands_job(spark, base_dir):
    """Write the games per band of total score and the five highest-scoring ones; returns the bands."""
    out, total = output_dir(spark, "scoring_total_bands"), F.col("home_score") + F.col("away_score")
    matches = load(spark, base_dir).select("game_id", "league", "date", "status", "home_score", "away_score", "attendance")
    g = stage(final_games(matches, [(total, True)]).withColumn("total", total), out)
    top = g.orderBy(F.desc("total"), "game_id").limit(5).select("game_id", "league", "game_time", "home_score", "away_score", "total")
    write_tables({"total_bands": band_counts(g, F.col("total"), TOTAL_EDGES, TOTAL_BANDS, "games"), "top_games": top}, out)
    return spark.read.parquet(f"{out}/total_bands")
