"""Ratings, similar games and forecasts against plain versions, on rows made up for the test."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators.neighbours import nearest_vectors
from starloom.plans import games, grid, sports
from starloom.sources.tables import schema_of


def test_ratings_fit_the_margins_best(spark):
    rng = np.random.default_rng(3)
    # Two groups of teams that never meet, a chain of forty teams, and a season with one game.
    met = [("nba", 2023, *rng.choice(9, 2, replace=False) + 9 * (i % 2)) for i in range(120)]
    met += [("nfl", 2023, i, i + 1) for i in range(40)] + [("nfl", 2024, 5, 3), ("nfl", 2024, 7, 7)]
    rows = [(lg, s, f"t{a}", f"t{b}", int(rng.integers(60, 130)), int(rng.integers(60, 130))) for lg, s, a, b in met]
    g = spark.createDataFrame(rows, "league string, season int, home_team_id string, away_team_id string, home_score int, away_score int")
    got = {(r.league, r.season, r.team_id): (r.games, r.rating) for r in sports.team_ratings(g).collect()}
    expected = {}
    for key in {r[:2] for r in rows}:
        own = [r for r in rows if r[:2] == key and r[2] != r[3]]
        teams = sorted({t for r in own for t in r[2:4]})
        sides = np.array([[(t == r[2]) - (t == r[3]) for t in teams] for r in own], float)
        best = np.linalg.lstsq(sides, np.array([r[4] - r[5] for r in own], float), rcond=None)[0]
        expected |= {(*key, t): (sum(t in r[2:4] for r in own), 100 + x) for t, x in zip(teams, best)}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and abs(got[k][1] - x) < 1e-6 for k, (n, x) in expected.items())


def plain_similarities(tags: dict[int, dict[str, int]]) -> tuple[list[int], np.ndarray]:
    ids, names = sorted(tags), sorted({t for v in tags.values() for t in v})
    votes = np.array([[max(tags[i].get(t, 0), 0) for t in names] for i in ids], float)
    votes /= np.linalg.norm(votes, axis=1, keepdims=True)
    return ids, votes @ votes.T


def test_similar_games_by_tags(spark, tmp_path):
    rng = np.random.default_rng(5)
    names = [f"tag {i}" for i in range(12)]
    tags = {i: {str(t): int(rng.integers(1, 900)) for t in rng.choice(names, rng.integers(1, 7), replace=False)} for i in range(150)}
    tags |= {i: {"tag 1": i} for i in range(200, 260)}  # games with one tag all point the same way
    tags[300] = {t: 7 * v for t, v in tags[3].items()}
    rows = [(i, json.dumps(v)) for i, v in tags.items()] + [(400, "[]"), (401, None), (402, '{"a": 0, "b": -2}'), (403, "{")]
    rows[4] = (4, '{"tag 2": 1, "tag 5": 3, "tag 2": 800}')
    tags[4] = {"tag 2": 800, "tag 5": 3}
    vectors = games.tag_vectors(spark.createDataFrame(rows, "appid bigint, tags string")).cache()
    got = {}
    for r in games.similar_games(vectors, str(tmp_path)).orderBy("appid", "rank").collect():
        got.setdefault(r.appid, []).append((r.rank, r.similar_appid, r.similarity))
    ids, cosine = plain_similarities(tags)
    assert sorted(got) == ids
    for i, row in zip(ids, cosine):
        best = sorted((-round(c, 9), j) for j, c in zip(ids, row) if j != i)[:10]
        assert [r for r, _, _ in got[i]] == list(range(1, 11)) and i not in [j for _, j, _ in got[i]]
        assert len({j for _, j, _ in got[i]}) == 10
        assert np.allclose([c for _, _, c in got[i]], [-c for c, _ in best], atol=1e-8)
        assert np.allclose([c for _, _, c in got[i]], [row[ids.index(j)] for _, j, _ in got[i]], atol=1e-8)
    few = games.similar_games(vectors.where("appid in (1, 2, 300)"), str(tmp_path / "few")).collect()
    assert sorted((r.appid, r["rank"]) for r in few) == [(1, 1), (1, 2), (2, 1), (2, 2), (300, 1), (300, 2)]
    assert games.similar_games(vectors.limit(0), str(tmp_path / "none")).count() == 0


def test_neighbours_are_found_across_blocks(spark):
    rng = np.random.default_rng(8)
    tags = {i: {str(t): int(rng.integers(1, 900)) for t in rng.choice(30, rng.integers(3, 12), replace=False)} for i in range(2000)}
    rows = [(i, [(t, float(v)) for t, v in sorted(vs.items())]) for i, vs in tags.items()]
    vectors = spark.createDataFrame(rows, "id bigint, vector array<struct<feature: string, weight: double>>")
    found = nearest_vectors(vectors, 10, block_rows=300).collect()
    ids, cosine = plain_similarities(tags)
    np.fill_diagonal(cosine, -1)
    tenth = np.sort(cosine, axis=1)[:, -10]
    assert len(found) == 20_000 and all(abs(r.similarity - cosine[r.id, r.other]) < 1e-9 for r in found)
    assert np.mean([r.similarity >= tenth[r.id] - 1e-9 for r in found]) > 0.9


def test_forecast_follows_the_day_and_not_the_future(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    level = lambda h: 100 + 50 * np.sin(h % 24 * np.pi / 12)
    reading = lambda who, h, v, kind="demand": (who, who, "NE", start + dt.timedelta(hours=h), kind, None, v, "MWh")
    rows = [reading(who, h, float(size * level(h))) for who, size in (("A", 1), ("B", 30)) for h in range(500)]
    rows += rows[:50] + [reading("A", 499, None), reading("C", 10, 5.0), reading("D", 450, 5.0), reading("A", 600, 1.0, "forecast")]

    def forecast(rows, name):
        found = grid.demand_forecast(spark.createDataFrame(rows, schema_of("grid_readings")), str(tmp_path / name))
        return {(r.respondent, r.hour): (r.actual, r.forecast) for r in found.withColumn("hour", (F.unix_seconds("hour") - int(start.replace(tzinfo=dt.timezone.utc).timestamp())) / 3600).collect()}

    got = forecast(rows, "a")
    assert sorted(got) == [(who, h) for who in "ABC" for h in range(332, 500)]
    assert all(abs(f - a) < 8 * (30 if who == "B" else 1) for (who, _), (a, f) in got.items() if who != "C")
    assert {v for (who, _), v in got.items() if who == "C"} == {(None, 5.0)}
    later = [(*r[:6], r[6] and r[6] * 9, r[7]) if r[3] >= start + dt.timedelta(hours=332) else r for r in rows]
    changed = forecast(later, "b")
    assert all(changed[k][1] == pytest.approx(f) for k, (_, f) in got.items())
    assert forecast([], "c") == {}
