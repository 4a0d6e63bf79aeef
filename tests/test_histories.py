"""Histories, running series and merges on rows made up for the test and worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators.ranking import percentiles_by_group
from starloom.plans import filings, games, risk, sports
from starloom.sources.tables import read_table, schema_of
from tests.conftest import assert_same_rows


def test_a_tag_written_again_keeps_its_place_and_the_later_move_up(spark):
    latest = spark.createDataFrame([(1, '{"a":1,"b":2,"a":3,"c":4}'), (2, "[]"), (3, "{"), (4, None)], "appid bigint, tags string")
    assert sorted(map(tuple, games.tag_bridge(latest).collect())) == [(1, "a", 1, 3), (1, "b", 2, 2), (1, "c", 3, 4)]
    assert [r.tag for r in games.tag_bridge(latest, 2).orderBy("position").collect()] == ["a", "b"]


def test_returns_do_not_depend_on_the_blocks(spark):
    prices = [(1, 2.0), (4, 3.0), (5, 0.0), (9, 1.5), (30, -3.0), (31, None), (32, 6.0)]
    bars = spark.createDataFrame([("a", dt.date(2024, 1, 1) + dt.timedelta(d), p) for d, p in prices], "coin_id string, day date, close double")
    expected = [(None, None, 0.0), (0.5, math.log(1.5), 0.5), (-1.0, None, -1.0), (None, None, -0.25), (-3.0, None, -2.5), (-3.0, None, 2.0)]
    for block in (None, F.lit(0), F.month("day"), F.unix_date("day"), F.floor(F.unix_date("day") / 3)):
        rows = risk.return_series(bars, block).orderBy("day").collect()
        assert_same_rows([r[3:] for r in rows], expected)


def test_standings_and_streaks(spark):
    row = lambda i, day, home, away, h, a: (f"g{i}", dt.datetime(2024, 1, day, i), "nba", 2024, 5, home, away, h, a)
    games_ = [row(1, 1, "x", "y", 9, 5), row(2, 2, "y", "x", 1, 2), row(3, 2, "x", "z", 4, 4), row(4, 3, "x", "y", 0, 7), row(5, 5, "x", "y", 1, 8)]
    g = spark.createDataFrame(games_, "game_id string, game_time timestamp, league string, season int, attendance int, "
                                      "home_team_id string, away_team_id string, home_score int, away_score int")
    got = [tuple(r)[3:] for r in sports.standings_history(g).where("team_id = 'x'").orderBy("day").collect()]
    day = lambda d: dt.date(2024, 1, d)
    assert got == [(day(1), 1, 0, 0, 9, 5, 4, "W", 1), (day(2), 2, 0, 1, 15, 10, 5, "T", 1), (day(3), 2, 1, 1, 15, 17, -2, "L", 1), (day(5), 2, 2, 1, 16, 25, -9, "L", 2)]


def test_one_version_of_a_figure_holds_on_any_day(spark):
    day = lambda d: dt.date(2024, 1, d)
    fact = lambda filed, accession, value, start=None: ("1", "N", "us-gaap", "Assets", "USD", value, 2023, "FY", "10-K", accession, day(filed), start, dt.date(2023, 12, 31))
    facts = [fact(2, "a", 5.0), fact(2, "a", 5.0), fact(4, "b", 5.0), fact(6, "c", 7.0), fact(6, "b", 9.0), fact(9, "d", 5.0), fact(3, "a", 1.0, day(1)), fact(3, "z", None)]
    versions = filings.figure_versions(spark.createDataFrame(facts, schema_of("filing_facts")))
    got = [tuple(r)[6:] for r in versions.where("start_date is null").orderBy("version").collect()]
    assert got == [(1, 5.0, "a", day(2), day(6)), (2, 7.0, "c", day(6), day(9)), (3, 5.0, "d", day(9), None)]
    figure = versions.select(*filings.FIGURE).distinct()
    asked = figure.select("*", F.explode(F.array(*[F.lit(day(d)) for d in range(1, 13)])).alias("on"))
    known = filings.known_on(asked, versions, "on").where("start_date is null").orderBy("on").collect()
    assert [(r.on.day, r.value) for r in known] == [(d, 5.0 if d < 6 or d > 8 else 7.0) for d in range(2, 13)]


def test_percentiles_of_all_groups(spark):
    rng = np.random.default_rng(1)
    values = {"hot": [*rng.normal(size=3000), *[0.5] * 2000], "few": [3.0, 1.0], "one": [4.0], None: [1.0, 2.0, 4.0]}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("few", None), ("none", None)]
    cuts = {"low": 0.0, "p30": 0.3, "median": 0.5, "top": 1.0}
    got = percentiles_by_group(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", cuts).collect()
    assert_same_rows([tuple(r) for r in got], [(g, *(float(np.quantile(v, q)) for q in cuts.values())) for g, v in values.items()])


def test_a_missing_required_column_stops_the_report(spark, sf_tiny, tmp_path):
    prescriptions = spark.read.parquet(f"{sf_tiny}/prescriptions.parquet")
    prescriptions.drop("total_claims").write.parquet(str(tmp_path / "a/prescriptions.parquet"))
    with pytest.raises(ValueError, match="total_claims"):
        read_table(spark, str(tmp_path / "a"), "prescriptions")
    prescriptions.drop("brand_name").write.parquet(str(tmp_path / "b/prescriptions.parquet"))
    assert read_table(spark, str(tmp_path / "b"), "prescriptions").select("brand_name").distinct().collect() == [(None,)]
