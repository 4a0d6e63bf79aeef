"""Tables as they are delivered: missing columns, several files, hot values and repeated rows."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.profile import fingerprint
from starloom.operators.ranking import exact_percentiles, rank_within
from starloom.plans.awards import schema_drift_gate_job
from starloom.plans.crypto import exchange_league, exchange_model
from starloom.plans.risk import series_points
from starloom.plans.sports import player_leaders
from starloom.plans.toolkit import enforce_types, rule_set_job


def test_missing_columns_are_reported(spark, sf_tiny, tmp_path):
    spark.read.parquet(f"{sf_tiny}/awards.parquet").drop("award_amount").write.parquet(f"{tmp_path}/awards.parquet")
    spark.read.parquet(f"{sf_tiny}/prescriptions.parquet").drop("year").write.parquet(f"{tmp_path}/prescriptions.parquet")
    rows = schema_drift_gate_job(spark, str(tmp_path)).collect()
    assert [(r["kind"], r["column"]) for r in rows if r["kind"] == "missing"] == [("missing", "award_amount")]
    rows = rule_set_job(spark, str(tmp_path)).where("rule = 'required' and column = 'year'").collect()
    assert [(r["affected"], r["passed"]) for r in rows] == [(1, False)]


def test_sums_in_changing_order_keep_their_ranks(spark):
    rows = spark.range(20_000).select((F.col("id") % 50).alias("k"), (F.rand() * 1e9 / 7).alias("v")).repartition(16)
    totals = rows.groupBy("k").agg(F.sum("v").alias("total"))
    ranked = rank_within(totals, [], "total", True, "rank", "dense").collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 51))


def test_percentiles_with_one_value_in_half_of_the_rows(spark):
    values = spark.createDataFrame([(5.0,)] * 50 + [(float(i),) for i in range(51)], "v double")
    got = exact_percentiles(values, "v", [0.0, 0.25, 0.5, 1.0])
    import numpy as np

    assert got == [float(x) for x in np.quantile([5.0] * 50 + list(range(51)), [0.0, 0.25, 0.5, 1.0])]


def test_values_keep_their_digits(spark):
    df = spark.createDataFrame([("9007199254740993",), ("12.0",), ("x",)], "n string")
    assert [r["n"] for r in enforce_types(df, {"n": "int"}).collect()] == [9007199254740993, 12, None]
    times = [dt.datetime(2024, 1, 1, 0, 0, 0, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 2)]
    prints = {fingerprint(spark.createDataFrame([(t,)], "t timestamp")).first()["fingerprint"] for t in times}
    assert len(prints) == 2


def test_a_zero_price_gives_no_return(spark):
    bars = spark.createDataFrame([("a", 1, 0.0), ("a", 2, 2.0), ("a", 3, 3.0)], "coin_id string, day int, close double")
    assert [r["r"] for r in series_points(bars).orderBy("t").collect()] == [None, None, 0.5]


def test_components_of_a_chain_a_pair_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (200, 200), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90, 200: 200}


def test_player_averages(spark):
    rows = [("nba", "1", g, "Ann B", 10, 4, 2) for g in ("a", "b", "b")] + [("nba", "1", "c", "ANN B", None, None, None), ("nhl", "1", "a", "C", 1, None, 1)]
    df = spark.createDataFrame(rows, "league string, athlete_id string, game_id string, athlete_name string, points long, rebounds long, assists long")
    assert [tuple(r) for r in player_leaders(df, 2).collect()] == [("nba", "1", "Ann B", 2, 10.0, 4.0, 2.0)]


def test_venue_league(spark):
    df = spark.createDataFrame([("a", "A", "X", 9, 5.0), ("a", "A", "X", 9, 5.0), ("b", "B", None, None, 7.0), ("c", "C", "X", 9, None)],
                               "exchange_id string, name string, country string, trust_score long, trade_volume_24h_btc double")
    assert {tuple(r) for r in exchange_league(df).collect()} == {
        ("volume", 1, "B", 7.0), ("volume", 2, "A", 5.0), ("country", 1, "X", 2.0), ("trust_score", 1, "9", 2.0), ("trust_score", 2, "unknown", 1.0)}


def test_exchange_volume_shares(spark):
    rows = [("a", "A", None, 7, 30.0), ("a", "A", None, 7, 30.0), ("b", "B", "Malta", None, 10.0), ("c", "C", "Malta", 1, None)]
    kind = "exchange_id string, name string, country string, trust_score long, trade_volume_24h_btc double"
    star = exchange_model(spark.createDataFrame(rows, kind))
    facts = star["fact_exchange_volume"].join(star["dim_exchange"], ["exchange_key", "exchange_id"])
    assert sorted((r.exchange_id, r.country, r.volume_share_pct) for r in facts.collect()) == [("a", None, 75.0), ("b", "Malta", 25.0), ("c", "Malta", None)]
    assert exchange_model(spark.createDataFrame([], kind))["fact_exchange_volume"].count() == 0
