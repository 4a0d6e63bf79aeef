"""Merges in any batch order, currency rates and picks of repeated rows, on rows made up for the test."""

import datetime as dt

from starloom.plans import fx, games, media

LISTING = "appid bigint, snapshot_date date, positive bigint, name string, type string, price_cents bigint, is_free boolean, owners string"


def test_listing_history_keeps_the_most_liked_row_in_any_batch_order(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    rows = [(1, day, 50, "Zeta", "game", 999, False, "0 .. 10"), (1, day, 10, "Alpha", "game", 999, False, "0 .. 10"),
            (1, day, None, "Aaa", "game", 999, False, "0 .. 10")]
    for number, order in enumerate([rows, rows[::-1]]):
        for row in order:
            history = games.merge_listing_snapshots(spark, str(tmp_path / str(number)), spark.createDataFrame([row], LISTING))
        assert [(r["name"], r["version"], r["is_current"]) for r in history.collect()] == [("Zeta", 1, True)]


def test_tag_dimension_sums_votes(spark):
    bridge = spark.createDataFrame([(1, "RPG", 1, 5), (2, "RPG", 3, 7), (2, "rpg", 1, None)], "appid bigint, tag string, position int, votes bigint")
    got = {r["tag"]: (r["games"], r["votes"]) for r in games.tag_dimension(bridge).collect()}
    assert got == {"RPG": (2, 12), "rpg": (1, None)}


def test_conversion_names_its_source_and_never_repeats_an_amount(spark):
    rates = spark.createDataFrame([("usd", 1.1, "bank"), ("USD", 1.2, "other"), ("EUR", 1.0, "base"), ("XXX", 0.0, "broken")],
                                  "currency string, units_per_base double, source string")
    amounts = spark.createDataFrame([(1, 10.0, "eur", "USD"), (2, 10.0, "USD", "usd"), (3, 10.0, "EUR", "ZZZ"), (4, 10.0, "XXX", "EUR")],
                                    "id int, amount double, a string, b string")
    got = {r["id"]: (r["rate"], r["converted"], r["source"]) for r in fx.convert(amounts, rates, "amount", "a", "b").collect()}
    assert got == {1: (1.1, 11.0, "bank"), 2: (1.0, 10.0, "bank"), 4: (None, None, "base")}


def test_repeated_credits_keep_one_row_by_order(spark):
    titles = spark.createDataFrame([("t1", "movie", "A", "2000", "90", "Drama", 7.0, 100)],
                                   "tconst string, title_type string, primary_title string, start_year string, runtime_minutes string, "
                                   "genres string, average_rating double, num_votes int")
    row = lambda category, job: ("t1", "n1", 1, category, job, "\\N", "Name", "1970")
    credits = spark.createDataFrame([row("writer", "x"), row("actor", "y"), row("actor", "b")],
                                    "tconst string, nconst string, ordering int, category string, job string, characters string, "
                                    "primary_name string, birth_year string")
    cast = media.model(titles, credits)["fact_cast_crew"].collect()
    assert [(r["category"], r["job"], r["is_lead"]) for r in cast] == [("actor", "b", True)]
