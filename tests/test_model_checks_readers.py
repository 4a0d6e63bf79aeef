"""Dimension, fact and bridge builders, calendars, column checks and file readers on rows built here."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from starloom.functions.keys import folded_key
from starloom.operators.checks import allowed_values_check, bin_counts, range_check, schema_check
from starloom.operators.model import create_bridge, create_dimension, create_fact, date_dimension, multi_value_dimension, observed_calendar
from starloom.sources.readers import read_csv, read_json_records, read_tsv, records_from_envelopes


def _games(spark):
    rows = [(1, "Alpha", "Dev A", 10.0, "RPG,Indie"), (1, "alpha", "Dev A", 12.0, "RPG"), (2, "Beta", None, None, None),
            (3, "Gamma", "Dev B", 5.0, " Indie , ,Puzzle")]
    return spark.createDataFrame(rows, "game_id long, name string, developer string, revenue double, genres string")


def test_dimension_has_one_row_per_natural_key(spark):
    dim = create_dimension(_games(spark), "game", ["game_id"], ["name", "developer"], source="store", loaded_at=dt.datetime(2024, 1, 1))
    rows = {r["game_id"]: r for r in dim.collect()}
    assert len(rows) == 3 and rows[1]["name"] == "Alpha" and rows[1]["_source"] == "store"
    assert dim.select("game_key").distinct().count() == 3


def test_fact_keeps_row_count_and_keys_match_dimension(spark):
    g = _games(spark)
    fact = create_fact(g, {"game_key": ["game_id"], "developer_key": ["developer"]}, ["revenue"], ["name"])
    assert fact.count() == g.count()
    dim = create_dimension(g, "game", ["game_id"], ["name"])
    assert fact.join(dim, "game_key", "left_anti").count() == 0


def test_bridge_and_multi_value_dimension(spark):
    g = _games(spark)
    dim, bridge = multi_value_dimension(g, ["game_id"], "genres", "genre")
    assert sorted(r["genre"] for r in dim.collect()) == ["Indie", "Puzzle", "RPG"]
    assert bridge.count() == 4
    b = create_bridge(g, ("game_key", ["game_id"]), ("developer_key", ["developer"]))
    assert b.count() == 2


def test_date_dimension_flags(spark):
    d = {r["date"]: r for r in date_dimension(spark, dt.date(2023, 12, 30), dt.date(2024, 3, 31)).collect()}
    assert len(d) == 93
    jan1 = d[dt.date(2024, 1, 1)]
    assert (jan1["date_key"], jan1["weekday"], jan1["is_year_start"], jan1["is_quarter_start"]) == (20240101, 0, True, True)
    assert d[dt.date(2024, 2, 29)]["is_month_end"] and d[dt.date(2024, 3, 31)]["is_quarter_end"]
    assert d[dt.date(2023, 12, 30)]["is_weekend"] and d[dt.date(2023, 12, 31)]["is_year_end"]


def test_observed_calendar_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 15, 5),), (dt.datetime(2024, 1, 1, 15, 55),), (None,)], "ts timestamp")
    rows = observed_calendar(df, "ts").collect()
    assert len(rows) == 1 and rows[0]["hour"] == 15 and rows[0]["is_peak"]


def test_schema_range_allowed_and_bins(spark):
    # Made-up rows with a null id, out-of-range ages and a bad status.
    rows = [(1, "a", 30, "active"), (2, None, -1, "active"), (None, "c", 150, "gone"), (4, "d", 40, None)]
    df = spark.createDataFrame(rows, "id long, name string, age long, status string")
    spec = {"id": {"type": "int", "nullable": False}, "name": {"type": "int"}, "email": {"type": "str", "required": True}}
    issues = {(r["column"], r["issue"]): r["affected"] for r in schema_check(df, spec).collect()}
    assert issues == {("email", "missing_column"): None, ("name", "wrong_type"): None, ("id", "nulls"): 1}
    r = range_check(df, "age", 0, 120).first()
    assert (r["below"], r["above"], r["samples"], r["min"], r["max"]) == (1, 1, [-1.0, 150.0], -1.0, 150.0)
    a = allowed_values_check(df, "status", ["active", "inactive"]).first()
    assert (a["invalid"], a["samples"]) == (1, ["gone"])
    b = {r["bin"]: r["count"] for r in bin_counts(df, "age", [0, 50, 100, 200]).collect()}
    assert b == {"(0, 50]": 2, "(50, 100]": 0, "(100, 200]": 1}


def test_readers(spark):
    d = tempfile.mkdtemp(prefix="readers-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("id,amount\n1,2.5\n2,oops\n3,4\n")
    df = read_csv(spark, os.path.join(d, "a.csv"), "id long, amount double")
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 2.5), (2, None), (3, 4.0)]
    with open(os.path.join(d, "t.tsv"), "w") as f:
        f.write('tconst\ttitle\tyear\ntt1\tA "quoted" title\t\\N\ntt2\tB\t1999\n')
    t = read_tsv(spark, os.path.join(d, "t.tsv"), "tconst string, title string, year int")
    assert [tuple(r) for r in t.orderBy("tconst").collect()] == [("tt1", 'A "quoted" title', None), ("tt2", "B", 1999)]
    docs = spark.createDataFrame(
        [('[{"id": 1}, {"id": 2}]',), ('{"meta": 1, "results": [{"id": 3}]}',), ('{"id": 4, "name": "x"}',), ('{"data": [{"id": 5}], "items": [{"id": 6}]}',)],
        "value string",
    )
    got = sorted(r["id"] for r in records_from_envelopes(docs, "id long, name string").collect())
    assert got == [1, 2, 3, 4, 5]
    os.makedirs(os.path.join(d, "json"))
    with open(os.path.join(d, "json", "p1.json"), "w") as f:
        f.write('{"data": [{"id": 7}, {"id": 8}]}')
    assert read_json_records(spark, os.path.join(d, "json"), "id long").count() == 2
