"""Gates and parsers on edge inputs built here: empty tables, missing columns, missing dates, tag order."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.pick import pick_per_key
from starloom.plans import awards, games, prescriptions
from starloom.sources.tables import schema_of


def test_freshness_without_dates_scores_half(spark):
    empty = spark.createDataFrame([], schema_of("awards"))
    r = awards.freshness_gate(empty, dt.date(2024, 12, 31)).first()
    assert (r["latest"], r["age_days"], r["score"], r["passed"]) == (None, None, 0.5, False)


def test_freshness_is_not_capped_above_one(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 1),)], "start_date date")
    r = awards.freshness_gate(df, dt.date(2024, 12, 31)).first()
    assert r["age_days"] < 0 and r["score"] > 1


def test_schema_drift_reports_missing_and_null_heavy_columns(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("b", None, 2.0)], "award_id string, recipient_name string, award_amount double")
    rows = {(r["kind"], r["column"]): r for r in awards.schema_drift_gate(df).collect()}
    assert ("missing", "awarding_agency") in rows and ("nulls", "recipient_name") in rows
    n = len(rows)
    assert all(r["issues"] == n and abs(r["score"] - (1 - 0.1 * n)) < 1e-12 and not r["passed"] for r in rows.values())


def test_suppression_gate_passes_on_empty_table(spark):
    empty = spark.createDataFrame([], schema_of("prescriptions"))
    r = prescriptions.suppression_gate(empty).first()
    assert (r["rows"], r["share"], r["passed"]) == (0, None, True)


def test_tag_bridge_keeps_written_order_and_first_twenty(spark):
    # Made-up tag documents: one with 25 tags, an empty list, and broken text.
    doc = "{" + ", ".join(f'"T{i:02d}": {100 - i}' for i in range(25, 0, -1)) + "}"
    df = spark.createDataFrame([(1, doc), (2, "[]"), (3, '{"a": 1'), (4, "{}")], "appid long, tags string")
    rows = games.tag_bridge(df).orderBy("appid", "position").collect()
    assert [r["appid"] for r in rows] == [1] * 20
    assert [r["tag"] for r in rows[:3]] == ["T25", "T24", "T23"] and rows[-1]["position"] == 20


def test_owner_bands(spark):
    df = spark.createDataFrame([("20,000 .. 50,000",), ("0 .. 20,000",), ("unknown",), (None,)], "owners string")
    lo, hi, mid = games.owners_bounds(F.col("owners"))
    got = [tuple(r) for r in df.select(lo, hi, mid).collect()]
    assert got == [(20000, 50000, 35000), (0, 20000, 10000), (0, 0, 0), (0, 0, 0)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "xy", ""]))), min_size=1, max_size=30))
def test_pick_matches_python_sort(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, s string")
    got = {r["k"]: (r["v"], r["s"]) for r in pick_per_key(df, ["k"], [("v", True), ("s", False)]).collect()}

    def key(r):
        v, s = r[1], r[2]
        return (v is None, -(v or 0), s is None, s or "")

    exp = {}
    for r in sorted(rows, key=key):
        exp.setdefault(r[0], (r[1], r[2]))
    assert got == exp
