"""Table operators checked against brute force on small rows built here (with odd rows)."""

import random

from pyspark.sql import functions as F

from starloom.operators.pick import pick_per_key
from starloom.operators.profile import fingerprint, profile
from starloom.operators.quality import orphan_report
from starloom.operators.ranking import dense_ids, global_rank, rank_within, top_k_per_group
from starloom.operators.rules import Rule, validate


def test_pick_per_key_follows_order_with_nulls_last(spark):
    rows = [
        ("a", 1, None, "x"), ("a", 1, 5.0, "y"), ("a", 0, 9.0, "z"),
        ("b", None, 1.0, "p"), ("b", 2, 1.0, "q"), ("b", 2, 1.0, "b"),
        (None, 3, 3.0, "n"),
    ]
    df = spark.createDataFrame(rows, "k string, v int, w double, s string")
    got = {r["k"]: r["s"] for r in pick_per_key(df, ["k"], [("v", True), ("w", True), ("s", True)]).collect()}
    assert got == {"a": "y", "b": "q", None: "n"}
    got = {r["k"]: r["s"] for r in pick_per_key(df, ["k"], [("v", True), ("s", False)]).collect()}
    assert got["b"] == "b"


def test_pick_descending_text_prefers_longer_after_prefix(spark):
    df = spark.createDataFrame([("k", "ab"), ("k", "abc"), ("k", "aa"), ("k", None)], "k string, s string")
    assert pick_per_key(df, ["k"], [("s", True)]).first()["s"] == "abc"


def test_dense_ids_match_sorted_positions(spark):
    random.seed(7)
    rows = [(f"c{i:04d}", random.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "cik string, d int")
    got = {r["cik"]: r["id"] for r in dense_ids(df, [("d", False), ("cik", False)], num_partitions=7).collect()}
    expected = {c: i + 1 for i, (c, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_global_rank_methods_match_brute_force(spark):
    random.seed(3)
    vals = [random.choice([None, 1, 2, 2, 3, 5, 5, 5, 8]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    nonnull = [v for v in vals if v is not None]
    for method in ("min", "dense", "average"):
        got = {r["id"]: r["rank"] for r in global_rank(df, "v", True, method).collect()}
        for i, v in enumerate(vals):
            if v is None:
                continue
            better = sum(1 for x in nonnull if x > v)
            ties = sum(1 for x in nonnull if x == v)
            exp = {"min": better + 1, "dense": len({x for x in nonnull if x > v}) + 1, "average": better + (ties + 1) / 2}[method]
            assert got[i] == exp, (method, v)


def test_rank_within_groups(spark):
    rows = [("a", 5), ("a", 5), ("a", 3), ("b", 1), ("b", None), ("c", 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted((r["g"], r["v"], r["rank"]) for r in rank_within(df, ["g"], "v").collect() if r["v"] is not None)
    assert got == [("a", 3, 3), ("a", 5, 1), ("a", 5, 1), ("b", 1, 1), ("c", 7, 1)]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("x", i) for i in range(50)] + [("y", 1)], "g string, v int")
    got = top_k_per_group(df, ["g"], [("v", True)], 3).collect()
    assert sorted((r["g"], r["v"]) for r in got) == [("x", 47), ("x", 48), ("x", 49), ("y", 1)]


def test_orphan_report_counts_rows_keys_and_samples(spark):
    child = spark.createDataFrame([("a",), ("a",), ("z",), ("z",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    r = orphan_report(child, "k", parent, "k", "rel").first()
    assert (r["child_rows"], r["orphan_rows"], r["orphan_keys"], r["samples"]) == (6, 4, 2, ["y", "z"])
    assert abs(r["score"] - (1 - 4 / 6)) < 1e-12 and r["passed"] is False


def test_rule_set_on_messy_rows(spark):
    # Made-up rows: a null id, an id twice, scores outside the range, a bad e-mail.
    rows = [(1, "a", 50, "a@x.org"), (None, "b", 150, "b@x.org"), (3, "", -5, None), (3, "d", 70, "bad"), (5, "e", 100, "e@x.org")]
    df = spark.createDataFrame(rows, "id long, name string, score long, email string")
    rules = [
        Rule("required", "id", "error"), Rule("not_null", "id", "error"),
        Rule("pattern", "email", "warning", r"[^@]+@[^@]+\.[a-z]+"), Rule("range", "score", "warning", (0, 100)),
        Rule("unique", "id", "error"),
    ]
    got = {(r["rule"], r["column"]): r["affected"] for r in validate(df, rules).collect()}
    assert got == {("required", "id"): 0, ("not_null", "id"): 1, ("pattern", "email"): 2, ("range", "score"): 2, ("unique", "id"): 2}


def test_profile_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), (None, 3.0)], "s string, x double")
    got = {r["column"]: r for r in profile(df).collect()}
    assert (got["s"]["nulls"], got["s"]["distinct"], got["s"]["min"]) == (1, 1, None)
    assert (got["x"]["nulls"], got["x"]["min"], got["x"]["max"], got["x"]["mean"]) == (1, 1.0, 3.0, 2.0)


def test_fingerprint_laws(spark):
    rows = [("a", 1), ("a", 1), (None, 2), ("b", None)]
    df = spark.createDataFrame(rows, "s string, n int")
    base = fingerprint(df).first()["fingerprint"]
    assert fingerprint(df.repartition(3).orderBy(F.rand(1))).first()["fingerprint"] == base
    assert fingerprint(spark.createDataFrame(rows[:-1], "s string, n int")).first()["fingerprint"] != base
    assert fingerprint(spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 0)], "s string, n int")).first()["fingerprint"] != base
    swapped = spark.createDataFrame([("a", 1), ("a", 1), ("2", None), ("b", None)], "s string, n int")
    assert fingerprint(swapped).first()["fingerprint"] != base


def test_rank_within_average_and_dense(spark):
    rows = [("y1", "a", 10.0), ("y1", "b", 10.0), ("y1", "c", 5.0), ("y2", "a", 1.0), ("y2", "d", 3.0), ("y2", "e", 3.0), ("y2", "f", 3.0)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    avg = {(r["g"], r["k"]): r["rank"] for r in rank_within(df, ["g"], "v", method="average").collect()}
    assert avg == {("y1", "a"): 1.5, ("y1", "b"): 1.5, ("y1", "c"): 3.0, ("y2", "d"): 2.0, ("y2", "e"): 2.0, ("y2", "f"): 2.0, ("y2", "a"): 4.0}
    dense = {(r["g"], r["k"]): r["rank"] for r in rank_within(df, ["g"], "v", method="dense").collect()}
    assert dense[("y1", "c")] == 2 and dense[("y2", "a")] == 2


def test_exact_percentiles_match_numpy(spark):
    import numpy as np

    from starloom.operators.ranking import exact_percentiles

    random.seed(11)
    vals = [random.choice([None, random.uniform(-100, 100), 7.0]) for _ in range(777)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = exact_percentiles(df, "x", [0.0, 0.25, 0.5, 0.95, 1.0])
    arr = np.array([v for v in vals if v is not None])
    for g, q in zip(got, [0.0, 0.25, 0.5, 0.95, 1.0]):
        assert abs(g - np.quantile(arr, q)) < 1e-9
    assert exact_percentiles(df.where("x is null"), "x", [0.5]) == [None]
