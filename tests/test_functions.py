"""Column functions: key vectors, fiscal calendar, date parsing, text cleaning, classification."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.classify import keyword_classify
from starloom.functions.dates import date_key, first_parsed_date, fiscal_quarter, fiscal_year, time_key
from starloom.functions.keys import exact_key, folded_key, is_valid_key, prefixed_key, tagged_key
from starloom.functions.text import acronym, split_tokens, strip_all, upper_name


def one(spark, expr, data=None, schema="x string"):
    df = spark.createDataFrame(data or [(None,)], schema)
    return df.select(expr.alias("r")).first()["r"]


def test_folded_key_vectors(spark):
    assert one(spark, folded_key(F.lit("game_123"), F.lit("steam"))) == "409fdbda0b23e489"
    assert one(spark, folded_key(F.lit("APPLE"))) == "1f3870be274f6c49"
    assert one(spark, folded_key(F.lit(" apple "))) == "1f3870be274f6c49"
    assert one(spark, folded_key(F.lit(None).cast("string"), F.lit("value"))) == "0fce9a6c7d791946"


def test_tagged_and_prefixed_key_vectors(spark):
    assert one(spark, tagged_key("game", F.lit(730))) == "3ed1f2b408a32c7d"
    k = one(spark, prefixed_key("GAME_", F.lit("123")))
    assert k == "GAME_202cb962ac5" and len(k) == 16
    assert one(spark, is_valid_key(F.lit(k))) is False
    assert one(spark, is_valid_key(F.lit("409fdbda0b23e489"))) is True


def test_exact_key_keeps_case_and_null_position(spark):
    a = one(spark, exact_key(F.lit("A"), F.lit(None).cast("string")))
    b = one(spark, exact_key(F.lit(None).cast("string"), F.lit("A")))
    c = one(spark, exact_key(F.lit("a"), F.lit(None).cast("string")))
    assert len({a, b, c}) == 3


def test_date_and_time_keys(spark):
    ts = F.lit(dt.datetime(2026, 2, 5, 14, 30, 45))
    assert one(spark, date_key(ts)) == 20260205
    assert one(spark, time_key(ts)) == 143045


def test_fiscal_calendar_edges(spark):
    rows = [(dt.date(2023, 9, 30),), (dt.date(2023, 10, 1),), (dt.date(2024, 1, 15),), (dt.date(2024, 7, 1),), (None,)]
    df = spark.createDataFrame(rows, "d date").select(fiscal_year(F.col("d")).alias("y"), fiscal_quarter(F.col("d")).alias("q"))
    assert [tuple(r) for r in df.collect()] == [(2023, 4), (2024, 1), (2024, 2), (2024, 4), (None, None)]


def test_release_date_formats(spark):
    fmts = ["MMM d, yyyy", "d MMM, yyyy", "yyyy-MM-dd", "MMM yyyy"]
    texts = ["Mar 5, 2019", "5 Mar, 2019", "2019-03-05", "Mar 2019", "Q3 2019", "Coming soon", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(first_parsed_date(F.col("t"), fmts).alias("d"))
    got = [r["d"] for r in df.collect()]
    assert got[:4] == [dt.date(2019, 3, 5)] * 3 + [dt.date(2019, 3, 1)]
    assert got[4:] == [None] * 4


def test_text_cleaning(spark):
    assert one(spark, strip_all(F.lit("\t Acme  Corp \n"))) == "Acme  Corp"
    assert one(spark, upper_name(F.lit(" acme\t"))) == "ACME"
    assert one(spark, acronym(F.lit("department of  energy programs"))) == "DOE"
    assert one(spark, split_tokens(F.lit(" a, ,b ,c,"))) == ["a", "b", "c"]


def test_keyword_classify_first_rule_wins(spark):
    rules = [(("llc", "inc"), "Corporation"), (("university",), "Educational")]
    assert one(spark, keyword_classify(F.lit("University Inc"), rules)) == "Corporation"
    assert one(spark, keyword_classify(F.lit("STATE UNIVERSITY"), rules)) == "Educational"
    assert one(spark, keyword_classify(F.lit("Nothing"), rules)) == "Other"
