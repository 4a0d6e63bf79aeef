"""Feed and file loaders on documents made up for the test, broken and odd ones among them."""

import gzip
import json

import pytest

from starloom.sources import feeds, files


def _docs(spark, values, beside=()):
    rows = [(*(v[:-1] if beside else ()), t if isinstance(t := v[-1] if beside else v, str) or t is None else json.dumps(t)) for v in values]
    return spark.createDataFrame(rows, ", ".join([*(f"{c} string" for c in beside), "value string"]))


def _report(spark, rows):
    """Documents and rejected ones, as written beside the rows."""
    folder = rows.inputFiles()[0].split("/rows/")[0]
    return tuple(spark.read.parquet(f"{folder}/report").select("documents", "rejected").first())


def test_grid_feeds(spark):
    reading = {"period": "2024-01-01T05", "value": 12, "value-units": "MWh"}
    docs = _docs(spark, [
        ("A", "Alpha", "NW", "demand", {"response": {"data": [reading, {**reading, "value": "1.5e1"}, {"period": "soon"}]}}),
        ("B", "Beta", None, "generation", {"response": {"data": [{**reading, "fueltype": "SUN", "value": None}]}}),
        ("B", "Beta", None, "demand", {"error": "no data"}), ("C", "Gamma", "X", "demand", '{"response": {"data": [{"period"'),
        ("C", "Gamma", "X", "generation", {"response": {"data": []}}), ("D", "Delta", "X", "demand", None),
    ], ("respondent", "respondent_name", "region", "data_type"))
    found = feeds.grid_feed_readings(docs)
    got = sorted(((r.respondent, str(r.period), r.data_type, r.fueltype, r.value, r.value_units) for r in found.collect()), key=str)
    assert got == [("A", "2024-01-01 05:00:00", "demand", None, 12.0, "MWh"), ("A", "2024-01-01 05:00:00", "demand", None, 15.0, "MWh"),
                   ("A", "None", "demand", None, None, None), ("B", "2024-01-01 05:00:00", "generation", "SUN", None, "MWh")]
    assert _report(spark, found) == (6, 3)


def test_game_details(spark):
    full = {"name": "Ünder", "type": "game", "is_free": False, "developers": ["b", "a"], "genres": [{"id": "1", "description": "RPG"}, {"id": "2", "description": "Action"}],
            "platforms": {"windows": True}, "price_overview": {"final": 999}, "release_date": {"date": "Q3 2019"}, "metacritic": {"score": 81}}
    docs = _docs(spark, [{"10": {"success": True, "data": full}}, {"11": {"success": False}}, {"12": {"success": True, "data": {"is_free": True}}}, '{"13": {"succ', "[]", None, {}])
    found = feeds.game_details(docs)
    assert sorted(map(tuple, found.collect())) == [
        (10, "Ünder", "game", False, ["b", "a"], [], ["RPG", "Action"], True, False, False, 9.99, "Q3 2019", 81),
        (12, None, None, True, [], [], [], False, False, False, 0.0, None, None),
    ]
    assert _report(spark, found) == (7, 3)


def test_coin_markets_read_numbers_by_value(spark):
    page = '[{"id": "x", "symbol": "ab", "current_price": %s, "last_updated": "2024-05-01T00:00:00.250Z"}]'
    docs = _docs(spark, [page % "1e3", page % "1000", page % "1000.0", "[]", "{}", '[{"id": "y"', None])
    found = feeds.coin_markets(docs)
    assert [(r.coin_id, r.symbol, r.current_price, r.market_cap, str(r.last_updated)) for r in found.collect()] == [("x", "AB", 1000.0, None, "2024-05-01 00:00:00.250000")] * 3
    assert _report(spark, found) == (7, 3)


def test_title_catalog(spark):
    films = _docs(spark, [{"id": "1", "title": "One", "original_title": "Uno", "release_date": "1999", "genre_ids": [3, 99, 1], "vote_average": 7.5, "vote_count": 9}])
    shows = _docs(spark, [{"id": "2", "name": "Two"}])
    trending = _docs(spark, [{"id": "1", "title": "Other", "media_type": "movie"}, {"id": "3", "name": "Three", "first_air_date": "2001", "genre_ids": [1], "media_type": "tv"}] * 2)
    genres = _docs(spark, [{"id": 1, "name": "Drama"}, {"id": 3, "name": "Crime"}, {"id": 4}])
    assert sorted(map(tuple, feeds.title_catalog(films, shows, trending, genres).select(
        "id", "media_type", "title", "original_title", "release_date", "vote_average", "vote_count", "genres", "is_trending").collect())) == [
        ("1", "movie", "One", "Uno", "1999", 7.5, 9, "Crime,Drama", False), ("2", "tv", "Two", "", "", 0.0, 0, "", False),
        ("3", "tv", "Three", "", "2001", 0.0, 0, "Drama", True),
    ]
    none = films.limit(0)
    assert feeds.title_catalog(none, none, none, none).count() == 0


def test_award_pages(spark):
    docs = _docs(spark, [{"results": [
        {"Award ID": "A1", "Start Date": "2023-10-01", "Award Amount": "12.5", "Place of Performance Zip": "00501"},
        {"Award ID": "A2", "generated_internal_id": "G2", "Start Date": "soon", "Award Amount": 3}, {"Award ID": "A3", "generated_internal_id": "", "Start Date": "2023-09-30"},
    ]}, '{"results": [{"Award', {"detail": "busy"}])
    found = feeds.award_search_pages(docs)
    assert sorted((r.award_id, r.award_amount, r.place_zip, r.fiscal_year) for r in found.collect()) == [("A1", 12.5, "00501", 2024), ("A3", None, None, 2023), ("G2", 3.0, None, None)]
    assert _report(spark, found) == (3, 2)


def test_filing_submissions(spark):
    recent = {"accessionNumber": ["a", "b", "c"], "form": ["10-K", "8-K", "S-1"], "filingDate": ["2024-02-01", "2024-03-01"], "reportDate": ["2023-12-31"]}
    later = {"accessionNumber": ["a"], "form": ["10-Q"], "filingDate": ["2024-02-02"], "reportDate": [None]}
    docs = _docs(spark, [{"cik": "0000000001", "name": "One", "filings": {"recent": recent}}, {"cik": "0000000002", "name": "Two", "filings": {"recent": later}}, "{broken"])
    got = sorted((r.accession_number, r.cik, r.form, str(r.filing_date), str(r.report_date)) for r in feeds.filing_submissions(docs).collect())
    assert got == [("a", "0000000001", "10-K", "2024-02-01", "2023-12-31"), ("b", "0000000001", "8-K", "2024-03-01", "None")]


def test_daily_rates(spark):
    series = {"0": {"observations": {"1": [1.5], "0": [None], "2": []}}}
    docs = _docs(spark, [
        ("central", {"currency": "USD", "dates": ["2024-01-01", "2024-01-02", "2024-01-03"], "dataSets": [{"series": series}]}),
        ("fallback", {"result": "success", "base": "EUR", "date": "2024-01-02", "rates": {"USD": 2, "XXX": "none"}}),
        ("fallback", {"result": "error", "date": "2024-01-02", "rates": {"USD": 3}}), ("central", "{"),
    ], ("source",))
    found = feeds.daily_rates(docs)
    assert sorted((r.currency, str(r.rate_date), r.units_per_base, r.source) for r in found.collect()) == [("USD", "2024-01-02", 1.5, "central"), ("USD", "2024-01-02", 2.0, "fallback")]
    assert _report(spark, found) == (4, 1)


def test_prescription_files_follow_their_headers(spark, tmp_path):
    value = {"Prscrbr_NPI": "0012", "Prscrbr_Last_Org_Name": ' O"Neil,\r\nJr ', "Gnrc_Name": "Ibuprofène", "Tot_Clms": "12", "Tot_Drug_Cst": "n/a"}
    for year, names in ((2020, list(files.PRESCRIPTION_COLUMNS)), (2021, list(files.PRESCRIPTION_COLUMNS)[::-1])):
        quoted = ['"' + value.get(n, "").replace('"', '""') + '"' for n in names]
        (tmp_path / f"{year}.csv").write_bytes(("\n".join([",".join(names), ",".join(quoted)]) + "\n").encode())
    rows = files.prescription_files(spark, {y: str(tmp_path / f"{y}.csv") for y in (2020, 2021)}).collect()
    assert sorted(r.year for r in rows) == [2020, 2021]
    for r in rows:
        assert (r.npi, r.provider_last_name, r.city, r.total_claims, r.total_drug_cost, r.drug_name) == ("0012", ' O"Neil,\r\nJr ', None, 12, None, "Ibuprofène")
    (tmp_path / "short.csv").write_text("Prscrbr_NPI\n1\n")
    with pytest.raises(Exception, match="Prscrbr_Last_Org_Name"):
        files.prescription_files(spark, {2020: str(tmp_path / "short.csv")})


def test_title_files_keep_text_as_written(spark, tmp_path):
    texts = {
        "titles": 'tconst\ttitleType\ntt1\tmovie\t "A" \t\t1\t1999\t\\N\tlong\tDrama\ntt2\tshort\tB\n',
        "ratings": "tconst\taverageRating\tnumVotes\ntt1\t7.1\t12\n", "principals": "tconst\tordering\ntt1\t1\tnm1\tactor\t\\N\t[\"X\"]\n",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.tsv.gz").write_bytes(gzip.compress(text.encode()))
    found = files.title_files(spark, *[str(tmp_path / f"{name}.tsv.gz") for name in texts])
    assert sorted(map(tuple, found.collect())) == [
        ("tt1", "movie", ' "A" ', "", True, 1999, None, None, "Drama", 7.1, 12), ("tt2", "short", "B", None, False, None, None, None, None, None, None)]
    credits = spark.read.parquet(found.inputFiles()[0].rsplit("/titles/", 1)[0] + "/credits")
    assert [tuple(r) for r in credits.collect()] == [("tt1", 1, "nm1", "actor", None, '["X"]')]
