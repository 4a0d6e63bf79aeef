"""Loaders for raw feeds: typed rows from JSON documents.

The documents of a feed stand in column ``value``, one JSON text a row. What was
asked for and isn't repeated in the answer stands beside it. A document that
can't be used gives no rows. It is counted while the others are loaded, so a feed
is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.dates import fiscal_year
from starloom.operators.pick import pick_per_key
from starloom.operators.ranking import dense_ids
from starloom.operators.scalars import scalar_row
from starloom.session import output_dir
from starloom.sources.flatten import award_rows
from starloom.sources.sinks import write_tables


def load_counted(name: str, docs: DataFrame, rejected: Column, rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``rows(docs)`` and a report with the number of documents and of ``rejected`` ones; returns the written rows.

    ``rows`` must give nothing for a rejected document. The tables are ``rows``
    and ``report`` in a new folder of the job ``name``.
    """
    spark, out, seen = docs.sparkSession, output_dir(docs.sparkSession, name), Observation(name)
    watched = docs.observe(seen, F.count(F.lit(1)).alias("documents"), F.count_if(rejected).alias("rejected"))
    found = rows(watched)
    found.write.parquet(f"{out}/rows")
    spark.createDataFrame([(name, seen.get["documents"], seen.get["rejected"])], "feed string, documents bigint, rejected bigint").write.parquet(f"{out}/report")
    return spark.read.schema(found.schema).parquet(f"{out}/rows")


# ---------------------------------------------------------------- energy grid


def grid_feed_readings(docs: DataFrame) -> DataFrame:
    """Readings of the demand and generation feeds, stacked.

    Beside each document stand ``respondent``, ``respondent_name``, ``region`` and
    ``data_type``. One without ``response.data`` is rejected and counted.
    """
    record = "struct<period: string, fueltype: string, value: string, `value-units`: string>"
    parsed = docs.select(
        "respondent", "respondent_name", "region", "data_type",
        F.from_json("value", f"response struct<data: array<{record}>>")["response"]["data"].alias("data"),
    )

    def rows(feeds: DataFrame) -> DataFrame:
        period = F.coalesce(F.try_to_timestamp("r.period", F.lit("yyyy-MM-dd'T'HH")), F.col("r.period").try_cast("timestamp"))
        return feeds.withColumn("r", F.explode("data")).select(
            "respondent", "respondent_name", "region", period.alias("period"), "data_type", "r.fueltype",
            F.col("r.value").try_cast("double").alias("value"), F.col("r.value-units").alias("value_units"),
        )

    return load_counted("grid_feeds", parsed, F.isnull("data"), rows)


# ---------------------------------------------------------------- games

GAME_DETAILS = (
    "struct<success: boolean, data: struct<name: string, type: string, is_free: boolean, developers: array<string>, "
    "publishers: array<string>, genres: array<struct<description: string>>, "
    "platforms: struct<windows: boolean, mac: boolean, linux: boolean>, price_overview: struct<final: double>, "
    "release_date: struct<date: string>, metacritic: struct<score: bigint>>>"
)


def game_details(docs: DataFrame) -> DataFrame:
    """A listing for each store-detail document, whose only top-level key is the game's id.

    A lookup without success gives no row. A malformed document neither, and is
    counted.
    """
    parsed = docs.select(
        F.json_object_keys("value").isNull().alias("malformed"), F.map_entries(F.from_json("value", f"map<string, {GAME_DETAILS}>")).alias("games")
    )

    def rows(found: DataFrame) -> DataFrame:
        d = found.filter("not malformed").select(F.inline("games")).filter("value.success").select("key", "value.data.*")
        listed = lambda c: F.coalesce(c, F.array().cast("array<string>"))
        return d.select(
            F.col("key").try_cast("bigint").alias("appid"), "name", "type", "is_free", listed("developers").alias("developers"),
            listed("publishers").alias("publishers"), listed(F.col("genres.description")).alias("genres"),
            *[F.coalesce(F.col("platforms")[p], F.lit(False)).alias(p) for p in ("windows", "mac", "linux")],
            F.when(F.col("is_free"), 0.0).otherwise(F.col("price_overview.final") / 100).alias("price_usd"),
            F.col("release_date.date").alias("release_date"), F.col("metacritic.score").alias("metacritic_score"),
        )

    return load_counted("game_details", parsed, F.col("malformed"), rows)


# ---------------------------------------------------------------- coins


def coin_markets(docs: DataFrame) -> DataFrame:
    """A row for each coin and update of market pages, which are JSON lists; an empty list is a valid page.

    Numbers count by value, however they are written. A page that isn't a list is
    rejected and counted.
    """
    record = (
        "array<struct<id: string, symbol: string, name: string, current_price: double, market_cap: double, "
        "total_volume: double, last_updated: timestamp>>"
    )
    parsed = docs.select(F.json_array_length("value").isNull().alias("malformed"), F.from_json("value", record).alias("coins"))

    def rows(pages: DataFrame) -> DataFrame:
        return pages.filter("not malformed").select(F.inline("coins")).select(
            F.col("id").alias("coin_id"), F.upper("symbol").alias("symbol"), "name", "current_price", "market_cap", "total_volume", "last_updated"
        )

    return load_counted("coin_markets", parsed, F.col("malformed"), rows)


# ---------------------------------------------------------------- films and shows

_COMMON = "vote_average double, vote_count bigint, genre_ids array<bigint>"
#: Fields of film and show records that mean the same.
FILM_FIELDS = {"title": "title", "original_title": "original_title", "release_date": "release_date"}
SHOW_FIELDS = {"title": "name", "original_title": "original_name", "release_date": "first_air_date"}


def title_catalog(films: DataFrame, shows: DataFrame, trending: DataFrame, genres: DataFrame) -> DataFrame:
    """One catalogue of the film and show feeds, and of trending titles that neither has.

    Documents are single records. ``genres`` holds the genre list of the provider,
    {id, name} records, which is short. Ids that it lacks drop out. Trending
    records say in ``media_type`` what they are. Missing text is empty, missing
    votes are 0. Of records that share an id the one of the feeds counts, then the
    first in order of their columns.
    """
    names = genres.select(F.from_json("value", "id bigint, name string").alias("g")).filter("g.id is not null and g.name is not null")
    names = names.groupBy("g.id").agg(F.min("g.name").alias("name"))
    listed = scalar_row(names, F.collect_list(F.struct("id", "name")).alias("genres"))["genres"]
    known = F.map_from_arrays(F.array(*[F.lit(g["id"]) for g in listed]).cast("array<bigint>"), F.array(*[F.lit(g["name"]) for g in listed]).cast("array<string>"))

    def records(docs: DataFrame, kind: Column, is_trending: bool) -> DataFrame:
        fields = ", ".join(f"{f} string" for f in ("id", "media_type", *FILM_FIELDS.values(), *SHOW_FIELDS.values()))
        r = docs.select(F.from_json("value", f"{fields}, {_COMMON}").alias("r")).select("r.*").withColumn("media_type", kind)
        text = [F.coalesce(F.when(F.col("media_type") == "tv", F.col(SHOW_FIELDS[c])).otherwise(F.col(FILM_FIELDS[c])), F.lit("")).alias(c) for c in FILM_FIELDS]
        genre = F.array_join(F.transform("genre_ids", lambda i: F.try_element_at(known, i)), ",")
        return r.filter("id is not null").select(
            "id", "media_type", *text, F.coalesce("vote_average", F.lit(0.0)).alias("vote_average"),
            F.coalesce("vote_count", F.lit(0)).alias("vote_count"), F.coalesce(genre, F.lit("")).alias("genres"), F.lit(is_trending).alias("is_trending"),
        )

    every = records(films, F.lit("movie"), False).unionByName(records(shows, F.lit("tv"), False)).unionByName(records(trending, F.col("media_type"), True))
    return pick_per_key(every, ["id"], [("is_trending", False)])


# ---------------------------------------------------------------- awards


def award_search_pages(docs: DataFrame) -> DataFrame:
    """A typed record for each award of search result pages, with its fiscal year. Pages without ``results`` are counted."""
    parsed = docs.select("value", F.from_json("value", "results array<string>")["results"].isNull().alias("malformed"))

    def rows(pages: DataFrame) -> DataFrame:
        found = award_rows(pages.filter("not malformed"))
        return found.withColumn("fiscal_year", fiscal_year(F.col("start_date"))).drop("funding_agency")

    return load_counted("award_search", parsed, F.col("malformed"), rows)


# ---------------------------------------------------------------- company filings


def filing_submissions(docs: DataFrame) -> DataFrame:
    """The annual, quarterly and current reports of company submission documents, numbered from 1.

    Writes the company dimension, one row for each ``cik``, and the filing
    dimension, one row for each accession number: of several the earliest filed,
    then the smallest form and ``cik``. Returns the filing dimension. Documents
    that aren't JSON objects are counted.
    """
    recent = "struct<accessionNumber: array<string>, form: array<string>, filingDate: array<date>, reportDate: array<date>>"
    parsed = docs.select(
        F.json_object_keys("value").isNull().alias("malformed"),
        F.from_json("value", f"cik string, name string, filings struct<recent: {recent}>").alias("d"),
    )

    def rows(found: DataFrame) -> DataFrame:
        r = F.col("d.filings.recent")
        filings = F.arrays_zip(r["accessionNumber"].alias("accession_number"), r["form"].alias("form"),
                               r["filingDate"].alias("filing_date"), r["reportDate"].alias("report_date"))
        return found.filter("not malformed").select("d.cik", "d.name", filings.alias("filings"))

    companies = load_counted("filing_submissions", parsed, F.col("malformed"), rows)
    filings = companies.select("cik", F.inline("filings")).filter(F.col("form").isin("10-K", "10-Q", "8-K"))
    one = pick_per_key(filings, ["accession_number"], [(c, False) for c in ("filing_date", "form", "cik", "report_date")])
    out = output_dir(docs.sparkSession, "filing_submissions_model")
    write_tables({
        "dim_company": pick_per_key(companies.select("cik", "name"), ["cik"], [("name", False)]),
        "dim_filing": dense_ids(one, [("accession_number", False)], "filing_id").select(
            "filing_id", "accession_number", "cik", "form", "filing_date", "report_date"),
    }, out)
    return docs.sparkSession.read.parquet(f"{out}/dim_filing")


# ---------------------------------------------------------------- exchange rates


def daily_rates(docs: DataFrame) -> DataFrame:
    """Daily rates against the base currency, from documents of the providers named in ``source``.

    The ``central`` provider sends a series for each currency, whose observations
    are named by their place in a list of dates. The ``fallback`` provider sends
    the rates of a day. Entries without a number are left out. So are documents
    whose ``result`` isn't success. Malformed documents are counted.
    """
    series = "struct<observations: map<string, array<string>>>"
    schema = f"currency string, dates array<date>, dataSets array<struct<series: map<string, {series}>>>, result string, date date, rates map<string, string>"
    parsed = docs.select("source", F.json_object_keys("value").isNull().alias("malformed"), F.from_json("value", schema).alias("d"))

    def rows(found: DataFrame) -> DataFrame:
        good = found.filter("not malformed")
        first = F.try_element_at(F.map_values(F.try_element_at("d.dataSets", F.lit(1))["series"]), F.lit(1))
        central = good.filter("source = 'central'").select("source", "d.currency", "d.dates", F.explode(first["observations"]).alias("place", "values")).select(
            "currency", F.get("dates", F.col("place").try_cast("int")).alias("rate_date"), F.get("values", F.lit(0)).try_cast("double").alias("units_per_base"), "source")
        fallback = good.filter("source = 'fallback' and d.result = 'success'").select("source", "d.date", F.explode("d.rates").alias("currency", "rate")).select(
            "currency", F.col("date").alias("rate_date"), F.col("rate").try_cast("double").alias("units_per_base"), "source")
        return central.unionByName(fallback).filter("units_per_base is not null")

    return load_counted("daily_rates", parsed, F.col("malformed"), rows)
