"""Film and television titles with ratings and credits: star schema, ranks,
rating bins, genre, talent and decade reports.

Source text uses ``\\N`` for a missing value; numbers arrive as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import exact_key
from starloom.functions.text import split_tokens
from starloom.operators.pick import pick_per_key
from starloom.operators.ranking import global_rank, rank_within, top_k_per_group
from starloom.session import configure, output_dir
from starloom.sources.sinks import write_tables
from starloom.sources.tables import read_table

MISSING = "\\N"
# Bayesian prior of the weighted rating: votes of weight and the mean rating they pull towards.
PRIOR_VOTES = 25000
PRIOR_RATING = 7.0

# Right-closed rating bins as (label, lower edge, upper edge).
RATING_BINS = [("(0, 2]", 0, 2), ("(2, 4]", 2, 4), ("(4, 5]", 4, 5), ("(5, 6]", 5, 6), ("(6, 7]", 6, 7),
               ("(7, 8]", 7, 8), ("(8, 9]", 8, 9), ("(9, 10]", 9, 10)]


def _nullify(c: Column) -> Column:
    return F.when(c == MISSING, F.lit(None).cast("string")).otherwise(c)


def _as_int(c: Column) -> Column:
    return _nullify(c).try_cast("int")


def load_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "titles")


def load_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "credits")


def genre_list(c: Column) -> Column:
    """Listed genres in order; an empty list when the text is missing."""
    return F.coalesce(F.filter(split_tokens(_nullify(c)), lambda g: g != MISSING), F.array().cast("array<string>"))


def weighted_rating(votes: Column, rating: Column) -> Column:
    return F.round((votes * rating + PRIOR_VOTES * PRIOR_RATING) / (votes + PRIOR_VOTES), 2)


def title_dimension(titles: DataFrame) -> DataFrame:
    g = genre_list(F.col("genres"))
    return titles.select(
        exact_key(F.col("tconst")).alias("title_key"), "tconst", _nullify(F.col("title_type")).alias("title_type"),
        _nullify(F.col("primary_title")).alias("primary_title"), _as_int(F.col("start_year")).alias("start_year"),
        _as_int(F.col("runtime_minutes")).alias("runtime_minutes"), F.try_element_at(g, F.lit(1)).alias("primary_genre"),
        F.size(g).cast("int").alias("genre_count"), "average_rating", "num_votes",
        weighted_rating(F.col("num_votes"), F.col("average_rating")).alias("weighted_rating"),
    )


def model(titles: DataFrame, credits: DataFrame) -> dict[str, DataFrame]:
    dim_title = title_dimension(titles)
    genres = titles.select("tconst", F.posexplode(genre_list(F.col("genres"))).alias("pos", "genre"))
    bridge = genres.select(
        exact_key(F.col("tconst")).alias("title_key"), exact_key(F.col("genre")).alias("genre_key"),
        (F.col("pos") + 1).cast("int").alias("genre_position"),
    ).dropDuplicates(["title_key", "genre_key"])
    dim_genre = genres.select("genre").distinct().withColumn("genre_key", exact_key(F.col("genre")))
    people = credits.select(
        "nconst", _nullify(F.col("primary_name")).alias("primary_name"), _as_int(F.col("birth_year")).alias("birth_year")
    )
    dim_person = people.groupBy("nconst").agg(F.min("primary_name").alias("primary_name"), F.min("birth_year").alias("birth_year")).withColumn(
        "person_key", exact_key(F.col("nconst"))
    )
    details = [(c, False) for c in ("category", "job", "characters")]
    cast = pick_per_key(credits, ["tconst", "nconst", "ordering"], details).select(
        exact_key(F.col("tconst")).alias("title_key"), exact_key(F.col("nconst")).alias("person_key"), "tconst", "nconst",
        "ordering", "category", _nullify(F.col("job")).alias("job"), _nullify(F.col("characters")).alias("characters"),
        (F.col("ordering") <= 3).alias("is_lead"),
    )
    ratings = titles.where(F.col("average_rating").isNotNull()).select(
        exact_key(F.col("tconst")).alias("title_key"), "tconst", "average_rating", "num_votes",
        weighted_rating(F.col("num_votes"), F.col("average_rating")).alias("weighted_rating"),
    )
    return {
        "dim_title": dim_title, "dim_genre": dim_genre, "dim_person": dim_person, "bridge_title_genre": bridge,
        "fact_cast_crew": cast, "fact_ratings": ratings,
    }


def star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the media star; returns the written title dimension."""
    star = model(load_titles(spark, base_dir), load_credits(spark, base_dir))
    out = output_dir(spark, "media_star_schema")
    write_tables(star, out)
    return spark.read.parquet(f"{out}/dim_title")


def popularity_ranks(titles: DataFrame) -> DataFrame:
    rated = titles.where(F.col("num_votes").isNotNull()).select("tconst", "title_type", "num_votes")
    overall = global_rank(rated, "num_votes", descending=True, method="min", rank_col="popularity_rank")
    typed = rank_within(overall, ["title_type"], "num_votes", descending=True, rank_col="type_rank")
    return typed.select(
        "tconst", "title_type", "num_votes", F.col("popularity_rank").cast("int"), F.col("type_rank").cast("int")
    )


def rating_bins(titles: DataFrame) -> DataFrame:
    r = F.col("average_rating")
    label = None
    for i, (name, lo, hi) in enumerate(RATING_BINS, start=1):
        cond = (r > lo) & (r <= hi)
        label = F.when(cond, F.lit(i)) if label is None else label.when(cond, F.lit(i))
    counts = titles.where(r.isNotNull()).groupBy(label.alias("bin_order")).agg(F.count(F.lit(1)).alias("titles"))
    spark = titles.sparkSession
    bins = spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(RATING_BINS, start=1)], "bin string, bin_order int")
    return bins.join(counts, "bin_order", "left").select("bin", "bin_order", F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"))


def content_by_type(titles: DataFrame) -> DataFrame:
    t = titles.where(F.col("average_rating").isNotNull() & F.col("num_votes").isNotNull())
    return t.groupBy("title_type").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("average_rating").alias("mean_rating"),
        F.median("average_rating").alias("median_rating"), F.min("average_rating").alias("min_rating"),
        F.max("average_rating").alias("max_rating"), F.avg("num_votes").cast("bigint").alias("mean_votes"),
        F.sum("num_votes").alias("total_votes"),
    )


def genre_analysis(titles: DataFrame, min_titles: int = 100) -> DataFrame:
    g = titles.select("tconst", "average_rating", "num_votes", F.explode(genre_list(F.col("genres"))).alias("genre"))
    g = g.dropDuplicates(["tconst", "genre"])
    per = g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"), F.count("average_rating").alias("rated"),
        F.avg("average_rating").alias("mean_rating"), F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )
    # One row per genre: a small table, ranked in one task.
    all_w = Window.partitionBy(F.lit(1))
    per = per.withColumn("size_rank", F.rank().over(all_w.orderBy(F.col("titles").desc())).cast("int"))
    eligible = (F.col("titles") >= min_titles) & F.col("mean_rating").isNotNull()
    per = per.withColumn("_elig", eligible)
    rr = F.rank().over(Window.partitionBy("_elig").orderBy(F.col("mean_rating").desc()))
    return per.withColumn("rating_rank", F.when(F.col("_elig"), rr).cast("int")).drop("_elig")


def talent_leaders(credits: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    known = credits.join(titles.select("tconst"), "tconst", "left_semi")
    actor = F.col("category").isin("actor", "actress")
    people = known.select("nconst", "tconst", "primary_name", F.when(actor, "actor").when(F.col("category") == "director", "director").alias("role")).where(
        F.col("role").isNotNull()
    )
    names = known.groupBy("nconst").agg(F.min("primary_name").alias("primary_name"))
    titles_per = people.select("role", "nconst", "tconst").distinct()
    counts = titles_per.groupBy("role", "nconst").agg(F.count(F.lit(1)).alias("n"))
    actor_credits = counts.where((F.col("role") == "actor") & (F.col("n") >= 5)).select(F.lit("actor_credits").alias("list"), "nconst", F.col("n").cast("double").alias("value"))
    director_credits = counts.where((F.col("role") == "director") & (F.col("n") >= 3)).select(F.lit("director_credits").alias("list"), "nconst", F.col("n").cast("double").alias("value"))
    rated = titles_per.where(F.col("role") == "actor").join(
        titles.where(F.col("average_rating").isNotNull()).select("tconst", "average_rating"), "tconst"
    )
    actor_rating = rated.groupBy("nconst").agg(F.count(F.lit(1)).alias("n"), F.avg("average_rating").alias("value")).where(F.col("n") >= 10).select(
        F.lit("actor_rating").alias("list"), "nconst", "value"
    )
    lists = actor_credits.unionByName(director_credits).unionByName(actor_rating)
    top = top_k_per_group(lists, ["list"], [("value", True), ("nconst", False)], k)
    w = Window.partitionBy("list").orderBy(F.col("value").desc(), F.col("nconst").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).join(names, "nconst", "left").select(
        "list", "rank", "nconst", "primary_name", "value"
    )


def titles_by_decade(titles: DataFrame) -> DataFrame:
    return _titles_by(titles, 1900, (F.floor(F.col("_y") / 10) * 10).cast("int").alias("decade"))


def titles_by_year(titles: DataFrame) -> DataFrame:
    """The figures of :func:`titles_by_decade` for each year from 2015."""
    return _titles_by(titles, 2015, F.col("_y").alias("year"))


def _titles_by(titles: DataFrame, first: int, period: Column) -> DataFrame:
    t = titles.withColumn("_y", _as_int(F.col("start_year"))).where(F.col("_y").between(first, 2025))
    return t.groupBy(period).agg(
        F.count(F.lit(1)).alias("titles"), F.count("average_rating").alias("rated"), F.avg("average_rating").alias("mean_rating"),
        F.avg(_as_int(F.col("runtime_minutes"))).alias("mean_runtime"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def top_rated_films(titles: DataFrame, k: int = 250, min_votes: int = 10000) -> DataFrame:
    f = titles.where((F.col("title_type") == "movie") & F.col("average_rating").isNotNull() & (F.col("num_votes") >= min_votes))
    order = [F.col("average_rating").desc(), F.col("num_votes").desc(), F.col("tconst").asc()]
    top = f.orderBy(*order).limit(k)
    # At most k rows: numbering them in one task is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tconst", "primary_title",
        _as_int(F.col("start_year")).alias("start_year"), "average_rating", "num_votes",
    )


def popularity_ranks_job(spark, base_dir):
    """Vote-count ranks overall and per title type."""
    return popularity_ranks(load_titles(spark, base_dir))


def rating_bins_job(spark, base_dir):
    """Rated titles per rating bin."""
    return rating_bins(load_titles(spark, base_dir))


def content_by_type_job(spark, base_dir):
    """Rating statistics per title type."""
    return content_by_type(load_titles(spark, base_dir))


def genre_analysis_job(spark, base_dir):
    """Per-genre counts, ratings and ranks."""
    return genre_analysis(load_titles(spark, base_dir))


def talent_leaders_job(spark, base_dir):
    """Top actors and directors."""
    return talent_leaders(load_credits(spark, base_dir), load_titles(spark, base_dir))


def titles_by_decade_job(spark, base_dir):
    """Titles and ratings per decade."""
    return titles_by_decade(load_titles(spark, base_dir))


def top_rated_films_job(spark, base_dir):
    """The 250 best-rated films."""
    return top_rated_films(load_titles(spark, base_dir))


def prolific_actors(credits: DataFrame, titles: DataFrame, k: int = 100, min_rated: int = 10) -> DataFrame:
    """Actors with at least ``min_rated`` distinct rated titles: title count, mean rating and total votes, top ``k`` by titles."""
    actors = credits.where(F.col("category").isin("actor", "actress")).select("nconst", "tconst").distinct()
    rated = titles.where(F.col("average_rating").isNotNull()).select("tconst", "average_rating", "num_votes")
    j = actors.join(rated, "tconst")
    g = j.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("rated_titles"), F.avg("average_rating").alias("mean_rating"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    ).where(F.col("rated_titles") >= min_rated)
    names = credits.groupBy("nconst").agg(F.min("primary_name").alias("primary_name"))
    order = [F.col("rated_titles").desc(), F.col("mean_rating").desc(), F.col("nconst").asc()]
    top = g.orderBy(*order).limit(k)
    return top.join(names, "nconst", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "nconst", "primary_name", "rated_titles",
        "mean_rating", "total_votes",
    )


def prolific_actors_job(spark, base_dir):
    """Top 100 actors by rated titles."""
    return prolific_actors(load_credits(spark, base_dir), load_titles(spark, base_dir))


def titles_by_year_job(spark, base_dir):
    """Titles, ratings, runtimes and votes per year from 2015."""
    return titles_by_year(load_titles(spark, base_dir))
