"""Store-listing snapshots: star schema, listing history, tags, release dates and KPIs.

Most reports use each app's latest snapshot: the greatest snapshot date, then
the greatest positive review count (nulls last). Owner bands such as
``20,000 .. 50,000`` become low, high and floored midpoint; estimated revenue
is owners midpoint x price x 0.7 (the store's share removed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import first_parsed_date
from starloom.functions.keys import exact_key
from starloom.operators.neighbours import nearest_vectors
from starloom.operators.pick import pick_per_key
from starloom.operators.ranking import exact_percentiles, top_k_per_group
from starloom.operators.scalars import scalar_row
from starloom.operators.upsert import merge_batch, read_current
from starloom.session import configure, output_dir
from starloom.sources.sinks import stage, write_tables
from starloom.sources.tables import read_table

REVENUE_SHARE = 0.7

# Release-date formats, tried in order (English month abbreviations).
RELEASE_FORMATS = ["MMM d, yyyy", "d MMM, yyyy", "yyyy-MM-dd", "MMM yyyy"]

# Listing fields whose change opens a new history version.
TRACKED = ["name", "type", "price_cents", "is_free", "owners"]


def load(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "games")


def _scalar_columns(df: DataFrame, skip: tuple[str, ...]) -> list[str]:
    simple = ("string", "bigint", "int", "boolean", "date", "double")
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in simple and f.name not in skip]


def latest_snapshot(games: DataFrame) -> DataFrame:
    """One row per app: greatest snapshot date, then greatest positive (nulls last)."""
    order = [("snapshot_date", True), ("positive", True)]
    order += [(c, False) for c in _scalar_columns(games, ("appid", "snapshot_date", "positive"))]
    return pick_per_key(games, ["appid"], order).select(*games.columns)


def owners_bounds(owners: Column) -> tuple[Column, Column, Column]:
    """(low, high, floored midpoint) of an owner band ``a .. b``; 0 when unparsable."""
    pat = r"^\s*([0-9][0-9,]*)\s*\.\.\s*([0-9][0-9,]*)\s*$"
    lo = F.regexp_replace(F.regexp_extract(owners, pat, 1), ",", "").try_cast("bigint")
    hi = F.regexp_replace(F.regexp_extract(owners, pat, 2), ",", "").try_cast("bigint")
    ok = lo.isNotNull() & hi.isNotNull()
    low = F.when(ok, lo).otherwise(F.lit(0).cast("bigint"))
    high = F.when(ok, hi).otherwise(F.lit(0).cast("bigint"))
    mid = F.when(ok, F.floor((lo + hi) / 2).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return low, high, mid


def with_metrics(latest: DataFrame) -> DataFrame:
    """Owners band, price in dollars, reviews and estimated revenue per app."""
    low, high, mid = owners_bounds(F.col("owners"))
    price = F.when(F.coalesce(F.col("is_free"), F.lit(False)) | F.col("price_cents").isNull(), F.lit(0.0)).otherwise(
        F.col("price_cents") / 100.0
    )
    pos, neg = F.coalesce(F.col("positive"), F.lit(0)), F.coalesce(F.col("negative"), F.lit(0))
    return (
        latest.withColumn("owners_low", low)
        .withColumn("owners_high", high)
        .withColumn("owners_mid", mid)
        .withColumn("price_usd", price)
        .withColumn("pos0", pos)
        .withColumn("neg0", neg)
        .withColumn("reviews", pos + neg)
        .withColumn("review_pct", F.when(pos + neg != 0, pos / (pos + neg) * 100))
        .withColumn("est_revenue", F.col("owners_mid") * F.col("price_usd") * REVENUE_SHARE)
    )


#: What the metrics of a game are worked out from.
METRIC_INPUTS = ("appid", "snapshot_date", "positive", "negative", "owners", "is_free", "price_cents")


def _latest_metrics(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The latest metrics of each game, with those ``columns`` of its listing that a report names."""
    return with_metrics(latest_snapshot(load(spark, base_dir).select(*METRIC_INPUTS, *columns)))


# ---------------------------------------------------------------- star


def model(games: DataFrame, prepared: bool = False) -> dict[str, DataFrame]:
    """Game, company, genre and platform dimensions, bridges and the latest metrics fact.

    ``prepared`` means ``games`` already holds one latest snapshot per app.
    """
    latest = games if prepared else latest_snapshot(games)
    g = with_metrics(latest).withColumn("game_key", exact_key(F.col("appid")))
    fact = g.select(
        "game_key", "appid", "snapshot_date", "owners_low", "owners_high", "owners_mid", "price_usd", "reviews",
        "review_pct", "est_revenue", "players_2weeks", "ccu",
    )
    dim_game = g.select("game_key", "appid", "name", "type", "release_date", "is_free", "metacritic_score")
    roles = g.select("game_key", F.explode(F.array(
        *[F.struct(F.lit(r).alias("role"), F.col(c).alias("names")) for r, c in (("developer", "developers"), ("publisher", "publishers"))]
    )).alias("r")).select("game_key", F.col("r.role").alias("role"), F.explode_outer("r.names").alias("company"))
    roles = roles.where(F.col("company").isNotNull()).withColumn("company_key", exact_key(F.col("company")))
    bridge_company = roles.select("game_key", "company_key", "role").distinct()
    dim_company = roles.groupBy("company_key", "company").agg(F.min("role").alias("first_role"))
    genres = g.select("game_key", F.explode("genres").alias("genre")).where(F.col("genre").isNotNull())
    genres = genres.withColumn("genre_key", exact_key(F.col("genre")))
    bridge_genre = genres.select("game_key", "genre_key").distinct()
    dim_genre = genres.select("genre_key", "genre").distinct()
    plats = g.select(
        "game_key",
        F.explode(F.array(*[F.when(F.col(f"platforms.{p}"), F.lit(p)) for p in ("windows", "mac", "linux")])).alias("platform"),
    ).where(F.col("platform").isNotNull())
    plats = plats.withColumn("platform_key", exact_key(F.col("platform")))
    bridge_platform = plats.select("game_key", "platform_key").distinct()
    dim_platform = plats.select("platform_key", "platform").distinct()
    return {
        "dim_game": dim_game, "dim_company": dim_company, "dim_genre": dim_genre, "dim_platform": dim_platform,
        "bridge_game_company": bridge_company, "bridge_game_genre": bridge_genre,
        "bridge_game_platform": bridge_platform, "fact_game_metrics": fact,
    }


def star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the games star; returns the written fact."""
    out = output_dir(spark, "games_star_schema")
    star = model(stage(latest_snapshot(load(spark, base_dir)), out), prepared=True)
    write_tables(star, out)
    return spark.read.parquet(f"{out}/fact_game_metrics")


# ---------------------------------------------------------------- history


def snapshot_rows(games: DataFrame) -> DataFrame:
    """One row per (appid, snapshot_date): the greatest positive, nulls last, in whatever batches the rows come."""
    order = [("positive", True)] + [(c, False) for c in TRACKED]
    return pick_per_key(games, ["appid", "snapshot_date"], order, ["positive"] + TRACKED).select(
        "appid", "snapshot_date", "positive", *TRACKED
    )


def listing_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 history: a version opens at an app's first snapshot and at every change of a tracked field."""
    w = Window.partitionBy("appid").orderBy("snapshot_date")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = snapshots.withColumn("_start", F.lag("snapshot_date").over(w).isNull() | changed).where("_start")
    wv = Window.partitionBy("appid").orderBy("snapshot_date")
    v = starts.withColumn("version", F.row_number().over(wv)).withColumn("valid_to", F.lead("snapshot_date").over(wv))
    return v.select(
        "appid", F.col("version").cast("int"), F.col("snapshot_date").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *TRACKED,
    )


def merge_listing_snapshots(spark: SparkSession, target_dir: str, batch: DataFrame) -> DataFrame:
    """Merge new snapshots and rebuild the history from the merged snapshot table.

    The snapshot table is keyed by (appid, snapshot_date), so a rerun or a repeated
    batch leaves it, and hence the history, unchanged.
    """
    merge_batch(spark, f"{target_dir}/snapshots", snapshot_rows(batch), snapshot_rows, ["appid"])
    current = read_current(spark, f"{target_dir}/snapshots")
    return listing_history(current)


# ---------------------------------------------------------------- tags and dates


def tag_bridge(latest: DataFrame, max_tags: int = 20) -> DataFrame:
    """(appid, tag, position, votes) for the first ``max_tags`` tags in written order.

    A tag that is written again counts once, at its first place and with its last votes.
    """
    entries = latest.select("appid", F.map_entries(F.from_json("tags", "map<string,bigint>")).alias("tags"))
    tags = F.slice(F.array_distinct("tags.key"), 1, max_tags)
    return entries.select("appid", "tags", F.posexplode(tags).alias("pos", "tag")).select(
        "appid", "tag", (F.col("pos") + 1).cast("int").alias("position"),
        F.element_at(F.filter("tags", lambda t: t["key"] == F.col("tag")), -1)["value"].alias("votes"),
    )


def tag_dimension(bridge: DataFrame) -> DataFrame:
    """One row per tag with its key, the games that carry it and all its votes."""
    return bridge.groupBy("tag").agg(F.count(F.lit(1)).alias("games"), F.sum("votes").alias("votes")).select(
        exact_key(F.col("tag")).alias("tag_key"), "tag", "games", "votes"
    )


def release_dates(latest: DataFrame) -> DataFrame:
    d = first_parsed_date(F.col("release_date"), RELEASE_FORMATS)
    return latest.select(
        "appid", F.col("release_date").alias("release_text"), d.alias("release_day"),
    ).select(
        "appid", "release_text", "release_day", F.year("release_day").alias("year"), F.month("release_day").alias("month"),
        F.quarter("release_day").alias("quarter"), F.weekday("release_day").alias("weekday"),
    )


# ---------------------------------------------------------------- KPIs


def _bands(spark: SparkSession, labels: list[str], counts: DataFrame, label_col: str = "band") -> DataFrame:
    """Every band label, with counts where present (empty bands are zero)."""
    all_bands = spark.createDataFrame([(b, i) for i, b in enumerate(labels)], f"{label_col} string, _ord int")
    return all_bands.join(counts, label_col, "left").withColumn("games", F.coalesce(F.col("games"), F.lit(0)).cast("bigint"))


def player_metrics(g: DataFrame) -> DataFrame:
    p2w, ccu = F.coalesce(F.col("players_2weeks"), F.lit(0)), F.coalesce(F.col("ccu"), F.lit(0))
    return g.agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("owners_mid"), F.lit(0)).cast("bigint").alias("total_owners"),
        F.coalesce(F.sum(p2w), F.lit(0)).cast("bigint").alias("active_players"),
        F.coalesce(F.sum(ccu), F.lit(0)).cast("bigint").alias("concurrent_players"),
        F.coalesce(F.sum(F.coalesce(F.col("average_forever"), F.lit(0)) / 60.0 * F.col("owners_mid")), F.lit(0.0)).alias("playtime_hours"),
        F.avg(F.when(F.col("owners_mid") > 0, p2w / F.col("owners_mid") * 100)).alias("mean_activity_pct"),
    )


def review_metrics(g: DataFrame) -> DataFrame:
    r = F.col("review_pct")
    band = F.when(r < 40, "<40").when(r < 70, "40-70").when(r < 80, "70-80").when(r < 95, "80-95").when(r.isNotNull(), "95+")
    counts = g.where(r.isNotNull()).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("games"))
    s = scalar_row(
        g, F.sum("pos0").alias("p"), F.sum(F.col("pos0") + F.col("neg0")).alias("t"), F.avg(r).alias("mean"),
    )
    median = exact_percentiles(g, "review_pct", [0.5])[0]
    pooled = (s["p"] / s["t"] * 100) if s["t"] else None
    out = _bands(g.sparkSession, ["<40", "40-70", "70-80", "80-95", "95+"], counts)
    return out.select(
        "band", "games", F.lit(pooled).cast("double").alias("pooled_positive_pct"),
        F.lit(s["mean"]).cast("double").alias("mean_review_pct"), F.lit(median).cast("double").alias("median_review_pct"),
    )


def critic_bands(g: DataFrame) -> DataFrame:
    sc = g.where(F.col("metacritic_score").isNotNull())
    m = F.col("metacritic_score")
    band = F.when(m < 70, "<70").when(m < 80, "70-80").when(m < 90, "80-90").otherwise("90+")
    counts = sc.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("games"))
    s = scalar_row(sc, F.count(F.lit(1)).alias("n"), F.avg(m).alias("mean"))
    out = _bands(g.sparkSession, ["<70", "70-80", "80-90", "90+"], counts)
    return out.select("band", "games", F.lit(s["n"]).cast("bigint").alias("scored_games"), F.lit(s["mean"]).cast("double").alias("mean_score"))


def financials(g: DataFrame) -> DataFrame:
    paid = F.col("price_usd") > 0
    top10 = scalar_row(g.orderBy(F.col("est_revenue").desc()).limit(10), F.sum("est_revenue").alias("t"))["t"]
    s = g.agg(
        F.count_if(~paid).alias("free_games"),
        F.count_if(paid).alias("paid_games"),
        F.avg(F.when(paid, F.col("price_usd"))).alias("mean_price"),
        F.median(F.when(paid, F.col("price_usd"))).alias("median_price"),
        F.max(F.when(paid, F.col("price_usd"))).alias("max_price"),
        F.sum("est_revenue").alias("total_revenue"),
        F.avg("est_revenue").alias("mean_revenue"),
        F.sum("owners_mid").alias("_owners"),
    )
    return s.select(
        "free_games", "paid_games", "mean_price", "median_price", "max_price", "total_revenue", "mean_revenue",
        F.lit(top10).cast("double").alias("top10_revenue"),
        F.when(F.col("_owners") != 0, F.col("total_revenue") / F.col("_owners")).alias("revenue_per_owner"),
    )


def genre_leaders(g: DataFrame, k: int = 5) -> DataFrame:
    bridge = g.select("appid", F.explode("genres").alias("genre"), "owners_mid", "est_revenue").where(
        F.col("genre").isNotNull()
    ).dropDuplicates(["appid", "genre"])
    per = bridge.groupBy("genre").agg(
        F.count(F.lit(1)).cast("double").alias("games"),
        F.sum("owners_mid").cast("double").alias("owners"),
        F.sum("est_revenue").alias("revenue"),
    )
    long = per.select("genre", F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("games", "owners", "revenue")]
    )).alias("m")).select(F.col("m.measure").alias("measure"), "genre", F.col("m.value").alias("value"))
    w = Window.partitionBy("measure").orderBy(F.col("value").desc(), F.col("genre").asc())
    top = top_k_per_group(long, ["measure"], [("value", True), ("genre", False)], k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("measure", "rank", "genre", "value")


def top_revenue(g: DataFrame, k: int = 100) -> DataFrame:
    top = g.orderBy(F.col("est_revenue").desc(), F.col("appid").asc()).limit(k)
    # At most k rows: numbering them in one task is cheap.
    w = Window.orderBy(F.col("est_revenue").desc(), F.col("appid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "appid", "name", "price_usd", "owners_mid", "est_revenue")


def player_metrics_job(spark, base_dir):
    """One-row player metrics."""
    return player_metrics(_latest_metrics(spark, base_dir, "players_2weeks", "average_forever", "ccu"))


def review_metrics_job(spark, base_dir):
    """Review bands with pooled and per-game shares."""
    return review_metrics(_latest_metrics(spark, base_dir))


def critic_bands_job(spark, base_dir):
    """Critic score bands."""
    return critic_bands(_latest_metrics(spark, base_dir, "metacritic_score"))


def financials_job(spark, base_dir):
    """One-row financial summary."""
    return financials(_latest_metrics(spark, base_dir))


def genre_leaders_job(spark, base_dir):
    """Top genres by games, owners and revenue."""
    return genre_leaders(_latest_metrics(spark, base_dir, "genres"))


def top_revenue_job(spark, base_dir):
    """Top 100 games by estimated revenue."""
    return top_revenue(_latest_metrics(spark, base_dir, "name"))


def tag_bridge_job(spark, base_dir):
    """Write the tag dimension and the bridge of each game's first twenty tags; returns the written bridge."""
    out = output_dir(spark, "games_tag_bridge")
    bridge = stage(tag_bridge(latest_snapshot(load(spark, base_dir).select("appid", "snapshot_date", "positive", "tags"))), out)
    write_tables({"dim_tag": tag_dimension(bridge), "bridge_game_tag": bridge}, out)
    return spark.read.parquet(f"{out}/bridge_game_tag")


def release_dates_job(spark, base_dir):
    """Parsed release dates per game."""
    return release_dates(latest_snapshot(load(spark, base_dir).select("appid", "snapshot_date", "positive", "release_date")))


def player_engagement(g: DataFrame) -> DataFrame:
    """Per game on its latest snapshot: owners midpoint, active share of owners in percent and total hours played."""
    p2w = F.coalesce(F.col("players_2weeks"), F.lit(0))
    return g.select(
        "appid", "name", "owners_mid", p2w.alias("players_2weeks"),
        F.when(F.col("owners_mid") > 0, p2w / F.col("owners_mid") * 100).alias("activity_pct"),
        (F.coalesce(F.col("average_forever"), F.lit(0)) / 60.0 * F.col("owners_mid")).alias("hours_played"),
    )


def player_engagement_job(spark, base_dir):
    """Activity share and hours played per game."""
    return player_engagement(_latest_metrics(spark, base_dir, "name", "players_2weeks", "average_forever"))


# ---------------------------------------------------------------- comparables


def tag_vectors(latest: DataFrame) -> DataFrame:
    """``appid, vector``: the tags of each game with their votes as a share of its highest.

    Of a tag written twice the last votes count. Games without positive votes are left out.
    """
    entries = F.map_entries(F.from_json("tags", "map<string,bigint>"))
    votes = lambda tag: F.element_at(F.filter("entries", lambda e: e["key"] == tag), -1)["value"]
    voted = latest.select("appid", entries.alias("entries")).select("appid", F.filter(
        F.transform(F.array_distinct("entries.key"), lambda t: F.struct(t.alias("feature"), votes(t).alias("votes"))),
        lambda x: x["votes"] > 0,
    ).alias("voted")).where(F.size("voted") > 0)
    share = lambda x: F.struct(x["feature"].alias("feature"), (x["votes"] / F.array_max("voted.votes")).alias("weight"))
    return voted.select("appid", F.array_sort(F.transform("voted", share)).alias("vector"))


def similar_games(vectors: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` games most similar to each game by the votes of its tags.

    Very many games can have the same shares, those with a single tag above all.
    So distinct vectors are compared, each standing for its first ``k + 1`` games,
    which are all that any list can need.
    """
    first = top_k_per_group(vectors, ["vector"], [("appid", False)], k + 1)
    heads = stage(first.groupBy("vector").agg(F.min("appid").alias("id"), F.sort_array(F.collect_list("appid")).alias("games")), out_dir, "_heads")
    near = nearest_vectors(heads.select("id", "vector"), k).unionByName(
        heads.select("id", F.col("id").alias("other"), F.lit(1.0).alias("similarity"))
    )
    members = near.join(heads.select(F.col("id").alias("other"), "games"), "other").select("id", "similarity", F.explode("games").alias("game"))
    best = top_k_per_group(members, ["id"], [("similarity", True), ("game", False)], k + 1)
    lists = best.groupBy("id").agg(F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("distance"), "game"))).alias("best"))
    others = F.slice(F.filter("best", lambda x: x["game"] != F.col("appid")), 1, k)
    return (
        vectors.join(heads.select("id", "vector").join(lists, "id"), "vector")
        .select("appid", F.posexplode(others).alias("place", "found"))
        .select("appid", (F.col("place") + 1).alias("rank"), F.col("found.game").alias("similar_appid"), (-F.col("found.distance")).alias("similarity"))
    )


def similar_games_job(spark, base_dir):
    """The ten most similar games of every game by player tags."""
    out = output_dir(spark, "similar_games")
    latest = latest_snapshot(load(spark, base_dir).select("appid", "snapshot_date", "positive", "tags"))
    return similar_games(stage(tag_vectors(latest), out), out)
