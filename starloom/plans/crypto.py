"""Daily coin bars: star schema, latest-day market reports, movers, tiers,
categories, dominance, volatility and candle payloads.

A bar is one row per (coin, UTC day); repeats collapse to the greatest
timestamp, then the greatest close. "Previous day" is the calendar day
before, found by an equi-join on (coin, day - 1), never by row position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.bands import band_counts
from starloom.functions.keys import exact_key
from starloom.operators.pick import order_key, pick_per_key
from starloom.operators.scalars import scalar_row
from starloom.session import configure, output_dir
from starloom.sources.sinks import stage, write_tables
from starloom.sources.tables import read_any, read_table

# Asset classes by upper-cased symbol.
STABLECOINS = ("USDT", "USDC", "DAI", "BUSD", "TUSD")
DEFI = ("UNI", "AAVE", "MKR", "COMP", "CRV", "SUSHI")

# Market-cap tiers, left-closed, in dollars.
TIERS = [(1e8, "Micro"), (1e9, "Small"), (1e10, "Mid")]


def load(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "coin_history")


def daily_bars(history: DataFrame) -> DataFrame:
    """One bar per (coin_id, UTC day)."""
    h = history.withColumn("day", F.to_date(F.timestamp_millis(F.col("ts_ms"))))
    rest = [c for c in history.columns if c != "coin_id"]
    simple = [c for c in rest if c not in ("categories", "ts_ms", "close")]
    order = [("ts_ms", True), ("close", True)] + [(c, False) for c in simple]
    return pick_per_key(h, ["coin_id", "day"], order, rest)


def asset_category(symbol: Column, platform: Column) -> Column:
    s = F.upper(symbol)
    return (
        F.when(s.isin(*STABLECOINS), "stablecoin")
        .when(s.isin(*DEFI), "defi")
        .when(s == "BTC", "bitcoin")
        .when(s == "ETH", "ethereum")
        .when(platform.isNotNull(), "token")
        .otherwise("cryptocurrency")
    )


# ---------------------------------------------------------------- star


def model(history: DataFrame, prepared: bool = False) -> dict[str, DataFrame]:
    """Asset, category and day dimensions, the category bridge and the daily OHLCV fact.

    ``prepared`` means ``history`` already holds one bar per coin and day.
    """
    bars = history if prepared else daily_bars(history)
    latest = pick_per_key(bars, ["coin_id"], [("day", True)], ["symbol", "name", "platform", "categories"])
    assets = latest.withColumn("asset_category", asset_category(F.col("symbol"), F.col("platform"))).withColumn(
        "asset_key", exact_key(F.col("coin_id"))
    )
    fact = bars.join(assets.select("coin_id", "asset_key", "asset_category"), "coin_id", "left").select(
        "asset_key", "coin_id", "day", "open", "high", "low", F.coalesce(F.col("close"), F.lit(0.0)).alias("close"),
        "market_cap", "total_volume",
        F.when(F.col("open") != 0, F.round((F.col("high") - F.col("low")) / F.col("open") * 100, 4)).alias("range_pct"),
        "asset_category", F.date_format("day", "yyyy-MM").alias("month"),
    )
    cats = assets.select("asset_key", F.explode("categories").alias("category")).where(F.col("category").isNotNull()).distinct()
    bridge = cats.withColumn("category_key", exact_key(F.col("category"))).select("asset_key", "category_key")
    dim_category = cats.select("category").distinct().withColumn("category_key", exact_key(F.col("category")))
    dim_asset = assets.select("asset_key", "coin_id", F.upper("symbol").alias("symbol"), "name", "platform", "asset_category")
    dim_day = bars.select("day").distinct().select(
        "day", F.year("day").alias("year"), F.month("day").alias("month"), F.weekday("day").alias("weekday")
    )
    return {
        "dim_asset": dim_asset, "dim_category": dim_category, "bridge_asset_category": bridge, "dim_day": dim_day,
        "fact_ohlcv": fact,
    }


def star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the crypto star, the fact partitioned by month; returns the fact."""
    out = output_dir(spark, "crypto_star_schema")
    star = model(stage(daily_bars(load(spark, base_dir)), out), prepared=True)
    write_tables(star, out, partition_by={"fact_ohlcv": ["month"]})
    return spark.read.parquet(f"{out}/fact_ohlcv").drop("month")


# ---------------------------------------------------------------- latest day


def _latest_day(bars: DataFrame):
    return scalar_row(bars, F.max("day").alias("d"))["d"]


def latest_with_change(bars: DataFrame) -> tuple[DataFrame, object]:
    """Bars of the latest day D with the close of D - 1 and the change in percent."""
    d = _latest_day(bars)
    today = bars.where(F.col("day") == F.lit(d))
    prev = bars.where(F.col("day") == F.date_sub(F.lit(d), 1)).select("coin_id", F.col("close").alias("prev_close"))
    j = today.join(prev, "coin_id", "left")
    change = F.when(F.col("prev_close") != 0, (F.col("close") / F.col("prev_close") - 1) * 100)
    return j.withColumn("change_pct", change), d


def market_overview(bars: DataFrame) -> DataFrame:
    j, d = latest_with_change(bars)
    r = j.agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"),
        F.sum(F.when(F.upper("symbol") == "BTC", F.col("market_cap"))).alias("_btc"),
        F.count_if(F.col("close") > F.col("prev_close")).alias("up_assets"),
    )
    return r.select(
        F.lit(d).cast("date").alias("day"), "assets", "total_market_cap", "total_volume",
        F.when(F.col("total_market_cap") != 0, F.coalesce(F.col("_btc"), F.lit(0.0)) / F.col("total_market_cap") * 100).alias("btc_dominance"),
        "up_assets", (F.col("up_assets") / F.col("assets") * 100).alias("up_pct"),
    )


def top_movers(bars: DataFrame, k: int = 10, min_cap: float = 1e6) -> DataFrame:
    j, _ = latest_with_change(bars)
    j = j.where(F.col("change_pct").isNotNull())
    big = j.where(F.col("market_cap") > min_cap)
    has_big = scalar_row(big, F.count(F.lit(1)).alias("n"))["n"] > 0
    pool = big if has_big else j
    longs = pool.select("coin_id", F.upper("symbol").alias("symbol"), "change_pct", "market_cap")
    gain = longs.orderBy(F.col("change_pct").desc(), F.col("coin_id")).limit(k).withColumn("list", F.lit("gainers"))
    lose = longs.orderBy(F.col("change_pct").asc(), F.col("coin_id")).limit(k).withColumn("list", F.lit("losers"))
    both = gain.unionByName(lose)
    w = Window.partitionBy("list").orderBy(
        F.when(F.col("list") == "gainers", -F.col("change_pct")).otherwise(F.col("change_pct")), F.col("coin_id")
    )
    return both.withColumn("rank", F.row_number().over(w).cast("int")).select("list", "rank", "coin_id", "symbol", "change_pct", "market_cap")


CHANGE_EDGES = (-100, -10, -5, 0, 5, 10, 100)
CHANGE_BANDS = ("<-10%", "-10% to -5%", "-5% to 0%", "0% to 5%", "5% to 10%", ">10%")


def change_bands(bars: DataFrame) -> DataFrame:
    """Coins per band of price change on the latest day; a change that can't be told counts as none."""
    j, _ = latest_with_change(bars)
    return band_counts(j, F.coalesce("change_pct", F.lit(0.0)), CHANGE_EDGES, CHANGE_BANDS, "coins")


def most_traded(bars: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coins with the highest volume on the latest day."""
    today = bars.where((F.col("day") == F.lit(_latest_day(bars))) & F.col("total_volume").isNotNull())
    return today.orderBy(F.desc("total_volume"), "coin_id").limit(k).select("coin_id", "total_volume")


def category_summary(bars: DataFrame) -> DataFrame:
    j, _ = latest_with_change(bars)
    cats = F.array_distinct(F.coalesce(F.col("categories"), F.array().cast("array<string>")))
    e = j.withColumn("category", F.explode(F.when(F.size(cats) > 0, cats).otherwise(F.array(F.lit("Uncategorized")))))
    return e.groupBy("category").agg(
        F.count(F.lit(1)).alias("coins"), F.sum("market_cap").alias("market_cap"), F.sum("total_volume").alias("volume"),
        F.avg("change_pct").alias("mean_change"),
    )


def market_cap_tier(cap: Column) -> Column:
    expr = F.when(cap.isNull(), "Unknown")
    for edge, name in TIERS:
        expr = expr.when(cap < edge, name)
    return expr.otherwise("Large")


def cap_tiers(bars: DataFrame) -> DataFrame:
    j, _ = latest_with_change(bars)
    return j.groupBy(market_cap_tier(F.col("market_cap")).alias("tier")).agg(
        F.count(F.lit(1)).alias("coins"), F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("market_cap"),
        F.sum("total_volume").alias("volume"), F.avg("change_pct").alias("mean_change"),
    )


def dominance_daily(bars: DataFrame) -> DataFrame:
    b = bars.where(F.col("market_cap") > 0)
    ok = order_key(b, [("market_cap", True), ("coin_id", False)])
    d = b.groupBy("day").agg(
        F.count(F.lit(1)).alias("coins"), F.sum("market_cap").alias("total_cap"),
        F.min_by(F.struct("coin_id", "market_cap"), ok).alias("_top"),
        F.sum(F.col("market_cap") * F.col("market_cap")).alias("_sq"),
    )
    return d.select(
        "day", "coins", "total_cap", F.col("_top.coin_id").alias("top_coin"),
        (F.col("_top.market_cap") / F.col("total_cap") * 100).alias("top_share"),
        (10000 * F.col("_sq") / (F.col("total_cap") * F.col("total_cap"))).alias("hhi"),
    )


def calendar_returns(bars: DataFrame) -> DataFrame:
    """Per coin and day, the return against the bar of the calendar day before (non-zero close)."""
    b = bars.where(F.col("close").isNotNull()).select("coin_id", "day", "close")
    prev = b.select("coin_id", F.date_add("day", 1).alias("day"), F.col("close").alias("prev_close")).where(F.col("prev_close") != 0)
    return b.join(prev, ["coin_id", "day"]).withColumn("ret", F.col("close") / F.col("prev_close") - 1)


def volatility_30d(bars: DataFrame, k: int = 50, window_days: int = 30) -> DataFrame:
    r = calendar_returns(bars)
    last = bars.where(F.col("close").isNotNull()).groupBy("coin_id").agg(F.max("day").alias("_last"))
    r = r.join(last, "coin_id").where((F.col("day") > F.date_sub("_last", window_days)) & (F.col("day") <= F.col("_last")))
    v = r.groupBy("coin_id").agg(F.count(F.lit(1)).alias("returns"), F.stddev_samp("ret").alias("volatility")).where(F.col("returns") >= 2)
    order = [F.col("volatility").desc(), F.col("coin_id").asc()]
    top = v.orderBy(*order).limit(k)
    # At most k rows: numbering them in one task is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "coin_id", "returns", "volatility")


def flatten_candles(docs: DataFrame, text_col: str = "value") -> DataFrame:
    """Candle documents {coin_id, ohlc: [[ms, open, high, low, close], ...]} as typed rows.

    Malformed documents parse to null and yield no rows; short arrays give nulls.
    """
    parsed = docs.select(F.from_json(F.col(text_col), "coin_id string, ohlc array<array<double>>").alias("d"))
    e = parsed.select(F.col("d.coin_id").alias("coin_id"), F.explode(F.col("d.ohlc")).alias("a"))

    def item(i: int) -> Column:
        return F.try_element_at(F.col("a"), F.lit(i))

    return e.select(
        "coin_id", F.timestamp_millis(item(1).cast("bigint")).alias("ts"), item(2).alias("open"), item(3).alias("high"),
        item(4).alias("low"), item(5).alias("close"),
    )


def _bars(spark, base_dir, *columns):
    """Daily bars with the close and those ``columns`` that a report names."""
    return daily_bars(load(spark, base_dir).select("coin_id", "ts_ms", "close", *columns))


def market_overview_job(spark, base_dir):
    """Latest-day market totals."""
    return market_overview(_bars(spark, base_dir, "symbol", "market_cap", "total_volume"))


def top_movers_job(spark, base_dir):
    """Top gainers and losers of the latest day."""
    return top_movers(_bars(spark, base_dir, "symbol", "market_cap"))


def category_summary_job(spark, base_dir):
    """Latest-day totals per category."""
    return category_summary(_bars(spark, base_dir, "categories", "market_cap", "total_volume"))


def cap_tiers_job(spark, base_dir):
    """Latest-day totals per market-cap tier."""
    return cap_tiers(_bars(spark, base_dir, "market_cap", "total_volume"))


def dominance_daily_job(spark, base_dir):
    """Daily market concentration."""
    return dominance_daily(_bars(spark, base_dir, "market_cap"))


def volatility_30d_job(spark, base_dir):
    """Fifty most volatile coins over 30 days."""
    return volatility_30d(_bars(spark, base_dir))


def top_by_market_cap(bars: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` coins with the largest market cap on the latest day (ties by coin id), ranked."""
    d = _latest_day(bars)
    today = bars.where((F.col("day") == F.lit(d)) & F.col("market_cap").isNotNull())
    order = [F.col("market_cap").desc(), F.col("coin_id").asc()]
    top = today.orderBy(*order).limit(k)
    # At most k rows: numbering them in one task is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "coin_id", F.upper("symbol").alias("symbol"),
        "name", "close", "market_cap", "total_volume",
    )


def top_by_market_cap_job(spark, base_dir):
    """Top 100 coins by market cap on the latest day."""
    return top_by_market_cap(_bars(spark, base_dir, "symbol", "name", "market_cap", "total_volume"))


def _venues(exchanges: DataFrame) -> DataFrame:
    """One row per trading venue."""
    return exchanges.groupBy("exchange_id").agg(*[F.max(c).alias(c) for c in ("name", "country", "trust_score", "trade_volume_24h_btc")])


def exchange_model(exchanges: DataFrame) -> dict[str, DataFrame]:
    """Venue dimension and the fact of their daily volume, with each venue's share of all volume in percent."""
    venues = _venues(exchanges).withColumn("exchange_key", exact_key(F.col("exchange_id")))
    total = scalar_row(venues, F.sum("trade_volume_24h_btc").alias("total"))["total"]
    share = F.col("trade_volume_24h_btc") / F.lit(total or None).cast("double") * 100
    return {
        "dim_exchange": venues.select("exchange_key", "exchange_id", "name", "country"),
        "fact_exchange_volume": venues.select("exchange_key", "exchange_id", "trust_score", "trade_volume_24h_btc", share.alias("volume_share_pct")),
    }


def exchange_star_job(spark, base_dir):
    """Write the venue dimension and volume fact; returns the fact."""
    configure(spark)
    out = output_dir(spark, "crypto_exchange_star")
    write_tables(exchange_model(read_any(spark, base_dir, "exchanges")), out)
    return spark.read.parquet(f"{out}/fact_exchange_volume")


def exchange_league(exchanges: DataFrame, top: int = 10) -> DataFrame:
    """Trading venues as ``report, rank, name, value``: the largest by volume, countries by venues, venues per trust score."""
    venues = _venues(exchanges)
    volume = venues.where(F.col("trade_volume_24h_btc").isNotNull()).select("name", F.col("trade_volume_24h_btc").alias("value"))
    country = venues.where(F.col("country").isNotNull()).groupBy(F.col("country").alias("name")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    trust = venues.groupBy(F.coalesce(F.col("trust_score").cast("string"), F.lit("unknown")).alias("name")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    order = Window.partitionBy("report").orderBy(F.desc("value"), "name")
    parts = [("volume", volume.orderBy(F.desc("value"), "name").limit(top)), ("country", country.orderBy(F.desc("value"), "name").limit(top)), ("trust_score", trust)]
    rows = [df.select(F.lit(report).alias("report"), "name", "value") for report, df in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).select("report", F.row_number().over(order).alias("rank"), "name", "value")


def exchange_league_job(spark, base_dir):
    """League table of trading venues."""
    configure(spark)
    return exchange_league(read_any(spark, base_dir, "exchanges"))


def change_bands_job(spark, base_dir):
    """Write the coins per band of daily change and the ten traded most; returns the bands."""
    out = output_dir(spark, "crypto_change_bands")
    bars = stage(_bars(spark, base_dir, "total_volume"), out)
    write_tables({"change_bands": change_bands(bars), "most_traded": most_traded(bars)}, out)
    return spark.read.parquet(f"{out}/change_bands")
