"""Flatten nested payload documents into typed rows with declared schemas.

Documents arrive as JSON text, one per row. They are parsed with
``from_json`` against a declared schema (maps for dynamic keys such as
concept names), exploded level by level, and cast. A document that is not a
JSON object parses to null: it yields no rows and is counted. What a feed is
asked for and does not repeat in its answer, such as the league or the game,
stands beside the document in columns that ``carry`` names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OBSERVATION = "struct<val: double, fy: int, fp: string, form: string, accn: string, filed: string, start: string, end: string>"
COMPANY_FACTS_SCHEMA = (
    f"cik string, entityName string, facts map<string, map<string, struct<units: map<string, array<{_OBSERVATION}>>>>>"
)


def company_fact_rows(docs: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per observation of company-facts documents (taxonomy -> concept -> unit -> observations)."""
    d = docs.where(F.json_object_keys(F.col(text_col)).isNotNull()).select(F.from_json(F.col(text_col), COMPANY_FACTS_SCHEMA).alias("d"))
    t = d.select("d.cik", "d.entityName", F.explode("d.facts").alias("taxonomy", "concepts"))
    c = t.select("cik", "entityName", "taxonomy", F.explode("concepts").alias("concept", "body"))
    u = c.select("cik", "entityName", "taxonomy", "concept", F.explode("body.units").alias("unit", "obs"))
    o = u.select("cik", "entityName", "taxonomy", "concept", "unit", F.explode("obs").alias("o"))
    return o.select(
        "cik", F.col("entityName").alias("entity_name"), "taxonomy", "concept", "unit",
        F.col("o.val").alias("value"), F.col("o.fy").alias("fiscal_year"), F.col("o.fp").alias("fiscal_period"),
        F.col("o.form").alias("form"), F.col("o.accn").alias("accession_number"), F.to_date("o.filed").alias("filed"),
        F.to_date("o.start").alias("start_date"), F.to_date("o.end").alias("end_date"),
    )


def malformed_count(docs: DataFrame, text_col: str = "value") -> DataFrame:
    """Documents that are not JSON objects, and all documents."""
    return docs.agg(
        F.count_if(F.json_object_keys(F.col(text_col)).isNull()).alias("malformed"), F.count(F.lit(1)).alias("documents")
    )


_COMPETITOR = "struct<homeAway: string, score: string, team: struct<id: string, displayName: string>>"
_SIDE_ODDS = "struct<moneyLine: int>"
SCOREBOARD_SCHEMA = (
    "events array<struct<id: string, date: string, status: struct<type: struct<name: string>>, "
    "competitions: array<struct<neutralSite: boolean, attendance: int, venue: struct<id: string, fullName: string>, "
    f"competitors: array<{_COMPETITOR}>, "
    f"odds: array<struct<spread: double, overUnder: double, homeTeamOdds: {_SIDE_ODDS}, awayTeamOdds: {_SIDE_ODDS}>>>>>>"
)


def scoreboard_games(docs: DataFrame, text_col: str = "value", final_only: bool = True, carry: Sequence[str] = ("league",)) -> DataFrame:
    """One row per game from scoreboard documents: first competition, home and away sides, first odds entry."""
    d = docs.where(F.json_object_keys(F.col(text_col)).isNotNull()).select(*carry, F.from_json(F.col(text_col), SCOREBOARD_SCHEMA).alias("d"))
    ev = d.select(*carry, F.explode("d.events").alias("e"))
    comp = F.try_element_at(F.col("e.competitions"), F.lit(1))
    ev = ev.select(*carry, "e", comp.alias("c"))

    def side(which: str):
        return F.try_element_at(F.filter(F.col("c.competitors"), lambda x: x["homeAway"] == which), F.lit(1))

    odds = F.try_element_at(F.col("c.odds"), F.lit(1))
    out = ev.select(
        F.col("e.id").alias("game_id"), *carry, F.col("e.date").alias("date"), F.col("e.status.type.name").alias("status"),
        side("home")["team"]["id"].alias("home_team_id"), side("home")["team"]["displayName"].alias("home_team_name"),
        side("away")["team"]["id"].alias("away_team_id"), side("away")["team"]["displayName"].alias("away_team_name"),
        F.col("c.venue.id").alias("venue_id"), F.col("c.venue.fullName").alias("venue_name"),
        side("home")["score"].try_cast("int").alias("home_score"), side("away")["score"].try_cast("int").alias("away_score"),
        F.col("c.attendance").alias("attendance"), F.col("c.neutralSite").alias("is_neutral_site"),
        odds["spread"].alias("spread"), odds["overUnder"].alias("over_under"),
        odds["homeTeamOdds"]["moneyLine"].alias("home_moneyline"), odds["awayTeamOdds"]["moneyLine"].alias("away_moneyline"),
    )
    return out.where(F.col("status") == "STATUS_FINAL") if final_only else out


# ---------------------------------------------------------------- more payload shapes


def zipped_rows(df: DataFrame, arrays: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows from parallel arrays: ``arrays`` maps output name -> array column; arrays are zipped by position."""
    z = F.arrays_zip(*[F.col(src).alias(name) for name, src in arrays.items()])
    return df.select(*keep, F.inline(z))


PRICE_CHART_SCHEMA = (
    "chart struct<result: array<struct<meta: struct<symbol: string>, timestamp: array<long>, "
    "indicators: struct<quote: array<struct<open: array<double>, high: array<double>, low: array<double>, close: array<double>, "
    "volume: array<long>>>, adjclose: array<struct<adjclose: array<double>>>>>>>"
)


def price_history(docs: DataFrame, text_col: str = "value") -> DataFrame:
    """Daily bars from chart documents: timestamps (epoch seconds) zipped with OHLCV and adjusted close;
    rows lacking either close are dropped."""
    d = docs.select(F.explode(F.from_json(F.col(text_col), PRICE_CHART_SCHEMA)["chart"]["result"]).alias("d"))
    q = F.try_element_at(F.col("d.indicators.quote"), F.lit(1))
    a = F.try_element_at(F.col("d.indicators.adjclose"), F.lit(1))
    rows = d.select(
        F.col("d.meta.symbol").alias("symbol"),
        F.arrays_zip(
            F.col("d.timestamp").alias("ts"), q["open"].alias("open"), q["high"].alias("high"), q["low"].alias("low"),
            q["close"].alias("close"), q["volume"].alias("volume"), a["adjclose"].alias("adj_close"),
        ).alias("z"),
    ).select("symbol", F.inline("z"))
    return rows.where(F.col("close").isNotNull() & F.col("adj_close").isNotNull()).select(
        "symbol", F.timestamp_seconds("ts").alias("ts"), "open", "high", "low", "close", "volume", "adj_close"
    )


def rate_table(docs: DataFrame, text_col: str = "value", source: str = "provider") -> DataFrame:
    """(base, quote, rate, source) rows from rate documents ``{base, rates: {code: rate}}``; codes upper-cased."""
    d = docs.select(F.from_json(F.col(text_col), "base string, rates map<string, double>").alias("d")).where(F.col("d").isNotNull())
    return d.select(F.upper("d.base").alias("base"), F.explode("d.rates").alias("quote", "rate")).select(
        "base", F.upper("quote").alias("quote"), "rate", F.lit(source).alias("source")
    ).where(F.col("rate").isNotNull())


# Standing statistics: output column -> stat names that carry it (first listed wins).
STANDING_STATS = {
    "wins": ("wins",), "losses": ("losses",), "ties": ("ties",), "win_percent": ("winPercent",),
    "points_for": ("pointsFor", "runsScored", "goalsFor"), "points_against": ("pointsAgainst", "runsAllowed", "goalsAgainst"),
    "point_differential": ("pointDifferential", "differential"), "games_behind": ("gamesBehind",),
    "playoff_seed": ("playoffSeed",), "games_played": ("gamesPlayed",),
}


def team_rows(docs: DataFrame, text_col: str = "value", carry: Sequence[str] = ("league",)) -> DataFrame:
    """One row per team of team-list documents, with the address of its first logo."""
    team = "struct<id: string, displayName: string, abbreviation: string, location: string, color: string, logos: array<struct<href: string>>>"
    schema = f"sports array<struct<leagues: array<struct<teams: array<struct<team: {team}>>>>>>"
    leagues = docs.select(*carry, F.explode(F.from_json(F.col(text_col), schema)["sports"]).alias("s")).select(*carry, F.explode("s.leagues").alias("l"))
    return leagues.select(*carry, F.explode("l.teams.team").alias("t")).select(
        *carry, F.col("t.id").alias("team_id"), F.col("t.displayName").alias("team_name"), F.col("t.abbreviation").alias("abbreviation"),
        F.col("t.location").alias("city"), F.col("t.color").alias("color"), F.try_element_at("t.logos", F.lit(1))["href"].alias("logo_url"),
    )


def standings_rows(docs: DataFrame, text_col: str = "value", carry: Sequence[str] = ("league",)) -> DataFrame:
    """One row per team and division with typed statistics looked up by name (with aliases) and the streak as text (``W3``)."""
    entry = "struct<team: struct<id: string, displayName: string>, stats: array<struct<name: string, value: double, displayValue: string>>>"
    schema = f"children array<struct<name: string, standings: struct<entries: array<{entry}>>>>"
    divisions = docs.select(*carry, F.explode(F.from_json(F.col(text_col), schema)["children"]).alias("c"))
    e = divisions.select(*carry, F.col("c.name").alias("division"), F.explode("c.standings.entries").alias("e"))

    def named(n: str, field: str = "value"):
        return F.try_element_at(F.filter("e.stats", lambda s: s["name"] == F.lit(n)), F.lit(1))[field]

    def stat(names):
        found = [named(n) for n in names]
        return F.coalesce(*found) if len(found) > 1 else found[0]

    cols = [stat(names).alias(out) for out, names in STANDING_STATS.items()]
    return e.select(
        *carry, "division", F.col("e.team.id").alias("team_id"), F.col("e.team.displayName").alias("team_name"), *cols,
        named("streak", "displayValue").alias("streak"),
    )


def parse_streak(text) -> tuple:
    """(kind, length) of a streak such as ``W3``: the first letter and the digits after it (0 if not digits)."""
    kind = F.substring(text, 1, 1)
    length = F.coalesce(F.substring(text, 2, F.length(text)).try_cast("int"), F.lit(0))
    return kind, length


def box_score_rows(docs: DataFrame, text_col: str = "value", carry: Sequence[str] = ("game_id",)) -> DataFrame:
    """One row per athlete and stat group: stat names zipped with the athlete's values."""
    athlete = (
        "struct<athlete: struct<id: string, displayName: string, position: struct<abbreviation: string>>, "
        "starter: boolean, stats: array<string>>"
    )
    schema = (
        "boxscore struct<players: array<struct<team: struct<id: string>, "
        f"statistics: array<struct<name: string, names: array<string>, athletes: array<{athlete}>>>>>>"
    )
    t = docs.select(*carry, F.explode(F.from_json(F.col(text_col), schema)["boxscore"]["players"]).alias("t"))
    g = t.select(*carry, F.col("t.team.id").alias("team_id"), F.explode("t.statistics").alias("g"))
    a = g.select(*carry, "team_id", F.col("g.name").alias("stat_group"), F.col("g.names").alias("names"), F.explode("g.athletes").alias("a"))
    return a.select(
        *carry, "team_id", "stat_group", F.col("a.athlete.id").alias("athlete_id"), F.col("a.athlete.displayName").alias("athlete_name"),
        F.col("a.athlete.position.abbreviation").alias("position"), F.coalesce("a.starter", F.lit(False)).alias("is_starter"),
        # Names pair with values by position; a short value list leaves the remaining names null.
        F.map_from_entries(
            F.arrays_zip(F.col("names").alias("k"), F.slice(F.col("a.stats"), 1, F.size("names")).alias("v"))
        ).alias("stats"),
    )


# Fields of award search results: output column -> name in the document and type.
AWARD_FIELDS = {
    "recipient_name": ("Recipient Name", "string"), "award_amount": ("Award Amount", "double"),
    "total_outlays": ("Total Outlays", "double"), "description": ("Description", "string"),
    "start_date": ("Start Date", "date"), "end_date": ("End Date", "date"),
    "awarding_agency": ("Awarding Agency", "string"), "awarding_sub_agency": ("Awarding Sub Agency", "string"),
    "funding_agency": ("Funding Agency", "string"), "award_type": ("Award Type", "string"),
    "place_city": ("Place of Performance City", "string"), "place_state": ("Place of Performance State", "string"),
    "place_zip": ("Place of Performance Zip", "string"), "naics_code": ("NAICS Code", "string"), "cfda_number": ("CFDA Number", "string"),
}


def award_rows(docs: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per award of search-result documents; values that do not fit their type become null."""
    r = docs.select(F.explode(F.from_json(F.col(text_col), "results array<map<string, string>>")["results"]).alias("r"))
    award_id = F.coalesce(F.nullif(F.col("r")["generated_internal_id"], F.lit("")), F.col("r")["Award ID"])
    return r.select(award_id.alias("award_id"), *[F.col("r")[name].try_cast(kind).alias(c) for c, (name, kind) in AWARD_FIELDS.items()])


def recent_filings(docs: DataFrame, text_col: str = "value", forms: tuple[str, ...] = ("10-K", "10-Q", "8-K")) -> DataFrame:
    """Company submissions documents: all filings of the parallel recent-filing arrays with one of the
    listed ``forms``; the CIK is zero-padded to 10 digits."""
    schema = (
        "cik string, name string, sic string, sicDescription string, "
        "filings struct<recent: struct<accessionNumber: array<string>, form: array<string>, filingDate: array<string>, reportDate: array<string>>>"
    )
    d = docs.select(F.from_json(F.col(text_col), schema).alias("d")).where(F.col("d").isNotNull())
    r = F.col("d.filings.recent")
    z = F.arrays_zip(r["accessionNumber"].alias("accession_number"), r["form"].alias("form"),
                     r["filingDate"].alias("filed"), r["reportDate"].alias("report_date"))
    rows = d.select(F.lpad(F.col("d.cik"), 10, "0").alias("cik"), F.col("d.name").alias("name"), F.col("d.sic").alias("sic"),
                    F.col("d.sicDescription").alias("industry"), F.inline(z))
    return rows.where(F.col("form").isin(*forms)).select(
        "cik", "name", "sic", "industry", "accession_number", "form", F.to_date("filed").alias("filed"), F.to_date("report_date").alias("report_date")
    )
