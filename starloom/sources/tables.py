"""Declared schemas of the raw inputs and a reader that enforces them.

Every job reads its input with a declared ``StructType``. A column that a source
may leave out reads as nulls; any other that is missing stops the job. Only the
listed columns reach the scan (``ReadSchema`` in the plan), so later projections
prune further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


SCHEMAS: dict[str, str] = {
    "filing_facts": (
        "cik string, entity_name string, taxonomy string, concept string, unit string, value double, "
        "fiscal_year int, fiscal_period string, form string, accession_number string, filed date, "
        "start_date date, end_date date"
    ),
    "awards": (
        "award_id string, generated_internal_id string, recipient_name string, recipient_uei string, "
        "awarding_agency string, awarding_sub_agency string, award_type string, place_state string, "
        "place_city string, place_zip string, naics_code string, cfda_number string, description string, "
        "award_amount double, total_outlays double, start_date date, end_date date, last_modified timestamp"
    ),
    "prescriptions": (
        "npi string, provider_last_name string, provider_first_name string, city string, state string, "
        "specialty string, brand_name string, generic_name string, total_claims bigint, "
        "total_30day_fills double, total_day_supply bigint, total_drug_cost double, "
        "total_beneficiaries bigint, year int"
    ),
    "grid_readings": (
        "respondent string, respondent_name string, region string, period timestamp, data_type string, "
        "fueltype string, value double, value_units string"
    ),
    "games": (
        "appid bigint, snapshot_date date, name string, type string, developers array<string>, "
        "publishers array<string>, genres array<string>, "
        "platforms struct<windows: boolean, mac: boolean, linux: boolean>, release_date string, "
        "is_free boolean, price_cents bigint, owners string, metacritic_score bigint, "
        "players_2weeks bigint, average_forever bigint, median_forever bigint, ccu bigint, "
        "positive bigint, negative bigint, tags string"
    ),
    "matches": (
        "game_id string, league string, date string, status string, home_team_id string, "
        "home_team_name string, away_team_id string, away_team_name string, venue_id string, "
        "venue_name string, home_score int, away_score int, attendance int, is_neutral_site boolean, "
        "spread double, over_under double, home_moneyline int, away_moneyline int"
    ),
    "titles": (
        "tconst string, title_type string, primary_title string, original_title string, is_adult string, "
        "start_year string, end_year string, runtime_minutes string, genres string, "
        "average_rating double, num_votes bigint"
    ),
    "credits": (
        "tconst string, ordering int, nconst string, category string, job string, characters string, "
        "primary_name string, birth_year string"
    ),
    "coin_history": (
        "coin_id string, symbol string, name string, platform string, categories array<string>, "
        "ts_ms bigint, open double, high double, low double, close double, market_cap double, "
        "total_volume double"
    ),
    "cves": (
        "cve_id string, published timestamp, last_modified timestamp, vuln_status string, payload string"
    ),
    "cve_signals": (
        "cve_id string, feed string, date_added date, vendor_project string, product string, "
        "epss double, percentile double, scored_on date"
    ),
    "service_events": (
        "event_id bigint, ts timestamp, received_at timestamp, kind string, endpoint string, status int, "
        "duration_ms double, job_id string, job_event string, error_type string, actor string, "
        "action string"
    ),
}


#: Columns that a delivery may lack.
OPTIONAL: dict[str, set[str]] = {
    "awards": {"generated_internal_id", "recipient_uei", "place_city", "place_zip", "cfda_number", "total_outlays", "end_date"},
    "prescriptions": {"provider_first_name", "brand_name"},
    "matches": {"venue_id", "attendance", "spread", "over_under", "home_moneyline", "away_moneyline"},
    "games": {"metacritic_score", "players_2weeks", "average_forever", "median_forever", "ccu"},
    "coin_history": {"platform"},
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of raw input ``name``."""
    return T.StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw input ``name`` from ``base_dir`` with its declared schema; a missing required column is an error."""
    schema, path = schema_of(name), table_path(base_dir, name)
    missing = set(schema.names) - set(spark.read.parquet(path).columns) - OPTIONAL.get(name, set())
    if missing:
        raise ValueError(f"{name} lacks the required columns {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def read_any(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table that has no declared schema here (schema from the file footer)."""
    return spark.read.parquet(table_path(base_dir, name))
