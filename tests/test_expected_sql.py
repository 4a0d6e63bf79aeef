"""Jobs against SQL of their expected results, on the regular tables and on the odd ones
(nulls, repeated rows, repeated keys)."""

import pytest

from starloom.plans import (
    awards, awards_sql, crypto, crypto_sql, filings, filings_sql, games, games_sql, grid, grid_sql, media, media_sql,
    prescriptions, risk, risk_sql, sports, vulns, vulns_sql,
)
from tests.conftest import check_against_sql


def test_recipient_state_mix_matches_sql(spark, sf_small):
    check_against_sql(spark, awards.recipient_state_mix_job, awards_sql.RECIPIENT_STATE_MIX, sf_small, ["awards"])


def test_forecast_bias_by_hour_matches_sql(spark, odd_dir):
    check_against_sql(spark, grid.forecast_bias_by_hour_job, grid_sql.FORECAST_BIAS_BY_HOUR, odd_dir, ["grid_readings"])


def test_ratio_trends_follow_period_kpis(spark, sf_small):
    k = {(r["cik"], r["fiscal_year"]): r for r in filings.period_kpis_job(spark, sf_small).where("fiscal_period = 'FY'").collect()}
    t = filings.annual_ratio_trends_job(spark, sf_small).collect()
    assert len(t) == len(k)
    by_cik = {}
    for (cik, y) in k:
        by_cik.setdefault(cik, []).append(y)
    for r in t:
        years = sorted(by_cik[r["cik"]])
        i = years.index(r["fiscal_year"])
        prev = k[(r["cik"], years[i - 1])]["roa"] if i > 0 else None
        cur = r["roa"]
        exp = None if prev is None or cur is None else cur - prev
        assert (r["roa_change"] is None and exp is None) or abs(r["roa_change"] - exp) < 1e-9


def test_views_match_sql(spark, sf_small):
    check_against_sql(spark, crypto.top_by_market_cap_job, crypto_sql.TOP_BY_MARKET_CAP, sf_small, ["coin_history"])
    check_against_sql(spark, media.prolific_actors_job, media_sql.PROLIFIC_ACTORS, sf_small, ["titles", "credits"])
    check_against_sql(spark, games.player_engagement_job, games_sql.PLAYER_ENGAGEMENT, sf_small, ["games"])


def test_company_kpi_view_keeps_kpi_rows(spark, sf_small):
    v = filings.company_kpi_view_job(spark, sf_small)
    k = filings.period_kpis_job(spark, sf_small)
    assert v.count() == k.count() and v.where("company_name IS NULL").count() == 0


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_risk_metrics_match_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    for job, sql in ((risk.arithmetic_job, risk_sql.ARITHMETIC), (risk.geometric_job, risk_sql.GEOMETRIC),
                     (risk.beta_job, risk_sql.ASSET_BETA), (risk.drawdown_periods_job, risk_sql.DRAWDOWN_PERIODS)):
        check_against_sql(spark, job, sql, folder, ["coin_history"], rel=1e-6)


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_enrichment_tags_and_rules_match_sql(spark, request, base):
    from starloom.plans import toolkit, toolkit_sql

    folder = request.getfixturevalue(base)
    check_against_sql(spark, vulns.enrichment_job, vulns_sql.ENRICHMENT, folder, ["cves", "cve_signals"])
    check_against_sql(spark, games.tag_bridge_job, games_sql.TAG_BRIDGE, folder, ["games"])
    check_against_sql(spark, toolkit.rule_set_job, toolkit_sql.PRESCRIPTION_RULE_SET, folder, ["prescriptions"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_filings_views_match_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    check_against_sql(spark, filings.annual_ratio_trends_job, filings_sql.RATIO_TRENDS, folder, ["filing_facts"])
    check_against_sql(spark, filings.company_kpi_view_job, filings_sql.COMPANY_KPIS, folder, ["filing_facts"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_release_dates_match_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    check_against_sql(spark, games.release_dates_job, games_sql.RELEASE_DATES, folder, ["games"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_star_facts_match_sql(spark, request, base):
    from starloom.plans import stars_sql

    folder = request.getfixturevalue(base)
    check_against_sql(spark, filings.star_schema_job, stars_sql.FILINGS_FACT, folder, ["filing_facts"])
    check_against_sql(spark, prescriptions.star_schema_job, stars_sql.PRESCRIPTIONS_FACT, folder, ["prescriptions"])
    check_against_sql(spark, grid.star_schema_job, stars_sql.GRID_FACT, folder, ["grid_readings"])
    check_against_sql(spark, sports.star_schema_job, stars_sql.SPORTS_FACT, folder, ["matches"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_more_star_outputs_match_sql(spark, request, base):
    from starloom.plans import stars_sql

    folder = request.getfixturevalue(base)
    check_against_sql(spark, games.star_schema_job, stars_sql.GAMES_FACT, folder, ["games"])
    check_against_sql(spark, crypto.star_schema_job, stars_sql.CRYPTO_FACT, folder, ["coin_history"])
    check_against_sql(spark, media.star_schema_job, stars_sql.MEDIA_TITLE_DIM, folder, ["titles"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_drift_gate_and_profile_match_sql(spark, request, base):
    from starloom.plans import awards, awards_sql, toolkit, toolkit_sql

    folder = request.getfixturevalue(base)
    check_against_sql(spark, awards.schema_drift_gate_job, awards_sql.SCHEMA_DRIFT_GATE, folder, ["awards"])
    check_against_sql(spark, toolkit.profile_job, toolkit_sql.AWARDS_PROFILE, folder, ["awards"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_template_gate_matches_sql(spark, request, base):
    from starloom.plans import toolkit, toolkit_sql

    folder = request.getfixturevalue(base)
    check_against_sql(spark, toolkit.template_job, toolkit_sql.TEMPLATE_GATE, folder, ["awards"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_filings_quality_gates_match_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    check_against_sql(spark, filings.quality_gates_job, filings_sql.QUALITY_GATES, folder, ["filing_facts"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_headline_summary_matches_sql(spark, request, base):
    from starloom.plans import headline, headline_sql

    folder = request.getfixturevalue(base)
    tables = ["awards", "prescriptions", "grid_readings", "games", "matches", "titles", "coin_history", "filing_facts", "cves", "cve_signals"]
    check_against_sql(spark, headline.headline_summary, headline_sql.HEADLINE_SUMMARY, folder, tables)


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_star_conventions_match_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    check_against_sql(spark, filings.star_conventions_job, filings_sql.STAR_CONVENTIONS, folder, ["filing_facts"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_drawdown_recovery_matches_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    check_against_sql(spark, risk.drawdown_recovery_job, risk_sql.DRAWDOWN_RECOVERY, folder, ["coin_history"])
