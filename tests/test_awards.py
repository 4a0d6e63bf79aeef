"""Awards jobs against SQL of their expected results, on the regular and the odd tables."""

import pytest

from starloom.plans import awards, awards_sql
from tests.conftest import check_against_sql

CASES = [
    (awards.spend_trends_job, awards_sql.SPEND_TRENDS),
    (awards.vendor_concentration_job, awards_sql.VENDOR_CONCENTRATION),
    (awards.quarter_change_job, awards_sql.QUARTER_CHANGE),
    (awards.vendor_movers_job, awards_sql.VENDOR_MOVERS),
    (awards.summary_stats_job, awards_sql.SUMMARY_STATS),
    (awards.agency_year_growth_job, awards_sql.AGENCY_YEAR_GROWTH),
    (awards.recipient_rankings_job, awards_sql.RECIPIENT_RANKINGS),
    (awards.state_distribution_job, awards_sql.STATE_DISTRIBUTION),
    (awards.type_mix_job, awards_sql.TYPE_MIX),
    (awards.industry_mix_job, awards_sql.INDUSTRY_MIX),
    (awards.freshness_gate_job, awards_sql.FRESHNESS_GATE),
    (awards.value_sanity_gate_job, awards_sql.VALUE_SANITY_GATE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_awards_match_sql(spark, sf_small, job, sql):
    check_against_sql(spark, job, sql, sf_small, ["awards"])


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_awards_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    check_against_sql(spark, job, sql, odd_dir, ["awards"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_star_schema_fact_matches_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    check_against_sql(spark, awards.star_schema_job, awards_sql.STAR_SCHEMA_FACT, folder, ["awards"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_gated_run_matches_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    check_against_sql(spark, awards.gated_run_job, awards_sql.GATED_RUN, folder, ["awards"])


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_agency_vendor_concentration_matches_sql(spark, request, base):
    folder = request.getfixturevalue(base)
    check_against_sql(spark, awards.agency_vendor_concentration_job, awards_sql.AGENCY_VENDOR_CONCENTRATION, folder, ["awards"])
