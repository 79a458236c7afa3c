"""Each job against its independent reference SQL, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from plenaria import jobs
from plenaria.plans import reference_sql as ref
from tests.compare import assert_same_bag

CASES = {
    "member_profile": (jobs.member_profile, ref.MEMBER_PROFILE),
    "member_crosswalk": (jobs.member_crosswalk, ref.MEMBER_CROSSWALK),
    "alignment_typed": (jobs.alignment_typed, ref.ALIGNMENT_TYPED),
    "member_dimension": (jobs.member_dimension, ref.MEMBER_PROFILE),
    "alignment_overall_fact": (jobs.alignment_overall_fact, ref.ALIGNMENT_OVERALL_FACT),
    "alignment_quarterly_fact": (jobs.alignment_quarterly_fact, ref.ALIGNMENT_QUARTERLY_FACT),
    "alignment_overall_mart": (jobs.alignment_overall_mart, ref.ALIGNMENT_OVERALL_MART),
    "alignment_quarterly_mart": (jobs.alignment_quarterly_mart, ref.ALIGNMENT_QUARTERLY_MART),
    "warehouse_build": (jobs.warehouse_build, ref.ALIGNMENT_QUARTERLY_MART),
    "warehouse_tests": (jobs.warehouse_tests, ref.WAREHOUSE_TESTS),
    "member_by_id": (jobs.member_by_id, ref.MEMBER_BY_ID),
    "member_duplicate_ids": (jobs.member_duplicate_ids, ref.MEMBER_DUPLICATE_IDS),
    "members_without_alignment": (jobs.members_without_alignment, ref.MEMBERS_WITHOUT_ALIGNMENT),
    "alignment_quarterly_latest": (jobs.alignment_quarterly_latest, ref.ALIGNMENT_QUARTERLY_LATEST),
    "alignment_overall_latest": (jobs.alignment_overall_latest, ref.ALIGNMENT_OVERALL_LATEST),
    "member_alignment_change": (jobs.member_alignment_change, ref.MEMBER_ALIGNMENT_CHANGE),
    "alignment_restatements": (jobs.alignment_restatements, ref.ALIGNMENT_RESTATEMENTS),
    "party_alignment_quarterly": (jobs.party_alignment_quarterly, ref.PARTY_ALIGNMENT_QUARTERLY),
    "party_alignment_overall": (jobs.party_alignment_overall, ref.PARTY_ALIGNMENT_OVERALL),
    "top_aligned_per_party": (jobs.top_aligned_per_party, ref.TOP_ALIGNED_PER_PARTY),
    "state_alignment_quarterly": (jobs.state_alignment_quarterly, ref.STATE_ALIGNMENT_QUARTERLY),
    "alignment_party_outliers": (jobs.alignment_party_outliers, ref.ALIGNMENT_PARTY_OUTLIERS),
    "member_alignment_trend": (jobs.member_alignment_trend, ref.MEMBER_ALIGNMENT_TREND),
    "party_cohesion_quarterly": (jobs.party_cohesion_quarterly, ref.PARTY_COHESION_QUARTERLY),
    "alignment_unmapped_ids": (jobs.alignment_unmapped_ids, ref.ALIGNMENT_UNMAPPED_IDS),
    "crosswalk_fanout": (jobs.crosswalk_fanout, ref.CROSSWALK_FANOUT),
    "crosswalk_key_check": (jobs.crosswalk_key_check, ref.CROSSWALK_KEY_CHECK),
    "alignment_load_summary": (jobs.alignment_load_summary, ref.ALIGNMENT_LOAD_SUMMARY),
    "member_csv_roundtrip": (jobs.member_csv_roundtrip, ref.MEMBER_CSV_ROUNDTRIP),
    "staged_file_keys": (jobs.staged_file_keys, ref.STAGED_FILE_KEYS),
    "landing_status_summary": (jobs.landing_status_summary, ref.LANDING_STATUS_SUMMARY),
    "member_landing_latest": (jobs.member_landing_latest, ref.MEMBER_LANDING_LATEST),
    "alignment_corrections": (jobs.alignment_corrections, ref.ALIGNMENT_CORRECTIONS),
    "member_report_cards": (jobs.member_report_cards, ref.MEMBER_REPORT_CARDS),
    "crosswalk_email_check": (jobs.crosswalk_email_check, ref.CROSSWALK_EMAIL_CHECK),
    "alignment_landing_latest": (jobs.alignment_landing_latest, ref.ALIGNMENT_LANDING_LATEST),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)
