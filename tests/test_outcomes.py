import datetime as dt

import pytest

from kpiloom.plans import outcomes
from tests.given import Given


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def matching(matching_id, when, candidate=1, company=1, matcher=9):
    return dict(matching_id=matching_id, requested_at=when, candidate_id=candidate, company_id=company, matcher_id=matcher)


def setting(setting_id, when, candidate=1, company=1, **more):
    return dict(setting_id=setting_id, set_at=when, candidate_id=candidate, company_id=company, valid=1) | more


@pytest.mark.parametrize("settings,credited", [
    ([setting(1, at(5, 10))], {4}),  # requested later on the same day; of two at one time the greater id
    ([setting(1, at(5, 10)), setting(2, at(5, 1)), setting(3, at(6))], {4}),  # one matching, several settings
    ([setting(1, at(5)), setting(2, at(20)), setting(2, at(20))], {4, 5}),
    ([setting(1, at(1))], set()),  # none requested yet
    ([setting(1, at(9), company=2), setting(2, at(9), candidate=None)], {6}),
    ([setting(1, at(9), valid=0), setting(2, at(9), employment="part_time")], set()),
])
def test_settings_are_credited_to_the_latest_matching_before(spark, settings, credited):
    matchings = [matching(1, at(2)), matching(2, at(4)), matching(3, at(5, 18)), matching(4, at(5, 18)),
                 matching(5, at(10)), matching(6, at(2), company=2), matching(7, at(2), candidate=None), matching(1, at(2))]
    tables = Given(spark, matchings=matchings, settings=settings)
    assert {row[0] for row in outcomes.credited_matchings(tables.matchings, tables.settings).collect()} == credited
    row = outcomes.matching_outcomes_of(tables).first()
    assert (row.matcher_id, row.fiscal_quarter, row.matchings, row.with_setting) == (9, "FY2026-Q2", 7, len(credited))


def test_cohorts_count_stages_from_the_day_of_the_first_interview(spark):
    interviews = [dict(interview_id=i, candidate_id=i % 3, held_at=at(5 + i, 12), channel=channel)
                  for i, channel in enumerate([" Other", "career_site", None, "career_site"])]
    tables = Given(
        spark, interviews=interviews + [dict(interview_id=9, candidate_id=5, held_at=at(1), kind=0)],
        matchings=[matching(1, at(5, 1), 0), matching(2, at(5), 1)],
        proposals=[dict(proposal_id=1, matching_id=1, client_status="sent", client_status_at=at(5), updated_at=at(5)),
                   dict(proposal_id=2, matching_id=2, client_status="sent", client_status_at=at(7), updated_at=at(7)),
                   dict(proposal_id=2, matching_id=2, updated_at=at(8))],
        settings=[setting(1, at(4), 0), setting(2, at(5, 1), 0), setting(3, at(9), 0), setting(4, at(9), 1)],
        deals=[dict(deal_id=1, candidate_id=2, closed_on=dt.date(2026, 3, 7), hands=1)])
    rows = {(row.fiscal_quarter, row.block): tuple(row)[2:] for row in outcomes.interview_cohort_outcomes_of(tables).collect()}
    assert len(rows) == 5 * 7
    assert rows["FY2026-Q2", "total"] == (3, 1, 1, 2, 1, pytest.approx(2 / 3), pytest.approx(1 / 3), 1.5)
    assert rows["FY2026-Q2", "other"] == (1, 1, 1, 1, 0, 1.0, 0.0, 0.0)
    assert rows["FY2026-Q3", "total"] == (0, 0, 0, 0, 0, None, None, None)


def test_recontact_starts_at_six_months(spark):
    def held(i, when, **more):
        return dict(interview_id=i, candidate_id=i, held_at=when, interviewer_id=i, channel=" HR_referral ") | more

    border = dt.datetime(2026, 6, 15, 23, 59)
    tables = Given(
        spark,
        interviews=[held(1, border), held(2, border + dt.timedelta(minutes=1)), held(3, border), held(4, border), held(5, border),
                    held(6, border, candidate_id=1), held(7, dt.datetime(2026, 12, 16), candidate_id=1)],
        matchings=[matching(1, dt.datetime(2026, 12, 15, 9), 3), matching(2, dt.datetime(2026, 12, 16), 1)],
        settings=[setting(1, dt.datetime(2026, 7, 1), 4, valid=0)],
        deals=[dict(deal_id=1, candidate_id=5, closed_on=dt.date(2026, 1, 1), hands=0)])
    day = border.date()
    assert [tuple(row) for row in outcomes.recontact_candidates_of(tables).collect()] == [(1, day, day, 6, "hr_referral")]
