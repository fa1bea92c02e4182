import datetime as dt
from kpiloom.sources.tables import SCHEMAS


def _frame(spark, table, rows):
    cols = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def test_derive_repeat_uses_the_time_of_day(spark):
    from kpiloom.plans import funnel
    t0 = dt.datetime(2026, 1, 10, 15, 0)
    rows = [dict(interview_id=1, candidate_id=9, interviewer_id=1, held_at=t0, kind=None),
            dict(interview_id=2, candidate_id=9, interviewer_id=1, held_at=dt.datetime(2026, 7, 10, 10, 0), kind=None),
            dict(interview_id=3, candidate_id=9, interviewer_id=1, held_at=dt.datetime(2026, 7, 10, 15, 0), kind=None),
            dict(interview_id=4, candidate_id=9, interviewer_id=None, held_at=dt.datetime(2026, 2, 1), kind=None),
            dict(interview_id=5, candidate_id=9, interviewer_id=1, held_at=dt.datetime(2026, 2, 1), kind=2),
            dict(interview_id=6, candidate_id=8, interviewer_id=None, held_at=t0, kind=0),
            dict(interview_id=7, candidate_id=8, interviewer_id=None, held_at=dt.datetime(2026, 1, 11), kind=None)]
    got = {r.interview_id: (r.first_interview_id, r.derived)
           for r in funnel.derive_repeat_of(_frame(spark, "interviews", rows)).collect()}
    assert got == {1: (1, "new"), 2: (1, "follow_up"), 3: (1, "repeat"), 4: (1, "repeat"), 5: (1, "repeat"),
                   6: (6, "new"), 7: (6, "follow_up")}
