import datetime as dt
import os
import tempfile

from kpiloom.sources.tables import SCHEMAS
from kpiloom.streaming import counts


def _rows(ids_days):
    cols = [f.name for f in SCHEMAS["distributions"].fields]
    out = []
    for did, sender, day, loaded in ids_days:
        rec = dict(distribution_id=did, sender_id=sender, candidate_id=1, job_id=1,
                   created_at=dt.datetime(2026, 1, day, 10), medium="mail", loaded_at=loaded)
        out.append(tuple(rec.get(c) for c in cols))
    return out


def test_restarted_stream_counts_each_id_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    first = _rows([(1, 7, 1, dt.datetime(2026, 1, 1)), (2, 7, 1, dt.datetime(2026, 1, 1)),
                   (2, 7, 1, dt.datetime(2026, 1, 1)), (3, 8, 2, dt.datetime(2026, 1, 2))])
    # second arrival: a copy of id 1 months later and a late row for 1 January
    second = _rows([(1, 7, 1, dt.datetime(2026, 4, 1)), (4, 7, 1, dt.datetime(2026, 4, 1)),
                    (5, None, 3, dt.datetime(2026, 4, 1))])
    spark.createDataFrame(first, SCHEMAS["distributions"]).write.parquet(f"{landing}/a")
    ckpt, log = os.path.join(work, "ckpt"), os.path.join(work, "log")
    got = counts.run_distribution_counts(spark, f"{landing}/*", ckpt, log)
    assert sorted(tuple(r) for r in got.collect()) == [(7, dt.date(2026, 1, 1), 2), (8, dt.date(2026, 1, 2), 1)]
    spark.createDataFrame(second, SCHEMAS["distributions"]).write.parquet(f"{landing}/b")
    got = counts.run_distribution_counts(spark, f"{landing}/*", ckpt, log)
    assert sorted(tuple(r) for r in got.collect()) == [(7, dt.date(2026, 1, 1), 3), (8, dt.date(2026, 1, 2), 1)]
    # a restart with nothing new changes nothing
    got = counts.run_distribution_counts(spark, f"{landing}/*", ckpt, log)
    assert sorted(tuple(r) for r in got.collect()) == [(7, dt.date(2026, 1, 1), 3), (8, dt.date(2026, 1, 2), 1)]
