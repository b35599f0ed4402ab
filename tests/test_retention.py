"""Retention audit on a small catalogue and log built here, checked against a brute-force count."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logslice.operators.audit import retention_audit
from tests.helpers import BASE, at, make_log

DAY_MS = 86_400_000


def _catalog(spark):
    rows = [
        ("a", "delete", 2 * DAY_MS, BASE - dt.timedelta(days=30)),
        ("b", "compact, delete", DAY_MS, BASE - dt.timedelta(days=30)),
        ("c", "compact", 5 * DAY_MS, BASE - dt.timedelta(days=30)),
        ("d", None, DAY_MS, BASE - dt.timedelta(days=30)),
        ("e", "delete", None, BASE - dt.timedelta(days=30)),
        ("f", "delete", DAY_MS, BASE + dt.timedelta(days=9)),
        ("empty", "delete", DAY_MS, BASE - dt.timedelta(days=30)),
    ]
    return spark.createDataFrame(rows, "topic string, cleanup_policy string, retention_ms bigint, created_at timestamp")


def test_retention_audit_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for topic in "abcdefg":
        for off in range(rng.randint(5, 40)):
            rows.append((topic, 0, off, rng.randint(0, 5 * 86_400), "x"))
            if rng.random() < 0.15:
                rows.append(rows[-1])
    log = make_log(spark, rows)
    # A record without a time: counted, but never old.
    untimed = make_log(spark, [("a", 1, 0, 0, "y")]).withColumn("timestampType", F.lit(-1))
    as_of = at(5 * 86_400)
    as_of_micros = int((as_of - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)).total_seconds() * 1_000_000)
    got = {r["topic"]: r for r in retention_audit(log.unionByName(untimed), _catalog(spark), as_of_micros).collect()}

    assert set(got) == {"a", "b", "c", "d", "e", "f", "empty"}
    policies = {"a": 2 * DAY_MS, "b": DAY_MS, "f": DAY_MS, "empty": DAY_MS}
    unique = {(t, p, o): s for t, p, o, s, _ in rows}
    for topic in "abcdef":
        times = [s for (t, _, _), s in unique.items() if t == topic]
        row = got[topic]
        assert row["records"] == len(times) + (1 if topic == "a" else 0)
        assert row["oldest_timestamp"].replace(tzinfo=dt.UTC) == at(min(times))
        if topic in policies:
            cut = as_of - dt.timedelta(milliseconds=policies[topic])
            assert row["retention_cutoff"].replace(tzinfo=dt.UTC) == cut
            assert row["past_retention"] == sum(1 for s in times if at(s) < cut)
            created_before = topic != "f"
            assert row["short_of_retention"] == (created_before and at(min(times)) > cut)
        else:
            assert row["retention_cutoff"] is None and row["past_retention"] is None
            assert row["short_of_retention"] is None
    assert got["empty"]["records"] == 0 and got["empty"]["past_retention"] == 0
    assert got["empty"]["oldest_timestamp"] is None
