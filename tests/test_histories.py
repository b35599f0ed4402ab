"""Compacted archives, erased accounts, periods and visits over small made-up logs."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logslice.operators import history
from logslice.operators.compaction import compact_archive
from logslice.session import new_work_dir
from logslice.sources.logs import write_log
from tests.helpers import at, make_log


def test_compacted_files_are_full_and_do_not_overlap(spark):
    # Offsets with gaps, a partition smaller than a file, and repeated records.
    rows = [("t", 0, 3 * k + k // 50 * 200, k, str(k)) for k in range(437)] + [("t", 1, k, k, None) for k in range(7)] + [("u", 0, k, k, "x") for k in range(100)]
    source, target = new_work_dir(spark, "test-small"), new_work_dir(spark, "test-compacted")
    for k in range(9):
        write_log(make_log(spark, rows[k::9] + rows[:5]), source, cluster=False)
    found = compact_archive(spark, source, target, records=50).collect()
    assert sorted((r["topic"], r["partition"], r["offset"]) for r in found) == sorted(r[:3] for r in rows)
    files = defaultdict(list)
    for r in found:
        files[r["topic"], r["partition"], r["file"]].append(r["offset"])
    for part, n in {("t", 0): 437, ("t", 1): 7, ("u", 0): 100}.items():
        own = sorted((min(o), max(o), len(o)) for f, o in files.items() if f[:2] == part)
        assert [f[2] for f in own] == [50] * (n // 50) + [n % 50] * (n % 50 > 0)
        assert all(a[1] < b[0] for a, b in zip(own, own[1:], strict=False))


@pytest.mark.parametrize("stretch", [1, 10, 100_000])
def test_periods_and_visits_do_not_depend_on_stretches(spark, monkeypatch, stretch):
    monkeypatch.setattr(history, "STRETCH", stretch)
    changes = [(1, 0, 5), (2, 7, 5), (3, 7, 6), (4, 20, None), (5, 31, None), (6, 40, 6), (7, 3, 4), (8, 3, 5), (9, 50, 6)]
    table = spark.createDataFrame([("a", o, at(t), q) for o, t, q in changes], "item string, offset long, timestamp timestamp, qty long")
    got = [tuple(r) for r in history.periods(table, ["item"], ["qty"]).select(F.unix_seconds("valid_from") - 1704067200, F.unix_seconds("valid_to") - 1704067200, "qty").collect()]
    assert sorted(got) == [(0, 7, 5), (7, 20, 6), (40, None, 6)]

    def events(times):
        return spark.createDataFrame([(b"k", at(t), 0, k, f"p{k}") for k, t in enumerate(times)], "key binary, timestamp timestamp, partition int, offset long, page string")

    found = history.visits(events([0, 30, 60, 91, 91, 500]), events([0, 59, 90, 90.5, 121, 121.5, 530, 531]).drop("page"), "page", seconds=30)
    got = [tuple(r) for r in found.select(F.unix_seconds("started") - 1704067200, F.unix_seconds("ended") - 1704067200, "events", "first", "last", "outcomes").collect()]
    assert sorted(got) == [(0, 60, 3, "p0", "p2", 3), (91, 91, 2, "p3", "p4", 1), (500, 500, 1, "p5", "p5", 1)]
