"""The five read scenarios of the original data source: task counts and rows."""

import pytest

from logslice.operators.chunks import rebalance
from logslice.operators.slicing import slice_ranges
from tests.helpers import parity_log, values

FMT = "yyyyMMdd HHmmss S"
T1, T2, T3 = "20240101 000003 0", "20240101 000006 0", "20240101 000007 0"


@pytest.mark.parametrize(
    "batches,factor,bounds,tasks,expected",
    [
        ("a", 2, {}, 5, [str(i) for i in range(21)]),
        ("a", 3, {}, 9, [str(i) for i in range(21)]),
        ("ab", 2, {"start_time": T1}, 4, ["21", "22", "23", "24"]),
        ("abc", 2, {"start_time": T1, "end_time": T2}, 5, ["21", "22", "23", "24", "25"]),
        ("abcd", 2, {"start_time": T1, "end_time": T3}, 5, ["21", "22", "23", "24", "25"]),
    ],
)
def test_chunked_read_matches_task_and_row_counts(spark, batches, factor, bounds, tasks, expected):
    log = parity_log(spark, batches)
    ranges = slice_ranges(log, time_format=FMT, tz="UTC", **bounds)
    out = rebalance(log, ranges, factor=factor)
    assert out.rdd.getNumPartitions() == tasks
    assert values(out) == sorted(expected)
    per_task = out.rdd.mapPartitions(lambda it: [len({(r["partition"], r["chunk"]) for r in it})]).collect()
    assert all(n == 1 for n in per_task)
