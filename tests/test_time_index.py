"""The time index, lookups through it, and block-keyed range joins against plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from logslice.operators import slicing, time_index
from logslice.operators.extents import distinct_records
from logslice.operators.slicing import join_ranges, slice_log
from logslice.session import new_work_dir
from logslice.sources.logs import read_archive, write_log
from tests.helpers import at, make_log
from tests.test_plans import plan_text

FMT = {"time_format": "yyyy-MM-dd HH:mm:ss", "tz": "UTC"}


@pytest.fixture(scope="module")
def rows():
    """Made-up records with gaps, late timestamps and repeated rows; partition 1 starts high and ends early."""
    rng = random.Random(4)
    out = [("a", 0, o, o + rng.choice([0, 0, 0, -400, 90]), "x") for o in range(0, 9_000, 7)]
    out += [("a", 1, 2**33 + o, o // 10, "y") for o in range(3_000)]
    out += [("A", 0, o, 50, "z") for o in range(5)]
    return out + out[:200]


def summary(rows, block=1_000):
    blocks = {}
    for topic, partition, offset, second, _ in set(rows):
        blocks.setdefault((topic, partition, offset // block), []).append(second)
    return {k: (at(min(v)), at(max(v)), len(v)) for k, v in blocks.items()}


def test_an_index_updated_by_batches_equals_one_built_anew(spark, rows):
    archive, index = new_work_dir(spark, "test-archive"), new_work_dir(spark, "test-index")
    order = random.Random(1).sample(rows, len(rows))
    write_log(distinct_records(make_log(spark, order[:500])), archive)
    time_index.update_index(spark, archive, index)
    for batch in (order[400:900], order[900:], order[:50]):
        time_index.add_to_archive(spark, archive, index, make_log(spark, batch))
    got = time_index.read_index(spark, index).select("topic", "partition", "block", *(F.unix_micros(c) for c in ("min_timestamp", "max_timestamp")), "records").collect()
    want = {(*k, int(v[0].timestamp() * 1e6), int(v[1].timestamp() * 1e6), v[2]) for k, v in summary(rows).items()}
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("times", [{"start_time": "2024-01-01 00:20:00"}, {"end_time": "2024-01-01 01:00:00"}, {"start_time": "2024-01-01 00:05:00", "end_time": "2024-01-01 00:30:00"}, {"start_time": "2025-01-01 00:00:00"}, {"recent": 40}])
def test_slices_with_an_index_equal_those_without(spark, rows, times):
    log = make_log(spark, rows)
    index = time_index.time_index(log)
    times = times if "recent" in times else times | FMT
    want = slice_log(log, **times).select("topic", "partition", "offset").collect()
    got = slice_log(log, index=index, **times).select("topic", "partition", "offset").collect()
    assert sorted(got) == sorted(want) and want


def test_bounds_from_an_index_read_one_block_of_the_archive(spark, rows):
    archive = new_work_dir(spark, "test-archive")
    write_log(make_log(spark, rows).where("topic = 'a' and partition = 0"), archive)
    log = read_archive(spark, archive)
    bounds = time_index.indexed_bounds(log, time_index.time_index(log), {"first": int(at(4_100).timestamp() * 1e6)})
    filters = [line for line in plan_text(bounds).splitlines() if line.startswith("PushedFilters")]
    block = next(o // 1_000 * 1_000 for _, _, o, s, _ in sorted(r for r in rows if r[:2] == ("a", 0)) if s >= 4_100)
    assert any(f"GreaterThanOrEqual(offset,{block})" in f and f"LessThan(offset,{block + 1_000})" in f for f in filters)


@pytest.mark.parametrize("fanout", [4, 256])
def test_many_lookups_equal_a_search_through_all_records(spark, rows, fanout):
    rng = random.Random(2)
    asked = []
    for k in range(150):
        topic, partition, first = rng.choice([("a", 0, 0), ("a", 0, 0), ("a", 1, 2**33), ("A", 0, 0), ("none", 0, 0)])
        begin = first + rng.randrange(0, 9_000)
        asked.append((k, topic, partition, at(rng.randrange(-100, 9_500)), begin, begin + rng.randrange(0, 5_000)))
    asked.append((999, "a", 0, at(-500), 0, 10))
    lookups = spark.createDataFrame(asked, "lookup_id long, topic string, partition int, target_time timestamp, begin_offset long, end_offset long")
    want = {}
    for k, topic, partition, target, begin, end in asked:
        want[k] = min((o for t, p, o, s, _ in rows if (t, p) == (topic, partition) and begin <= o < end and at(s) >= target), default=None)
    got = {r["lookup_id"]: r["archive_offset"] for r in time_index.first_offsets(make_log(spark, rows), lookups, fanout).collect()}
    assert got == want and 20 < sum(v is None for v in want.values()) < 120


@pytest.mark.parametrize("limit", [200_000, 3])
def test_records_meet_the_ranges_of_their_block_only(spark, rows, monkeypatch, limit):
    monkeypatch.setattr(slicing, "MAX_BROADCAST_RANGES", limit)
    ranges = [("a", 0, 0, 0, 9_000), ("a", 0, 1, 100, 101), ("a", 0, 2, 699, 1_401), ("a", 0, 3, 5, 5), ("a", 1, 4, 2**33 + 10, 2**33 + 30), ("b", 0, 5, 0, 9)]
    table = spark.createDataFrame(ranges, "topic string, partition int, id int, from_offset long, until_offset long")
    joined = join_ranges(make_log(spark, rows), table, ["id"])
    want = sorted((o, k) for t, p, o, _, _ in rows for rt, rp, k, lo, hi in ranges if (t, p) == (rt, rp) and lo <= o < hi)
    assert sorted((r["offset"], r["id"]) for r in joined.collect()) == want
    keys = [line for line in plan_text(joined).splitlines() if line.startswith("Left keys") or line.startswith("Right keys")]
    assert any("_r_block" in k for k in keys)


def test_index_and_archive_without_copies_take_one_shuffle(spark):
    log = make_log(spark, [("t", p, o, o, "x") for p in range(2) for o in range(50)])
    assert len(re.findall(r"(?m)^\(\d+\) Exchange", plan_text(time_index.time_index(log)))) == 1
    path = new_work_dir(spark, "test-distinct")
    write_log(log.union(log), path, distinct=True)
    assert sorted(tuple(r) for r in read_archive(spark, path).select("partition", "offset").collect()) == [(p, o) for p in range(2) for o in range(50)]
