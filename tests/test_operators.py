"""Operators checked against brute-force versions on small tables built here."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logslice.functions.offsets_json import explode_offsets, offsets_map
from logslice.operators import bookmarks as bm
from logslice.operators import checks, requests
from logslice.operators.chunks import split_ranges
from logslice.operators.slicing import ranges_frame
from logslice.schema import OFFSETS_SCHEMA
from tests.helpers import make_log
from tests.test_plans import plan_text


def _random_log(spark, seed):
    rng = random.Random(seed)
    rows = []
    for part in range(3):
        off = rng.randint(0, 20)
        for _ in range(rng.randint(1, 60)):
            off += rng.choice([1, 1, 1, 2, 5])
            sec = off * 10 - rng.choice([0, 0, 0, 0, 35, 400])
            rows.append(("t", part, off, sec, "x"))
            if rng.random() < 0.1:
                rows.append(("t", part, off, sec, "x"))
    return make_log(spark, rows), rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_offset_gaps_across_blocks_match_brute_force(spark, seed):
    log, rows = _random_log(spark, seed)
    got = sorted(tuple(r) for r in checks.offset_gaps(log, block=4).collect())
    want = []
    for part in range(3):
        offs = sorted({o for _, p, o, _, _ in rows if p == part})
        want += [("t", part, a + 1, b) for a, b in zip(offs, offs[1:], strict=False) if b - a > 1]
    assert got == sorted(want)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_late_records_across_blocks_match_brute_force(spark, seed):
    log, rows = _random_log(spark, seed)
    got = sorted((r["partition"], r["offset"], r["lag_ms"]) for r in checks.late_records(log, block=4).collect())
    want = []
    for part in range(3):
        recs = sorted({(o, s) for _, p, o, s, _ in rows if p == part})
        best = None
        for o, s in recs:
            if best is not None and s < best:
                want.append((part, o, (best - s) * 1000))
            best = s if best is None else max(best, s)
    assert got == sorted(want)


@pytest.mark.parametrize("seed", [7, 8])
def test_count_at_or_after_matches_brute_force(spark, seed):
    log, rows = _random_log(spark, seed)
    rng = random.Random(seed)
    queries = [(i, "t", rng.randint(0, 2), rng.randint(-3, 200)) for i in range(40)]
    qdf = spark.createDataFrame(queries, "qid int, topic string, partition int, pos bigint")
    offs = log.select("topic", "partition", "offset").distinct()
    got = {r["qid"]: r["count"] for r in bm.count_at_or_after(offs, qdf, ["qid"], block=8).collect()}
    for qid, _, part, pos in queries:
        want = len({o for _, p, o, _, _ in rows if p == part and o >= pos})
        assert got.get(qid, 0) == want, (qid, part, pos)


@settings(max_examples=25, deadline=None)
@given(
    ranges=st.lists(st.tuples(st.integers(0, 2**40), st.integers(0, 5000)), min_size=1, max_size=5),
    factor=st.one_of(st.none(), st.integers(1, 7)),
    size=st.integers(1, 900),
)
def test_chunks_tile_their_range(spark, ranges, factor, size):
    rows = [("t", i, start, start + n) for i, (start, n) in enumerate(ranges)]
    chunks = split_ranges(ranges_frame(spark, rows), factor=factor, max_size=None if factor else size).collect()
    for t, part, start, until in rows:
        mine = sorted((c["chunk"], c["from_offset"], c["until_offset"]) for c in chunks if c["partition"] == part)
        n = until - start
        if factor:
            step = n // factor
            expected = 1 if step == 0 else -(-n // step)
        else:
            expected = -(-n // size)
        assert len(mine) == expected
        assert [c[0] for c in mine] == list(range(expected))
        if mine:
            assert mine[0][1] == start and mine[-1][2] == until
            assert all(a[2] == b[1] for a, b in zip(mine, mine[1:], strict=False))


def test_ten_offsets_at_factor_three_give_four_chunks(spark):
    chunks = split_ranges(ranges_frame(spark, [("t", 0, 0, 10)]), factor=3).orderBy("chunk").collect()
    assert [(c["from_offset"], c["until_offset"]) for c in chunks] == [(0, 3), (3, 6), (6, 9), (9, 10)]


def test_empty_range_gives_one_chunk_by_factor_and_none_by_size(spark):
    r = ranges_frame(spark, [("t", 0, 5, 5)])
    assert split_ranges(r, factor=2).count() == 1
    assert split_ranges(r, max_size=10).count() == 0
    assert split_ranges(r, factor=2, max_size=1).count() == 1


@pytest.mark.parametrize("bad", [{"factor": 0}, {"max_size": -5}, {"factor": 1.5}, {}])
def test_chunk_options_are_checked(spark, bad):
    with pytest.raises(ValueError):
        split_ranges(ranges_frame(spark, [("t", 0, 0, 10)]), **bad)


def test_bookmark_round_trip(spark):
    rows = [("b", 2, 7), ("a", 10, 1), ("a", 2, -1), ("é", 0, 2**40)]
    df = spark.createDataFrame(rows, OFFSETS_SCHEMA).withColumn("g", F.lit(1))
    text = bm.to_bookmarks(df, ["g"]).collect()[0]["offsets"]
    assert text == '{"a":{"2":-1,"10":1},"b":{"2":7},"é":{"0":1099511627776}}'
    back = explode_offsets(spark.createDataFrame([(text,)], "o string").withColumn("_m", offsets_map("o")), "_m", [])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_usable_bookmark_rules(spark):
    # Made-up saved offsets, some of them deliberately broken.
    texts = [
        '{"a":{"0":5}}',
        '  {"a":{"0":5, "1": -1}}\n',
        '{"a":{"0":5.5}}',
        '{"a":{"x":5}}',
        '{"a":{"0":"5"}}',
        '{"a":{"0":5}',
        "[1]",
        "{}",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "o string")
    usable = [r["m"] is not None for r in df.select(offsets_map("o").alias("m")).collect()]
    assert usable == [True, True, False, False, False, False, False, True, False]


def test_data_loss_pieces(spark):
    ext = spark.createDataFrame([("t", 0, 10, 20), ("t", 1, 0, 5)], "topic string, partition int, begin_offset bigint, end_offset bigint")
    req = ranges_frame(spark, [("t", 0, 5, 25), ("t", 1, 0, 5), ("t", 2, 3, 9)])
    got = sorted(tuple(r) for r in checks.data_loss(ext, req).collect())
    assert got == [("t", 0, "head", 5, 10), ("t", 0, "tail", 20, 25), ("t", 2, "all", 3, 9)]


def test_oversized_partition_numbers_do_not_fail_a_job(spark):
    # Made-up saved offsets naming a partition number too large for an int.
    df = spark.createDataFrame([(1, '{"a":{"99999999999":5,"0":1}}')], "id long, o string")
    rows = explode_offsets(df.withColumn("_m", offsets_map("o")), "_m", ["id"]).collect()
    assert {(r["partition"], r["offset"]) for r in rows} == {(None, 5), (0, 1)}


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_bounds_at_times_match_brute_force(spark, seed):
    log, rows = _random_log(spark, seed)
    # One record without a timestamp: it counts for the extents but for no time.
    untimed = spark.createDataFrame([(None, None, "t", 1, 10_000, None, 0, None)], log.schema)
    log = log.unionByName(untimed)
    rng = random.Random(seed)
    secs = sorted({rng.randint(-50, 700) for _ in range(rng.randint(0, 12))} | {rows[0][3]})
    base = log.where(F.col("offset") == rows[0][2]).select(F.unix_micros("timestamp")).first()[0] - rows[0][3] * 10**6
    times = [base + s * 10**6 for s in secs]
    extents, firsts = requests.bounds_at_times(log, times)
    got_ext = sorted(tuple(r) for r in extents.collect())
    parts = {p for _, p, _, _, _ in rows} | {1}
    offs = {p: [o for _, q, o, _, _ in rows if q == p] + ([10_000] if p == 1 else []) for p in parts}
    assert got_ext == sorted(("t", p, min(o), max(o) + 1) for p, o in offs.items())
    got = sorted(tuple(r) for r in firsts.collect())
    want = []
    for p in parts:
        for s, t in zip(secs, times):
            after = [o for _, q, o, sec, _ in rows if q == p and sec >= s]
            if after:
                want.append(("t", p, t, min(after)))
    assert got == sorted(want)


def test_time_rank_counts_times_at_or_before(spark):
    times = [10, 20, 30, 40, 50]
    df = spark.createDataFrame([(v,) for v in [None, 0, 10, 15, 20, 49, 50, 99]], "us bigint")
    got = [r[0] for r in df.select(requests.time_rank(F.timestamp_micros("us"), times)).collect()]
    assert got == [0, 0, 1, 1, 2, 4, 5, 5]


@pytest.mark.parametrize("null_offset", [False, True])
def test_distinct_records_keeps_one_row_per_record(spark, null_offset):
    from logslice.operators import extents

    log, rows = _random_log(spark, 9)
    odd = [(b"k", None, "u", 5, 2**40, None, 0, []), (b"k", None, "u", 5, 2**40, None, 0, [])]
    want = {(t, p, o) for t, p, o, _, _ in rows} | {("u", 5, 2**40)}
    if null_offset:
        odd += [(None, None, "t", 0, None, None, -1, None)] * 2
        want.add(("t", 0, -1))
    log = log.unionByName(spark.createDataFrame(odd, log.schema))
    out = extents.distinct_records(log).collect()
    got = sorted((r["topic"], r["partition"], -1 if r["offset"] is None else r["offset"]) for r in out)
    assert got == sorted(want)
    # Copies keep their payload: every value of a record is one it was stored with.
    stored = {(t, p, o): v.encode() for t, p, o, _, v in rows}
    assert all(r["value"] == stored[(r["topic"], r["partition"], r["offset"])] for r in out if r["topic"] == "t" and r["offset"] is not None)


def test_late_records_are_shuffled_by_block_and_copies_reported_once(spark):
    log = make_log(spark, [("t", 0, o, s, "x") for o, s in enumerate([0, 5, 3, 4, 6])])
    late = checks.late_records(log.union(log), block=2)
    assert sorted((r["offset"], r["lag_ms"]) for r in late.collect()) == [(2, 2_000), (3, 1_000)]
    # A table of all keys in each task would grow with the log.
    assert not re.search(r"hashpartitioning\([^)]*offset", plan_text(late))
