"""Properties of slices over random logs built here."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from logslice.operators.chunks import rebalance
from logslice.operators.slicing import slice_log, slice_ranges
from tests.helpers import make_log


def _log(spark, seed):
    rng = random.Random(seed)
    rows = []
    for part in range(2):
        off = rng.randint(0, 50)
        for _ in range(rng.randint(0, 40)):
            off += rng.choice([1, 1, 2, 9])
            rows.append(("p", part, off, rng.randint(0, 500), "v"))
    rows.append(("q", 0, 3, 7, "v"))
    return make_log(spark, rows), rows


def _offsets(df):
    return sorted((r["partition"], r["offset"]) for r in df.where("topic = 'p'").collect())


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), cut=st.integers(0, 120))
def test_adjacent_offset_slices_concatenate(spark, seed, cut):
    log, rows = _log(spark, seed)
    parts = sorted({p for t, p, *_ in rows if t == "p"})
    if not parts:
        return
    mid = {"p": {str(p): cut for p in parts}}
    whole = _offsets(slice_log(log, topics="p", fail_on_data_loss=False))
    left = _offsets(slice_log(log, topics="p", end_offsets=mid, fail_on_data_loss=False))
    right = _offsets(slice_log(log, topics="p", start_offsets=mid, fail_on_data_loss=False))
    assert sorted(left + right) == whole
    assert not set(left) & set(right)


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(0, 30))
def test_last_n_never_exceeds_n_per_partition(spark, seed, n):
    log, rows = _log(spark, seed)
    got = _offsets(slice_log(log, topics="p", recent=n))
    for part in {p for p, _ in got}:
        mine = [o for p, o in got if p == part]
        assert len(mine) <= n
        end = max(o for t, p, o, *_ in rows if t == "p" and p == part) + 1
        assert all(o >= end - n for o in mine)


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), factor=st.integers(1, 5))
def test_chunking_keeps_the_rows(spark, seed, factor):
    log, _ = _log(spark, seed)
    plain = sorted(tuple(r) for r in slice_log(log).select("topic", "partition", "offset").collect())
    ranges = slice_ranges(log)
    chunked = sorted(tuple(r) for r in rebalance(log, ranges, factor=factor).select("topic", "partition", "offset").collect())
    assert chunked == plain
