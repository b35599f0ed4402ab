"""Slice bounds, precedence, checks and errors on small hand-built logs."""

import pytest

from logslice.operators.selection import parse_topic_list, select_partitions
from logslice.operators.slicing import DataLossError, SliceError, slice_log
from tests.helpers import make_log


@pytest.fixture()
def log(spark):
    rows = [("a", 0, o, o * 10, f"a0-{o}") for o in range(5, 15)]
    rows += [("a", 1, o, o * 10 + 5, f"a1-{o}") for o in range(0, 6)]
    rows += [("b", 0, o, o * 10, f"b0-{o}") for o in range(0, 4)]
    return make_log(spark, rows)


def offsets(df):
    return sorted((r["topic"], r["partition"], r["offset"]) for r in df.select("topic", "partition", "offset").collect())


FMT = "yyyy-MM-dd HH:mm:ss"


def test_record_at_start_is_kept_and_at_end_is_not(log):
    # Partition 0 has records at 70 s and 90 s; partition 1 has nothing that late, so it
    # is read from its beginning to its end.
    out = slice_log(log, topics="a", start_time="2024-01-01 00:01:10", end_time="2024-01-01 00:01:30", time_format=FMT, tz="UTC")
    assert offsets(out) == [("a", 0, 7), ("a", 0, 8)] + [("a", 1, o) for o in range(6)]


def test_partition_without_late_records_is_read_from_its_beginning(log):
    out = slice_log(log, topics="b", start_time="2024-01-01 01:00:00", time_format=FMT, tz="UTC")
    assert offsets(out) == [("b", 0, o) for o in range(4)]
    skipped = slice_log(log, topics="b", start_time="2024-01-01 01:00:00", time_format=FMT, tz="UTC", on_no_match="latest")
    assert offsets(skipped) == []


def test_recent_overrides_times_and_counts_offsets(log):
    assert offsets(slice_log(log, topics="b", recent=100)) == [("b", 0, o) for o in range(4)]
    assert offsets(slice_log(log, topics="b", recent=0)) == []
    with_times = slice_log(
        log, topics="b", recent=2, start_time="2024-01-01 00:00:00", end_time="2024-01-01 00:00:01", time_format=FMT, tz="UTC"
    )
    assert offsets(with_times) == [("b", 0, 2), ("b", 0, 3)]


def test_explicit_offsets_with_markers(log):
    out = slice_log(
        log,
        assign={"a": [0, 1]},
        start_offsets={"a": {"0": 12, "1": -2}},
        end_offsets={"a": {"0": -1, "1": 2}},
    )
    assert offsets(out) == [("a", 0, 12), ("a", 0, 13), ("a", 0, 14), ("a", 1, 0), ("a", 1, 1)]


def test_offsets_must_name_exactly_the_selected_partitions(log):
    with pytest.raises(SliceError, match="missing"):
        slice_log(log, topics="a", start_offsets={"a": {"0": 5}})
    with pytest.raises(SliceError, match="unknown"):
        slice_log(log, assign={"a": [0]}, start_offsets={"a": {"0": 5, "7": 1}})


def test_data_loss_fails_unless_tolerated(log):
    with pytest.raises(DataLossError):
        slice_log(log, assign={"a": [0]}, start_offsets={"a": {"0": 0}})
    out = slice_log(log, assign={"a": [0]}, start_offsets={"a": {"0": 0}}, end_offsets={"a": {"0": 7}}, fail_on_data_loss=False)
    assert offsets(out) == [("a", 0, 5), ("a", 0, 6)]


@pytest.mark.parametrize(
    "kwargs",
    [
        {"topics": "a", "start_offsets": "latest"},
        {"topics": "a", "start_offsets": {"a": {"0": -1, "1": 0}}},
        {"topics": "a", "end_offsets": "earliest"},
        {"topics": "a", "end_offsets": {"a": {"0": -2, "1": 0}}},
        {"topics": "a", "start_time": "2024-01-01 00:00:00"},
        {"topics": "a", "start_time": "2024/01/01", "time_format": "yyyyMMdd"},
        {"topics": "a", "recent": -1},
        {"topics": "a", "pattern": "a"},
        {"topics": " , "},
        {"pattern": "  "},
    ],
)
def test_invalid_options_raise(log, kwargs):
    with pytest.raises(ValueError):
        slice_log(log, **kwargs)


def test_selectors(log):
    assert parse_topic_list(" a, b ,, a") == ["a", "b"]
    assert {r["topic"] for r in select_partitions(log, pattern="a|x").collect()} == {"a"}
    assert select_partitions(log, pattern="b.*").count() == 4
    assert select_partitions(log, pattern="b|a.").count() == 4
    assert select_partitions(log, assign={"a": [1], "b": [5]}).count() == 6


def test_null_and_invalid_payloads_are_kept_unchanged(spark):
    # Made-up payloads: a tombstone, an empty value and bytes that are not UTF-8.
    log = make_log(spark, [("z", 0, 0, 0, None), ("z", 0, 1, 1, b""), ("z", 0, 2, 2, b"\xff\xfe")])
    got = {r["offset"]: r["value"] for r in slice_log(log, topics="z").collect()}
    assert got[0] is None and bytes(got[1]) == b"" and bytes(got[2]) == b"\xff\xfe"


def test_repeated_copies_count_once(spark):
    log = make_log(spark, [("z", 0, 0, 0, "x"), ("z", 0, 0, 0, "x"), ("z", 0, 1, 1, "y")])
    assert slice_log(log, topics="z").count() == 2
    assert slice_log(log, topics="z", dedupe=False).count() == 3
