"""The three ways of fetching ranges (literal filter, broadcast, shuffle join) agree."""

import pytest

from logslice.operators import slicing
from logslice.operators.chunks import rebalance, split_ranges
from logslice.operators.extents import log_extents
from logslice.schema import RECORD_KEY, TP
from logslice.sources.logs import read_table


def _keys(df):
    return sorted(tuple(r) for r in df.select(*RECORD_KEY).distinct().collect())


@pytest.fixture()
def ranges(spark, sf01):
    records = read_table(spark, sf01, "records")
    ext = log_extents(records, count_records=False).select(
        *TP, "begin_offset", "end_offset"
    ).withColumnRenamed("begin_offset", "from_offset").withColumnRenamed("end_offset", "until_offset")
    # Many small ranges: chunks of 97 offsets, every third one kept.
    chunks = split_ranges(ext, max_size=97)
    return records, chunks.where("chunk % 3 = 0").select(*TP, "from_offset", "until_offset")


def test_fetch_paths_agree(spark, ranges, monkeypatch):
    records, rng = ranges
    n_ranges = rng.count()
    assert n_ranges > 20
    monkeypatch.setattr(slicing, "MAX_LITERAL_RANGES", 10_000)
    literal = _keys(slicing.fetch_ranges(records, rng))
    monkeypatch.setattr(slicing, "MAX_LITERAL_RANGES", 5)
    broadcast = _keys(slicing.fetch_ranges(records, rng))
    monkeypatch.setattr(slicing, "MAX_BROADCAST_RANGES", 5)
    shuffled = _keys(slicing.fetch_ranges(records, rng))
    assert literal == broadcast == shuffled
    assert len(literal) > 0


def test_join_ranges_paths_agree(spark, ranges, monkeypatch):
    records, rng = ranges
    tagged = rng.selectExpr("*", "from_offset % 7 AS tag")
    a = sorted(tuple(r) for r in slicing.join_ranges(records.select(*RECORD_KEY), tagged, ["tag"]).distinct().collect())
    monkeypatch.setattr(slicing, "MAX_BROADCAST_RANGES", 5)
    b = sorted(tuple(r) for r in slicing.join_ranges(records.select(*RECORD_KEY), tagged, ["tag"]).distinct().collect())
    assert a == b and a


def test_rebalance_over_many_ranges_keeps_rows(spark, ranges):
    records, rng = ranges
    spread = rebalance(records, rng, max_size=40)
    assert _keys(spread) == _keys(slicing.fetch_ranges(records, rng))
    assert spread.rdd.getNumPartitions() == split_ranges(rng, max_size=40).count()


def test_slices_past_the_driver_limit_take_the_distributed_path(spark, sf01, monkeypatch):
    records = read_table(spark, sf01, "records")
    bounds = dict(topics="app.logs,payments", start_time="2025-03-06", end_time="2025-03-09", time_format="yyyy-MM-dd", tz="UTC")
    on_driver = _keys(slicing.slice_log(records, **bounds))
    last_n = _keys(slicing.slice_log(records, recent=7))
    monkeypatch.setattr(slicing, "MAX_BROADCAST_RANGES", 2)
    assert _keys(slicing.slice_log(records, **bounds)) == on_driver and on_driver
    assert _keys(slicing.slice_log(records, recent=7)) == last_n


def test_distributed_slice_checks_offsets_and_loss(spark, monkeypatch):
    from logslice.operators.slicing import DataLossError, SliceError
    from tests.helpers import make_log

    # Made-up log: two partitions of offsets 5..14.
    log = make_log(spark, [("t", p, o, o, "v") for p in (0, 1) for o in range(5, 15)])
    monkeypatch.setattr(slicing, "MAX_BROADCAST_RANGES", 1)
    with pytest.raises(SliceError):
        slicing.slice_log(log, start_offsets={"t": {"0": 6}})
    with pytest.raises(DataLossError):
        slicing.slice_log(log, start_offsets={"t": {"0": 2, "1": 6}})
    kept = _keys(slicing.slice_log(log, start_offsets={"t": {"0": 2, "1": 6}}, fail_on_data_loss=False))
    assert kept == [("t", 0, o) for o in range(5, 15)] + [("t", 1, o) for o in range(6, 15)]


def test_named_partitions_past_the_driver_limit_are_not_called_missing(spark, monkeypatch):
    from logslice.operators.slicing import SliceError
    from tests.helpers import make_log

    # Made-up log of two partitions; the offsets name these and 60 others.
    log = make_log(spark, [("t", p, o, o, "v") for p in (60, 61) for o in range(5, 15)])
    named = spark.range(62).selectExpr("'t' AS topic", "CAST(id AS int) AS partition", "6L AS offset")
    monkeypatch.setattr(slicing, "MAX_BROADCAST_RANGES", 2)
    with pytest.raises(SliceError, match="unknown") as error:
        slicing.slice_log(log, start_offsets=named)
    assert "missing" not in str(error.value)


def test_rebalance_and_flags_past_the_driver_limit(spark, ranges, monkeypatch):
    records, rng = ranges
    on_driver = _keys(rebalance(records, rng, max_size=40))
    flagged = sorted(tuple(r) for r in slicing.flag_ranges(records, rng, "f").where("f").select(*RECORD_KEY).distinct().collect())
    monkeypatch.setattr(slicing, "MAX_BROADCAST_RANGES", 5)
    spread = rebalance(records, rng, max_size=40)
    assert _keys(spread) == on_driver
    assert spread.rdd.getNumPartitions() == split_ranges(rng, max_size=40).count()
    again = sorted(tuple(r) for r in slicing.flag_ranges(records, rng, "f").where("f").select(*RECORD_KEY).distinct().collect())
    assert again == flagged == on_driver
