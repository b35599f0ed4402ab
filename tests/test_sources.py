"""Projecting raw records onto the log schema, and marker resolution without records."""

import datetime as dt

import pytest

from logslice.operators.extents import resolve_offsets
from logslice.schema import CORE_COLUMNS, LOG_SCHEMA
from logslice.sources.logs import as_log
from tests.helpers import make_log


def test_as_log_maps_columns_and_reads_epoch_millis(spark):
    raw = spark.createDataFrame(
        [("k1", "payload", "t", 0, 5, 1_700_000_000_123, 0, "extra")],
        "user string, body string, stream string, part int, pos long, ts_ms long, kind int, junk string",
    )
    log = as_log(
        raw, key="user", value="body", topic="stream", partition="part", offset="pos", timestamp="ts_ms", timestampType="kind"
    )
    assert log.columns == CORE_COLUMNS
    assert [f.dataType for f in log.schema.fields] == [f.dataType for f in LOG_SCHEMA.fields[:7]]
    row = log.first()
    assert bytes(row["key"]) == b"k1" and bytes(row["value"]) == b"payload"
    assert row["timestamp"].replace(tzinfo=dt.UTC) == dt.datetime(2023, 11, 14, 22, 13, 20, 123000, tzinfo=dt.UTC)


def test_as_log_requires_the_core_columns(spark):
    with pytest.raises(ValueError):
        as_log(spark.createDataFrame([(1,)], "offset long"))


def test_markers_of_partitions_without_records_stay_unresolved(spark):
    log = make_log(spark, [("a", 0, o, o, "x") for o in range(3, 8)])
    got = {(r["topic"], r["partition"]): r["offset"] for r in resolve_offsets(log, {"a": {"0": -2, "1": -1, "2": 40}}).collect()}
    assert got == {("a", 0): 3, ("a", 1): None, ("a", 2): 40}
    ends = {r["partition"]: r["offset"] for r in resolve_offsets(log, '{"a":{"0":-1}}').collect()}
    assert ends == {0: 8}
