"""Small log tables built inside tests."""

from __future__ import annotations

import datetime as dt

from logslice.schema import LOG_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def make_log(spark, rows):
    """Rows of ``(topic, partition, offset, seconds_after_base, value)``; value text or bytes."""
    data = []
    for topic, part, off, sec, value in rows:
        v = value.encode() if isinstance(value, str) else value
        data.append((None, v, topic, part, off, at(sec), 0, None))
    return spark.createDataFrame(data, LOG_SCHEMA)


def parity_log(spark, batches: str = "abcd"):
    """Three partitions filled in batches a, b, c and d at 0, 4, 5 and 8 seconds."""
    rows = []
    if "a" in batches:
        rows += [("t", 0, i, 0, str(i)) for i in range(10)]
        rows += [("t", 1, i, 0, str(10 + i)) for i in range(10)]
        rows += [("t", 2, 0, 0, "20")]
    if "b" in batches:
        rows += [("t", 0, 10, 4, "21"), ("t", 1, 10, 4, "22"), ("t", 2, 1, 4, "23"), ("t", 2, 2, 4, "24")]
    if "c" in batches:
        rows += [("t", 0, 11, 5, "25")]
    if "d" in batches:
        rows += [("t", 0, 12, 8, "26"), ("t", 0, 13, 8, "27")]
    return make_log(spark, rows)


def values(df) -> list[str]:
    return sorted(bytes(r["value"]).decode() for r in df.select("value").collect())
