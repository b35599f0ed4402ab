"""The fixed log schema and the column groups used throughout the library.

A *log table* is any DataFrame with the columns below, one row per record.
``headers`` is optional and passed through untouched when present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Identity of a topic-partition (TP) and of a record within it.
TP = ["topic", "partition"]
RECORD_KEY = ["topic", "partition", "offset"]

# The seven core columns of a record, in the order a broker returns them.
CORE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
LOG_COLUMNS = CORE_COLUMNS + ["headers"]

HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", HEADERS_TYPE),
    ]
)

RANGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Marker offsets in an offsets map: -2 is the earliest offset, -1 one past the latest.
EARLIEST = -2
LATEST = -1


def log_columns(df: DataFrame) -> list[str]:
    """The log columns present in ``df``, in schema order (``headers`` may be absent)."""
    return [c for c in LOG_COLUMNS if c in df.columns]
