"""Raw fetch lines from an HTTP proxy, turned into log records.

A line carries ``topic, partition, offset, timestamp_ms, timestamp_type`` and base64 text
of the key and value bytes. Broken lines are set aside with a reason; overlapping
fetches that repeat an offset are merged, keeping the lowest ``fetch_line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.schema import HEADERS_TYPE, LOG_COLUMNS, RECORD_KEY

# Canonical padded base64: groups of four, the last possibly padded with one or two '='.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# Kafka's names of the timestamp types and their numbers in the log schema.
TIMESTAMP_TYPES = {"NoTimestampType": -1, "CreateTime": 0, "LogAppendTime": 1}


def timestamp_type(name: str | Column) -> Column:
    """The number of a timestamp type that is given by name; null for any other name."""
    named = F.col(name) if isinstance(name, str) else name
    return F.coalesce(*[F.when(named == k, F.lit(v)) for k, v in TIMESTAMP_TYPES.items()]).cast("int")


def _bad_base64(c: str):
    return F.col(c).isNotNull() & ~F.col(c).rlike(BASE64_PATTERN)


def line_problem(topic: str):
    """The first reason a fetch line is broken, or null."""
    return (
        F.when(F.col("partition").isNull(), "no_partition")
        .when(F.col("offset").isNull() | (F.col("offset") < 0), "bad_offset")
        .when(F.col("topic").isNull() | (F.col("topic") != topic), "wrong_topic")
        .when(_bad_base64("key"), "bad_key")
        .when(_bad_base64("value"), "bad_value")
    )


def conform_fetch_lines(lines: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
    """Records in the log schema and a quarantine ``(fetch_line, reason)`` of broken lines.

    Keys and values are base64-decoded (null stays null); ``timestamp`` is
    ``timestamp_ms`` read as epoch milliseconds, kept as given even when -1 or apparently
    in seconds; ``timestampType`` maps the type names; headers are null. Good lines with
    the same topic, partition and offset are one record, taken from the lowest fetch_line.
    """
    checked = lines.withColumn("_reason", line_problem(topic))
    quarantine = checked.where(F.col("_reason").isNotNull()).select("fetch_line", F.col("_reason").alias("reason"))
    good = checked.where(F.col("_reason").isNull()).select(
        "fetch_line",
        F.unbase64("key").alias("key"),
        F.unbase64("value").alias("value"),
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.timestamp_millis("timestamp_ms").alias("timestamp"),
        timestamp_type("timestamp_type").alias("timestampType"),
        F.lit(None).cast(HEADERS_TYPE).alias("headers"),
    )
    payload = [c for c in LOG_COLUMNS if c not in RECORD_KEY]
    merged = good.groupBy(*RECORD_KEY).agg(F.min_by(F.struct(*payload), "fetch_line").alias("_r"))
    records = merged.select(*RECORD_KEY, "_r.*").select(*LOG_COLUMNS)
    return records, quarantine
