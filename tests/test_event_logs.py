"""Counts on logs derived from the shared ``events`` table, against figures worked out
independently from the slicing rules (sf0.01).

The ``clean`` log has one topic per event type and three partitions per topic (user id
mod 3), with offsets numbered in event-id order. Four variants change it after offsets
are assigned: ``late`` (some timestamps three days early), ``idle`` (a partition that
stops), ``trimmed`` (the first ten offsets gone) and ``gappy`` (every seventh offset gone).
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logslice.functions.text import like_bytes
from logslice.operators.chunks import split_ranges
from logslice.operators.extents import log_extents
from logslice.operators.slicing import DataLossError, slice_log, slice_ranges
from logslice.schema import LOG_SCHEMA

FMT = "yyyyMMdd"
START, END = "20240110", "20240120"


@pytest.fixture(scope="module")
def clean(spark, data_root):
    events = spark.read.parquet(str(data_root / "sf0.01" / "events.parquet"))
    # ``ts`` has no zone; the test session's zone is UTC, so the cast reads it as UTC.
    ts = F.timestamp_millis(F.unix_millis(F.col("ts").cast("timestamp")))
    part = (F.col("user_id") % 3).cast("int")
    w = Window.partitionBy("event_type", part).orderBy("event_id")
    log = events.select(
        F.col("user_id").cast("string").cast("binary").alias("key"),
        F.concat(F.lit('{"id":'), F.col("event_id").cast("string"), F.lit(',"props":'), F.col("props"), F.lit("}"))
        .cast("binary")
        .alias("value"),
        F.col("event_type").alias("topic"),
        part.alias("partition"),
        (F.row_number().over(w) - 1).cast("bigint").alias("offset"),
        ts.alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast(LOG_SCHEMA["headers"].dataType).alias("headers"),
    )
    return spark.createDataFrame(log.collect(), LOG_SCHEMA).cache()


def _interval(log, **kw):
    return slice_log(log, start_time=START, end_time=END, time_format=FMT, tz="UTC", **kw).count()


def test_selections(clean):
    assert clean.count() == 10_000
    assert slice_log(clean, topics="click,view").count() == 3_988
    assert slice_log(clean, pattern="p.*|view").count() == 3_963
    assert slice_log(clean, assign={"click": [0, 1], "error": [2]}).count() == 2_025


def test_offsets_and_last_n(clean):
    parts = {}
    for r in clean.select("topic", "partition").distinct().collect():
        parts.setdefault(r["topic"], {})[str(r["partition"])] = 0
    start = {t: {p: 5 for p in ps} for t, ps in parts.items()}
    end = {t: {p: 30 for p in ps} for t, ps in parts.items()}
    assert slice_log(clean, start_offsets=start, end_offsets=end).count() == 375
    assert slice_log(clean, recent=25).count() == 375


def test_time_interval_and_flagship(clean):
    assert _interval(clean) == 3_351
    flagship = slice_log(clean, topics="purchase", start_time=START, end_time=END, time_format=FMT, tz="UTC")
    assert flagship.where(like_bytes("value", '%"k": 7%')).count() == 80


def test_chunk_counts(clean):
    ext = log_extents(clean, count_records=False).select(
        "topic", "partition", F.col("begin_offset").alias("from_offset"), F.col("end_offset").alias("until_offset")
    )
    assert split_ranges(ext, factor=2).count() == 36
    assert split_ranges(ext, factor=3).count() == 52
    assert split_ranges(ext, max_size=50).count() == 209


def test_late_log_is_not_a_timestamp_filter(clean):
    late = clean.withColumn(
        "timestamp",
        F.when(F.col("offset") % 5 == 4, F.col("timestamp") - F.expr("INTERVAL 3 DAYS")).otherwise(F.col("timestamp")),
    )
    assert _interval(late) == 3_352
    plain = late.where(
        (F.col("timestamp") >= F.lit("2024-01-10 00:00:00").cast("timestamp"))
        & (F.col("timestamp") < F.lit("2024-01-20 00:00:00").cast("timestamp"))
    )
    assert plain.count() == 3_348


def test_idle_partition_is_read_whole_unless_skipped(clean):
    idle = clean.where(
        ~((F.col("topic") == "error") & (F.col("partition") == 2) & (F.col("timestamp") >= F.lit("2024-01-08").cast("timestamp")))
    )
    assert _interval(idle) == 3_257
    assert _interval(idle, on_no_match="latest") == 3_107


def test_trimmed_log_loses_its_head(clean):
    trimmed = clean.where(F.col("offset") >= 10)
    from_zero = {}
    for r in trimmed.select("topic", "partition").distinct().collect():
        from_zero.setdefault(r["topic"], {})[str(r["partition"])] = 0
    with pytest.raises(DataLossError):
        slice_log(trimmed, start_offsets=from_zero)
    assert slice_log(trimmed, start_offsets=from_zero, fail_on_data_loss=False).count() == 9_850
    ranges = slice_ranges(trimmed, start_offsets=from_zero)
    lost = ranges.select(F.sum(F.greatest(F.col("begin_offset") - F.col("from_offset"), F.lit(0)))).first()[0]
    assert lost == 150


def test_gappy_log_counts_offsets_not_records(clean):
    gappy = clean.where(F.col("offset") % 7 != 3)
    assert slice_log(gappy, recent=25).count() == 323
