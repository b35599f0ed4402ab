"""Per-partition offset lookups over a log table.

A broker answers these from its indexes; over a table each is one aggregate with a
partial (map-side) step, so a partition holding a third of all rows still costs one row
per task before the shuffle. They read only the topic, partition, offset and timestamp
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logslice.functions.offsets_json import offsets_table
from logslice.functions.times import parse_time_micros, time_literal
from logslice.schema import EARLIEST, LATEST, RECORD_KEY, TP


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record (topic, partition, offset); repeated copies count once.

    Copies are identical, so any one stays. Removing them shuffles every row given: name the
    ``columns`` needed, or drop copies after the rows are reduced. Archives written without
    copies need no such step.
    """
    if columns is not None:
        log = log.select(*dict.fromkeys(RECORD_KEY + list(columns)))
    return log.dropDuplicates(RECORD_KEY)


def list_partitions(log: DataFrame) -> DataFrame:
    """The (topic, partition) pairs that have at least one record."""
    return log.select(*TP).distinct()


def log_extents(log: DataFrame, count_records: bool = True) -> DataFrame:
    """Per partition: ``begin_offset`` (smallest), ``end_offset`` (largest + 1), ``records``.

    ``records`` counts distinct offsets, so gaps make it smaller than the span and
    repeated rows do not raise it. Counting takes a first aggregate on (TP, offset), which
    spreads a hot partition over all tasks by offset.
    """
    if not count_records:
        return log.groupBy(*TP).agg(
            F.min("offset").alias("begin_offset"), (F.max("offset") + 1).alias("end_offset")
        )
    offsets = log.select(*RECORD_KEY).distinct()
    return offsets.groupBy(*TP).agg(
        F.min("offset").alias("begin_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count("*").alias("records"),
    )


def first_offset_at(micros: int):
    """Aggregate: smallest offset whose timestamp is at or after the time (null if none)."""
    return F.min(F.when(F.col("timestamp") >= time_literal(micros), F.col("offset")))


def offsets_for_time(
    log: DataFrame,
    time,
    time_format: str | None = None,
    tz: str | None = None,
    on_no_match: str = "earliest",
) -> DataFrame:
    """Per partition, the first offset whose timestamp is at or after ``time``.

    When no record is that late, fall back to the partition's begin (``earliest``) or
    end (``latest``). ``matched`` tells which case applies.
    """
    if on_no_match not in ("earliest", "latest"):
        raise ValueError("on_no_match must be 'earliest' or 'latest'")
    micros = parse_time_micros(log.sparkSession, time, time_format, tz)
    agg = log.groupBy(*TP).agg(
        first_offset_at(micros).alias("_first"),
        F.min("offset").alias("_begin"),
        (F.max("offset") + 1).alias("_end"),
    )
    fallback = F.col("_begin") if on_no_match == "earliest" else F.col("_end")
    return agg.select(
        *TP,
        F.coalesce(F.col("_first"), fallback).alias("offset"),
        F.col("_first").isNotNull().alias("matched"),
    )


def recent_offsets(log: DataFrame, n: int) -> DataFrame:
    """Per partition, the offset ``n`` positions before its end, clamped to its beginning.

    Offsets are counted, not records: with gaps the range holds fewer than ``n`` records.
    """
    if n < 0:
        raise ValueError("the number of recent offsets must not be negative")
    agg = log.groupBy(*TP).agg(F.min("offset").alias("_begin"), (F.max("offset") + 1).alias("_end"))
    return agg.select(*TP, F.greatest(F.col("_begin"), F.col("_end") - F.lit(n)).alias("offset"))


def resolve_offsets(log: DataFrame, offsets) -> DataFrame:
    """Replace the markers of an offsets map: -2 by the begin offset, -1 by the end offset.

    ``offsets`` is a dict, JSON text or a ``(topic, partition, offset)`` DataFrame. Other
    values are kept even outside the log's extent. Entries whose partition has no records
    keep explicit values and get null for markers.
    """
    wanted = offsets_table(log.sparkSession, offsets)
    extents = log_extents(log, count_records=False)
    joined = wanted.join(extents, on=TP, how="left")
    return joined.select(
        *TP,
        F.when(F.col("offset") == EARLIEST, F.col("begin_offset"))
        .when(F.col("offset") == LATEST, F.col("end_offset"))
        .otherwise(F.col("offset"))
        .alias("offset"),
    )
