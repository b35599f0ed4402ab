"""Bounds of saved slice requests as a live read of the topic takes them, found without reading the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logslice.functions.offsets_json import offsets_json_by
from logslice.operators.requests import problem_column, selected_partitions, with_parsed_options
from logslice.operators.snapshots import span_per_partition
from logslice.schema import TP


def live_read_bounds(requests: DataFrame, snapshots: DataFrame, default_tz: str) -> DataFrame:
    """Per valid request its start and end, each as offsets or as epoch milliseconds.

    Output ``request_id, starting_offsets, starting_ms, ending_offsets, ending_ms``; of the two
    columns of a bound one is null. They fit the ``startingOffsets``, ``startingTimestamp``,
    ``endingOffsets`` and ``endingTimestamp`` options of Spark's ``kafka`` format. ``recent_num`` goes before
    both times: it counts back from the end that the latest snapshot of each selected
    partition reports. A time goes before offsets.
    """
    valid = with_parsed_options(requests, default_tz).where(problem_column().isNull())
    valid = valid.withColumn("_n", F.col("recent_num").try_cast("bigint"))
    ends = span_per_partition(snapshots)
    recent = selected_partitions(valid.where(F.col("_n").isNotNull()), ends.select(*TP)).join(ends, on=TP)
    recent = recent.join(valid.select("request_id", "_n"), on="request_id")
    recent = recent.select("request_id", *TP, F.greatest("last_begin", F.col("last_end") - F.col("_n")).alias("offset"))
    counted = offsets_json_by(recent, ["request_id"]).withColumnRenamed("offsets", "_recent")

    by_count = F.col("_n").isNotNull()
    start_ms = F.when(~by_count, F.unix_millis("_start_ts"))
    end_ms = F.when(~by_count, F.unix_millis("_end_ts"))
    start = F.when(by_count, F.coalesce("_recent", F.lit("{}"))).when(start_ms.isNull(), F.coalesce("starting_offsets", F.lit("earliest")))
    end = F.when(end_ms.isNull(), F.coalesce("ending_offsets", F.lit("latest")))
    return valid.join(counted, on="request_id", how="left").select(
        "request_id",
        start.alias("starting_offsets"),
        start_ms.alias("starting_ms"),
        end.alias("ending_offsets"),
        end_ms.alias("ending_ms"),
    )
