"""Current state of keyed topics, event history around other events, and positions over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logslice.operators.bookmarks import usable_entries
from logslice.operators.extents import log_extents
from logslice.operators.snapshots import latest_snapshot
from logslice.schema import EARLIEST, LATEST, RECORD_KEY, TP


def latest_by_key(log: DataFrame) -> DataFrame:
    """The current value of each key of a compacted log: ``topic``, ``partition``, ``key``, ``offset``, ``value``.

    The record with the greatest offset counts. If its value is null, the key is deleted and has no row. Each partition has
    its own state, keys are compared as bytes, and records without a key have none. One value for each key and task is shuffled.
    """
    current = log.where("key is not null").groupBy(*TP, "key").agg(F.max_by(F.struct("offset", "value"), "offset").alias("now"))
    return current.select(*TP, "key", "now.*").where("value is not null")


def events_before(marks: DataFrame, events: DataFrame, seconds: int, carry: str) -> DataFrame:
    """For each mark, how many events of its key came in the ``seconds`` before it, and what the last one carried.

    ``marks`` and ``events`` have ``key``, ``timestamp`` and the record's ``partition`` and ``offset``, each record once. Adds ``events`` and
    ``last`` to the marks. Of events with one timestamp the last has the greater partition, then the greater offset.

    Events are dealt out by key and stretch of time, so a key with many rows is spread over many tasks. Within each,
    running counts at both ends of a mark's interval give its number of events, without pairing them.
    """
    stretch = F.floor(F.unix_micros("timestamp") / F.lit(seconds * 1_000_000))
    start = F.col("timestamp") - F.make_interval(secs=F.lit(seconds))
    marks = marks.withColumn("stretch", stretch)
    ends = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), start.alias("at")), F.struct(F.lit(1).alias("sign"), F.col("timestamp").alias("at"))))
    own = ["key", "stretch", "partition", "offset"]
    edges = marks.select(*own, "timestamp", ends.alias("edge")).select(*own, "timestamp", "edge.*", F.lit(None).cast(events.schema[carry].dataType).alias(carry))
    events = events.withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).join(marks.select("key", "stretch").distinct(), ["key", "stretch"], "left_semi")
    events = events.select(*own, "timestamp", F.lit(0).alias("sign"), F.col("timestamp").alias("at"), carry)

    # Edges come before events of the same time: an event at the mark itself is too late, one at the start is not.
    so_far = Window.partitionBy("key", "stretch").orderBy("at", F.col("sign") == 0, "partition", "offset").rowsBetween(Window.unboundedPreceding, 0)
    is_event = F.col("sign") == 0
    counted = edges.union(events).withColumns(
        {
            "n": F.sum(is_event.cast("long")).over(so_far),
            "seen": F.last(F.when(is_event, F.struct("at", F.col(carry).alias("carried"))), ignorenulls=True).over(so_far),
        }
    )
    found = counted.where(~is_event).groupBy(*own, "timestamp").agg(F.sum(F.col("sign") * F.col("n")).alias("events"), F.max_by("seen", "sign").alias("seen"))
    last = F.when(F.col("events") > 0, F.col("seen.carried"))
    return found.select("key", "partition", "offset", "timestamp", "events", last.alias("last"))


def lag_over_time(bookmarks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How far each group was behind the broker at each snapshot: ``group_name``, ``snapshot_id``, ``topic``, ``partition``, ``bookmark_id``, ``lag``.

    The position is that of the group's latest usable bookmark that names the partition, saved at or before the snapshot; without one
    there is no row. The lag counts offsets and lies between 0 and what the broker holds. Bookmarks and snapshots
    of a group and partition are ordered once, so none is paired with another.
    """
    saved = usable_entries(bookmarks, ["group_name", "bookmark_id", "saved_at"])
    saved = saved.select("group_name", *TP, F.col("saved_at").alias("at"), F.struct("bookmark_id", "offset").alias("own"))
    seen = snapshots.select(*TP, F.col("taken_at").alias("at"), F.struct("snapshot_id", "begin_offset", "end_offset").alias("extent"))
    asked = saved.select("group_name", *TP).distinct().join(seen, TP).select("group_name", *TP, "at", "extent")
    rows = saved.unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy("group_name", *TP).orderBy("at", F.col("extent").isNotNull(), "own.bookmark_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("own", F.last("own", ignorenulls=True).over(before)).where("extent is not null and own is not null")
    begin, end, offset = F.col("extent.begin_offset"), F.col("extent.end_offset"), F.col("own.offset")
    position = F.when(offset == EARLIEST, begin).when(offset == LATEST, end).otherwise(offset)
    lag = F.greatest(F.lit(0).cast("long"), F.least(end - position, end - begin))
    return rows.select("group_name", F.col("extent.snapshot_id").alias("snapshot_id"), *TP, F.col("own.bookmark_id").alias("bookmark_id"), lag.alias("lag"))


def percentile_from_counts(counts: DataFrame, by: list[str], value: str, percent: int) -> DataFrame:
    """Per group, the smallest ``value`` that at least ``percent`` of the counted ones do not exceed, as ``percentile``.

    ``counts`` has one row for each group and value with their number ``n``, so no group's values are gathered in one list.
    """
    up_to = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.where(F.col(value).isNotNull()).withColumns({"_up_to": F.sum("n").over(up_to), "_all": F.sum("n").over(Window.partitionBy(*by))})
    return ranked.where(100 * F.col("_up_to") >= percent * F.col("_all")).groupBy(*by).agg(F.min(value).alias("percentile"))


def distinct_by_record(log: DataFrame, *columns: Column) -> DataFrame:
    """The given columns of each record, once however often it is repeated."""
    return log.select(*RECORD_KEY, *columns).dropDuplicates(RECORD_KEY)


def deletable_offsets(snapshots: DataFrame, log: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Per partition of the latest snapshot: ``archive_limit``, ``group_limit``, ``slowest_group`` and ``delete_before``, the smaller limit.

    The archive covers a partition up to its last record if it begins where the broker does or earlier, else not at all;
    gaps in between are not loss. A group needs what lies at or after its latest usable bookmark that names the partition.
    """
    now = latest_snapshot(snapshots).select(*TP, "begin_offset", "end_offset").distinct()
    begin, end = F.col("begin_offset"), F.col("end_offset")

    def held(offset: Column) -> Column:
        return F.least(F.greatest(offset, begin), end)

    archived = log_extents(log, count_records=False).toDF(*TP, "first", "after_last")
    covered = F.when(F.col("first") <= begin, F.col("after_last")).otherwise(begin)
    limits = now.join(archived, TP, "left").select(*now.columns, held(F.coalesce(covered, begin)).alias("archive_limit"))

    saved = usable_entries(bookmarks, ["group_name", "bookmark_id", "saved_at"])
    saved = saved.groupBy("group_name", *TP).agg(F.max_by("offset", F.struct("saved_at", "bookmark_id")).alias("offset")).join(now, TP)
    position = F.when(F.col("offset") == EARLIEST, begin).when(F.col("offset") == LATEST, end).otherwise(F.col("offset"))
    slowest = saved.groupBy(*TP).agg(F.min(F.struct(held(position).alias("group_limit"), F.col("group_name").alias("slowest_group"))).alias("s"))
    found = limits.join(slowest.select(*TP, "s.*"), TP, "left")
    return found.select(*TP, "archive_limit", "group_limit", "slowest_group", F.least("archive_limit", "group_limit").alias("delete_before"))
