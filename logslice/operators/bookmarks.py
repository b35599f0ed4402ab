"""Bookmarks: saved consumer positions as offsets JSON, and reads that resume from them.

A bookmark is *usable* when its offsets parse as a JSON object of topic to an object of
partition-number strings to integers (-2 meaning earliest, -1 latest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logslice.functions.offsets_json import explode_offsets, offsets_json_by, offsets_map
from logslice.operators.checks import BLOCK_OFFSETS
from logslice.schema import EARLIEST, LATEST, RECORD_KEY, TP
from logslice.session import ensure_checkpoint_dir


def to_bookmarks(offsets: DataFrame, group_cols: list[str], offset_col: str = "offset") -> DataFrame:
    """One offsets JSON text per group of ``(topic, partition, offset)`` rows."""
    return offsets_json_by(offsets.select(*group_cols, *TP, offset_col).distinct(), group_cols, offset_col)


def with_offsets_map(bookmarks: DataFrame, col: str = "offsets") -> DataFrame:
    """Add ``_map``: the parsed offsets, null unless the bookmark is usable."""
    return bookmarks.withColumn("_map", offsets_map(col))


def usable_entries(bookmarks: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (usable bookmark, named partition): ``keep`` columns + topic, partition, offset."""
    usable = with_offsets_map(bookmarks).where(F.col("_map").isNotNull())
    return explode_offsets(usable, "_map", keep)


def latest_usable(bookmarks: DataFrame, by: str = "group_name") -> DataFrame:
    """Per ``by`` value (compared exactly), the usable bookmark with the greatest saved_at, then id."""
    usable = with_offsets_map(bookmarks).where(F.col("_map").isNotNull())
    pick = usable.groupBy(by).agg(F.max(F.struct("saved_at", "bookmark_id")).alias("_k"))
    return usable.join(pick.select(by, F.col("_k.bookmark_id").alias("bookmark_id")), on=[by, "bookmark_id"])


def resolve_entry(extents_begin: str = "begin_offset", extents_end: str = "end_offset"):
    """Column: an entry's offset with -2 and -1 replaced by the partition's begin and end."""
    return (
        F.when(F.col("offset") == EARLIEST, F.col(extents_begin))
        .when(F.col("offset") == LATEST, F.col(extents_end))
        .otherwise(F.col("offset"))
    )


def validate(bookmarks: DataFrame, extents: DataFrame) -> DataFrame:
    """``bookmark_id, status``: the first of ``null``, ``bad_json``, ``unknown_partition``,
    ``lost`` (an offset below its partition's begin), ``ahead`` (above its end), else ``ok``.
    -1 and -2 are always valid.
    """
    b = with_offsets_map(bookmarks)
    entries = explode_offsets(b.where(F.col("_map").isNotNull()), "_map", ["bookmark_id"])
    ext = extents.select(*TP, "begin_offset", "end_offset")
    j = entries.join(ext, on=TP, how="left")
    marker = F.col("offset").isin(EARLIEST, LATEST)
    rank = (
        F.when(F.col("begin_offset").isNull(), 3)
        .when(~marker & (F.col("offset") < F.col("begin_offset")), 2)
        .when(~marker & (F.col("offset") > F.col("end_offset")), 1)
        .otherwise(0)
    )
    worst = j.groupBy("bookmark_id").agg(F.max(rank).alias("_w"))
    out = b.select("bookmark_id", "offsets", "_map").join(worst, on="bookmark_id", how="left")
    status = (
        F.when(F.col("offsets").isNull(), "null")
        .when(F.col("_map").isNull(), "bad_json")
        .when(F.col("_w") == 3, "unknown_partition")
        .when(F.col("_w") == 2, "lost")
        .when(F.col("_w") == 1, "ahead")
        .otherwise("ok")
    )
    return out.select("bookmark_id", status.alias("status"))


def offset_blocks(log: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Per partition and block of offsets: distinct offsets ``_n``, ``begin_offset`` and ``end_offset`` (largest + 1)."""
    offsets = log.select(*RECORD_KEY).distinct().withColumn("_blk", F.expr(f"offset div {block}"))
    return offsets.groupBy(*TP, "_blk").agg(
        F.count("*").alias("_n"), F.min("offset").alias("begin_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def count_at_or_after(
    offsets: DataFrame, queries: DataFrame, carry: list[str], block: int = BLOCK_OFFSETS, blocks: DataFrame | None = None
) -> DataFrame:
    """For each query ``(topic, partition, pos, *carry)``, how many ``offsets`` of its partition are >= pos.

    ``offsets`` holds distinct ``topic, partition, offset``. Offsets are grouped into
    bounded offset blocks. Blocks after a query's block contribute their count from one
    map-side-combined aggregate; only the blocks that contain a query position are
    sorted, together with the query points, to count the offsets inside them. The later
    blocks are summed by a running sum over one row per block, so no pairs of blocks are
    formed, no partition's offsets are gathered in one task, and the cost is one pass
    over the offsets however many queries there are. ``blocks`` may give the counts, as
    ``offset_blocks`` does for the same ``block``; otherwise they take a pass of their own.
    """
    q = queries.select(*TP, F.greatest(F.col("pos"), F.lit(0)).alias("_pos"), *carry).withColumn(
        "_blk", F.expr(f"_pos div {block}")
    )
    offs = offsets.withColumn("_blk", F.expr(f"offset div {block}"))
    counts = (offset_blocks(offsets, block) if blocks is None else blocks).join(q.select(*TP).distinct(), on=TP, how="left_semi")
    qblocks = q.select(*TP, "_blk").distinct()
    # Offsets in blocks after each query block: block rows and query-block rows of a
    # partition in descending block order, a query block sorting before the count of its
    # own block, so the running sum at a query block is the offsets in later blocks.
    tally = counts.select(*TP, "_blk", "_n", F.lit(1).alias("_kind")).unionByName(
        qblocks.select(*TP, "_blk", F.lit(0).cast("bigint").alias("_n"), F.lit(0).alias("_kind"))
    )
    down = Window.partitionBy(*TP).orderBy(F.col("_blk").desc(), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    later = tally.select(*TP, "_blk", "_kind", F.sum("_n").over(down).alias("_later")).where(F.col("_kind") == 0).drop("_kind")
    # Inside a query block: offsets and query points in offset order; a query point sorts
    # before an offset equal to it, so the running count is the offsets below it.
    null_carry = [F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in carry]
    inside = offs.join(qblocks, on=[*TP, "_blk"], how="left_semi").select(
        *TP, "_blk", F.col("offset").alias("_pos"), F.lit(1).alias("_kind"), *null_carry
    )
    points = q.select(*TP, "_blk", "_pos", F.lit(0).alias("_kind"), *carry)
    w = Window.partitionBy(*TP, "_blk").orderBy("_pos", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = inside.unionByName(points)
    counted = merged.select(
        "*",
        F.sum("_kind").over(w).alias("_below"),
        F.sum("_kind").over(Window.partitionBy(*TP, "_blk")).alias("_in_block"),
    ).where(F.col("_kind") == 0)
    j = counted.join(later, on=[*TP, "_blk"], how="left")
    n = F.col("_in_block") - F.col("_below") + F.coalesce(F.col("_later"), F.lit(0))
    return j.select(*TP, F.col("_pos").alias("pos"), *carry, n.cast("bigint").alias("count"))


def backlog(bookmarks: DataFrame, log: DataFrame) -> DataFrame:
    """Per usable bookmark and partition it names that has records: ``from_offset`` (markers
    replaced, not clamped) and ``backlog``, the records at or after it.

    The log is read twice: once for its offset blocks, which give the extents and most of the
    counts and are kept in the checkpoint folder, and once for the blocks that hold a position.
    """
    ensure_checkpoint_dir(log.sparkSession)
    blocks = offset_blocks(log).checkpoint()
    extents = blocks.groupBy(*TP).agg(F.min("begin_offset").alias("begin_offset"), F.max("end_offset").alias("end_offset"))
    entries = usable_entries(bookmarks, ["bookmark_id"]).join(extents, on=TP)
    queries = entries.select("bookmark_id", *TP, resolve_entry().alias("from_offset"))
    queries = queries.withColumn("pos", F.col("from_offset"))
    offsets = log.select(*RECORD_KEY).distinct()
    counted = count_at_or_after(offsets, queries, ["bookmark_id", "from_offset"], blocks=blocks)
    return counted.select("bookmark_id", *TP, "from_offset", F.col("count").alias("backlog"))


def resume_ranges(bookmarks: DataFrame, extents: DataFrame, by: str = "group_name") -> DataFrame:
    """Per ``by`` value and partition named by its latest usable bookmark that has records:
    ``from_offset`` (markers replaced, clamped to begin) and ``until_offset`` (the end).
    """
    latest = latest_usable(bookmarks, by)
    entries = explode_offsets(latest, "_map", [by]).join(extents.select(*TP, "begin_offset", "end_offset"), on=TP)
    start = F.greatest(resolve_entry(), F.col("begin_offset"))
    # One range each, also where a bookmark writes a partition number in two ways.
    return entries.groupBy(by, *TP).agg(F.min(start).alias("from_offset"), F.max("end_offset").alias("until_offset"))
