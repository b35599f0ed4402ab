"""Integrity checks of a log and of the offsets asked of it.

Each check returns the offending rows (an empty result means all is well), so it can run
as a report or gate a read. Gaps and lateness need each record's neighbour in offset
order; they are computed per offset block (a bounded run of offsets within one
partition) and stitched across blocks with one small row per block, so a partition
holding a third of the log is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logslice.functions.offsets_json import offsets_table
from logslice.schema import RECORD_KEY, TP

# Offsets per block for neighbour computations: a block holds at most this many records.
BLOCK_OFFSETS = 1 << 20
# Smaller blocks for late records, so that a long log is dealt evenly.
LATE_BLOCK_OFFSETS = 1 << 16


def offset_coverage(log: DataFrame, offsets, assign=None) -> DataFrame:
    """Partitions that explicit offsets omit (``missing``) or name without selection (``unknown``).

    The selected partitions are those of ``log`` with records, narrowed to the ``assign``
    pairs when given.
    """
    from logslice.operators.selection import select_partitions

    sel = select_partitions(log, assign=assign) if assign is not None else log
    selected = sel.select(*TP).distinct().withColumn("_s", F.lit(True))
    named = offsets_table(log.sparkSession, offsets).select(*TP).distinct().withColumn("_n", F.lit(True))
    both = selected.join(named, on=TP, how="full_outer")
    return both.where(F.col("_s").isNull() | F.col("_n").isNull()).select(
        *TP, F.when(F.col("_n").isNull(), "missing").otherwise("unknown").alias("problem")
    )


def partition_drift(start: DataFrame, end: DataFrame) -> DataFrame:
    """Partitions listed in only one of two offset snapshots: ``added`` (only in ``end``) or ``removed``."""
    a = start.select(*TP).distinct().withColumn("_a", F.lit(True))
    b = end.select(*TP).distinct().withColumn("_b", F.lit(True))
    both = a.join(b, on=TP, how="full_outer")
    return both.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        *TP, F.when(F.col("_a").isNull(), "added").otherwise("removed").alias("change")
    )


def data_loss(extents: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requested offsets the log does not hold, at a partition's head or tail.

    ``extents``: ``topic, partition, begin_offset, end_offset`` of the log;
    ``ranges``: ``topic, partition, from_offset, until_offset`` requested. Output
    ``topic, partition, side, lost_from, lost_until`` with ``side`` = ``head``
    (``[from, begin)``), ``tail`` (``[end, until)``) or ``all`` (no records at all).
    Gaps between begin and end are compaction, not loss.
    """
    j = ranges.select(*TP, "from_offset", "until_offset").join(
        extents.select(*TP, "begin_offset", "end_offset"), on=TP, how="left"
    )
    no_rows = F.col("begin_offset").isNull()
    pieces = F.array(
        F.when(
            no_rows & (F.col("from_offset") < F.col("until_offset")),
            F.struct(F.lit("all").alias("side"), F.col("from_offset").alias("lost_from"), F.col("until_offset").alias("lost_until")),
        ),
        F.when(
            ~no_rows & (F.col("from_offset") < F.col("begin_offset")),
            F.struct(
                F.lit("head").alias("side"),
                F.col("from_offset").alias("lost_from"),
                F.least(F.col("begin_offset"), F.col("until_offset")).alias("lost_until"),
            ),
        ),
        F.when(
            ~no_rows & (F.col("until_offset") > F.col("end_offset")),
            F.struct(
                F.lit("tail").alias("side"),
                F.greatest(F.col("end_offset"), F.col("from_offset")).alias("lost_from"),
                F.col("until_offset").alias("lost_until"),
            ),
        ),
    )
    out = j.select(*TP, F.explode(pieces).alias("p")).where(F.col("p").isNotNull())
    return out.select(*TP, "p.side", "p.lost_from", "p.lost_until").where(F.col("lost_from") < F.col("lost_until"))


def duplicate_records(log: DataFrame) -> DataFrame:
    """(topic, partition, offset) stored in more than one row, with the number of ``copies``."""
    counts = log.groupBy(*RECORD_KEY).agg(F.count("*").alias("copies"))
    return counts.where(F.col("copies") > 1)


def _blocked(df: DataFrame, block: int) -> DataFrame:
    return df.withColumn("_blk", F.expr(f"offset div {block}"))


def offset_gaps(log: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Holes in each partition's offset sequence: ``topic, partition, gap_from, gap_until``.

    A hole between neighbouring offsets ``a < b`` with ``b - a > 1`` is ``[a + 1, b)``.
    Offsets before the smallest or after the largest are not holes.
    """
    offs = _blocked(log.select(*RECORD_KEY).distinct(), block)
    inner_w = Window.partitionBy(*TP, "_blk").orderBy("offset")
    inner = offs.withColumn("_prev", F.lag("offset").over(inner_w))
    # The first offset of a block has its predecessor in an earlier block: the last offset
    # of the nearest non-empty block before it.
    blocks = offs.groupBy(*TP, "_blk").agg(F.max("offset").alias("_last"))
    block_w = Window.partitionBy(*TP).orderBy("_blk")
    carry = blocks.select(*TP, "_blk", F.lag("_last").over(block_w).alias("_carry"))
    stitched = inner.join(carry, on=TP + ["_blk"], how="inner").withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("_carry"))
    )
    gaps = stitched.where(F.col("_prev").isNotNull() & (F.col("offset") - F.col("_prev") > 1))
    return gaps.select(*TP, (F.col("_prev") + 1).alias("gap_from"), F.col("offset").alias("gap_until"))


def late_records(log: DataFrame, block: int = LATE_BLOCK_OFFSETS, prior: DataFrame | None = None) -> DataFrame:
    """Records whose timestamp is earlier than that of some record before them in their partition.

    Records with ``timestampType`` -1 carry no time and are ignored. Output
    ``topic, partition, offset, timestamp, lag_ms`` where ``lag_ms`` is the greatest earlier
    timestamp minus the record's, in milliseconds. The running maximum is computed within
    offset blocks and seeded with the maximum of all earlier blocks.

    ``prior`` (``topic, partition, max_timestamp``) gives, per partition, the greatest
    timestamp of records that precede all of ``log``'s (for example, those handled by an
    earlier micro-batch); it is joined onto the per-block table, never onto the records.
    """
    recs = _blocked(log.where(F.col("timestampType") != -1).select(*RECORD_KEY, "timestamp"), block)
    # Copies of a record are neighbours in a block, and none of them is before another.
    inner_w = Window.partitionBy(*TP, "_blk").orderBy("offset")
    copy = F.lag("offset").over(inner_w).eqNullSafe(F.col("offset"))
    inner = recs.withColumns({"_runmax": F.max("timestamp").over(inner_w.rangeBetween(Window.unboundedPreceding, -1)), "_copy": copy})
    blocks = recs.groupBy(*TP, "_blk").agg(F.max("timestamp").alias("_bmax"))
    block_w = Window.partitionBy(*TP).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    seed = blocks.select(*TP, "_blk", F.max("_bmax").over(block_w).alias("_seed"))
    if prior is not None:
        seed = seed.join(prior.select(*TP, F.col("max_timestamp").alias("_prior")), on=TP, how="left").select(
            *TP, "_blk", F.greatest(F.col("_seed"), F.col("_prior")).alias("_seed")
        )
    joined = inner.join(seed, on=TP + ["_blk"], how="inner")
    before = F.greatest(F.col("_runmax"), F.col("_seed"))
    late = joined.withColumn("_before", before).where(~F.col("_copy") & (F.col("timestamp") < F.col("_before")))
    lag = F.unix_millis(F.col("_before")) - F.unix_millis(F.col("timestamp"))
    return late.select(*RECORD_KEY, "timestamp", lag.alias("lag_ms"))


def idle_partitions(log: DataFrame, since_micros: int) -> DataFrame:
    """Partitions none of whose records has a timestamp at or after the time.

    Output ``topic, partition, last_timestamp, records`` (distinct offsets).
    """
    per = log.groupBy(*RECORD_KEY).agg(F.max("timestamp").alias("_ts"))
    agg = per.groupBy(*TP).agg(F.max("_ts").alias("last_timestamp"), F.count("*").alias("records"))
    return agg.where(F.col("last_timestamp") < F.timestamp_micros(F.lit(since_micros)))


def empty_partitions(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Partitions of a snapshot that are empty there or have no records in the log.

    Output ``topic, partition, begin_offset, end_offset, archived``.
    """
    present = log.select(*TP).distinct().withColumn("archived", F.lit(True))
    j = snapshot.select(*TP, "begin_offset", "end_offset").distinct().join(present, on=TP, how="left")
    j = j.withColumn("archived", F.coalesce(F.col("archived"), F.lit(False)))
    return j.where((F.col("begin_offset") == F.col("end_offset")) | ~F.col("archived"))

