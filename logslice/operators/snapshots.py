"""Broker offset snapshots: one row per snapshot and topic-partition with the broker's
``begin_offset`` and ``end_offset`` at ``taken_at``.

Snapshots are ordered by ``taken_at``, ties by ``snapshot_id``. Everything here is an
aggregate keyed by topic-partition or by snapshot; no snapshot list is gathered in one
place except the ordered list of snapshot ids, which has one small row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logslice.schema import TP

def _order():
    return F.struct(F.col("taken_at"), F.col("snapshot_id"))


def snapshot_order(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, taken_at, seq``: snapshots numbered 0, 1, ... in time order.

    The window runs over one row per snapshot (not per partition), so its single task
    holds only the snapshot list.
    """
    ids = snapshots.groupBy("snapshot_id").agg(F.min("taken_at").alias("taken_at"))
    w = Window.orderBy("taken_at", "snapshot_id")
    return ids.withColumn("seq", (F.row_number().over(w) - 1).cast("bigint"))


def _edge_snapshot(snapshots: DataFrame, latest: bool) -> DataFrame:
    ids = snapshots.groupBy("snapshot_id").agg(F.min("taken_at").alias("taken_at"))
    pick = (F.max if latest else F.min)(_order()).alias("_o")
    edge = ids.agg(pick).select(F.col("_o.snapshot_id").alias("snapshot_id"))
    return snapshots.join(F.broadcast(edge), on="snapshot_id", how="left_semi")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The rows of the most recent snapshot."""
    return _edge_snapshot(snapshots, latest=True)


def earliest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The rows of the first snapshot."""
    return _edge_snapshot(snapshots, latest=False)


def span_per_partition(snapshots: DataFrame) -> DataFrame:
    """Per partition, its offsets in the earliest and in the latest snapshot listing it.

    Columns: ``first_begin, first_end`` (earliest listing) and ``last_begin, last_end``
    (latest listing).
    """
    rows = snapshots.select(*TP, _order().alias("_o"), "begin_offset", "end_offset")
    agg = rows.groupBy(*TP).agg(
        F.min_by(F.struct("begin_offset", "end_offset"), "_o").alias("_f"),
        F.max_by(F.struct("begin_offset", "end_offset"), "_o").alias("_l"),
    )
    return agg.select(
        *TP,
        F.col("_f.begin_offset").alias("first_begin"),
        F.col("_f.end_offset").alias("first_end"),
        F.col("_l.begin_offset").alias("last_begin"),
        F.col("_l.end_offset").alias("last_end"),
    )


def membership_changes(snapshots: DataFrame) -> DataFrame:
    """Partitions that appear in or vanish from each snapshot compared with the one before.

    Returns ``snapshot_id`` (the later snapshot), ``topic, partition, change`` with
    ``change`` = ``added`` or ``removed``. Memberships are joined on (partition, sequence
    number), which spreads evenly however many snapshots there are; the snapshot list is
    joined by the planner's size-checked choice.
    """
    order = snapshot_order(snapshots)
    member = snapshots.select("snapshot_id", *TP).distinct().join(order, on="snapshot_id")
    cur = member.select("snapshot_id", *TP, "seq")
    prev = member.select(*TP, (F.col("seq") + 1).alias("seq"))
    later = order.select(F.col("seq"), F.col("snapshot_id"))
    added = cur.where(F.col("seq") > 0).join(prev, on=TP + ["seq"], how="left_anti")
    removed = (
        prev.join(cur.select(*TP, "seq"), on=TP + ["seq"], how="left_anti")
        .join(later, on="seq", how="inner")
    )
    return added.select("snapshot_id", *TP, F.lit("added").alias("change")).unionByName(
        removed.select("snapshot_id", *TP, F.lit("removed").alias("change"))
    )
