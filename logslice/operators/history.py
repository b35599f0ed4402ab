"""What was true before and after each event of a key: periods of a state, and visits made of single events.

A busy key may hold much of a log, so its events are dealt out by stretches of time. Each stretch is
ordered by itself, and one row per stretch carries on what the earlier ones ended with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 3_600


def with_latest(rows: DataFrame, name: str, value: Column, by: list[str], order: list[str], *, own: bool = False, later: bool = False) -> DataFrame:
    """Adds column ``name``: the last ``value`` that is not null in the rows of the same ``by`` before each row.

    ``order`` begins with ``timestamp`` and leaves no ties. ``own`` lets the row itself count, and
    ``later`` looks at the rows after it instead, for the first such value.
    """
    rows = rows.withColumns({"_stretch": F.floor(F.unix_micros("timestamp") / (STRETCH * 1_000_000)), "_value": value})

    def sorted_by(columns: list[str]) -> list[Column]:
        return [F.col(c).desc() if later else F.col(c).asc() for c in columns]

    within = Window.partitionBy(*by, "_stretch").orderBy(*sorted_by(order)).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    pick = F.min_by if later else F.max_by
    ends = rows.where("_value is not null").groupBy(*by, "_stretch").agg(pick("_value", F.struct(*order)).alias("_end"))
    # Stretches without a value of their own need one from before too.
    ends = rows.select(*by, "_stretch").distinct().join(ends, [*by, "_stretch"], "left")
    earlier = Window.partitionBy(*by).orderBy(*sorted_by(["_stretch"])).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*by, "_stretch", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = rows.withColumn("_within", F.last("_value", ignorenulls=True).over(within)).join(ends, [*by, "_stretch"])
    return found.withColumn(name, F.coalesce("_within", "_before")).drop("_stretch", "_value", "_within", "_end", "_before")


def periods(changes: DataFrame, by: list[str], state: list[str]) -> DataFrame:
    """The periods in which each item kept its state: ``by``, ``valid_from``, ``valid_to`` and the ``state`` columns.

    ``changes`` has ``timestamp`` and ``offset``; a row whose ``state`` columns are all null deletes the item. A change that arrives late takes
    its place in the past. Of changes at one time that with the greatest offset counts. Equal states in a row are
    one period, the last one is open (``valid_to`` is null), and a deleted item has no row.
    """
    now = F.struct(*state)
    changes = changes.groupBy(*by, "timestamp").agg(F.max_by(now, "offset").alias("state"))
    changed = with_latest(changes, "previous", F.col("state"), by, ["timestamp"]).where(~F.col("previous").eqNullSafe(F.col("state")))
    closed = with_latest(changed, "valid_to", F.col("timestamp"), by, ["timestamp"], later=True)
    kept = F.greatest(*(F.col(f"state.{c}").isNotNull() for c in state)) if len(state) > 1 else F.col(f"state.{state[0]}").isNotNull()
    return closed.where(kept).select(*by, F.col("timestamp").alias("valid_from"), "valid_to", "state.*")


def visits(events: DataFrame, outcomes: DataFrame, carry: str, seconds: int = 1_800) -> DataFrame:
    """Visits of each ``key``: ``started``, ``ended``, ``events``, ``first`` and ``last`` (what those events carry) and ``outcomes``.

    A visit ends when no event follows within ``seconds``. An outcome belongs to the visit whose events came up to ``seconds``
    before it. Both tables have ``key``, ``timestamp``, ``partition`` and ``offset``, each record once. An outcome at the time of an event comes after it.
    """
    order = ["timestamp", "is_outcome", "partition", "offset"]
    rows = events.select("key", "timestamp", "partition", "offset", carry, F.lit(False).alias("is_outcome"))
    rows = rows.unionByName(outcomes.select("key", "timestamp", "partition", "offset", F.lit(True).alias("is_outcome")), allowMissingColumns=True)
    rows = with_latest(rows, "previous", F.when(~F.col("is_outcome"), F.col("timestamp")), ["key"], order)
    apart = F.coalesce(F.unix_micros("timestamp") - F.unix_micros("previous") > seconds * 1_000_000, F.lit(True))
    rows = rows.withColumn("apart", apart).where("not (is_outcome and apart)")
    rows = with_latest(rows, "started", F.when(F.col("apart"), F.col("timestamp")), ["key"], order, own=True)
    event = ~F.col("is_outcome")
    place = F.when(event, F.struct(*order))
    return rows.groupBy("key", "started").agg(
        F.max(F.when(event, F.col("timestamp"))).alias("ended"),
        F.count_if(event).alias("events"),
        F.min_by(carry, place).alias("first"),
        F.max_by(carry, place).alias("last"),
        F.count_if("is_outcome").alias("outcomes"),
    )
