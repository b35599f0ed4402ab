"""Splitting offset ranges into chunks, and reading each chunk in its own task.

By factor ``f``: ``step = n div f`` for a range of ``n`` offsets; if the step is 0 the
range stays one chunk (even when empty), otherwise chunks start every ``step`` offsets and
the last is clipped, giving ``ceil(n / step)`` chunks (ten offsets at factor 3 give four:
3, 3, 3 and 1). By size ``m``: chunks of at most ``m`` offsets, ``ceil(n / m)`` of them, none
for an empty range. The factor wins when both are given. Chunking never changes which
records a read returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logslice.operators.slicing import MAX_LITERAL_RANGES, collect_ranges, range_predicate
from logslice.schema import RECORD_KEY, TP
from logslice.session import ensure_checkpoint_dir

# Chunk numbers are generated in blocks of this many, so no generated array grows with
# the length of a range.
_BLOCK = 1024


def _check_positive(name: str, value) -> None:
    if value is None:
        return
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{name} must be a positive integer or None, got {value!r}")


def chunk_plan(ranges: DataFrame, factor: int | None = None, max_size: int | None = None) -> DataFrame:
    """Add ``step`` and ``n_chunks`` to a ranges table (``from_offset``, ``until_offset``)."""
    _check_positive("factor", factor)
    _check_positive("max_size", max_size)
    if factor is None and max_size is None:
        raise ValueError("give factor or max_size")
    if factor is not None:
        step = F.expr(
            f"CASE WHEN until_offset > from_offset THEN (until_offset - from_offset) div {factor} ELSE 0L END"
        )
        count = F.expr("CASE WHEN step = 0 THEN 1L ELSE (until_offset - from_offset + step - 1) div step END")
    else:
        step = F.lit(max_size).cast("bigint")
        count = F.expr(
            "CASE WHEN until_offset > from_offset THEN (until_offset - from_offset + step - 1) div step ELSE 0L END"
        )
    return ranges.withColumn("step", step).withColumn("n_chunks", count)


def _chunk_bounds(k: Column) -> tuple[Column, Column]:
    start = F.when(F.col("step") == 0, F.col("from_offset")).otherwise(F.col("from_offset") + k * F.col("step"))
    end = F.when(F.col("step") == 0, F.col("until_offset")).otherwise(
        F.least(F.col("from_offset") + (k + 1) * F.col("step"), F.col("until_offset"))
    )
    return start, end


def split_ranges(ranges: DataFrame, factor: int | None = None, max_size: int | None = None) -> DataFrame:
    """One row per chunk: ``topic, partition, chunk, from_offset, until_offset``.

    Chunks are numbered 0, 1, ... in offset order and tile their range without overlap.
    """
    plan = chunk_plan(ranges.select(*TP, "from_offset", "until_offset"), factor, max_size)
    blocks = plan.where(F.col("n_chunks") > 0).withColumn(
        "_blk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(n_chunks - 1) div {_BLOCK}")))
    )
    chunks = blocks.withColumn(
        "_k",
        F.explode(
            F.sequence(
                F.col("_blk") * _BLOCK,
                F.least(F.col("n_chunks"), (F.col("_blk") + 1) * _BLOCK) - 1,
            )
        ),
    )
    start, end = _chunk_bounds(F.col("_k"))
    return chunks.select(
        *TP,
        F.col("_k").cast("int").alias("chunk"),
        start.alias("from_offset"),
        end.alias("until_offset"),
    )


def _number_distributed(plan: DataFrame) -> tuple[DataFrame, int]:
    """``plan`` with ``base``, the chunks of all ranges before it, and the total chunk count.

    The plan is range-partitioned on its columns and pinned with ``checkpoint()``. Each of
    its partitions is numbered by a running sum of its own, offset by the chunks of the
    partitions before it; only one small row per partition reaches the driver. Ordering by
    every column makes the numbering the same on every evaluation, because rows that tie
    on all of them are interchangeable.
    """
    spark = plan.sparkSession
    ensure_checkpoint_dir(spark)
    order = [*TP, "from_offset", "until_offset", "step", "n_chunks"]
    pinned = plan.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    starts, total = {}, 0
    for r in sorted(pinned.groupBy("_pid").agg(F.sum("n_chunks").alias("n")).collect()):
        starts[r["_pid"]] = total
        total += r["n"]
    start = F.create_map(*[F.lit(x) for kv in starts.items() for x in kv]) if starts else F.create_map()
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_chunks").over(w), F.lit(0))
    numbered = pinned.withColumn("base", (start[F.col("_pid")] + before).cast("bigint")).drop("_pid")
    return numbered, total


def rebalance(
    log: DataFrame,
    ranges: DataFrame,
    factor: int | None = None,
    max_size: int | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Read the records inside ``ranges`` with each chunk of each range in its own task.

    Adds ``chunk`` (the record's chunk within its partition's range). Records are moved
    with one shuffle whose partition number is the global chunk id, so the result has
    exactly one partition per chunk; a partition holding a third of the log is thereby
    spread over as many tasks as it has chunks. With ``dedupe`` repeated copies of a
    record are dropped inside their chunk's task, without another shuffle. Without
    ``factor`` or ``max_size`` each range is one chunk.
    """
    spark = log.sparkSession
    base_ranges = ranges.select(*TP, "from_offset", "until_offset")
    if factor is None and max_size is None:
        plan = base_ranges.withColumn("step", F.lit(0).cast("bigint")).withColumn("n_chunks", F.lit(1).cast("bigint"))
    else:
        plan = chunk_plan(base_ranges, factor, max_size)
    plan = plan.where(F.col("n_chunks") > 0).select(*TP, "from_offset", "until_offset", "step", "n_chunks")
    rows = collect_ranges(plan)
    if rows is not None:
        # Each range's first task number is the count of chunks before it.
        numbered, total = [], 0
        for r in rows:
            numbered.append((*r, total))
            total += r["n_chunks"]
        chunk_table = spark.createDataFrame(numbered, StructType([*plan.schema.fields, StructField("base", LongType())]))
    else:
        # Too many ranges for the driver: number them distributed and join without broadcast.
        chunk_table, total = _number_distributed(plan)
    if total == 0:
        return log.where(F.lit(False)).withColumn("chunk", F.lit(0))
    if total >= 2**31:
        raise ValueError("too many chunks for one read")
    local = chunk_table.select(
        F.col("topic").alias("_c_topic"),
        F.col("partition").alias("_c_partition"),
        F.col("from_offset").alias("_c_from"),
        F.col("until_offset").alias("_c_until"),
        F.col("step").alias("_c_step"),
        F.col("base").alias("_c_base"),
    )
    candidates = log
    nonempty = [r for r in rows or [] if r["from_offset"] < r["until_offset"]]
    if 0 < len(nonempty) <= MAX_LITERAL_RANGES:
        candidates = log.where(range_predicate(nonempty))
    cond = (
        (candidates["topic"] == local["_c_topic"])
        & (candidates["partition"] == local["_c_partition"])
        & (candidates["offset"] >= local["_c_from"])
        & (candidates["offset"] < local["_c_until"])
    )
    tagged = candidates.join(F.broadcast(local) if rows is not None else local, cond, "inner")
    chunk = F.when(F.col("_c_step") == 0, F.lit(0).cast("bigint")).otherwise(
        F.expr("(offset - _c_from) div _c_step")
    )
    tagged = tagged.withColumn("chunk", chunk.cast("int")).withColumn(
        "_task", (F.col("_c_base") + F.col("chunk")).cast("int")
    )
    tagged = tagged.drop("_c_topic", "_c_partition", "_c_from", "_c_until", "_c_step", "_c_base")
    spread = tagged.repartitionById(total, "_task")
    if dedupe:
        spread = spread.dropDuplicates(["_task"] + RECORD_KEY)
    return spread.drop("_task")
