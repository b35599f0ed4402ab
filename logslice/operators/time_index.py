"""A sparse time index of a log, and offset lookups by time that use blocks instead of all records.

The first record at or after a time cannot lie in a block whose greatest timestamp is earlier. So the
first block that reaches the time holds the answer, however much the timestamps are out of order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.functions.times import time_literal
from logslice.operators.archive import upsert_into_archive
from logslice.operators.extents import first_offset_at
from logslice.operators.slicing import fetch_ranges
from logslice.schema import RECORD_KEY, TP
from logslice.sources.logs import read_archive

BLOCK = 1_000
#: Blocks that make up the next larger one in a lookup; a lookup compares at most so many at each level.
FANOUT = 256

_INDEX = "topic string, partition int, block long, min_timestamp timestamp, max_timestamp timestamp, records long, first_offset long, last_offset long"


def time_index(log: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per topic, partition and block of offsets: least and greatest timestamp, number of records, first and last offset.

    Repeated rows count once. Blocks without records have no row.
    """
    keys = log.select(*RECORD_KEY, "timestamp", F.expr(f"offset div {block}").alias("block"))
    # Copies lie in one block, so one shuffle serves both steps.
    return keys.repartition(*TP, "block").distinct().groupBy(*TP, "block").agg(
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count("*").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The current index: each block as its latest version describes it."""
    try:
        stored = spark.read.schema(f"{_INDEX}, version int").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], _INDEX)
    columns = [c for c in stored.columns if c not in (*TP, "block", "version")]
    return stored.groupBy(*TP, "block").agg(F.max_by(F.struct(*columns), "version").alias("b")).select(*TP, "block", "b.*")


def _next_version(spark: SparkSession, path: str) -> int:
    try:
        return (spark.read.schema("version int").parquet(path).agg(F.max("version")).first()[0] or 0) + 1
    except AnalysisException:
        return 1


def update_index(spark: SparkSession, archive: str, index: str, batch: DataFrame | None = None) -> None:
    """Bring the index in folder ``index`` up to date with an archive folder to which ``batch`` was added; without one, build it anew.

    The blocks that the batch touches are read again from the archive and written as a new version, so
    records that the archive already held count once, and running an update again after a failure completes it.
    """
    log = read_archive(spark, archive).select(*RECORD_KEY, "timestamp")
    if batch is not None:
        touched = batch.select(*TP, F.expr(f"offset div {BLOCK}").alias("block")).distinct()
        spans = touched.groupBy(*TP).agg((F.min("block") * BLOCK).alias("from_offset"), ((F.max("block") + 1) * BLOCK).alias("until_offset"))
        log = fetch_ranges(log, spans).withColumn("block", F.expr(f"offset div {BLOCK}")).join(touched, [*TP, "block"], "left_semi")
    time_index(log).write.mode("overwrite").parquet(f"{index}/version={_next_version(spark, index)}")


def add_to_archive(spark: SparkSession, archive: str, index: str, batch: DataFrame) -> None:
    """Merge a batch into an archive folder and bring its time index up to date."""
    upsert_into_archive(spark, archive, batch)
    update_index(spark, archive, index, batch)


def indexed_bounds(log: DataFrame, index: DataFrame, times: dict[str, int]) -> DataFrame:
    """Per partition of the index: ``begin_offset``, ``end_offset`` and, for each named time, the first offset at or after it.

    Of ``log`` only the first block that reaches each time is read.
    """
    firsts = [F.min(F.when(F.col("max_timestamp") >= time_literal(t), F.col("block"))).alias(f"_{name}") for name, t in times.items()]
    bounds = index.groupBy(*TP).agg(F.min("first_offset").alias("begin_offset"), (F.max("last_offset") + 1).alias("end_offset"), *firsts)
    if not times:
        return bounds
    blocks = F.explode(F.array_distinct(F.array(*(f"_{name}" for name in times)))).alias("block")
    ranges = bounds.select(*TP, blocks).where("block is not null")
    ranges = ranges.select(*TP, (F.col("block") * BLOCK).alias("from_offset"), ((F.col("block") + 1) * BLOCK).alias("until_offset"))
    found = fetch_ranges(log.select(*RECORD_KEY, "timestamp"), ranges).groupBy(*TP).agg(*(first_offset_at(t).alias(name) for name, t in times.items()))
    return bounds.drop(*(f"_{name}" for name in times)).join(found, TP, "left")


def first_offsets(log: DataFrame, lookups: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """For each lookup, the smallest offset from ``begin_offset`` on, below ``end_offset``, whose timestamp is at or after ``target_time``.

    ``lookups`` has ``lookup_id``, ``topic``, ``partition`` and those three columns; the result has ``lookup_id`` and
    ``archive_offset``, null when no record fits. Each lookup climbs from single records to ever larger blocks until one after its
    position reaches the time, and goes down again into the first part that does. So it meets at most
    ``fanout`` rows at each level, and never all records of its partition.
    """
    top = log.agg(F.max("offset")).first()[0] or 0
    nodes = [log.groupBy(*TP, F.col("offset").alias("node")).agg(F.max("timestamp").alias("latest"))]
    while fanout ** len(nodes) <= top:
        nodes.append(log.groupBy(*TP, F.expr(f"offset div {fanout ** len(nodes)}").alias("node")).agg(F.max("timestamp").alias("latest")))

    def meet(rows: DataFrame, level: int, parent: str, condition: str) -> DataFrame:
        """The first node of ``level`` under ``parent`` that reaches each row's time, for rows that meet the condition."""
        within = nodes[level].select(F.col("topic").alias("t"), F.col("partition").alias("p"), "node", "latest", F.expr(f"node div {fanout}").alias("above"))
        same = (rows["topic"] == within["t"]) & (rows["partition"] == within["p"]) & (F.expr(parent) == within["above"])
        joined = rows.join(within, same & F.expr(condition) & (within["latest"] >= rows["target_time"]), "left")
        return joined.groupBy(*rows.columns).agg(F.min("node").alias("next"))

    rows = lookups.select("lookup_id", *TP, "target_time", "begin_offset", "end_offset")
    rows = rows.withColumns({"at": F.col("begin_offset") - 1, "level": F.lit(None).cast("int")})
    for level in range(len(nodes)):
        # ``at`` is the last node passed, until one is found.
        rows = meet(rows, level, f"at div {fanout}", "level is null and node > at")
        found = F.col("next").isNotNull()
        passed = F.when(F.col("level").isNull(), F.expr(f"at div {fanout}")).otherwise(F.col("at"))
        rows = rows.withColumns({"at": F.coalesce("next", passed), "level": F.when(found, F.lit(level)).otherwise(F.col("level"))}).drop("next")
    for level in range(len(nodes) - 1, 0, -1):
        rows = meet(rows, level - 1, "at", f"level = {level}")
        rows = rows.withColumns({"at": F.coalesce("next", "at"), "level": F.when(F.col("next").isNotNull(), F.lit(level - 1)).otherwise(F.col("level"))}).drop("next")
    return rows.select("lookup_id", F.when((F.col("level") == 0) & (F.col("at") < F.col("end_offset")), F.col("at")).alias("archive_offset"))


def check_lookups(log: DataFrame, lookups: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare a broker's answers to time lookups with the archive: ``lookup_id``, ``archive_offset`` and ``status``.

    A broker sees the offsets that its snapshot of the same moment reports. ``status`` is ``no_snapshot`` without one,
    ``not_archived`` where the archive lacks the record that the broker named, else ``agree`` or ``differs``.
    """
    extents = snapshots.select("snapshot_id", *TP, "begin_offset", "end_offset")
    asked = lookups.select("lookup_id", "snapshot_id", *TP, "target_time", "found_offset").join(extents, ["snapshot_id", *TP], "left")
    answers = first_offsets(log, asked.where("begin_offset is not null"))
    named = asked.select(*TP, F.col("found_offset").alias("offset")).where("offset is not null").distinct()
    held = named.join(log.select(*RECORD_KEY), RECORD_KEY, "left_semi").select(*TP, F.col("offset").alias("found_offset"), F.lit(True).alias("held"))
    rows = asked.join(answers, "lookup_id", "left").join(held, [*TP, "found_offset"], "left")
    status = (
        F.when(F.col("begin_offset").isNull(), "no_snapshot")
        .when(F.col("found_offset").isNotNull() & F.col("held").isNull(), "not_archived")
        .when(F.col("found_offset").eqNullSafe(F.col("archive_offset")), "agree")
        .otherwise("differs")
    )
    return rows.select("lookup_id", "archive_offset", status.alias("status"))
