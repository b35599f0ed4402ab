"""Reading and writing log tables.

A log archive is a Parquet folder laid out by ``topic`` and ``partition``, so a topic
filter prunes folders and offset filters prune row groups. Any other source works too:
read it with Spark and pass it through :func:`as_log`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.schema import LOG_COLUMNS, LOG_SCHEMA, RECORD_KEY, log_columns


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_log(
    spark: SparkSession,
    path: str | None = None,
    format: str = "parquet",
    schema: str | None = None,
    columns: dict[str, str | Column] | None = None,
    **options,
) -> DataFrame:
    """Read a log table: every record from earliest to latest, in the fixed schema.

    An archive of another tool is read by naming its ``format``, its ``schema`` where the files have none, and in
    ``columns`` where each log column comes from (see :func:`as_log`).

    ``format="kafka"`` reads a live topic with Spark's own connector (``options`` are its
    options, e.g. ``subscribe`` and ``kafka.bootstrap.servers``); offset and time bounds
    are best given to it as options so the topic is read once.
    """
    reader = spark.read.format(format).options(**options)
    reader = reader.schema(schema) if schema else reader
    df = reader.load(path) if path is not None else reader.load()
    return as_log(df, **(columns or {}))


def as_log(df: DataFrame, **column_map: str | Column) -> DataFrame:
    """Project raw records onto the log schema.

    ``column_map`` maps log column names to source column names or expressions, e.g.
    ``as_log(raw, value=F.unbase64("payload"), timestamp="ts_ms")``. Integer timestamps are read as epoch
    milliseconds; ``key`` and ``value`` are cast to bytes. Missing ``headers`` stay absent;
    other extra columns are dropped.
    """
    cols = []
    for field in LOG_SCHEMA.fields:
        src = column_map.get(field.name, field.name)
        if isinstance(src, str) and src not in df.columns:
            if field.name == "headers":
                continue
            raise ValueError(f"log column {field.name!r} (source {src!r}) is missing")
        c = F.col(src) if isinstance(src, str) else src
        dtype = df.select(c).schema[0].dataType.simpleString()
        if field.name == "timestamp" and dtype in ("bigint", "int"):
            c = F.timestamp_millis(c)
        elif field.name != "headers" and dtype != field.dataType.simpleString():
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_log(
    log: DataFrame,
    target: str,
    topic: str | None = None,
    mode: str = "append",
    cluster: bool = True,
    distinct: bool = False,
) -> str:
    """Append a log to an archive folder laid out by topic and partition.

    Rows are written as given: offsets are never renumbered and repeated rows stay
    repeated. ``topic`` overrides the topic of every row. With ``cluster`` the rows are
    range-partitioned on (topic, partition, offset) first: a hot partition is spread over
    several writers, each file holds one contiguous offset run, and Parquet row-group
    statistics make later offset slices cheap. Without it each task writes what it holds.
    With ``distinct`` one row of each record (topic, partition, offset) is written; clustered rows
    have their copies beside them, so this shuffles nothing more.
    """
    out = log if topic is None else log.withColumn("topic", F.lit(topic))
    out = out.select(*log_columns(out))
    if cluster:
        out = out.repartitionByRange("topic", "partition", "offset")
    if distinct:
        out = out.dropDuplicates(RECORD_KEY)
    (
        out.sortWithinPartitions("topic", "partition", "offset")
        .write.mode(mode)
        .partitionBy("topic", "partition")
        .parquet(target)
    )
    return target


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive folder written by :func:`write_log` back in the log schema order."""
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    return df.select(*LOG_COLUMNS)
