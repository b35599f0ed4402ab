"""Jobs that slice the log by offsets, by time and to the last N offsets, and work on slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.functions.payload import decode_json
from logslice.functions.text import as_text, contains_bytes
from logslice.functions.times import parse_time_micros, time_literal
from logslice.operators import slicing
from logslice.operators.selection import select_partitions
from logslice.plans._sql import bytes_contains, offsets_values, resolved, slice_sql, utc
from logslice.schema import LOG_COLUMNS, RECORD_KEY, TP
from logslice.session import ensure_checkpoint_dir, new_work_dir
from logslice.sources.logs import read_archive, read_table, write_log

ISO = "yyyy-MM-dd HH:mm:ss"


def _slice_keys(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """Distinct ``topic, partition, offset`` of a slice of the records table."""
    records = read_table(spark, tables_dir, "records")
    return slicing.slice_log(records, dedupe=False, **kwargs).select(*RECORD_KEY).distinct()


SLICE_OFFSETS_SQL = slice_sql(
    """topic = 'inventory.state' AND "partition" IN (0, 1)""",
    resolved("so"),
    resolved("eo"),
    ctes=(
        offsets_values("so", [("inventory.state", 0, 300), ("inventory.state", 1, -2)]),
        offsets_values("eo", [("inventory.state", 0, -1), ("inventory.state", 1, 900)]),
    ),
    joins='LEFT JOIN so USING (topic, "partition") LEFT JOIN eo USING (topic, "partition")',
)


def slice_offsets(
    spark: SparkSession,
    tables_dir: str,
    assign: str = '{"inventory.state":[0,1]}',
    start_offsets: str = '{"inventory.state":{"0":300,"1":-2}}',
    end_offsets: str = '{"inventory.state":{"0":-1,"1":900}}',
) -> DataFrame:
    """Explicit per-partition offset ranges; -2 is earliest and -1 latest; loss tolerated."""
    return _slice_keys(
        spark, tables_dir, assign=assign, start_offsets=start_offsets, end_offsets=end_offsets, fail_on_data_loss=False
    )


SLICE_FROM_TIME_SQL = slice_sql("topic = 'alerts'", "coalesce(f_s, b_begin)", "b_end", start="2025-03-08 00:00:00")


def slice_from_time(
    spark: SparkSession, tables_dir: str, topic: str = "alerts", start: str = "2025-03-08 00:00:00", tz: str = "UTC"
) -> DataFrame:
    """From the first record at or after ``start`` (else the beginning) to the latest offset."""
    return _slice_keys(spark, tables_dir, topics=topic, start_time=start, time_format=ISO, tz=tz, end_offsets="latest")


SLICE_UNTIL_TIME_SQL = slice_sql("topic = 'payments'", "b_begin", "coalesce(f_e, b_end)", end="2025-03-06 00:00:00")


def slice_until_time(
    spark: SparkSession, tables_dir: str, topic: str = "payments", end: str = "2025-03-06 00:00:00", tz: str = "UTC"
) -> DataFrame:
    """From the earliest offset up to, not including, the first record at or after ``end``."""
    return _slice_keys(spark, tables_dir, topics=topic, start_offsets="earliest", end_time=end, time_format=ISO, tz=tz)


SLICE_TIME_INTERVAL_SQL = slice_sql(
    "topic = 'web.clicks'", "coalesce(f_s, b_begin)", "coalesce(f_e, b_end)", "2025-03-05 00:00:00", "2025-03-08 00:00:00"
)


def slice_time_interval(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "web.clicks",
    start: str = "2025-03-05 00:00:00",
    end: str = "2025-03-08 00:00:00",
    tz: str = "UTC",
    start_offsets: str = '{"web.clicks":{"0":0}}',
) -> DataFrame:
    """Offsets between a start and an end time; the (checked) starting offsets are ignored."""
    return _slice_keys(
        spark, tables_dir, topics=topic, start_time=start, end_time=end, time_format=ISO, tz=tz, start_offsets=start_offsets
    )


SLICE_TIME_TO_OFFSET_SQL = slice_sql(
    """topic = 'sensor.raw' AND "partition" IN (0, 1)""",
    "coalesce(f_s, b_begin)",
    resolved("eo"),
    start="2025-03-10 00:00:00",
    ctes=(offsets_values("eo", [("sensor.raw", 0, -1), ("sensor.raw", 1, 5000000000)]),),
    joins='LEFT JOIN eo USING (topic, "partition")',
)


def slice_time_to_offset(
    spark: SparkSession,
    tables_dir: str,
    assign: str = '{"sensor.raw":[0,1]}',
    start: str = "2025-03-10 00:00:00",
    end_offsets: str = '{"sensor.raw":{"0":-1,"1":5000000000}}',
    tz: str = "UTC",
) -> DataFrame:
    """From a start time up to explicit per-partition end offsets; loss tolerated."""
    return _slice_keys(
        spark, tables_dir, assign=assign, start_time=start, time_format=ISO, tz=tz, end_offsets=end_offsets,
        fail_on_data_loss=False,
    )


SLICE_OFFSET_TO_TIME_SQL = slice_sql(
    """topic = 'app.logs' AND "partition" IN (0, 1, 2)""",
    resolved("so"),
    "coalesce(f_e, b_end)",
    end="2025-03-12 00:00:00",
    ctes=(offsets_values("so", [("app.logs", 0, -2), ("app.logs", 1, -2), ("app.logs", 2, 2000000000)]),),
    joins='LEFT JOIN so USING (topic, "partition")',
)


def slice_offset_to_time(
    spark: SparkSession,
    tables_dir: str,
    assign: str = '{"app.logs":[0,1,2]}',
    start_offsets: str = '{"app.logs":{"0":-2,"1":-2,"2":2000000000}}',
    end: str = "2025-03-12 00:00:00",
    tz: str = "UTC",
) -> DataFrame:
    """From explicit per-partition start offsets up to an end time; loss tolerated."""
    return _slice_keys(
        spark, tables_dir, assign=assign, start_offsets=start_offsets, end_time=end, time_format=ISO, tz=tz,
        fail_on_data_loss=False,
    )


SLICE_RECENT_SQL = slice_sql("topic = 'inventory.state'", "greatest(b_begin, b_end - 25)", "b_end")


def slice_recent(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "inventory.state",
    recent: int = 25,
    start: str = "20250301",
    time_format: str = "yyyyMMdd",
) -> DataFrame:
    """The last ``recent`` offsets of each partition; the (checked) start time is ignored."""
    return _slice_keys(spark, tables_dir, topics=topic, recent=recent, start_time=start, time_format=time_format, tz="UTC")


SLICE_RECENT_TO_OFFSET_SQL = slice_sql(
    """topic = 'payments' AND "partition" IN (0, 1, 2)""",
    "greatest(b_begin, b_end - 100)",
    resolved("eo"),
    ctes=(offsets_values("eo", [("payments", 0, -1), ("payments", 1, -1), ("payments", 2, 0)]),),
    joins='LEFT JOIN eo USING (topic, "partition")',
)


def slice_recent_to_offset(
    spark: SparkSession,
    tables_dir: str,
    assign: str = '{"payments":[0,1,2]}',
    recent: int = 100,
    end_offsets: str = '{"payments":{"0":-1,"1":-1,"2":0}}',
) -> DataFrame:
    """The last ``recent`` offsets of each partition, cut short by explicit end offsets."""
    return _slice_keys(spark, tables_dir, assign=assign, recent=recent, end_offsets=end_offsets, fail_on_data_loss=False)


SLICE_FORMATTED_TIME_SQL = slice_sql(
    "topic = 'audit.trail'", "coalesce(f_s, b_begin)", "coalesce(f_e, b_end)", "2025-03-05 13:30:00", "2025-03-06 22:00:00"
)


def slice_formatted_time(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "audit.trail",
    start: str = "20250305 083000 0",
    end: str = "20250306 170000 0",
    time_format: str = "yyyyMMdd HHmmss S",
    tz: str = "America/New_York",
) -> DataFrame:
    """A time slice whose bounds are written in a custom pattern and a named zone."""
    return _slice_keys(spark, tables_dir, topics=topic, start_time=start, end_time=end, time_format=time_format, tz=tz)


SLICE_TIME_INTERVAL_SKIP_IDLE_SQL = slice_sql(
    "topic = 'alerts'", "coalesce(f_s, b_end)", "coalesce(f_e, b_end)", "2025-03-08 00:00:00", "2025-03-12 00:00:00"
)


def slice_time_interval_skip_idle(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "alerts",
    start: str = "2025-03-08 00:00:00",
    end: str = "2025-03-12 00:00:00",
    tz: str = "UTC",
) -> DataFrame:
    """A time-interval slice that skips partitions with nothing at or after the start."""
    return _slice_keys(
        spark, tables_dir, topics=topic, start_time=start, end_time=end, time_format=ISO, tz=tz, on_no_match="latest"
    )


MATCH_COUNTS_BY_PARTITION_SQL = f"""
WITH r AS (
  SELECT topic, "partition", "offset", min("timestamp") AS ts, bool_or({bytes_contains("value", "yes")}) AS m
  FROM records GROUP BY ALL
), b AS (
  SELECT topic, "partition",
    coalesce(min(CASE WHEN ts >= {utc("2025-03-05 00:00:00")} THEN "offset" END), min("offset")) AS f,
    coalesce(min(CASE WHEN ts >= {utc("2025-03-12 00:00:00")} THEN "offset" END), max("offset") + 1) AS u
  FROM r GROUP BY ALL
)
SELECT topic, "partition",
  count(*) FILTER (WHERE "offset" >= f AND "offset" < u) AS records,
  count(*) FILTER (WHERE "offset" >= f AND "offset" < u AND m) AS matches
FROM r JOIN b USING (topic, "partition") GROUP BY topic, "partition"
"""


def match_counts_by_partition(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-03-05 00:00:00",
    end: str = "2025-03-12 00:00:00",
    tz: str = "UTC",
    text: str = "yes",
) -> DataFrame:
    """Per partition of every topic: records in a time slice and those containing ``text``."""
    records = read_table(spark, tables_dir, "records")
    ranges = slicing.slice_ranges(records, start_time=start, end_time=end, time_format=ISO, tz=tz)
    rows = slicing.collect_ranges(ranges)
    if rows is not None:
        sliced = slicing.fetch_collected(records, rows)
        every = spark.createDataFrame([(r["topic"], r["partition"]) for r in rows], "topic string, partition int")
    else:
        ensure_checkpoint_dir(spark)
        ranges = ranges.checkpoint(eager=True)
        sliced = slicing.fetch_ranges(records, ranges)
        every = ranges.select(*TP)
    per = sliced.select(*RECORD_KEY, contains_bytes("value", text).alias("_m")).groupBy(*RECORD_KEY).agg(
        F.max("_m").alias("_m")
    )
    counts = per.groupBy(*TP).agg(F.count("*").alias("records"), F.sum(F.col("_m").cast("bigint")).alias("matches"))
    return every.join(counts, on=TP, how="left").select(
        *TP, F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("matches", F.lit(0)).alias("matches")
    )


FAILED_PAYMENTS_IN_WINDOW_SQL = f"""
WITH s AS ({slice_sql("topic = 'payments'", "coalesce(f_s, b_begin)", "coalesce(f_e, b_end)",
                      "2025-03-05 00:00:00", "2025-03-10 00:00:00",
                      select='sel."partition", sel."offset", sel.value')}),
j AS (SELECT "partition", "offset", try(json(try(decode(value)))) AS j FROM s),
p AS (
  SELECT "partition", "offset", j ->> '$.account' AS account, j ->> '$.status' AS status,
    CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN (j ->> '$.amount')::DOUBLE
         WHEN json_type(j, '$.amount_minor') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.amount_minor')::BIGINT / 100.0
    END AS amount
  FROM j WHERE json_type(j) = 'OBJECT'
)
SELECT "partition", "offset", account, amount FROM p WHERE status = 'failed' AND amount > 500
"""


def failed_payments_in_window(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2025-03-05 00:00:00",
    end: str = "2025-03-10 00:00:00",
    tz: str = "UTC",
    min_amount: float = 500.0,
) -> DataFrame:
    """Failed payments above an amount in a time slice of the payments topic.

    The amount is the JSON number ``amount``, else the JSON integer ``amount_minor`` / 100.
    Payloads that do not parse are skipped.
    """
    records = read_table(spark, tables_dir, "records")
    sliced = slicing.slice_log(
        records, topics="payments", start_time=start, end_time=end, time_format=ISO, tz=tz, dedupe=False
    )
    schema = "account STRING, status STRING, amount DOUBLE, amount_minor BIGINT"
    parsed = decode_json(sliced.select(*RECORD_KEY, "value"), schema)
    amount = F.coalesce(F.col("amount"), F.col("amount_minor") / F.lit(100.0))
    out = parsed.where(F.col("status") == "failed").withColumn("amount", amount).where(F.col("amount") > min_amount)
    return out.select("partition", "offset", "account", "amount").dropDuplicates(["partition", "offset"])


TIME_SLICE_VS_FILTER_DIFF_SQL = f"""
WITH s AS ({slice_sql("topic IN ('payments', 'web.clicks')", "coalesce(f_s, b_begin)", "coalesce(f_e, b_end)",
                      "2025-03-05 00:00:00", "2025-03-08 00:00:00")}),
f AS (
  SELECT DISTINCT topic, "partition", "offset" FROM records
  WHERE topic IN ('payments', 'web.clicks')
    AND "timestamp" >= {utc("2025-03-05 00:00:00")} AND "timestamp" < {utc("2025-03-08 00:00:00")}
)
SELECT topic, "partition", "offset", 'slice_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM f)
UNION ALL
SELECT topic, "partition", "offset", 'filter_only' AS side FROM (SELECT * FROM f EXCEPT SELECT * FROM s)
"""


def time_slice_vs_filter_diff(
    spark: SparkSession,
    tables_dir: str,
    topics: str = "payments,web.clicks",
    start: str = "2025-03-05 00:00:00",
    end: str = "2025-03-08 00:00:00",
    tz: str = "UTC",
) -> DataFrame:
    """Records in exactly one of a time slice by offsets and a plain timestamp filter.

    Both memberships are computed as flags in one pass over the selected topics.
    """
    records = select_partitions(read_table(spark, tables_dir, "records"), topics=topics)
    ranges = slicing.slice_ranges(records, start_time=start, end_time=end, time_format=ISO, tz=tz)
    in_slice = slicing.flag_ranges(records, ranges, "_slice")
    s = parse_time_micros(spark, start, ISO, tz)
    e = parse_time_micros(spark, end, ISO, tz)
    in_filter = (F.col("timestamp") >= time_literal(s)) & (F.col("timestamp") < time_literal(e))
    flagged = in_slice.select(*RECORD_KEY, "_slice", in_filter.alias("_filter")).distinct()
    diff = flagged.where(F.col("_slice") != F.col("_filter"))
    return diff.select(*RECORD_KEY, F.when(F.col("_slice"), "slice_only").otherwise("filter_only").alias("side"))


SQL_OVER_SLICE_SQL = f"""
WITH s AS ({slice_sql("topic = 'app.logs'", "coalesce(f_s, b_begin)", "coalesce(f_e, b_end)",
                      "2025-03-10 00:00:00", "2025-03-20 00:00:00", select='sel.topic, sel."partition", sel."offset", sel.value')})
SELECT count(*) AS n FROM s WHERE {bytes_contains("value", "yes")}
"""


def register_slice(name: str, log: DataFrame, **bounds) -> DataFrame:
    """Slice a log (see :func:`logslice.operators.slicing.slice_log`) and name it as a view."""
    df = slicing.slice_log(log, **bounds)
    df.createOrReplaceTempView(name)
    return df


def chain_sql(spark: SparkSession, statements: list[tuple[str, str]], args: dict | None = None) -> DataFrame:
    """Run ``(sql, name)`` statements in order, naming each result as a view; return the last.

    ``args`` are named parameters (``:name`` in the statements).
    """
    df = None
    for sql, name in statements:
        df = spark.sql(sql, args=args) if args else spark.sql(sql)
        df.createOrReplaceTempView(name)
    if df is None:
        raise ValueError("no statements")
    return df


def sql_over_slice(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "app.logs",
    start: str = "20250310",
    end: str = "20250320",
    time_format: str = "yyyyMMdd",
    tz: str = "UTC",
    like: str = "%yes%",
) -> DataFrame:
    """Name a time slice ``table1`` and chain SQL over it: text as ``table2``, then a count.

    The slice's options are checked before it is read.
    """
    register_slice(
        "table1", read_table(spark, tables_dir, "records"),
        topics=topic, start_time=start, end_time=end, time_format=time_format, tz=tz, dedupe=False,
    )
    # Copies of a record are counted once by its key, so no payload is shuffled.
    return chain_sql(
        spark,
        [
            ("SELECT topic, partition, `offset`, CAST(value AS STRING) AS textValue FROM table1", "table2"),
            ("SELECT count(DISTINCT topic, partition, `offset`) AS n FROM table2 WHERE textValue LIKE :pattern", "output"),
        ],
        args={"pattern": like},
    )


EXTRACT_TIME_WINDOW_VALID_SQL = slice_sql(
    "topic = 'app.logs'", "coalesce(f_s, b_begin)", "coalesce(f_e, b_end)", "2025-03-10 00:00:00", "2025-03-12 00:00:00",
    select='sel.topic, sel."partition", sel."offset", decode(sel.value) AS text_value',
).replace("FROM records WHERE", "FROM records WHERE (value IS NULL OR try(decode(value)) IS NOT NULL) AND")


def extract_time_window(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "app.logs",
    start: str = "20250310",
    end: str = "20250312",
    time_format: str = "yyyyMMdd",
    tz: str = "UTC",
    target: str | None = None,
) -> DataFrame:
    """Write a topic's payloads between two formatted times as text rows to a folder.

    Returns the folder read back. Times are checked before anything is read.
    """
    records = read_table(spark, tables_dir, "records")
    sliced = slicing.slice_log(
        records, topics=topic, start_time=start, end_time=end, time_format=time_format, tz=tz, dedupe=False
    )
    text = sliced.select(*RECORD_KEY, as_text("value").alias("text_value")).dropDuplicates(RECORD_KEY)
    out = target or new_work_dir(spark, "extract")
    text.write.mode("append").parquet(out)
    return spark.read.parquet(out).select(*RECORD_KEY, "text_value")


REPLAY_SLICE_TO_TOPIC_SQL = slice_sql(
    "topic = 'alerts'", "coalesce(f_s, b_begin)", "coalesce(f_e, b_end)", "2025-03-06 00:00:00", "2025-03-09 00:00:00",
    select="""sel.key, sel.value, 'alerts.replay' AS topic, sel."partition", sel."offset", sel."timestamp",
              sel."timestampType", sel.headers""",
)


def replay_slice_to_topic(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "alerts",
    new_topic: str = "alerts.replay",
    start: str = "2025-03-06 00:00:00",
    end: str = "2025-03-09 00:00:00",
    tz: str = "UTC",
    target: str | None = None,
) -> DataFrame:
    """Copy a time slice of one topic into a log folder under a new topic name.

    Offsets, payloads and every other column are kept; the folder is read back.
    """
    records = read_table(spark, tables_dir, "records")
    sliced = slicing.slice_log(records, topics=topic, start_time=start, end_time=end, time_format=ISO, tz=tz)
    out = target or new_work_dir(spark, "replay")
    write_log(sliced, out, topic=new_topic)
    return read_archive(spark, out).where(F.col("topic") == new_topic).select(*LOG_COLUMNS)
