"""Saved slice requests: option strings as users typed them, checked the way a read checks them.

A request row holds ``subscribe``, ``subscribe_pattern``, ``assign``,
``starting_offsets``, ``ending_offsets``, ``starting_time``, ``ending_time``,
``time_format``, ``tz``, ``recent_num``, ``multiply_factor``,
``max_size_per_partition``, ``fail_on_data_loss`` and ``value_like``. Options are
trimmed and blank means absent. All checks are column expressions, so any number of
requests is checked in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logslice.functions.offsets_json import offsets_map
from logslice.functions.strict_json import parse_object
from logslice.functions.times import parse_time_column
from logslice.schema import TP
from logslice.session import ensure_checkpoint_dir

OPTION_COLUMNS = [
    "subscribe",
    "subscribe_pattern",
    "assign",
    "starting_offsets",
    "ending_offsets",
    "starting_time",
    "ending_time",
    "time_format",
    "tz",
    "recent_num",
    "multiply_factor",
    "max_size_per_partition",
    "fail_on_data_loss",
    "value_like",
]

# The checks in the order they are applied; the first that fails names the problem.
PROBLEMS = [
    "selector",
    "assign",
    "start_offsets",
    "end_offsets",
    "offsets_json",
    "time_format",
    "time",
    "number",
    "range",
    "loss_flag",
]

_INT = r"^[+-]?[0-9]+$"


def _opt(name: str) -> Column:
    v = F.trim(F.col(name))
    return F.when(v != "", v)


def normalized(requests: DataFrame) -> DataFrame:
    """Trim every option and turn blanks into nulls."""
    return requests.select(*[c for c in requests.columns if c not in OPTION_COLUMNS], *[_opt(c).alias(c) for c in OPTION_COLUMNS])


def _has_offset(m: Column, value: int) -> Column:
    return F.exists(F.map_values(m), lambda inner: F.exists(F.map_values(inner), lambda v: v == value))


def _is_word(c: Column, word: str) -> Column:
    return F.coalesce(F.lower(c) == word, F.lit(False))


def _int_ok(c: Column) -> Column:
    return c.isNull() | (c.rlike(_INT) & c.try_cast("bigint").isNotNull())


def with_parsed_options(requests: DataFrame, default_tz: str) -> DataFrame:
    """Normalized options plus parsed forms: topic list, assignment, offsets maps, times, numbers."""
    r = normalized(requests)
    topics = F.filter(F.transform(F.split(F.col("subscribe"), ","), lambda t: F.trim(t)), lambda t: t != "")
    assign = parse_object(F.col("assign"), "map<string,array<bigint>>")
    assign_ok = assign.isNotNull() & F.forall(
        F.map_values(assign), lambda ps: ps.isNotNull() & F.forall(ps, lambda p: p.isNotNull())
    )
    start_time = parse_time_column(F.col("starting_time"), F.col("time_format"), F.col("tz"), default_tz)
    end_time = parse_time_column(F.col("ending_time"), F.col("time_format"), F.col("tz"), default_tz)
    return r.select(
        "*",
        F.when(F.col("subscribe").isNotNull(), topics).alias("_topics"),
        F.when(assign_ok, assign).alias("_assign"),
        offsets_map(F.col("starting_offsets")).alias("_start_map"),
        offsets_map(F.col("ending_offsets")).alias("_end_map"),
        start_time.alias("_start_ts"),
        end_time.alias("_end_ts"),
    )


def problem_column() -> Column:
    """The first failing check of a request parsed by :func:`with_parsed_options`, else null."""
    n_selectors = (
        F.col("subscribe").isNotNull().cast("int")
        + F.col("subscribe_pattern").isNotNull().cast("int")
        + F.col("assign").isNotNull().cast("int")
    )
    selector_bad = (n_selectors != 1) | (F.col("subscribe").isNotNull() & (F.size("_topics") == 0))
    assign_bad = F.col("assign").isNotNull() & F.col("_assign").isNull()
    so, eo = F.col("starting_offsets"), F.col("ending_offsets")
    start_bad = _is_word(so, "latest") | F.coalesce(_has_offset(F.col("_start_map"), -1), F.lit(False))
    end_bad = _is_word(eo, "earliest") | F.coalesce(_has_offset(F.col("_end_map"), -2), F.lit(False))
    so_word = _is_word(so, "earliest") | _is_word(so, "latest")
    eo_word = _is_word(eo, "earliest") | _is_word(eo, "latest")
    json_bad = (so.isNotNull() & ~so_word & F.col("_start_map").isNull()) | (
        eo.isNotNull() & ~eo_word & F.col("_end_map").isNull()
    )
    any_time = F.col("starting_time").isNotNull() | F.col("ending_time").isNotNull()
    format_bad = any_time & F.col("time_format").isNull()
    time_bad = (F.col("starting_time").isNotNull() & F.col("_start_ts").isNull()) | (
        F.col("ending_time").isNotNull() & F.col("_end_ts").isNull()
    )
    numbers = ["recent_num", "multiply_factor", "max_size_per_partition"]
    number_bad = ~(_int_ok(F.col("recent_num")) & _int_ok(F.col("multiply_factor")) & _int_ok(F.col("max_size_per_partition")))
    as_long = {c: F.col(c).try_cast("bigint") for c in numbers}
    range_bad = (
        F.coalesce(as_long["multiply_factor"] <= 0, F.lit(False))
        | F.coalesce(as_long["max_size_per_partition"] <= 0, F.lit(False))
        | F.coalesce(as_long["recent_num"] < 0, F.lit(False))
    )
    flag = F.lower(F.col("fail_on_data_loss"))
    flag_bad = F.col("fail_on_data_loss").isNotNull() & ~flag.isin("true", "false")
    checks = [selector_bad, assign_bad, start_bad, end_bad, json_bad, format_bad, time_bad, number_bad, range_bad, flag_bad]
    out = F.lit(None).cast("string")
    for name, bad in reversed(list(zip(PROBLEMS, checks, strict=True))):
        out = F.when(F.coalesce(bad, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def validate_requests(requests: DataFrame, default_tz: str) -> DataFrame:
    """``request_id, valid, problem`` for every saved request."""
    parsed = with_parsed_options(requests, default_tz)
    return parsed.select("request_id", problem_column().alias("problem")).select(
        "request_id", F.col("problem").isNull().alias("valid"), "problem"
    )


def is_regex(pattern: Column) -> Column:
    """Whether a text compiles as a Java regular expression."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def selected_partitions(req: DataFrame, tps: DataFrame) -> DataFrame:
    """``request_id, topic, partition`` for each request's selector over the log's partitions."""
    by_list = req.where(F.col("_topics").isNotNull()).select("request_id", F.explode("_topics").alias("topic"))
    by_list = by_list.join(tps, on="topic")
    by_assign = (
        req.where(F.col("_assign").isNotNull())
        .select("request_id", F.explode("_assign").alias("topic", "_ps"))
        .select("request_id", "topic", F.explode("_ps").alias("_p"))
        .select("request_id", "topic", F.col("_p").try_cast("int").alias("partition"))
        .join(tps, on=["topic", "partition"])
    )
    # Patterns are matched against the (small) list of the log's partitions.
    patterns = req.where(F.col("subscribe_pattern").isNotNull()).select(
        "request_id", F.when(is_regex(F.col("subscribe_pattern")), F.concat(F.lit("^(?:"), F.col("subscribe_pattern"), F.lit(")$"))).alias("_re")
    )
    by_pattern = patterns.join(tps, F.expr("topic rlike _re")).select("request_id", "topic", "partition")
    return by_list.unionByName(by_assign).unionByName(by_pattern).distinct()


def _lookup(m: str) -> Column:
    return F.element_at(F.element_at(F.col(m), F.col("topic")), F.col("partition").cast("string"))


def time_rank(ts: Column, times: list[int]) -> Column:
    """How many of ``times`` (distinct epoch microseconds, ascending) are at or before ``ts``.

    A balanced tree of comparisons, so each value costs about log2(len(times)) of them;
    a null ``ts`` ranks 0.
    """

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(ts >= F.timestamp_micros(F.lit(times[mid - 1])), tree(mid, hi)).otherwise(tree(lo, mid - 1))

    return tree(0, len(times))


def bounds_at_times(log: DataFrame, times: list[int]) -> tuple[DataFrame, DataFrame]:
    """Per partition its offset extents, and its first offset at or after each of ``times``.

    Returns ``topic, partition, begin_offset, end_offset`` and ``topic, partition, t,
    first_offset`` (``t`` in epoch microseconds; times after a partition's last timestamp
    are left out). Each record is ranked by the times at or before its timestamp, the
    log is reduced to the smallest and largest offset per partition and rank (combined
    map-side), and a suffix minimum over those at most ``len(times) + 1`` rows per
    partition gives, for every time, the smallest offset of a record at or after it.
    """
    ranked = log.select(*TP, "offset", time_rank(F.col("timestamp"), times).alias("_b"))
    per_rank = ranked.groupBy(*TP, "_b").agg(F.min("offset").alias("_m"), F.max("offset").alias("_x"))
    extents = per_rank.groupBy(*TP).agg(F.min("_m").alias("begin_offset"), (F.max("_x") + 1).alias("end_offset"))
    if not times:
        return extents, log.sparkSession.createDataFrame([], "topic string, partition int, t bigint, first_offset bigint")
    down = Window.partitionBy(*TP).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy(*TP).orderBy("_b")
    suffix = per_rank.select(
        *TP,
        "_b",
        F.min("_m").over(down).alias("first_offset"),
        F.coalesce(F.lag("_b").over(up), F.lit(0)).alias("_p"),
    )
    # A record of rank b is at or after times 0 .. b-1; the smallest rank present above a
    # time's index therefore gives that time's first offset, and each rank answers the
    # time indexes between the rank present below it and itself.
    idx = suffix.where(F.col("_b") > F.col("_p")).select(
        *TP, "first_offset", F.explode(F.sequence(F.col("_p"), F.col("_b") - 1)).alias("_j")
    )
    t = F.element_at(F.array(*[F.lit(x) for x in times]), F.col("_j") + 1)
    return extents, idx.select(*TP, t.cast("bigint").alias("t"), "first_offset")


def run_requests(requests: DataFrame, log: DataFrame, default_tz: str) -> DataFrame:
    """Run every valid request against ``log`` together and report what each returns.

    Output per valid request: ``request_id, status`` (``ok``, ``offset_coverage`` when
    explicit offsets do not name exactly the selected partitions, ``bad_pattern`` when the
    topic pattern is not a regular expression, ``data_loss`` when
    offsets outside the log are asked for and loss is not tolerated), ``partitions``,
    ``read_tasks`` (chunks by factor or size, one per partition otherwise), ``records``
    and ``matches`` of ``value_like``. Repeated copies of a record count once.

    All requests share one aggregate over the log's offsets and timestamps, which finds
    every distinct time bound among them at once (``bounds_at_times``), and one pass over
    the records' keys; each record is paired with the requests whose ranges hold it.
    """
    from logslice.functions.text import like_bytes
    from logslice.operators.slicing import join_ranges

    parsed = with_parsed_options(requests, default_tz).withColumn("_problem", problem_column())
    req = parsed.where(F.col("_problem").isNull()).select(
        "request_id",
        "_topics",
        "subscribe_pattern",
        "_assign",
        F.lower(F.col("starting_offsets")).alias("_so_word"),
        "_start_map",
        F.lower(F.col("ending_offsets")).alias("_eo_word"),
        "_end_map",
        F.unix_micros("_start_ts").alias("_s"),
        F.unix_micros("_end_ts").alias("_e"),
        F.col("recent_num").try_cast("bigint").alias("_recent"),
        F.col("multiply_factor").try_cast("bigint").alias("_factor"),
        F.col("max_size_per_partition").try_cast("bigint").alias("_size"),
        F.coalesce(F.lower(F.col("fail_on_data_loss")) == "true", F.lit(True)).alias("_strict"),
        "value_like",
        (F.col("subscribe_pattern").isNotNull() & ~is_regex(F.col("subscribe_pattern"))).alias("_no_regex"),
    )
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)
    # The parsed requests feed every later step; pin them once in the checkpoint folder.
    req = req.checkpoint(eager=True)
    times = sorted(
        r["t"]
        for r in req.select(F.explode(F.array("_s", "_e")).alias("t")).where(F.col("t").isNotNull()).distinct().collect()
    )
    patterns = sorted(
        r["value_like"] for r in req.select("value_like").where(F.col("value_like").isNotNull()).distinct().collect()
    )
    bounds, firsts = bounds_at_times(log.select("topic", "partition", "offset", "timestamp"), times)
    tps = bounds.select("topic", "partition")
    sel = selected_partitions(req, tps)
    per = sel.join(req, on="request_id").join(bounds, on=["topic", "partition"])
    for col, name in (("_s", "_fs"), ("_e", "_fe")):
        at = firsts.select(*TP, F.col("t").alias(col), F.col("first_offset").alias(name))
        per = per.join(at, on=[*TP, col], how="left")
    begin, end = F.col("begin_offset"), F.col("end_offset")

    def resolved(c: Column) -> Column:
        return F.when(c == -2, begin).when(c == -1, end).otherwise(c)

    start_explicit = F.col("_recent").isNull() & F.col("_s").isNull() & F.col("_start_map").isNotNull()
    end_explicit = (F.col("_recent").isNotNull() | F.col("_e").isNull()) & F.col("_end_map").isNotNull()
    from_c = (
        F.when(F.col("_recent").isNotNull(), F.greatest(begin, end - F.col("_recent")))
        .when(F.col("_s").isNotNull(), F.coalesce(F.col("_fs"), begin))
        .when(start_explicit, resolved(_lookup("_start_map")))
        .otherwise(begin)
    )
    until_c = (
        F.when(F.col("_recent").isNull() & F.col("_e").isNotNull(), F.coalesce(F.col("_fe"), end))
        .when(end_explicit, resolved(_lookup("_end_map")))
        .otherwise(end)
    )
    per = per.select(
        "request_id", "topic", "partition", "_strict", "_factor", "_size",
        from_c.alias("from_offset"), until_c.alias("until_offset"), "begin_offset", "end_offset",
        (start_explicit & _lookup("_start_map").isNull()).alias("_s_missing"),
        (end_explicit & _lookup("_end_map").isNull()).alias("_e_missing"),
    )
    # Per request and partition: the range and its checks, computed by one pass over the
    # log's offsets and timestamps and pinned for the two steps that use it.
    per = per.checkpoint(eager=True)
    named = req.select(
        "request_id",
        F.explode(
            F.concat(
                F.when(
                    F.col("_recent").isNull() & F.col("_s").isNull() & F.col("_start_map").isNotNull(),
                    F.map_entries("_start_map"),
                ).otherwise(F.array().cast("array<struct<key:string,value:map<string,bigint>>>")),
                F.when(
                    (F.col("_recent").isNotNull() | F.col("_e").isNull()) & F.col("_end_map").isNotNull(),
                    F.map_entries("_end_map"),
                ).otherwise(F.array().cast("array<struct<key:string,value:map<string,bigint>>>")),
            )
        ).alias("_t"),
    ).select("request_id", F.col("_t.key").alias("topic"), F.explode(F.map_keys("_t.value")).alias("_p"))
    unknown = named.select("request_id", "topic", F.col("_p").try_cast("int").alias("partition")).join(
        sel, on=["request_id", "topic", "partition"], how="left_anti"
    ).groupBy("request_id").agg(F.count("*").alias("_unknown"))
    nonempty = F.col("from_offset") < F.col("until_offset")
    lost = nonempty & ((F.col("from_offset") < F.col("begin_offset")) | (F.col("until_offset") > F.col("end_offset")))
    tasks = (
        F.when(F.col("_factor").isNotNull() & (F.expr("(until_offset - from_offset) div _factor") > 0),
               F.expr("(until_offset - from_offset + (until_offset - from_offset) div _factor - 1) div ((until_offset - from_offset) div _factor)"))
        .when(F.col("_factor").isNotNull(), F.lit(1))
        .when(F.col("_size").isNotNull(), F.when(nonempty, F.expr("(until_offset - from_offset + _size - 1) div _size")).otherwise(F.lit(0)))
        .otherwise(F.lit(1))
    )
    summary = per.groupBy("request_id").agg(
        F.count("*").alias("partitions"),
        F.sum(tasks).cast("bigint").alias("read_tasks"),
        F.max((F.col("_s_missing") | F.col("_e_missing")).cast("int")).alias("_missing"),
        F.max((lost & F.col("_strict")).cast("int")).alias("_lost"),
    )
    status = summary.join(unknown, on="request_id", how="left").select(
        "request_id",
        "partitions",
        "read_tasks",
        F.when((F.col("_missing") > 0) | (F.coalesce("_unknown", F.lit(0)) > 0), "offset_coverage")
        .when(F.col("_lost") > 0, "data_loss")
        .otherwise("ok")
        .alias("status"),
    )
    runnable = per.join(status.where(F.col("status") == "ok").select("request_id"), on="request_id", how="left_semi")
    ranges = runnable.where(nonempty).join(
        req.select("request_id", F.array_position(F.array(*[F.lit(p) for p in patterns] or [F.lit(None)]), F.col("value_like")).alias("_li")),
        on="request_id",
    ).select("topic", "partition", "from_offset", "until_offset", "request_id", "_li")
    flags = F.array(*[like_bytes("value", p) for p in patterns]) if patterns else F.array(F.lit(False))
    keys = log.select("topic", "partition", "offset", flags.alias("_flags")).dropDuplicates(["topic", "partition", "offset"])
    hits = join_ranges(keys, ranges, ["request_id", "_li"])
    counts = hits.groupBy("request_id").agg(
        F.count("*").alias("records"),
        F.sum(F.when(F.col("_li") > 0, F.element_at("_flags", F.col("_li").cast("int")).cast("bigint"))).alias("matches"),
    )
    out = req.select("request_id", "value_like", "_no_regex").join(status, on="request_id", how="left").join(counts, on="request_id", how="left")
    ok = F.col("status") == "ok"
    return out.select(
        "request_id",
        F.when(F.col("_no_regex"), "bad_pattern").otherwise(F.coalesce("status", F.lit("ok"))).alias("status"),
        F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
        F.coalesce("read_tasks", F.lit(0)).cast("bigint").alias("read_tasks"),
        F.when(ok | F.col("status").isNull(), F.coalesce("records", F.lit(0))).cast("bigint").alias("records"),
        F.when((ok | F.col("status").isNull()) & F.col("value_like").isNotNull(), F.coalesce("matches", F.lit(0)))
        .cast("bigint")
        .alias("matches"),
    )
