"""Slicing a log by offsets, by time, or to the last N offsets of each partition.

A slice is computed in two passes, the way a consumer first asks the broker for offsets
and then fetches:

1. :func:`slice_ranges` aggregates the selected partitions (offset and timestamp columns
   only) into one ``[from_offset, until_offset)`` range per partition;
2. :func:`fetch_ranges` returns the records inside those ranges.

Precedence of the bounds, first match wins:

=========  ==========  ==========  ==========================  =========================
recent     start time  end time    from                        until
=========  ==========  ==========  ==========================  =========================
N          ignored     ignored     max(begin, end - N)         ending offsets
-          set         set         first(start), else begin    first(end), else end
-          set         -           first(start), else begin    ending offsets
-          -           set         starting offsets            first(end), else end
-          -           -           starting offsets            ending offsets
=========  ==========  ==========  ==========================  =========================

``begin`` is a partition's smallest offset and ``end`` its largest + 1; ``first(T)`` is the
smallest offset whose timestamp is at or after T. A time slice is therefore not a
timestamp filter: times become offsets and records are not filtered again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logslice.functions.offsets_json import offsets_table, parse_offsets_param
from logslice.functions.times import parse_times_micros, time_literal
from logslice.operators.extents import first_offset_at
from logslice.operators.selection import select_partitions
from logslice.schema import EARLIEST, LATEST, RANGES_SCHEMA, RECORD_KEY, TP

log_ = logging.getLogger(__name__)

# Ranges up to this many are turned into one literal predicate that Parquet can use to
# skip row groups; the join is then not needed at all.
MAX_LITERAL_RANGES = 256
# Ranges up to this many (one row each, about 60 bytes, so at most about 12 MB) are held
# on the driver and broadcast; beyond it they stay distributed and the fetch becomes a
# shuffle join on the partition key.
MAX_BROADCAST_RANGES = 200_000


class SliceError(ValueError):
    """A slice whose options or offsets cannot be honoured."""


class DataLossError(SliceError):
    """Requested offsets that the log no longer holds."""


@dataclass(frozen=True)
class SliceSpec:
    """Validated slice options: offsets maps stay as given, times are epoch microseconds."""

    start_offsets: object = "earliest"
    end_offsets: object = "latest"
    start_micros: int | None = None
    end_micros: int | None = None
    recent: int | None = None
    on_no_match: str = "earliest"

    @property
    def uses_start_offsets(self) -> bool:
        return self.recent is None and self.start_micros is None

    @property
    def uses_end_offsets(self) -> bool:
        return self.end_micros is None or self.recent is not None


def _is_marker(value, word: str) -> bool:
    return isinstance(value, str) and value.strip().lower() == word


def _check_offsets_option(value, name: str, forbidden_word: str, forbidden_marker: int) -> None:
    if isinstance(value, str) and value.strip().lower() in ("earliest", "latest"):
        if _is_marker(value, forbidden_word):
            raise SliceError(f"{name} cannot be {forbidden_word!r} in a bounded read")
        return
    if isinstance(value, DataFrame):
        return
    try:
        entries = parse_offsets_param(value)
    except ValueError as exc:
        raise SliceError(f"{name}: {exc}") from None
    bad = [f"{t}/{p}" for t, p, o in entries if o == forbidden_marker]
    if bad:
        raise SliceError(f"{name} cannot use {forbidden_marker} ({forbidden_word}) in a bounded read: {bad}")


def slice_spec(
    spark,
    *,
    start_offsets="earliest",
    end_offsets="latest",
    start_time=None,
    end_time=None,
    time_format: str | None = None,
    tz: str | None = None,
    recent: int | None = None,
    on_no_match: str = "earliest",
) -> SliceSpec:
    """Check slice options and parse the times. Ignored options are still checked."""
    _check_offsets_option(start_offsets, "start_offsets", "latest", LATEST)
    _check_offsets_option(end_offsets, "end_offsets", "earliest", EARLIEST)
    for name, t in (("start_time", start_time), ("end_time", end_time)):
        if isinstance(t, str) and not time_format:
            raise SliceError(f"{name} is text, so time_format is required")
    if recent is not None:
        if isinstance(recent, bool) or not isinstance(recent, int):
            raise SliceError("recent must be an integer")
        if recent < 0:
            raise SliceError("recent must not be negative")
    if on_no_match not in ("earliest", "latest"):
        raise SliceError("on_no_match must be 'earliest' or 'latest'")
    try:
        s, e = parse_times_micros(spark, [start_time, end_time], time_format, tz)
    except ValueError as exc:
        raise SliceError(str(exc)) from None
    return SliceSpec(start_offsets, end_offsets, s, e, recent, on_no_match)


def partition_bounds(log: DataFrame, spec: SliceSpec, extents: DataFrame | None = None, index: DataFrame | None = None) -> DataFrame:
    """Per partition: ``begin_offset``, ``end_offset`` and the first offsets at the two times.

    With ``extents`` (``topic, partition, begin_offset, end_offset``, e.g. what a broker
    reports) the partitions and their begin and end come from it; the time lookups still
    come from the records. With ``index``, the log's time index, both come from it and only the
    blocks that hold a bound are read.
    """
    if index is not None:
        from logslice.operators.time_index import indexed_bounds

        times = {"first_start": spec.start_micros, "first_end": spec.end_micros} if spec.recent is None else {}
        bounds = indexed_bounds(log, index, {k: t for k, t in times.items() if t is not None})
        if extents is not None:
            bounds = extents.select(*TP, "begin_offset", "end_offset").join(bounds.drop("begin_offset", "end_offset"), on=TP, how="left")
        return _with_first_offsets(bounds)
    aggs = []
    if extents is None:
        aggs += [F.min("offset").alias("begin_offset"), (F.max("offset") + 1).alias("end_offset")]
    times = spec.recent is None
    if times and spec.start_micros is not None:
        aggs.append(first_offset_at(spec.start_micros).alias("first_start"))
    if times and spec.end_micros is not None:
        aggs.append(first_offset_at(spec.end_micros).alias("first_end"))
    if extents is None:
        bounds = log.groupBy(*TP).agg(*aggs)
    else:
        bounds = extents.select(*TP, "begin_offset", "end_offset")
        if aggs:
            # Records before both times change nothing.
            earliest = min(t for t in (spec.start_micros, spec.end_micros) if t is not None)
            late = log.where(F.col("timestamp") >= time_literal(earliest))
            bounds = bounds.join(late.groupBy(*TP).agg(*aggs), on=TP, how="left")
    return _with_first_offsets(bounds)


def _with_first_offsets(bounds: DataFrame) -> DataFrame:
    for name in ("first_start", "first_end"):
        if name not in bounds.columns:
            bounds = bounds.withColumn(name, F.lit(None).cast("bigint"))
    return bounds


# Offsets maps given as parameters up to this size become a literal map lookup.
MAX_LITERAL_OFFSETS = 10_000


def _explicit(bounds: DataFrame, offsets, name: str) -> DataFrame:
    """Attach the explicit offset of each partition as column ``name`` (null when unnamed)."""
    if not isinstance(offsets, DataFrame):
        entries = parse_offsets_param(offsets)
        if len(entries) <= MAX_LITERAL_OFFSETS:
            if not entries:
                return bounds.withColumn(name, F.lit(None).cast("bigint"))
            pairs = []
            for t, p, o in entries:
                pairs += [F.struct(F.lit(t).alias("t"), F.lit(p).alias("p")), F.lit(o).cast("bigint")]
            key = F.struct(F.col("topic").alias("t"), F.col("partition").alias("p"))
            return bounds.withColumn(name, F.element_at(F.create_map(*pairs), key))
    table = offsets_table(bounds.sparkSession, offsets).withColumnRenamed("offset", name)
    return bounds.join(table, on=TP, how="left")


def _resolved(col: str) -> Column:
    return (
        F.when(F.col(col) == EARLIEST, F.col("begin_offset"))
        .when(F.col(col) == LATEST, F.col("end_offset"))
        .otherwise(F.col(col))
    )


def ranges_from_bounds(bounds: DataFrame, spec: SliceSpec) -> DataFrame:
    """Apply the precedence table to per-partition bounds."""
    begin, end = F.col("begin_offset"), F.col("end_offset")
    if spec.recent is not None:
        from_c = F.greatest(begin, end - F.lit(spec.recent))
    elif spec.start_micros is not None:
        fallback = begin if spec.on_no_match == "earliest" else end
        from_c = F.coalesce(F.col("first_start"), fallback)
    elif _is_marker(spec.start_offsets, "earliest"):
        from_c = begin
    else:
        bounds = _explicit(bounds, spec.start_offsets, "_start")
        from_c = _resolved("_start")
    if spec.recent is None and spec.end_micros is not None:
        until_c = F.coalesce(F.col("first_end"), end)
    elif _is_marker(spec.end_offsets, "latest"):
        until_c = end
    else:
        bounds = _explicit(bounds, spec.end_offsets, "_end")
        until_c = _resolved("_end")
    return bounds.select(
        *TP,
        from_c.cast("bigint").alias("from_offset"),
        until_c.cast("bigint").alias("until_offset"),
        "begin_offset",
        "end_offset",
    )


def slice_ranges(
    log: DataFrame,
    *,
    start_offsets="earliest",
    end_offsets="latest",
    start_time=None,
    end_time=None,
    time_format: str | None = None,
    tz: str | None = None,
    recent: int | None = None,
    on_no_match: str = "earliest",
    extents: DataFrame | None = None,
) -> DataFrame:
    """Which offsets of each partition a slice covers, without reading payloads.

    Returns ``topic, partition, from_offset, until_offset`` plus the partition's
    ``begin_offset`` and ``end_offset``. One aggregate over the offset and timestamp
    columns; lazily evaluated.
    """
    spec = slice_spec(
        log.sparkSession,
        start_offsets=start_offsets,
        end_offsets=end_offsets,
        start_time=start_time,
        end_time=end_time,
        time_format=time_format,
        tz=tz,
        recent=recent,
        on_no_match=on_no_match,
    )
    return ranges_from_bounds(partition_bounds(log, spec, extents), spec)


def range_predicate(rows: list[Row]) -> Column:
    """Literal predicate: the record's offset lies in one of the given partition ranges.

    Ranges are grouped by topic, so that a record is compared with each topic once and then with its own topic's ranges only.
    """
    by_topic: dict[str, list[Column]] = {}
    for r in rows:
        within = (F.col("partition") == r["partition"]) & (F.col("offset") >= r["from_offset"]) & (F.col("offset") < r["until_offset"])
        by_topic.setdefault(r["topic"], []).append(within)
    return reduce(lambda a, b: a | b, ((F.col("topic") == t) & reduce(lambda a, b: a | b, terms) for t, terms in by_topic.items()))


def offset_envelope(rows: list[Row]) -> Column | None:
    """Coarse offset envelope of many ranges, for row-group skipping.

    One ``[min from, max until)`` per partition when there are few enough partitions,
    else one per topic, else None.
    """
    per_tp: dict[tuple[str, int], list[int]] = {}
    for r in rows:
        k = (r["topic"], r["partition"])
        lo, hi = per_tp.get(k, [r["from_offset"], r["until_offset"]])
        per_tp[k] = [min(lo, r["from_offset"]), max(hi, r["until_offset"])]
    if len(per_tp) <= MAX_LITERAL_RANGES:
        terms = [
            (F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") >= lo) & (F.col("offset") < hi)
            for (t, p), (lo, hi) in per_tp.items()
        ]
        return reduce(lambda a, b: a | b, terms)
    per_topic: dict[str, list[int]] = {}
    for (t, _), (lo, hi) in per_tp.items():
        a, b = per_topic.get(t, [lo, hi])
        per_topic[t] = [min(a, lo), max(b, hi)]
    if len(per_topic) > MAX_LITERAL_RANGES:
        return None
    terms = [
        (F.col("topic") == t) & (F.col("offset") >= lo) & (F.col("offset") < hi) for t, (lo, hi) in per_topic.items()
    ]
    return reduce(lambda a, b: a | b, terms)


def _in_range(log: DataFrame, ranges: DataFrame, block: int, carry: list[str]) -> tuple[DataFrame, Column]:
    """``ranges`` cut at the edges of offset blocks, and the condition that a record of ``log`` lies in one, with the block as a key.

    A record then meets the ranges that touch its block only, not all those of its partition.
    """
    r = ranges.where(F.col("from_offset") < F.col("until_offset")).select(
        F.col("topic").alias("_r_topic"),
        F.col("partition").alias("_r_partition"),
        F.col("from_offset").alias("_r_from"),
        F.col("until_offset").alias("_r_until"),
        *carry,
        F.explode(F.expr(f"sequence(from_offset - pmod(from_offset, {block}), until_offset - 1, {block})")).alias("_r_block"),
    )
    cond = (
        (log["topic"] == r["_r_topic"])
        & (log["partition"] == r["_r_partition"])
        & (log["offset"] - F.pmod(log["offset"], F.lit(block)) == r["_r_block"])
        & (log["offset"] >= r["_r_from"])
        & (log["offset"] < r["_r_until"])
    )
    return r, cond


def _mean_length(ranges: DataFrame) -> int:
    """Blocks of the ranges' mean length cut them into no more than three times as many pieces."""
    length = ranges.where(F.col("from_offset") < F.col("until_offset")).agg(F.avg(F.col("until_offset") - F.col("from_offset"))).first()[0]
    return max(1, int(length or 1))


def _semi_join(log: DataFrame, ranges: DataFrame, broadcast: bool) -> DataFrame:
    r, cond = _in_range(log, ranges, _mean_length(ranges), [])
    return log.join(F.broadcast(r) if broadcast else r, cond, "left_semi")


def fetch_collected(log: DataFrame, rows: list[Row]) -> DataFrame:
    """Records inside ranges already held on the driver (at most ``MAX_BROADCAST_RANGES``)."""
    rows = [r for r in rows if r["from_offset"] is not None and r["until_offset"] is not None]
    rows = [r for r in rows if r["from_offset"] < r["until_offset"]]
    if not rows:
        return log.where(F.lit(False))
    if len(rows) <= MAX_LITERAL_RANGES:
        return log.where(range_predicate(rows))
    envelope = offset_envelope(rows)
    narrowed = log.where(envelope) if envelope is not None else log
    spark = log.sparkSession
    local = spark.createDataFrame(
        [(r["topic"], r["partition"], r["from_offset"], r["until_offset"]) for r in rows], RANGES_SCHEMA
    )
    return _semi_join(narrowed, local, broadcast=True)


def in_ranges(log: DataFrame, rows: list[Row] | None, flag: str) -> DataFrame:
    """``log`` with a boolean column ``flag``: whether the record lies in one of the ranges."""
    rows = [r for r in rows or [] if r["from_offset"] is not None and r["until_offset"] is not None]
    rows = [r for r in rows if r["from_offset"] < r["until_offset"]]
    if not rows:
        return log.withColumn(flag, F.lit(False))
    if len(rows) <= MAX_LITERAL_RANGES:
        return log.withColumn(flag, range_predicate(rows))
    local = log.sparkSession.createDataFrame(
        [(r["topic"], r["partition"], r["from_offset"], r["until_offset"]) for r in rows], RANGES_SCHEMA
    ).select(
        F.col("topic").alias("_r_topic"),
        F.col("partition").alias("_r_partition"),
        F.col("from_offset").alias("_r_from"),
        F.col("until_offset").alias("_r_until"),
    ).withColumn(flag, F.lit(True))
    cond = (
        (log["topic"] == local["_r_topic"])
        & (log["partition"] == local["_r_partition"])
        & (log["offset"] >= local["_r_from"])
        & (log["offset"] < local["_r_until"])
    )
    joined = log.join(F.broadcast(local), cond, "left")
    return joined.select(*log.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def flag_ranges(log: DataFrame, ranges: DataFrame, flag: str) -> DataFrame:
    """``log`` with a boolean column ``flag``: whether the record lies in one of ``ranges``.

    Ranges that fit on the driver go through :func:`in_ranges` (literal predicate or
    broadcast); more are left-joined on the partition key, where adaptive execution splits
    hot partitions. Ranges of one partition must not overlap.
    """
    cols = ranges.select(*TP, "from_offset", "until_offset")
    rows = collect_ranges(cols)
    if rows is not None:
        return in_ranges(log, rows, flag)
    r = cols.where(F.col("from_offset") < F.col("until_offset")).select(
        F.col("topic").alias("_r_topic"),
        F.col("partition").alias("_r_partition"),
        F.col("from_offset").alias("_r_from"),
        F.col("until_offset").alias("_r_until"),
        F.lit(True).alias(flag),
    )
    cond = (
        (log["topic"] == r["_r_topic"])
        & (log["partition"] == r["_r_partition"])
        & (log["offset"] >= r["_r_from"])
        & (log["offset"] < r["_r_until"])
    )
    joined = log.join(r, cond, "left")
    return joined.select(*log.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def collect_ranges(ranges: DataFrame, limit: int | None = None) -> list[Row] | None:
    """The rows of a ranges table when there are at most ``limit`` (default ``MAX_BROADCAST_RANGES``), else None."""
    limit = MAX_BROADCAST_RANGES if limit is None else limit
    rows = ranges.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def fetch_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset lies in ``[from_offset, until_offset)`` of their partition.

    ``ranges`` holds ``topic, partition, from_offset, until_offset``; a partition may have
    several ranges. Records of partitions without a range are not returned, and ranges
    reaching past the log return only what exists. The ranges are evaluated once, now.
    Small range tables become a literal filter that reaches the Parquet scan; larger ones
    are broadcast; beyond ``MAX_BROADCAST_RANGES`` they stay distributed and the log is
    joined on its partition key, where adaptive execution splits hot partitions.
    """
    cols = ranges.select(*TP, "from_offset", "until_offset")
    rows = collect_ranges(cols)
    if rows is not None:
        return fetch_collected(log, rows)
    log_.warning("more than %d ranges: fetching with a shuffle join", MAX_BROADCAST_RANGES)
    return _semi_join(log, cols.where(F.col("from_offset") < F.col("until_offset")), broadcast=False)


def fetch_tolerating_loss(log: DataFrame, ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records inside ``ranges`` plus a report of the requested offsets the log lacks.

    Returns ``(records, lost)``; ``lost`` has ``topic, partition, side, lost_from,
    lost_until`` for the head and tail pieces of each range outside the log's extent.
    """
    from logslice.operators.checks import data_loss
    from logslice.operators.extents import log_extents

    req = ranges.select(*TP, "from_offset", "until_offset")
    rows = collect_ranges(req)
    if rows is None:
        records = _semi_join(log, req, broadcast=False)
        lost = data_loss(log_extents(log, count_records=False), req)
    else:
        records = fetch_collected(log, rows)
        local = log.sparkSession.createDataFrame(
            [(r["topic"], r["partition"], r["from_offset"], r["until_offset"]) for r in rows], RANGES_SCHEMA
        )
        named = log.where(F.col("topic").isin(sorted({r["topic"] for r in rows})))
        lost = data_loss(log_extents(named, count_records=False), local)
    return records, lost


def join_ranges(log: DataFrame, ranges: DataFrame, carry: list[str]) -> DataFrame:
    """Records paired with every range that holds them, adding the ranges' ``carry`` columns.

    Ranges are broadcast when there are at most ``MAX_BROADCAST_RANGES``; otherwise the
    join shuffles on partition and offset block, which also spreads hot partitions.
    """
    cols = [*TP, "from_offset", "until_offset", *carry]
    r = ranges.select(*cols)
    rows = collect_ranges(r)
    if rows is not None:
        nonempty = [x for x in rows if x["from_offset"] is not None and x["until_offset"] is not None]
        nonempty = [x for x in nonempty if x["from_offset"] < x["until_offset"]]
        if not nonempty:
            return log.where(F.lit(False)).select(*log.columns, *[F.lit(None).cast(r.schema[c].dataType).alias(c) for c in carry])
        envelope = offset_envelope(nonempty)
        if envelope is not None:
            log = log.where(envelope)
        r = log.sparkSession.createDataFrame(nonempty, r.schema)
    r, cond = _in_range(log, r, _mean_length(r), carry)
    if rows is not None:
        r = F.broadcast(r)
    return log.join(r, cond, "inner").drop("_r_topic", "_r_partition", "_r_from", "_r_until", "_r_block")


def offset_coverage_rows(selected: list[tuple[str, int]], named: list[tuple[str, int]]) -> list[tuple]:
    sel, nam = set(selected), set(named)
    return [(t, p, "missing") for t, p in sorted(sel - nam)] + [(t, p, "unknown") for t, p in sorted(nam - sel)]


def _coverage_examples(selected: DataFrame, named: DataFrame) -> list[tuple]:
    """Up to 20 rows like those of ``offset_coverage_rows``, found by a join."""
    both = selected.select(*TP).withColumn("_s", F.lit(True)).join(
        named.select(*TP).distinct().withColumn("_n", F.lit(True)), on=TP, how="full_outer"
    )
    problems = both.where(F.col("_s").isNull() | F.col("_n").isNull()).select(
        *TP, F.when(F.col("_n").isNull(), "missing").otherwise("unknown").alias("problem")
    )
    return [tuple(r) for r in problems.limit(20).collect()]


def slice_log(
    log: DataFrame,
    *,
    topics=None,
    pattern=None,
    assign=None,
    start_offsets="earliest",
    end_offsets="latest",
    start_time=None,
    end_time=None,
    time_format: str | None = None,
    tz: str | None = None,
    recent: int | None = None,
    on_no_match: str = "earliest",
    fail_on_data_loss: bool = True,
    extents: DataFrame | None = None,
    index: DataFrame | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Records of a slice of the log.

    Optionally selects topics first (``topics``, ``pattern`` or ``assign``; at most one).
    Offsets maps are dicts or JSON text ``{"topic": {"0": 23}}`` where -2 is earliest and
    -1 latest; times are text in ``time_format`` read in zone ``tz`` (default: session
    zone), ``datetime`` values, or epoch microseconds. ``recent`` keeps the last N offsets
    of each partition. ``on_no_match="latest"`` skips partitions with nothing at or after
    the start time instead of reading them from their beginning.

    The bounds are resolved now, with one aggregate over offsets and timestamps, and then
    checked: explicit offsets must name exactly the selected partitions, and with
    ``fail_on_data_loss`` no requested offset may lie outside the log's extent. Gaps inside
    the extent are compaction, not loss. With ``dedupe`` repeated copies of a record count
    once. With ``index``, the log's current time index, the bounds need no pass over the log.
    """
    spark = log.sparkSession
    spec = slice_spec(
        spark,
        start_offsets=start_offsets,
        end_offsets=end_offsets,
        start_time=start_time,
        end_time=end_time,
        time_format=time_format,
        tz=tz,
        recent=recent,
        on_no_match=on_no_match,
    )
    if any(v is not None for v in (topics, pattern, assign)):
        log = select_partitions(log, topics=topics, pattern=pattern, assign=assign)
        if extents is not None:
            extents = select_partitions(extents, topics=topics, pattern=pattern, assign=assign)
        if index is not None:
            index = select_partitions(index, topics=topics, pattern=pattern, assign=assign)
    bounds = partition_bounds(log, spec, extents, index)
    ranges = ranges_from_bounds(bounds, spec)
    rows = collect_ranges(ranges)
    if rows is None:
        records = _slice_distributed(log, ranges, spec, fail_on_data_loss)
    else:
        records = _slice_collected(log, rows, spec, fail_on_data_loss)
    if not dedupe:
        return records
    from logslice.operators.extents import distinct_records

    return distinct_records(records)


def _slice_distributed(log: DataFrame, ranges: DataFrame, spec, fail_on_data_loss: bool) -> DataFrame:
    """Checks and fetch for slices over more partitions than fit on the driver.

    The ranges are pinned once in the checkpoint folder; the coverage and data-loss checks
    are joins whose first few problems are brought back for the error message, and the
    fetch is a shuffle join on the partition key.
    """
    from logslice.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(log.sparkSession)
    ranges = ranges.checkpoint(eager=True)
    for name, used, value in (
        ("start_offsets", spec.uses_start_offsets, spec.start_offsets),
        ("end_offsets", spec.uses_end_offsets, spec.end_offsets),
    ):
        if used and not isinstance(value, str):
            named = value if isinstance(value, DataFrame) else offsets_table(log.sparkSession, value)
            shown = _coverage_examples(ranges, named)
            if shown:
                raise SliceError(f"{name} must name exactly the selected partitions: {shown}")
    nonempty = F.col("from_offset").isNotNull() & F.col("until_offset").isNotNull() & (F.col("from_offset") < F.col("until_offset"))
    outside = (F.col("from_offset") < F.col("begin_offset")) | (F.col("until_offset") > F.col("end_offset"))
    lost = [tuple(r) for r in ranges.where(nonempty & outside).select(*TP, "from_offset", "until_offset").limit(20).collect()]
    if lost:
        if fail_on_data_loss:
            raise DataLossError(f"offsets outside the log in some partitions, for example {lost}")
        log_.warning("reading past the log's extent in some partitions; returning what exists")
    log_.warning("more than %d partitions in one slice: fetching with a shuffle join", MAX_BROADCAST_RANGES)
    return _semi_join(log, ranges.where(nonempty), broadcast=False)


def _slice_collected(log: DataFrame, rows: list[Row], spec, fail_on_data_loss: bool) -> DataFrame:
    """Checks on the driver and a literal or broadcast fetch, for ranges that fit there."""
    selected = [(r["topic"], r["partition"]) for r in rows]
    for name, used, value in (
        ("start_offsets", spec.uses_start_offsets, spec.start_offsets),
        ("end_offsets", spec.uses_end_offsets, spec.end_offsets),
    ):
        if used and not isinstance(value, str):
            if isinstance(value, DataFrame):
                named_rows = value.select(*TP).distinct().limit(MAX_BROADCAST_RANGES + 1).collect()
                if len(named_rows) > MAX_BROADCAST_RANGES:
                    problems = _coverage_examples(log.sparkSession.createDataFrame(selected, "topic string, partition int"), value)
                else:
                    problems = offset_coverage_rows(selected, [(r["topic"], r["partition"]) for r in named_rows])
            else:
                problems = offset_coverage_rows(selected, [(t, p) for t, p, _ in parse_offsets_param(value)])
            if problems:
                raise SliceError(f"{name} must name exactly the selected partitions: {problems[:20]}")
    lost = [
        (r["topic"], r["partition"], r["from_offset"], r["until_offset"])
        for r in rows
        if r["from_offset"] is not None
        and r["until_offset"] is not None
        and r["from_offset"] < r["until_offset"]
        and (r["from_offset"] < r["begin_offset"] or r["until_offset"] > r["end_offset"])
    ]
    if lost:
        if fail_on_data_loss:
            raise DataLossError(f"offsets outside the log in {len(lost)} partitions: {lost[:20]}")
        log_.warning("reading past the log's extent in %d partitions; returning what exists", len(lost))
    return fetch_collected(log, rows)


def ranges_frame(spark, rows: list[tuple]) -> DataFrame:
    """A ranges table from ``(topic, partition, from_offset, until_offset)`` tuples."""
    return spark.createDataFrame(rows, RANGES_SCHEMA)

