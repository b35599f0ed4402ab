"""Exact duplicates by Grace hashing: partition the texts until each part fits a hash table in memory.

Each pass first merges equal texts within a task, so a text with very many copies soon has few
rows, and then deals what is left out to buckets by a hash of the text. A bucket that fits in memory
goes through a hash table that compares whole texts; larger ones take another pass with another hash.
The tables are Python's ``dict``, which uses open addressing and compares complete keys.

A row is known by the merged row it went into. No more rows than one task held can share one,
so finding the results of all rows again has no hot key either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.llm.hashing import SPACES
from logslice.llm.storage import saved

BUCKET_BYTES = 16_000_000
#: Beyond that many buckets, a task takes several, one after another.
MAX_TASKS = 10_000
_HELD_ROWS = 500_000

#: ``n`` rows with one text, of which ``keep_row`` with ``keep_id`` and ``size`` code points stays.
_GROUP = "row long, text binary, n long, size long, keep_row long, keep_id long"


def _better(a: tuple, b: tuple) -> tuple:
    """Of two rows ``(size, keep_id, keep_row)``, the longer one, then that with the smaller id; no id comes last."""
    return min(a, b, key=lambda r: (-r[0], r[1] is None, r[1] or 0, r[2]))


def _add(table: dict, text: bytes, row: int, n: int, best: tuple) -> int:
    """Count ``n`` rows with a text; the row that the text was first seen in."""
    known = table.get(text)
    if known is None:
        table[text] = [row, n, best]
        return row
    known[1] += n
    known[2] = _better(known[2], best)
    return known[0]


def merged(groups: DataFrame, held_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Merges groups of equal texts within each task. Every row gives one with ``into``, the group it went into, beside the new groups."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            rows, into = batch.column(0), []
            for row, text, n, *best in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text.translate(None, SPACES)
                into.append(_add(table, text, row, n, (best[0], best[2], best[1])))
                held += len(text) if into[-1] == row else 0
            none = [pa.nulls(len(rows), t) for t in (pa.binary(), pa.int64(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([rows, *none, batch.column(5), pa.array(into, pa.int64())], names)
            if held > held_bytes or len(table) > _HELD_ROWS:
                yield from groups_of(table)
                table, held = {}, 0
        yield from groups_of(table)

    def groups_of(table: dict) -> Iterator[pa.RecordBatch]:
        rows = [(row, text, n, size, keep_row, keep_id, None) for text, (row, n, (size, keep_id, keep_row)) in table.items()]
        for at in range(0, len(rows), 1_000):
            columns = zip(*rows[at : at + 1_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["row", "text", "n", "size", "keep_row", "keep_id", "into"]
    types = [pa.int64(), pa.binary(), *[pa.int64()] * 5]
    return groups.mapInArrow(merge, f"{_GROUP}, into long")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The results of all groups, bucket by bucket."""
    table, rows, bucket = {}, [], None

    def results() -> Iterator[pa.RecordBatch]:
        found = {row: (keep_row, keep_id, n, hashlib.sha256(text).hexdigest()) for text, (row, n, (_, keep_id, keep_row)) in table.items()}
        if rows:
            columns = zip(*((row, *found[first]) for row, first in rows), strict=True)
            types = [*[pa.int64()] * 4, pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["row", "keep_row", "keep_id", "group_size", "text_sha256"])

    for batch in batches:
        for row, text, n, size, keep_row, keep_id, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != bucket:
                yield from results()
                table, rows, bucket = {}, [], own
            rows.append((row, _add(table, text, row, n, (size, keep_id, keep_row))))
    yield from results()


def resolved(groups: DataFrame, bucket_bytes: int, level: int = 0, before: int | None = None) -> DataFrame:
    """Per group: ``row``, ``keep_row``, ``keep_id``, ``group_size`` and ``text_sha256`` over all groups with its text."""
    size = F.octet_length("text") + F.lit(64)
    total = groups.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    groups = groups.withColumn("bucket", F.pmod(F.xxhash64("text", F.lit(level)), F.lit(buckets)))
    large = saved(groups.groupBy("bucket").agg(F.sum(size).alias("bytes")).where(F.col("bytes") > 2 * bucket_bytes), "large-buckets")
    rest_bytes = large.agg(F.sum("bytes")).first()[0]
    # Where the last pass did not halve the rest, it holds few copies but long texts, which further passes cannot part.
    again = rest_bytes is not None and (before is None or 2 * total <= before)
    fitting = groups.join(large, "bucket", "left_anti") if again else groups
    tasks = min(buckets, MAX_TASKS)
    fitting = fitting.select(*(c.split()[0] for c in _GROUP.split(", ")), "bucket").repartitionById(tasks, F.pmod("bucket", F.lit(tasks)).cast("int"))
    fitting = fitting.sortWithinPartitions("bucket") if buckets > tasks else fitting
    found = saved(fitting.mapInArrow(_compare, "row long, keep_row long, keep_id long, group_size long, text_sha256 string"), "equal-texts")
    if not again:
        return found
    rest = groups.join(large, "bucket", "left_semi").drop("bucket")
    return found.unionByName(_through(saved(merged(rest, bucket_bytes), "merged-texts"), bucket_bytes, level + 1, rest_bytes).drop("id"))


def _through(rows: DataFrame, bucket_bytes: int, level: int = 0, before: int | None = None) -> DataFrame:
    """The results of all rows that went into merged groups, with the ``id`` that each had."""
    found = resolved(rows.where("into is null").drop("into"), bucket_bytes, level, before).withColumnRenamed("row", "into")
    return rows.where("into is not null").select("row", F.col("keep_id").alias("id"), "into").join(found, "into").drop("into")


def exact_duplicates(docs: DataFrame, *, bucket_bytes: int = BUCKET_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without ASCII white space; a null text is empty. Of equal texts, the
    row with the most code points stays, then that with the smallest id. Rows without an id come last, and of
    rows that share an id and a text exactly one stays. ``text_sha256`` is the digest of the text without white space.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), text.alias("text"), F.col(id_col).cast("long").alias("keep_id"))
    one = F.lit(1).cast("long")
    rows = rows.select("row", F.col("text").cast("binary").alias("text"), one.alias("n"), F.length("text").cast("long").alias("size"), F.col("row").alias("keep_row"), "keep_id")
    found = _through(saved(merged(rows, bucket_bytes), "merged-texts"), bucket_bytes)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def distinct_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the copies of every document and the one that stays."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
