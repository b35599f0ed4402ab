"""Shuffle a corpus of any size into shards in two passes.

The first pass scatters records over buckets that fit in memory, by a seeded hash of each
record. In the second, each task shuffles one bucket by Fisher-Yates and writes it at its place in the
global order. Shards are equal stretches of that order, so their row counts differ by one at
most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logslice.session import new_work_dir

BUCKET_BYTES = 32_000_000


def text_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _shuffler(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        bucket = pa.Table.from_batches(batches)
        is_start = pc.is_valid(bucket["_start"])
        number, start = bucket["_bucket"][0].as_py(), bucket["_start"].filter(is_start)[0].as_py()
        bucket = bucket.filter(pc.invert(is_start))
        # Rows arrive in any order; equal marks mean equal records, which may trade places.
        settled = pc.sort_indices(bucket["_mark"]).to_numpy()
        order = settled[np.random.Generator(np.random.PCG64([seed, number])).permutation(len(bucket))]
        out = bucket.drop_columns(["_bucket", "_start", "_mark"]).take(pa.array(order))
        yield from out.append_column("_place", pa.array(start + np.arange(len(bucket), dtype=np.int64))).to_batches(10_000)

    return shuffle


def shuffle_into_shards(docs: DataFrame, folder: str, *, shards: int = 16, seed: int = 20, bucket_bytes: int = BUCKET_BYTES, key_cols: tuple[str, str] = ("doc_id", "text")) -> None:
    """Write every record of ``docs`` to ``folder/shard=k``, in random order.

    Adds ``slot``, the gapless position in the shard from 0; own columns named ``shard`` or ``slot`` are replaced. The order depends on the seed, the
    records and the bucket size only. ``key_cols`` name an id and a text column that tell records
    apart; either may be null. Records equal in both share a bucket, so whole copies of one row
    must fit in memory; copies of a text under different ids are spread like any others.
    """
    mark = F.xxhash64(F.lit(seed), *(F.col(c) for c in key_cols))
    total = docs.agg(F.sum(text_size(F.col(key_cols[1]))).alias("bytes"), F.count("*").alias("rows")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    bucket = F.pmod(mark, F.lit(buckets)).cast("int")

    # One row for each bucket, which stands for bucket_bytes of text.
    counts = docs.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_bucket", F.coalesce(earlier, F.lit(0)).alias("_start"))

    # The place where a bucket begins travels to it as a row of its own.
    marked = docs.drop("shard", "slot").withColumns({"_mark": mark, "_bucket": bucket}).unionByName(starts, allowMissingColumns=True)
    docs = docs.drop("shard", "slot")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    placed = marked.repartitionById(buckets, "_bucket").mapInArrow(_shuffler(seed), f"{fields}, _place long")

    size, longer = divmod(total["rows"], shards)
    place, edge = F.col("_place"), longer * (size + 1)
    shard = F.when(place < edge, F.expr(f"_place div {size + 1}")).otherwise(F.expr(f"{longer} + (_place - {edge}) div {max(size, 1)}")).cast("int")
    first = F.col("shard") * size + F.least("shard", F.lit(longer))
    placed = placed.withColumn("shard", shard).withColumn("slot", (place - first).cast("long")).drop("_place")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts and report where each one went."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    folder = new_work_dir(spark, "shards")
    shuffle_into_shards(docs, folder)
    written = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(folder)
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return written.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
