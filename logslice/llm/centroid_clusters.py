"""Cluster embeddings by Lloyd's algorithm, sharded by dimension.

The vectors are stored as chunks of rows, cut into blocks of ``BLOCK`` columns. In each round, a task
holds some blocks and the same columns of all centroids, and computes exact partial distances. These
are added by chunk, where each vector takes the nearest centroid. With that choice known, each block
sums its own columns by cluster, which gives its slice of the next centroids.

All numbers are whole, so the result does not depend on how the rows are dealt out. Chunks have a
bounded size and no key of the data is ever a shuffle key, so large clusters make no large tasks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.llm.storage import saved
from logslice.llm.vectors import matrix, products, whole_numbers

BLOCK = 32
CHUNK = 4_096


def _pack(numbers: np.ndarray) -> bytes:
    """Numpy's file format, in the narrowest type that holds all numbers."""
    most = max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)))
    out = io.BytesIO()
    np.save(out, numbers.astype(next(t for t in (np.int16, np.int32, np.int64) if most <= np.iinfo(t).max)))
    return out.getvalue()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(packed.as_py())).astype(np.int64)


def column_blocks(vectors: DataFrame, width: int, block: int = BLOCK) -> DataFrame:
    """``vectors`` (``id``, ``vector``) as ``chunk``, ``block`` and packed ``numbers``; the first block has the ``ids`` of the chunk."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                rows = matrix(part.column(1), width)
                firsts = range(0, width, block)
                columns = [
                    pa.array([chunk] * len(firsts), pa.int64()),
                    pa.array(range(len(firsts)), pa.int32()),
                    pa.array([_pack(rows[:, k : k + block]) for k in firsts], pa.binary()),
                    pa.array([part.column(0).to_pylist(), *[None] * (len(firsts) - 1)], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "block", "numbers", "ids"])
                chunk += 1

    return vectors.mapInArrow(cut, "chunk long, block int, numbers binary, ids array<long>")


def nearest_centroids(blocks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> DataFrame:
    """Per ``chunk``: the packed ``clusters`` and squared ``distances`` of its vectors. Of equally near centroids, the first."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, number, packed in zip(*batch.columns, strict=True):
                rows = _unpack(packed)
                own = centroids[:, number.as_py() * block :][:, : rows.shape[1]]
                partial = (rows**2).sum(1)[:, None] - 2 * products(rows, own) + (own**2).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()]), pa.array([_pack(partial)])], ["chunk", "partial"])

    def add(blocks: pa.Table) -> pa.Table:
        distances = sum(map(_unpack, blocks["partial"]))
        nearest = distances.argmin(1)
        packed = [_pack(nearest), _pack(distances[np.arange(len(nearest)), nearest])]
        return pa.table([blocks["chunk"][:1], *([p] for p in packed)], names=["chunk", "clusters", "distances"])

    partial = blocks.select("chunk", "block", "numbers").mapInArrow(measure, "chunk long, partial binary")
    return partial.groupBy("chunk").applyInArrow(add, "chunk long, clusters binary, distances binary")


def moved_centroids(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; a centroid without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros_like(centroids)
        for batch in batches:
            for number, packed, chosen in zip(*batch.columns, strict=True):
                rows, first = _unpack(packed), number.as_py() * block
                members = _unpack(chosen) == np.arange(len(centroids))[:, None]
                totals[:, first : first + rows.shape[1]] += products(members.astype(np.int64), rows.T)
                counts[:, first : first + rows.shape[1]] += members.sum(1)[:, None]
        cluster, column = np.nonzero(counts)
        columns = [cluster, column, totals[cluster, column], counts[cluster, column]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["cluster", "place", "total", "n"])

    joined = blocks.join(nearest.select("chunk", "clusters"), "chunk").select("block", "numbers", "clusters")
    sums = joined.mapInArrow(add_up, "cluster long, place long, total long, n long")
    sums = sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    # At most one row for each number of the centroids.
    means = sums.select("cluster", "place", F.expr("(total - pmod(total, n)) div n").alias("mean")).toArrow()
    moved = centroids.copy()
    moved[means["cluster"].to_numpy(), means["place"].to_numpy()] = means["mean"].to_numpy()
    return moved


def clusters(
    vectors: DataFrame, *, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2, block: int = BLOCK, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and the centroids, one row each.

    Components count as ``floor(256 * x)``. Rows whose vector is null, has another length than ``width``
    or holds a null or non-finite component are left out. The first centroids are the ``k`` vectors whose ids have the
    least SHA-256 with the seed, rows without an id last; fewer vectors give fewer centroids. Repeated rows each count.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col)).alias("vector"))
    rows = rows.where(F.size("vector") == width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").toArrow()
    centroids = matrix(first["vector"], width)
    if not len(centroids):
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids

    blocks = saved(column_blocks(rows, width, block), "vector-blocks")
    for _ in range(rounds):
        centroids = moved_centroids(blocks, saved(nearest_centroids(blocks, centroids, block), "nearest-centroids"), centroids, block)
    nearest = saved(nearest_centroids(blocks, centroids, block), "nearest-centroids")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, chosen, distances in zip(*batch.columns, strict=True):
                columns = [ids.values, pa.array(_unpack(chosen).astype(np.int32)), pa.array(_unpack(distances))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    chunks = blocks.where("block = 0").select("chunk", "ids").join(nearest, "chunk")
    return chunks.select("ids", "clusters", "distances").mapInArrow(unpack, "vec_id long, cluster int, distance long"), centroids


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all embeddings into 40 clusters, with the inertia and the centroid's digest of each."""
    found, centroids = clusters(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    found = saved(found, "clustered-vectors")
    numbers = [(k, ",".join(map(str, row))) for k, row in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(numbers, "cluster int, numbers string").select("cluster", F.sha2("numbers", 256).alias("centroid_sha256"))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    # One row for each centroid.
    sums = inertia.withColumn("inertia", F.lit(total).cast("long")).join(digests, "cluster")
    return found.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
