"""Hard negatives: items of other labels that score nearly as high for an anchor as its positives do.

Vectors are rotated at random and kept as one-bit codes: the signs of the rotated components, with the
length of the vector along its code. What is left over is coded again, ``LEVELS`` times. Counting common bits
gives the product of an anchor with the coded part of a vector. By the Cauchy-Schwarz inequality, the
rest adds no more than the product of the two lengths. Rows whose whole interval misses the wanted scores
are out for certain; all others are scored exactly, in whole numbers. So no result depends on the codes.

Anchors are a stated share of the rows and are searched for in blocks of ``ANCHORS``, against all
rows. A ``SAMPLE``-th of the rows is searched first: the last of its best scores is a bound that the rows of
the whole search must reach, which keeps their number in proportion to the anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logslice.llm.storage import saved
from logslice.llm.vectors import matrix, products, whole_numbers

LEVELS = 2
PLANES = 6
ANCHORS = 10_000
SAMPLE = 32
_PAIRS = 2_000_000
_FIRST, _LAST = -(2**62), 2**62


def rotation(width: int, seed: int = 13) -> np.ndarray:
    """A random rotation of as many dimensions as fill 64-bit words."""
    width = max(1, -(-width // 64)) * 64
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]


def one_bit_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: the bits of each level, the length along each level's code, and the length that is left over."""
    rest, bits, along = rotated.copy(), [], []
    for _ in range(LEVELS):
        signs = np.where(rest > 0, 1.0, -1.0) / np.sqrt(rest.shape[1])
        along.append((rest * signs).sum(1))
        rest -= along[-1][:, None] * signs
        bits.append(np.packbits(signs > 0, axis=1).view(np.uint64))
    return np.stack(bits, 1), np.stack(along, 1), np.linalg.norm(rest, axis=1)


def coded(items: DataFrame, turn: np.ndarray, width: int) -> DataFrame:
    """``items`` (``id``, ``label``, ``vector``) with their codes ``bits``, ``along`` and ``rest``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = np.zeros((len(batch), len(turn)))
            padded[:, :width] = matrix(batch.column(2), width)
            bits, along, rest = one_bit_codes(padded @ turn)
            lists = [pa.array(list(x.reshape(len(batch), -1)), pa.list_(t)) for x, t in ((bits.view(np.int64), pa.int64()), (along, pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists, pa.array(rest)], [*batch.schema.names, "bits", "along", "rest"])

    return items.mapInArrow(code, "id long, label long, vector array<long>, bits array<long>, along array<double>, rest double")


@dataclass
class Anchors:
    """A block of anchors: ids, labels and vectors, and per anchor the windows of wanted scores (``low``, ``high``)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def planes(self, turn: np.ndarray) -> tuple[np.ndarray, ...]:
        """The rotated anchors in steps of ``2 ** -PLANES`` of their range: least values, steps, sums, bit planes and the lengths lost."""
        padded = np.zeros((len(self.ids), len(turn)))
        padded[:, : self.vectors.shape[1]] = self.vectors
        turned = padded @ turn
        least = turned.min(1, keepdims=True)
        step = np.maximum(turned.max(1, keepdims=True) - least, 1e-9) / (2**PLANES - 1)
        steps = np.rint((turned - least) / step).astype(np.int64)
        rounded = least + step * steps
        planes = np.stack([np.packbits((steps >> k & 1).astype(bool), axis=1).view(np.uint64) for k in range(PLANES)], 1)
        return least.ravel(), step.ravel(), rounded.sum(1), planes, np.linalg.norm(turned - rounded, axis=1)

    def possible(self, planes: tuple[np.ndarray, ...], bits: np.ndarray, along: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Which rows may have a wanted score for which anchors."""
        least, step, total, marks, lost = planes
        dimensions = 64 * bits.shape[2]
        estimate = np.zeros((len(bits), len(self.ids)))
        for level in range(LEVELS):
            ones, sums = np.zeros(len(bits)), np.zeros_like(estimate)
            for word in range(bits.shape[2]):
                own = bits[:, level, word]
                ones += np.bitwise_count(own)
                for k in range(PLANES):
                    sums += np.bitwise_count(own[:, None] & marks[:, k, word]).astype(np.float32) * np.float32(1 << k)
            inner = 2 * (ones[:, None] * least + sums * step) - total
            estimate += along[:, level, None] / np.sqrt(dimensions) * inner
        length = np.sqrt((self.vectors.astype(float) ** 2).sum(1))
        margin = rest[:, None] * length + np.abs(along).sum(1)[:, None] * lost
        margin = margin * (1 + 1e-6) + 1e-3
        return (estimate + margin >= self.low.min(1)) & (estimate - margin <= self.high.max(1))


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Of the columns anchor, window, id and score, the ``k`` first of each anchor and window."""
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    new = np.any(found[:2, 1:] != found[:2, :-1], axis=0)
    first = np.flatnonzero(np.concatenate(([True], new)))[: found.shape[1]]
    place = np.arange(found.shape[1]) - np.repeat(first, np.diff(np.append(first, found.shape[1])))
    return found[:, place < k]


def search(items: DataFrame, anchors: Anchors, turn: np.ndarray, k: int) -> DataFrame:
    """The first ``k`` items by score, then id, in each window: ``anchor`` (its number in the block), ``window``, ``id``, ``score``."""
    planes = anchors.planes(turn)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((4, 0), np.int64)
        rows_at_once = max(1, _PAIRS // len(anchors.ids))
        for whole in batches:
            for at in range(0, len(whole), rows_at_once):
                batch = whole.slice(at, rows_at_once)
                ids, labels = (batch.column(c).to_numpy() for c in (0, 1))
                vectors = matrix(batch.column(2), anchors.vectors.shape[1])
                bits = batch.column(3).flatten().to_numpy().view(np.uint64).reshape(len(batch), LEVELS, -1)
                along = batch.column(4).flatten().to_numpy().reshape(len(batch), LEVELS)
                wanted = ((labels[:, None] == anchors.labels) == anchors.same_label) & (ids[:, None] != anchors.ids)
                row, anchor = np.nonzero(wanted & anchors.possible(planes, bits, along, batch.column(5).to_numpy()))
                for part in range(0, len(row), 100_000):
                    r, a = row[part : part + 100_000], anchor[part : part + 100_000]
                    score = (vectors[r] * anchors.vectors[a]).sum(1)
                    for window in range(anchors.low.shape[1]):
                        fits = (anchors.low[a, window] <= score) & (score <= anchors.high[a, window])
                        own = np.stack((a[fits], np.full(fits.sum(), window), ids[r[fits]], score[fits]))
                        found = np.concatenate((found, own), axis=1)
                    found = _best(found, k)
        yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["anchor", "window", "id", "score"])

    found = items.mapInArrow(look, "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-items")


def best_items(items: DataFrame, anchors: Anchors, turn: np.ndarray, k: int) -> DataFrame:
    """``search`` over all items, with the bounds that a sample of them gives."""
    sample = items.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0)
    # One row for each window.
    last = search(sample, anchors, turn, k).where(F.col("rank") == k).select("anchor", "window", "score").toArrow()
    anchors.low[last["anchor"].to_numpy(), last["window"].to_numpy()] = last["score"].to_numpy()
    return search(items, anchors, turn, k)


def hard_negatives(
    items: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5, percent: int = 80, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding"
) -> DataFrame:
    """Per anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The score of two items is the inner product of their vectors, with components ``floor(256 * x)``. An anchor's positives are
    the other items of its label with the highest scores; their negatives are the highest items of other labels whose
    score lies between ``percent`` of the positive's and the positive's. Ties go to the smaller id.

    Items without an id, a label or a vector, or with a null or non-finite component, take no part. Rows that share an
    id count as one item, the one with the smallest label and vector. Shorter vectors are filled up with zeros.
    ``is_anchor`` is a condition on ``id``.
    """
    rows = items.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole_numbers(F.col(vector_col)).alias("vector")).dropna()
    one = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("item")).select("id", "item.*")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    turn = rotation(width)
    items = saved(coded(one, turn, width), "coded-vectors")
    chosen = items.where(is_anchor)
    blocks = max(1, -(-chosen.count() // ANCHORS))
    found = [_of_block(items, chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k), turn, width, positives, negatives, percent) for k in range(blocks)]
    return reduce(DataFrame.union, found)


def _of_block(items: DataFrame, chosen: DataFrame, turn: np.ndarray, width: int, n_positives: int, n_negatives: int, percent: int) -> DataFrame:
    """The negatives of one block of anchors, which fits in memory."""
    rows = chosen.select("id", "label", "vector").toArrow()
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width)
    products(vectors[:1], vectors)  # fails where scores may not be exact
    anyone = np.full((len(ids), 1), _FIRST), np.full((len(ids), 1), _LAST)
    schema = "anchor long, window long, anchor_id long, positive_id long, positive_score long"
    if len(ids):
        best = best_items(items, Anchors(ids, labels, vectors, *anyone, same_label=True), turn, n_positives).toArrow()
        anchor, place, score = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1, best["score"].to_numpy()
        # Windows without a positive hold no score.
        low, high = np.full((len(ids), n_positives), _LAST), np.full((len(ids), n_positives), _FIRST)
        low[anchor, place], high[anchor, place] = -(-percent * score // 100), score
        pairs = pa.table([anchor, place.astype(np.int64), ids[anchor], best["id"], score], names=[c.split()[0] for c in schema.split(", ")])
    if not len(ids) or not len(best):
        return items.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    negatives = best_items(items, Anchors(ids, labels, vectors, low, high, same_label=False), turn, n_negatives)
    pairs = F.broadcast(items.sparkSession.createDataFrame(pairs))
    found = negatives.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor", "window"])
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
