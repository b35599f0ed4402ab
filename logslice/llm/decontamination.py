"""Find passages of benchmark items in documents by SimHash windows.

An item's words are fingerprinted over several windows, each at ``STEP`` offsets; documents over windows of
the same sizes at every ``STEP``-th word. There are more windows than an edited copy can have changed and still
be similar enough, so a copied passage holds a document window that starts like one of the item's. Fingerprints
within ``RADIUS`` bits must agree up to one bit in one of four 16-bit blocks: tables of the blocks' values
give all candidates. Each candidate stretch is then compared with the item by shared five-word
shingles, each weighted by how few different items hold it. Items too short for windows are looked up
by the hash of all their words and found only as they stand.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.llm import hashing
from logslice.llm.storage import saved

STEP = 4
RADIUS = 7
SHINGLE = 5
#: Items with fewer words have no windows.
MIN_WORDS = 8
SIZES = np.array([4, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512])
#: Items indexed at once, of ``ITEM_LETTERS`` each; more or longer ones take further passes over the documents.
ITEMS_PER_PASS = 20_000
ITEM_LETTERS = 400

FOUND = "doc_id long, item_id long, first_word long, n_words int, similarity double"


def bit_sums(words: np.ndarray) -> np.ndarray:
    """How many of the words before each ``STEP``-th one have each bit of their hash set."""
    whole = len(words) // STEP * STEP
    bits = np.unpackbits(words[:whole].view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((whole // STEP + 1, 64), np.int32)
    np.cumsum(bits.reshape(-1, STEP, 64).sum(1, dtype=np.int32), axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each ``STEP``-th word on."""
    ones = sums[size // STEP :] - sums[: len(sums) - size // STEP]
    return np.packbits(ones > size // 2, axis=1).view(np.uint64).ravel()


def item_windows(n_words: int, weights: np.ndarray, least: float) -> tuple[int, list[int]]:
    """Size and first words of an item's windows, of which any copy with a similarity of ``least`` leaves one unchanged.

    ``weights`` are those of the item's shingles. Replaced words at least ``SHINGLE`` apart change ``SHINGLE`` shingles
    each, so the windows stand that far apart; at the ends of an item they change fewer.
    """
    left = weights.sum() - np.cumsum(np.sort(weights))
    changed = int((left >= least * (weights.sum() + weights.mean() * np.arange(1, len(weights) + 1))).sum())
    margin, gap, shortest = min(SHINGLE - 1, changed), SHINGLE - 1, int(SIZES[0]) + STEP - 1
    margin = min(margin, (n_words - shortest) // 2)
    usable = n_words - 2 * margin + gap
    n = max(1, min(changed // SHINGLE + 1, usable // (shortest + gap)))
    size = int(SIZES[SIZES <= usable // n - gap - STEP + 1][-1])
    return size, [margin + k * usable // n for k in range(n)]


class ItemIndex:
    """Benchmark items by window size and by the blocks of their fingerprints.

    ``held`` tells how many different items hold a shingle, where that is more than one.
    """

    def __init__(self, ids: list[int], texts: list[str | None], held: Mapping[int, int], least: float, min_words: int = 1) -> None:
        self.ids, self.words, self.weights = [], [], []
        short = defaultdict(list)
        for part in hashing.slices(pa.array(texts, pa.string())):
            found = hashing.words(part, hashing.IS_MARK)
            for k in range(len(part)):
                own = found.hashes[found.rows[k] : found.rows[k + 1]]
                if len(own) >= min_words:
                    if len(own) < MIN_WORDS:
                        short[len(own)].append((hashing.shingles(own, len(own))[0], len(self.ids)))
                    self.ids.append(ids[part.first + k])
                    self.words.append(own)
                    shingles = np.unique(hashing.shingles(own, SHINGLE)).tolist()
                    weights = np.array([1 / held.get(s, 1) for s in shingles])
                    self.weights.append(dict(zip(shingles, (weights / weights.mean()).tolist(), strict=True)))
        windows = defaultdict(list)
        for item, own in enumerate(self.words):
            if len(own) < MIN_WORDS:
                continue
            size, firsts = item_windows(len(own), np.array(list(self.weights[item].values())), least)
            for offset in (first + k for first in firsts for k in range(STEP)):
                part = own[offset : offset + size]
                windows[size].append((fingerprints(bit_sums(part), size)[0], item, offset))
        self.tables = {size: self._table(*zip(*rows, strict=True)) for size, rows in windows.items()}
        self.short = {n: tuple(map(np.array, zip(*sorted(rows), strict=True))) for n, rows in short.items()}

    @staticmethod
    def _table(marks: tuple, items: tuple, offsets: tuple) -> tuple:
        """Fingerprints, items and offsets, and per block the fingerprints near each of its 65,536 values."""
        marks = np.array(marks, np.uint64)
        near = np.array([0, *(1 << k for k in range(16))])
        blocks = []
        for k in range(4):
            values = ((marks >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64)
            values = (values[:, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            blocks.append((np.searchsorted(values[order], np.arange(65_537)), order // len(near)))
        return marks, np.array(items), np.array(offsets), blocks

    def candidates(self, words: np.ndarray) -> set[tuple[int, int]]:
        """``(item, first word)`` of every stretch whose fingerprint lies within the radius of an item's, or that is a short item."""
        found, sums = set(), bit_sums(words)
        for n, (marks, items) in self.short.items():
            if n <= len(words):
                own = hashing.shingles(words, n)
                first, last = np.searchsorted(marks, own), np.searchsorted(marks, own, "right")
                for at in np.flatnonzero(last > first).tolist():
                    found.update((item, at) for item in items[first[at] : last[at]].tolist())
        for size, (marks, items, offsets, blocks) in self.tables.items():
            if size // STEP >= len(sums):
                continue
            own = fingerprints(sums, size)
            for k, (edges, rows) in enumerate(blocks):
                value = ((own >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64)
                n = edges[value + 1] - edges[value]
                at = np.repeat(np.arange(len(own)), n)
                row = rows[np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(edges[value], n)]
                close = np.bitwise_count(own[at] ^ marks[row]) <= RADIUS
                at, row = at[close], row[close]
                found.update(zip(items[row].tolist(), (at * STEP - offsets[row]).tolist(), strict=True))
        return found

    def similarity(self, item: int, stretch: np.ndarray) -> float:
        """Weighted share of common shingles; those that the item lacks weigh one, as its own do on average."""
        weights = self.weights[item]
        own = set(hashing.shingles(stretch, SHINGLE).tolist())
        common = sum(weights[s] for s in own & weights.keys())
        return common / (sum(weights.values()) + len(own - weights.keys()))


def best_places(places: list[tuple]) -> list[tuple]:
    """Of overlapping places ``(row, item, first, n, similarity)`` of one item, the most similar one."""
    best: list[tuple] = []
    for place in sorted(places):
        if best and best[-1][:2] == place[:2] and place[2] < best[-1][2] + place[3]:
            best[-1] = max(best[-1], place, key=lambda p: p[4])
        else:
            best.append(place)
    return best


def shingle_holders(items: DataFrame) -> DataFrame:
    """Per ``part`` of the items (``part``, ``text``) and ``shingle`` in it: ``n``, the different items of all parts that hold it, if several."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).to_numpy()
            for texts in hashing.slices(batch.column(1)):
                found = hashing.words(texts, hashing.IS_MARK)
                for k in range(len(texts)):
                    own = found.hashes[found.rows[k] : found.rows[k + 1]]
                    if len(own) >= MIN_WORDS:
                        shingles = np.unique(hashing.shingles(own, SHINGLE))
                        item = hashing.signed(np.repeat(hashing.shingles(own, len(own)), len(shingles)))
                        columns = [np.repeat(parts[texts.first + k], len(shingles)), item, hashing.signed(shingles)]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["part", "item", "shingle"])

    held = saved(items.select(F.col("part").cast("long"), "text").mapInArrow(explode, "part long, item long, shingle long"), "item-shingles")
    several = held.select("item", "shingle").distinct().groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    return saved(held.select("part", "shingle").distinct().join(several, "shingle"), "shingle-holders")


def leaked_passages(
    docs: DataFrame, items: DataFrame, *, least: float = 0.8, min_words: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document and place that holds a passage like a benchmark item.

    Words are runs of letters and digits with A-Z lower-cased, so other casing and punctuation do
    not hide a passage. Items (``item_id``, ``text``) of under ``MIN_WORDS`` words are found where all their words
    follow each other unchanged. Many such phrases are common in any text; ``min_words`` leaves out
    items with fewer words. A document without text has no rows.
    """

    def passes(index: ItemIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rows = batch.column(0).to_pylist(), []
                for texts in hashing.slices(batch.column(1)):
                    found = hashing.words(texts, hashing.IS_MARK)
                    places = []
                    for item, first in index.candidates(found.hashes):
                        n = len(index.words[item])
                        row = int(np.searchsorted(found.rows, max(first, 0), "right")) - 1
                        if found.rows[row] <= first <= found.rows[row + 1] - n:
                            alike = index.similarity(item, found.hashes[first : first + n])
                            if alike >= least:
                                places.append((row, item, first, n, alike))
                    rows += [(ids[texts.first + row], index.ids[item], first - int(found.rows[row]), n, alike) for row, item, first, n, alike in best_places(places)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64()]
        names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]
        return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(search, FOUND)

    size = items.agg(F.sum(F.greatest(F.lit(1.0), F.length("text") / ITEM_LETTERS))).first()[0] or 0
    parts = max(1, math.ceil(size / ITEMS_PER_PASS))
    items = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part"))
    holders = shingle_holders(items)
    found = []
    # Each pass is written before the next index is built, so the memory for one is enough.
    for k in range(parts):
        rows = items.where(F.col("part") == k).select("item_id", "text").collect()
        several = holders.where(F.col("part") == k).select("shingle", "n").toArrow()
        held = dict(zip(several["shingle"].to_numpy().view(np.uint64).tolist(), several["n"].to_pylist(), strict=True))
        index = ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], held, least, min_words)
        found.append(saved(passes(index), "leaked-passages"))
    return reduce(DataFrame.union, found)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All places where documents hold passages of the benchmark."""
    return leaked_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
