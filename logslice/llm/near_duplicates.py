"""Near-duplicate documents by MinHash bands, odd sketches and exact shingle sets.

Each document's distinct shingles give ``SAMPLES`` MinHash values. Groups of them are band keys:
documents that share one are candidates. All samples are also folded into an odd sketch, a bitmap
in which each sample flips one bit, so samples that two documents share cancel out. The bits that
differ between two sketches estimate a high similarity closely, which drops most false candidates
before their shingle sets are compared.

Documents with equal sets are one class from the start, so copies cost one row each. Within a
band, every class is compared with a few leaders first; most of a large group is then one
component. Only classes of different components are still paired, by odd sketches of their whole
sets: these differ in no more bits than the sets do in shingles, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.llm import hashing
from logslice.llm.components import connected_components
from logslice.llm.storage import Scratch, saved

ROWS = 5
BANDS = 24
#: The first ``ROWS * BANDS`` samples make the bands, all of them the sketch.
SAMPLES = 2 * ROWS * BANDS
SKETCH_BITS = 512
#: Estimates this far below the wanted similarity still go to the exact comparison: over three standard deviations.
MARGIN = 0.12
#: Leaders that each band compares its members with before it compares members of different components.
LEADERS = 3
#: Document ids that may be sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_FACTORS = hashing.sequence(SAMPLES, 3) | hashing.U(1)
_SHIFTS = hashing.sequence(SAMPLES, 4)


def shingle_sets(texts: hashing.Texts, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    found = hashing.words(texts)
    for a, b in zip(found.rows[:-1], found.rows[1:], strict=True):
        yield np.unique(hashing.shingles(found.hashes[a:b], size))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 512):
        np.minimum(least, (shingles[k : k + 512, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One bitmap row of 64-bit words for each row of samples."""
    bits = (hashing.mix(samples ^ _SHIFTS) % hashing.U(SKETCH_BITS)).astype(np.int64)
    at = (np.arange(len(samples))[:, None] * SKETCH_BITS + bits).ravel()
    flips = np.bincount(at, minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64).reshape(len(samples), -1)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that differ in id or text."""
    return F.xxhash64(F.col(id_col).cast("long"), text_col)


def signatures(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``row_key``, ``n_shingles``, ``set_key`` (equal for equal sets), ``bands`` and ``sketch``; no keys without shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = hashing.sequence(ROWS, 5) | hashing.U(1)
        for batch in batches:
            for texts in hashing.slices(batch.column(2)):
                sets = list(shingle_sets(texts, size))
                n = np.array([len(s) for s in sets], np.int32)
                samples = np.array([min_hashes(s) for s in sets])
                keys = np.array([hashing.mix(s).sum(dtype=np.uint64) ^ hashing.U(len(s)) for s in sets], np.uint64)
                bands = hashing.mix((samples[:, : ROWS * BANDS].reshape(-1, BANDS, ROWS) * weights).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                none = pa.array(n == 0)
                lists = [pa.array(list(hashing.signed(x)), pa.list_(pa.int64())) for x in (bands, odd_sketches(samples))]
                own = [batch.column(k).slice(texts.first, len(texts)) for k in range(2)]
                columns = [*own, pa.array(n), *(pc.if_else(none, None, x) for x in (pa.array(hashing.signed(keys)), *lists))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "set_key", "bands", "sketch"])

    rows = docs.select(F.col(id_col).cast("long"), row_key(id_col, text_col), text_col)
    return rows.mapInArrow(sign, "doc_id long, row_key long, n_shingles int, set_key long, bands array<long>, sketch array<long>")


def most_differing_bits(similarity: float) -> int:
    """The largest bit difference of two sketches that counts as ``similarity`` or more."""
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def differing_bits(a: Column, b: Column) -> Column:
    words = [F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(SKETCH_BITS // 64)]
    return sum(words[1:], words[0])


def texts_of(ids: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` (a row key) and text of the rows in ``ids``, each once."""
    ids = saved(ids.distinct(), "wanted-ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.select(row_key(id_col, text_col).alias("id"), text_col).join(ids, "id", "left_semi").dropDuplicates(["id"])


def whole_sketches(texts: DataFrame, size: int) -> DataFrame:
    """Per row of ``texts_of``: ``n`` shingles, and ``whole``, a bitmap in which each of them flips one bit.

    Two such bitmaps never differ in more bits than their sets do in shingles.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in hashing.slices(batch.column(1)):
                sets = list(shingle_sets(texts, size))
                flips = [np.bincount((s % hashing.U(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1 for s in sets]
                bits = [np.packbits(f.astype(np.uint8)).view(np.int64) for f in flips]
                columns = [batch.column(0).slice(texts.first, len(texts)), pa.array(map(len, sets), pa.int64()), pa.array(bits, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "whole"])

    return texts.mapInArrow(sketch, "id long, n long, whole array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """The pairs ``a``, ``b`` of row keys whose whole shingle sets are alike enough."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in hashing.slices(batch.column(1)):
                sets = pa.array([hashing.signed(s) for s in shingle_sets(texts, size)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), sets], ["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, left, right = batch.columns
            alike = []
            for x, y in zip(left, right, strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    texts = texts_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), docs, id_col, text_col)
    scratch = Scratch()
    sets = scratch.saved(texts.mapInArrow(collect, "id long, shingles array<long>"), "shingle-sets", compression="uncompressed")
    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    links = saved(joined.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"), "near-links")
    scratch.drop()
    return links


def mixed_bands(members: DataFrame) -> DataFrame:
    """The rows of the bands (``band``) whose members lie in different components (``c_a``)."""
    mixed = members.groupBy("band").agg(F.min("c_a").alias("low"), F.max("c_a").alias("high")).where("low <> high").select("band")
    return members.join(mixed, "band", "left_semi")


def near_duplicates(docs: DataFrame, *, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are split at ASCII white space with A-Z lower-cased. Documents whose distinct shingles of
    ``size`` words have a Jaccard similarity of at least ``percent`` are linked; ``component_id`` is
    the smallest id reachable over links and ``kept`` marks that document. A text shorter than
    ``size`` words is one shingle. Documents without words, and those without an id, are linked
    with nothing and kept. Every row gets one; different texts may share an id.
    """
    scratch = Scratch()
    signed = scratch.saved(signatures(docs, size, id_col, text_col), "signatures")
    usable = signed.where("doc_id is not null and set_key is not null")
    classes = usable.groupBy("set_key", "n_shingles").agg(F.min("row_key").alias("class"), F.min("doc_id").alias("first_id"))
    firsts = usable.join(classes.select("class"), F.col("row_key") == F.col("class"), "left_semi").dropDuplicates(["row_key"])
    firsts = scratch.saved(firsts.select("row_key", "bands", "sketch"), "classes")
    sketches = firsts.select("row_key", "sketch")
    banded = firsts.select(F.col("row_key").alias("a"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    banded = scratch.saved(banded.join(shared, "band", "left_semi"), "bands")
    limit = most_differing_bits(percent / 100 - MARGIN)
    links, groups = None, None

    def with_component(rows: DataFrame, of: str) -> DataFrame:
        if groups is None:
            return rows.withColumn(f"c_{of}", F.col(of))
        return rows.join(groups.toDF(of, f"c_{of}"), of, "left").withColumn(f"c_{of}", F.coalesce(f"c_{of}", of))

    def close(pairs: DataFrame) -> DataFrame:
        """The pairs whose samples look similar enough, with the differing ``bits`` of their sketches."""
        pairs = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
        return pairs.select("a", "b", differing_bits(F.col("sketch_a"), F.col("sketch_b")).alias("bits")).where(F.col("bits") <= limit)

    def connect(pairs: DataFrame) -> None:
        nonlocal links, groups
        if not pairs.isEmpty():
            found = confirmed(pairs, docs, size, percent, id_col, text_col)
            links = found if links is None else links.union(found)
            groups = saved(connected_components(links), "components")

    # Each class meets the most similar of its bands' leaders. A few turns with other leaders
    # connect most of a large group by one pair a class and turn.
    for turn in range(LEADERS):
        leaders = banded.groupBy("band").agg(F.min_by("a", F.xxhash64("a", F.lit(turn))).alias("b"))
        pairs = banded.join(leaders, "band").where("a <> b").select("a", "b").distinct()
        pairs = with_component(with_component(pairs, "a"), "b").where("c_a <> c_b").select("a", "b")
        connect(saved(close(pairs).groupBy("a").agg(F.min_by("b", F.struct("bits", "b")).alias("b")), "candidates"))

    # What is left: classes that share a band but lie in different components, mostly copies with too
    # many edits. Bitmaps of their whole sets rule pairs out for certain. Members of a band's largest
    # component are compared with those of the others only.
    members = mixed_bands(with_component(banded, "a"))
    whole = whole_sketches(texts_of(members.select(F.col("a").alias("id")), docs, id_col, text_col), size)
    members = scratch.saved(members.join(whole.withColumnRenamed("id", "a"), "a"), "band-members")
    largest = members.groupBy("band", "c_a").agg(F.count("*").alias("n")).groupBy("band").agg(F.max_by("c_a", F.struct("n", "c_a")).alias("c_a"))
    others = members.join(largest, ["band", "c_a"], "left_anti").select("band", *(F.col(c).alias(f"{c}_2") for c in ("a", "c_a", "n", "whole")))
    possible = (100 + percent) * differing_bits(F.col("whole"), F.col("whole_2")) <= (100 - percent) * (F.col("n") + F.col("n_2"))
    pairs = members.join(others, "band").where((F.col("c_a") != F.col("c_a_2")) & possible)
    pairs = pairs.select(F.least("a", "a_2").alias("a"), F.greatest("a", "a_2").alias("b")).distinct()
    connect(saved(close(pairs).select("a", "b"), "candidates"))

    groups = classes.select("class", F.col("class").alias("component")).limit(0) if groups is None else groups.toDF("class", "component")
    classes = classes.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    ids = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(ids, "component").select("set_key", "n_shingles", "component_id")
    out = signed.select("doc_id", "n_shingles", "set_key").join(classes, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    out = saved(out.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), component.alias("component_id"), kept.alias("kept")), "near-duplicates")
    scratch.drop()
    return out


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=85)
