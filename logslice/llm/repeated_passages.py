"""Remove every byte that lies in a long string found more than once in the corpus.

The question for each start is whether the suffix there shares its first ``LENGTH`` bytes with
another suffix. As in difference-cover suffix sorting, a sample of the suffixes is named and
grouped first and the remaining ones are merged through it. The cover is taken from the content: the
start of the least ``ANCHOR``-byte string of each ``LENGTH``-byte window. Equal windows then hold the same
sampled place, so grouping by names is enough and no suffix needs a rank among all others.

1. Sample: neighbouring starts with one sampled place form a piece, with the name of the anchor and the
   name of all bytes that the piece's windows cover.
2. Pieces with equal names repeat as a whole.
3. Only where an anchor stands in differing surroundings are single starts named and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.llm import hashing
from logslice.llm.storage import Scratch, saved

LENGTH = 200
ANCHOR = 100
_SEGMENT = 500_000
_PLACE = hashing.U((1 << 20) - 1)


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p, inverse = hashing.powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(hashing.BYTE_VALUES[data] * p[: len(data)], out=sums[1:])
    return sums, inverse


def pieces(data: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor name and context name of each piece of a text."""
    width, parts = length - anchor + 1, []
    for at in range(0, len(data) - length + 1, _SEGMENT):
        own = data[at : at + _SEGMENT + length - 1]
        sums, inverse = _prefix_sums(own)
        names = hashing.mix((sums[anchor:] - sums[:-anchor]) * inverse[: len(own) - anchor + 1])
        keys = (names & ~_PLACE) | np.arange(len(names), dtype=np.uint64)
        # Least key of each run of ``width``: from the least keys up to and from each place in fixed blocks.
        blocks = np.concatenate((keys, np.full(-len(keys) % width, ~hashing.U(0)))).reshape(-1, width)
        up_to = np.minimum.accumulate(blocks, axis=1).ravel()
        onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(own) - length + 1
        least = np.minimum(onward[:starts], up_to[width - 1 : width - 1 + starts])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        n = np.diff(np.append(first, starts))
        end = first + n - 1 + length
        context = hashing.mix((sums[end] - sums[first]) * inverse[first] + n.astype(np.uint64))
        parts.append((first + at, n, names[(least[first] & _PLACE).astype(np.int64)], context))
    # Names of a text without pieces are unsigned too: joined with others, signed ones would turn all into rounded floats.
    return tuple(np.concatenate(c) for c in zip(*parts, strict=True)) if parts else tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))


def repeated_starts(texts: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Runs ``row_key``, ``at``, ``n`` of starts in ``texts`` (``row_key``, ``text``) whose next ``length`` bytes start elsewhere too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for part in hashing.slices(batch.column(1)):
                found = [pieces(part.data[a:b], length, anchor) for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)]
                at, n, name, context = (np.concatenate(c) for c in zip(*found, strict=True))
                key = np.repeat(keys[part.first : part.first + len(part)], [len(f[0]) for f in found])
                columns = [key, at.astype(np.int32), n.astype(np.int32), hashing.signed(name), hashing.signed(context)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row_key", "at", "n", "anchor", "context"])

    scratch = Scratch()
    cover = scratch.saved(texts.mapInArrow(cut, "row_key long, at int, n int, anchor long, context long"), "passage-pieces", compression="zstd")
    contexts = cover.groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "at", "n")).alias("first"))
    contexts = scratch.saved(contexts.select("anchor", "context", "copies", "first.*"), "passage-contexts", compression="zstd")
    whole = cover.join(contexts.where("copies > 1").select("anchor", "context"), ["anchor", "context"], "left_semi").select("row_key", "at", "n")
    whole = saved(whole, "passage-runs", compression="zstd")
    scratch.drop(cover)

    # One piece stands for each context of an anchor that has several; its starts are compared one by one.
    several = contexts.groupBy("anchor").agg(F.count("*").alias("contexts")).where("contexts > 1").select("anchor")
    open_pieces = contexts.join(several, "anchor", "left_semi").groupBy("row_key").agg(F.collect_list(F.struct("at", "n", (F.col("copies") == 1).alias("open"))).alias("pieces"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, own in zip(*batch.columns, strict=True):
                sums, inverse = _prefix_sums(np.frombuffer(text.as_buffer(), np.uint8))
                at, n, is_open = (own.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                starts = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
                names = hashing.mix((sums[starts + length] - sums[starts]) * inverse[starts])
                columns = [hashing.signed(names), np.full(len(starts), key.as_py()), starts.astype(np.int32), np.repeat(is_open, n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["name", "row_key", "at", "open"])

    compared = texts.dropDuplicates(["row_key"]).join(open_pieces, "row_key").select("row_key", "text", "pieces")
    named = scratch.saved(compared.mapInArrow(name, "name long, row_key long, at int, open boolean"), "passage-starts", compression="zstd")
    scratch.drop(contexts)
    twice = named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    single = named.where("open").join(twice, "name", "left_semi").select("row_key", "at", F.lit(1).alias("n"))
    single = saved(single, "passage-runs", compression="zstd")
    scratch.drop(named)
    return whole.union(single)


def remove_repeats(docs: DataFrame, *, length: int = LENGTH, anchor: int = ANCHOR, text_col: str = "text", as_text: bool = False) -> DataFrame:
    """Adds to every row: ``n_bytes``, ``n_removed``, ``n_spans`` and ``rest``, the bytes left of its text.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else in the
    corpus, in the same text or another; every occurrence goes, and overlapping ones count. A null
    text is empty. Texts shorter than ``length`` bytes stay as they are. ``as_text`` gives ``rest`` as a
    string, without characters of which a part is gone. Own columns with these names are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "rest")
    columns = [f.name for f in docs.schema]
    key = F.xxhash64(*(docs[f"`{c}`"] for c in columns))
    texts = docs.select(key.alias("row_key"), F.coalesce(text_col, F.lit("")).alias("text"))
    runs = repeated_starts(texts, length, anchor).distinct().groupBy("row_key").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rests = [], []
            for text, own in zip(batch.column(columns.index(text_col)), batch.column(len(columns)), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                if own.is_valid:
                    at, n = (own.values.field(k).to_numpy() for k in range(2))
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + n - 1 + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                counts.append((len(data), int(gone.sum()), int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(gone) else 0))
                rest = data[~gone].tobytes()
                rests.append(rest.decode("utf-8", "ignore") if as_text else rest)
            added = [*(pa.array(c, pa.int64()) for c in zip(*counts, strict=True)), pa.array(rests, pa.string() if as_text else pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*columns, "n_bytes", "n_removed", "n_spans", "rest"])

    keyed = docs.join(runs, key == runs["row_key"], "left").select(*(docs[f"`{c}`"] for c in columns), runs["runs"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return keyed.mapInArrow(strip, f"{schema}, n_bytes long, n_removed long, n_spans long, rest {'string' if as_text else 'binary'}")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all 200-byte repeats from the documents and report what is left of each."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
