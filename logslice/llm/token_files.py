"""Token-id files: canonical, length-limited Huffman codes over independent blocks.

A folder holds ``codes`` (one row for each id in use, with its code length) and ``blocks``.
A block row covers consecutive documents of one shard; shards and blocks are in ascending id
order. Its bits start on a byte of their own, and every ``STRIDE`` ids their bit offset is
noted, so any stretch can be decoded alone and a whole block decodes in parallel lanes.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logslice.llm.storage import saved, shuffle_partitions
from logslice.session import new_work_dir

MAX_LENGTH = 16
STRIDE = 256
BLOCK_IDS = 500_000
CACHED_WORDS = 1_000_000

_PLAIN = re.compile(r"[!-@\[-~ß-öø-ÿ]*")
_PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
#: Byte-level BPE writes bytes without a visible Latin-1 character as the characters from 256 on.
_SYMBOLS = {byte: 256 + k for k, byte in enumerate([*range(33), *range(127, 161), 173])}

BLOCKS = "shard int, block int, before long, docs array<long>, lengths array<int>, ids binary"
CODED = "shard int, block int, before long, docs array<long>, lengths array<int>, offsets array<long>, bits binary"


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, so that tasks share the words it knows."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    The tokenizer file must hold a byte-level BPE that lower-cases texts, drops white space and splits
    the rest into contractions, runs of letters, single digits and runs of marks. Pieces of ASCII and
    common accented letters are split here, and the model encodes their parts, which the other steps
    of the tokenizer would not change. Any other piece goes through the whole tokenizer, and so does
    every text that holds a special token. A full cache starts anew.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        whole = {k: t for k, t in enumerate(texts) if t and any(s in t for s in self.special)}
        if whole:
            rest = iter(self.encode([t for k, t in enumerate(texts) if k not in whole]))
            return [_packed(self.tokenizer.encode(whole[k], add_special_tokens=False).ids) if k in whole else next(rest) for k in range(len(texts))]
        pieces = [(t or "").encode().lower().decode().replace("\n", " ").split(" ") for t in texts]
        new = set().union(*pieces).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
            new = set().union(*pieces)
        plain = set(filter(_PLAIN.fullmatch, new))
        other = list(new - plain)
        # What looks like a special token here was written in capitals, which is ordinary text.
        self.tokenizer.encode_special_tokens = True
        for piece, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[piece] = _packed(found.ids)
        self.tokenizer.encode_special_tokens = False
        for piece in plain:
            self.known[piece] = b"".join(map(self._part, _PARTS.findall(piece)))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def _part(self, part: str) -> bytes:
        if part not in self.known:
            symbols = part if part.isascii() else part.encode().decode("latin-1").translate(_SYMBOLS)
            self.known[part] = _packed([t.id for t in self.model.tokenize(symbols)])
        return self.known[part]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of ids of whole texts in ascending id order, each text closed by ``end_id``.

    A null text is empty. Rows without an id come first; rows that share one stay side by side.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        shard, block, before, held, size = 0, 0, 0, [], 0

        def row() -> pa.RecordBatch:
            lengths = [len(x) // 4 for _, x in held]
            out = {"shard": [shard], "block": [block], "before": [before], "docs": [[d for d, _ in held]], "lengths": [lengths], "ids": [b"".join(x for _, x in held)]}
            return pa.RecordBatch.from_pydict(out, _BLOCKS)

        for batch in batches:
            for part in range(0, len(batch), 500):
                shard_ids, ids, texts = (c.to_pylist() for c in batch.slice(part, 500).columns)
                shard = shard_ids[0]
                for doc, found in zip(ids, encoder.encode(texts), strict=True):
                    held.append((doc, found + end))
                    size += len(found) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield row()
                        block, before, held, size = block + 1, before + size, [], 0
        if held:
            yield row()

    ordered = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange(shuffle_partitions(docs), "doc").sortWithinPartitions("doc")
    return ordered.select(F.spark_partition_id().alias("shard"), "doc", "text").mapInArrow(blocks, BLOCKS)


_BLOCKS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("ids", pa.binary())])
_CODED = pa.schema([*list(_BLOCKS)[:5], ("offsets", pa.list_(pa.int64())), ("bits", pa.binary())])


def count_ids(blocks: DataFrame) -> DataFrame:
    """How often each id occurs, summed within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive counts, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 2**limit:
        raise ValueError(f"{n} ids do not fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.float64)[order]
    levels, items = [], leaves
    is_leaf = np.ones(n, bool)
    for _ in range(limit - 1):
        levels.append(is_leaf)
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate((leaves, packages))
        at = np.argsort(merged, kind="stable")
        items, is_leaf = merged[at], at < n
    levels.append(is_leaf)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code of ids with given lengths: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids)[order], np.asarray(lengths)[order]
        share = 1 << (MAX_LENGTH - lengths)
        first = np.cumsum(share) - share
        self.lengths = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.lengths[ids] = lengths
        self.codes[ids] = first >> (MAX_LENGTH - lengths)
        self.symbol = np.zeros(1 << MAX_LENGTH, np.uint32)
        self.used = np.ones(1 << MAX_LENGTH, np.int64)
        total = int(share.sum())
        self.symbol[:total] = np.repeat(ids, share)
        self.used[:total] = np.repeat(lengths, share)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits, padded to whole 32-bit words, and the bit offset of every ``STRIDE``-th id."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word = starts >> 5
        placed = self.codes[ids] << (64 - (starts & 31) - lengths).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        joined, word = np.bitwise_or.reduceat(placed, first), word[first]
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word] |= joined >> np.uint64(32)
        out[word + 1] |= joined & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes(), starts[::STRIDE]

    def decode(self, bits: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """``n`` ids: all stretches between noted offsets advance together, one table look-up an id."""
        data = np.frombuffer(bits + bytes(STRIDE * MAX_LENGTH // 8 + 8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, out = np.array(offsets, np.int64), np.empty((STRIDE, len(offsets)), np.uint32)
        for k in range(min(STRIDE, n)):
            peek = window[at >> 3] >> (16 - (at & 7)).astype(np.uint32) & 0xFFFF
            out[k] = self.symbol[peek]
            at += self.used[peek]
        return out.T.reshape(-1)[:n]


def write_ids(blocks: DataFrame, folder: str) -> None:
    """Code blocks of ids by their counts over all blocks and write them to a new folder."""
    counts = count_ids(blocks).toArrow().sort_by("id")  # at most one row for each vocabulary entry
    spark = blocks.sparkSession
    ids, lengths = counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist(), strict=True)), "id long, length int").coalesce(1).write.parquet(f"{folder}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in batches:
            for k in range(len(batch)):
                bits, offsets = code.encode(np.frombuffer(batch.column(5)[k].as_buffer(), "<u4"))
                yield pa.RecordBatch.from_arrays([*(c.slice(k, 1) for c in batch.columns[:5]), pa.array([offsets], pa.list_(pa.int64())), pa.array([bits], pa.binary())], schema=_CODED)

    blocks.mapInArrow(encode, CODED).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a written folder: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    codes = spark.read.parquet(f"{folder}/codes").toArrow()
    ids, lengths = codes["id"].to_numpy(), codes["length"].to_numpy()
    blocks = spark.read.schema(CODED).parquet(f"{folder}/blocks")
    # One row for each shard, of which there are as many as writing tasks.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select(F.col("shard").alias("of"), F.coalesce(earlier, F.lit(0)).alias("earlier"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)
        for batch in batches:
            for before, docs, lens, offsets, bits in zip(*batch.columns, strict=True):
                n = lens.values.to_numpy()
                ends = np.cumsum(n, dtype=np.int64)
                found = code.decode(bits.as_py(), offsets.values.to_numpy(), int(ends[-1])).astype("<u4").tobytes()
                starts = ends - n
                parts = [found[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(starts + before.as_py()), pa.array(n.astype(np.int64)), pa.array(parts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(shards), F.col("shard") == F.col("of"))
    placed = placed.select((F.col("before") + F.col("earlier")).alias("before"), "docs", "lengths", "offsets", "bits")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_id_files(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of every document as token-id files, read them back and report position, length and checksum."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    blocks = saved(tokenize(docs, path, end_id), "token-blocks", compression="zstd")
    folder = new_work_dir(spark, "token-ids")
    write_ids(blocks, folder)
    return read_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


