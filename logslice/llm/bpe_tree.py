"""Byte-level BPE as a reduction tree: encode halves, then join neighbours.

Joining two encodings changes tokens near the seam only. Two facts bound the change:

* The split pattern starts a new match wherever a non-space is followed by white space,
  whatever stands around it. So the last such place of the left text and the first of the right
  one enclose all matches that the seam can touch.
* Inside a match, a token sequence is the encoding of its bytes if each pair of neighbouring
  tokens is the encoding of its own bytes. So a window of tokens around the seam may be encoded
  anew alone, and once its outermost tokens come out unchanged, all tokens beyond it stand.

Decoding maps ids to bytes and concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4_000
LEAF_IDS = 4_096
WINDOW = 4
_EDGE = re.compile(r"[^\s\x1c-\x1f](?= )")


@lru_cache(1)
def tree_codec(ranks_file: str) -> TreeCodec:
    """The codec of this process."""
    return TreeCodec(ranks_file)


class TreeCodec:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file and a split pattern.

    The pattern must be ``PATTERN`` or share its property that a space after a non-space starts a match.
    """

    def __init__(self, ranks_file: str, leaf_chars: int = LEAF_CHARS) -> None:
        import regex
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.match = regex.compile(PATTERN)
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; half a surrogate pair becomes U+FFFD."""
        text = text.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if not text.isascii() else text
        return self._tree(text, 0, len(text))

    def _tree(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.encoding.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._tree(text, start, middle), self._tree(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of ``text[start:end]`` from those of its parts before and after ``middle``."""
        low, high, reach = start, end, 64
        while True:  # the nearest places on both sides where a match starts in any context
            near = max(start, middle - reach)
            if found := [m.end() for m in _EDGE.finditer(text, near, middle)]:
                low = found[-1]
            if found or near == start:
                break
            reach *= 4
        reach = 64
        while True:
            far = min(end, middle + reach)
            if found := _EDGE.search(text, middle, min(far + 1, end)):
                high = found.end()
            if found or far == end:
                break
            reach *= 4
        if high - low <= self.leaf_chars:
            fresh = self.encoding.encode_ordinary(text[low:high])
        else:
            fresh = self._join_matches(text, low, middle, high, left, right)
        return self._before(left, len(text[low:middle].encode())) + fresh + self._after(right, len(text[middle:high].encode()))

    def _before(self, ids: list[int], size: int) -> list[int]:
        """``ids`` without the last ones that make up ``size`` bytes."""
        k = len(ids)
        while size > 0:
            k -= 1
            size -= len(self.tokens[ids[k]])
        return ids[:k]

    def _after(self, ids: list[int], size: int) -> list[int]:
        k = 0
        while size > 0:
            size -= len(self.tokens[ids[k]])
            k += 1
        return ids[k:]

    def _join_matches(self, text: str, low: int, middle: int, high: int, left: list[int], right: list[int]) -> list[int]:
        """Encode a long stretch without safe places: match by match, reusing ids inside the match across the seam."""
        out: list[int] = []
        left = left[len(self._before(left, len(text[low:middle].encode()))) :]
        right = right[: len(right) - len(self._after(right, len(text[middle:high].encode())))]
        for m in self.match.finditer(text, low, high):
            if m.start() < middle < m.end() and m.end() - m.start() > self.leaf_chars:
                a = self._within(left, len(text[low : m.start()].encode()), len(text[m.start() : middle].encode()))
                b = self._within(right, 0, len(text[middle : m.end()].encode()))
                if a and b:
                    out += self._join_bytes(a, b)
                    continue
            out += self._match(m[0])
        return out

    def _match(self, match: str) -> list[int]:
        return self.encoding._encode_single_piece(match.encode())

    def _within(self, ids: list[int], skip: int, size: int) -> list[int]:
        """The ids of ``size`` bytes after ``skip`` bytes, or none where a token crosses an end."""
        at, first = 0, 0
        while at < skip:
            at += len(self.tokens[ids[first]])
            first += 1
        last = first
        while at < skip + size:
            at += len(self.tokens[ids[last]])
            last += 1
        return ids[first:last] if at == skip + size else []

    def _join_bytes(self, left: list[int], right: list[int]) -> list[int]:
        """Join the encodings of two parts of one match through growing windows of tokens."""
        reach = WINDOW
        while True:
            a, b = left[-reach:], right[:reach]
            fresh = self.encoding._encode_single_piece(b"".join(self.tokens[i] for i in a + b))
            if (len(a) == len(left) or fresh[0] == a[0]) and (len(b) == len(right) or fresh[-1] == b[-1]):
                return left[: len(left) - len(a)] + fresh + right[len(b) :]
            reach *= 2

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def round_trip(docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``ids`` of the whole text, and ``decoded`` bytes. A null text is empty.

    Rows stay as they are, also if they share an id or have none. ``keep_text`` adds ``text``.
    """
    names = ["doc_id", "ids", "decoded", *["text"] * keep_text]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tree_codec(ranks_file)
        for batch in batches:
            for part in range(0, len(batch), 200):
                docs, texts = batch.slice(part, 200).columns
                ids = [codec.encode(t or "") for t in texts.to_pylist()]
                columns = [docs, pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.binary()), *[texts] * keep_text]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, ids array<int>, decoded binary" + ", text string" * keep_text
    return docs.selectExpr(f"cast(`{id_col}` as long)", f"`{text_col}`").mapInArrow(convert, schema)


def round_trip_digests(spark: SparkSession, sf_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode and decode every document and report the number of tokens and digests of ids and decoded bytes."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, ids, decoded = batch.columns
            lists = [x.values.to_numpy().tolist() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    docs,
                    pa.array([len(x) for x in lists], pa.int64()),
                    pa.array([hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest() for x in lists]),
                    pa.array([hashlib.sha256(x).hexdigest() for x in decoded.to_pylist()]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return round_trip(docs, path).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
