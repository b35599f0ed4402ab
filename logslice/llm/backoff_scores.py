"""Score documents by a stupid-backoff model of up to three words over the whole corpus.

The score of a word ``w`` after ``u v`` is ``count(u v w) / count(u v)`` if those three words occur at least twice in the corpus, else
``BACKOFF * count(v w) / count(v)`` if the pair does, else ``BACKOFF ** 2 * count(w) / words``. A document's score is the
sum of the logarithms.

1. All words are counted, and so are exactly those pairs and triples that make up more than a ``FREQUENT``-th of the corpus. There
   can be only that many, so their counts stay in memory.
2. The texts are exploded into n-grams, which are partitioned by the hash of their last two words. There, the numbers
   of equal pairs and triples are their counts, and tell which of the three cases holds.
3. Each case lacks one more count, of ``u v``, ``v`` or ``w``. The count tables of pairs and words, also partitioned by hash, are joined
   for it, and the logarithms are summed by document.

Steps 2 and 3 take ``RANGES`` ranges of hashes one after another, so that only part of the n-grams is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.llm import hashing
from logslice.llm.storage import Scratch, saved

COMMON = 1_000_000
FREQUENT = 50_000
BACKOFF = 0.4
RANGES = 4
#: N-grams that a task compares at once. Beyond ``MAX_TASKS`` such buckets in a range, a task takes several in turn.
BUCKET = 1_000_000
MAX_TASKS = 10_000
_HELD = 2_000_000
_START = hashing.U(0)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return hashing.mix(before * hashing.U(0x9E3779B97F4A7C15) + word)


def _ngrams(words: hashing.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word, the hash of the word two places before, of the one before, and its own. Texts begin with a start mark."""
    before = _befores(words, words.hashes)
    return _befores(words, before), before, words.hashes


def _befores(words: hashing.Words, values: np.ndarray, start: int = 0) -> np.ndarray:
    """Of a value for each word, that of the word before; ``start`` at the start of a text."""
    before = np.concatenate((np.zeros(1, values.dtype), values[:-1]))[: len(values)]
    first = words.rows[:-1]
    before[first[first < words.rows[1:]]] = start
    return before


class Counts:
    """Counts of hashes (``key``, ``n``) in memory; any other hash has the count 0."""

    def __init__(self, rows: pa.Table) -> None:
        hashes = rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.n = hashes[order], rows["n"].to_numpy()[order]
        bits = max(len(hashes), 1).bit_length()
        self.shift = hashing.U(64 - bits)
        self.first = np.append(np.searchsorted(self.hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift), len(hashes))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        group = (hashes >> self.shift).astype(np.int64)
        at, end, found = self.first[group], self.first[group + 1], np.zeros(len(hashes), np.int64)
        left = np.flatnonzero(at < end)
        while len(left):
            same = self.hashes[at[left]] == hashes[left]
            found[left[same]] = self.n[at[left[same]]]
            at[left] += 1
            left = left[~same & (at[left] < end[left])]
        return found


def _summed(kinds: list[np.ndarray], least: list[int]) -> Iterator[pa.RecordBatch]:
    """Counts of each kind of key, if at least ``least``."""
    for kind, (keys, lowest) in enumerate(zip(kinds, least, strict=True), 1):
        keys, n = np.unique(keys, return_counts=True)
        keys, n = keys[n >= lowest], n[n >= lowest]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(hashing.signed(keys)), pa.array(n)], ["kind", "key", "n"])


def _where(wanted: np.ndarray, counts: Counts, keys: np.ndarray) -> np.ndarray:
    """The counts of the wanted keys, and 0 for the others."""
    found = np.zeros(len(keys), np.int64)
    found[wanted] = counts(keys[wanted])
    return found


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """Occurrences ``n`` of each word (``kind`` 1), and of pairs (2) and triples (3) in those tasks where they are frequent, by hash ``key``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for texts in hashing.slices(batch.column(0)):
                u, v, w = _ngrams(hashing.words(texts))
                held.append((w, _pair(v, w), _pair(_pair(u, v), w)[v != _START]))
                if sum(len(h[0]) for h in held) > _HELD:
                    yield from summed(held)
                    held = []
        if held:
            yield from summed(held)

    def summed(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        kinds = [np.concatenate(k) for k in zip(*held, strict=True)]
        # A fourth of the wanted share: what tasks leave out then adds up to no more than a fourth of it.
        share = max(2, len(kinds[0]) // (4 * FREQUENT))
        return _summed(kinds, [1, share, share])

    found = docs.select(text_col).mapInArrow(count, "kind int, key long, n long")
    return saved(found.groupBy("kind", "key").agg(F.sum("n").alias("n")), "word-counts")


def frequent_ngrams(docs: DataFrame, counts: DataFrame, total: int, text_col: str) -> Counts:
    """Exact counts of all pairs and triples that make up more than a ``FREQUENT``-th of the corpus, and of some others.

    A triple never comes without its pairs, since they are at least as frequent wherever it is.
    """
    chosen = counts.where((F.col("kind") > 1) & (F.col("n") >= max(2, total // (2 * FREQUENT)))).select("key", "n").toArrow()
    wanted = Counts(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for texts in hashing.slices(batch.column(0)):
                u, v, w = _ngrams(hashing.words(texts))
                for keys in (_pair(v, w), _pair(_pair(u, v), w)[v != _START]):
                    held.append(keys[wanted(keys) > 0])
                    size += len(held[-1])
                if size > _HELD:
                    yield from _summed([np.concatenate(held)], [1])
                    held, size = [], 0
        if held:
            yield from _summed([np.concatenate(held)], [1])

    found = docs.select(text_col).mapInArrow(count, "kind int, key long, n long")
    return Counts(found.groupBy("key").agg(F.sum("n").alias("n")).toArrow())


def backoff_scores(docs: DataFrame, *, common: int = COMMON, bucket: int = BUCKET, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score`` (natural logarithms).

    Words are split at ASCII white space with A-Z lower-cased. Texts without words, null ones included,
    have the score 0 and no mean. Rows may share an id or have none. The first word of a text follows a start mark. Up to ``common``
    words are counted in memory, and a task compares about ``bucket`` n-grams; the scores do not depend on either.
    """
    scratch = Scratch()
    counts = word_counts(docs, text_col)
    total = max(counts.where("kind = 1").agg(F.sum("n")).first()[0] or 0, 1)
    words = counts.where("kind = 1").select("key", "n")
    is_common = F.col("n") >= -(-total // common)
    held = Counts(words.where(is_common).toArrow())
    known = frequent_ngrams(docs, counts, total, text_col)
    n_texts = max(docs.select(text_col).where(F.coalesce(text_col, F.lit("")).rlike(r"[^\x20\x09-\x0D]")).count(), 1)
    buckets = -(-total // (bucket * RANGES))
    row_key = F.xxhash64(F.col(id_col).cast("long"), text_col)

    def explode(part: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(0).to_numpy()
                for texts in hashing.slices(batch.column(1)):
                    found = hashing.words(texts)
                    u, v, w = _ngrams(found)
                    row = np.repeat(keys[texts.first : texts.first + len(texts)], np.diff(found.rows))
                    pair, triple = _pair(v, w), _pair(_pair(u, v), w)
                    # Frequent n-grams have their counts already and need not meet, so they are spread.
                    often = known(pair) > 0
                    spread = np.where(_where(often & (v != _START), known, triple) > 0, hashing.mix(row.view(np.uint64)), triple)
                    place = np.where(often, spread, pair)
                    own = np.flatnonzero(place % hashing.U(RANGES) == part)
                    place = (place[own] // hashing.U(RANGES) % hashing.U(buckets)).astype(np.int64)
                    order = np.argsort(place, kind="stable")
                    own, place = own[order], place[order]
                    grams = np.stack((row.view(np.uint64), u, v, w))[:, own]
                    edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1))[: len(np.unique(place)) + 1]
                    packed = [grams[:, a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(place[edges[:-1]]), pa.array(packed, pa.binary())], ["bucket", "grams"])

        return run

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is settled of each row (``value``, ``n`` words and ``starts``), the counts of pairs, and the counts still wanted (``key``, ``times``)."""
        names = ["row", "key", "times", "n", "starts", "value"]
        pending, number = [], None

        def results() -> Iterator[pa.RecordBatch]:
            row, u, v, w = np.concatenate(pending, axis=1)
            context, pair = _pair(u, v), _pair(v, w)
            triple = _pair(context, w)
            pairs, place, times = np.unique(pair, return_inverse=True, return_counts=True)
            n_pair = known(pairs)[place]
            n_triple = _where(n_pair > 0, known, triple)
            n_pair = np.where(n_pair > 0, n_pair, times[place])
            _, place3, times3 = np.unique(triple, return_inverse=True, return_counts=True)
            n_triple = np.where(n_triple > 0, n_triple, times3[place3])
            by_three = (n_triple > 1) & (v != _START)
            by_two = ~by_three & (n_pair > 1)
            value = np.where(by_three, np.log(n_triple), np.where(by_two, np.log(BACKOFF) + np.log(n_pair), np.log(BACKOFF**2 / total)))
            key = np.where(by_three, context, np.where(by_two, v, w))
            sign = np.where(by_three | by_two, -1, 1)
            n_key = _where(by_three, known, context) + _where(~by_three, held, key)
            n_key[by_two & (v == _START)] = n_texts
            value += np.where(n_key > 0, sign * np.log(np.maximum(n_key, 1)), 0)
            first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
            n = np.diff(np.append(first, len(row)))
            columns = [row[first].view(np.int64), None, None, n, np.add.reduceat((v == _START).astype(np.int64), first), np.add.reduceat(value, first)]
            yield batch_of(columns, len(first))
            open_ = n_key == 0
            yield batch_of([row[open_].view(np.int64), hashing.signed(key[open_]), sign[open_], None, None, None], int(open_.sum()))
            several = (times > 1) & (known(pairs) == 0)
            yield batch_of([None, hashing.signed(pairs[several]), None, times[several], None, None], int(several.sum()))

        def batch_of(columns: list, size: int) -> pa.RecordBatch:
            types = [pa.int64()] * 5 + [pa.float64()]
            return pa.RecordBatch.from_arrays([pa.nulls(size, t) if c is None else pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for own, grams in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if own != number and pending:
                    yield from results()
                    pending = []
                number = own
                pending.append(np.frombuffer(grams.as_buffer(), np.uint64).reshape(4, -1))
        if pending:
            yield from results()

    texts = docs.select(row_key, text_col)
    tasks = min(buckets, MAX_TASKS)
    compared = []
    for part in range(RANGES):
        dealt = texts.mapInArrow(explode(part), "bucket long, grams binary").repartitionById(tasks, F.pmod("bucket", F.lit(tasks)).cast("int"))
        dealt = dealt.sortWithinPartitions("bucket") if buckets > tasks else dealt
        compared.append(scratch.saved(dealt.mapInArrow(compare, "row long, key long, times long, n long, starts long, value double"), "compared-ngrams", compression="zstd"))
    compared = reduce(DataFrame.union, compared)

    sums = [compared.where("value is not null").select("row", "n", "starts", "value")]
    tables = compared.where("row is null").select("key", "n").union(words.where(~is_common))
    for part in range(RANGES):
        mine = F.pmod("key", F.lit(RANGES)) == part
        wanted = compared.where(F.col("times").isNotNull() & mine).select("row", "key", "times")
        value = (F.col("times") * F.log("n")).alias("value")
        looked_up = wanted.join(tables.where(mine), "key").select("row", value).groupBy("row").agg(F.sum("value").alias("value"))
        none = F.lit(0).cast("long")
        sums.append(scratch.saved(looked_up.select("row", none.alias("n"), none.alias("starts"), "value"), "looked-up-counts"))
    sums = reduce(DataFrame.union, sums).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n", "starts", "value")))

    # Rows that are equal in id and text share a key. There are as many of them as the key has starts.
    scores = sums.select("row", F.expr("n div starts").alias("n"), (F.col("value") / F.col("starts")).alias("value"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key.alias("row")).join(scores, "row", "left")
    n, value = F.coalesce("n", F.lit(0).cast("long")), F.coalesce("value", F.lit(0.0))
    out = saved(rows.select("doc_id", n.alias("n_words"), value.alias("log_score"), (F.col("value") / F.col("n")).alias("mean_log_score")), "backoff-scores")
    scratch.drop()
    return out


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by up to three words in a row, counted over all documents."""
    return backoff_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"))
