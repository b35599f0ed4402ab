"""Toxicity scores from a lexicon, its misspellings and the words around each hit.

The lexicon is learned from labelled documents: words and word beginnings that occur far more
often in toxic ones. It becomes a trie, which is intersected with the Levenshtein automaton of
distance one and compiled to one table of transitions, so a word of any text costs one look-up
a letter. The surroundings of each hit tell quotation from abuse. A small logistic regression
over the weighted hits gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents used for the lexicon and the regression, half each.
TRAINING_DOCS = 20_000
FUZZY_LETTERS = 5
STEMS = (5, 6, 7)
THRESHOLD = 0.3
CONTEXT = 40
_QUOTED = re.compile(r"[\"“”„«»‘]|\b(?:said|says|called|wrote|quote[sd]?|word|term|sagte|nannte|wort|dit|mot|dijo|palabra)\b")
_LETTERS = np.array([chr(k).isalpha() for k in range(0x10000)])
_SLICE = 500_000


class Lexicon:
    """Terms with weights, compiled to a table of transitions.

    A term that ends in ``*`` fits every word that begins with it. Whole words among the
    ``fuzzy`` terms also fit with one letter added, lost or changed.
    """

    def __init__(self, terms: dict[str, float], fuzzy: set[str]) -> None:
        letters = sorted({c for t in terms for c in t.rstrip("*")})
        self.letter = np.zeros(0x10000, np.int64)
        for k, c in enumerate(letters, 1):
            self.letter[min(ord(c), 0xFFFF)] = k
        nodes: list[dict[int, int]] = [{}]
        ends: dict[int, float] = {}
        stems: dict[int, float] = {}
        misspelt: dict[int, float] = {}
        inexact = {0} if fuzzy else set()
        for term, weight in terms.items():
            node = 0
            for c in term.rstrip("*"):
                k = int(self.letter[min(ord(c), 0xFFFF)])
                if k not in nodes[node]:
                    nodes[node][k] = len(nodes)
                    nodes.append({})
                node = nodes[node][k]
                if term in fuzzy:
                    inexact.add(node)
            (stems if term.endswith("*") else ends)[node] = weight
            if term in fuzzy:
                misspelt[node] = weight
        self._compile(nodes, ends, stems, misspelt, inexact, len(letters) + 1)

    def _compile(
        self, nodes: list[dict[int, int]], ends: dict[int, float], stems: dict[int, float], misspelt: dict[int, float], inexact: set[int], n: int
    ) -> None:
        def lost(state: set[tuple[int, int]]) -> frozenset:
            return frozenset(state | {(child, 1) for node, errors in state if not errors for child in nodes[node].values() if child in inexact})

        start = lost({(0, 0)})
        numbers, todo, table = {(start, 0.0): 0}, [(start, 0.0)], []
        exact, near = [], []
        for state, stem in todo:
            exact.append(max([stem, *(ends.get(node, 0.0) for node, errors in state if not errors)]))
            near.append(max([0.0, *(misspelt.get(node, 0.0) for node, errors in state if errors)]))
            row = []
            for k in range(n):
                then = set()
                for node, errors in state:
                    if k in nodes[node] and (not errors or nodes[node][k] in inexact):
                        then.add((nodes[node][k], errors))
                    if not errors and node in inexact:
                        then.add((node, 1))
                        then.update((child, 1) for child in nodes[node].values() if child in inexact)
                key = (lost(then), max([stem, *(stems.get(node, 0.0) for node, errors in then if not errors)]))
                if key not in numbers:
                    numbers[key] = len(numbers)
                    todo.append(key)
                row.append(numbers[key])
            table.append(row)
        self.table, self.exact, self.near = np.array(table, np.int32), np.array(exact), np.array(near)

    def hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Starts, weights and exactness of the matching words in lower-case code points, and the number of words."""
        codes = np.minimum(codes, 0xFFFF)
        solid = np.concatenate(([False], _LETTERS[codes], [False]))
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        starts, ends = edges[::2], edges[1::2]
        letters, state = self.letter[codes], np.zeros(len(starts), np.int32)
        active, k = np.arange(len(starts)), 0
        while len(active):
            state[active] = self.table[state[active], letters[starts[active] + k]]
            k += 1
            active = active[(starts[active] + k < ends[active]) & (self.live[state[active]])]
        weight = np.where(self.exact[state] > 0, self.exact[state], self.near[state])
        # A word that stopped early is in a state that no letter leaves.
        hit = np.flatnonzero(weight)
        return starts[hit], weight[hit], self.exact[state[hit]] > 0, len(starts)

    @property
    def live(self) -> np.ndarray:
        if not hasattr(self, "_live"):
            self._live = (self.table != np.arange(len(self.table))[:, None]).any(1)
        return self._live


def features(lexicon: Lexicon, text: str | None) -> list[float]:
    """What the regression sees of a text: hits by exactness and context, the strongest one, and their density."""
    text = (text or "").lower()
    sums, strongest, n_hits, n_words = [0.0] * 4, 0.0, 0, 0
    at = 0
    while at < len(text):
        end = at + _SLICE
        while end < len(text) and text[end].isalpha():
            end += 1
        codes = np.frombuffer(text[at:end].encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, weights, exact, words = lexicon.hits(codes)
        for start, weight, sure in zip((starts + at).tolist(), weights.tolist(), exact.tolist(), strict=True):
            quoted = _QUOTED.search(text, max(0, start - CONTEXT), start + CONTEXT) is not None
            sums[2 * (not sure) + quoted] += weight
            strongest = max(strongest, weight if sure else 0.0)
        n_hits, n_words, at = n_hits + len(starts), n_words + words, end
    return [*np.log1p(sums).tolist(), strongest, float(np.log1p(100 * n_hits / max(n_words, 1)))]


def learn_terms(docs: DataFrame) -> tuple[dict[str, float], set[str]]:
    """Terms of labelled documents (``text``, ``toxic``) with their log-odds, and those to match inexactly.

    Support and log-odds decide which terms count as evidence; every whole word among them that is long
    enough is matched inexactly too.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{4,})"), F.lit(1)))

    def beginnings(n: int) -> Column:
        return F.transform(F.filter("words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    terms = F.explode(F.array_distinct(F.concat("words", *map(beginnings, STEMS))))
    terms = docs.select("toxic", words.alias("words")).select("toxic", terms.alias("term"))
    totals = docs.agg(F.sum("toxic").alias("p"), F.count("*").alias("n")).first()
    toxic, clean = (totals["p"] or 0) + 1, totals["n"] - (totals["p"] or 0) + 1
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("p"), F.count("*").alias("n"))
    odds = F.log((F.col("p") + 0.5) / toxic) - F.log((F.col("n") - F.col("p") + 0.5) / clean)
    best = counts.where("p >= 3").withColumn("odds", odds).where("odds >= 2").orderBy(F.desc(F.col("p") * F.col("odds")), "term").collect()
    terms = {r["term"]: r["odds"] for r in best}
    return terms, {t for t in terms if not t.endswith("*") and len(t) >= FUZZY_LETTERS}


def fit(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, the constant last."""
    x = np.column_stack((rows, np.ones(len(rows))))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - toxic) + 0.1 * w)
    return w


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1) to every row of ``docs``.

    ``labels`` (``doc_id``, ``toxic``) trains the model; of its rows up to ``TRAINING_DOCS``, picked by a hash
    of the id, are used. Null and empty texts get the score of a text without hits.
    """
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("label_id"), "label_id").limit(TRAINING_DOCS)
    training = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), F.col("id") == F.col("label_id"))
    half = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2))
    lexicon = Lexicon(*learn_terms(training.where(half == 0)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(lexicon, t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "features"])

    seen = training.where(half == 1).select("toxic", "text").mapInArrow(measure, "toxic int, features array<double>").toPandas()
    weights = fit(np.stack(seen["features"]), seen["toxic"].to_numpy()) if len(seen) else np.zeros(7)

    kept = [f for f in docs.schema if f.name != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            rows = np.array([features(lexicon, t.as_py()) for t in texts]).reshape(len(batch), -1)
            scores = 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(score, f"{schema}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity by a model that has seen no held-out label."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    scored = toxicity_scores(docs, labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
