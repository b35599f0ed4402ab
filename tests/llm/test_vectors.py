"""Clusters and hard negatives of vectors against brute force in whole numbers."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from logslice.llm import centroid_clusters, hard_negatives
from logslice.llm.centroid_clusters import clusters

SCHEMA = "vec_id long, embedding array<float>, label int, chunk string, bits int"


def made_up_vectors(width: int, n: int = 400) -> list[tuple]:
    """Made-up vectors around a few centres, a third of them equal, with nulls, odd lengths, ties and repeated rows."""
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for k in range(n):
        centre, spread = centres[0 if k % 3 == 0 else rng.randrange(6)], 0 if k % 3 == 0 else 0.4
        rows.append((k, [x + rng.gauss(0, spread) for x in centre], rng.randrange(4)))
    odd = [None, [], [1.0] * (width - 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1), [None] + [0.0] * (width - 1), [0.0] * width, [-300.0] * width]
    rows += [(n + k, v, 1) for k, v in enumerate(odd)]
    return [(*r, "own", 1) for r in rows]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(10), SCHEMA).repartition(5).persist()


def whole(row):
    """The whole-number vector of a row, or None."""
    v = row["embedding"]
    return None if v is None or any(x is None or not math.isfinite(x) for x in v) else tuple(math.floor(256 * x) for x in v)


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize(("k", "block"), [(7, 4), (1, 32), (500, 10)])
def test_clusters_equal_lloyds_algorithm(spark, vectors, monkeypatch, k, block):
    monkeypatch.setattr(centroid_clusters, "CHUNK", 50)
    repeated = vectors.union(vectors.where("vec_id in (1, 2)")).union(vectors.where("vec_id = 4").withColumn("vec_id", F.lit(None).cast("long")))
    rows = [(r["vec_id"], v) for r in repeated.collect() if (v := whole(r)) is not None and len(v) == 10]
    order = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest():
        return [min((distance(v, c), j) for j, c in enumerate(centroids)) for _, v in rows]

    for _ in range(3):
        chosen = [j for _, j in nearest()]
        for j in range(len(centroids)):
            own = [v for (_, v), c in zip(rows, chosen, strict=True) if c == j]
            centroids[j] = tuple(sum(x) // len(own) for x in zip(*own, strict=True)) if own else centroids[j]
    got, found = clusters(repeated, k=k, rounds=3, width=10, block=block)
    assert list(map(tuple, found.tolist())) == centroids
    want = [(i, j, d) for (i, _), (d, j) in zip(rows, nearest(), strict=True)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_clusters_without_usable_vectors(vectors):
    found, centroids = clusters(vectors, width=11)
    assert found.columns == ["vec_id", "cluster", "distance"]
    assert found.count() == len(centroids) == 0


def test_too_large_numbers_are_an_error():
    import numpy as np

    from logslice.llm.vectors import products

    big = np.array([[2**29, -(2**29)]])
    assert products(big, big).tolist() == [[2**59]]
    with pytest.raises(OverflowError):
        products(4 * big, 4 * big)


def negatives_by_brute_force(rows, is_anchor, percent=80):
    items = {}
    for r in rows:
        v = whole(r)
        if v is not None and r["vec_id"] is not None and r["label"] is not None:
            items[r["vec_id"]] = min(items.get(r["vec_id"], (r["label"], v)), (r["label"], v))
    out = []
    for a, (label, v) in items.items():
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, (other, w) in items.items() if i != a)
            for score, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [(i, -s) for s, i, other in scored if other != label and -percent * score <= -100 * s <= -100 * score]
                out += [(a, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:5], 1)]
    return out


@pytest.mark.parametrize(("width", "block"), [(10, 10_000), (70, 9)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 4)
    rows = spark.createDataFrame(made_up_vectors(width), SCHEMA)
    rows = rows.union(rows.where("vec_id in (0, 5)")).union(rows.where("vec_id in (10, 11)").withColumn("label", F.lit(0)))
    rows = rows.union(rows.where("vec_id = 12").withColumn("vec_id", F.lit(None).cast("long"))).union(rows.where("vec_id = 20").withColumns({"vec_id": F.lit(999), "label": F.lit(None).cast("int")}))
    want = negatives_by_brute_force(rows.collect(), lambda i: i % 10 == 0)
    got = hard_negatives.hard_negatives(rows, F.col("id") % 10 == 0).collect()
    assert len(want) > 300
    assert sorted(map(tuple, got)) == sorted(want)


def test_codes_rule_out_most_rows_and_no_wanted_one():
    import numpy as np

    rng = np.random.default_rng(1)
    vectors = np.rint(256 * rng.standard_normal((3_000, 64))).astype(np.int64)
    anchors = vectors[:20] + rng.integers(-30, 30, (20, 64))
    scores = vectors @ anchors.T
    least = np.sort(scores, axis=0)[-3][:, None]
    block = hard_negatives.Anchors(np.arange(20), np.zeros(20), anchors, least, np.full((20, 1), 2**62), True)
    turn = hard_negatives.rotation(64)
    possible = block.possible(block.planes(turn), *hard_negatives.one_bit_codes(vectors @ turn))
    assert possible[scores >= least.T].all()
    assert possible.mean() < 0.5


def test_hard_negatives_without_anchors_or_partners(vectors):
    assert hard_negatives.hard_negatives(vectors, F.col("id") < 0).count() == 0
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("id") >= 0).count() == 0
    assert hard_negatives.hard_negatives(vectors.where("vec_id = 1"), F.col("id") >= 0).count() == 0
