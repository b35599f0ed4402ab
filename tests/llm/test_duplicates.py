"""Near-duplicates, repeated passages and benchmark passages against brute force over all pairs and strings."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logslice.llm.components import connected_components
from logslice.llm import decontamination
from logslice.llm.decontamination import leaked_passages
from logslice.llm.near_duplicates import near_duplicates
from logslice.llm.repeated_passages import remove_repeats


def _smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (5, 4)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _smallest_reachable({n for link in links for n in link}, links)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, size, percent):
    sets = {}
    for doc, text in texts:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    alike = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _smallest_reachable(sets, alike)
    assert len(set(want.values())) < len(want) - 1
    got = near_duplicates(docs, size=size, percent=percent).collect()
    assert sorted(map(tuple, got)) == sorted((d, len(sets[d]), want[d], want[d] == d) for d in sets)


def test_different_texts_under_one_id_keep_their_links(spark):
    # Made-up texts: id 1 has two of them, and ids 2 and 3 hold a near copy of one each.
    texts = [[f"{name}{k}" for k in range(60)] for name in ("left", "right")]
    near = [[*t[:59], "changed"] for t in texts]
    rows = [(1, texts[0]), (1, texts[1]), (2, near[0]), (3, near[1]), (3, near[1]), (9, ["other"])]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = near_duplicates(table).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1), (1, 1), (2, 1), (3, 1), (3, 1), (9, 9)]


def test_near_duplicates_without_ids_or_rows(spark, docs, no_docs):
    assert near_duplicates(no_docs).count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long")).limit(3)
    assert [tuple(r)[2:] for r in near_duplicates(nameless).collect()] == [(None, True)] * 3


@pytest.mark.parametrize(("length", "anchor"), [(200, 100), (40, 20)])
def test_repeated_bytes_equal_brute_force(docs, texts, length, anchor):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(t[k : k + length] for t in data.values() for k in range(len(t) - length + 1))
    want = {}
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g))
    clashing = docs.withColumn("rest", F.lit("own"))
    got = remove_repeats(clashing, length=length, anchor=anchor).select("doc_id", "n_bytes", "n_removed", "n_spans", "rest").collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got} == want
    assert sum(w[1] for w in want.values()) > 0


def test_short_texts_beside_a_copy_do_not_hide_it(spark):
    # Made-up texts: the long one is hashed alone, the other copy together with a short text.
    long = "".join(random.Random(4).choices("abcdefgh ", k=600_000))
    docs = spark.createDataFrame([(1, long), (2, f"{long[:700]}!"), (3, "short")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeats(docs).collect()} == {1: 700, 2: 700, 3: 0}


def test_repeats_in_an_empty_table(no_docs):
    assert remove_repeats(no_docs).count() == 0


def test_leaks_are_found_in_any_casing_and_near_copies_too(spark):
    # Made-up benchmark items and documents.
    item = " ".join(f"word{k}" for k in range(30))
    near = item.replace("word0 ", "other ")
    items = spark.createDataFrame([(1, item), (2, "Too short, to tell"), (5, "!"), (6, "word7"), (3, None), (4, " ".join(f"term{k}" for k in range(9)))], "item_id long, text string")
    texts = [f"a b c {item} d", f"x {item.upper().replace(' ', ', ')}!", f"{near} y", "word1 word2 too short to tell", None, "", " ".join(f"term{k}" for k in range(9))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = leaked_passages(docs, items).select("doc_id", "item_id", "first_word", "n_words").collect()
    short = [(0, 6, 10, 1), (1, 6, 8, 1), (2, 6, 7, 1), (3, 2, 2, 4)]
    assert sorted(map(tuple, got)) == sorted([(0, 1, 3, 30), (1, 1, 1, 30), (2, 1, 0, 30), (6, 4, 0, 9), *short])
    assert {r["item_id"] for r in leaked_passages(docs, items, min_words=8).collect()} == {1, 4}
    assert leaked_passages(docs, items.limit(0)).count() == leaked_passages(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("items_per_pass", [20_000, 2])
def test_near_copies_of_repeated_items_are_found(spark, monkeypatch, items_per_pass):
    # A made-up item that stands in the benchmark five times.
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", items_per_pass)
    words = [f"word{k}" for k in range(54)]
    items = spark.createDataFrame([(k, " ".join(words)) for k in range(5)], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join([*words[:27], "other", *words[28:]]))], "doc_id long, text string")
    got = leaked_passages(docs, items).collect()
    assert sorted(r["item_id"] for r in got) == list(range(5))
    assert {r["similarity"] for r in got} == {45 / 55}


def test_no_near_copy_is_missed(spark):
    # Made-up items, and copies with as many replaced words as the similarity allows.
    rng, items, docs = random.Random(3), [], []
    for k in range(1_500):
        words = [f"w{rng.randrange(10**9)}" for _ in range(rng.randint(13, 250))]
        copy, n = list(words), len(words) - 4
        for at in rng.sample(range(len(words)), len(words)):
            tried = [*copy[:at], "other", *copy[at + 1 :]]
            same = sum(tried[j : j + 5] == words[j : j + 5] for j in range(n))
            if same >= 0.8 * (2 * n - same):
                copy = tried
        items.append((k, " ".join(words)))
        docs.append((k, " ".join(["before"] * rng.randint(0, 9) + copy + ["after"])))
    found = leaked_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in found.where("doc_id = item_id").collect()} == set(range(1_500))


def test_leaks_equal_a_comparison_of_every_item_with_every_stretch(spark, docs, texts):
    # Made-up items: stretches of the documents of 1 to 60 words, some with a replaced word.
    rng, words = random.Random(11), {i: re.findall(r"[^\W_]+", (t or "").lower()) for i, t in texts if not re.search("[^\x00-\x7féß]", t or "")}
    long = [own for own in words.values() if len(own) > 70]
    items = {}
    for k in range(60):
        own, n = rng.choice(long), rng.choice([1, 2, 4, 7, 8, 12, 20, 60])
        at = rng.randrange(len(own) - n)
        items[k] = own[at : at + n]
        if n >= 20 and k % 2:
            items[k][rng.randrange(n)] = "replaced"

    def shingled(own):
        return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))}

    holders = Counter(s for own in {tuple(i) for i in items.values() if len(i) >= 8} for s in shingled(own))
    want = set()
    for k, item in items.items():
        weights = {s: 1 / max(holders[tuple(s)], 1) for s in shingled(item)}
        mean = sum(weights.values()) / len(weights)
        for doc, own in words.items():
            for at in range(len(own) - len(item) + 1):
                stretch = own[at : at + len(item)]
                if len(item) < 8:
                    alike = stretch == item
                elif set(stretch) & set(item):
                    other = shingled(stretch)
                    common = sum(weights[s] for s in other & weights.keys()) / mean
                    alike = common >= 0.8 * (len(weights) + len(other - weights.keys()))
                else:
                    alike = False
                if alike:
                    want.add((doc, k))
    table = spark.createDataFrame([(k, " ".join(i)) for k, i in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in leaked_passages(docs.where(F.col("doc_id").isin(list(words))), table).collect()}
    assert got == want and len({k for _, k in want}) > 50
