"""Scores, filters and shards against plain Python over small made-up tables."""

import math
import random
import re
import struct
from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F

from logslice.llm import backoff_scores as backoff
from logslice.llm import url_filter
from logslice.llm.quality_ratio import BINS, judge_quality, trusted_documents
from logslice.llm.shuffled_shards import shuffle_into_shards
from logslice.llm.toxicity import Lexicon, features, held_out, learn_terms, toxicity_scores
from logslice.llm.url_filter import RULES, filter_urls
from logslice.session import new_work_dir


@pytest.mark.parametrize(("common", "bucket", "frequent"), [(1_000_000, 1_000_000, 50_000), (40, 300, 200), (1, 5_000, 1)])
def test_backoff_scores_equal_plain_counts(spark, docs, no_docs, texts, monkeypatch, common, bucket, frequent):
    monkeypatch.setattr(backoff, "FREQUENT", frequent)
    monkeypatch.setattr(backoff, "MAX_TASKS", 3)
    # Made-up copies: some rows share an id, some have none, and one is repeated.
    rows = [*texts, (1, "one two three one two three"), (1, "one two"), (None, "two three four"), (None, "two three four")]
    words = [(t or "").encode().lower().split() for _, t in rows]
    counts = Counter()
    for own in words:
        marked = [None, *own]
        counts.update(marked if own else [])
        counts.update(zip(marked, marked[1:], strict=False))
        counts.update(zip(marked, marked[1:], marked[2:], strict=False))
    total = sum(map(len, words))

    def score(u, v, w):
        if v is not None and counts[u, v, w] > 1:
            return counts[u, v, w] / counts[u, v]
        return 0.4 * counts[v, w] / counts[v] if counts[v, w] > 1 else 0.16 * counts[w] / total

    want = [(i, len(own), sum(math.log(score(*g)) for g in zip([None, None, *own], [None, *own], own, strict=False))) for (i, _), own in zip(rows, words, strict=True)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = backoff.backoff_scores(table, common=common, bucket=bucket).collect()

    def order(row):
        return str(row[0]), row[1], round(row[2], 6)

    got, want = sorted(map(tuple, got), key=order), sorted(want, key=order)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in want], rel=1e-9, abs=1e-9)
    assert backoff.backoff_scores(no_docs).count() == 0


def test_backoff_scores_of_a_large_vocabulary(spark):
    # Made-up documents of a million words, each of which occurs once.
    docs = spark.range(40).selectExpr("id as doc_id", "array_join(transform(sequence(1, 25000), k -> concat('w', id * 25000 + k)), ' ') as text")
    for row in backoff.backoff_scores(docs).collect():
        assert row["log_score"] == pytest.approx(25_000 * math.log(0.16 / 1_000_000), rel=1e-6)


def test_quality_statistics_equal_plain_python(docs, no_docs, texts, spark):
    trusted = spark.createDataFrame([(3 * k,) for k in range(20)], "trusted_id long")
    want = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
    got = judge_quality(docs, trusted).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in got} == want
    assert all(r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"]) and not (r["base_failed"] and r["kept"]) for r in got)
    assert judge_quality(no_docs, trusted).count() == 0


def test_quality_score_and_verdict_equal_plain_python(docs, texts, spark):
    def chained(*parts):
        seed = 42
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed

    def bins(text):
        hashes = [struct.pack("<Q", chained(w.encode())) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        grams = [struct.unpack("<q", h)[0] for h in hashes]
        grams += [struct.unpack("<q", struct.pack("<Q", chained(a, b)))[0] for a, b in zip(hashes, hashes[1:], strict=False)]
        return [g % BINS for g in grams]

    own = {i: bins(text) for i, text in texts}
    trusted = [3 * k for k in range(20)]
    first_half = {i for i in trusted if chained(struct.pack("<q", i), struct.pack("<i", 1)) % 2 == 0}
    every, good = (Counter(b for i in ids for b in own[i]) for ids in (own, first_half))
    ratio = [math.log((good[b] + 1) / (good.total() + BINS)) - math.log((every[b] + 1) / (every.total() + BINS)) for b in range(BINS)]
    want = {i: sum(ratio[b] for b in found) / len(found) if found else 0.0 for i, found in own.items()}

    got = judge_quality(docs, spark.createDataFrame([(i,) for i in trusted], "trusted_id long")).collect()
    scores = {r["doc_id"]: r["score"] for r in got}
    assert scores == pytest.approx(want, rel=1e-9, abs=1e-12)
    # Of so few trusted documents the lowest score is the threshold.
    threshold = min(scores[i] for i in trusted if i not in first_half and own[i])
    assert {r["doc_id"]: r["kept"] for r in got} == {r["doc_id"]: not r["base_failed"] and r["score"] >= threshold for r in got}
    assert any(not r["base_failed"] and not r["kept"] for r in got) and any(r["kept"] for r in got)


def test_learning_quality_moves_few_texts_without_trust(spark):
    # 2,000 made-up texts of 2,560 random letters, of which 100 are trusted; their ids are too many to broadcast.
    text = "array_join(transform(sequence(1, 40), k -> sha2(concat(id, ' ', k), 256)), '') as text"
    docs = spark.range(2_000).selectExpr("id as doc_id", text)
    trusted = spark.range(0, 2_000, 20).withColumnRenamed("id", "trusted_id")
    folders = [Path(d.getPath()) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled():
        return {f for folder in folders for f in folder.rglob("shuffle_*.data")}

    limit, before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), shuffled()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judge_quality(docs, trusted)
        written = sum(f.stat().st_size for f in shuffled() - before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert 0 < written < 2_000 * 2_560 / 5


def test_every_document_labelled_as_good_is_trusted(spark):
    labels = spark.range(50_000).selectExpr("id as doc_id", "int(id % 2) as quality")
    assert trusted_documents(labels).agg(F.count("*"), F.sum("trusted_id")).first() == (25_000, 25_000**2)


def test_shards_are_even_gapless_and_repeatable(spark, docs, no_docs, texts):
    runs = []
    for part in (docs, docs.repartition(5).withColumn("slot", F.lit("own"))):
        folder = new_work_dir(spark, "test-shards")
        shuffle_into_shards(part, folder, shards=4, bucket_bytes=2_000)
        runs.append({(r["doc_id"], r["text"]): (r["shard"], r["slot"]) for r in spark.read.parquet(folder).collect()})
    assert runs[0] == runs[1] and set(runs[0]) == set(texts)
    sizes = Counter(shard for shard, _ in runs[0].values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all((shard, slot) in runs[0].values() for shard, n in sizes.items() for slot in range(n))
    shuffle_into_shards(no_docs, new_work_dir(spark, "test-shards"))


def test_url_rules_and_list(spark):
    # Made-up urls; the expected verdicts follow from the rules and the one listed url.
    cases = {
        "http://a.net/x": ("net/", "block"),
        "http://WWW.Example.NET/en/1": ("example.net/en/", "allow"),
        "http://example.net": (None, "allow"),
        "https://b.org/fr/": ("org/fr/", "allow"),
        "https://notexample.com/de/": (None, "allow"),
        "https://www.bad.com/page.html?utm=1#top": (None, "block"),
        "http://bad.com/page/": (None, "block"),
        "http://bad.com/other": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    listed = spark.createDataFrame([("bad.com/page",), ("bad.com/page",), (None,)], "listed string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in filter_urls(pages, listed, rules=RULES).collect()}
    assert got == dict(enumerate(cases.values()))
    assert filter_urls(pages.limit(0), listed.limit(0), rules=RULES).count() == 0


@pytest.mark.parametrize("blocks", [1, 1 << 20])
def test_only_listed_urls_are_blocked_however_full_the_filter(spark, monkeypatch, blocks):
    # Made-up urls of one host. A filter of one block has all its bits set, so every url is a possible hit.
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", blocks)
    pages = spark.range(3_000).selectExpr("id as page_id", "concat('http://a.com/', id) as url")
    listed = spark.range(0, 3_000, 3).selectExpr("concat('a.com/', id) as listed")
    got = filter_urls(pages, listed, rules=RULES)
    assert {r["page_id"] for r in got.where("verdict = 'block'").collect()} == set(range(0, 3_000, 3))
    assert got.count() == 3_000


def test_automaton_finds_exactly_the_words_within_one_edit():
    terms = {"abcde": 2.0, "abd": 1.0, "xyz*": 3.0}
    lexicon = Lexicon(terms, {"abcde"})
    for word, weight in {"abcde": 2, "abcd": 2, "abcdde": 2, "abxde": 2, "bcde": 2, "abcdexx": 0, "abd": 1, "abdd": 0, "xyzzz": 3, "xy": 0, "acbde": 0}.items():
        assert features(lexicon, f"- {word}, -")[0 if word in ("abcde", "abd", "xyzzz") else 2] == pytest.approx(math.log1p(weight)), word
    assert features(lexicon, 'he said "abcde"')[:2] == [0.0, pytest.approx(math.log1p(2))]


def within_one_edit(a: str, b: str) -> bool:
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_equals_comparison_with_every_term(seed):
    # Made-up terms over three letters, so that many begin alike or lie one edit apart.
    rng = random.Random(seed)
    drawn = ["".join(rng.choices("abc", k=rng.randint(2, 7))) + rng.choice(["", "", "*"]) for _ in range(12)]
    terms = {t: float(k + 1) for k, t in enumerate(dict.fromkeys(drawn))}
    fuzzy = {t for t in terms if len(t) >= 5 and not t.endswith("*")}
    lexicon = Lexicon(terms, fuzzy)
    for _ in range(400):
        word = "".join(rng.choices("abcd", [5, 5, 5, 1], k=rng.randint(1, 8)))
        exact = max((w for t, w in terms.items() if t == word or (t[-1] == "*" and word.startswith(t[:-1]))), default=0.0)
        near = 0.0 if exact else max((terms[t] for t in fuzzy if within_one_edit(t, word)), default=0.0)
        found = features(lexicon, word)
        assert (found[0], found[2]) == (pytest.approx(math.log1p(exact)), pytest.approx(math.log1p(near))), (word, terms)


def test_every_toxic_word_is_matched_inexactly(spark):
    # 1,000 made-up words that stand in toxic documents only.
    words = [f"{a}{b}{c}{b}{a}" for a in "abcdefghij" for b in "klmnopqrst" for c in "abcdefghij"]
    docs = spark.createDataFrame([(int(k < 9), " ".join(words) if k < 9 else "harmless") for k in range(90)], "toxic int, text string")
    terms, fuzzy = learn_terms(docs)
    assert fuzzy == set(words) <= set(terms)


def test_word_beginnings_have_the_set_lengths(spark):
    # Made-up documents: toxic ones hold long words with a common beginning.
    docs = spark.createDataFrame([(int(k < 9), f"vilest{'abcdefghi'[k]}x fine" if k < 9 else "fine") for k in range(90)], "toxic int, text string")
    terms, _ = learn_terms(docs)
    assert set(terms) == {"viles*", "vilest*"}


def test_toxicity_on_held_out_labels(spark, data_root, docs, no_docs):
    table = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    scored = toxicity_scores(table, labels.where(~held_out())).join(labels.where(held_out()), "doc_id")
    toxic, clean = ([r["score"] for r in scored.where(f"toxic = {k}").select("score").collect()] for k in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / len(toxic) / len(clean) > 0.93
    assert toxicity_scores(docs.withColumn("score", F.lit("own")), labels.limit(0)).where("score between 0 and 1").count() == docs.count()
    assert toxicity_scores(no_docs, labels.limit(0)).count() == 0
