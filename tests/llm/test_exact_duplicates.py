"""Exact duplicates against a dictionary of all texts."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logslice.llm.exact_duplicates import exact_duplicates


def by_brute_force(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc or 0, doc))
    out = []
    for text, own in groups.items():
        best = min(own)
        digest = hashlib.sha256(text.encode()).hexdigest()
        stays = own.index(best)
        out += [(doc, best[3], len(own), k == stays, digest) for k, (*_, doc) in enumerate(own)]
    return out


@pytest.mark.parametrize("bucket_bytes", [16_000_000, 20_000, 700])
def test_equal_texts_share_one_row_that_stays(spark, docs, texts, bucket_bytes):
    # Made-up copies: a third of all rows hold one text, some with more white space, and some rows are repeated.
    copies = [(1_000 + k, f"many{' ' * (k % 5)} copies of one text" * 3) for k in range(300)]
    rows = [*texts, *copies, *texts[:3], (None, "without id"), (None, "without id"), (7_000, "without  id"), (7_001, "withoutid")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("own")).repartition(7)
    got = exact_duplicates(table, bucket_bytes=bucket_bytes).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, by_brute_force(rows)))


def test_an_empty_table_has_no_duplicates(no_docs):
    assert exact_duplicates(no_docs).count() == 0
