"""Quality rules: word statistics, then a likelihood ratio between trusted texts and the whole corpus.

Words and word pairs are hashed into a fixed number of bins. Two multinomials over the bins, one
of trusted documents and one of all documents, give each bin a log-likelihood ratio. A document's
score is the mean ratio of its words and pairs. The least score of nearly all trusted documents
that the ratios have not seen is the threshold for every document, so equal texts always get equal verdicts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.llm.url_filter import with_possible

BINS = 8_192
TRUSTED_SHARE = 0.98
MIN_WORDS = 50
SPACE = r"[\x20\x09-\x0D]+"
_PLACE = 27


def _neighbours(items: str) -> tuple[Column, Column]:
    """An array without its last and without its first item."""
    rest = F.greatest(F.size(items) - 1, F.lit(0))
    return F.slice(items, F.lit(1), rest), F.slice(items, F.lit(2), rest)


def word_hashes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``_words`` and their hashes ``_hashes``; a null text has none."""
    words = F.array_remove(F.split(F.coalesce(text_col, F.lit("")), SPACE), "")
    return docs.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))


def word_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules use to rows from ``word_hashes``.

    Repeated words stand in a window of three words that occurs again in the text. The windows'
    hashes are sorted with their places, so that copies become neighbours.
    """
    text = F.coalesce(text_col, F.lit(""))
    docs = docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    docs = docs.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))

    first, second = _neighbours("_hashes")
    docs = docs.withColumn("_pairs", F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)))
    first, second = _neighbours("_pairs")
    docs = docs.withColumn("_triples", F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)))
    high = F.lit(-(1 << _PLACE)).cast("long")
    place = F.lit((1 << _PLACE) - 1).cast("long")
    docs = docs.withColumn("_sorted", F.sort_array(F.transform("_triples", lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long")))))
    first, second = _neighbours("_sorted")

    def copies(a: Column, b: Column) -> Column:
        i, j = a.bitwiseAND(place), b.bitwiseAND(place)
        alike = (F.shiftright(a.bitwiseXOR(b), _PLACE) == 0) & (F.get("_triples", i.cast("int")) == F.get("_triples", j.cast("int")))
        return F.when(alike, F.array(i, j))

    repeated = F.filter(F.zip_with(first, second, copies), lambda x: x.isNotNull())
    docs = docs.withColumn("_repeated", F.sort_array(F.array_distinct(F.flatten(repeated))))
    first, second = _neighbours("_repeated")
    covered = F.aggregate(F.zip_with(first, second, lambda a, b: F.least(b - a, F.lit(3).cast("long"))), F.lit(3).cast("long"), lambda n, x: n + x)
    docs = docs.withColumn("n_repeat_words", F.when(F.size("_repeated") > 0, covered).otherwise(F.lit(0).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.withColumn("base_failed", failed)


def grams(docs: DataFrame) -> DataFrame:
    """Adds ``_grams``, the hashes of all words and neighbouring pairs, to rows from ``word_hashes``."""
    first, second = _neighbours("_hashes")
    return docs.withColumn("_grams", F.concat("_hashes", F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))))


def gram_bin(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BINS)).cast("int")


def bin_counts(marked: DataFrame, text_col: str = "text") -> DataFrame:
    """Per bin, its number ``n`` of words and pairs and how many of them, ``t``, stand in rows with ``trusted`` 1."""
    marked = grams(word_hashes(marked.select(text_col, "trusted"), text_col))
    # An inner explode would compute the hashes twice, to drop empty texts first; their null bin goes in the join below.
    marked = marked.select("trusted", F.explode_outer("_grams").alias("gram")).select("trusted", gram_bin(F.col("gram")).alias("bin"))
    return marked.groupBy("bin").agg(F.count("*").alias("n"), F.sum("trusted").alias("t"))


def bin_ratios(counts: DataFrame) -> list[float]:
    """Per bin, the log of its share among the bins of trusted documents over its share among all, each count plus one."""
    counts = F.broadcast(counts.groupBy("bin").agg(F.sum("n").alias("n"), F.sum("t").alias("t")))
    every = counts.sparkSession.range(BINS).withColumnRenamed("id", "bin").join(counts, "bin", "left").fillna(0)
    totals = every.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t"))
    share = F.log((F.col("t") + 1) / (F.col("all_t") + BINS)) - F.log((F.col("n") + 1) / (F.col("all_n") + BINS))
    rows = every.crossJoin(F.broadcast(totals)).select("bin", share.alias("ratio")).orderBy("bin").collect()
    return [r["ratio"] for r in rows]


def ratio_score(ratios: list[float]) -> Column:
    """Mean ratio of a row's ``_grams``; 0 for a text without words."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate("_grams", F.lit(0.0), lambda s, g: s + F.get(table, gram_bin(g)))
    return F.when(F.size("_grams") > 0, total / F.size("_grams")).otherwise(F.lit(0.0))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds the word statistics, ``base_failed``, ``score`` and ``kept`` to every document.

    ``trusted_ids`` has the ids of all trusted documents in ``trusted_id``. Without trusted documents
    the ratio says nothing and the rules decide alone.
    """
    # One half of the trusted documents gives the ratios, the other half the threshold. A Bloom filter of the trusted ids
    # comes first, so that the joins move no text that is surely not trusted. For the threshold they move scores, not texts.
    trusted_ids = trusted_ids.select("trusted_id").where("trusted_id is not null").distinct()
    own_id = F.col(id_col).cast(trusted_ids.schema["trusted_id"].dataType)
    half = F.pmod(F.xxhash64("own_id", F.lit(1)), F.lit(2))
    same = F.col("own_id") == F.col("trusted_id")
    texts = with_possible(docs.select(own_id.alias("own_id"), F.col(text_col).alias("text")), "own_id", trusted_ids, "trusted_id")
    learnt = F.col("possible") & (half == 0)
    first = texts.where(learnt).join(trusted_ids, same, "left").select("text", F.col("trusted_id").isNotNull().cast("long").alias("trusted"))
    rest = texts.where(~learnt).select("text", F.lit(0).cast("long").alias("trusted"))
    ratios = bin_ratios(bin_counts(first).union(bin_counts(rest)))
    unseen = grams(word_hashes(texts.where(F.col("possible") & (half == 1)))).where(F.size("_hashes") > 0)
    # Spark would move a semi join below the scores, to the texts; an inner join with distinct ids stays here.
    scores = unseen.select("own_id", ratio_score(ratios).alias("score")).join(trusted_ids, same)
    threshold = scores.agg(F.percentile_approx("score", 1 - TRUSTED_SHARE, 10_000)).first()[0]
    judged = grams(word_statistics(word_hashes(docs, text_col), text_col)).withColumn("score", ratio_score(ratios))
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(threshold if threshold is not None else float("-inf"))))
    return judged.drop("_words", "_hashes", "_lines", "_pairs", "_triples", "_sorted", "_repeated", "_grams")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good."""
    return labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").alias("trusted_id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by the word rules and by its likeness to documents labelled as good."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    judged = judge_quality(docs, trusted_documents(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
