"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode its documents.

Each stage takes all documents that the one before it kept and is written before the next starts.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.llm.bpe_tree import round_trip
from logslice.llm.decontamination import MIN_WORDS, leaked_passages
from logslice.llm.near_duplicates import near_duplicates
from logslice.llm.repeated_passages import remove_repeats
from logslice.llm.storage import saved
from logslice.llm.toxicity import THRESHOLD, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity_scores(docs, labels).where(F.col("score") < THRESHOLD).drop("score")


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a hash of each whole row, and the name of that column, which is none of their own.

    Rows may share an id or have none, so stages tell them apart by this key. Rows that are equal in all columns share it.
    """
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id. Rows without any words all stay."""
    rows, key = keyed(docs)
    groups = near_duplicates(rows, id_col=key).select(F.col("doc_id").alias(key), "component_id", "n_shingles")
    named = rows.select(key, F.struct(F.col("doc_id").isNull(), "doc_id", key).alias("order")).distinct()
    counted = groups.groupBy(key).agg(F.min("component_id").alias("component_id"), (F.sum(F.signum("n_shingles")) > 1).alias("repeated"))
    best = named.join(counted, key).groupBy("component_id").agg(F.min_by(F.struct(key, "repeated"), "order").alias("best")).select("best.*")
    best = saved(best, "first-documents")
    single = rows.join(best.where("not repeated"), key, "left_semi")
    return single.union(rows.join(best.where("repeated"), key, "left_semi").dropDuplicates([key])).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that occur in several places, and drop documents of which nothing is left."""
    left = remove_repeats(docs, as_text=True).where((F.col("n_removed") == 0) | (F.trim("rest") != ""))
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("rest")).otherwise(F.col("text"))
    size = F.when(changed, F.length("rest").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumns({"text": text, "n_chars": size}).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark. Phrases of a few words stand in clean documents too, so they are no reason."""
    rows, key = keyed(docs)
    leaks = leaked_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), min_words=MIN_WORDS, id_col=key)
    return rows.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    encoded = round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), keep_text=True)
    intact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
