"""Preparing a training corpus: filter, deduplicate, decontaminate and tokenise documents.

Each stage takes the documents that the stage before it kept. All but the last return the columns
of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.llm import bpe, decontaminate, near_duplicates, quality, toxicity
from repopulse.llm.batches import read_table, with_own_columns
from repopulse.llm.labels import labelled
from repopulse.session import output_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier thinks are junk; without labels, all stay.

    Null and empty texts have no words to judge and get the classifier's bias, so they all stay or all go.
    """
    labels = read_table(spark, tables_dir, "labels")
    weights = quality.train(labelled(read_table(spark, tables_dir, "documents"), labels, "quality"))
    return with_own_columns(docs, ("text",), lambda own: quality.score(own, weights).where("score >= 0.5"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches one half; null and empty texts score 0 and stay."""
    lexicon, middle = toxicity.learn(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return with_own_columns(docs, ("text",), lambda own: toxicity.score(own, lexicon, middle).where("score < 0.5"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, once; rows without an id stay."""
    return near_duplicates.drop_copies(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that are little else."""
    return decontaminate.remove_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, packed, with their number; null and empty texts have none."""
    texts = docs.select("doc_id", "lang", "source", "text")
    return bpe.encode(texts, bpe.default_tokenizer()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near duplicates", keep_one_of_each), ("decontamination", remove_benchmarks), ("tokens", tokenise)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, tables_dir, "documents"), output_dir(spark, "corpus", fresh=True)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
