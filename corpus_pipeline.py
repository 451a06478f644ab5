"""Prepare a text corpus for language-model training.

The stages run in order; each works on all documents that the one before it
kept, read back from the Parquet table that it wrote:

1. toxicity: leave out texts that score as toxic,
2. line_dedup: take repeated lines out of the texts,
3. near_duplicates: keep one document of every group of similar ones,
4. decontamination: leave out documents that hold passages of the benchmark,
5. tokens: encode the texts that are left as token ids.

``run`` starts from the documents table in a folder that also holds labels and
benchmark, and returns doc_id and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, decontamination, jaccard_join, line_dedup, toxicity
from ledgerlens.session import materialize


def leave_out_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def take_out_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat; n_chars follows the text."""
    kept = line_dedup.remove_repeated_lines(docs).drop("n_removed")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of every group of near duplicates."""
    return jaccard_join.keep_one_per_group(docs)


def leave_out_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark texts."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id and ids."""
    return byte_bpe.encode(docs, byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)))


STAGES = [
    ("toxicity", leave_out_toxic),
    ("line_dedup", take_out_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", leave_out_contaminated),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
