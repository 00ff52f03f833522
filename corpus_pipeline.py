"""From raw documents to training tokens, one stage after the other.

Documents of poor quality go, one document of each group of near copies stays,
documents that hold benchmark items go, secrets that look live are masked, and the rest
is encoded.  Every stage reads what the one before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloop.llm import bpe, decontamination, ngram_join, quality_rules, secret_scan
from labelloop.llm.store import materialize
from labelloop.session import table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.judge_documents(docs).filter("kept").select(*docs.columns)


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.without_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.without_live_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    vocabulary = "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, vocabulary, keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", good_documents),
    ("near copies", single_copies),
    ("benchmark decontamination", free_of_benchmarks),
    ("secrets", masked_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
