"""Raw documents to training tokens.

Low-quality documents go, then near copies; secrets are masked, sources are mixed to
their target weights, and the texts are encoded. Each stage reads what the one
before it wrote, so a lost machine costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, jaccard, mixing, quality, secrets
from cinelake.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.score(docs, quality.quality_model(spark, sf_dir, docs))
    return scored.where("predicted = 1").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is at least 80 % alike in five-word phrases."""
    return jaccard.one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secrets.redact(docs, new_work_dir(spark, "ledger")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target weight asks for."""
    return mixing.take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every taken document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode(docs, vocabulary).select("doc_id", "source", "lang", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokens."""
    path = f"{sf_dir}/documents.parquet"
    for _, stage in STAGES:
        result = stage(spark, spark.read.parquet(path), sf_dir)
        path = new_work_dir(spark, "stage")
        result.write.parquet(path)
    return spark.read.parquet(path)
