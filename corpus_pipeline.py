"""Turns raw documents into clean, encoded training text.

Each stage takes the documents that the stage before has kept: toxic documents go,
one document of each group of near duplicates stays, documents with benchmark items
go, secrets are masked, and the rest is encoded. ``run`` applies all stages; the
result of each is written as Parquet and read again, so a stopped run loses one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtally.llm import byte_bpe
from flowtally.llm.decontamination import without_benchmark_items
from flowtally.llm.near_duplicates import without_near_duplicates
from flowtally.llm.secrets import mask_secrets
from flowtally.llm.storing import stored
from flowtally.llm.toxicity import train_toxicity, without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the folder's labels finds toxic."""
    model = train_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs, percent=80)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the folder's benchmark."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential in the texts by a mask."""
    return mask_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the digest of what they decode to."""
    return byte_bpe.encode_verified(docs, byte_bpe.default_rank_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_items),
    ("secrets", mask_credentials),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
