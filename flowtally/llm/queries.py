"""The operators applied to a folder that holds the tables ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as Parquet.

Every function takes the session and the folder, reads whole tables and returns one
row per document (or per finding) with digests that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm import byte_bpe, id_planes
from flowtally.llm.collocations import collocations
from flowtally.llm.conversation_trie import conversation_trie, share_openings
from flowtally.llm.decontamination import find_benchmark_items
from flowtally.llm.labelled import fold
from flowtally.llm.language import identify_languages, train_languages
from flowtally.llm.near_duplicates import near_duplicates
from flowtally.llm.neighbours import nearest
from flowtally.llm.ngram_join import ngram_components
from flowtally.llm.quality import score_quality, train_quality
from flowtally.llm.resharding import reshard, row_bytes
from flowtally.llm.secrets import find_secrets, span_text
from flowtally.llm.toxicity import score_toxicity, train_toxicity
from flowtally.sources.storage import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents moved from the table's files to 40 shards of near equal bytes."""
    moved = reshard(spark, f"{folder}/documents.parquet", 40, fresh_folder(spark, "shards"))
    return moved.select(
        "doc_id",
        row_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("_shard").cast("int").alias("shard"),
        F.col("_slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text encoded to ids and decoded again."""
    encoded = byte_bpe.encode_verified(_table(spark, folder, "documents"), byte_bpe.default_rank_file())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on two of three folds."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, train_languages(docs))
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their place and number of edits."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every text as token ids, written to files of byte planes and read back."""
    target = fresh_folder(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = id_planes.write_ids(_table(spark, folder, "documents"), tokenizer, target)
    return id_planes.read_ids(spark, target, files)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern and all spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_text(by_pattern), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model fitted on two of three folds."""
    docs = _table(spark, folder, "documents")
    scored = score_quality(docs, train_quality(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on four of five folds."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, train_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def ngram_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by sharing at least 90 % of their three-word n-grams."""
    return ngram_components(_table(spark, folder, "documents"), percent=90, words=3)


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))


def conversation_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of the prefix trie of conversations with shared openings."""
    return conversation_trie(share_openings(_table(spark, folder, "conversations")))
