"""Bounded samples of labelled documents for fitting classifiers, and held-out folds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.storing import stored

SAMPLE_BYTES = 64 << 20  # most bytes of text that training holds at once


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds`` (a null id counts as '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def sample_ids(ids: DataFrame, most: int, seed: int = 11) -> DataFrame:
    """At most ``most`` rows of ``ids``, picked by a hash of ``doc_id`` (the same ones each time)."""
    return ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)


def fetch_texts(docs: DataFrame, ids: DataFrame, most_bytes: int = SAMPLE_BYTES) -> pd.DataFrame:
    """The texts of a bounded set of documents, in order of id, with the columns of ``ids``.

    Whole texts are taken in the order of a hash while they fit into ``most_bytes``
    together; one that does not fit is left out. An id that repeats in ``docs`` brings
    several texts, but never more rows in all than ``ids`` has."""
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").withColumn("_row", F.monotonically_increasing_id())
    rows = stored(rows, "sample")
    sizes = rows.select("_row", F.xxhash64("doc_id", "text").alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    taken, left = [], most_bytes
    for row, _, size in sizes.orderBy("hash", "_row").limit(ids.count()).collect():
        if size <= left:
            taken.append((row,))
            left -= size
    chosen = rows.join(F.broadcast(docs.sparkSession.createDataFrame(taken, "_row long")), "_row").drop("_row").toPandas()
    chosen["text"] = chosen["text"].fillna("")
    return chosen.sort_values(["doc_id", "text"], kind="stable").reset_index(drop=True)
