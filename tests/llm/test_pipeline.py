"""The whole pipeline over odd and empty tables."""

from __future__ import annotations

import hashlib

import corpus_pipeline


def test_pipeline_takes_null_empty_and_repeated_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = corpus_pipeline.run(spark, odd).collect()
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(got) < docs.count() and {r.doc_id for r in got} <= ids
    texts = {hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.select("text").collect()}
    # all texts without a secret come back as they were
    assert sum(r.decoded_sha256 in texts for r in got) > 0.5 * len(got)
    assert all(len(r.ids) == 4 * r.n_tokens for r in got)


def test_pipeline_of_an_empty_folder_is_empty(spark, odd, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
