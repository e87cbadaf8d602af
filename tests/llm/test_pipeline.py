"""The stages from documents to packed sequences, on invented texts."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_run_in_order_and_keep_clean_documents(spark, documents, tmp_path):
    texts = [prose(i, 120) for i in range(60)]
    # Made up for the test: a copy, a short text and a credential.
    texts += [texts[0], "too short", prose(70, 100) + " password=abcdef123456"]
    docs = documents(texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "toxicity", "near duplicates", "secrets", "packing"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(60), 62} and kept[62].endswith("[secret]")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == set(kept)
