"""The pipeline's stages on odd rows made up for the tests, with columns named like those that the stages use."""

from __future__ import annotations

import pytest

import corpus_pipeline

CLASHING = ("score", "size", "target", "taken", "block", "secrets", "document", "root", "toxic")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
COPY = " ".join(f"w{i}" for i in range(40))
TEXTS = [None, "", "  ", COPY, COPY.upper(), "password: hunter22 is invented", "long " * 20_000, "x" * 5_000]


def rows():
    found = [(i, t, None, None if i % 2 else "web", len(t or ""), *CLASHING) for i, t in enumerate(TEXTS)]
    return [*found, found[5], (None, None, None, None, None, *[None] * len(CLASHING))]


@pytest.mark.parametrize("made", [rows(), []], ids=["odd", "empty"])
def test_stages_keep_columns_and_clean_documents(spark, scratch, made):
    spark.createDataFrame(made, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0), (3, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, scratch), name)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        results[name] = docs.collect()
        assert all(getattr(r, c) in (c, None) for r in results[name] for c in CLASHING)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    if not made:
        assert not packed and not any(results.values())
        return
    assert len(results["toxicity"]) == len(made)
    assert {r.doc_id for r in results["near_duplicates"]} == {None, 0, 1, 2, 3, 5, 6, 7}
    assert {r.text for r in results["secrets"] if r.doc_id == 5} == {"password: [secret] is invented"}
    assert {r.doc_id for r in packed} == {r.doc_id for r in results["source_mix"]} >= {3, 6}


def test_documents_stay_if_labels_cannot_tell_toxic_ones(spark, scratch):
    docs = spark.createDataFrame([(i, f"harmless text {i}") for i in range(8)], "doc_id long, text string")
    spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 8
