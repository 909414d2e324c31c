"""The corpus pipeline, stage by stage, on a small corpus. The benchmark item and labels are made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import corpus, frame
from tests.llm.test_toxicity import labelled_texts


def test_stages_keep_what_they_should(spark, tmp_path):
    texts, labels = labelled_texts(900)
    leak = " ".join(f"question{i}" for i in range(30))
    near = " ".join(f"near{i}" for i in range(200))
    rows = texts + [(i + 20_000 if i is not None else None, t) for i, t in corpus(12, 20)]
    rows += [(30_000, "start " + leak + " end"), (30_001, near), (30_002, near + " tail"), (30_003, "same text here"),
             (30_004, "same  text here"), (30_004, "same  text here"), (None, None), (None, "no key"), (None, "no key")]
    folder = str(tmp_path)
    docs = frame(spark, rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "sentencepiece":
            assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), out.schema)
        kept[name] = [r.doc_id for r in docs.collect()]
    toxic = {i for i, y in labels if y}
    assert len(toxic & set(kept["toxicity"])) <= 0.05 * len(toxic)
    assert len({i for i, y in labels if not y} - set(kept["toxicity"])) <= 5
    assert {30_003, 30_004} & set(kept["exact_dedup"]) == {30_004} and kept["exact_dedup"].count(30_004) == 1
    assert kept["exact_dedup"].count(None) == 1
    assert len({30_001, 30_002} & set(kept["ngram_join"])) == 1 and 30_000 in kept["ngram_join"]
    assert set(kept["ngram_join"]) - set(kept["decontamination"]) == {30_000}
    assert kept["sentencepiece"] == kept["decontamination"] and docs.where("n_tokens > 0").count() > 800


def test_empty_corpus(spark, tmp_path):
    docs = frame(spark, [])
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.collect() == []
