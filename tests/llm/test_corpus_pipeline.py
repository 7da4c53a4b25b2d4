"""All stages of the corpus pipeline, one after the other, on odd and on empty tables."""

import corpus_pipeline
import pytest


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_takes_what_the_last_one_kept(spark, odd, tmp_path, empty):
    folder = str(tmp_path)
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        (rows.limit(0) if empty else rows).write.parquet(f"{folder}/{name}.parquet")
    given = docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.schema == given.schema, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and (left or empty), name
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == ids
    assert all(r.length == len(r.ids) // 4 and r.offset + r.length <= 1024 for r in packed)
