"""The stages in order, each over what the one before it kept."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, sf001).cache()
        assert after.columns == docs.columns, name
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        kept.append(after.count())
        docs = after
    assert kept == sorted(kept, reverse=True) and len(set(kept)) == 4 and kept[-1] > kept[0] / 3


def test_runs_to_the_token_files(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).orderBy("start").collect()
    assert rows and [r.start for r in rows][1:] == [r.start + r.n_tokens for r in rows][:-1]
