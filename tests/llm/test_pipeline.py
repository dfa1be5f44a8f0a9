"""The whole corpus pipeline over a small folder of made-up documents and labels."""

import os

import corpus_pipeline


def test_stages_take_effect_in_turn(spark, tmp_root):
    """"glorp" is an invented insult; column names clash with those used inside the stages."""
    plain = [f"document {i} tells of river {i * 7} and hill {i * 13} at length" for i in range(80)]
    texts = [*plain, *[f"you glorp number {i} of {i * 3}" for i in range(40)], plain[0].upper(), plain[0], None, ""]
    rows = [(i, t, None, "s" if i % 2 else None, None, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, taken_copies int")
    docs.write.parquet(os.path.join(tmp_root, "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, int("glorp" in (t or ""))) for i, t in enumerate(texts[:110])], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(os.path.join(tmp_root, "labels.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, tmp_root), f"test-{name}")
        assert left.columns == docs.columns
        if name == "toxicity":
            assert {r.doc_id for r in left.collect()} == {i for i, t in enumerate(texts) if "glorp" not in (t or "")}
        if name == "exact_dedup":
            assert {r.doc_id for r in left.collect()} == {*range(1, 80), 121, 123}
    assert left.count() > 0
    pieces = corpus_pipeline.run(spark, tmp_root)
    assert pieces.count() == left.count() and pieces.where("NOT restored").count() == 0
