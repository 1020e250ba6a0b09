"""All stages over small tables."""

import corpus_pipeline


def test_stages(spark, docs, rows, tmp_path):
    text = next(t for _, t, *_ in rows if t and 100 < len(t.split()) < 200)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns and kept.exceptAll(before).isEmpty(), name
    assert kept.where(kept.text == text).isEmpty()
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert packed == {r.doc_id for r in kept.select("doc_id").collect()}


def test_near_copies_from_four_fifths_on(spark):
    """Of two made-up texts that share 96 of 116 shingles (0.83), one stays; with 91 of 121 (0.75), both do."""
    words = [f"w{i}" for i in range(110)]
    for changed, left in ((2, 1), (3, 2)):
        other = [f"new{i}" if i in range(20, 20 + 10 * changed, 10) else w for i, w in enumerate(words)]
        docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
        assert corpus_pipeline.without_near_copies(spark, docs, "").count() == left
