import corpus_pipeline


def test_pipeline_keeps_columns_and_packs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs.count(), stage(spark, docs, sf0001)
        assert docs.columns == columns and 0 < docs.count() <= before
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.filter("length > 1024 OR offset + length > 1024").count() == 0
    assert packed.count() > 0


def test_all_documents_stay_without_labels(spark, sf0001):
    docs = spark.createDataFrame([(-1, "one text"), (-2, "another"), (-3, None)], "doc_id long, text string")
    assert corpus_pipeline.keep_good(spark, docs, sf0001).count() == 3


def test_documents_may_have_a_score_of_their_own(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    plain = {row.doc_id for row in corpus_pipeline.keep_good(spark, docs, sf0001).collect()}
    scored = docs.selectExpr("'mine' AS score", "*")
    kept = corpus_pipeline.keep_good(spark, scored, sf0001)
    assert kept.columns == scored.columns
    assert {(row.doc_id, row.score) for row in kept.collect()} == {(doc_id, "mine") for doc_id in plain}
