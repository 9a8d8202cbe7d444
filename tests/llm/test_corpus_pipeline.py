import os

import corpus_pipeline


def test_stages_keep_the_columns_and_odd_rows_pass(spark):
    columns = "doc_id long, text string, lang string, source string, n_chars long, kept string, document int"
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, text + " more"), (None, None), (None, text[::-1]), (3, "")]
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for given in (rows, []):
        docs = spark.createDataFrame([(i, t, None, None, None, "x", 1) for i, t in given], columns)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, tables)
            assert result.columns == docs.columns
            docs = result.checkpoint()
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
        # The copy and the near copy of document 1 go, and so do the texts that are too short.
        assert sorted((r.doc_id or 0) for r in packed.collect()) == ([0, 1] if given else [])


def test_whole_tables(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    documents = spark.read.parquet(f"{tiny}/documents.parquet").count()
    assert 0.5 * documents < packed.select("doc_id").distinct().count() < documents
