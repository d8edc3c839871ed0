import os

import corpus_pipeline
from eventflow.session import table_path


def test_stages_keep_the_columns_and_only_drop_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = first = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        after = spark.read.parquet(f"{tmp_path}/{name}")
        assert after.schema.names == first.schema.names, name
        assert after.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
        docs = after
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*first.columns, "token_ids"]
    assert 0 < out.count() == docs.count() < first.count()
