"""The stages of the corpus pipeline keep columns, drop what they should and survive odd rows."""

import pytest

from tests.conftest import data_dir

pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_stage_returns_documents(spark, scale):
    root = data_dir(scale)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.staged(stage(spark, docs, root), "documents")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= n
        n = docs.count()
    mixed = pipeline.STAGES[-1][1](spark, docs, root)
    assert mixed.columns == [*columns, "mix_copy"] and mixed.count() > 0
