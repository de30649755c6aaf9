"""The five stages one after another."""

from __future__ import annotations

import corpus_pipeline
from meterlake.sources.tables import read_table


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.dtypes == columns, name
        kept = docs.count()
        assert before * 0.5 < kept <= before, name
        before = kept
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
