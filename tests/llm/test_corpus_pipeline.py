"""Each stage of the corpus pipeline on tables with nulls, empty texts and repeated rows."""

import os

import corpus_pipeline
from rancor.llm.common import stored
from rancor.llm.jaccard_join import keep_one_of_each
from rancor.llm.toxicity import labelled_texts


def test_every_stage_handles_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs, ids = documents, {row.doc_id for row in documents.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        made = stored(stage(spark, docs, folder), "stage-under-test")
        left = {row.doc_id for row in made.select("doc_id").collect()}
        assert left and left <= ids, name
        if name == "packing":
            assert left == ids and made.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
        else:
            assert made.columns == documents.columns and made.count() <= docs.count()
        docs, ids = made, left


def test_repeated_rows_of_a_document_stay_together(spark):
    # Texts made up for this test: 1 and 2 are copies, and 1 stands there twice.
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text), (3, "something else altogether"), (None, text)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 1, 3]


def test_labels_replace_a_column_of_their_name(spark):
    docs = spark.createDataFrame([(1, "a", "?"), (2, "b", "?")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None)], "doc_id long, toxic int")
    assert [tuple(row) for row in labelled_texts(docs, labels, "doc_id").collect()] == [(1, "a", 1)]
