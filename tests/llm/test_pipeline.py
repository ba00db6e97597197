import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose, with_conflicting_columns
from vanewatch.llm.tables import TABLE_SCHEMAS, read_corpus_table
from vanewatch.sources.tables import get_table_path
from vanewatch.sources.workspace import materialize_to_temp_table


def write_corpus_dir(spark, data_dir, texts, labels):
    docs = [(doc_id, text, None, "web", None) for doc_id, text in texts]
    for name, rows in {
        "documents": docs,
        "labels": [(doc_id, None, toxic) for doc_id, toxic in labels],
    }.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(
            get_table_path(data_dir, name)
        )
    return data_dir


def test_each_stage_removes_only_expected_documents(spark, place):
    rng = random.Random(9)
    clean = [(100 + i, prose(rng, 80)) for i in range(300)]
    # "grumble" is a synthetic toxic term.
    toxic = [
        (500 + i, f"{prose(rng, 40)} grumble {prose(rng, 40)} grumble")
        for i in range(60)
    ]
    duplicates = [
        (600, clean[0][1]),
        (601, clean[1][1] + " and more"),
        (602, toxic[0][1]),
    ]
    labels = [(doc_id, int(doc_id >= 500)) for doc_id, _ in clean + toxic[:50]]
    data_dir = write_corpus_dir(
        spark, place("data"), EDGE_CASE_DOCUMENTS + clean + toxic + duplicates, labels
    )

    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    removed = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_to_temp_table(stage(spark, docs, data_dir))
        before, after = Counter(docs.collect()), Counter(filtered_df.collect())
        assert filtered_df.dtypes == docs.dtypes and after <= before
        removed.append(Counter(row.doc_id for row in (before - after).elements()))
        docs = filtered_df
    assert removed == [
        Counter([*range(500, 560), 602]),
        Counter([1, None, 5, 100]),
        Counter([601]),
    ]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert Counter(row.doc_id for row in pieces if row.start == 0) == Counter(
        row.doc_id for row in after.elements()
    )


def test_empty_corpus_produces_no_sequences(spark, place):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_dir(spark, place("data"), [], [])
        ).collect()
        == []
    )
