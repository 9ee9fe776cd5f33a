"""End-to-end tests of the five pipeline stages on synthetic documents with injected edge cases."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from fundloom.llm.staging import stage
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose


def test_each_stage_filters_or_transforms_expected_documents(spark, tables):
    original = prose("original", 300)
    passage = prose("passage", 55)
    rows = EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[5:]
    rows += [
        (10, "1234 5678 !!!"),
        (11, " ".join(word + "!!" for word in prose("junk", 30).upper().split() * 4)),
        (12, original),
        (13, original + " And more."),
        (14, original),
        (15, f"{prose(15, 100)}\n{passage}"),
        (16, f"{passage}\n{prose(16, 100)}"),
    ]
    extra_columns = "score", "kept", "row", "lang_pred", "id"
    docs = documents(spark, rows, *extra_columns).selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    dropped_by_stage = []
    ids = Counter(doc_id for doc_id, _ in rows)
    for _, run_stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = stage(run_stage(spark, docs, tables))
        assert output_df.dtypes == docs.dtypes
        output_ids = Counter(row.doc_id for row in output_df.collect())
        dropped_by_stage.append(set(ids - output_ids))
        docs, ids = output_df, output_ids
    assert dropped_by_stage == [{1, 2, 3, 10, None}, {11}, {6, 13, 14}, set()]
    texts = {
        row.doc_id: row.text for row in docs.filter("n_chars = length(text)").collect()
    }
    assert (texts[15].strip(), texts[16].strip()) == (prose(15, 100), prose(16, 100))
    assert texts[12] == original and texts[4] == EDGE_CASE_ROWS[3][1]
    first_pieces_df = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, docs, tables
    ).filter("piece = 0")
    assert Counter(row.doc_id for row in first_pieces_df.collect()) == ids


def test_pipeline_packs_most_documents_without_duplicates(spark, tables, corpus):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, tables).select("doc_id").collect()
    }
    assert (
        len({corpus[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > len(corpus) / 2
    )


def test_pipeline_handles_empty_tables(spark, tables, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{tables}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
