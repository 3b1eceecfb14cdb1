"""Test that every pipeline stage is applied and clean documents pass through unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from edgelog.llm import pieces, plans
from edgelog.storage.scratch import materialize
from tests.llm.support import (
    document_table,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import physical_plan, collect_sorted

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [(n, generate_text(n, 80), "es") for n in range(20)]
CLEAN_ROWS += [
    (n, generate_text(n, 80, "sch ung ver keit ein ge"), "de") for n in range(20, 40)
]
# The email address is synthetic.
DIRTY_ROWS = [
    (50, "12345 !!!", "es"),
    (51, CLEAN_ROWS[0][1].replace(" ", "\n"), "es"),
    (52, f"{generate_text(52, 60)} {BENCHMARK_ITEM}", "es"),
    (53, f"{generate_text(53, 60)} ann@example.org", "es"),
]


@pytest.fixture
def corpus(tmp_path) -> str:
    pq.write_table(
        document_table(CLEAN_ROWS + DIRTY_ROWS), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_output_tokens_decode_to_clean_and_masked_documents(spark, corpus):
    decoded_df = pieces.decode(
        corpus_pipeline.run_pipeline(spark, corpus), plans.load_piece_model()
    )
    assert collect_sorted(decoded_df) == [row[:2] for row in CLEAN_ROWS] + [
        (53, f"{generate_text(53, 60)} <EMAIL>")
    ]


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, corpus):
    docs_df = materialize(
        create_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS + edge_case_rows())
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    rows_by_stage = {}
    for name, stage in filters:
        result_df = stage(spark, docs_df, corpus)
        assert result_df.dtypes == docs_df.dtypes
        assert physical_plan(result_df).count("ArrowEvalPython") <= 1
        rows_by_stage[name] = collect_sorted(result_df, "doc_id", "n_chars")
    input_rows = collect_sorted(docs_df, "doc_id", "n_chars")
    dropped_ids = {
        name: {row[0] for row in set(input_rows) - set(output_rows)}
        for name, output_rows in rows_by_stage.items()
    }
    assert dropped_ids["language_id"] - {9003, 9006} == {50, 9000, 9001, 9002}
    assert dropped_ids["simhash_near_dedup"] == {51, 9001, 9002}
    assert rows_by_stage["benchmark_decontamination"] == [
        row for row in input_rows if row[0] != 52
    ]
    masked_row = (53, len(generate_text(53, 60)) + len(" <EMAIL>"))
    assert rows_by_stage["pii"] == [
        masked_row if row[0] == 53 else row for row in input_rows
    ]
    assert collect_sorted(tokenize(spark, docs_df, corpus), "doc_id") == collect_sorted(
        docs_df, "doc_id"
    )


def test_empty_input(spark, corpus, tmp_path):
    pq.write_table(document_table([]), tmp_path / "documents.parquet")
    assert collect_sorted(corpus_pipeline.run_pipeline(spark, corpus)) == []
