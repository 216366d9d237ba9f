"""Test the pipeline stages in isolation and end to end, and every query on empty tables."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tillroll.catalog import get_module_queries
from tillroll.cli import run_query_command
from tillroll.llm import queries
from tillroll.llm.corpus import DOCUMENT_COLUMNS, read_corpus


def parallel_map(func, inputs):
    with ThreadPoolExecutor() as pool:
        return list(pool.map(func, inputs))


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = generate_text(50, 40)
    clean_text = generate_text(51, 300)
    # The token is a fake credential for this test.
    text_with_secret = (
        f'{generate_text(52, 60)} token = "{"7c3e" * 10}" {generate_text(53, 20)}'
    )
    texts = [
        clean_text,
        "too short",
        clean_text,
        replace_words(clean_text, 1, 2),
        f"{generate_text(54, 90)} {item}",
        text_with_secret,
        None,
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
        benchmark=[{"item_id": 1, "text": item}],
    )
    expected = {0: clean_text, 5: text_with_secret.replace("7c3e" * 10, "[SECRET]")}
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "decoded_sha256")
    ) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    ]


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    rows = make_edge_case_rows()
    corpus_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        benchmark=[
            {"item_id": None, "text": None},
            {"item_id": 1, "text": generate_text(2, 30)},
        ]
        * 2,
    )
    docs = with_conflicting_columns(read_corpus(spark, corpus_dir))

    def run_stage(stage):
        result_df = stage[1](spark, docs, corpus_dir)
        return tuple(result_df.columns), len(result_df.collect())

    columns, counts = zip(*parallel_map(run_stage, corpus_pipeline.STAGES))
    assert set(columns[:-1]) == {DOCUMENT_COLUMNS}
    assert counts == (5, len(rows) - 4, len(rows) - 2, len(rows), len(rows))


@pytest.mark.parametrize("filled", [False, True])
def test_all_queries_handle_empty_tables_and_null_rows(spark, tmp_path, filled):
    rows_by_table = {
        "documents": [{"doc_id": 1}],
        "pages": [{}],
        "benchmark": [{}],
        "labels": [{}],
    }
    corpus_dir = write_corpus(tmp_path, **(rows_by_table if filled else {}))
    all_queries = [*get_module_queries(queries).values(), corpus_pipeline.run]
    counts = parallel_map(
        lambda query: len(query(spark, corpus_dir).collect()), all_queries
    )
    assert counts == [int(filled)] * 10 + [0]


def test_runs_query_from_cli(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[{"doc_id": 1, "text": "one two three"}]
    )
    args = ["token_counts", corpus_dir, str(tmp_path / "result"), "--limit", "2"]
    assert run_query_command("corpus", queries, args) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, 13, 3, True)
    ]
