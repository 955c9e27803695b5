"""Tests for the corpus pipeline stages and for every query on empty input."""

import inspect
import re

import pytest

import corpus_pipeline
from openslip.llm import queries
from openslip.llm.corpus import Workspace
from tests.llm import made_up
from tests.support.compare import get_physical_plan, collect_rows

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert collect_rows(query(spark, empty_corpus_dir)) == []


def test_each_stage_removes_only_expected_documents(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    benchmark_item = made_up.prose(999, 30)
    long_text = made_up.prose(998, 3000)
    clean_rows = [
        (doc_id, made_up.prose(doc_id + 100, 200)) for doc_id in range(100)
    ] + [(100, long_text)]
    # The email address is synthetic.
    injected_rows = [
        *((doc_id, made_up.junk(doc_id)) for doc_id in range(200, 204)),
        (300, made_up.replace_random_words(long_text, 0)),
        (400, f"{made_up.prose(400)} {benchmark_item}"),
        (500, f"{made_up.prose(500, 300)} someone@host.example"),
    ]
    rows = clean_rows + injected_rows + made_up.make_edge_case_rows()
    data_dir = made_up.write_corpus(
        tmp_path,
        rows,
        [(n, 1) for n in range(100)] + [(200, 0), (201, 0)],
        [(1, benchmark_item)],
    )

    docs, removed_ids, text_shuffles = made_up.documents(spark, rows), [], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = stage(spark, docs, data_dir)
        text_shuffles.append(
            len(
                re.findall(r"\) Exchange\nInput .*\btext#", get_physical_plan(stage_df))
            )
        )
        output_df = Workspace(spark, "test").keep(stage_df)
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            {
                row[0]
                for row in collect_rows(
                    docs.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            }
        )
        docs = output_df
    low_quality_ids = {
        *range(200, 204),
        *range(10_000, 10_000 + len(made_up.EDGE_CASE_TEXTS)),
        None,
    }
    assert removed_ids == [low_quality_ids, {300, 20_001}, {400}, set()]
    assert text_shuffles == [0, 1, 0, 1]

    encoded = collect_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded")
    )
    assert set(encoded) == set(collect_rows(docs.select("doc_id", "text"))) and dict(
        encoded
    )[500].endswith(" [EMAIL]")
