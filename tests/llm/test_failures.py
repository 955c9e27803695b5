"""Tests that mid-task failures, as on executor loss, do not change results, and that the llm package is isolated."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

import openslip
from openslip.llm.language_model import score_texts, train_language_model
from openslip.llm.repeated_passages import remove_repeated_passages
from openslip.llm.simhash import near_duplicates
from tests.llm import made_up
from tests.support.compare import assert_same_rows


def perplexities(docs):
    return score_texts(docs, train_language_model(docs))


@pytest.mark.parametrize(
    "operator", [perplexities, near_duplicates, remove_repeated_passages]
)
def test_multi_pass_operators_tolerate_task_failures(spark, operator):
    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    docs = made_up.documents(
        spark,
        [
            (n, made_up.replace_random_words(made_up.prose(n % 5, 900, 90), n))
            for n in range(20)
        ],
    )
    assert_same_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)), operator(docs)
    )


def test_other_modules_do_not_depend_on_llm_package():
    root = Path(openslip.__file__).parent
    other_modules = [
        path for path in root.rglob("*.py") if root / "llm" not in path.parents
    ]
    assert (
        other_modules
        and [path for path in other_modules if "openslip.llm" in path.read_text()] == []
    )
