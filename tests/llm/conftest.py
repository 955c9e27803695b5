"""Fixtures that provide directories of corpus tables."""

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Create a corpus directory from the sample documents, labels and benchmark, plus edge-case rows."""
    return made_up.write_corpus(
        tmp_path_factory.mktemp("corpus"),
        made_up.read_stored_rows(sample_dir) + made_up.make_edge_case_rows(),
        made_up.read_stored_rows(sample_dir, "labels", ("doc_id", "quality"))
        + [(None, 1), (10_000, None), (99_999, 0)],
        made_up.read_stored_rows(sample_dir, "benchmark", ("item_id", "text"))
        + [(900, None), (901, ""), (None, "a b")],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return made_up.write_corpus(tmp_path_factory.mktemp("no_corpus"), [])
