"""Shared fixtures for corpus directories."""

from __future__ import annotations

import os

import pytest

from tests.llm.corpus import build_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(scope="session")
def larger_sample_dir(sample_dir) -> str:
    """Return the path of a sample with enough held-out labels to measure accuracy."""
    return os.path.join(os.path.dirname(sample_dir), "sf0.1")


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
