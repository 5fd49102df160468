"""Fixtures for the text corpus data directories."""

import pytest


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
