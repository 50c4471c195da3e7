"""Fixture for the generated corpus used to test the built-in jobs."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    return str(sample_data / "sf0.01")
