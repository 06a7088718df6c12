"""Fixture providing the path to the test corpus."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
