from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def smallest():
    """The folder of the smallest tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
