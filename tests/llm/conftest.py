"""Fixtures for the edge-case and empty inputs that every operator must handle."""

import pytest

from pagetide.sources import scratch
from tests.llm.support import EDGE_CASE_DOCUMENTS, frame, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark):
    return scratch.save(
        with_conflicting_columns(frame(spark, EDGE_CASE_DOCUMENTS)).coalesce(2)
    )


@pytest.fixture(scope="session")
def empty(odd):
    return scratch.save(odd.limit(0))
