import random

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, table, with_conflicting_columns


@pytest.fixture
def draw():
    return random.Random(0)


@pytest.fixture
def odd_documents(spark):
    """Edge cases: nulls, empty and very long texts, duplicate rows and IDs, conflicting columns."""
    return with_conflicting_columns(table(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark):
    return table(spark, [])
