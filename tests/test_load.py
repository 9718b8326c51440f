"""The load evaluates all queued batches at once. Its result must match sequential processing."""

from pathlib import Path

import pytest

from ratebook import Status
from tests.support.one_by_one import ReferenceCatalog


@pytest.fixture(scope="module")
def expected(input_rows):
    return ReferenceCatalog(input_rows).load()


def test_input_data_covers_every_terminal_status(expected):
    terminal_statuses = set(Status) - {Status.PENDING, Status.VALIDATED}
    assert {
        outcome.status for outcome in expected.outcomes.values()
    } == terminal_statuses
