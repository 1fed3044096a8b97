"""Fixtures for the corpus operators."""

import re

import pytest

from tests.support import get_physical_plan
from wayledger.llm import steps


@pytest.fixture
def assert_stays_in_the_jvm(monkeypatch):
    """Check that a result and its materialized steps use no Python operators or Cartesian joins."""
    plans, materialize = [], steps.settle_as_table

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    def assert_jvm_only(result):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian",
            "".join([*plans, get_physical_plan(result)]),
        )

    monkeypatch.setattr(steps, "settle_as_table", capture_plan)
    return assert_jvm_only
