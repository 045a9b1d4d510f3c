"""Tests that jobs that fit models, iterate or collect results can handle empty input."""

import pytest

from holderscope.catalog import jobs
from holderscope.definitions import list_definition_names

FIXED_ROW_COUNTS = {"breadth_return_regression": 4, "ownership_fixed_effects": 3}
MODEL_JOBS = [name for name in jobs() if name not in list_definition_names()]


@pytest.mark.parametrize("name", ["manager_families", *MODEL_JOBS])
def test_job_handles_empty_input(spark, empty, name):
    assert len(jobs()[name](spark, empty).collect()) == FIXED_ROW_COUNTS.get(name, 0)
