import re

import pytest

PYTHON_OPERATOR_PATTERN = re.compile(r"EvalPython|InPandas|InArrow|ExistingRDD")


@pytest.fixture
def assert_native(written_plans):
    """Assert that no table written so far in the test required Python workers on the executors."""

    def assert_no_python_operators():
        assert written_plans
        assert not [
            plan for plan in written_plans if PYTHON_OPERATOR_PATTERN.search(plan)
        ]

    return assert_no_python_operators
