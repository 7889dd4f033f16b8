"""Helpers for inspecting physical plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Operators that evaluate a Cartesian product or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# Matches a window whose input is shuffled into a single partition and sorted.
SINGLE_PARTITION_WINDOW_PATTERN = re.compile(
    r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan
    assert not SINGLE_PARTITION_WINDOW_PATTERN.search(plan), plan
