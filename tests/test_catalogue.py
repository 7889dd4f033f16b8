"""Tests for the query catalogue as a whole."""

import re
from pathlib import Path

import pytest

from tastewatch.queries.catalogue import QUERIES


def test_docs_list_all_queries():
    _, listing = (
        (Path(__file__).parents[1] / "docs" / "queries.md")
        .read_text()
        .split("\n## ", 1)
    )
    assert re.findall(r"^\| `(\w+)` \|", listing, re.MULTILINE) == list(QUERIES)
