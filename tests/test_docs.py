"""Tests that the documentation stays in sync with the code."""

from pathlib import Path

from loantape.plans.registry import discover_queries
from loantape.sources.dictionary import DataDictionary
from tests.builders import dictionary

DOCS_DIR = Path(__file__).parents[1] / "docs"


def test_all_registered_queries_are_documented():
    queries_doc = (DOCS_DIR / "queries.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in queries_doc] == []


def test_example_dictionary_loads(spark):
    assert DataDictionary.read(spark, str(DOCS_DIR / "dictionary.csv")) == dictionary()
