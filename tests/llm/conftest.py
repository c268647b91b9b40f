"""Document fixtures for the text operator tests."""

import pytest

from citeflow.sources.tables import create_inline_table


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame of ``doc_id`` and ``text`` from texts, with ids starting at 0."""
    return lambda texts: create_inline_table(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )
