"""Fixtures for the corpus operators."""

import pytest

from cofilter.llm import texts


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the size limits so that small inputs span many slices and overflow the worker cache."""
    monkeypatch.setattr(texts, "SLICE_BYTES", 1500)
    monkeypatch.setattr(texts, "MEMO_BYTES", 10_000)
