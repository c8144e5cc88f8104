"""Small tables for the training-data operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = ["river", "stone", "apple", "cloud", "table", "green", "paper", "light", "under", "seven", "music", "north"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and columns named like results."""
    draw = random.Random(4)
    long_text = " ".join(draw.choice(WORDS) + str(draw.randrange(999)) for _ in range(30_000))
    texts = [None, "", " \t\n ", "one two", "One  TWO", "é ß 中文\n\nünder", long_text, long_text + " more", "x" * 5000, "a\x00b"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "s", 1, 0.5, "y", 7) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id", "en", "s", None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, key int, score double, node string, n_lines int"
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
