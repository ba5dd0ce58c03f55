"""Helpers for the corpus tests; the session comes from the folder above."""

from __future__ import annotations

import os

import pytest

# Made-up texts with what real corpora hold: nothing, blanks, odd spaces, ties, repeats, very long runs.
ODD = [None, "", " \t\n", "a", "Ünïcode   words here  x", "one two three " * 400, "x" * 20_000, "<|endoftext|> a<|endoftext|>",
       "it's 12 o'clock\n\n  now", "one two three " * 400, "日本語 テキスト", "a\x00b \x1c c"]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents with repeated rows, a null key and columns named like results."""
    rows = [(i, t, "en", "s", 7, True) for i, t in enumerate(ODD)] + [(3, "a", "en", "s", 7, True), (None, "a b c", None, None, 7, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, kept boolean")


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a tokenizer file by name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
