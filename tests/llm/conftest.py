"""Small corpora for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def tokenizer_content() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows, a special token's text and extra columns that clash with results."""
    words = "the quick brown fox jumps over the lazy dog and doesn't we're 12 34é中文 naïve".split()
    texts = [None, "", " ", "\n\n", "a", "<|endoftext|> x<|endoftext|>", "it's  they'll\t'tis 'S", "x" * 5000]
    texts += [" ".join(words[(i * j) % len(words)] for j in range(i * 7)) for i in range(1, 60)]
    texts += [" ".join(f"{w}{i % 11}" for i in range(4000) for w in words[:3])]
    rows = [(i, t, "en" if i % 3 else None, "x", 1.0) for i, t in enumerate(texts)]
    rows += rows[-2:] + [(100, texts[20], None, None, None), (101, texts[20] + " more", "en", "x", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens string, score double")
