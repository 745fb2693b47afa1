"""Synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string"
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ten",
    "ré",
    "su",
    "por",
    "an",
    "the",
    "ßo",
    "vi",
    "dun",
]


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic text of synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words and rejoin the text with single spaces."""
    words = split_words(text)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  words\n",
    "nul\x00inside and no break 　 space",
    "😀 emoji 𝒳 and 漢字かな, é é İ ẞ",
    "a literal ▁ mark, <s> and <|endoftext|>, it's  'll\n\n  done",
    "x" * 3_000,
    "again " * 2_000,
    prose(99, 30_000),
]
