"""Locate the vocabulary files of public tokenizers. They are read once and shipped to executors in task closures."""

from __future__ import annotations

import os
from pathlib import Path


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in the ``TOKENIZER_DIR`` directory if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a tokenizer file, or set TOKENIZER_DIR to a folder with {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
