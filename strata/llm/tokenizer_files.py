"""Vocabulary files of public tokenizers, read on the driver and sent along with the tasks."""

from __future__ import annotations

import os
from pathlib import Path


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
