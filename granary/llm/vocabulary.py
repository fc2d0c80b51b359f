"""Byte-level vocabularies of the ``tokenizers`` library, opened from their JSON text.

The file is read where a job is planned and its text travels with the tasks,
so executors need no copy of it. Single units are merged by the tokenizer's own
model, without the normalising and offset keeping that whole texts go through.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

#: Units kept in a worker's cache before it starts afresh.
CACHE_UNITS = 1_000_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


LETTERS = _byte_letters()
_TO_LETTERS = dict(enumerate(LETTERS))


def as_letters(text: str) -> str:
    """The UTF-8 bytes of ``text`` in the letters of a byte-level vocabulary."""
    return text.encode().decode("latin-1").translate(_TO_LETTERS)


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """The JSON text of vocabulary ``name`` in ``folder``, by default that of TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def added_tokens(vocabulary: str) -> list[str]:
    """Strings that the tokenizer takes out of a text before anything else."""
    return [t["content"] for t in json.loads(vocabulary)["added_tokens"]]


def open_tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)
