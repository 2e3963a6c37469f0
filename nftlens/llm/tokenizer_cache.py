"""Tokenizers inside tasks: loaded once a worker, fed one pre-token at a time.

A tokenizer definition travels to the tasks as a broadcast string, so the
vocabulary file has to be readable on the driver only.
"""

from __future__ import annotations

from functools import lru_cache

from tokenizers import Tokenizer


@lru_cache(maxsize=4)
def load(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _byte_characters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_CHARACTERS = _byte_characters()


def byte_level(piece: bytes) -> str:
    return piece.decode("latin-1").translate(BYTE_CHARACTERS)
