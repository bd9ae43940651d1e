"""Splitting texts into the pieces that byte-pair encoding works on."""

from __future__ import annotations

import re

LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Whether a text has only Latin letters, ASCII digits and signs, and common white space.
is_latin = re.compile(rf"[\t\n\r\x20-\x7e{LATIN_LETTERS}]*").fullmatch


def latin_form(pattern: str) -> str:
    r"""A split pattern with ``\p{L}`` and ``\p{N}`` spelled out for Latin texts, where it matches the same."""
    def spelled(found: re.Match) -> str:
        classes = found[0].replace(r"\p{L}", LATIN_LETTERS).replace(r"\p{N}", "0-9")
        return classes if found[0].startswith("[") else f"[{classes}]"

    return re.sub(r"\[(?:\\.|[^\]\\])*\]|\\p\{[LN]\}", spelled, pattern)


class Splitter:
    """All matches of a pattern with Unicode classes; Latin texts take the faster standard expressions."""

    def __init__(self, pattern: str):
        import regex

        self.any = regex.compile(pattern).findall
        self.latin = re.compile(latin_form(pattern)).findall

    def __call__(self, text: str) -> list[str]:
        return (self.latin if is_latin(text) else self.any)(text)
