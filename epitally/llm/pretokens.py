"""Pre-tokenization that exactly matches the tiktoken library.

Regex engines use different Unicode versions, so they disagree on thousands of recently added
letters. Each character class in the pattern is therefore expanded to the explicit code points that
tiktoken's own engine matches.
"""

import re
import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import tiktoken

_MAX_BMP_CODE_POINT = 0xFFFF
_ESCAPE = r"\\[pP]\{\w+\}|\\."
_CHAR_CLASS = r"\[(?:\\.|[^\]\\])+\]"


class Splitter(NamedTuple):
    """BMP-only and full Unicode variants of a split pattern; non-BMP ranges slow every match."""

    basic: re.Pattern
    full: re.Pattern

    def pieces(self, text: str, lookahead: int = 0) -> list[str]:
        """Split text into pre-tokens, omitting any overlapping the last ``lookahead`` characters."""
        is_bmp = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        pretokens = (self.basic if is_bmp else self.full).findall(text)
        while lookahead > 0:
            lookahead -= len(pretokens.pop())
        return pretokens


def compile_splitter(pattern: str) -> Splitter:
    """Compile a pattern in tiktoken's regex syntax into a :class:`Splitter`."""
    variants = (
        _expand_char_classes(pattern, max_code_point)
        for max_code_point in (_MAX_BMP_CODE_POINT, sys.maxunicode)
    )
    return Splitter(*map(re.compile, variants))


def _expand_char_classes(pattern: str, max_code_point: int) -> str:
    def expand_escape(escape: str, template: str) -> str:
        if escape[1] not in "pPsSdDwW":
            return escape
        ranges = (
            (lo, min(hi, max_code_point))
            for lo, hi in _code_point_ranges(escape)
            if lo <= max_code_point
        )
        return template.format(
            "".join(f"\\U{first:08X}-\\U{last:08X}" for first, last in ranges)
        )

    def expand_match(match: re.Match) -> str:
        if match[0].startswith("["):
            return re.sub(
                _ESCAPE, lambda inner: expand_escape(inner[0], "{}"), match[0]
            )
        return expand_escape(match[0], "[{}]")

    return re.sub(f"{_CHAR_CLASS}|{_ESCAPE}", expand_match, pattern)


@cache
def _code_point_ranges(escape: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges that a character class escape matches."""
    is_negated = escape[1].isupper()
    probe = tiktoken.Encoding(
        "probe",
        pat_str=f"{escape[:2].lower()}{escape[2:]}+",
        mergeable_ranks={bytes([byte]): byte for byte in range(256)},
        special_tokens={},
    )
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    matched = bytes(
        probe.encode_ordinary(code_points.tobytes().decode("utf-32-le"))
    ).decode()
    in_class = np.full(sys.maxunicode + 1, is_negated)
    in_class[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = not is_negated
    boundaries = np.flatnonzero(np.diff(in_class, prepend=False, append=False))
    return list(zip(boundaries[::2].tolist(), (boundaries[1::2] - 1).tolist()))
