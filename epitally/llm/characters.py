"""Encode texts as bounded-size blocks of 16-bit symbols for character n-gram models.

Letters are lowercased, and each run of non-letters is collapsed to a single space. Every text is
left-padded so that no n-gram spans two texts.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

PADDING = 0
NUM_SYMBOLS = 1 << 16

_SPACE = ord(" ")
# A Unicode noncharacter, reserved for internal use by applications.
_PADDING_CHAR = "\uffff"
_BLOCK_CHARS = 1 << 18
_LETTER_CODE_POINT_LIMIT = 0x34000
# Letters that don't fit in 16 bits are mapped into the surrogate and private-use ranges (may collide).
_SPARE_CODE_POINTS = range(0xD800, 0xF900)


class SymbolBlock(NamedTuple):
    """A block of symbols, prefixed with context, and the source row of each non-context symbol."""

    rows: np.ndarray
    symbols: np.ndarray

    def back(self, lag: int) -> np.ndarray:
        """Return the symbol ``lag`` positions before each non-context symbol."""
        stop = len(self.symbols) - lag
        return self.symbols[stop - len(self.rows) : stop]


@cache
def alphabet(categories: tuple[str, ...] = ("L", "M")) -> np.ndarray:
    """Build a code point to symbol lookup table, treating the given Unicode categories as letters."""

    def to_symbol(char: str) -> int:
        if not unicodedata.category(char).startswith(categories):
            return _SPACE
        code_point = ord(char.lower()[0])
        return (
            code_point
            if code_point < NUM_SYMBOLS
            else _SPARE_CODE_POINTS[code_point % len(_SPARE_CODE_POINTS)]
        )

    table = np.array(
        [to_symbol(chr(code_point)) for code_point in range(_LETTER_CODE_POINT_LIMIT)],
        np.uint16,
    )
    table[ord(_PADDING_CHAR)] = PADDING
    return table


def iter_symbol_blocks(
    texts: Iterable[str], symbol_table: np.ndarray, context: int
) -> Iterator[SymbolBlock]:
    """Yield the symbols of all texts in order, in blocks with at least ``context`` leading symbols."""
    context = max(1, context)
    context_symbols = np.full(context, PADDING, np.uint16)
    for rows, chunks in _pieces(texts, context):
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        symbols = symbol_table.take(code_points, mode="clip")
        is_space = np.append(context_symbols[-1:], symbols) == _SPACE
        keep_mask = ~(is_space[1:] & is_space[:-1])
        rows = np.repeat(np.array(rows, np.int32), [len(chunk) for chunk in chunks])
        symbols = np.append(context_symbols, symbols[keep_mask])
        context_symbols = symbols[-context:]
        if len(symbols) > context:
            yield SymbolBlock(rows[keep_mask], symbols)


def _pieces(
    texts: Iterable[str], context: int
) -> Iterator[tuple[list[int], list[str]]]:
    rows, chunks, num_chars = [], [], 0
    for row, text in enumerate(texts):
        text = f"{_PADDING_CHAR * context} {text} "
        for start in range(0, len(text), _BLOCK_CHARS):
            rows.append(row)
            chunks.append(text[start : start + _BLOCK_CHARS])
            num_chars += len(chunks[-1])
            if num_chars >= _BLOCK_CHARS:
                yield rows, chunks
                rows, chunks, num_chars = [], [], 0
    if rows:
        yield rows, chunks
