"""Byte n-grams of the words of whole text columns, in numpy passes over the UTF-8 buffer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quaver.llm.words import UPPER_TO_LOWER, text_buffer

#: Bytes of ASCII letters (after lower-casing) and of all non-ASCII characters.
LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
_FOLDED = np.where(LETTER[UPPER_TO_LOWER], UPPER_TO_LOWER, 0).astype(np.uint8)


class Letters(NamedTuple):
    """Folded bytes with a 0 between words and texts, and where the words lie.

    ``start`` and ``end`` delimit each word in ``body``; ``first`` holds the
    n + 1 positions where each text's words begin.
    """

    body: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def letters(column: pa.Array) -> Letters:
    """Words made of letters; each text is followed by one separating 0 byte."""
    raw, at = text_buffer(column)
    n = len(at) - 1
    body = np.zeros(len(raw) + n + 1, np.uint8)
    shifted = np.arange(len(raw)) + 1 + np.repeat(np.arange(n), np.diff(at))
    body[shifted] = _FOLDED[raw]
    inside = body > 0
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    return Letters(body, start, end, np.searchsorted(start, at + np.arange(n + 1)))


def gram_codes(body: np.ndarray, order: int) -> np.ndarray:
    """For each position of a word, and for the 0 behind it, the last ``order`` bytes as one number.

    Bytes before the word's beginning read as 0, so a gram never spans two words.
    """
    here = body.astype(np.uint64)
    code, open_ = here, body > 0
    for _ in range(order - 1):
        longer = here.copy()
        longer[1:] |= np.where(open_[:-1], code[:-1], np.uint64(0)) << np.uint64(8)
        code = longer
    return code & np.uint64((1 << 8 * order) - 1)


def word_positions(body: np.ndarray) -> np.ndarray:
    """Positions that end a gram: every byte of a word and the 0 behind it."""
    inside = body > 0
    inside[1:] |= body[:-1] > 0
    return np.flatnonzero(inside)
