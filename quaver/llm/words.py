"""Words of whole Arrow text columns as 64-bit hashes, without Python strings.

A text column reaches a task as one UTF-8 buffer with offsets.  Words are found
by byte class and hashed with a polynomial over the buffer's prefix sums, so a
batch costs a fixed number of numpy passes however many words it holds.  Bytes
are read in blocks that end between words; memory follows the block, not the
text.  Hashes are equal exactly when the words are equal, up to chance
collisions of 64-bit values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
#: Bytes of text to take at once where each byte needs a hundred more in a task's memory.
FEW_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

UPPER_TO_LOWER = np.arange(256, dtype=np.uint8)
UPPER_TO_LOWER[65:91] += 32


def byte_class(excluded: str) -> np.ndarray:
    """Table of the bytes that belong to words: all but the given ASCII characters."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in excluded]] = False
    return table


#: Words between blanks: everything but space, tab, line breaks and feeds.
BETWEEN_BLANKS = byte_class(" \t\n\v\f\r")
#: Letters and digits after lower-casing, and every non-ASCII character.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).isalpha())))


class Words(NamedTuple):
    """Words of n texts: hashes in reading order, and the n + 1 positions where each text's words begin."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and the n + 1 byte offsets of a text column; nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    body = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return body, at - at[0]


def slices(column: pa.Array, most_bytes: int = 1 << 21, most_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column with about ``most_bytes`` of text each (a longer text stands alone)."""
    _, at = text_buffer(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(at, at[start] + most_bytes, side="right")) - 1
        end = max(start + 1, min(end, len(column), start + most_rows))
        yield start, end
        start = end


_powers = {1: (np.ones(1, np.uint64), np.ones(1, np.uint64))}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for blocks of up to n bytes."""
    size = max(_powers)
    if size < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers.clear()
        _powers[size] = tuple(tables)
    return _powers[size]


def hash_words(column: pa.Array, in_word: np.ndarray = BETWEEN_BLANKS, lower: bool = True) -> Words:
    """Hash every word of every text of the column.

    ``in_word`` says which bytes belong to words (tested after lower-casing A-Z).
    """
    body, at = text_buffer(column)
    folded = UPPER_TO_LOWER if lower else np.arange(256, dtype=np.uint8)
    inside, value = in_word[folded], _BYTE_VALUE[folded]
    hashes, firsts, seen = [], [np.zeros(1, np.int64)], 0
    for start, end in _blocks(body, at, inside):
        part = body[start:end]
        # Texts that begin inside the block part words that would otherwise run together.
        lo, hi = np.searchsorted(at, [start, end])
        begins = at[lo:hi] - start
        word = inside[part]
        open_ = np.empty(len(part), bool)
        open_[0] = word[0]
        np.greater(word[1:], word[:-1], out=open_[1:])
        shut = np.empty(len(part) + 1, bool)
        shut[0] = False
        np.greater(word[:-1], word[1:], out=shut[1:-1])
        shut[-1] = word[-1]
        cut = begins[(begins > 0) & (begins < len(part))]
        cut = cut[word[cut] & word[cut - 1]]
        open_[cut] = True
        shut[cut] = True
        a, b = np.flatnonzero(open_), np.flatnonzero(shut)
        power, inverse = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value[part] * power[: len(part)], out=total[1:])
        hashes.append((total[b] - total[a]) * inverse[a])
        firsts.append(seen + np.searchsorted(a, begins) if len(begins) else np.empty(0, np.int64))
        seen += len(a)
    found = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    first = np.concatenate(firsts[1:]) if hashes else np.empty(0, np.int64)
    first = np.concatenate([first, np.full(len(at) - len(first), seen, np.int64)])
    return Words(found, first)


def _blocks(body: np.ndarray, at: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK_BYTES that end at a byte outside words, or at the end."""
    start = 0
    while start < len(body):
        end = start + BLOCK_BYTES
        while end < len(body):
            gaps = np.flatnonzero(~inside[body[end : end + 4096]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += 4096
        end = min(end, len(body))
        yield start, end
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def owners(words: Words) -> np.ndarray:
    """For each word, the row number of its text."""
    return np.repeat(np.arange(len(words.first) - 1), words.counts)


_PLACE = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(64)]


def chains(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; the order of the words counts."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += mix(hashes[i : i + n]) * _PLACE[i % 64] if length <= 64 else mix(hashes[i : i + n] + np.uint64(i))
    return mix(total)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles with the row of their text, in reading order.

    A text of fewer words than ``length`` has its whole sequence as its only
    shingle; a text without words has none.
    """
    counts, owner = words.counts, owners(words)
    runs = chains(words.hashes, length)
    whole = owner[: len(runs)] == owner[length - 1 :] if len(runs) else np.empty(0, bool)
    values, rows = runs[whole], owner[: len(runs)][whole]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        extra = np.empty(len(short), np.uint64)
        for n in range(1, length):
            pick = counts[short] == n
            at = words.first[:-1][short[pick]]
            total = np.full(len(at), np.uint64(n), np.uint64)
            for i in range(n):
                total += mix(words.hashes[at + i]) * _PLACE[i]
            extra[pick] = mix(total)
        values, rows = np.concatenate([values, extra]), np.concatenate([rows, short])
        order = np.argsort(rows, kind="stable")
        values, rows = values[order], rows[order]
    return values, rows


#: Bits of a shingle's hash kept in a set; the rest of a 64-bit sort key holds the text's row.
SET_BITS = 52
SET_ROWS = 1 << (64 - SET_BITS)


def shingle_sets(words: Words, length: int) -> Words:
    """Each text's distinct shingles as sorted 52-bit hashes, for up to 4,096 texts at once."""
    if len(words.first) - 1 > SET_ROWS:
        raise ValueError(f"at most {SET_ROWS} texts at once")
    values, rows = shingles(words, length)
    keys = rows.astype(np.uint64) << np.uint64(SET_BITS)
    keys |= values >> np.uint64(64 - SET_BITS)
    keys.sort()
    if len(keys):
        new = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:])
        keys = keys[new]
    first = np.searchsorted(keys, np.arange(len(words.first), dtype=np.uint64) << np.uint64(SET_BITS))
    if len(words.first) - 1 == SET_ROWS:
        first[-1] = len(keys)
    return Words(keys & np.uint64((1 << SET_BITS) - 1), first)
