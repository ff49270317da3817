"""SuperMinHash signatures of many sets at once.

Every element of a set visits all slots of the signature in an order of its own
(a permutation drawn from its hash).  A slot keeps the element that reaches it
first; elements that arrive in the same step are told apart by their random
rank.  As each element takes a different slot in each step, the slots of a
signature are negatively correlated and estimate the Jaccard index with less
variance than independent permutations.  Once every slot of a set is taken,
later steps cannot change it: its elements stop early, after one or two steps
for sets that are larger than the signature.
"""

from __future__ import annotations

import numpy as np

from quaver.llm.words import Words, mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def signatures(sets: Words, slots: int) -> np.ndarray:
    """One row of ``slots`` 64-bit values for each set; two sets agree in a slot
    with the probability of their Jaccard index.  Rows of empty sets hold the
    largest value throughout."""
    n = len(sets.first) - 1
    out = np.full(n * slots, _EMPTY, np.uint64)
    row = np.repeat(np.arange(n), sets.counts)
    item = mix(sets.hashes + _STEP)
    order = None
    for step in range(slots):
        if not len(item):
            break
        rank = mix(item + np.uint64((step + 1) * int(_STEP) & _MASK))
        pick = step + ((rank >> np.uint64(32)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            at = np.arange(len(item))
            slot = order[at, pick].astype(np.int64)
            order[at, pick] = order[:, step]
        key = row * slots + slot
        free = out[key] == _EMPTY
        np.minimum.at(out, key[free], rank[free])
        unfinished = (out.reshape(n, slots) == _EMPTY).any(axis=1)[row]
        if step == 0:
            item, row, first = item[unfinished], row[unfinished], slot[unfinished]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(item), 1))
            order[np.arange(len(item)), first] = 0
        elif not unfinished.all():
            item, row, order = item[unfinished], row[unfinished], order[unfinished]
    return out.reshape(n, slots)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` neighbouring slots; keys of different bands differ."""
    n, slots = signature.shape
    bands = slots // rows
    total = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (n, 1))
    for i in range(rows):
        total = mix(total * _STEP + signature[:, i : bands * rows : rows])
    return total
