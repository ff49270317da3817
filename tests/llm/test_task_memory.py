"""How much text tasks take at once.  All texts are made up."""

import numpy as np
import pyarrow as pa
import pytest

from quaver.llm import language, near_duplicates
from quaver.llm.words import text_buffer

TEXTS = pa.array([f"text {i} " + "some words that repeat " * 400 for i in range(400)])


@pytest.mark.parametrize(("module", "reader", "step"), [
    (language, "letters", lambda b: language._count(b)),
    (near_duplicates, "hash_words", lambda b: near_duplicates._sketch(b, 5)),
])
def test_a_large_batch_is_read_in_small_pieces(monkeypatch, module, reader, step):
    read, sizes = getattr(module, reader), []
    monkeypatch.setattr(module, reader, lambda column: sizes.append(len(text_buffer(column)[0])) or read(column))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(TEXTS))), TEXTS, pa.array(["en"] * len(TEXTS))], names=["id", "text", "lang"])
    assert sum(b.num_rows for b in step(iter([batch])))
    assert sum(sizes) == len(text_buffer(TEXTS)[0])
    assert max(sizes) < 1 << 20


def test_a_tile_of_many_rows_is_compared_as_a_whole():
    sets = [np.arange(10, dtype=np.uint64).tobytes(), *(np.arange(100 * i, 100 * i + 10, dtype=np.uint64).tobytes() for i in range(1, 150))]
    sets[149] = sets[0]
    tiles = pa.RecordBatch.from_arrays([pa.array([7] * 150), pa.array(range(150)), pa.array(sets)], names=["tile", "class", "shingles"])
    found = pa.Table.from_batches(near_duplicates._links(iter([tiles]), 80))
    assert found.to_pylist() == [{"a": 0, "b": 149}]
