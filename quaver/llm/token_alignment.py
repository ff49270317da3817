"""Alignment of the tokens that two tokenizers make of the same text.

Byte offsets at which tokens of both end cut a text into groups.  Two tokens are
linked where their bytes overlap; how often an id pair is linked in the whole
corpus says which ids of the two vocabularies correspond.

A fragment describes the tokens that end within a range of bytes: an open prefix up
to the first common end, closed groups, and an open suffix behind the last common
end.  Joining neighbours closes what was open between them, and the order of joining
does not matter.  So a very long text is cut into ranges that different tasks
encode, and a tree of joins puts its fragments together again.

Texts of ordinary length are cut before single spaces, where tokens of both always
end.  Each distinct piece of a few megabytes of text is encoded once.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from collections.abc import Iterator
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.llm.stored import store
from quaver.llm.words import slices, text_buffer

#: Texts of more bytes are cut into ranges of this size, for tasks of their own.
RANGE_BYTES = 1 << 16
#: Bytes of text that share one table of distinct pieces.
CHUNK_BYTES = 1 << 21
#: Fragments that one task joins at a time.
FAN_IN = 8
SPACE_MARK = "▁"
_PRINTABLE = np.array([32 < b < 127 for b in range(256)])
NOTHING = pa.scalar("", pa.large_string())
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


class Tokens(NamedTuple):
    """Ids of consecutive tokens and the byte offsets at which they end."""

    ids: np.ndarray
    ends: np.ndarray

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end in (low, high]."""
        a, b = np.searchsorted(self.ends, [low, high], "right")
        return Tokens(self.ids[a:b], self.ends[a:b])

    def then(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


NONE = Tokens(np.empty(0, np.int64), np.empty(0, np.int64))


def byte_level_alphabet() -> dict[str, int]:
    """Characters by which byte-level vocabularies write bytes: printable Latin-1 ones
    stand for themselves, the others in order for the code points from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE and a sentence-piece model, built from their files' contents in each process."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.files = byte_level, pieces

    @cached_property
    def first(self):
        from tokenizers import Tokenizer

        found = Tokenizer.from_str(self.files[0].decode())
        found.encode_special_tokens = True
        return found

    @cached_property
    def second(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def bytes_of(self) -> tuple[pa.Array, pa.Array]:
        """The bytes that each id of either vocabulary stands for."""
        alphabet, vocabulary = byte_level_alphabet(), self.first.get_vocab(with_added_tokens=False)
        first = [b""] * (1 + max(self.first.get_vocab().values()))
        for token, i in vocabulary.items():
            first[i] = bytes(alphabet[c] for c in token)
        model = self.second
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", n) for n in names):
            raise ValueError("pieces that hold a space behind a letter cannot be aligned piece by piece")
        second = [
            b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(n[3:-1], 16)]) if model.is_byte(i) else n.replace(SPACE_MARK, " ").encode()
            for i, n in enumerate(names)
        ]
        return pa.array(first, pa.large_binary()), pa.array(second, pa.large_binary())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids and the number of tokens per text.

        Every text begins with a space; the second tokenizer adds it itself.
        """
        first = _flat([e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)])
        return [first, _flat(self.second.encode([t[1:] for t in texts], num_threads=1))]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.array(x, np.int64) for x in lists] or [NONE.ids]), np.array([len(x) for x in lists], np.int64)


def encode_texts(pair: TokenizerPair, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
    """Tokens of the texts laid end to end, and which texts both tokenizers give back exactly.

    Every text begins with a space.  The ones not given back have no tokens, and their
    bytes are left out.  Neighbours are encoded together where tokens end between them.
    """
    body, at = text_buffer(texts)
    before, behind = body[at[1:-1] - 1], body[np.minimum(at[1:-1] + 1, len(body) - 1)]
    apart = (before == 32) | ~(_PRINTABLE[before] | (_PRINTABLE[behind] & (np.diff(at)[1:] > 1)))
    apart |= np.diff(at[:-1] >> 12) > 0
    starts = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(texts)]]) if len(texts) else np.zeros(1, np.int64)
    a, b, good = _encode(pair, body, at[starts])
    if not good.all():
        alone = np.flatnonzero(np.repeat(~good, np.diff(starts)))
        starts = np.union1d(starts, np.append(alone, alone + 1))
        a, b, good = _encode(pair, body, at[starts])
    return a, b, np.repeat(good, np.diff(starts))


def _encode(pair: TokenizerPair, body: np.ndarray, at: np.ndarray) -> tuple[Tokens, Tokens, np.ndarray]:
    """Encode each stretch of bytes by itself."""
    good, found, lengths = np.ones(len(at) - 1, bool), [], np.diff(at)
    encoded = [pair.encode([body[i:j].tobytes().decode() for i, j in zip(at[k : k + 64], at[k + 1 : k + 65], strict=False)]) for k in range(0, len(at) - 1, 64)]
    encoded = [tuple(map(np.concatenate, zip(*parts, strict=True))) for parts in zip(*encoded, strict=True)] if encoded else [(NONE.ids, NONE.ids)] * 2
    for (ids, counts), table in zip(encoded, pair.bytes_of, strict=True):
        sizes = np.diff(np.frombuffer(table.buffers()[1], np.int64)[: len(table) + 1])[ids]
        owner = np.repeat(np.arange(len(good)), counts)
        good &= np.bincount(owner, sizes, len(good)) == lengths
        found.append((ids, sizes, owner, table))
    for ids, _, owner, table in found:
        # Stretches whose lengths agree line up byte by byte.
        kept = np.flatnonzero(np.repeat(good, lengths)) if not good.all() else slice(None)
        wrong = np.flatnonzero(_bytes(table.take(pa.array(ids[good[owner]]))) != body[kept])
        if len(wrong):
            good[np.searchsorted(at, np.arange(len(body))[kept][wrong], "right") - 1] = False
    a, b = (Tokens(ids[good[owner]], np.cumsum(sizes[good[owner]])) for ids, sizes, owner, _ in found)
    return a, b, good


def _bytes(values: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)


# ------------------------------------------------------------------- groups
class Groups(NamedTuple):
    """Closed groups: numbers of tokens of both and of groups, where the groups end, their ids as text,
    where each group's text ends, and the links with the place of each."""

    sizes: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    text_ends: np.ndarray
    links: np.ndarray
    link_ends: np.ndarray


def align(a: Tokens, b: Tokens) -> Groups:
    """Groups and links of two runs of tokens over the same bytes, which end together.

    Every stretch between neighbouring token ends is the overlap of one pair of tokens.
    A group reads ``a1,a2|b1;`` with the ids of its tokens in order.
    """
    cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
    ends = np.union1d(a.ends, b.ends)
    links = a.ids[np.searchsorted(a.ends, ends)] << 32 | b.ids[np.searchsorted(b.ends, ends)]
    side = np.concatenate([2 * np.searchsorted(cuts, a.ends), 2 * np.searchsorted(cuts, b.ends) + 1])
    order = np.argsort(side, kind="stable")
    side, ids = side[order], np.concatenate([a.ids, b.ids])[order]
    last = np.append(side[1:] != side[:-1], True) if len(side) else np.empty(0, bool)
    marks = pa.array([",", "|", ";"], pa.large_string()).take(pa.array(np.where(last, 1 + side % 2, 0)))
    words = pc.binary_join_element_wise(pa.array(ids).cast(pa.large_string()), marks, NOTHING)
    at = np.frombuffer(words.buffers()[1], np.int64)[1 : len(words) + 1]
    return Groups(np.array([len(a.ids), len(b.ids), len(cuts)]), cuts, _bytes(words), at[last & (side % 2 == 1)], links, ends)


# ---------------------------------------------------------------- fragments
class Fragment(NamedTuple):
    """Tokens that end within a range of bytes.

    ``head`` runs to the first common end, ``tail`` begins behind the last one; with
    no common end all tokens are in ``head`` and ``tail`` is None.  ``text`` and the
    counted ``links`` describe the closed groups between them.
    """

    head: tuple[Tokens, Tokens]
    tail: tuple[Tokens, Tokens] | None = None
    sizes: np.ndarray = np.zeros(3, np.int64)
    text: bytes = b""
    links: np.ndarray = NONE.ids
    counts: np.ndarray = NONE.ids

    def closed(self, groups: Groups, after: Fragment | None = None) -> Fragment:
        """Add groups, and then those of the next fragment, behind the closed ones."""
        links, counts = np.unique(groups.links, return_counts=True)
        parts = [(self.links, self.counts), (links, counts), (after.links, after.counts) if after else (NONE.ids, NONE.ids)]
        links, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([p[1] for p in parts]), len(links)).astype(np.int64)
        text = self.text + groups.text.tobytes() + (after.text if after else b"")
        sizes = self.sizes + groups.sizes + (after.sizes if after else 0)
        return self._replace(sizes=sizes, text=text, links=links, counts=counts)


def fragment(a: Tokens, b: Tokens) -> Fragment:
    """The fragment of the tokens that end in one range."""
    cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
    if not len(cuts):
        return Fragment((a, b))
    first, last, end = int(cuts[0]), int(cuts[-1]), np.iinfo(np.int64).max
    inner = align(a.between(first, last), b.between(first, last))
    return Fragment((a.between(-1, first), b.between(-1, first)), (a.between(last, end), b.between(last, end))).closed(inner)


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative."""

    def run(x: tuple[Tokens, Tokens]) -> tuple[Tokens, Tokens]:
        return x[0].then(right.head[0]), x[1].then(right.head[1])

    if left.tail is None:
        return right._replace(head=run(left.head))
    if right.tail is None:
        return left._replace(tail=run(left.tail))
    return left.closed(align(*run(left.tail)), right)._replace(tail=right.tail)


def close(whole: Fragment) -> Fragment:
    """Close the prefix of a whole text's fragment; a text ends with a common end."""
    return join(Fragment((NONE, NONE), (NONE, NONE)), whole)


# --------------------------------------------------------------- long texts
def _ranges(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Ranges of each text, widened on both sides to a place where tokens of both begin."""
    names = ["row", "id", "part", "low", "high", "base", "text"]
    for batch in batches:
        for i, text in enumerate(batch["text"]):
            body = b" " + text.as_buffer().to_pybytes()
            safe = np.append(_starts(np.frombuffer(body, np.uint8), np.array([0, len(body)])), len(body))
            for part, low in enumerate(range(0, len(body), size)):
                high = min(low + size, len(body))
                a, b = (int(x) for x in (safe[np.searchsorted(safe, low, "right") - 1], safe[np.searchsorted(safe, high)]))
                range_ = [pa.array([x]) for x in (part, low - a, high - a, a, body[a:b].decode())]
                yield pa.RecordBatch.from_arrays([batch["row"].slice(i, 1), batch["id"].slice(i, 1), *range_], names=names)


def _fragments(batches: Iterator[pa.RecordBatch], pair: Broadcast) -> Iterator[pa.RecordBatch]:
    """One fragment for each range; null where a tokenizer does not give the range back exactly."""
    for batch in batches:
        found = []
        for i in range(len(batch)):
            low, high, base = (batch[c][i].as_py() for c in ("low", "high", "base"))
            a, b, good = encode_texts(pair.value, batch["text"].slice(i, 1))
            a, b = (Tokens(t.ids, t.ends + base) for t in (a.between(low, high), b.between(low, high)))
            found.append(pickle.dumps(fragment(a, b)) if good.all() else None)
        yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], batch["part"], pa.array(found, pa.binary())], names=["row", "id", "part", "fragment"])


def _join_parts(parts: pa.Table) -> pa.Table:
    """Join the neighbouring fragments of one text; null if any of them is."""
    parts = parts.sort_by("part")
    found = parts["fragment"].to_pylist()
    whole = None if None in found else pickle.dumps(reduce(join, map(pickle.loads, found)))
    columns = [parts["row"][:1], parts["id"][:1], pc.divide(parts["part"][:1], FAN_IN), pa.array([whole], pa.binary())]
    return pa.table(columns, names=["row", "id", "part", "fragment"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers, digest and counted links of whole texts."""
    for batch in batches:
        for i, stored in enumerate(batch["fragment"].to_pylist()):
            whole = Fragment((NONE, NONE)) if stored is None else close(pickle.loads(stored))
            numbers = [pa.array([int(n)]) for n in (*whole.sizes, whole.counts.sum())]
            digest = pa.array([hashlib.sha256(whole.text[:-1]).hexdigest() if whole.text else ""])
            columns = [batch["row"].slice(i, 1), batch["id"].slice(i, 1), *numbers, digest, _one(pa.array(whole.links)), _one(pa.array(whole.counts))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "id", *NUMBERS, "groups_sha256", "links", "counts"])


def long_texts(spark: SparkSession, texts: DataFrame, pair: Broadcast, size: int = RANGE_BYTES) -> DataFrame:
    """Numbers, digest and counted links of every ``id`` and non-null ``text``, encoded range by range."""
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    ranges = rows.mapInArrow(partial(_ranges, size=size), f"row long, id {kind}, part long, low long, high long, base long, text string")
    found = ranges.repartition("row", "part").mapInArrow(partial(_fragments, pair=pair), f"row long, id {kind}, part long, fragment binary")
    found = store(spark, found, "fragments", large_rows=True)
    parts = (found.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        found = found.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(_join_parts, found.schema)
        parts = -(-parts // FAN_IN)
    numbers = ", ".join(f"{n} long" for n in NUMBERS)
    return found.mapInArrow(_describe, f"row long, id {kind}, {numbers}, groups_sha256 string, links array<long>, counts array<long>")


# -------------------------------------------------------------- other texts
def _starts(body: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places in texts laid end to end where tokens of both tokenizers always begin.

    These are the beginnings of the texts, and single spaces with a printable ASCII
    character before or behind them: no token holds a space behind anything but spaces.
    """
    printable = _PRINTABLE[body]
    cut = np.zeros(len(body), bool)
    cut[1:-1] = (body[1:-1] == 32) & (body[:-2] != 32) & (printable[:-2] | printable[2:])
    last = at[1:][np.diff(at) > 0] - 1
    cut[last] = False
    cut[at[:-1][np.diff(at) > 0]] = True
    return np.flatnonzero(cut)


def _pack(batches: Iterator[pa.RecordBatch], pair: Broadcast) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of texts: what is known of each text, its pieces, and the links of each distinct piece."""
    for batch in batches:
        for start, end in slices(batch["text"], CHUNK_BYTES, len(batch)):
            ids, text = batch["id"].slice(start, end - start), batch["text"].slice(start, end - start).cast(pa.large_string()).fill_null("")
            spaced = pc.if_else(pc.equal(text, NOTHING), NOTHING, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), text, NOTHING))
            body, at = text_buffer(spaced)
            begins = _starts(body, at)
            offsets = pa.py_buffer(np.append(begins, len(body)))
            pieces = pa.Array.from_buffers(pa.large_string(), len(begins), [None, offsets, pa.py_buffer(np.ascontiguousarray(body))]).dictionary_encode()
            place, distinct = pieces.indices.to_numpy(), pieces.dictionary
            a, b, good = encode_texts(pair.value, distinct)
            groups = align(a, b)
            # Positions count only the pieces that are given back exactly.
            ends = np.cumsum(np.where(good, np.diff(text_buffer(distinct)[1]), 0))
            n_a, n_b, n_groups, n_links = (np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (a.ends, b.ends, groups.ends, groups.link_ends))
            text_ends = np.append(0, groups.text_ends)[np.searchsorted(groups.ends, ends, "right")]
            spelled = pa.Array.from_buffers(pa.large_binary(), len(distinct), [None, pa.py_buffer(np.append(0, text_ends)), pa.py_buffer(groups.text)])

            owner = np.searchsorted(at, begins, "right") - 1
            whole = np.bincount(owner, ~good[place], len(text)) == 0
            place = place[whole[owner]]
            counts = np.bincount(owner[whole[owner]], minlength=len(text))
            first = np.append(0, np.cumsum(counts))
            sums = [np.diff(np.append(0, np.cumsum(n[place]))[first]) for n in (n_a, n_b, n_groups, n_links)]
            links, link = np.unique(groups.links, return_inverse=True)
            seen = np.bincount(link, np.repeat(np.bincount(place, minlength=len(distinct)), n_links), len(links)).astype(np.int64)
            columns = {
                "ids": _one(ids),
                **{name: _one(pa.array(s)) for name, s in zip(NUMBERS, sums, strict=True)},
                "n_pieces": _one(pa.array(counts)),
                "digests": _one(pa.array(_digests(spelled, place, first), pa.string())),
                "pieces": pa.array([_squeeze(place)], pa.binary()),
                "piece_links": pa.array([link.astype(np.int32).tobytes()], pa.binary()),
                "piece_ends": pa.array([np.cumsum(n_links).astype(np.int32).tobytes()], pa.binary()),
                "links": _one(pa.array(links)),
                "counts": _one(pa.array(seen)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _one(values: pa.Array) -> pa.Array:
    """The values as the only list of a column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _squeeze(place: np.ndarray) -> bytes:
    """Numbers with bytes of the same weight side by side, which compress well."""
    return place.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _digests(spelled: pa.Array, place: np.ndarray, first: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, without the last semicolon; empty without tokens."""
    out, texts, row = [], len(first) - 1, 0
    while row < texts:
        end = max(row + 1, int(np.searchsorted(first, first[row] + (1 << 18), "right")) - 1)
        words = spelled.take(pa.array(place[first[row] : first[end]]))
        at = np.frombuffer(words.buffers()[1], np.int64)[first[row : end + 1] - first[row]] if len(words) else np.zeros(end - row + 1, np.int64)
        data = memoryview(_bytes(words))
        out += [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        row = end
    return out


def _sum_links(packed: pa.Table, known: pa.Table) -> pa.Table:
    """Sums of the corpus-wide counts over the links of each text of one chunk."""
    lists = {c: packed[c].combine_chunks().flatten() for c in ("ids", *NUMBERS, "n_pieces", "digests", "links")}
    at = np.searchsorted(lists["links"].to_numpy(), known["link"].to_numpy())
    place = np.frombuffer(packed["pieces"][0].as_buffer(), np.uint8)
    place = np.ascontiguousarray(place.reshape(4, -1).T).view(np.int32).ravel()
    link, ends = (np.frombuffer(packed[c][0].as_buffer(), np.int32) for c in ("piece_links", "piece_ends"))
    last, sums = np.cumsum(lists["n_pieces"].to_numpy()), []
    for name in ("best", "corpus_count"):
        value = np.zeros(len(lists["links"]), np.int64)
        value[at] = known[name].to_numpy()
        piece = np.diff(np.append(0, np.cumsum(value[link]))[ends], prepend=0)
        sums.append(pa.array(np.diff(np.append(0, np.cumsum(piece[place]))[last], prepend=0)))
    return pa.table([lists["ids"], *(lists[c] for c in NUMBERS), *sums, lists["digests"]], names=["id", *NUMBERS, "n_best", "count_sum", "groups_sha256"])


def link_counts(linked: DataFrame) -> DataFrame:
    """``link`` (ids of both tokenizers), how often the corpus holds it, and whether no link of its second id is more frequent."""
    pair = F.explode(F.arrays_zip("links", "counts")).alias("p")
    links = linked.select(pair).groupBy(F.col("p.links").alias("link")).agg(F.sum("p.counts").alias("corpus_count")).where("corpus_count > 0")
    links, second = store(linked.sparkSession, links, "links"), F.col("link").bitwiseAND((1 << 32) - 1)
    most = links.groupBy(second.alias("second")).agg(F.max("corpus_count").alias("most"))
    return links.join(most, second == F.col("second")).select("link", "corpus_count", (F.col("corpus_count") == F.col("most")).cast("long").alias("best"))


def align_texts(
    docs: DataFrame, byte_level: bytes, pieces: bytes, id_column: str = "doc_id", text_column: str = "text", range_bytes: int = RANGE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers, given as their files' contents, in every row of ``docs``.

    Returns ``id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent one of its second id), ``count_sum``
    (corpus-wide counts of all links) and ``groups_sha256`` for each row; and the table
    of linked id pairs, ``a_id``, ``b_id`` and ``links``.  A text that is null, empty or
    not given back exactly by both tokenizers has no tokens: zeros and an empty digest.
    Repeated rows and ids count each.  Other columns are not read.
    """
    spark = docs.sparkSession
    pair = spark.sparkContext.broadcast(TokenizerPair(byte_level, pieces))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind, size = texts.schema["id"].dataType.simpleString(), F.coalesce(F.octet_length("text"), F.lit(0))
    numbers = ", ".join(f"{n} array<long>" for n in (*NUMBERS, "n_pieces"))
    packed = texts.where(size <= range_bytes).mapInArrow(
        partial(_pack, pair=pair),
        f"ids array<{kind}>, {numbers}, digests array<string>, pieces binary, piece_links binary, piece_ends binary, links array<long>, counts array<long>",
    )
    packed = store(spark, packed.withColumn("chunk", F.monotonically_increasing_id()), "aligned", large_rows=True)
    long = store(spark, long_texts(spark, texts.where(size > range_bytes), pair, range_bytes), "long-texts", large_rows=True)
    counts = store(spark, link_counts(packed.select("links", "counts").unionByName(long.select("links", "counts"))), "link-counts")

    names = [*NUMBERS, "n_best", "count_sum"]
    asked = packed.select(F.col("chunk").alias("asking"), F.explode("links").alias("link")).join(counts, "link")
    aligned = packed.groupBy("chunk").cogroup(asked.groupBy("asking")).applyInArrow(
        _sum_links, f"id {kind}, {', '.join(f'{n} long' for n in names)}, groups_sha256 string"
    )
    sums = long.select("row", F.explode(F.arrays_zip("links", "counts")).alias("p")).join(counts, F.col("p.links") == F.col("link"))
    sums = sums.groupBy("row").agg(*(F.sum(F.col("p.counts") * F.col(c)).alias(n) for c, n in (("best", "n_best"), ("corpus_count", "count_sum"))))
    long = long.join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])
    pairs = counts.select(F.shiftright("link", 32).alias("a_id"), F.col("link").bitwiseAND((1 << 32) - 1).alias("b_id"), F.col("corpus_count").alias("links"))
    return aligned.unionByName(long.select(*aligned.columns)), pairs


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of two public vocabularies over every document.

    ``tokenizers`` is the folder of their files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return align_texts(spark.read.parquet(f"{root}/documents.parquet"), *files)[0].withColumnRenamed("id", "doc_id")
