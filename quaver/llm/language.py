"""Language of texts and of the spans within them.

Each word gets a score for every language from its letter trigrams.  Script
ranges decide which languages are candidates for a word at all.  Viterbi's
algorithm then finds the best labelling of a text's words, where each change of
language costs a fixed penalty: single odd words stay with their surroundings,
and passages in another language become spans of their own.

"Unknown" competes as a state of its own.  It reads a word as the letters of a
learned language in random order: words of a learned language fit that language
better, words of others do not.  Of scripts that no language was learned for it
is the only candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.llm.grams import Letters, gram_codes, letters, word_positions
from quaver.llm.rows import KEY, with_keys, without_rows
from quaver.llm.words import FEW_BYTES, mix, slices

ORDER = 3
#: Bytes of text labelled at once.
CHUNK_BYTES = 1 << 22
SLOTS = 1 << 16
#: What a change of language costs, and the most that one word can say against a language.
SWITCH, WORD_LIMIT = 12.0, 6.0
#: The name of the unknown state, and what a text's first word costs in it: one odd word alone is no unknown language.
UNKNOWN, UNKNOWN_START = "und", 3.0
#: A language is a candidate for a script that at least this share of its words uses.
SCRIPT_SHARE = 0.01

#: First code point of each range, and its script.
SCRIPTS = [
    (0x0000, "Latin"), (0x0080, "symbols"), (0x00C0, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "other Indic"), (0x0E00, "Thai"), (0x0E80, "other"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "symbols"), (0x2C00, "other"),
    (0x2E00, "symbols"), (0x2E80, "Han"), (0x2FF0, "symbols"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD800, "symbols"), (0xF900, "Han"), (0xFB00, "other"), (0xFE00, "symbols"), (0xFE70, "Arabic"), (0xFEFF, "symbols"),
    (0xFF21, "Latin"), (0xFF5B, "symbols"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, "symbols"), (0x10000, "other"),
    (0x1F000, "symbols"), (0x20000, "Han"), (0xE0000, "symbols"),
]
_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])
_SYMBOLS = _NAMES.index("symbols")
#: Kind of each byte: between words, ASCII, inside a character, at the start of one.
_KIND = np.select([np.arange(256) == 0, np.arange(256) < 0x80, np.arange(256) < 0xC0], [0, 1, 2], 3)
#: Where the counts of a language lie: trigrams, scripts, kinds of three bytes in a row, bytes.
_SCRIPTS_AT, _KINDS_AT, _BYTES_AT, _COUNTS = np.cumsum([SLOTS, len(_NAMES), 64, 256])


class Model(NamedTuple):
    """Scores of the trigrams and candidates for the scripts, by language; the last column is the unknown state."""

    languages: list[str]
    score: np.ndarray
    uses: np.ndarray


def _scripts_at(body: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Script of the characters that begin at the places ``a`` of UTF-8 bytes."""
    lead, *rest = (body[np.minimum(a + i, len(body) - 1)].astype(np.int64) for i in range(4))
    b, c, d = (x & 0x3F for x in rest)
    points = [lead, ((lead & 0x1F) << 6) | b, ((lead & 0x0F) << 12) | (b << 6) | c]
    point = np.select([lead < 0x80, lead < 0xE0, lead < 0xF0], points, ((lead & 0x07) << 18) | (b << 12) | (c << 6) | d)
    return _SCRIPT[np.searchsorted(_STARTS, point, "right") - 1]


def word_scripts(found: Letters) -> np.ndarray:
    """Script of each word's first character that is no symbol."""
    script = _scripts_at(found.body, found.start)
    odd = np.flatnonzero(script == _SYMBOLS)
    size = (found.end - found.start)[odd]
    at = np.repeat(found.start[odd] - np.cumsum(size) + size, size) + np.arange(size.sum())
    word = np.repeat(odd, size)
    begins = _KIND[found.body[at]] != 2
    at, word = at[begins], word[begins]
    inner = _scripts_at(found.body, at)
    word, place = np.unique(word[inner != _SYMBOLS], return_index=True)
    script[word] = inner[inner != _SYMBOLS][place]
    return script


def _slot(gram: np.ndarray) -> np.ndarray:
    return (mix(gram) >> np.uint64(48)).astype(np.int64)


def _slots(found: Letters) -> tuple[np.ndarray, np.ndarray]:
    at = word_positions(found.body)
    return at, _slot(gram_codes(found.body, ORDER)[at])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``learn_languages`` counts of each language, in slots one behind the other."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, end in slices(batch["text"], FEW_BYTES):
            part = batch.slice(start, end - start)
            langs = part["lang"].to_pylist()
            for lang in set(langs):
                found = letters(part["text"].filter(pa.array([x == lang for x in langs])))
                total = counts.setdefault(lang, np.zeros(_COUNTS, np.int64))
                at, slot = _slots(found)
                gram = gram_codes(found.body, ORDER)[at].astype(np.int64)
                kinds = _KIND[gram >> 16] * 16 + _KIND[gram >> 8 & 255] * 4 + _KIND[gram & 255]
                total[:_SCRIPTS_AT] += np.bincount(slot, minlength=SLOTS)
                total[_SCRIPTS_AT:_KINDS_AT] += np.bincount(word_scripts(found), minlength=len(_NAMES))
                total[_KINDS_AT:_BYTES_AT] += np.bincount(kinds, minlength=64)
                total[_BYTES_AT:] += np.bincount(gram & 255, minlength=256)
    for lang, total in counts.items():
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot)), pa.array(slot), pa.array(total[slot])], names=["lang", "slot", "n"])


def _shuffled(kinds: np.ndarray, each: np.ndarray) -> np.ndarray:
    """Trigrams to expect, by slot, if every byte of a language stood at random among those of its kind."""
    share = each / np.maximum(1, np.bincount(_KIND, each, minlength=4))[_KIND]
    used = np.flatnonzero(each)
    a, b, c = (x.ravel() for x in np.meshgrid(used, used, used, indexing="ij"))
    n = kinds[_KIND[a] * 16 + _KIND[b] * 4 + _KIND[c]] * share[a] * share[b] * share[c]
    return np.bincount(_slot((a << 16 | b << 8 | c).astype(np.uint64)), n, minlength=SLOTS)


def learn_languages(labelled: DataFrame) -> Model:
    """Model from all rows of ``text`` and ``lang``; its size depends on the number of languages only."""
    counts = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = counts.mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    lang = counts["lang"].to_pylist()
    languages = sorted(set(lang))
    table = np.zeros((len(languages), _COUNTS))
    table[[languages.index(x) for x in lang] if len(languages) < 2 else np.searchsorted(languages, lang), counts["slot"].to_numpy()] = counts["n"].to_numpy()
    grams, scripts = table[:, :_SCRIPTS_AT] + 0.5, table[:, _SCRIPTS_AT:_KINDS_AT]
    total = grams.sum(1, keepdims=True)
    unknown = np.full(SLOTS, -np.inf)
    for row, n in zip(table, total, strict=True):
        unknown = np.maximum(unknown, np.log((_shuffled(row[_KINDS_AT:_BYTES_AT], row[_BYTES_AT:]) + 0.5) / n))
    score = np.vstack([np.log(grams / total), unknown]).T.astype(np.float32)
    uses = (scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(1, keepdims=True))) & (scripts > 0)
    uses = np.vstack([uses, np.ones(len(_NAMES), bool)])
    uses[:, _SYMBOLS] = False
    return Model(languages, np.ascontiguousarray(score), uses.T)


def word_scores(found: Letters, model: Model) -> np.ndarray:
    """Per word and state the log-likelihood below that of the best state, limited to WORD_LIMIT; 0 for mere symbols."""
    at, slot = _slots(found)
    if not len(found.start):
        return np.zeros((0, len(model.languages) + 1), np.float32)
    total = np.add.reduceat(model.score[slot], np.searchsorted(at, found.start), axis=0)
    candidate = model.uses[word_scripts(found)]
    known = candidate.any(axis=1)
    total[known[:, None] & ~candidate] = -np.inf
    total -= total.max(axis=1, keepdims=True)
    total[~known] = 0
    return np.maximum(total, -WORD_LIMIT)


def best_path(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language of every word: the labelling of each text with the highest score less its switches.

    All texts advance together, one word a step; the longest texts come first,
    so the texts still running are always the first rows.
    """
    n, count = np.diff(first), scores.shape[1]
    order = np.argsort(-n, kind="stable")
    begin, length = first[:-1][order], n[order]
    came = np.zeros(scores.shape, np.uint8 if count < 256 else np.uint16)
    own = np.arange(count, dtype=came.dtype)
    value = np.zeros((len(n), count), np.float32)
    running = np.searchsorted(-length, -np.arange(1, (length[0] if len(n) else 0) + 1), "right")
    for step, live in enumerate(running):
        now = value[:live]
        best = now.argmax(axis=1)
        jump = now[np.arange(live), best][:, None] - switch
        stay = now >= jump
        at = begin[:live] + step
        came[at] = np.where(stay, own, best[:, None])
        value[:live] = np.maximum(now, jump) + scores[at]
    path = np.zeros(len(scores), came.dtype)
    state = value.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        at = begin[: running[step]] + step
        path[at] = state[: running[step]]
        state[: running[step]] = came[at, path[at]]
    return path


def _label(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    languages = [*model.value.languages, UNKNOWN]
    names = pa.array(languages, pa.string())
    for batch in batches:
        for start, end in slices(batch["text"], CHUNK_BYTES):
            part = batch.slice(start, end - start)
            scores, sizes, firsts, seen = [], [], [np.zeros(1, np.int64)], 0
            for a, b in slices(part["text"], FEW_BYTES):
                found = letters(part["text"].slice(a, b - a))
                scores.append(word_scores(found, model.value))
                sizes.append(found.end - found.start)
                firsts.append(found.first[1:] + seen)
                seen += len(found.start)
            scores, size, first = np.concatenate(scores), np.concatenate(sizes), np.concatenate(firsts)
            scores[first[:-1][np.diff(first) > 0], -1] -= UNKNOWN_START
            path = best_path(scores, first)
            text = np.repeat(np.arange(len(part)), np.diff(first))
            held = np.bincount(text * len(languages) + path, size, minlength=len(part) * len(languages)).reshape(len(part), -1)
            best = held.argmax(axis=1)
            share = held.max(axis=1) / np.maximum(1, held.sum(axis=1))
            fit = np.zeros((len(part), len(languages) - 1), np.float32)
            some = np.flatnonzero(np.diff(first))
            if len(some):
                fit[some] = np.add.reduceat(scores[:, :-1], first[:-1][some], axis=0)
            nearest = names.take(pa.array(np.where(best < len(languages) - 1, best, fit.argmax(axis=1))))
            new = np.ones(len(path), bool)
            new[1:] = (path[1:] != path[:-1]) | (text[1:] != text[:-1])
            opens = np.flatnonzero(new)
            closes = np.append(opens[1:], len(path))[: len(opens)] - 1
            base = first[:-1][text[opens]]
            spans = pa.StructArray.from_arrays([names.take(pa.array(path[opens])), pa.array(opens - base), pa.array(closes - base)], names=["lang", "first", "last"])
            spans = pa.ListArray.from_arrays(np.searchsorted(opens, first).astype(np.int32), spans)
            yield pa.RecordBatch.from_arrays([part["id"], part["lettered"], names.take(pa.array(best)), nearest, pa.array(share), spans], names=["id", "lettered", "lang", "nearest", "score", "spans"])


def label_languages(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``nearest``, ``score`` and ``spans`` for every row of ``docs``.

    ``spans`` lists language, first and last word of each stretch; ``lang_pred``
    is the language with the most letters, ``score`` its share of them.  Both name
    ``und`` where the words belong to no learned language; ``nearest`` is then the
    learned one that fits them best, and otherwise the same as ``lang_pred``.  Null
    texts, texts without letters, and all texts if nothing was learned, are
    ``und`` with score 0 and no spans.  Other columns are not read.
    """
    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind, spans = texts.schema["id"].dataType.simpleString(), "array<struct<lang:string,first:long,last:long>>"
    if not model.languages:
        return texts.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(UNKNOWN).alias("nearest"), F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans"))
    known = docs.sparkSession.sparkContext.broadcast(model)
    found = texts.mapInArrow(partial(_label, model=known), f"id {kind}, lettered boolean, lang string, nearest string, score double, spans {spans}")
    return found.select(
        "id", *(F.when(F.col("lettered"), F.col(c)).otherwise(UNKNOWN).alias(n) for c, n in (("lang", "lang_pred"), ("nearest", "nearest"))),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"), F.when(F.col("lettered"), F.col("spans")).otherwise(F.array().cast(spans)).alias("spans"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    found = label_languages(docs, learn_languages(docs.where(part != 0)))
    held_out = F.pmod(F.crc32(F.col("id").cast("string")), F.lit(5)) == 0
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score", "spans")


def in_known_language(docs: DataFrame, least: float = 0.25, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` of which one language holds at least the share ``least``, with all their columns.

    Rows of which the largest part is in no learned language go as well.  The
    languages are learned from the column ``lang`` of the same rows; if no row
    has one, only texts without letters go.
    """
    model = learn_languages(docs.select(F.col(text_column).cast("string").alias("text"), F.col("lang").cast("string")))
    if not model.languages:
        return docs.where(F.col(text_column).rlike(r"\p{L}"))
    keyed = with_keys(docs, id_column, text_column)
    found = label_languages(keyed, model, KEY, text_column)
    return without_rows(keyed, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least)))
