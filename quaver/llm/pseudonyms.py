"""Personal data in texts, replaced by pseudonyms of the same format.

Card and bank numbers, telephone and social security numbers, network addresses,
e-mail names and dates are found by pattern and validated.  A keyed Feistel
network then permutes each value within the valid values of its format, and check
digits are computed anew.  Equal values get equal pseudonyms in all documents,
however they are punctuated, and whoever holds the key can turn them back.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaver.llm.words import slices

#: Session setting that holds the key; Spark hides settings of this name in its logs.
KEY_SETTING = "spark.quaver.pseudonym.secret"
ROUNDS = 10
_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
_SPANS = "array<struct<kind:string,first:int,end:int>>"


class Permutation:
    """A keyed permutation of 0 .. size - 1 for any size, or its inverse."""

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        self.key = blake2b(key).digest()
        self.rounds = range(ROUNDS)[::-1] if inverse else range(ROUNDS)
        self.sign = -1 if inverse else 1

    def _once(self, kind: str, value: int, size: int) -> int:
        rows = isqrt(size - 1) + 1
        columns = -(-size // rows)
        left, right = divmod(value, columns)
        for i in self.rounds:
            other = left if i % 2 else right
            drawn = self.sign * int.from_bytes(blake2b(f"{kind} {size} {i} {other}".encode(), key=self.key).digest())
            if i % 2:
                right = (right + drawn) % columns
            else:
                left = (left + drawn) % rows
        return left * columns + right

    def __call__(self, kind: str, value: int, size: int, valid: Callable[[int], bool] = lambda _: True) -> int:
        """Permute the valid values among themselves, by stepping over all others."""
        value = self._once(kind, value, size)
        while value >= size or not valid(value):
            value = self._once(kind, value, size)
        return value


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill(form: str, symbols: str) -> str:
    """The form with its letters and digits replaced, in order."""
    left = iter(symbols)
    return re.sub("[0-9A-Za-z]", lambda _: next(left), form)


def _permute_symbols(kind: str, text: str, permute: Permutation) -> str:
    """Letters become letters of the same case and digits digits; everything else stays."""
    symbols = re.sub("[^0-9A-Za-z]", "", text)
    value, size = 0, 1
    for s in symbols:
        base, zero = (10, "0") if s.isdigit() else (26, "a")
        value, size = value * base + ord(s.lower()) - ord(zero), size * base
    value, new = permute(kind, value, size), []
    for s in reversed(symbols):
        value, at = divmod(value, 10 if s.isdigit() else 26)
        new.append(str(at) if s.isdigit() else chr(at + ord("A" if s.isupper() else "a")))
    return _fill(text, "".join(reversed(new)))


def _luhn(digits: str) -> int:
    """Sum that is a multiple of ten for valid card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def _card(text: str, permute: Permutation) -> str | None:
    """The first digit, which names the network, stays."""
    digits = _digits(text)
    if _luhn(digits) % 10:
        return None
    inner = len(digits) - 2
    body = digits[0] + f"{permute('card', int(digits[1:-1]), 10**inner):0{inner}d}"
    return _fill(text, body + str(-_luhn(body + "0") % 10))


def _iban(text: str, permute: Permutation) -> str | None:
    """The country stays.  Capitals after the number may look like more groups of it."""
    def remainder(symbols: str) -> int:
        return int("".join(str(int(s, 36)) for s in symbols[4:] + symbols[:4])) % 97

    groups = text.split(" ")
    for n in range(len(groups), 0, -1):
        number = " ".join(groups[:n])
        symbols = number.replace(" ", "")
        if len(symbols) >= 15 and remainder(symbols) == 1:
            body = _permute_symbols("iban", symbols[4:], permute)
            check = 98 - remainder(symbols[:2] + "00" + body)
            return " ".join([_fill(number, f"{symbols[:2]}{check:02d}{body}"), *groups[n:]])
    return None


def _phone(text: str, permute: Permutation) -> str | None:
    """The country code stays; numbers without one are North American."""
    digits = _digits(text)
    code = _CALLING_CODE.match(digits)[0] if text.startswith("+") else digits[:-10]
    number = digits[len(code) :]
    size = 10 ** len(number)
    if code not in ("", "1"):
        return _fill(text, code + f"{permute('phone ' + code, int(number), size):0{len(number)}d}")

    def valid(n: int) -> bool:
        return n >= 2 * 10**9 and n // 10**6 % 10 >= 2

    if len(number) != 10 or not valid(int(number)):
        return None
    return _fill(text, code + str(permute("phone 1", int(number), size, valid)))


def _social(text: str, permute: Permutation) -> str | None:
    def valid(n: int) -> bool:
        return 0 < n // 10**6 < 900 and n // 10**6 != 666 and n // 10**4 % 100 > 0 and n % 10**4 > 0

    number = int(_digits(text))
    return _fill(text, f"{permute('social', number, 10**9, valid):09d}") if valid(number) else None


def _address(text: str, permute: Permutation) -> str:
    value = permute("address", int.from_bytes(bytes(map(int, text.split(".")))), 1 << 32)
    return ".".join(map(str, value.to_bytes(4)))


def _email(text: str, permute: Permutation) -> str:
    """The name before the @ changes, the domain stays."""
    name, domain = text.split("@")
    new = _permute_symbols("email", name.lower(), permute)
    return "".join(n.upper() if o.isupper() else n for n, o in zip(new, name, strict=True)) + "@" + domain


def _date(text: str, permute: Permutation) -> str | None:
    """Years 1900 to 2099; the day comes before the month unless only the other order is a date.

    Days up to 12 stay among themselves, so pseudonyms are read in the same order.
    """
    parts = re.split("([^0-9])", text)
    orders = [(0, 2, 4)] if len(parts[0]) == 4 else [(4, 2, 0), (4, 0, 2)]
    for order in orders:
        try:
            old = dt.date(*(int(parts[i]) for i in order))
        except ValueError:
            continue
        if not _FIRST_DAY <= old.toordinal() <= _LAST_DAY:
            return None
        late = old.day > 12
        moved = permute("date", old.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, lambda n: (dt.date.fromordinal(n + _FIRST_DAY).day > 12) == late)
        new = dt.date.fromordinal(moved + _FIRST_DAY)
        for i, value in zip(order, (new.year, new.month, new.day), strict=True):
            parts[i] = f"{value:0{len(parts[i])}d}"
        return "".join(parts)
    return None


#: International calling codes; all that are not listed have three digits.
_CALLING_CODE = re.compile("1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Form of each kind and what replaces it (nothing if the value is not valid).
KINDS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "email": (r"[0-9A-Za-z][0-9A-Za-z._%+-]{0,63}@[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)+", _email),
    "iban": (r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)(?![0-9A-Za-z])", _iban),
    "date": (r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}(?P<dot>[./-])[0-9]{1,2}(?P=dot)[0-9]{4})(?![0-9])", _date),
    "address": (rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9A-Za-z])", _address),
    "social": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])", _social),
    "card": (r"[2-6](?:[0-9]{12,18}|[0-9]{3}(?P<gap>[ -])[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{1,7}|[0-9]{3}(?P<wide>[ -])[0-9]{6}(?P=wide)[0-9]{5})(?![0-9A-Za-z])", _card),
    "phone": (r"(?:\+[1-9](?:[ ()./-]{0,2}[0-9]){7,14}|(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9A-Za-z])", _phone),
}

_ANY = re.compile(r"(?<![0-9A-Za-z])(?<![0-9]\.)(?:" + "|".join(f"(?P<{kind}>{form})" for kind, (form, _) in KINDS.items()) + ")")


def replace_values(text: str, permute: Permutation) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and kind, start and end (exclusive) of what they replaced, in characters."""
    spans = []

    def swap(found: re.Match) -> str:
        new = KINDS[found.lastgroup][1](found[0], permute)
        if new is None:
            return found[0]
        spans.append({"kind": found.lastgroup, "first": found.start(), "end": found.end()})
        return new

    return _ANY.sub(swap, text), spans


def pseudonymous(text: Column, key: str, inverse: bool = False) -> Column:
    """A struct of ``text`` with pseudonyms and ``spans``, the places of the original values.

    Null stays null, without spans.  With ``inverse`` the pseudonyms made with
    the same key are turned back; days and months of one digit may come back with two.
    """
    permute = Permutation(key.encode(), inverse)
    kind = pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf(f"text string, spans {_SPANS}")
    def replaced(texts: pa.Array) -> pa.Array:
        parts = []
        for start, end in slices(texts):
            rows = [(None, []) if t is None else replace_values(t, permute) for t in texts[start:end].to_pylist()]
            parts.append(pa.array([{"text": t, "spans": s} for t, s in rows], kind))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return replaced(text.cast("string"))


def with_pseudonyms(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with pseudonyms in the text column."""
    return docs.withColumn(text_column, pseudonymous(F.col(text_column), key)["text"])


def document_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms, their number, and the places of the original values.

    The key comes from the setting ``spark.quaver.pseudonym.secret``.  Without it a
    fresh one is drawn, so pseudonyms agree within the result but not between runs.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    found = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", pseudonymous(F.col("text"), key).alias("found"))
    spans = F.transform("found.spans", lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"]))
    return found.select("doc_id", "found.text", F.size("found.spans").cast("long").alias("n_replaced"), F.array_join(spans, ",").alias("spans"))
