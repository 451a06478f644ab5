"""Pseudonyms for personal numbers and dates that keep their format.

Every value found is validated (check digits, ranges), read as a number within
the set of valid values of its format, and replaced by a keyed permutation of
that number.  The permutation depends on the key and the kind only, so equal
values get equal pseudonyms in all documents, different values different ones,
and whoever holds the key can reverse them.  Separators, lengths and check
digits stay valid.

Kinds: payment cards (13 to 19 digits, Luhn), IBANs (mod 97), phone numbers with
a country code, US social security numbers, IPv4 addresses, calendar dates from
1900 to 2099, and the letters and digits before the @ of an e-mail address.
Dates of the form 03/04/2024 are read day first, and month first only if there is no such
day; the pseudonym of a month-first date can therefore read as another day.

A null text stays null; text without such values stays as it is.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import secrets
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.wordhash import slices

ROUNDS = 8
FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY

E_MAIL = re.compile(r"(?<![\w.+-])([\w.+-]{1,64})(?=@[\w-]+(?:\.[\w-]+)+)")
NUMBERS = re.compile(r"""(?x)
    (?<![\w.]) (?:
      (?P<iban>[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)
    | (?P<phone>\+1[\x20.-]?(?:\(\d{3}\)|\d{3})[\x20.-]?\d{3}[\x20.-]?\d{4}|\+\d{8,15}|\+\d{1,3}[\x20.-]?(?:\(\d{1,4}\)[\x20.-]?)?\d{2,4}(?:[\x20.-]?\d{2,4}){1,4})
    | (?P<date>\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}[./]\d{2}[./]\d{4})
    | (?P<ssn>\d{3}-\d{2}-\d{4})
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
    | (?P<card>\d(?:[\x20-]?\d){12,18})
    ) (?!(?!T\d{2}:\d{2})\w|[.-]\d)""")
# Country codes of telephone numbers: of one or two digits as listed, all others of three.
COUNTRY_CODE = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d)")
# Kinds whose pattern can take in what follows a value, with the fewest letters and digits of a value.
OPEN_ENDED = {"card": 13, "iban": 15}


def permute(value: int, size: int, key: str) -> int:
    """Keyed permutation of 0 .. size - 1: a Feistel network, repeated until it lands inside."""
    if size < 2:
        return value
    a = math.isqrt(size - 1) + 1
    b = -(-size // a)
    secret = hashlib.blake2b(key.encode()).digest()  # a key of any length counts in full
    while True:
        left, right = value % a, value // a
        for step in range(ROUNDS):
            seed = hashlib.blake2b(f"{step}:{right if step % 2 == 0 else left}".encode(), key=secret, digest_size=16)
            if step % 2 == 0:
                left = (left + int.from_bytes(seed.digest())) % a
            else:
                right = (right + int.from_bytes(seed.digest())) % b
        value = left + right * a
        if value < size:
            return value


def _refill(text: str, symbols: str) -> str:
    """Put symbols in the places of the letters and digits of text."""
    left = iter(symbols)
    return "".join(next(left) if c.isalnum() else c for c in text)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isalnum())


def luhn(digits: str) -> int:
    """Luhn sum; 0 for a number with a right check digit."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _card(text: str, key: str) -> str | None:
    digits = _digits(text)
    if luhn(digits):
        return None
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), f"card{len(digits)}{key}")).zfill(len(digits) - 1)
    return _refill(text, body + str(-luhn(body + "0") % 10))


def _within(kind: str, text: str, key: str) -> tuple[int, str] | None:
    """Length and pseudonym of the longest value of a kind that starts the text and ends at a separator."""
    for end in reversed([m.start() for m in re.finditer("[ -]", text)]):
        if len(_digits(text[:end])) < OPEN_ENDED[kind]:
            return None
        if new := REPLACE[kind](text[:end], key):
            return end, new
    return None


def _iban_rest(symbols: str) -> int:
    return int("".join(str(int(c, 36)) for c in symbols[4:] + symbols[:4])) % 97


def _mixed(symbols: str, key: str) -> str:
    """Permute a string of digits and ASCII letters among those of the same pattern; other characters stay."""
    sizes = [10 if c.isdigit() and c.isascii() else 26 if c.isascii() and c.isalpha() else 1 for c in symbols]
    value = 0
    for c, size in zip(symbols, sizes):
        value = value * size + (int(c) if size == 10 else (ord(c) | 32) - 97 if size == 26 else 0)
    value, out = permute(value, math.prod(sizes), f"{sizes}{key}"), []
    for c, size in zip(reversed(symbols), reversed(sizes)):
        value, at = divmod(value, size)
        out.append(str(at) if size == 10 else chr(at + (65 if c.isupper() else 97)) if size == 26 else c)
    return "".join(reversed(out))


def _iban(text: str, key: str) -> str | None:
    symbols = _digits(text)
    if _iban_rest(symbols) != 1:
        return None
    country, account = symbols[:2], _mixed(symbols[4:], f"iban{symbols[:2]}{key}")
    return _refill(text, f"{country}{98 - _iban_rest(country + '00' + account):02d}{account}")


def _phone(text: str, key: str) -> str | None:
    head = COUNTRY_CODE.match(text).group()
    digits = _digits(text[len(head):])
    if not 7 <= len(digits) <= 14:
        return None
    return head + _refill(text[len(head):], str(permute(int(digits), 10 ** len(digits), f"phone{head}{len(digits)}{key}")).zfill(len(digits)))


def _date(text: str, key: str) -> str | None:
    if text[4] in "-/":
        forms = [f"%Y{text[4]}%m{text[7]}%d"]
    else:
        forms = [f"%{a}{text[2]}%{b}{text[5]}%Y" for a, b in ("dm", "md")]
    for form in forms:
        try:
            day = dt.datetime.strptime(text, form).date().toordinal() - FIRST_DAY
        except ValueError:
            continue
        return dt.date.fromordinal(permute(day, DAYS, f"date{key}") + FIRST_DAY).strftime(form) if 0 <= day < DAYS else None
    return None


def _ssn(text: str, key: str) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    areas = [a for a in range(1, 900) if a != 666]
    rest, serial = divmod(permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, f"ssn{key}"), 9999)
    return f"{areas[rest // 99]:03d}-{rest % 99 + 1:02d}-{serial + 1:04d}"


def _ip(text: str, key: str) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, f"ip{key}").to_bytes(4)))


REPLACE: dict[str, Callable[[str, str], str | None]] = {
    "iban": _iban, "phone": _phone, "date": _date, "ssn": _ssn, "ip": _ip, "card": _card}


def pseudonymise(text: str, key: str) -> tuple[str, int]:
    """The text with pseudonyms in place of valid personal values, and how many were replaced."""
    count = 0

    def numbers(text: str) -> str:
        nonlocal count
        out, done, at, within = [], 0, 0, 0
        while match := NUMBERS.search(text, at):
            kind, start, at = match.lastgroup, match.start(), match.end()
            new = None
            if kind in OPEN_ENDED or start >= within or text[start - 1] != "-":  # a part of a hyphenated number is no other value
                new = REPLACE[kind](match.group(), key)
            if new is None and kind in OPEN_ENDED and (shorter := _within(kind, match.group(), key)):
                at, new = start + shorter[0], shorter[1]
            if new is not None:
                out += text[done:start], new
                done, count = at, count + 1
            elif kind in OPEN_ENDED or start < within:  # a value may start at the next separator
                within = max(within, at)
                at = start + re.match(r"\w+", match.group()).end() if match.group()[0] != "+" else at
        return "".join(out) + text[done:]

    def address(match: re.Match) -> str:
        nonlocal count
        count += 1
        return _mixed(match.group(1), f"mail{key}")

    if re.search("[0-9]", text):
        text = numbers(text)
    if "@" in text:
        text = E_MAIL.sub(address, text)
    return text, count


def replace_personal_values(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymised texts: doc_id, text and n_replaced, one row per row of ``docs``."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = [(None, 0) if t is None else pseudonymise(t, key) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                     pa.array([f[1] for f in found], pa.int64())], names=["doc_id", "text", "n_replaced"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, n_replaced long")


def document_pseudonyms(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms.

    Without a key a random one is drawn for this result and kept nowhere, so that nobody can reverse it.
    """
    return replace_personal_values(spark.read.parquet(f"{path}/documents.parquet"), key or secrets.token_hex(32))
