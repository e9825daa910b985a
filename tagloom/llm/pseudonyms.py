"""Personal data replaced by pseudonyms of the same format: a keyed permutation of all values that the format allows."""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from bisect import bisect_left
from calendar import monthrange
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tagloom.llm.common import documents

ROUNDS = 8
CACHED_VALUES = 200_000
KEY_SETTING = "spark.tagloom.pseudonym.key"
FIRST_DAY, DAYS = date(1900, 1, 1), 73_414  # to the end of 2100

#: Days after the twelfth, as a date that can only be read day first has one.
LATE_DAYS = [k for k in range(DAYS) if (FIRST_DAY + timedelta(k)).day > 12]
#: Countries by the length of their bank account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})\d\d(?:[ ]?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())

VALUES = re.compile(r"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<secret>(?<=[\"'=:\s])(?<![0-9A-Fa-f])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Fa-f]))
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<date>(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![./-]?\d))
  | (?P<phone>\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)
        |\+(?!1\D)\d{1,3}[ ]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,5}){1,4}(?!\d|\.\d)
        |(?<![\w+./-])(?:1[ .-])?(?:\([2-9]\d\d\)[ ]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?![.-]?\d)
        |(?<![\w+./-])(?:0[1-9](?:[ .]\d\d){4}|(?:\(0[1-9]\d{1,3}\)[ ]?|0[1-9]\d{1,3}[ /-])\d{3,8}(?:[ -]\d{3,5})?)(?![.-]?\d))
  | (?P<iban>(?<![A-Za-z0-9])(?=[A-Z]{2}\d\d)(?:""" + IBAN + r""")(?![A-Za-z0-9]))
  | (?P<social>(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-]))
  | (?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d))
""", re.VERBOSE)
NAMED = re.compile(r"(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key)[\"']?\s*[=:]\s*[\"']?$", re.IGNORECASE)


class Permutation:
    """A keyed permutation of 0 .. size-1 without a fixed point: encrypt, go on by one, decrypt.

    The cipher is a Feistel network on the smallest square that holds ``size`` values, walked until it is back in range.
    """

    def __init__(self, key: bytes, size: int):
        self.key, self.size, self.half = key, size, math.isqrt(size - 1) + 1

    def mix(self, k: int, value: int) -> int:
        data = k.to_bytes(1, "big") + value.to_bytes(value.bit_length() // 8 + 1, "big")
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=64).digest(), "big") % self.half

    def encrypted(self, value: int) -> int:
        while True:
            a, b = divmod(value, self.half)
            for k in range(ROUNDS):
                a, b = b, (a + self.mix(k, b)) % self.half
            value = a * self.half + b
            if value < self.size:
                return value

    def decrypted(self, value: int) -> int:
        while True:
            a, b = divmod(value, self.half)
            for k in reversed(range(ROUNDS)):
                a, b = (b - self.mix(k, a)) % self.half, a
            value = a * self.half + b
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        return value if self.size < 2 else self.decrypted((self.encrypted(value) + 1) % self.size)


def luhn_digit(payload: str) -> str:
    """The check digit that makes ``payload`` and it a valid card number."""
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(payload)))
    return str(-total % 10)


def iban_check(country: str, own: str) -> str:
    """The two check digits of a bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{own}{country}00')) % 97:02}"


def refilled(value: str, characters: str) -> str:
    """``value`` with its letters and digits exchanged for ``characters``, one by one."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in value)


class Pseudonyms:
    """Finds validated personal values in a text and replaces each by its pseudonym, which equal values share."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self.known: dict[tuple[str, str], str] = {}

    def permuted(self, kind: str, value: int, size: int) -> int:
        own = hashlib.blake2b(f"{kind}:{size}".encode(), key=self.key, digest_size=32).digest()
        return Permutation(own, size)(value)

    def characters(self, kind: str, text: str, hexadecimal: bool = False) -> str:
        """``text`` with its letters and digits exchanged for others of their class; all else stays."""
        hexes = "0123456789abcdef" if text == text.lower() else "0123456789ABCDEF"
        classes = ([hexes] if hexadecimal else []) + ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
        alphabets = [next((a for a in classes if c in a), c) for c in text]
        number = 0
        for c, a in zip(text, alphabets):
            number = number * len(a) + a.index(c)
        number = self.permuted(f"{kind}:{''.join(a[0] for a in alphabets)}", number, math.prod(map(len, alphabets)))
        found = []
        for a in reversed(alphabets):
            number, k = divmod(number, len(a))
            found.append(a[k])
        return "".join(reversed(found))

    def email(self, value: str) -> str:
        name, _, host = value.partition("@")
        return f"{self.characters('email', name)}@{host}"

    def secret(self, value: str) -> str:
        return self.characters("secret", value, hexadecimal=True)

    def phone(self, value: str) -> str | None:
        if value[0] == "+":
            kept = re.match(r"\+\d{1,3}(?=\D)|\+\d", value).group()
            return kept + self.characters("phone", value[len(kept):])
        digits = re.sub(r"\D", "", value)
        if digits[0] == "0":
            kept = re.match(r"\(?0\d", value).group()
            return kept + self.characters("phone", value[len(kept):]) if 9 <= len(digits) <= 12 else None
        # area and exchange start with 2 to 9
        area, exchange, line = int(digits[-10:-7]) - 200, int(digits[-7:-4]) - 200, int(digits[-4:])
        number, line = divmod(self.permuted("phone", (area * 800 + exchange) * 10_000 + line, 800 * 800 * 10_000), 10_000)
        return refilled(value, f"{digits[:-10]}{number // 800 + 200}{number % 800 + 200}{line:04}")

    def iban(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        country, own = plain[:2], plain[4:]
        if iban_check(country, own) != plain[2:4]:
            return None
        own = self.characters(f"iban:{country}", own)
        return refilled(value, country + iban_check(country, own) + own)

    def ip(self, value: str) -> str | None:
        octets = [int(x) for x in value.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, self.permuted("ip", int.from_bytes(bytes(octets), "big"), 1 << 32).to_bytes(4, "big")))

    def social(self, value: str) -> str:
        area, group, serial = map(int, value.split("-"))
        areas = [a for a in range(1, 900) if a != 666]
        number = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
        number, serial = divmod(self.permuted("social", number, len(areas) * 99 * 9999), 9999)
        area, group = divmod(number, 99)
        return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"

    def card(self, value: str) -> str | None:
        digits = re.sub(r"\D", "", value)
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        payload = str(self.permuted("card", int(digits[:-1]), 10 ** (len(digits) - 1))).zfill(len(digits) - 1)
        return refilled(value, payload + luhn_digit(payload))

    def date(self, value: str) -> str | None:
        mark = re.search(r"\D", value).group()
        parts = [int(x) for x in value.split(mark)]
        order = {"-": (0, 1, 2), ".": (2, 1, 0), "/": (2, 0, 1)}[mark]
        day_first = mark == "/" and parts[0] > 12
        year, month, day = (parts[k] for k in ((2, 1, 0) if day_first else order))
        if not (1900 <= year <= 2100 and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]):
            return None
        if day_first:  # the pseudonym can't be read month first either
            k = bisect_left(LATE_DAYS, (date(year, month, day) - FIRST_DAY).days)
            return (FIRST_DAY + timedelta(LATE_DAYS[self.permuted("late date", k, len(LATE_DAYS))])).strftime("%d/%m/%Y")
        new = FIRST_DAY + timedelta(self.permuted("date", (date(year, month, day) - FIRST_DAY).days, DAYS))
        return new.strftime({"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}[mark])

    def replace(self, text: str | None) -> tuple[str | None, list[str]]:
        """The text with pseudonyms, and the kinds of what was replaced."""
        if not text:
            return text, []
        kinds: list[str] = []

        def new(m: re.Match) -> str:
            kind, value = m.lastgroup, m.group()
            if kind == "secret" and not NAMED.search(text, max(0, m.start() - 40), m.start()):
                return value
            found = self.known.get((kind, value))
            if found is None:
                if len(self.known) >= CACHED_VALUES:
                    self.known.clear()
                make: Callable[[str], str | None] = getattr(self, kind)
                found = self.known[kind, value] = make(value) or value
            if found != value:
                kinds.append(kind)
            return found

        return VALUES.sub(new, text), kinds


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and all other columns as they were; rows keep their number and order.

    Replaced are e-mail addresses (the name before the @), phone numbers with a country code, an area code or a leading 0,
    IPv4 addresses, card and bank account numbers (IBAN) with right check digits, social security numbers, calendar dates from 1900 to 2100, and hexadecimal
    secrets behind a name such as token. Numbers that fail their validation stay. A pseudonym is valid in the same
    format, never equals its value, and with the same ``key`` is the same in every document and run. A null or empty
    text stays as it is.
    """
    names = docs.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonyms(key)
        for batch in batches:
            k = names.index("text")
            texts = pa.array([own.replace(t)[0] for t in batch.column(k).to_pylist()], batch.schema.field(k).type)
            yield pa.RecordBatch.from_arrays([texts if j == k else c for j, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(replace, docs.schema)


def replaced_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` as from ``pseudonymize``, with how many values were replaced in each row (``n_values``), and their ``kinds``; columns of those names are replaced."""
    docs = docs.drop("n_values", "kinds")
    names = docs.columns
    schema = StructType([*docs.schema.fields, StructField("n_values", LongType()), StructField("kinds", ArrayType(StringType()))])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pseudonyms(key)
        for batch in batches:
            found = [own.replace(t) for t in batch["text"].to_pylist()]
            texts = pa.array([f[0] for f in found], batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays([
                *[texts if c == "text" else batch[c] for c in names], pa.array([len(f[1]) for f in found], pa.int64()),
                pa.array([sorted(set(f[1])) for f in found], pa.list_(pa.string()))], [*names, "n_values", "kinds"])

    return docs.mapInArrow(replace, schema)


def session_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.tagloom.pseudonym.key``; a random one, kept for the rest of the session, if there is none.

    Who has the key can turn pseudonyms back. Set it to link documents of several runs, and keep it apart from them.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymize_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return replaced_documents(documents(spark, root), session_key(spark))
