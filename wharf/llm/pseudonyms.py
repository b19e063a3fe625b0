"""Replace personal numbers, dates and addresses in texts by keyed pseudonyms of the same format.

Card numbers (Luhn), IBANs (mod 97), telephone and US social security numbers, IPv4 addresses,
e-mail addresses and calendar dates are validated first; other digits stay.  Each value is
permuted within the values of its format by a Feistel network under a secret key, so equal
values get equal pseudonyms in all documents, different ones stay different, and no value
stays as it was.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Iterator
from datetime import date
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.rows import column, with_fields
from wharf.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.wharf.pseudonym.key"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IP = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_VALUES = re.compile(
    r"(?<![\w+])(?:"
    r"(?P<iban>[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)"
    r"|(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
    r"|(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})"
    rf"|(?P<ip>{_IP})"
    r"|(?P<day>[0-9]{4}([-/.])[0-9]{2}\6[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\7[0-9]{4})"
    rf")(?![0-9A-Za-z_]|\.[0-9]|-(?!{_IP})[0-9])"
    r"|(?<![\w+])(?P<phone>\+[0-9]{1,3}[ -]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}"
    r"|\([0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}|[0-9]{3}[-.][0-9]{3}[-.][0-9]{4})(?![0-9])"
)
_LOCAL = "".join(_ALPHABETS) + "._%+-"  # characters of an e-mail address before the @
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2}")
_MARKS = re.compile("[0-9@]")  # every value holds one
_INTERNATIONAL = re.compile(r"\+[0-9]{1,3}[ -]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}")

#: Characters of an IBAN by country.
_IBAN_LENGTHS = {country: int(size) for size, countries in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST "
    "26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA "
    "30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split())
    for country in countries.split(",")}
#: Country codes of one and two digits; all others have three.
_SHORT_CODES = set("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                   "81 82 84 86 90 91 92 93 94 95 98".split())
#: The most digits after the country code, for countries that fix them; others are bounded by E.164.
_PHONE_DIGITS = {"1": 10, "7": 10, "30": 10, "31": 9, "32": 9, "33": 9, "34": 9, "41": 9, "44": 10, "45": 8, "47": 8,
                 "48": 9, "52": 10, "55": 11, "61": 9, "65": 8, "81": 10, "86": 11, "90": 10, "91": 10, "351": 9,
                 "353": 9, "420": 9, "421": 9}
_E164_DIGITS = 15


class Permutation:
    """A keyed permutation of the numbers below any size, without a number that stays put.

    Values step once around a cycle that a Feistel network lays through them.
    """

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, kind: str, size: int, number: int, value: int) -> int:
        data = f"{kind}:{size}:{number}:{value}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest())

    def _walk(self, kind: str, size: int, value: int, back: bool) -> int:
        width = math.isqrt(size - 1) + 1
        while True:  # the network permutes a square; go on until the value is in range again
            a, b = divmod(value, width)
            for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    a, b = (b - self._round(kind, size, number, a)) % width, a
                else:
                    a, b = b, (a + self._round(kind, size, number, b)) % width
            value = a * width + b
            if value < size:
                return value

    def __call__(self, kind: str, size: int, value: int) -> int:
        if size < 2:
            return value
        return self._walk(kind, size, (self._walk(kind, size, value, True) + 1) % size, False)

    def characters(self, kind: str, text: str) -> str:
        """Permute the ASCII digits and letters of ``text``, each within its alphabet."""
        places = [next((a for a in _ALPHABETS if c in a), None) for c in text]
        size, value = 1, 0
        for c, alphabet in zip(text, places):
            if alphabet:
                size, value = size * len(alphabet), value * len(alphabet) + alphabet.index(c)
        # The format is part of the kind, so that one format's values never depend on another's.
        value = self(kind + "".join(a[0] if a else c for c, a in zip(text, places)), size, value)
        out = []
        for c, alphabet in zip(reversed(text), reversed(places)):
            if alphabet:
                value, i = divmod(value, len(alphabet))
                c = alphabet[i]
            out.append(c)
        return "".join(reversed(out))


def _refill(form: str, characters: str) -> str:
    """``form`` with its digits and letters replaced in turn."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in form)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _card(value: str, permute: Permutation) -> str | None:
    digits = re.sub("[ -]", "", value)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = permute.characters("card", digits[:-1])
    return _refill(value, body + luhn_digit(body))


def _iban(value: str, permute: Permutation) -> str | None:
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if iban_check(country, account) != compact[2:4]:
        return None
    account = permute.characters("iban" + country, account)
    return _refill(value, country + iban_check(country, account) + account)


def _ssn(value: str, permute: Permutation) -> str | None:
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    number = permute("ssn", 898 * 99 * 9999, ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1)
    rest, serial = divmod(number, 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _ip(value: str, permute: Permutation) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    number = permute("ip", 1 << 32, int.from_bytes(bytes(parts)))
    return ".".join(map(str, number.to_bytes(4)))


def _day(value: str, permute: Permutation) -> str | None:
    a, b, c = map(int, re.split("[-/.]", value))
    mark, year_first = value[4 if value[4] in "-/." else 2], value[4] in "-/."
    for order in ((0, 1, 2),) if year_first else ((2, 1, 0), (2, 0, 1)):  # day first, else month first
        y, m, d = ((a, b, c)[i] for i in order)
        try:
            number = date(y, m, d).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= number <= LAST_DAY:
            new = date.fromordinal(FIRST_DAY + permute("day", LAST_DAY - FIRST_DAY + 1, number - FIRST_DAY))
            parts = [""] * 3
            for i, text in zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}")):
                parts[i] = text
            return mark.join(parts)
    return None


def _country_code(digits: str) -> str:
    """The country code at the start of an international number."""
    return next((digits[:n] for n in (1, 2) if digits[:n] in _SHORT_CODES), digits[:3])


def _phone(value: str, permute: Permutation) -> str | None:
    """The pseudonym depends on country code and number alone, not on how they are written.

    Numbers without a country code have the form of those of +1.  The code stays, and so does
    a zero in brackets, which is dialled only within the country.
    """
    code, at = "1", 0
    if value[0] == "+":
        code = _country_code(re.sub("[^0-9]", "", value[:8]))
        at = re.match("[^0-9]*".join(["[+]", *code]) + r"(?:[ -]?\(0\))?", value).end()
    number = re.sub("[^0-9]", "", value[at:])
    return value[:at] + _refill(value[at:], permute.characters("phone" + code, number)) if number else None


_KINDS = {"card": _card, "iban": _iban, "ssn": _ssn, "ip": _ip, "day": _day, "phone": _phone,
          "email": lambda value, permute: permute.characters("email", value)}


def _too_long(phone: str) -> bool:
    """Whether an international phone number has more digits than its country gives out."""
    digits = re.sub("[^0-9]", "", phone)
    code = _country_code(digits)
    # A zero dialled only within the country may be written as well.
    return len(digits[len(code):].removeprefix("0")) > _PHONE_DIGITS.get(code, _E164_DIGITS)


def _readings(kind: str, found: str) -> list[str]:
    """What ``found`` may stand for: itself or, if groups of something else follow, its beginnings.

    The likeliest comes first: IBANs of their country's length, the longest possible phone number.
    """
    if kind == "iban":
        cuts = [found[:m.start()] for m in re.finditer(" |$", found)]
        sizes = {cut: len(cut.replace(" ", "")) for cut in cuts}
        return sorted((c for c in cuts if sizes[c] >= min(_IBAN_LENGTHS.values()) or c == found),
                      key=lambda c: (sizes[c] != _IBAN_LENGTHS.get(found[:2]), -sizes[c]))
    if kind == "phone" and found[0] == "+":
        cuts = [found[:m.start()] for m in re.finditer("[ .-]|$", found)]
        return sorted(filter(_INTERNATIONAL.fullmatch, cuts),
                      key=lambda c: (long := _too_long(c), len(c) if long else -len(c)))
    return [found]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of what stands before the @ of each e-mail address."""
    at = 0
    for domain in _DOMAIN.finditer(text):
        end = domain.start()
        part = text[at:end]
        if part[-1:].isalnum() and part[-1:].isascii():
            yield at + len(part.rstrip(_LOCAL)), end
        at = end + 1


class Pseudonymizer:
    """Replaces the personal values of texts under one key."""

    def __init__(self, key: bytes):
        permute = Permutation(hashlib.blake2b(key, digest_size=32).digest())
        self.replace = lru_cache(100_000)(lambda kind, value: _KINDS[kind](value, permute))

    def _read(self, text: str, match: re.Match) -> tuple[str, str] | None:
        """The valid value at the start of ``match`` and its pseudonym."""
        kind, found = match.lastgroup, match[0]
        if kind == "phone":  # ends where a value of another kind begins
            for blank in re.finditer(" ", found):
                other = _VALUES.match(text, match.start() + blank.end(), match.endpos)
                if other and other.lastgroup != "phone" and self._read(text, other):
                    found = found[:blank.start()]
                    break
        pairs = ((value, self.replace(kind, value)) for value in _readings(kind, found))
        return next((pair for pair in pairs if pair[1] is not None), None)

    def _numbers(self, text: str, at: int, end: int) -> Iterator[tuple[str, int, str, str]]:
        """Kind, start, value and pseudonym of the values other than e-mail addresses in a part of ``text``."""
        while match := _VALUES.search(text, at, end):
            at = match.start() + 1  # what fails a check may still hold a value further on
            if read := self._read(text, match):
                yield match.lastgroup, match.start(), *read
                at = match.start() + len(read[0])

    def _values(self, text: str) -> Iterator[tuple[str, int, str, str]]:
        at = 0
        for start, end in _emails(text):
            yield from self._numbers(text, at, start)
            yield "email", start, text[start:end], self.replace("email", text[start:end])
            at = end
        yield from self._numbers(text, at, len(text))

    def __call__(self, text: str) -> tuple[str, list[dict]]:
        """The new text, and kind, start and end of each pseudonym in it."""
        if not _MARKS.search(text):
            return text, []
        out, spans, at, size = [], [], 0, 0
        for kind, start, value, new in self._values(text):
            out += [text[at:start], new]
            size += start - at + len(new)
            spans.append({"kind": kind, "start": size - len(new), "end": size})
            at = start + len(value)
        return "".join([*out, text[at:]]), spans


def pseudonymize(docs: DataFrame, key: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``pseudonyms``: kind, start, end of each.

    Positions count code points of the new text, the end exclusive.  ``key`` is by default the
    session's ``spark.wharf.pseudonym.key``; without one a random key is drawn, which links
    values within this result only.  NULL and empty texts stay as they are, without pseudonyms.
    Column ``pseudonyms`` replaces one of that name; all other columns stay.
    """
    key = key or docs.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)

    def replace(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pseudonymizer = Pseudonymizer(key.encode())
        for batch in texts:
            rows = [(None, []) if t is None else pseudonymizer(t) for t in batch.to_pylist()]
            yield pa.array([{"text": t, "pseudonyms": p} for t, p in rows], pa.struct([
                ("text", pa.string()),
                ("pseudonyms", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]))

    result = F.arrow_udf(
        replace, "text string, pseudonyms array<struct<kind:string,start:bigint,end:bigint>>")(column(text))
    order = [c for c in docs.columns if c.lower() != "pseudonyms"]
    renamed = F.struct(result["text"].alias(text), result["pseudonyms"].alias("pseudonyms"))
    return with_fields(docs, renamed, [text, "pseudonyms"]).select(*map(column, order), "pseudonyms")


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal values."""
    return pseudonymize(read_table(spark, source_dir, "documents")).select("doc_id", "text", "pseudonyms")
