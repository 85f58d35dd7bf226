"""Personal data: patterns propose spans, checksums confirm them, context adjusts their score.

Mail and network addresses, payment cards (Luhn) and phone numbers are always
reported once their own check holds.  Bank accounts (IBAN, remainder 1 modulo
97) need their checksum, and US social security numbers a score that only a
nearby word such as "ssn" lifts over the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.spans import Span, spans_column

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
THRESHOLD = 0.6
CONTEXT_CHARS = 48

# Words that make a kind likelier when they stand shortly before or after a span.
CONTEXT = {
    "email": {"email", "mail", "e-mail", "contact", "write"},
    "ip": {"ip", "address", "host", "server", "client"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "payment"},
    "phone": {"phone", "tel", "call", "mobile", "fax"},
    "iban": {"iban", "account", "bank", "transfer"},
    "ssn": {"ssn", "social", "security", "taxpayer"},
}
# How sure the format and its check alone make each kind.
PRIOR = {"email": 0.8, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_NUMBERS = re.compile(r"[0-9][0-9. -]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_SSN = re.compile(r"(?<![0-9-])([0-9]{3})-([0-9]{2})-([0-9]{4})(?![0-9-])")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The countries of bank account numbers by their length.
_IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "CV GW LY MZ PT ST AO", 26: "IR IS TR DZ",
    27: "BI CF CG CM DJ FR GA GF GP GQ GR IT KM MC MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = re.compile(
    r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?=((?:"
    + "|".join(
        f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, codes in _IBAN_SIZES.items()
    )
    + r"))(?![0-9]))"
)
_WORD = re.compile(r"[a-z-]+")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose own check holds, in no particular order."""
    for start, end in _emails(text):
        yield "email", start, end
    for run in _NUMBERS.finditer(text):
        for m in _IP.finditer(text, *run.span()):
            if all(map(_octet, m.group().split("."))):
                yield "ip", *m.span()
        for m in _CARD.finditer(text, *run.span()):
            digits = _digits(m.group())
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
        for m in _SSN.finditer(text, *run.span()):
            if m[1] not in ("000", "666") and m[1] < "900" and m[2] != "00" and m[3] != "0000":
                yield "ssn", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            yield "phone", *m.span()
    done = 0
    for m in _IBAN.finditer(text):
        if m.start() >= done and mod97(m[1].replace(" ", "")):
            done = m.end(1)
            yield "iban", *m.span(1)


def find_personal_data(text: str) -> list[Span]:
    """Every span of personal data in a text, by kind as listed in ``KINDS``, then start."""
    spans = []
    for kind, start, end in _candidates(text):
        around = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
        near = {word for part in around for word in _WORD.findall(part.lower())}
        score = PRIOR[kind] + (0.2 if near & CONTEXT[kind] else 0.0)
        if kind in BASE_KINDS or score >= THRESHOLD:
            spans.append((kind, start, end, round(score, 3)))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def with_personal_data(df: DataFrame, text: str = "text", output: str = "spans") -> DataFrame:
    """Add the spans of personal data in each whole text.

    Null and empty texts have no spans.  Repeated rows each keep theirs.  A
    column already named ``output`` is replaced.
    """
    return df.withColumn(output, spans_column(find_personal_data, F.col(text)))


def mask_text(text: str) -> str:
    """The text with each span replaced by its kind, such as ``<EMAIL>``; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(find_personal_data(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in each text by its kind; null texts stay null, other columns stay as they are."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda x: mask_text(x) if x else x)

    return df.withColumn(text, masked(F.col(text)))
