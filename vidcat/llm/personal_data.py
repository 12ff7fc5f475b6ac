"""Personal data in texts.

Regular expressions propose spans, checks of their digits confirm them (Luhn
for cards, mod 97 for bank accounts) and words nearby raise their score.
E-mail addresses, IP addresses, cards and international phone numbers need no
such word; social security and local phone numbers count only beside one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds that their pattern and digits alone decide, and those that a score decides.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
SCORED_KINDS = ("iban", "ssn", "local_phone")
KINDS = CERTAIN_KINDS + SCORED_KINDS

BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "local_phone": 0.3}
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "email": {"email", "e-mail", "mail", "contact", "correo", "courriel"},
    "ip": {"ip", "address", "server", "host", "login"},
    "card": {"card", "credit", "debit", "visa", "mastercard", "tarjeta", "carte", "karte"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "telefono", "téléphone", "teléfono", "handy"},
    "iban": {"iban", "account", "bank", "transfer", "konto", "cuenta", "compte"},
    "ssn": {"ssn", "social", "security"},
}
CONTEXT_WORDS["local_phone"] = CONTEXT_WORDS["phone"]

SPAN_TYPE = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()).add("score", T.DoubleType()))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_WORD = re.compile(r"[\w-]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its Luhn check digit."""
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an international bank account number has the check digits that it should."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each `@` outwards: a run of letters without one costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _certain(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span()


def _scored(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _IBAN.finditer(text):
        account = m[0].replace(" ", "").replace("-", "")
        if passes_mod_97(account):
            yield "iban", *m.span()
    for kind, pattern in (("ssn", _SSN), ("local_phone", _LOCAL_PHONE)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def _score(text: str, kind: str, start: int, end: int) -> float:
    nearby = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    known = not CONTEXT_WORDS[kind].isdisjoint(_WORD.findall(nearby.lower()))
    return min(1.0, round(BASE_SCORES[kind] + CONTEXT_SCORE * known, 2))


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in a text, by start and then by kind as listed."""
    found = [(*span, _score(text, *span)) for span in _certain(text)]
    for span in _scored(text):
        score = _score(text, *span)
        if score >= LEAST_SCORE and all(end <= span[1] or span[2] <= start for _, start, end, _ in found):
            found.append((*span, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(SPAN_TYPE)
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in personal_spans(t or "")])


def find_personal_data(docs: DataFrame, text_column: str = "text", name: str = "personal_data") -> DataFrame:
    """`docs` with one more column: the personal data in each whole text.

    `name` holds an array of (kind, start, end, score), by start and then by
    kind as in KINDS.  Positions count characters, the end is exclusive.  A
    null or empty text has none.  Every row is judged on its own, so repeated
    rows and ids change nothing; a column called `name` is replaced.  Time
    grows with a text's length alone, however long its words or digits are.
    """
    return docs.withColumn(name, _spans(F.col(text_column)))


def span_text(spans: Column | str) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, spans: list) -> str:
    """The text with `[KIND]` in place of each span; of overlapping ones the first counts."""
    out, at = [], 0
    for kind, start, end, *_ in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
            at = end
    return "".join(out) + text[at:]
