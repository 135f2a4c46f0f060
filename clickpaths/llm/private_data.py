"""Personal data in text: patterns propose spans, checksums confirm them, and
nearby words adjust how sure the match is.

Four kinds are always reported when their own rule holds: e-mail addresses, IPv4
addresses, payment cards (Luhn) and international phone numbers. Account numbers
(IBAN, mod 97), social security numbers and phone numbers without a country code
are added where checksum and context together reach `min_score`.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame

from clickpaths.llm.frames import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "ssn", "local_phone")

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+-])(?<![0-9][ .])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
NOT_DIGIT = re.compile(r"[^0-9]+")

# How sure a confirmed match is by itself, and the words nearby that make it surer.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "local_phone": 0.3}
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|client)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|mobile|cell|call|fax)\b", re.I),
}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an account number (IBAN) are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def at_most_255(part: str) -> bool:
    value = part.lstrip("0") or "0"
    return len(value) <= 3 and int(value) <= 255


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses. Each at sign is tried once, so long runs of
    letters without one cost nothing."""
    spans, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        floor = domain.end() if domain else at + 1
        if domain:
            spans.append((start, floor))
        at = text.find("@", at + 1)
    return spans


def accounts(text: str) -> list[tuple[int, int]]:
    """Spans of account numbers. A match may run into a following upper-case
    word, so shorter forms that end at a space are tried too."""
    spans = []
    for match in IBAN.finditer(text):
        found = match.group()
        while len(found) >= 15:
            if mod97(found.replace(" ", "")):
                spans.append((match.start(), match.start() + len(found)))
                break
            found = found.rpartition(" ")[0]
    return spans


def private_spans(text: str, min_score: float = 0.6) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every match, by kind and then start, in code
    points with the end exclusive. `min_score` applies to the added kinds only."""
    digits = lambda m: NOT_DIGIT.sub("", m.group())
    found = {
        "email": emails(text),
        "ip": [m.span() for m in IP.finditer(text) if all(at_most_255(part) for part in m.group().split("."))],
        "card": [m.span() for m in CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15],
        "iban": accounts(text),
        "ssn": [m.span() for m in SSN.finditer(text)],
        "local_phone": [m.span() for m in LOCAL_PHONE.finditer(text)],
    }
    out = []
    for kind, spans in found.items():
        for start, end in spans:
            near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score = min(1.0, SCORES[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near)))
            if kind in BASE_KINDS or score >= min_score:
                out.append((kind, start, end, score))
    return out


def find_private_data(docs: DataFrame, min_score: float = 0.6, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id` and `spans`, an array of (kind, start, end,
    score). A null or empty text has no spans; repeated rows each get their own
    row; other columns are not read."""
    return map_texts(docs, id_column, text_column, lambda text: (
        [{"kind": k, "start": s, "end": e, "score": x} for k, s, e, x in private_spans(text, min_score)],),
        "spans array<struct<kind: string, start: int, end: int, score: double>>")
