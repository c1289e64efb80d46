"""Finding personal data by anchors: one Aho-Corasick pass, then a small parser around each hit.

An at-sign, a plus, a digit, a URL scheme or a word such as "IBAN" marks a
place where personal data can be.  The parser of that anchor expands from there
to the boundaries and checks what it found.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "url", "account"]
"""In the order of the results.  The first four are defined by patterns alone."""

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"'`{}|\\^]*[^\s<>\"'`{}|\\^.,;:!?)\]]")
_IBAN = re.compile(r"[ :#=.-]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"[ :#=.-]{0,4}(?:(?:no|nr|number)[ :#=.-]{0,4})?([0-9](?:[ -]?[0-9]){5,17})(?![0-9])", re.I)

_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

SCHEMES = ["http://", "https://", "ftp://"]
CUES = ["iban", "account", "acct"]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for c in "0123456789":
        automaton.add_word(c, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    for word in SCHEMES:
        automaton.add_word(word, ("scheme", len(word)))
    for cue in CUES:
        for word in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(word, ("cue", len(word)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _iban(text: str, at: int) -> tuple[int, int] | None:
    # Capitals and digits after the number look like more of it: the country tells its length, else the longest valid one counts.
    if m := _IBAN.match(text, at):
        start = m.start(1)
        for end in reversed([e.start() for e in _WORD_END.finditer(text, start, m.end() + 1) if e.start() <= m.end()]):
            iban = text[start:end].replace(" ", "")
            if len(iban) >= 15 and len(iban) == _IBAN_LENGTHS.get(iban[:2], len(iban)) and passes_mod97(iban):
                return start, end
    return None


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by kind in the order of KINDS, then by start.

    Spans of one kind never overlap; those of different kinds may.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended, valid or not

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found[kind].append((start, end))

    for at, (anchor, length) in _anchors().iter(text):
        if anchor == "digit":
            if at and text[at - 1] in "0123456789":
                continue
            if at >= free["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "at":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "plus":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 8 <= sum(c in "0123456789" for c in m[0]) <= 15)
        elif anchor == "scheme":
            start = at - length + 1
            if start >= free["url"] and (m := _URL_REST.match(text, at + 1)):
                take("url", start, m.end(), True)
        elif at >= free["account"]:
            if span := _iban(text, at + 1):
                take("account", *span, True)
            elif m := _ACCOUNT.match(text, at + 1):
                take("account", m.start(1), m.end(1), True)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def personal_data(text: Column) -> Column:
    """Spans of personal data in each whole text: array<struct<kind, start, end>>; null counts as empty.

    ``start`` and ``end`` count code points, ``end`` exclusive.
    """

    def run(texts: pa.Array) -> pa.Array:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_personal_data(t.as_py() or "")] for t in texts]
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(run, "array<struct<kind: string, start: int, end: int>>")(text)
