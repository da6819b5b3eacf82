"""Find personal data in whole texts by expanding anchors.

One Aho-Corasick pass over a text finds the few places where personal data can be: at-signs, plus
signs, digits, address schemes and words that announce an account or a secret. At each anchor a small
parser fixes the exact boundaries and validates what it found, so ordinary prose is read once, whatever
the number of kinds.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Kinds in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("iban", "login", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:.#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+@[A-Za-z0-9.-]+")
_SECRET = re.compile(r"[\"']?\s*[:=]\s*[\"']?([A-Za-z0-9_+/=.-]{16,})")
_IBAN_CUES = ("iban", "IBAN", "Iban")
_SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "TOKEN", "SECRET", "PASSWORD", "API_KEY")

_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _iban(value: str) -> bool:
    """Whether the check digits of an international account number are right."""
    value = value.replace(" ", "")
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    for sign, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        anchors.add_word(sign, (kind, len(sign)))
    for cue in _IBAN_CUES:
        anchors.add_word(cue, ("iban", len(cue)))
    for cue in _SECRET_CUES:
        anchors.add_word(cue, ("secret", len(cue)))
    anchors.make_automaton()
    return anchors


class Finder:
    """Finds spans of personal data; one instance serves many texts."""

    def __init__(self) -> None:
        self._anchors = _automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, end exclusive, by kind as listed and then start. Matches
        of one kind do not overlap; the leftmost wins, whether or not it then proves valid."""
        found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in (*BASE_KINDS, *MORE_KINDS)}
        done = dict.fromkeys(found, 0)

        def take(kind: str, start: int, end: int, valid: bool) -> None:
            done[kind] = end
            if valid:
                found[kind].append((kind, start, end))

        for last, (kind, length) in self._anchors.iter(text):
            at = last + 1 - length
            if kind == "digit":
                if at >= done["ip"]:
                    match = _IP.match(text, at)
                    if match:
                        take("ip", at, match.end(), all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in match[0].split(".")))
                    else:
                        done["ip"] = _DIGITS.match(text, at).end()
                if at >= done["card"]:
                    match = _CARD.match(text, at)
                    if match:
                        digits = match[0].replace(" ", "").replace("-", "")
                        take("card", at, match.end(), 16 <= len(digits) <= 19 and _luhn(digits))
            elif kind == "email":
                start = at
                while start > done["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                match = _DOMAIN.match(text, at + 1) if start < at else None
                if match:
                    take("email", start, match.end(), True)
            elif at >= done[kind]:
                if kind == "phone":
                    match = _PHONE.match(text, at)
                    if match:
                        take("phone", at, match.end(), 8 <= sum(map(str.isdigit, match[0])) <= 15)
                elif kind == "login":
                    match = _LOGIN.match(text, last + 1)
                    if match:
                        take("login", match.start(), match.end(), True)
                else:
                    match = (_IBAN if kind == "iban" else _SECRET).match(text, last + 1)
                    if match:
                        valid = _iban(match[1]) if kind == "iban" else any(map(str.isdigit, match[1])) and any(map(str.isalpha, match[1]))
                        take(kind, match.start(1), match.end(1), valid)
        return [span for spans in found.values() for span in spans]


def _find(texts: pa.Array) -> pa.Array:
    finder = Finder()
    rows = [[{"kind": k, "start": a, "end": b} for k, a, b in finder.spans(text or "")] for text in texts.to_pylist()]
    return pa.array(rows, _ARROW_SPANS)


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """All rows with a new column ``spans``: an array of (kind, start, end), see ``Finder.spans``.

    Kinds are e-mail and IP addresses, card and phone numbers, international account numbers, logins
    inside web addresses, and secrets after a word that announces one. Null and empty texts have an
    empty array. An existing column of that name is replaced.
    """
    find: Callable[..., Column] = F.arrow_udf(_find, _SPANS)
    return docs.withColumn(spans, find(F.col(text)))
