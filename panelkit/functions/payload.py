"""Column expressions that check and decode a header-first JSON reply body.

A usable body is a JSON array of at least two elements, every element an array, and the first
element (the header) made only of JSON strings. Cells may be strings or null; any other JSON value
in a cell is kept as its JSON text.

The body is parsed once with ``from_json`` (fast, typed); a possessive, anchored pattern checks
that the header holds only JSON strings (``from_json`` would silently turn a number into text).
Only bodies with cells that are numbers, and those that cannot be decoded, are parsed again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_TYPE = "array<array<string>>"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# A JSON string token, scanned possessively so the pattern stays linear on long headers.
_STR = r'"(?:[^"\\]|\\.)*+"'
# The body starts with an array whose first element is an array of strings only (possibly empty).
HEADER_OF_STRINGS = rf"^\s*+\[\s*+\[\s*+(?:{_STR}\s*+(?:,\s*+{_STR}\s*+)*+)?\]"
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
_HAS_NUMBER = rf"[\[,]\s*+{_NUMBER}\s*+[\],]"
# Everything up to the next number outside strings, then that number.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]|{_STR})*+)({_NUMBER})'


def parse_payload(body: Column) -> Column:
    """``array<array<string>>`` of the body, or null when it is not an array of arrays.

    The parser stops at the end of the first value, so the body is read as one field of an object; only
    when the field after it is reached was there nothing else in the body."""
    whole = F.from_json(_enclosed(body), f"body {PAYLOAD_TYPE}, complete int", _JSON_OPTIONS)
    return once(whole, lambda w: F.when(w["complete"] == 1, w["body"]))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_cells(body: Column) -> Column:
    """``parse_payload`` with numbers as they are written: the parser alone would give 1.50 as 1.5."""
    doc = parse_payload(body)
    quoted = parse_payload(F.regexp_replace(body, _NEXT_NUMBER, '$1"$2"'))

    def written(cell: Column, text: Column) -> Column:
        # Numbers inside an object or array were quoted too; those cells stay as parsed.
        return F.when(text.rlike(f"^{_NUMBER}$"), text).otherwise(cell)

    exact = F.zip_with(doc, quoted, lambda row, texts: F.zip_with(row, texts, written))
    return F.when(body.rlike(_HAS_NUMBER), exact).otherwise(doc)


def _enclosed(body: Column) -> Column:
    return F.concat(F.lit('{"body":'), body, F.lit(',"complete":1}'))


def failure_reason(status: Column, body: Column, doc: Column) -> Column:
    """Why a status-200 reply is not usable, or null when it is usable (or not a 200).

    ``doc`` must be ``parse_payload(body)``. Reasons: null_body, not_json, not_array,
    header_only (an array of at most one element) and bad_element (an element that is not an
    array, or a header cell that is not a string).
    """
    complete = F.from_json(_enclosed(body), "body string, complete int", _JSON_OPTIONS)["complete"]
    undecodable = (
        F.when(complete.isNull(), F.lit("not_json"))
        .when(~body.rlike(r"^\s*+\["), F.lit("not_array"))
        .when(F.size(F.from_json(body, "array<string>", _JSON_OPTIONS)) <= 1, F.lit("header_only"))
        .otherwise(F.lit("bad_element"))
    )
    header = doc[0]
    bad = (
        F.exists(doc, lambda e: e.isNull())
        | F.exists(header, lambda h: h.isNull())
        | ~body.rlike(HEADER_OF_STRINGS)
    )
    return (
        F.when(status.isNull() | (status != 200), F.lit(None).cast("string"))
        .when(body.isNull(), F.lit("null_body"))
        .when(doc.isNull(), undecodable)
        .when(F.size(doc) <= 1, F.lit("header_only"))
        .when(bad, F.lit("bad_element"))
    )


def outcome(status: Column, reason: Column) -> Column:
    """ok / empty / malformed / missing / failed for one reply."""
    return (
        F.when(status == 200, F.when(reason.isNull(), "ok").when(reason == "header_only", "empty").otherwise("malformed"))
        .when(status == 404, "missing")
        .otherwise("failed")
    )
