"""Decoding of feed payloads into the fixed five-field usage event.

A payload is UTF-8 JSON: ``{"timestamp", "id", "antenna_id", "bytes", "app"}``.
``F.from_json`` with the declared schema gives the rules the speed layer needs:

* keys are case-sensitive and other keys, key order and white space are ignored;
* ``timestamp``: a JSON integer is epoch seconds, an ISO-8601 string with an
  offset is that instant, anything else (quoted digits, fractions) is null;
* ``id``, ``antenna_id``, ``app``: strings with escapes resolved; a JSON number
  gives its text;
* ``bytes``: a JSON integer, else null;
* a null payload or text that is not one complete JSON object, such as two
  objects in a row or text after one, decodes to all nulls, and
  a bad field never nulls the others.

Decoding runs inside whole-stage code generation; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netmeter.schemas import EVENT_COLUMNS, EVENT_SCHEMA

DECODED = "event"
#: Times need a date, a time and an offset, so no payload depends on the session's zone or the day of the run.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX",
}
#: A time in quotes that the parser does not read as it stands.
UNUSUAL_TIME = r'"timestamp"\s*:\s*"(?!\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)")'
TIME = r'"timestamp"\s*:\s*"'
#: Other forms of ISO-8601, and what the parser reads in their place.
TIME_FORMS = [
    (rf"({TIME}\d{{4}})-?(\d\d)-?(\d\d)[Tt]", "$1-$2-$3T"),
    (rf"({TIME}[\d-]+T\d\d)(\d\d)", "$1:$2"),
    (rf"({TIME}[\d-]+T\d\d:\d\d)(\d\d)", "$1:$2"),
    (rf"({TIME}[\d-]+T\d\d)([Zz+-])", "$1:00$2"),
    (rf"({TIME}[\d-]+T[\d:]+),(\d)", "$1.$2"),
    (rf'({TIME}[\d-]+T[\d:.]+[+-]\d\d)(\d\d)"', '$1:$2"'),
    (rf'({TIME}[\d-]+T[\d:.]+[+-]\d\d)"', '$1:00"'),
]


def with_plain_time(payload: Column) -> Column:
    """The payload with its time in the form that the parser reads, whichever form of ISO-8601 it has."""
    plain = payload
    for form, replacement in TIME_FORMS:
        plain = F.regexp_replace(plain, form, replacement)
    return F.when(payload.rlike(UNUSUAL_TIME), plain).otherwise(payload)


def decode_payload(value: Column | str) -> Column:
    """Struct of the five event fields decoded from a binary or string payload."""
    col = F.col(value) if isinstance(value, str) else value
    text = col.cast("string")
    trimmed = F.rtrim(text, F.lit(" \t\r\n"))
    # A payload whose first closing brace ends it holds one object; only the others are counted, which takes a second parse.
    counted = trimmed.endswith("}") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    one = F.when(F.instr(text, "}") == F.length(trimmed), True).otherwise(counted)
    return F.when(one, F.from_json(with_plain_time(text), EVENT_SCHEMA, JSON_OPTIONS))


def decoded_columns(value: Column | str) -> Column:
    """A generator that turns each payload into the five event columns, decoding it once.

    Used as ``df.select(..., decoded_columns("value"))``.  Decoding in a
    generator keeps later filters on the event fields above it, so the
    optimiser cannot copy the JSON parse into each predicate that references
    a field.
    """
    return F.inline(F.array(decode_payload(value)))


def event_fields(struct: Column | str = DECODED) -> list[Column]:
    """The five event columns of a decoded struct, in schema order."""
    col = F.col(struct) if isinstance(struct, str) else struct
    return [col.getField(name).alias(name) for name in EVENT_COLUMNS]


def missing_fields(columns: list[str] = EVENT_COLUMNS) -> Column:
    """Names of the null event fields, in schema order (empty when complete)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
