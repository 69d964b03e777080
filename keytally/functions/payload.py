"""Parsing and validating the record payload ``{"TIMESTAMP", "val", "key"}``.

The payload contract: the value is one JSON object (blanks around it and text
after it are tolerated), ``val`` is a JSON integer in the signed 64-bit range
and ``TIMESTAMP`` is present and not null.  Field names are case-sensitive and
other fields are ignored.  ``from_json`` with a corrupt-record column decides
all of it in one pass: a ``val`` that is a string, fraction, ``8.0``, boolean
or out of range fails the integer conversion and marks the record corrupt,
while absent and null fields come back as nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.schemas import (EMPTY, MALFORMED, MISSING_TS, MISSING_VAL,
                              PAYLOAD_KEY_FIELD, PAYLOAD_TIME_FIELD,
                              PAYLOAD_TIME_FORMAT, PAYLOAD_TIME_PATTERN,
                              PAYLOAD_VALUE_FIELD)

CORRUPT = "_corrupt"

PAYLOAD_SCHEMA = T.StructType([
    T.StructField(PAYLOAD_TIME_FIELD, T.StringType()),
    T.StructField(PAYLOAD_VALUE_FIELD, T.LongType()),
    T.StructField(CORRUPT, T.StringType()),
])

# The payload key as well, for reports that compare it with the message key.
PAYLOAD_WITH_KEY_SCHEMA = T.StructType(
    PAYLOAD_SCHEMA.fields[:2] + [T.StructField(PAYLOAD_KEY_FIELD, T.VariantType()),
                                 T.StructField(CORRUPT, T.StringType())])

# Strict JSON: single quotes are not JSON, and bad records are kept and marked.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def utf8_text(binary: Column) -> Column:
    """Bytes as UTF-8 text, unchanged (no trimming, case folding or normalising)."""
    return binary.cast("string")


def content_digest(key: Column, value: Column) -> Column:
    """32 bytes that are equal exactly when key and value bytes are (a null equals only
    a null), so that messages can be compared without shuffling their payloads."""
    parts = [F.coalesce(F.sha2(c, 256), F.lit("-")) for c in (key, value)]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def parse_payload(value: Column, with_key: bool = False) -> Column:
    """The parsed payload struct; null when the text holds no JSON value."""
    schema = PAYLOAD_WITH_KEY_SCHEMA if with_key else PAYLOAD_SCHEMA
    return F.from_json(utf8_text(value), schema, JSON_OPTIONS)


def payload_error(value: Column, parsed: Column) -> Column:
    """The contract label of a payload, or null when it is valid.

    Precedence: empty, then malformed, then missing_val, then missing_ts.
    Invalid UTF-8 counts as malformed: the JSON reader would silently replace
    the bad bytes, so it is tested on the raw text first.
    """
    text = utf8_text(value)
    return (F.when(value.isNull() | (F.octet_length(value) == 0), F.lit(EMPTY))
            .when(~F.is_valid_utf8(text) | parsed.isNull()
                  | parsed[CORRUPT].isNotNull(), F.lit(MALFORMED))
            .when(parsed[PAYLOAD_VALUE_FIELD].isNull(), F.lit(MISSING_VAL))
            .when(parsed[PAYLOAD_TIME_FIELD].isNull(), F.lit(MISSING_TS)))


# A TIMESTAMP that is a JSON number, as it is written.
_NUMBER_TIME = rf'"{PAYLOAD_TIME_FIELD}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
# An object that is a value and holds no further one; braces inside texts don't count.
_INNER_OBJECT = r'([:\[,]\s*)\{[^{}"]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^{}"]*+)*+\}'
# How deep objects are cut away to find the digits of the outermost TIMESTAMP.
_OBJECT_DEPTH = 4


def is_json_string(field: Column) -> Column:
    """Whether a field parsed as a variant was written as a JSON string."""
    return F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(False))


def time_text(value: Column, parsed: Column) -> Column:
    """The payload's ``TIMESTAMP`` verbatim.

    The parser rewrites the digits of a number (``1.50`` as ``1.5``), so those are taken from
    the payload, once objects inside it are cut away.  Few texts look like numbers at all.
    """
    text, outermost = parsed[PAYLOAD_TIME_FIELD], utf8_text(value)
    for _ in range(_OBJECT_DEPTH):
        outermost = F.regexp_replace(outermost, _INNER_OBJECT, "$1 0")
    written = F.regexp_extract(outermost, _NUMBER_TIME, 1)
    is_number = text.rlike(r"^-?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$")
    # Nested, as Spark may read both sides of an "and" for every text.
    same = F.when(written.try_cast("double") == text.try_cast("double"), written).otherwise(text)
    return F.when(is_number, same).otherwise(text)


def payload_time(ts: Column) -> Column:
    """The payload time as a UTC timestamp when ``ts`` is exactly
    ``yyyy-MM-ddTHH:mm:ss`` and a real calendar time, else null."""
    return F.when(ts.rlike(PAYLOAD_TIME_PATTERN),
                  F.try_to_timestamp(ts, F.lit(PAYLOAD_TIME_FORMAT)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
