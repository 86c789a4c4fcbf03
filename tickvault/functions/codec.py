"""JSON payload decoding and encoding for topic messages.

A message value is UTF-8 JSON: an array of record objects, or one bare
record object. Decoding uses a fixed record schema (never inference), so
fields match by exact name, unknown fields are ignored and a value that does
not fit its field's type becomes null without failing the row. A number in a
text field becomes text: an integer keeps its digits, a fraction takes the
JSON writer's form (``10000000.0`` reads as ``1.0E7``). Null, empty,
non-JSON or truncated text, JSON scalars and arrays holding any non-object
element decode to null; ``[]`` decodes to an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Reader options that keep out what JSON itself does not allow.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: Column | str = "value") -> Column:
    """The message value bytes as UTF-8 text (null stays null)."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def is_one_json_value(text: Column) -> Column:
    """Whether text is a single JSON value from its first to its last character.

    The JSON reader stops after the first value, so the text is read as a member of an object, which
    must go on after it, and as the only element of an array.
    """
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":true}')), "end boolean", STRICT)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(member["end"] & alone, F.lit(False))


def decode_records(value: Column | str, record: T.StructType) -> Column:
    """Decode a payload into ``array<record>``.

    Bytes that are not valid UTF-8 decode to null, like any other text that
    is not JSON.
    A ``null`` element of an array (``[null]``) becomes an all-null record,
    the same as ``[{}]``, so each array element is one record.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    parsed = F.when(
        F.is_valid_utf8(text) & is_one_json_value(text), F.from_json(text, T.ArrayType(record), STRICT)
    )
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in record.fields])
    return F.transform(parsed, lambda r: F.coalesce(r, empty))


def encode_records(records: Column) -> Column:
    """An array of records as a UTF-8 JSON array, null fields written as null."""
    return F.to_json(records, {"ignoreNullFields": "false"}).cast("binary")


def encode_record(record: Column) -> Column:
    """One record as a UTF-8 JSON object, null fields written as null."""
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")
