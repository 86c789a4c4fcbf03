"""A plain-Python statement of how a message payload decodes, for comparison.

It follows the decoding rules field by field: exact field names, integers
only in integer fields and within their range, any number in floating-point
fields, a number in a text field kept as its JSON text.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T


class _Number(str):
    """A JSON number kept as its source text."""

    is_int = False


class _Int(_Number):
    is_int = True


_LIMITS = {T.LongType: 2**63, T.IntegerType: 2**31}


def _field(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, T.StringType):
        if isinstance(value, str):
            return str(value)
        raise ValueError("unsupported text value")
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        if isinstance(value, _Number) and value.is_int:
            n = int(value)
            limit = _LIMITS[type(data_type)]
            return n if -limit <= n < limit else None
        return None
    if isinstance(data_type, T.DoubleType):
        return float(value) if isinstance(value, _Number) else None
    raise ValueError("unsupported type")


def decode(payload: bytes | None, record: T.StructType):
    """Records of a payload as tuples, or None where it gives none."""
    if payload is None:
        return None
    try:
        text = payload.decode("utf-8")
        parsed = json.loads(text, parse_int=_Int, parse_float=_Number, parse_constant=_Number)
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(parsed, dict):
        parsed = [parsed]
    if not isinstance(parsed, list) or any(not (e is None or isinstance(e, dict)) for e in parsed):
        return None
    out = []
    for element in parsed:
        element = element or {}
        out.append(tuple(_field(element.get(f.name), f.dataType) for f in record.fields))
    return out
