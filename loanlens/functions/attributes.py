"""Lookups in the semi-structured telemetry columns.

Telemetry attributes arrive as JSON objects whose keys are whole flat strings
containing dots (``xo.telemetry.agent.duration``), not nested paths. Each
column is parsed once into a ``map<string,string>``: scalars become their JSON
text, so numbers and numeric strings read alike. A truncated or non-object
document, text after the object and single-quoted keys or values parse to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTR_MAP = T.MapType(T.StringType(), T.StringType())

# Key prefix of the telemetry attributes.
DEFAULT_PREFIX = "xo.telemetry."


def parse_attributes(c: str | Column) -> Column:
    """JSON object text to a string map; NULL when it does not parse."""
    # A parser stops after the first complete value. Inside an outer list and
    # object, text that follows the value is an error.
    wrapped = F.concat(F.lit('[{"v":'), F.col(c) if isinstance(c, str) else c, F.lit("}]"))
    outer = T.ArrayType(T.StructType().add("v", ATTR_MAP))
    return F.get(F.from_json(wrapped, outer, {"allowSingleQuotes": "false"}), 0).getField("v")


def attr(m: Column, key: str) -> Column:
    """Value under a flat key; NULL when absent."""
    return m.getItem(key)


def whole_number(c: Column) -> Column:
    """A number or numeric string rounded half-up to a whole number ('812.5' -> 813);
    NULL for anything else and for numbers beyond 64 bits."""
    return c.try_cast("decimal(38,0)").try_cast("long")
