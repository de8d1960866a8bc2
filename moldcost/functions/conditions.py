"""Reading stored question conditions (JSON text) strictly.

Conditions are parsed to Spark's VARIANT type, so a value's JSON type can be checked
exactly: a number where a string belongs is not silently turned into text, and an
object is told apart from an array or a scalar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(c: Column) -> Column:
    """The condition as a variant; null when the text is not valid JSON."""
    return F.try_parse_json(c)


def json_type(v: Column) -> Column:
    """The JSON type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """A top-level field as a variant (null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def string_field(v: Column, name: str) -> Column:
    """A top-level field when it is a JSON string, else null."""
    f = field(v, name)
    return F.when(json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def is_json_null(v: Column) -> Column:
    """True when the field is absent or JSON null."""
    return v.isNull() | F.is_variant_null(v)


def array_field(v: Column, name: str) -> Column:
    """A top-level field as an array of variants, null when it is not an array."""
    return F.try_variant_get(v, f"$.{name}", "array<variant>")


def number(v: Column) -> Column:
    """A JSON number as a double, null for any other type."""
    t = json_type(v)
    numeric = t.startswith("BIGINT") | t.startswith("INT") | t.startswith("DECIMAL") | t.startswith("DOUBLE") \
        | t.startswith("SMALLINT") | t.startswith("TINYINT") | t.startswith("FLOAT")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))
