"""Typed access to semi-structured (variant) values.

Paths are JSONPath strings such as ``$.location.lat`` and are case-sensitive.
A missing path and a JSON null both read as SQL NULL unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names, as reported by schema_of_variant, that hold JSON integers.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_at(v: Column | str, path: str) -> Column:
    """The sub-value at ``path`` as a variant (NULL when the path is missing)."""
    return F.try_variant_get(_col(v), path, "variant")


def json_type(v: Column | str, path: str = "$") -> Column:
    """Type name of the value at ``path``: OBJECT<..>, ARRAY<..>, STRING,
    BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID for JSON null, NULL if missing."""
    return F.schema_of_variant(value_at(v, path))


def as_text(v: Column | str, path: str) -> Column:
    """The value as text: strings as they are, other scalars and nested
    values in their JSON form; NULL for JSON null or a missing path."""
    return F.try_variant_get(_col(v), path, "string")


def as_double(v: Column | str, path: str, strict: bool = False) -> Column:
    """A double from a JSON number or numeric text; NULL otherwise, or fails with ``strict``."""
    if strict:
        return F.variant_get(_col(v), path, "double")
    return F.when(json_type(v, path) != "BOOLEAN", F.try_variant_get(_col(v), path, "double"))


def as_boolean(v: Column | str, path: str) -> Column:
    """Only a JSON boolean converts; every other value gives NULL."""
    return F.when(json_type(v, path) == "BOOLEAN",
                  F.try_variant_get(_col(v), path, "boolean"))


def as_whole_number(v: Column | str, path: str, strict: bool = False) -> Column:
    """A whole number from a JSON number or numeric text.

    Fractions round half up (4.5 gives 5), leading zeros drop ('018956' gives
    18956). Anything that is not a number or numeric text gives NULL, or
    fails the query with ``strict``.
    """
    if strict:
        return F.variant_get(_col(v), path, "decimal(38,0)").cast("bigint")
    rounded = F.try_variant_get(_col(v), path, "decimal(38,0)")
    return F.when(json_type(v, path) != "BOOLEAN", rounded.try_cast("bigint"))


def as_array(v: Column | str, path: str = "$") -> Column:
    """The value as an array of variants; NULL when it is not a JSON array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def as_object(v: Column | str, path: str = "$") -> Column:
    """The value as a map from key to variant; NULL when it is not an object."""
    return F.try_variant_get(_col(v), path, "map<string,variant>")


def is_json_integer(type_name: Column) -> Column:
    """True for integer types, including integers too wide for BIGINT."""
    return type_name.isin(*INTEGER_TYPES) | type_name.rlike(r"^DECIMAL\(\d+,0\)$")


def is_json_number(type_name: Column) -> Column:
    return type_name.rlike("^(" + "|".join(NUMBER_PREFIXES) + ")")
