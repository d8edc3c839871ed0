"""JSON helpers over Spark's VARIANT type.

Documents are parsed once with ``try_parse_json`` and members are read from the
variant.  The session must allow duplicate keys (``session.configure``) so a
repeated member resolves to its last occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON parser stops after the first complete value.  To require that a
# text is exactly one value, it is parsed inside an array followed by this
# marker; the marker is only the array's second element when nothing followed
# the value.
_END_MARKER = "\u0001eventflow:end\u0001"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_first(text: Column) -> Column:
    """Variant of the first JSON value in ``text``; trailing content is ignored.

    SQL NULL when the text does not begin with a well-formed value.  The JSON
    literal ``null`` gives a variant null, which is not SQL NULL.
    """
    return F.try_parse_json(text)


def parse_exact(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value (whitespace allowed)."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _END_MARKER.replace("\u0001", "\\u0001") + '"]')))

    def only(parsed: Column) -> Column:
        ok = (
            (F.try_variant_get(parsed, "$[1]", "string") == F.lit(_END_MARKER))
            & F.try_variant_get(parsed, "$[2]", "variant").isNull()
        )
        return F.when(ok, F.try_variant_get(parsed, "$[0]", "variant"))

    # As a function's parameter the text is parsed once, not for each mention.
    return F.transform(F.array(wrapped), only)[0]


def _is_integer(t: Column) -> Column:
    """Whether a variant type is a JSON integer.  Integers beyond 64 bits are
    stored as decimals of 19 and more digits, 1.0 as one of a single digit."""
    return t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def json_type(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, integer, decimal,
    boolean or null; SQL NULL for SQL NULL."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(_is_integer(t), F.lit("integer"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("decimal"))
    )


def member(v: Column, path: str) -> Column:
    """The member at a JSON path as a variant (SQL NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def members(v: Column, names: Sequence[str]) -> Column:
    """Members of an object, read in one pass: a struct of variants, NULL when ``v`` is no object."""
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'`{name}`: variant' for name in names)}>")


def is_object(v: Column) -> Column:
    return members(v, ["bot"]).isNotNull()  # any name will do; the type's full text would list all members


def string_member(v: Column, path: str) -> Column:
    """A member that is a JSON string, else NULL."""
    m = member(v, path)
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def boolean_member(v: Column, path: str) -> Column:
    """A member that is JSON true or false, else NULL."""
    m = member(v, path)
    return F.when(F.schema_of_variant(m) == "BOOLEAN", F.try_variant_get(m, "$", "boolean"))


def whole_member(v: Column, path: str, sql_type: str = "bigint") -> Column:
    """A member that is a JSON number with no fractional part, else NULL."""
    m = member(v, path)
    t = F.schema_of_variant(m)
    as_double = F.try_variant_get(m, "$", "double")
    numeric = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    whole = t.isin(*_INTEGER_TYPES) | (as_double == F.floor(as_double))
    return F.when(numeric & whole, F.try_variant_get(m, "$", sql_type))


def number_member(v: Column, path: str, sql_type: str = "double") -> Column:
    """A member that is a JSON number, else NULL."""
    m = member(v, path)
    t = F.schema_of_variant(m)
    numeric = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(m, "$", sql_type))


def java_trim(s: Column) -> Column:
    """Remove leading and trailing characters up to U+0020, as Java's trim does."""
    return F.regexp_replace(s, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def lenient_truth(m: Column) -> Column:
    """Truth of a JSON member the way a lenient ``asBoolean`` reads it.

    True for JSON true, a non-zero integer, or a string that trims to exactly
    ``true``; false for every other present value (false, 0, null, 1.0,
    "TRUE", "1", arrays, objects).
    """
    t = F.schema_of_variant(m)
    return (
        F.when(t == "BOOLEAN", F.try_variant_get(m, "$", "boolean"))
        .when(_is_integer(t), F.try_variant_get(m, "$", "decimal(38,0)") != 0)
        .when(t == "STRING", java_trim(F.try_variant_get(m, "$", "string")) == "true")
        .otherwise(F.lit(False))
    )
