"""JSON column expressions for topic messages and request bodies.

Two parses are used, each a built-in expression: ``from_json`` into string fields gives a value's text
(a JSON string decoded, any other value as its JSON text) and ``from_json`` into variant fields keeps
the JSON type, which tells an explicit null from an absent key and a number from a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Standard JSON only: no quotes but double ones.
_STRICT = {"allowSingleQuotes": "false"}


def object_entries(c: str | Column) -> Column:
    """A JSON object's keys and values as a map of text; null when the text is not exactly one object.

    Strings are decoded and other values are their JSON text. The text is parsed as the only element of
    an array, so anything before or after the object makes it invalid.
    """
    entries = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), "array<map<string,string>>", _STRICT)
    # The lambda names the parsed array, so that it is parsed once.
    only = F.transform(F.array(entries), lambda x: F.when(F.size(x) == 1, F.try_element_at(x, F.lit(1))))
    return F.element_at(only, 1)


def entry(entries: str | Column, key: str) -> Column:
    """The text under ``key``; null where the key is absent or its value is null."""
    return F.try_element_at(_col(entries), F.lit(key))


def is_other_json(c: str | Column) -> Column:
    """Whether text that is no object is another JSON value, also one that repeats keys further down."""
    c = _col(c)
    items = F.from_json(F.when(c.rlike(r"^\s*\[[\s\S]*\]\s*$"), F.concat(F.lit("["), c, F.lit("]"))), "array<array<string>>",
                        _STRICT)
    values = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    one = F.try_variant_get(values, "$[0]", "variant").isNotNull() & F.try_variant_get(values, "$[1]", "variant").isNull()
    return F.coalesce(one, F.lit(False)) | F.coalesce(F.size(items) == 1, F.lit(False))


def object_keys(c: str | Column) -> Column:
    """Top-level key names of a JSON object, in text order; null when the text is not one object."""
    return F.map_keys(object_entries(c))


def is_object(c: str | Column) -> Column:
    """True when the text parses as one JSON object, false otherwise (null text included)."""
    return F.coalesce(object_keys(c).isNotNull(), F.lit(False))


def is_json(c: str | Column) -> Column:
    """True when the text parses as a JSON value of any kind."""
    c = _col(c)
    return F.coalesce(is_object(c) | is_other_json(c), F.lit(False))


def string_fields(c: str | Column, names: list[str]) -> Column:
    """Struct of the named keys as text: strings decoded, other values as JSON text, absent or null as null."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(_col(c), schema)


def variant_fields(c: str | Column, names: list[str]) -> Column:
    """Struct of the named keys as variants: absent keys are SQL null, JSON null is a variant null."""
    schema = T.StructType([T.StructField(n, T.VariantType()) for n in names])
    return F.from_json(_col(c), schema)


def variant_type(v: Column) -> Column:
    """Type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(v)


def variant_is_string(v: Column) -> Column:
    return variant_type(v) == "STRING"


def variant_is_integer(v: Column) -> Column:
    return variant_type(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def variant_is_number(v: Column) -> Column:
    t = variant_type(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def variant_string(v: Column) -> Column:
    """The string a variant holds, null for any other type."""
    return F.when(variant_is_string(v), F.try_variant_get(v, "$", "string"))


def variant_id(v: Column) -> Column:
    """Integer id held by a JSON integer or by a string of digits; null for anything else."""
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(variant_is_integer(v), F.try_variant_get(v, "$", "int"))
        .when(variant_is_string(v) & s.rlike(r"^[0-9]+$"), s.try_cast("int"))
    )


def variant_list(v: Column) -> Column:
    """Elements of a JSON array as variants; absent, null or not an array gives an empty array."""
    arr = F.when(variant_type(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
    return F.coalesce(arr, F.array().cast("array<variant>"))


def number_text(text: Column) -> Column:
    """JSON number text in the short form a JSON writer uses: plain digits below 1e16.

    The JSON reader renders doubles of 1e7 or more with an exponent (9.999999999E9); this turns
    those back into plain decimals (9999999999.0) and leaves every other text unchanged.
    """
    sci = text.rlike(r"^-?[0-9]\.[0-9]+E[0-9]+$") & (F.regexp_extract(text, r"E([0-9]+)$", 1).cast("int") < 16)
    plain = F.regexp_replace(F.regexp_replace(text.try_cast("decimal(38,10)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(sci, plain).otherwise(text)
