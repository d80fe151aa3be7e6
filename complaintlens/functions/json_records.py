"""Strict JSON extraction with Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json`` (JVM-side, NULL on bad
input). Record fields are taken only when the JSON value has the expected
type: a string field from a JSON string, ``has_narrative`` from a JSON
boolean. Numbers, arrays, objects, JSON null and absent keys give NULL,
which ``from_json`` would not do (it turns ``123`` into ``"123"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from complaintlens.schema import BOOLEAN_FIELDS, RECORD_FIELDS


def parse_document(text: Column) -> Column:
    """VARIANT of a text that holds one JSON document, else NULL.

    ``try_parse_json`` ignores what follows the first value. The text is
    therefore parsed as the first element of an array that ends with a 0:
    only if the text is one document are there two elements, it and the 0.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))

    def document(v: Column) -> Column:
        ends = F.coalesce(F.try_variant_get(v, "$[1]", "string") == "0", F.lit(False)) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(ends, F.try_variant_get(v, "$[0]", "variant"))

    return F.get(F.transform(F.array(parsed), document), F.lit(0))


def get(v: Column, path: str) -> Column:
    """Sub-value of a VARIANT at a JSON path, NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def type_of(v: Column) -> Column:
    """Spark's type name of a VARIANT value: STRING, BIGINT, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(type_of(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(type_of(v).startswith("ARRAY"), F.lit(False))


def strict_string(v: Column, key: str) -> Column:
    """``key`` of an object as text, only when it is a JSON string."""
    x = get(v, f"$.{key}")
    return F.when(type_of(x) == "STRING", F.try_variant_get(x, "$", "string"))


def strict_boolean(v: Column, key: str) -> Column:
    """``key`` of an object as boolean, only when it is a JSON boolean."""
    x = get(v, f"$.{key}")
    return F.when(type_of(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def strict_integer(v: Column, key: str) -> Column:
    """``key`` of an object as bigint, only when it is a JSON integer."""
    x = get(v, f"$.{key}")
    return F.when(type_of(x) == "BIGINT", F.try_variant_get(x, "$", "bigint"))


def record_columns(source: Column) -> list[Column]:
    """The 19 record fields of a ``_source`` object, strictly typed."""
    return [
        (strict_boolean(source, name) if name in BOOLEAN_FIELDS else strict_string(source, name)).alias(name)
        for name in RECORD_FIELDS
    ]


def json_type_name(v: Column) -> Column:
    """JSON type of a VARIANT value: String, Number, Boolean, Array, Object or Null."""
    t = type_of(v)
    return (
        F.when(t == "STRING", "String")
        .when(t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), "Number")
        .when(t == "BOOLEAN", "Boolean")
        .when(t.startswith("ARRAY"), "Array")
        .when(t.startswith("OBJECT"), "Object")
        .when(t == "VOID", "Null")
        .otherwise("Unknown")
    )
