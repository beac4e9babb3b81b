"""Reading JSON text with exact JSON types, on Spark's VARIANT type.

``from_json`` with a declared schema is lenient: it keeps the raw text of a
number found where text is expected, and one element of the wrong shape
makes a whole array NULL.  Parsing to VARIANT keeps every value's JSON type,
so each field can be read only when it has the expected type and be NULL
otherwise.  Everything here is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F


def parse_json_text(text: Column) -> Column:
    """The text as a variant, NULL when it is not one well-formed JSON value.

    The parser stops at the end of the first value and ignores what follows.  So
    the text is parsed as the first of two array elements, the other a hash of
    the text: with anything behind the value, the array is not these two.  Of a key
    that an object repeats, the last value counts; the session is set to allow it.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.hash(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,"), mark.cast("string"), F.lit("]")))
    whole = (F.size(as_array(both)) == 2) & (F.try_variant_get(both, "$[1]", "int") == mark)
    return F.when(whole, F.variant_get(both, "$[0]", "variant"))


def json_type(value: Column) -> Column:
    """The JSON type of a scalar variant value (``STRING``, ``BIGINT``, ``BOOLEAN``...)."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True for a JSON object (cheaper than naming its whole schema)."""
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def as_array(value: Column, path: str = "$") -> Column:
    """The elements of the JSON array at ``path``; NULL for anything else."""
    return F.try_variant_get(value, path, "array<variant>")


def typed_field(obj: Column, path: str, expected: str, spark_type: str) -> Column:
    """A field read as ``spark_type``, or NULL when it is missing or its JSON type is not ``expected``."""
    value = F.variant_get(obj, path, "variant")
    return F.when(json_type(value) == expected, F.variant_get(value, "$", spark_type))


def text_field(obj: Column, path: str) -> Column:
    """A JSON string field, exactly as sent."""
    return typed_field(obj, path, "STRING", "string")


def integer_field(obj: Column, path: str) -> Column:
    """A JSON integer field (a fraction or text reads as NULL)."""
    return typed_field(obj, path, "BIGINT", "bigint")


def number_field(obj: Column, path: str) -> Column:
    """Any JSON number, as a double."""
    value = F.variant_get(obj, path, "variant")
    kind = json_type(value)
    return F.when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
                  F.variant_get(value, "$", "double"))


def object_field(obj: Column, path: str, fields: dict[str, Column]) -> Column:
    """A nested struct built from ``fields``, NULL unless the value at ``path`` is a JSON object."""
    return F.when(is_object(F.variant_get(obj, path, "variant")),
                  F.struct(*[value.alias(name) for name, value in fields.items()]))
