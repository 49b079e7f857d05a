"""Typed access to JSON text through Spark's VARIANT type.

Producers send loosely typed JSON: an id may arrive as a number or as a quoted number, a price
as a number or as text. The lake keeps a value only when its JSON type is the expected one, so
every accessor here checks the type recorded by ``parse_json`` before converting.

A VARIANT parsed from JSON reports integers as ``BIGINT``, numbers with a fraction as
``DECIMAL(p,s)``, numbers with an exponent as ``DOUBLE``, ``true``/``false`` as ``BOOLEAN``,
JSON null as ``VOID``, and containers as ``OBJECT<...>`` / ``ARRAY<...>``. A missing path gives
SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_JSON_WHITESPACE = " \t\r\n"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects that repeat a key parse in this session; the last value counts.

    Such text is valid JSON, but Spark rejects it unless told otherwise.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_document(text: Column) -> Column:
    """Parse JSON text to a VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_json_object_text(text: Column, doc: Column) -> Column:
    """True when ``text`` parsed (as ``doc``) and holds one JSON object.

    ``parse_json`` stops after the first complete value. The text must therefore also end with a
    closing brace, be the only element when put in an array and be a sound member of an object,
    so that neither a second value nor stray text after the first passes.
    """
    trimmed = F.btrim(text, F.lit(_JSON_WHITESPACE))
    return (
        doc.isNotNull()
        & trimmed.startswith(F.lit("{"))
        & trimmed.endswith(F.lit("}"))
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & F.json_object_keys(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull()
    )


def json_type(doc: Column, path: str) -> Column:
    """The JSON type at ``path`` as Spark names it (``STRING``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def json_string(doc: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else NULL."""
    return F.when(json_type(doc, path) == "STRING", F.variant_get(doc, path, "string"))


def json_integer(doc: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON integer that fits a bigint, else NULL."""
    return F.when(json_type(doc, path) == "BIGINT", F.variant_get(doc, path, "bigint"))


def is_number_type(type_name: Column) -> Column:
    return (
        (type_name == "BIGINT")
        | (type_name == "DOUBLE")
        | (type_name == "FLOAT")
        | type_name.startswith("DECIMAL")
    )


def json_number(doc: Column, path: str) -> Column:
    """The value at ``path`` as a double if it is any JSON number, else NULL."""
    return F.when(is_number_type(json_type(doc, path)), F.variant_get(doc, path, "double"))


def json_boolean(doc: Column, path: str) -> Column:
    """The value at ``path`` if it is ``true`` or ``false``, else NULL."""
    return F.when(json_type(doc, path) == "BOOLEAN", F.variant_get(doc, path, "boolean"))


def json_present(doc: Column, path: str) -> Column:
    """True when ``path`` exists and is not JSON null."""
    t = json_type(doc, path)
    return t.isNotNull() & (t != "VOID")
