"""A JSON feed as one plain table, without a given schema.

A first pass over the valid lines finds every key and one type for it that holds all its values; a second one
writes the table. Objects are opened, so each column is a value or an array, named by the keys that lead to
it. A key that holds objects in some lines and other values elsewhere stays one text column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json import parse_document
from eventlake.plans.landing import valid_lines
from eventlake.sinks.parquet import write_parquet

_OBJECT = "map<string,variant>"
_PATH = "path"  # where a column's metadata keeps its exact path


def unified_type(found: T.DataType) -> T.DataType:
    """The type a column gets for what its values have in common: whole numbers bigint, other numbers double.

    Values without a common type, and nulls alone, are text.
    """
    if isinstance(found, T.StructType):
        return T.StructType([T.StructField(f.name, unified_type(f.dataType)) for f in found.fields])
    if isinstance(found, T.ArrayType):
        return T.ArrayType(unified_type(found.elementType))
    if isinstance(found, (T.DecimalType, T.DoubleType, T.FloatType)):
        return T.DoubleType()
    return found if isinstance(found, (T.LongType, T.BooleanType)) else T.StringType()


def found_type(documents: DataFrame, column: str) -> T.DataType:
    """The unified type of all values of a VARIANT column."""
    text = documents.agg(F.schema_of_variant_agg(column)).first()[0]
    # names are quoted where they need it; outside quotes only the word for objects differs from Spark SQL
    sql = re.sub(r"(`(?:[^`]|``)*`)|\bOBJECT<", lambda m: m[1] or "STRUCT<", text)
    return unified_type(T.DataType.fromDDL(sql))


def escaped(key: str) -> str:
    return key.replace("\\", "\\\\").replace(".", "\\.")


def leaves(found: T.StructType, document: Column, above: str = "") -> list[tuple[str, T.DataType, Column]]:
    """(path, type, value) of everything in ``document`` that isn't itself an object, an empty one included."""
    out = []
    for field in found.fields:
        path, kind = above + escaped(field.name), field.dataType.simpleString()
        if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", field.name):
            source, place = document, f"$.{field.name}"  # found without taking the whole object apart
        else:
            source, place = F.element_at(F.try_variant_get(document, "$", _OBJECT), F.lit(field.name)), "$"
        if isinstance(field.dataType, T.StructType):
            out += leaves(field.dataType, F.try_variant_get(source, place, "variant"), f"{path}.")
        else:
            out.append((path, field.dataType, F.try_variant_get(source, place, kind)))
    return out


def flattened(documents: DataFrame, column: str) -> DataFrame:
    """One typed column per value found in the VARIANT ``column``, which must hold objects.

    Columns are named by their paths. Where names differ only in case, all but the first end in ``#2``,
    ``#3`` and so on, since most readers take them for one; each column's metadata keeps its exact path.
    """
    found = found_type(documents, column)
    seen: dict[str, int] = {}
    columns = []
    for path, _, value in leaves(found, F.col(column)) if isinstance(found, T.StructType) else []:
        seen[path.lower()] = count = seen.get(path.lower(), 0) + 1
        columns.append(value.alias(path if count == 1 else f"{path}#{count}", metadata={_PATH: path}))
    return documents.select(columns)


def save_feed_table(lines: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write every valid landing line as a row of one Parquet dataset; returns it as read back.

    Older versions and copies of an event are rows as well. Without valid lines the table has the column
    ``event_id``, which every valid line has, and no rows.
    """
    documents = valid_lines(lines).select(parse_document(F.col("line")).alias("document"))
    table = flattened(documents, "document")
    write_parquet(table if table.columns else lines.sparkSession.createDataFrame([], "event_id string"), path, mode)
    return lines.sparkSession.read.parquet(path)


def column_profile(table: DataFrame) -> DataFrame:
    """Path, type and number of non-null values of each column of a saved feed table."""
    spark = table.sparkSession
    fields = table.schema.fields
    filled = table.select([F.count(F.col(f"`{f.name.replace('`', '``')}`")) for f in fields]).first() if fields else []
    rows = [(f.metadata.get(_PATH, f.name), f.dataType.simpleString(), n) for f, n in zip(fields, filled)]
    return spark.createDataFrame(rows, "path string, spark_type string, filled bigint")
