"""Payload shapes per kind: what producers actually send, against what the registry declares.

Observed types unify the JSON types of every non-null value of a field: integers alone give
``bigint``; integers with fractional numbers ``double``; booleans ``boolean``; strings
``string``; arrays ``array<element>`` and objects ``struct<name:type,...>`` (fields sorted by
name), unified the same way; any other mix, or only nulls, gives ``string``. Spark's
``schema_of_variant_agg`` does the unification; its type names are then spelled as Spark SQL
types.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.json import json_boolean, json_integer, json_number, json_string
from eventlake.functions.keys import shard_name
from eventlake.plans.landing import source_events, with_payload
from eventlake.plans.zones import Lake
from eventlake.sinks.parquet import separated
from eventlake.sources.tables import read_table
from eventlake.sources.zones import ZONE_PARTITIONS

KIND = ["domain", "event_type"]

# VARIANT type names and the Spark SQL type each one is published as; a field's name is followed
# by a colon, a type never is
_TYPE_SPELLING = [
    (r"\b(DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT)(?=[,>]|$)", "double"),
    (r"\bBIGINT(?=[,>]|$)", "bigint"),
    (r"\bBOOLEAN(?=[,>]|$)", "boolean"),
    (r"\b(STRING|VARIANT|VOID)(?=[,>]|$)", "string"),
    (r"\bOBJECT<", "struct<"),
    (r"\bARRAY<", "array<"),
    (r": ", ":"),
    (r", ", ","),
]


def spark_type_name(variant_schema: Column) -> Column:
    """Spell a ``schema_of_variant`` result as a Spark SQL type string."""
    out = variant_schema
    for pattern, replacement in _TYPE_SPELLING:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def payload_fields(events: DataFrame) -> DataFrame:
    entries = with_payload(events).select(
        *KIND, F.explode(F.try_variant_get("doc", "$.data", "map<string,variant>")).alias("field", "value")
    )
    per_field = entries.groupBy(*KIND, "field").agg(
        F.schema_of_variant_agg("value").alias("_schema"),
        F.count_if(~F.is_variant_null("value")).alias("rows_present"),
    )
    return per_field.select(*KIND, "field", spark_type_name(F.col("_schema")).alias("spark_type"), "rows_present")


def payload_schema_per_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each kind's payload fields with their unified type and the rows carrying a value."""
    return payload_fields(source_events(spark, source_dir))


def sorted_fields(declared: T.DataType) -> T.DataType:
    """``declared`` with the fields of every struct in it sorted by name, as observed types have them."""
    if isinstance(declared, T.ArrayType):
        return T.ArrayType(sorted_fields(declared.elementType))
    if isinstance(declared, T.StructType):
        return T.StructType([T.StructField(f.name, sorted_fields(f.dataType)) for f in sorted(declared.fields, key=lambda f: f.name)])
    return declared


def comparable_types(declared: DataFrame) -> DataFrame:
    """The registry's declared types (declared_type) next to their spelling with sorted fields (comparable)."""
    types = [r[0] for r in declared.select("declared_type").where("declared_type LIKE '%struct<%'").distinct().collect()]
    rows = [(t, sorted_fields(T.DataType.fromDDL(t)).simpleString()) for t in types]
    return declared.sparkSession.createDataFrame(rows, "declared_type string, comparable string")


def drift(observed: DataFrame, kinds: DataFrame, declared: DataFrame) -> DataFrame:
    seen = observed.join(kinds.select("kind_id", *KIND), KIND).select(
        "kind_id", "field", F.col("spark_type").alias("observed_type")
    )
    decl = declared.select("kind_id", "field", F.col("field_type").alias("declared_type")).distinct()
    decl = decl.join(comparable_types(decl), "declared_type", "left")
    both = seen.join(decl, ["kind_id", "field"], "full")
    issue = (
        F.when(F.col("declared_type").isNull(), "undeclared")
        .when(F.col("observed_type").isNull(), "never_seen")
        .when(F.coalesce("comparable", "declared_type") != F.col("observed_type"), "type_mismatch")
    )
    return both.select("kind_id", "field", issue.alias("issue"), "declared_type", "observed_type").where(
        F.col("issue").isNotNull()
    )


def payload_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered kinds' observed payload fields against their declared fields and types."""
    return drift(
        payload_fields(source_events(spark, source_dir)),
        read_table(spark, source_dir, "event_kinds"),
        read_table(spark, source_dir, "kind_fields"),
    )


def typed_value(doc: Column, field: str, field_type: str) -> Column:
    """The payload field as its declared type; values of another JSON type become NULL."""
    path = f"$.data.{field}" if field.isidentifier() else f"$.data['{field}']"
    scalar = {
        "bigint": json_integer(doc, path),
        "int": json_integer(doc, path).try_cast("int"),
        "double": json_number(doc, path),
        "boolean": json_boolean(doc, path),
        "string": json_string(doc, path),
        "date": json_string(doc, path).try_cast("date"),
        "timestamp_ntz": json_string(doc, path).try_cast("timestamp_ntz"),
    }
    if field_type in scalar:
        return scalar[field_type]
    return F.try_variant_get(doc, path, field_type)


def typed_datasets(events: DataFrame, kinds: DataFrame, declared: DataFrame, root: str, parallel_writes: int = 8) -> DataFrame:
    """Write one dataset per kind with a typed ``payload`` and the original ``line``; summary rows back.

    The events are computed and shuffled once; each dataset is then written from its own files.
    The payload is a struct of the kind's declared fields, or a map from field to text for kinds
    without a declaration. A registered kind without events writes no files and has 0 rows.
    """
    spark = events.sparkSession
    fields: dict[int, dict[str, str]] = {}
    for f in declared.select("kind_id", "field", "field_type").distinct().orderBy("field", "field_type").collect():
        fields.setdefault(f["kind_id"], {}).setdefault(f["field"], f["field_type"])
    ids: dict[tuple, int] = {}
    for k in kinds.select("kind_id", *KIND).distinct().orderBy("kind_id").collect():
        ids.setdefault((k["domain"], k["event_type"]), k["kind_id"])

    def publish(together: DataFrame, kind: Row) -> tuple:
        kind_id = ids.get((kind["domain"], kind["event_type"]))
        own = fields.get(kind_id, {})
        payload = F.try_variant_get("doc", "$.data", "map<string,string>")
        if own:
            payload = F.struct(*[typed_value(F.col("doc"), f, t).alias(f) for f, t in own.items()])
        typed = with_payload(together.where(F.col("dataset") == kind["dataset"])).select(
            "event_id", "timestamp", *KIND, payload.alias("payload"), "line", *ZONE_PARTITIONS
        )
        typed.write.mode("overwrite").partitionBy(*ZONE_PARTITIONS).parquet(f"{root}/{kind['dataset']}")
        return kind_id, kind["domain"], kind["event_type"], typed.schema["payload"].dataType.simpleString(), kind["rows"]

    with separated(events.withColumn("dataset", shard_name(*KIND)), "dataset", ZONE_PARTITIONS) as together:
        found = together.groupBy("dataset", *KIND).agg(F.count(F.lit(1)).alias("rows")).collect()
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            published = list(pool.map(lambda kind: publish(together, kind), found))
    seen = {(r["domain"], r["event_type"]) for r in found}
    silent = [(kind_id, *kind, None, 0) for kind, kind_id in ids.items() if kind not in seen]
    return spark.createDataFrame(published + silent, "kind_id int, domain string, event_type string, payload_type string, rows bigint")


def kind_typed_datasets(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish every kind with a payload of only its own fields and types.

    Returns one summary row per dataset: kind, payload type and rows.
    """
    lake = Lake.at(spark, lake_root)
    return typed_datasets(
        source_events(spark, source_dir),
        read_table(spark, source_dir, "event_kinds"),
        read_table(spark, source_dir, "kind_fields"),
        f"{lake.root}/typed",
    )
