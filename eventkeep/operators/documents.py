"""Parse, merge and profile a JSON Lines export of a document collection.

Ids are exported as ``{"$oid": "..."}`` and timestamps as ``{"$date": "2024-03-13T13:51:20.184Z"}``.
A field in any other format is parsed as null without affecting the other fields.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    get_json_type,
    get_json_field,
    with_json_object,
)
from eventkeep.operators.mutations import upsert
from eventkeep.sources.scratch import checkpoint

DOCUMENT_FIELDS = ("user_id", "event_type", "event_time", "user_info", "detail", "tags")
# Schema for a collection that preserves every document field, including undeclared ones.
VARIANT_DOCUMENT_SCHEMA = "_id string, document variant"

_EXPORT_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)Z\z"


def parse_variant_documents(lines: DataFrame) -> DataFrame:
    """Parse each line, adding a ``status`` and, if it is 'ok', an ``_id`` and variant ``document``.

    The status is 'malformed' if the line is not a single JSON object, and 'no_id' if it has no id.
    """
    document = F.col("document")
    status = (
        F.when(document.isNull(), "malformed")
        .when(F.isnull("_id"), "no_id")
        .otherwise("ok")
    )
    return (
        _with_document(lines, "document")
        .withColumn("_id", as_string(get_json_field(document, "_id", "$oid")))
        .withColumns(
            {"status": status, "document": F.when(F.isnotnull("_id"), document)}
        )
    )


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse lines like ``parse_variant_documents``, but return declared fields as typed columns.

    ``present`` flags whether each field appears in the line, even as an explicit null.
    """
    raw = {field: get_json_field("_json", field) for field in DOCUMENT_FIELDS}
    user_info = F.struct(
        as_string(get_json_field("_json", "user_info", "email")).alias("email"),
        _parse_export_timestamp("user_info", "registration_date").alias(
            "registration_date"
        ),
    )
    typed_columns = {
        "user_id": as_integer(raw["user_id"]),
        "event_type": as_string(raw["event_type"]),
        "event_time": _parse_export_timestamp("event_time"),
        "user_info": F.when(get_json_type(raw["user_info"]) == "object", user_info),
        "detail": as_string(raw["detail"]),
        "tags": F.transform(
            F.try_variant_get("_json", "$.tags", "array<variant>"), as_string
        ),
        "present": F.struct(
            *(value.isNotNull().alias(field) for field, value in raw.items())
        ),
    }
    parsed = parse_variant_documents(lines).withColumnRenamed("document", "_json")
    return parsed.withColumns(typed_columns).drop("_json")


def get_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed documents with their ``line_no``."""
    return parsed.where(F.col("status") == "ok").drop("status", "line_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and ``status``."""
    return parsed.where(F.col("status") != "ok").select(
        "line_no", "line_text", "status"
    )


def patch_documents(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the exported documents in ``updates`` into ``target`` field by field, in line order.

    A field present in a line overwrites the existing value, even with null; absent fields are left
    unchanged. A new ``_id`` starts with all fields null. Fields not in ``target`` are ignored.
    """
    fields = [field for field in DOCUMENT_FIELDS if field in target.columns]
    # Wrap each value in a struct to distinguish "set to null" from "never set".
    latest_values = updates.groupBy("_id").agg(
        *(
            F.max_by(
                F.struct(field), F.when(F.col(f"present.{field}"), F.col("line_no"))
            ).alias(f"_set_{field}")
            for field in fields
        )
    )
    patched_columns = {
        field: F.when(F.isnull(f"_set_{field}"), F.col(field)).otherwise(
            F.col(f"_set_{field}.{field}")
        )
        for field in fields
    }
    # Join only the documents in the export, so a small export does not shuffle the rest.
    affected = latest_values.join(
        target.join(latest_values, "_id", "left_semi"), "_id", "left"
    )
    return upsert(
        target, affected.withColumns(patched_columns).select(*target.columns), "_id"
    )


def merge_variant_documents(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the exported variant documents in ``updates`` into ``target`` in line order.

    The merge is shallow: each top-level field, declared or not, fully replaces the existing value.
    """
    matched = target.join(updates, "_id", "left_semi")
    versions = updates.select("_id", "document", "line_no").unionByName(matched, True)
    # Existing fields have a null line number, which sorts first when wrapped in a struct.
    latest_fields = (
        versions.select("_id", "line_no", _entries("document"))
        .groupBy("_id", "key")
        .agg(F.max_by("value", F.struct("line_no")).alias("value"))
    )
    document = F.to_variant_object(
        F.map_from_entries(F.collect_list(F.struct("key", "value")))
    )
    merged = latest_fields.groupBy("_id").agg(document.alias("document"))
    return target.join(updates, "_id", "left_anti").union(merged)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Return one row per leaf (scalar or empty container), keyed by ``_id`` and JSON Pointer."""
    value = F.col("value")
    json_type = F.col("json_type")
    members = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    elements = F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda element, index: F.struct(
            index.cast("string").alias("key"), element.alias("value")
        ),
    )
    children = F.when(json_type == "object", members).when(
        json_type == "array", elements
    )
    escaped_key = F.replace(
        F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    text = F.when(
        json_type.isin("string", "boolean"), F.variant_get(value, "$", "string")
    )

    level = documents.select(
        "_id", F.lit("").alias("field_path"), F.col("document").alias("value")
    )
    leaves = []
    while not leaves or not level.isEmpty():
        level = level.withColumn("json_type", get_json_type(value)).withColumn(
            "children", children
        )
        leaves.append(level.where(F.zeroifnull(F.array_size("children")) == 0))
        child_rows = level.select("_id", "field_path", F.inline("children"))
        path = F.concat("field_path", F.lit("/"), escaped_key).alias("field_path")
        level = checkpoint(child_rows.select("_id", path, "value"))
    return reduce(DataFrame.union, leaves).select(
        "_id",
        "field_path",
        json_type,
        text.alias("text_value"),
        as_number(value).alias("number_value"),
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Count documents by field path and JSON type. Arrays are not traversed.

    Documents with the same schema have the same paths, so only one sample per schema is expanded,
    one nesting level at a time.
    """
    documents = _with_document(lines, "value").where(F.isnotnull("value"))
    schema_samples = checkpoint(
        documents.groupBy(F.schema_of_variant("value"))
        .agg(F.count("*").alias("documents"), F.first("value").alias("value"))
        .select(F.monotonically_increasing_id().alias("shape"), "documents", "value")
    )
    levels = [
        _explode_object_fields(
            schema_samples.withColumn("field_path", F.lit(None).cast("string"))
        )
    ]
    while not (objects := levels[-1].where(F.col("json_type") == "object")).isEmpty():
        levels.append(checkpoint(_explode_object_fields(objects)))

    total_documents = schema_samples.agg(F.sum("documents")).scalar()
    return (
        reduce(DataFrame.union, (level.drop("value") for level in levels))
        # A literal key "a.b" and "b" nested in "a" share a path, so deduplicate to count it once.
        .distinct()
        .groupBy("field_path", "json_type")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("share", F.col("documents") / total_documents)
    )


def _with_document(lines: DataFrame, output_column: str) -> DataFrame:
    # Parsing costs far more than shuffling the text, so repartition an export of few files first.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        lines = lines.repartition(parallelism, "line_no")
    return with_json_object(lines, output_column, F.col("line_text"))


def _entries(column: str) -> Column:
    """Explode a variant object into one (``key``, ``value``) row per field."""
    return F.explode(F.variant_get(column, "$", "map<string, variant>"))


def _explode_object_fields(objects: DataFrame) -> DataFrame:
    return objects.select("shape", "documents", "field_path", _entries("value")).select(
        "shape",
        "documents",
        F.concat_ws(".", "field_path", "key").alias("field_path"),
        get_json_type(F.col("value")).alias("json_type"),
        "value",
    )


def _parse_export_timestamp(*keys: str) -> Column:
    text = as_string(get_json_field("_json", *keys, "$date"))
    return F.regexp_extract(text, _EXPORT_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
