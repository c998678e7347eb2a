"""Strict JSON parsing built on Spark's ``variant`` type.

``from_json`` is permissive: it coerces the number 7 to the string "7" and cannot distinguish a
missing key from an explicit null. A variant preserves each value's type, so both can be validated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"


def with_json_object(df: DataFrame, output_col: str, json_text: Column) -> DataFrame:
    """Parse ``json_text`` into variant ``output_col``; null unless it is exactly one JSON object.

    Duplicate keys resolve to the last value. Spark only supports this through a session config,
    which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # The parser stops after the first value and ignores trailing text. To detect that, wrap the
    # input as [<text>, <hash of text>] and check that the second parsed element equals the hash.
    raw_text = F.col("_text")
    checksum = F.xxhash64(raw_text)
    wrapped_json = F.concat(
        F.lit("["), raw_text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    starts_with_object = F.is_valid_utf8(raw_text) & raw_text.rlike(
        _JSON_OBJECT_START_PATTERN
    )
    checksum_matches = F.try_variant_get("_pair", "$[1]", "bigint") == checksum
    value = F.when(checksum_matches, F.try_variant_get("_pair", "$[0]", "variant"))
    return (
        df.withColumn("_text", json_text)
        .withColumn("_pair", F.when(starts_with_object, F.try_parse_json(wrapped_json)))
        .withColumn(output_col, prevent_filter_pushdown(value))
        .drop("_text", "_pair")
    )


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It does not do this for generator output, even if the generator yields a single row.
    """
    return F.explode(F.array(value))


def get_json_field(value: Column | str, *keys: str) -> Column:
    """Return the variant at the nested path ``keys``; SQL null only if a key is missing."""
    return F.try_variant_get(
        value, "$" + "".join(f"['{key}']" for key in keys), "variant"
    )


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or an explicit JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return _cast_if(value, F.schema_of_variant(value) == "STRING", "string")


def as_integer(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits; null for anything else, including 1.0 and "1"."""
    return _cast_if(value, F.schema_of_variant(value) == "BIGINT", "bigint")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return _cast_if(
        value, _get_variant_type(value).isin("BIGINT", "DECIMAL", "DOUBLE"), "double"
    )


def get_json_type(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number'; SQL null if absent."""
    type_name = _get_variant_type(value)
    return (
        F.when(
            type_name.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(type_name)
        )
        .when(type_name == "VOID", "null")
        .when(value.isNotNull(), "number")
    )


def _get_variant_type(value: Column) -> Column:
    """Return a variant's SQL type without type parameters, e.g. DECIMAL for DECIMAL(4,1)."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def _cast_if(value: Column, condition: Column, data_type: str) -> Column:
    return F.when(condition, F.try_variant_get(value, "$", data_type))
