"""Strict parsing of JSON objects.

Spark's parsers ignore trailing content after a JSON value. To detect it, the input is wrapped in an
array whose second element holds a checksum (``seal``) that the input cannot forge. The checksum is
only parsed at that position if the input is exactly one complete value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps Spark VARIANT types to JSON type names. All other non-null types are numbers.
_JSON_TYPE_NAMES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_fields(text: Column, *field_names: str) -> Column:
    """Parse fields into a struct of strings, or null unless ``text`` is a single JSON object."""
    fields_ddl = ", ".join(f"{name}: string" for name in field_names)
    parsed = from_json(
        _wrap_with_checksum(text),
        f"array<struct<{fields_ddl}, seal: long>>",
        _STRICT_JSON_OPTIONS,
    )

    def validate_and_unwrap(values: Column) -> Column:
        return when(get(values, 1)["seal"] == xxhash64(text), get(values, 0))

    return transform(array(parsed), validate_and_unwrap)[0]


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a VARIANT, or null unless it is a single JSON object with unique keys."""

    def validate_and_unwrap(values: Column) -> Column:
        checksum_ok = try_variant_get(values, "$[1].seal", "long") == xxhash64(text)
        return when(
            checksum_ok & text.rlike(r"\A\s*\{"), variant_get(values, "$[0]", "variant")
        )

    return transform(
        array(try_parse_json(_wrap_with_checksum(text))), validate_and_unwrap
    )[0]


def value_kind(value: Column) -> Column:
    """Return the JSON type of a VARIANT: string, number, boolean, array, object or null."""
    spark_type = coalesce(
        substring_index(schema_of_variant(value), "<", 1), lit("VOID")
    )
    type_map = map_from_arrays(
        lit([*_JSON_TYPE_NAMES, "VOID"]), lit([*_JSON_TYPE_NAMES.values(), "null"])
    )
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


def _wrap_with_checksum(text: Column) -> Column:
    return concat(lit("["), text, lit(',{"seal":'), xxhash64(text), lit("}]"))
