"""Strict JSON parsing and schema validation.

``from_json`` ignores trailing content, coerces numbers and objects to strings, and nulls out fields with
mismatched types. Separating valid records from malformed ones requires treating all of these as errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    octet_length,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from pagefold.functions.binding import let

_END_SENTINEL = "end of the JSON text 6f1c0b"

# The ``schema_of_variant`` type names that are compatible with each scalar type.
_JSON_TYPE_PATTERNS = {
    StringType(): "STRING",
    LongType(): "BIGINT",
    DoubleType(): "BIGINT|DOUBLE|DECIMAL[(][0-9,]+[)]",
}

# Common literal formats for each scalar type, which all JSON parsers interpret identically.
_SIMPLE_VALUE_PATTERNS = {
    StringType(): r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"',
    LongType(): "(?:0|-?[1-9][0-9]{0,17}+)",
    DoubleType(): r"(?:0|-?[1-9][0-9]{0,14}+)(?:\.[0-9]{1,20}+)?+",
}
# Well below the sizes at which parser-specific limits start to differ.
_MAX_SIMPLE_JSON_BYTES = 2**20


def is_plain_json(text: Column, schema: DataType) -> Column:
    """Return whether the text is simple, schema-conforming JSON that is safe to pass to ``from_json``.

    This fast path is much cheaper than ``parse_strict_json`` and ``matches_schema``, which must validate all other
    input: JSON with unknown keys, nulls in arrays, line breaks or exponents may still be valid.
    """
    return (octet_length(text) <= _MAX_SIMPLE_JSON_BYTES) & text.rlike(
        rf"\A{_build_simple_json_pattern(schema)}\z"
    )


def parse_strict_json(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one complete JSON value."""
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    with_sentinel = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def unwrap(pair: Column) -> Column:
        is_complete = try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return when(is_complete, try_variant_get(pair, "$[0]", "variant"))

    return let(with_sentinel, unwrap)


def matches_schema(variant_col: str, schema: DataType) -> Column:
    """Return whether every value in the named variant column has the JSON type declared in the schema.

    Unknown keys are ignored. Nulls and missing keys are accepted anywhere.
    """
    # Most values have no unknown keys and pass the first check, which needs only a single traversal.
    return expr(
        f"{_build_schema_match_sql(variant_col, schema)} OR {_build_field_check_sql(variant_col, schema)}"
    )


def _build_simple_json_pattern(schema: DataType) -> str:
    """Build a regex for simple JSON values. It never backtracks, which avoids deep recursion on long input."""
    if isinstance(schema, StructType):
        fields = "|".join(
            f'{field.name}": *+(?:{_build_simple_json_pattern(field.dataType)}|null)'
            for field in schema
        )
        return rf'\{{(?:"(?:{fields})(?:, *+(?!\}})|(?=\}})))*+\}}'
    if isinstance(schema, ArrayType):
        return rf"\[(?:{_build_simple_json_pattern(schema.elementType)}(?:, *+(?!\])|(?=\])))*+\]"
    return _SIMPLE_VALUE_PATTERNS[schema]


def _build_field_check_sql(value: str, schema: DataType) -> str:
    """Build a SQL predicate that validates the variant ``value`` field by field."""
    if isinstance(schema, StructType):
        checks = (
            _build_field_check_sql(
                f"try_variant_get({value}, '$.{field.name}')", field.dataType
            )
            for field in schema
        )
        expected_type = "OBJECT"
        predicate = " AND ".join(checks)
    elif isinstance(schema, ArrayType) and isinstance(schema.elementType, StructType):
        item_check = _build_field_check_sql("item", schema.elementType)
        expected_type = "ARRAY"
        predicate = f"forall(try_cast({value} AS array<variant>), item -> {item_check})"
    else:
        return f"coalesce({_build_schema_match_sql(value, schema)}, true)"
    actual_type = (
        f"coalesce(substring_index(schema_of_variant({value}), '<', 1), 'VOID')"
    )
    return f"CASE {actual_type} WHEN 'VOID' THEN true WHEN '{expected_type}' THEN {predicate} ELSE false END"


def _build_schema_match_sql(value: str, schema: DataType) -> str:
    return (
        f"schema_of_variant({value}) RLIKE '^{_build_variant_schema_pattern(schema)}$'"
    )


def _build_variant_schema_pattern(schema: DataType) -> str:
    """Build a regex for the ``schema_of_variant`` output of schema-conforming values with no unknown keys."""
    if isinstance(schema, StructType):
        fields = "|".join(
            f"{field.name}: {_build_variant_schema_pattern(field.dataType)}"
            for field in schema
        )
        return f"(?:VOID|OBJECT<(?:(?:{fields})(?:, )?)*>)"
    if isinstance(schema, ArrayType):
        return f"(?:VOID|ARRAY<{_build_variant_schema_pattern(schema.elementType)}>)"
    return f"(?:VOID|{_JSON_TYPE_PATTERNS[schema]})"
