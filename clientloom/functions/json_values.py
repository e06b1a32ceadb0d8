"""Strict JSON parsing based on Spark's variant type, and JSON serialization.

``from_json`` and ``get_json_object`` coerce numbers to strings and ignore trailing text. A variant
preserves each value's JSON type, so documents can be validated without leaving the JVM. Only
documents that the variant parser rejects fall back to :mod:`clientloom.functions.large_json`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from clientloom.functions.large_json import parse_json_fallback
from clientloom.functions.values import map_lookup
from clientloom.sources.schemas import INT, LONG, STRING, STRING_ARRAY, STRING_MAP

# SQL predicates that check a variant against a column type. VOID is JSON null, and BIGINT is any
# plain integer.
_TYPE_CHECKS = {
    STRING: "{type} IN ('VOID', 'STRING')",
    LONG: "{type} IN ('VOID', 'BIGINT')",
    INT: "if({type} = 'BIGINT', try_cast({value} AS int) IS NOT NULL, {type} = 'VOID')",
    STRING_ARRAY: "{type} IN ('VOID', 'ARRAY<STRING>', 'ARRAY<VOID>')",
    STRING_MAP: """coalesce(
        forall(
            map_values(try_cast({value} AS map<string, variant>)),
            entry -> schema_of_variant(entry) IN ('VOID', 'STRING')
        ),
        {type} = 'VOID'
    )""",
}
# JSON type name for each variant type. Unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}

# Struct field in which the fallback parser stores a value, by column type.
_FALLBACK_FIELDS = {
    STRING: "text",
    LONG: "integer",
    INT: "integer",
    STRING_ARRAY: "texts",
    STRING_MAP: "entries",
}


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` for use with the field accessors in this module.

    The result is null unless the input is exactly one JSON object. The same rules apply at any
    size and nesting depth. For duplicate keys, the last value is kept.
    """
    # Spark's parser stops after one value, so wrap the input as [input, hash(input)] to detect
    # trailing text: the hash is the second element only if nothing follows the object.
    wrapped = F.expr(
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    is_fully_parsed = F.try_variant_get(output_col, "$[1]", "bigint") == F.xxhash64(
        json_col
    )
    starts_with_brace = F.col(json_col).rlike(r"^\s*\{")
    result = F.col(output_col)
    fallback = parse_json_fallback(
        F.when(result.isNull() & starts_with_brace, F.col(json_col))
    )
    steps = [
        F.when(starts_with_brace, wrapped),
        F.when(is_fully_parsed, result),
        F.struct(result.alias("parsed"), fallback.alias("reread")),
    ]
    # The generator blocks predicate pushdown, which would duplicate the parse in each later filter.
    for step in steps:
        df = df.withColumn(output_col, F.explode(F.array(step)))
    is_object = result["parsed"].isNotNull() | result["reread"].isNotNull()
    return df.withColumn(output_col, F.when(is_object, result))


def get_field_types(document_col: str) -> Column:
    """Return a map from each top-level field name of a parsed object to its JSON type."""

    def get_json_type(_: Column, value: Column) -> Column:
        outer_type = F.substring_index(F.schema_of_variant(value), "<", 1)
        return F.coalesce(map_lookup(outer_type, _JSON_TYPES), F.lit("number"))

    parsed = F.variant_get(f"{document_col}.parsed", "$[0]", "map<string,variant>")
    fallback_types = F.transform_values(
        f"{document_col}.reread", lambda _, value: value["type"]
    )
    return F.coalesce(F.transform_values(parsed, get_json_type), fallback_types)


def _fallback_value_sql(document_col: str, name: str, data_type: DataType) -> str:
    return f"try_cast({document_col}.reread['{name}'].{_FALLBACK_FIELDS[data_type]} AS {data_type.simpleString()})"


def field(document_col: str, name: str, data_type: DataType) -> Column:
    """Extract a top-level field that is already known to match ``data_type``."""
    value_sql = f"try_variant_get({document_col}.parsed, '$[0].{name}', '{data_type.simpleString()}')"
    return F.expr(
        f"coalesce({value_sql}, {_fallback_value_sql(document_col, name, data_type)})"
    )


def field_matches_type(document_col: str, name: str, data_type: DataType) -> Column:
    """Check if a top-level field is null or strictly of ``data_type``; return null if absent."""
    value_sql = f"variant_get({document_col}.parsed, '$[0].{name}')"
    type_check_sql = _TYPE_CHECKS[data_type].format(
        value=value_sql, type=f"schema_of_variant({value_sql})"
    )
    is_null = f"{document_col}.reread['{name}'].type = 'null'"
    has_value = f"{_fallback_value_sql(document_col, name, data_type)} IS NOT NULL"
    return F.expr(f"coalesce({type_check_sql}, {is_null} OR {has_value})")


def get_strict_field(document_col: str, name: str, data_type: DataType) -> Column:
    """Extract a top-level field, or return null if it doesn't strictly match ``data_type``."""
    return F.when(
        field_matches_type(document_col, name, data_type),
        field(document_col, name, data_type),
    )


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the given fields as a JSON object, omitting null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def parse_json_fields(json_col: str, schema: StructType) -> Column:
    """Expand JSON written by this library into one column per field, parsing it only once."""
    return F.inline(
        F.array(F.from_json(json_col, schema, {"maxStringLen": str(2**31 - 1)}))
    )
