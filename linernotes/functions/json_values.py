"""Strict JSON parsing and lossless JSON encoding.

``from_json`` coerces numbers to strings, accepts single quotes and ignores trailing content after
the first value. Messages are therefore parsed into variants, which preserve the JSON type of every
value. For duplicate keys, the last value is kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from linernotes.functions.arrays import pushdown_barrier

# Input up to this size never exceeds the internal limits of Spark's parser.
MAX_SAFE_PARSE_BYTES = 16_000_000

_OBJECT_TYPE = "map<string, variant>"
_ARRAY_TYPE = "array<variant>"

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"


def json_encode(record: Column) -> Column:
    """Serialise a struct as a JSON object, keeping null fields at every nesting level."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def merge_objects(left: Column, right: Column) -> Column:
    """Concatenate the fields of two serialised, non-empty JSON objects. ``left`` may be null."""
    prefix = F.regexp_replace(left, r"\}\z", ",")
    return F.concat(F.coalesce(prefix, F.lit("{")), F.substr(right, F.lit(2)))


def is_object(value: Column) -> Column:
    """Check whether the variant is a JSON object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def get_json_field(value: Column, field_name: str) -> Column:
    """Return a field of a JSON object, or null if it is missing or the value is not an object."""
    return F.try_variant_get(value, f"$['{field_name}']", "variant")


def variant_to_map(value: Column) -> Column:
    """Convert a JSON object to a map. Any other value yields null."""
    return F.try_variant_get(value, "$", _OBJECT_TYPE)


def variant_to_array(value: Column) -> Column:
    """Convert a JSON array to a Spark array. Any other value yields null."""
    return F.try_variant_get(value, "$", _ARRAY_TYPE)


def cast_variant(value: Column, dtype: DataType) -> Column:
    """Recursively cast a variant to ``dtype``, with null wherever the JSON type does not match."""
    if isinstance(dtype, StructType):
        fields = [
            cast_variant(get_json_field(value, f.name), f.dataType).alias(f.name)
            for f in dtype
        ]
        return F.when(is_object(value), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(
            variant_to_array(value),
            lambda element: cast_variant(element, dtype.elementType),
        )
    type_name = dtype.simpleString().upper()
    return F.when(F.schema_of_variant(value) == type_name, value.try_cast(dtype))


def build_schema_regex(dtype: DataType) -> str:
    """Build a regex for single-line JSON with exactly the schema's fields and types, in order.

    A match proves the input valid without parsing. Valid JSON formatted differently won't match.
    """

    def build_nullable_regex(inner_type: DataType) -> str:
        return f"(?:{build_schema_regex(inner_type)}|null)"

    if isinstance(dtype, StructType):
        return (
            r"\{"
            + ", ?".join(
                f'"{f.name}": ?{build_nullable_regex(f.dataType)}' for f in dtype
            )
            + r"\}"
        )
    if isinstance(dtype, ArrayType):
        element_regex = build_nullable_regex(dtype.elementType)
        return rf"\[(?:{element_regex}(?:, ?{element_regex})*+)?\]"
    return {"string": _STRING_PATTERN, "bigint": _INTEGER_PATTERN}[dtype.simpleString()]


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to keep a duplicate JSON key's last value instead of rejecting the input."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_error_message(text: Column) -> Column:
    """Return the error reason for input that failed to parse. Oversized input may be valid JSON."""
    return F.when(F.octet_length(text) > MAX_SAFE_PARSE_BYTES, "too_large").otherwise(
        "malformed"
    )


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, null unless it is exactly one JSON object.

    The parser stops after the first value, so the input is wrapped in an array with its checksum
    as a sentinel. Finding the checksum as the second element proves there is no trailing content.
    """
    allow_duplicate_json_keys(df.sparkSession)
    checksum = F.crc32(F.col(input_col).cast("binary"))
    wrapped_json = F.concat(
        F.lit("["), input_col, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    parsed_df = df.withColumn(
        output_col, pushdown_barrier(variant_to_array(F.try_parse_json(wrapped_json)))
    )
    payload = F.get(output_col, 0)
    sentinel = F.get(output_col, 1)
    is_valid = (F.size(output_col) == 2) & (sentinel.try_cast("long") == checksum)
    return parsed_df.withColumn(
        output_col, pushdown_barrier(F.when(is_valid & is_object(payload), payload))
    )
