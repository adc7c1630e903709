"""Schema inference for a topic's JSON messages, to detect schema drift early."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.json_values import (
    variant_to_array,
    is_object,
    variant_to_map,
    with_json_object,
)
from linernotes.operators.messages import distinct_messages
from linernotes.sources.scratch import materialise_with_metric

# Captures object keys in full (group 1), but only the quotes of string values (groups 2 and 3).
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
# Matches the text before the next number (group 1), followed by the number itself.
_UP_TO_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)[0-9-][0-9.eE+-]*+'

_LEVELS_PER_PASS = 4


def _mask_json_values(document: Column) -> Column:
    """Replace string values with empty strings and numbers with zero in valid JSON text."""
    strings_masked = F.regexp_replace(document, _NAME_OR_STRING, "$1$2$3")
    return F.regexp_replace(strings_masked, _UP_TO_NUMBER, r"$1\0")


def _json_type(value: Column) -> Column:
    variant_type = F.schema_of_variant(value)
    return (
        F.when(is_object(value), "object")
        .when(variant_to_array(value).isNotNull(), "array")
        .when(F.is_variant_null(value), "null")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def _expand_child_nodes(nodes: DataFrame) -> DataFrame:
    """Add the children of each node with a non-null ``value``, then set that value to null."""
    path, value = F.col("path"), F.col("value")

    def make_child(child_path: Column, child_value: Column) -> Column:
        json_type = _json_type(child_value).alias("json_type")
        return F.struct(child_path.alias("path"), json_type, child_value.alias("value"))

    parent = F.array(
        F.struct(path, "json_type", F.lit(None).cast("variant").alias("value"))
    )
    fields = F.transform(
        F.map_entries(variant_to_map(value)),
        lambda entry: make_child(F.concat_ws(".", path, entry["key"]), entry["value"]),
    )
    elements = F.transform(
        variant_to_array(value), lambda x: make_child(F.concat(path, F.lit("[]")), x)
    )
    expanded = F.flatten(F.array_compact(F.array(parent, fields, elements)))
    return nodes.select("shape", F.inline(expanded))


def infer_json_schema(messages: DataFrame) -> DataFrame:
    """Return each non-root JSON path and type with its message count and first and last seen times.

    Only JSON objects are considered. Messages are first grouped by structure, so only the few
    distinct shapes need to be traversed.
    """
    parsed = with_json_object(
        distinct_messages(messages, "sent_at", "msg_value"), "msg_value", "doc"
    )
    shapes = (
        parsed.filter(F.col("doc").isNotNull())
        .groupBy(_mask_json_values(F.col("msg_value")).alias("text"))
        .agg(
            F.count("*").alias("n"),
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
        )
    )
    pending = shapes.select(
        F.struct(F.sha2("text", 256).alias("digest"), "n", "first", "last").alias(
            "shape"
        ),
        F.lit(None).cast("string").alias("path"),
        F.lit("object").alias("json_type"),
        F.parse_json("text").alias("value"),
    )
    pass_results, has_pending = [], True
    while has_pending:
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_child_nodes(pending)
        nodes, has_pending = materialise_with_metric(pending, F.count("value"))
        pass_results.append(nodes.drop("value"))
        pending = nodes.filter(F.col("value").isNotNull())
    return (
        reduce(DataFrame.union, pass_results)
        .filter(F.col("path").isNotNull())
        .distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("shape.n").alias("messages"),
            F.min("shape.first").alias("first_seen"),
            F.max("shape.last").alias("last_seen"),
        )
    )
