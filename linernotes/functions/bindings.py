"""Encode and decode SPARQL JSON results, the response format for batch graph lookups.

A document is ``{"head": {"vars": [...]}, "results": {"bindings": [...]}}``. A binding maps each
bound variable to an RDF term with a ``type``, a string ``value`` and, for labels, an ``xml:lang``.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.fact_csv import whole_number
from linernotes.schemas import FACT_VARIABLES
from linernotes.vocabulary import ENGLISH

HEAD = json.dumps({"vars": list(FACT_VARIABLES.values())}, separators=(",", ":"))
DOCUMENT_PREFIX = f'{{"head":{HEAD},"results":{{"bindings":['
DOCUMENT_SUFFIX = "]}}"

_ENTITY_COLUMN = "human"
_LABEL_COLUMNS = ("known_as", "gender", "genre", "instrument", "birthplace")


def _build_rdf_term(col_name: str) -> Column:
    fields = [
        F.lit("uri" if col_name == _ENTITY_COLUMN else "literal").alias("type"),
        F.col(col_name).cast("string").alias("value"),
    ]
    if col_name in _LABEL_COLUMNS:
        fields.append(F.lit(ENGLISH).alias("xml:lang"))
    return F.when(F.col(col_name).isNotNull(), F.struct(*fields))


def encode_binding() -> Column:
    """Serialise the row's fact columns as one JSON binding, omitting nulls."""
    terms = [
        _build_rdf_term(col_name).alias(variable)
        for col_name, variable in FACT_VARIABLES.items()
    ]
    return F.to_json(F.struct(*terms), {"ignoreNullFields": "true"})


def encode_document(bindings: Column) -> Column:
    """Wrap an array of encoded bindings in a results document."""
    return F.concat(
        F.lit(DOCUMENT_PREFIX), F.array_join(bindings, ","), F.lit(DOCUMENT_SUFFIX)
    )


def decode_binding(binding: Column) -> list[Column]:
    """Extract the fact columns from a variant binding. A non-numeric age becomes null."""
    columns = {
        col_name: F.try_variant_get(binding, f"$.{variable}.value", "string")
        for col_name, variable in FACT_VARIABLES.items()
    }
    columns["age"] = whole_number(columns["age"])
    return [column.alias(col_name) for col_name, column in columns.items()]
