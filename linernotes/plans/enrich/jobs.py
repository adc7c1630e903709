"""Batch jobs that enrich id lists and merge graph query responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions import bindings
from linernotes.plans.enrich import documents
from linernotes.plans.enrich.biography import artist_facts
from linernotes.plans.enrich.lookups import (
    document_parts,
    file_lookups,
    id_tokens,
    lookup_facts,
)
from linernotes.sources import filesystem
from linernotes.sources.files import sink_json_create, sink_text_files
from linernotes.sources.inputs import TextLayout, read_id_lists
from linernotes.sources.landed import from_variable_names, to_variable_names
from linernotes.sources.scratch import cached, short_lived_tables
from linernotes.sources.tables import read_table
from linernotes.vocabulary import GRAPH_BATCH_SIZE


def enrich_files(
    spark: SparkSession,
    id_files: str,
    graph: str,
    output: str,
    current_year: int | None = None,
    batch_size: int = GRAPH_BATCH_SIZE,
    layout: TextLayout = "files",
) -> DataFrame:
    """Look up biographies for the id lists and write them as JSON Lines to a new directory.

    Each line is one fact, with unbound variables omitted, plus the ``file_id`` and ``batch_no`` of
    the lookup that produced it. Returns the facts as written.
    """
    filesystem.require_absent(spark, output)
    id_lists = read_id_lists(spark, id_files, layout)
    with short_lived_tables(spark):
        facts = artist_facts(
            read_table(spark, graph, "triples"), id_tokens(id_lists), current_year
        )
        records = to_variable_names(
            lookup_facts(file_lookups(id_lists, batch_size), facts)
        )
        return from_variable_names(sink_json_create(records, output, keep_nulls=False))


def enrich_to_documents(
    spark: SparkSession,
    id_files: str,
    graph: str,
    output: str,
    current_year: int | None = None,
    batch_size: int = GRAPH_BATCH_SIZE,
    layout: TextLayout = "files",
) -> None:
    """Look up biographies for the id lists and write one merged bindings document per list.

    The output path must not exist. Each document contains its list's facts in lookup order,
    and its ``file_id`` field identifies the list.
    """
    filesystem.require_absent(spark, output)
    id_lists = read_id_lists(spark, id_files, layout)
    with short_lived_tables(spark):
        facts = artist_facts(
            read_table(spark, graph, "triples"), id_tokens(id_lists), current_year
        )
        sink_text_files(
            document_parts(file_lookups(id_lists, batch_size), facts), output
        )


def merge_results(spark: SparkSession, results: str, output: str) -> DataFrame:
    """Merge the result documents of each batch run into a new directory and return their facts.

    Regardless of size, each run is written to ``merged`` as one JSON line for its ``head`` and one
    per ``binding``, with ``seq`` as the sort key. ``unreadable`` has a line per rejected document.
    """
    filesystem.require_absent(spark, output)
    responses = read_table(spark, results, "result_documents")
    with cached(documents.parse_results(responses)) as parsed:
        headers = documents.get_run_headers(parsed)
        merged = documents.merged_bindings(parsed)
        records = merged.unionByName(headers, allowMissingColumns=True)
        stored = sink_json_create(records, f"{output}/merged", keep_nulls=False)
        sink_json_create(documents.unparseable_results(parsed), f"{output}/unreadable")
    fact_columns = bindings.decode_binding(F.col("binding"))
    return stored.filter(F.col("seq").isNotNull()).select(
        "run_id", "seq", "doc_id", *fact_columns
    )
