"""Serialise facts as JSON or CSV documents, and merge the responses of a batch run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions import bindings, fact_csv
from linernotes.functions.json_values import (
    variant_to_array,
    is_object,
    get_json_field,
    parse_error_message,
    with_json_object,
)
from linernotes.functions.text import is_filled
from linernotes.operators.ordering import (
    Ordering,
    serial_chunk,
    sum_before,
    with_running_aggregates,
)
from linernotes.operators.skew import repartition_if_needed
from linernotes.schemas import FACT_COLUMNS


def bindings_documents(facts: DataFrame, key: str) -> DataFrame:
    """Encode the distinct facts of each key as a JSON ``doc``, with binding and term counts."""
    term_count = sum(F.col(name).isNotNull().cast("int") for name in FACT_COLUMNS)
    encoded = F.collect_list(bindings.encode_binding())
    return (
        facts.select(key, *FACT_COLUMNS)
        .distinct()
        .groupBy(key)
        .agg(
            F.count("*").alias("bindings"),
            F.sum(term_count).alias("terms"),
            bindings.encode_document(encoded).alias("doc"),
        )
    )


def csv_documents(facts: DataFrame, key: str) -> DataFrame:
    """Encode the distinct records of each key as a ``csv`` message, with record and byte counts."""
    message = fact_csv.encode_message(F.sort_array(F.collect_list("record")))
    return (
        facts.select(key, fact_csv.encode_record().alias("record"))
        .distinct()
        .groupBy(key)
        .agg(F.count("*").alias("records"), message.alias("csv"))
        .select(
            key, "records", F.octet_length("csv").cast("long").alias("csv_bytes"), "csv"
        )
    )


def parse_results(documents: DataFrame) -> DataFrame:
    """Parse each ``(doc_id, run_id, body)`` row into ``head`` and ``bindings`` variants.

    Parse errors are reported in ``problem``. Only invalid documents keep their raw body.
    """
    document, body = F.col("document"), F.col("body")
    parsed = with_json_object(
        repartition_if_needed(documents), "body", "document"
    ).withColumn(
        "bindings",
        variant_to_array(
            get_json_field(get_json_field(document, "results"), "bindings")
        ),
    )
    parse_error = (
        F.when(~is_filled(body), "empty")
        .when(document.isNull(), parse_error_message(body))
        .when(~F.coalesce(F.forall("bindings", is_object), F.lit(False)), "no_bindings")
    )
    return parsed.withColumn("problem", parse_error).select(
        "doc_id",
        "run_id",
        get_json_field(document, "head").alias("head"),
        "bindings",
        F.size("bindings").alias("binding_count"),
        "problem",
        F.when(F.col("problem").isNotNull(), body).alias("body"),
    )


def unparseable_results(parsed: DataFrame) -> DataFrame:
    """Return the documents that failed to parse, with the failure reason."""
    return parsed.filter(F.col("problem").isNotNull()).select(
        "doc_id", "run_id", "problem", "body"
    )


def merged_bindings(parsed: DataFrame) -> DataFrame:
    """Return each run's ``binding`` rows, numbered by ``seq`` in document order.

    Duplicates are kept.
    """
    with_offsets = with_running_aggregates(
        parsed.filter(F.col("problem").isNull()),
        Ordering(["run_id"], ["doc_id"], serial_chunk("doc_id")),
        first_seq=sum_before(F.col("binding_count")),
    )
    exploded = with_offsets.select(
        "*", F.posexplode("bindings").alias("position", "binding")
    )
    seq = F.col("first_seq") + F.col("position")
    return exploded.select("run_id", seq.alias("seq"), "doc_id", "binding")


def get_run_headers(parsed: DataFrame) -> DataFrame:
    """Return the ``head`` of each run's first valid document."""
    valid_documents = parsed.filter(F.col("problem").isNull())
    return valid_documents.groupBy("run_id").agg(
        F.min_by("head", "doc_id").alias("head")
    )
