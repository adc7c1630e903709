"""Batch jobs that run the corpus operators on Parquet tables. Existing outputs are never overwritten."""

from pyspark.sql import SparkSession

from linernotes.llm import warc
from linernotes.llm.decontamination import ERROR_PERCENT, drop_contaminated
from linernotes.llm.extraction import extract_main_text
from linernotes.llm.language import identify_languages, train_language_filter
from linernotes.llm.line_dedup import MIN_DOCUMENTS, drop_repeated_lines
from linernotes.llm.packing import WINDOW, pack_sequences
from linernotes.llm.quality import drop_low_quality
from linernotes.llm.simhash import RADIUS, drop_near_duplicates
from linernotes.llm.token_store import write_token_store
from linernotes.llm.tokens import END_ID, load_tokenizer
from linernotes.llm.toxicity import (
    SAMPLE_ROWS,
    labelled_sample,
    score_toxicity,
    train_classifier_chain,
)
from linernotes.sources.scratch import materialise, short_lived_tables


def archive_pages(spark: SparkSession, pages: str, output: str) -> None:
    """Write pages to WARC archives, one response record per page."""
    with short_lived_tables(spark):
        warc.write_archives(spark.read.parquet(pages), output)


def dedup_archives(spark: SparkSession, archives: str, output: str) -> None:
    """Copy WARC archives, replacing duplicate payloads with revisit records."""
    with short_lived_tables(spark):
        warc.deduplicate_archives(
            materialise(warc.read_archives(spark, archives)), output
        )


def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Extract and write the main text of each page."""
    extract_main_text(spark.read.parquet(pages)).write.parquet(output)


def tag_languages(
    spark: SparkSession, documents: str, examples: str, output: str
) -> None:
    """Train on examples with ``text`` and ``lang``, then write each document's predicted language."""
    model = train_language_filter(spark.read.parquet(examples))
    identify_languages(spark.read.parquet(documents), model).write.parquet(output)


def tag_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    sample_rows: int = SAMPLE_ROWS,
) -> None:
    """Train on labels with ``doc_id`` and ``toxic``, then write each document's toxicity score."""
    docs = spark.read.parquet(documents)
    sample = labelled_sample(docs, spark.read.parquet(labels), sample_rows=sample_rows)
    score_toxicity(
        docs, train_classifier_chain(sample, sample_rows=sample_rows)
    ).write.parquet(output)


def filter_quality(spark: SparkSession, documents: str, output: str) -> None:
    """Write the documents that pass the weakly supervised quality filter."""
    with short_lived_tables(spark):
        drop_low_quality(spark.read.parquet(documents)).write.parquet(output)


def dedup_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    least_documents: int = MIN_DOCUMENTS,
) -> None:
    """Deduplicate lines found in at least ``least_documents`` documents, keeping each in only one."""
    docs = spark.read.parquet(documents)
    with short_lived_tables(spark):
        drop_repeated_lines(docs, least_documents=least_documents).write.parquet(output)


def dedup_documents(
    spark: SparkSession, documents: str, output: str, radius: int = RADIUS
) -> None:
    """Write one document from each group of near duplicates."""
    with short_lived_tables(spark):
        drop_near_duplicates(
            spark.read.parquet(documents), radius=radius
        ).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    error_percent: int = ERROR_PERCENT,
) -> None:
    """Write the documents that contain no item from the benchmark table (``item_id``, ``text``)."""
    docs = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    with short_lived_tables(spark):
        drop_contaminated(
            docs, benchmark_df, error_percent=error_percent
        ).write.parquet(output)


def store_tokens(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    end_id: int = END_ID,
) -> None:
    """Write the token ids of all documents as bit-packed files."""
    write_token_store(
        spark.read.parquet(documents), output, load_tokenizer(tokenizer), end_id
    )


def pack_tokens(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    window: int = WINDOW,
    end_id: int = END_ID,
) -> None:
    """Write the documents as packed training sequences of at most ``window`` tokens."""
    docs = spark.read.parquet(documents)
    pack_sequences(
        docs, load_tokenizer(tokenizer), window, end_id=end_id
    ).write.parquet(output)


JOBS = (
    archive_pages,
    dedup_archives,
    extract_text,
    tag_languages,
    tag_toxicity,
    filter_quality,
    dedup_lines,
    dedup_documents,
    decontaminate,
    store_tokens,
    pack_tokens,
)
