"""Queries that run each corpus operator on a data directory and return a compact result.

The directory contains the ``documents``, ``pages``, ``labels`` and ``benchmark`` Parquet tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm import warc
from linernotes.llm.decontamination import find_contamination
from linernotes.llm.extraction import extract_main_text
from linernotes.llm.language import identify_languages, train_language_filter
from linernotes.llm.line_dedup import deduplicate_lines
from linernotes.llm.packing import pack_sequences, explode_sequence_pieces
from linernotes.llm.quality import score_quality
from linernotes.llm.simhash import near_duplicate_groups
from linernotes.llm.token_store import read_token_store, write_token_store
from linernotes.llm.tokens import load_tokenizer
from linernotes.llm.toxicity import (
    labelled_sample,
    score_toxicity,
    train_classifier_chain,
)
from linernotes.sources.scratch import materialise, scratch_path
from linernotes.sources.tables import table_path

STORE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's toxicity flag and category probabilities."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chain = train_classifier_chain(
        labelled_sample(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    scores = score_toxicity(docs, chain)
    is_toxic = (F.col("p_toxic") > 0.5).alias("toxic")
    return scores.select("doc_id", is_toxic, *reversed(scores.columns[1:]))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, deduplicate large payloads and read the records back."""
    crawl_path = scratch_path(spark, "crawl")
    dedup_path = scratch_path(spark, "deduplicated")
    headers = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), crawl_path
    )
    warc.deduplicate_archives(headers, dedup_path)
    records = warc.resolve_revisits(materialise(warc.read_archives(spark, dedup_path)))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter results and probability of being high quality."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scores = score_quality(read_corpus_table(spark, data_dir, "documents"))
    return scores.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bit-packed token store and read back each document's position and token checksum."""
    folder = scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(docs, folder, load_tokenizer(STORE_TOKENIZER))
    return (
        read_token_store(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, closest item and edit distance."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    closest_match = F.get("matches", 0)
    return contamination.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("word_edits"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of the five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    predictions = identify_languages(
        docs, train_language_filter(docs.filter(fold != 0))
    )
    held_out = F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces, replacing their token ids with a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_sequence_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return piece_checksums(pack_sequences(docs, load_tokenizer(PACKING_TOKENIZER)))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    deduplicated = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")
