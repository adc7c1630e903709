"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. All
stages but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.cli import main
from linernotes.llm.decontamination import drop_contaminated
from linernotes.llm.line_dedup import drop_repeated_lines
from linernotes.llm.packing import pack_sequences, explode_sequence_pieces
from linernotes.llm.quality import drop_low_quality
from linernotes.llm.queries import PACKING_TOKENIZER, read_corpus_table
from linernotes.llm.simhash import drop_near_duplicates
from linernotes.llm.tokens import load_tokenizer
from linernotes.sources.filesystem import require_absent
from linernotes.sources.scratch import materialise, owned_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate frequent lines across documents, keeping all rows and updating ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with token ids and their CRC32."""
    pieces_df = explode_sequence_pieces(
        pack_sequences(docs, load_tokenizer(PACKING_TOKENIZER))
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is materialised to shared storage and deleted once the next stage completes.
    """
    df = read_corpus_table(spark, sf_dir, "documents")
    release_previous = lambda: None
    for _, stage in STAGES:
        with owned_tables(spark) as release:
            df = materialise(stage(spark, df, sf_dir))
        release_previous()
        release_previous = release
    return df


def prepare(spark: SparkSession, tables: str, output: str) -> None:
    """Run the pipeline on a directory's documents and benchmark tables and write Parquet output."""
    require_absent(spark, output)
    run(spark, tables).write.parquet(output)


if __name__ == "__main__":
    main(jobs=[prepare], purpose="From raw documents to packed training sequences.")
