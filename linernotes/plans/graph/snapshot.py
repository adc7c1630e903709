"""The graph snapshot: deduplicated triples stored as Parquet, partitioned by predicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.sources.files import sink_parquet_overwrite
from linernotes.sources.tables import read_table


def profile_predicates(dump: DataFrame, triples: DataFrame) -> DataFrame:
    """Compute per-predicate statistics for a raw ``dump`` and its deduplicated ``triples``."""
    subject_stats = (
        triples.groupBy("p", "s")
        .count()
        .groupBy("p")
        .agg(
            F.sum("count").alias("statements"),
            F.count("*").alias("subjects"),
            F.count_if(F.col("count") > 1).alias("multi_valued"),
            F.max("count").alias("max_per_subject"),
        )
    )
    input_counts = dump.groupBy("p").agg(F.count("*").alias("input_rows"))
    object_counts = triples.groupBy("p").agg(F.count_distinct("o").alias("objects"))
    profile = input_counts.join(subject_stats, "p").join(object_counts, "p")
    return profile.select(
        "p",
        "input_rows",
        "statements",
        "subjects",
        "objects",
        "multi_valued",
        "max_per_subject",
    )


def load_graph(spark: SparkSession, dump: str, graph: str) -> DataFrame:
    """Overwrite the graph snapshot with the deduplicated dump and return its profile.

    Partition pruning lets jobs that use the snapshot read only the predicates they need.
    """
    raw = read_table(spark, dump, "triples")
    stored = sink_parquet_overwrite(raw.distinct(), graph, "p")
    # A partition value cannot be an empty string, so an empty predicate is read back as null.
    return profile_predicates(raw, stored.fillna("", ["p"]))
