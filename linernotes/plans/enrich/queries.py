"""Enrichment queries over a directory of snapshot tables.

Job output is written to a scratch directory and read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes import vocabulary as V
from linernotes.functions import dates, text
from linernotes.operators import triples as graph
from linernotes.plans.enrich import biography, changes, documents, jobs
from linernotes.sources.commits import new_commit_label
from linernotes.sources.scratch import scratch_path
from linernotes.sources.tables import SNAPSHOT_YEAR, load_table, table_path, load_tables
from linernotes.sources.topics import FolderTopic


def artist_facts(
    spark: SparkSession, data_dir: str, current_year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Return the biography facts for every eligible artist id in the graph."""
    return biography.artist_facts(
        load_table(spark, data_dir, "triples"), current_year=current_year
    )


def enrich_id_files(
    spark: SparkSession, data_dir: str, current_year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Run batch enrichment and return the facts written for each lookup of each id file."""
    stored = jobs.enrich_files(
        spark,
        id_files=table_path(data_dir, "id_files"),
        graph=table_path(data_dir, "triples"),
        output=scratch_path(spark, "facts"),
        current_year=current_year,
        layout="table",
    )
    return stored.withColumn("batch_no", F.col("batch_no").cast("long"))


def merge_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch run's result documents and return the facts, numbered in document order."""
    results_path = table_path(data_dir, "result_documents")
    return jobs.merge_results(spark, results_path, scratch_path(spark, "runs"))


def encode_bindings_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the facts of each landing file as a JSON bindings document."""
    return documents.bindings_documents(
        load_table(spark, data_dir, "landed_facts"), "file_id"
    )


def encode_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the facts of each landing file as a CSV message for the fact topic."""
    return documents.csv_documents(
        load_table(spark, data_dir, "landed_facts"), "file_id"
    )


def stale_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that differ between the graph and each artist's latest landed facts."""
    return changes.fact_changes(
        *load_tables(spark, data_dir, "landed_facts", "triples")
    )


def triple_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples that declare an entity an instance of human."""
    return graph.triple_pattern(
        load_table(spark, data_dir, "triples"), V.INSTANCE_OF, V.HUMAN
    )


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English labels."""
    return graph.language_filter(load_table(spark, data_dir, "triples"))


def star_pattern_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of artist id, country and occupation for each human."""
    triples = load_table(spark, data_dir, "triples")
    humans = graph.subjects_with(triples, V.INSTANCE_OF, V.HUMAN)
    return graph.star_pattern_join(
        humans, triples, id=V.ARTIST_ID, country=V.COUNTRY, occupation=V.OCCUPATION
    )


def exists_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links whose entity has a country."""
    triples = load_table(spark, data_dir, "triples")
    return graph.exists_semi_join(graph.values_join(triples), triples, V.COUNTRY)


def subclass_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist class and its transitive subclasses."""
    return graph.subclass_closure(load_table(spark, data_dir, "triples")).select("node")


def occupation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links whose entity has an artistic occupation."""
    triples = load_table(spark, data_dir, "triples")
    artist_classes = graph.subclass_closure(triples)
    return graph.occupation_filter(graph.values_join(triples), triples, artist_classes)


def optional_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each link to its entity's pseudonyms, birth dates and death dates."""
    triples = load_table(spark, data_dir, "triples")
    links = graph.values_join(triples)
    for name in ("pseudonym", "birth", "death"):
        links = graph.optional_literal(links, triples, biography.OWN_FIELDS[name], name)
    return links


def optional_own_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each link to its entity's English labels."""
    triples = load_table(spark, data_dir, "triples")
    return graph.optional_own_label(graph.values_join(triples), triples, "known_as")


def optional_linked_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each link to its English gender, genre, instrument and birthplace labels."""
    triples = load_table(spark, data_dir, "triples")
    links = graph.values_join(triples)
    for name, predicate in biography.LINKED_FIELDS.items():
        links = graph.optional_linked_label(links, triples, predicate, name)
    return links


def year_of_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct birth and death triple with its year, which is null if unparseable."""
    life_dates = load_table(spark, data_dir, "triples").filter(
        F.col("p").isin(V.BIRTH, V.DEATH)
    )
    return (
        life_dates.drop("lang")
        .distinct()
        .withColumn("year", dates.year_of_datetime(F.col("o")))
    )


def age_in_years(
    spark: SparkSession, data_dir: str, current_year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Compute the age for each combination of a human's birth and death dates."""
    triples = load_table(spark, data_dir, "triples")
    humans = graph.subjects_with(triples, V.INSTANCE_OF, V.HUMAN)
    with_birth = graph.optional_literal(humans, triples, V.BIRTH, "birth")
    life_dates = graph.optional_literal(with_birth, triples, V.DEATH, "death")
    return life_dates.withColumn(
        "age", dates.age_in_years(F.col("birth"), F.col("death"), current_year)
    )
