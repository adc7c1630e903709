"""Knowledge graph queries over a directory of snapshot tables."""

from pyspark.sql import DataFrame, SparkSession

from linernotes import vocabulary as V
from linernotes.plans.graph import audits, hierarchy, identities, snapshot
from linernotes.sources.scratch import scratch_path
from linernotes.sources.tables import SNAPSHOT_YEAR, load_table, table_path, load_tables


def load_graph_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the triples into a graph snapshot and return the profile of each predicate."""
    return snapshot.load_graph(
        spark, table_path(data_dir, "triples"), scratch_path(spark, "graph")
    )


def artist_class_closure(
    spark: SparkSession,
    data_dir: str,
    predicate: str = V.SUBCLASS_OF,
    root: str = V.ARTIST,
) -> DataFrame:
    """Return every occupation in the artist hierarchy with its depth and member count."""
    return hierarchy.count_class_members(
        load_table(spark, data_dir, "triples"), predicate, root
    )


def subclass_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of classes that form cycles in the subclass hierarchy."""
    return hierarchy.find_class_cycles(load_table(spark, data_dir, "triples"))


def genre_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the artists in each genre, with and without its subgenres."""
    return hierarchy.roll_up_genres(load_table(spark, data_dir, "triples"))


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist id's cluster of ids and entities, to expose identity conflicts."""
    return identities.cluster_artist_ids(load_table(spark, data_dir, "triples"))


def link_artists_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate entities for unlinked artists by fuzzy name matching."""
    return identities.propose_links_by_name(
        *load_tables(spark, data_dir, "artist_catalog", "triples")
    )


def enrichment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the biography eligibility outcome for each credited artist."""
    return audits.build_eligibility_funnel(
        *load_tables(spark, data_dir, "playlists", "triples")
    )


def fact_fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows each linked entity would produce."""
    return audits.forecast_fact_fanout(load_table(spark, data_dir, "triples"))


def missing_english_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms dropped from biographies for lack of an English label."""
    return audits.find_unlabelled_terms(load_table(spark, data_dir, "triples"))


def audit_life_dates(
    spark: SparkSession, data_dir: str, current_year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Find artists whose birth and death dates give a missing, ambiguous or invalid age."""
    return audits.life_date_problems(
        load_table(spark, data_dir, "triples"), current_year
    )


def band_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names and genres for bands and other non-human artists, which get no biography."""
    return audits.find_non_human_artists(load_table(spark, data_dir, "triples"))
