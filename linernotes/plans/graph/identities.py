"""Entity resolution for artist ids: cluster ambiguous links and propose missing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes import vocabulary as V
from linernotes.functions.names import normalise_name
from linernotes.operators import triples as graph
from linernotes.operators.components import connected_components
from linernotes.operators.similarity import fuzzy_match_texts
from linernotes.operators.skew import skew_join
from linernotes.plans.harvest.catalog import get_latest_records
from linernotes.sources.scratch import materialise

# Shorter names produce too many false positives at an edit distance of one.
MIN_FUZZY_NAME_LENGTH = 8


def cluster_artist_ids(triples: DataFrame) -> DataFrame:
    """Cluster artist ids transitively connected by shared entities, and compute cluster sizes."""
    links = materialise(graph.values_join(triples))
    # Edges connect an entity's other ids to its minimum id, so one-to-one links are excluded from
    # the connected components computation.
    anchors = links.groupBy("s").agg(F.min("id").alias("anchor"))
    with_anchor = skew_join(links, anchors, "s", "left")
    is_anchor = F.col("id") == F.col("anchor")
    components = connected_components(
        with_anchor.filter(~is_anchor).select(
            F.col("id").alias("src"), F.col("anchor").alias("dst")
        )
    )
    ids = (
        with_anchor.groupBy("id")
        .agg(
            F.count("*").alias("own_entities"), F.count_if(is_anchor).alias("anchored")
        )
        .join(components.toDF("id", "group"), "id", "left")
        .withColumn("group", F.coalesce("group", "id"))
    )
    clusters = ids.groupBy("group").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_ids"),
        F.sum("anchored").alias("cluster_entities"),
    )
    return skew_join(ids, clusters, "group", "left").select(
        "id", "cluster_id", "cluster_ids", "cluster_entities", "own_entities"
    )


def normalise_names(df: DataFrame) -> DataFrame:
    """Normalise ``name``, deduplicate, and drop rows whose name is then null or empty."""
    normalised = (
        df.distinct().withColumn("name", normalise_name(F.col("name"))).distinct()
    )
    return materialise(normalised).filter(F.col("name") != "")


def get_entity_names(triples: DataFrame) -> DataFrame:
    """Return ``(s, p, name)`` for the labels and pseudonyms in all languages."""
    names = triples.filter(F.col("p").isin(V.LABEL, V.PSEUDONYM))
    return names.select("s", "p", F.col("o").alias("name"))


def propose_links_by_name(catalog: DataFrame, triples: DataFrame) -> DataFrame:
    """Propose links between unlinked artists and entities with names at most one edit apart."""
    links = graph.values_join(triples)
    unlinked_artists = get_latest_records(catalog, "name").join(
        links.select("id").distinct(), "id", "left_anti"
    )
    artists = normalise_names(unlinked_artists.select("id", "name"))
    typed_entities = graph.exists_semi_join(
        get_entity_names(triples).drop("p"), triples, V.INSTANCE_OF
    )
    entities = normalise_names(
        skew_join(typed_entities, links.select("s").distinct(), "s", "left_anti")
    )
    # Match distinct names first, so records sharing a name fan out only in the final joins.
    matches = fuzzy_match_texts(
        artists.select("name"), entities.select("name"), MIN_FUZZY_NAME_LENGTH
    )
    artist_matches = skew_join(artists.toDF("id", "left"), matches, "left")
    return (
        skew_join(artist_matches, entities.toDF("entity", "right"), "right")
        .groupBy("id", "entity")
        .agg(F.min("distance").alias("distance"))
    )
