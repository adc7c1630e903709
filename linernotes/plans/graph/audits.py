"""Data quality audits that explain missing or incorrect biography query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes import vocabulary as V
from linernotes.functions.arrays import names_where, sorted_set
from linernotes.functions.dates import year_of_datetime
from linernotes.operators import triples as graph
from linernotes.operators.skew import skew_join
from linernotes.plans.enrich import biography
from linernotes.plans.harvest.playlists import get_playlist_artists
from linernotes.sources.scratch import materialise

# Funnel outcomes, indexed by the number of consecutive eligibility checks an entity passes (0-3).
_FUNNEL_OUTCOMES = ("not_human", "no_country", "no_artistic_occupation", "eligible")


def _value_for_predicate(predicate: str, column: str = "o") -> Column:
    return F.when(F.col("p") == predicate, F.col(column))


def build_eligibility_funnel(playlists: DataFrame, triples: DataFrame) -> DataFrame:
    """Return the furthest eligibility stage reached by any entity of each credited artist."""
    human = F.col("human")
    citizen = F.col("citizen")
    artistic = F.col("artistic")
    checks_passed = (
        F.when(human & citizen & artistic, 3).when(human & citizen, 2).when(human, 1)
    )
    artist_ids = get_playlist_artists(playlists).select("id").distinct()
    links = materialise(graph.values_join(triples, artist_ids))
    with_flags = links.join(
        biography.entity_eligibility_flags(triples, links), "s", "left"
    )
    outcomes = (
        with_flags.withColumn("passed", checks_passed.otherwise(0))
        .groupBy("id")
        .agg(
            F.count("*").alias("entities"),
            F.get(F.lit(list(_FUNNEL_OUTCOMES)), F.max("passed")).alias("outcome"),
            F.min_by("s", F.struct(-F.col("passed"), "s")).alias("entity"),
        )
    )
    return artist_ids.join(outcomes, "id", "left").fillna(
        {"entities": 0, "outcome": "no_entity"}
    )


def forecast_fact_fanout(triples: DataFrame) -> DataFrame:
    """Count the fact rows each linked entity would produce, without generating them."""
    values = biography.field_values(triples, graph.values_join(triples)).distinct()
    counts = {name: F.count_if(F.col("field") == name) for name in biography.FIELDS}
    return values.groupBy(F.col("s").alias("entity")).agg(
        counts["genre"].alias("genres"),
        counts["instrument"].alias("instruments"),
        counts["pseudonym"].alias("pseudonyms"),
        biography.count_combinations(counts.values()).alias("fact_rows"),
    )


def find_unlabelled_terms(triples: DataFrame) -> DataFrame:
    """Find terms dropped from biographies for lack of an English label, with a fallback label."""
    linked_triples = triples.filter(F.col("p").isin(*biography.LINKED_FIELDS.values()))
    term_usage = (
        graph.exists_semi_join(linked_triples, triples, V.ARTIST_ID)
        .groupBy("p", F.col("o").alias("term"))
        .agg(F.count_distinct("s").alias("entities"))
    )
    lang = F.col("lang")
    sort_key = F.struct(~lang.startswith(f"{V.ENGLISH}-"), lang, "o")
    labels = (
        graph.filter_by_subject(
            triples.filter((F.col("p") == V.LABEL) & lang.isNotNull()),
            term_usage,
            "term",
        )
        .groupBy(F.col("s").alias("term"))
        .agg(
            sorted_set(lang).alias("languages"),
            F.min_by("o", sort_key).alias("fallback"),
        )
    )
    languages = F.coalesce("languages", F.array().cast("array<string>"))
    return (
        term_usage.join(labels, "term", "left")
        .filter(~F.array_contains(languages, V.ENGLISH))
        .select("p", "term", "entities", languages.alias("languages"), "fallback")
    )


def life_date_problems(triples: DataFrame, current_year: int) -> DataFrame:
    """Return ``(human, problem)`` for linked humans with a missing, ambiguous or invalid age."""
    birth = _value_for_predicate(V.BIRTH)
    death = _value_for_predicate(V.DEATH)
    birth_year = year_of_datetime(birth)
    death_year = year_of_datetime(death)
    # The min and max years bound the age, so birth and death dates need not be cross joined.
    is_alive = F.count(death) == 0
    min_age = F.when(is_alive, current_year).otherwise(F.min(death_year)) - F.max(
        birth_year
    )
    max_age = F.when(is_alive, current_year).otherwise(F.max(death_year)) - F.min(
        birth_year
    )
    problems = names_where(
        {
            "no_birth": F.count(birth) == 0,
            "several_births": F.min(birth) != F.max(birth),
            "several_deaths": F.min(death) != F.max(death),
            "unreadable_birth": F.count(birth_year) < F.count(birth),
            "unreadable_death": F.count(death_year) < F.count(death),
            "negative_age": min_age < 0,
            f"over_{V.MAX_PLAUSIBLE_AGE}": max_age > V.MAX_PLAUSIBLE_AGE,
        }
    )
    is_linked_human = F.some(graph.is_human_triple()) & F.some(
        F.col("p") == V.ARTIST_ID
    )
    return (
        triples.filter(F.col("p").isin(V.INSTANCE_OF, V.ARTIST_ID, V.BIRTH, V.DEATH))
        .groupBy(F.col("s").alias("human"))
        .agg(F.when(is_linked_human, problems).alias("problems"))
        .select("human", F.explode("problems").alias("problem"))
    )


def find_non_human_artists(triples: DataFrame) -> DataFrame:
    """Return the names, types and genres of linked entities that have a type but are not human."""
    non_humans = (
        triples.filter(F.col("p") == V.INSTANCE_OF)
        .groupBy("s")
        .agg(F.some(graph.is_human_triple()).alias("human"))
        .filter(~F.col("human"))
        .select("s")
    )
    attribute_triples = triples.filter(F.col("p").isin(V.INSTANCE_OF, V.GENRE))
    attributes = (
        graph.label_objects(
            skew_join(attribute_triples, non_humans, "s", "left_semi"), triples
        )
        .groupBy("s")
        .agg(
            sorted_set(_value_for_predicate(V.INSTANCE_OF, "label")).alias("kinds"),
            sorted_set(_value_for_predicate(V.GENRE, "label")).alias("genres"),
        )
    )
    labelled = non_humans.join(graph.first_labels(triples, non_humans), "s", "left")
    profiles = labelled.join(attributes, "s", "left")
    empty_array = F.array().cast("array<string>")
    return skew_join(graph.values_join(triples), profiles, "s").select(
        F.col("s").alias("entity"),
        "id",
        F.col("label").alias("known_as"),
        F.coalesce("kinds", empty_array).alias("kinds"),
        F.coalesce("genres", empty_array).alias("genres"),
    )
