"""The biography query: extract biographical facts for artist ids from the knowledge graph.

An entity is eligible if it is a human with a country and an occupation in the artist hierarchy.
It yields one fact per combination of field values; a column is null only if the field has no value.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes import vocabulary as V
from linernotes.functions.dates import age_in_years
from linernotes.operators import triples as graph
from linernotes.operators.skew import fan_out, skew_join
from linernotes.schemas import FACT_COLUMNS
from linernotes.sources.scratch import materialise

# Field-to-predicate mappings. Own fields use the object itself; linked fields its English label.
OWN_FIELDS = {
    "known_as": V.LABEL,
    "pseudonym": V.PSEUDONYM,
    "birth": V.BIRTH,
    "death": V.DEATH,
}
LINKED_FIELDS = {
    "gender": V.GENDER,
    "genre": V.GENRE,
    "instrument": V.INSTRUMENT,
    "birthplace": V.BIRTHPLACE,
}
FIELDS = ("id", *OWN_FIELDS, *LINKED_FIELDS)

_MULTI_VALUED_FIELDS = ("genre", "instrument", "pseudonym")


def _is_field_triple() -> Column:
    """Return a condition matching triples that supply a biography field value."""
    p = F.col("p")
    predicates = [*OWN_FIELDS.values(), *LINKED_FIELDS.values()]
    return p.isin(predicates) & ((p != V.LABEL) | (F.col("lang") == V.ENGLISH))


def count_combinations(counts: Iterable[Column]) -> Column:
    """Return the fact row count: the product of per-field value counts, treating zero as one."""
    return reduce(operator.mul, [F.greatest(count, F.lit(1)) for count in counts])


def entity_eligibility_flags(triples: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the ``human``, ``citizen`` and ``artistic`` flags for each entity.

    Entities with no human, country or occupation triple are omitted.
    """
    p = F.col("p")
    relevant_triples = triples.filter(
        graph.is_human_triple() | p.isin(V.COUNTRY, V.OCCUPATION)
    )
    artist_classes = graph.subclass_closure(triples).toDF("o", "depth")
    return (
        skew_join(
            graph.filter_by_subject(relevant_triples, entities),
            artist_classes,
            "o",
            "left",
        )
        .groupBy("s")
        .agg(
            F.some(p == V.INSTANCE_OF).alias("human"),
            F.some(p == V.COUNTRY).alias("citizen"),
            F.some((p == V.OCCUPATION) & F.col("depth").isNotNull()).alias("artistic"),
        )
    )


def eligible_links(triples: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return the materialised ``(s, id)`` links of eligible entities, limited to ``ids`` if given.

    Each step is materialised so Spark can tell when the entity set is small enough to filter the
    graph without a shuffle.
    """
    requested_ids = None if ids is None else materialise(ids.select("id").distinct())
    links = materialise(graph.values_join(triples, requested_ids))
    eligible = entity_eligibility_flags(triples, links).filter(
        "human AND citizen AND artistic"
    )
    return materialise(links.join(eligible, "s", "left_semi"))


def field_values(triples: DataFrame, links: DataFrame) -> DataFrame:
    """Return long-format ``(s, field, value)`` rows for the linked entities, keeping duplicates."""
    p = F.col("p")
    field_triples = materialise(
        graph.filter_by_subject(triples.filter(_is_field_triple()), links).select(
            "s", "p", "o"
        )
    )
    fields = OWN_FIELDS | LINKED_FIELDS
    field_name = F.coalesce(
        *[F.when(p == predicate, name) for name, predicate in fields.items()]
    )
    own_values = field_triples.filter(p.isin(*OWN_FIELDS.values()))
    linked_values = graph.label_objects(
        field_triples.filter(p.isin(*LINKED_FIELDS.values())), triples
    )
    return (
        links.select("s", F.lit("id").alias("field"), F.col("id").alias("value"))
        .union(own_values.select("s", field_name, "o"))
        .union(linked_values.select("s", field_name, "label"))
    )


def artist_facts(
    triples: DataFrame, ids: DataFrame | None = None, current_year: int | None = None
) -> DataFrame:
    """Return the distinct facts for the given ids, or for all ids in the graph.

    Ages of living artists are computed as of ``current_year``, which defaults to this year.
    """
    links = eligible_links(triples, ids)
    values = materialise(field_values(triples, links).distinct())
    facts = fan_out(links, "s")
    # The first joins share one partitioning. Multi-valued fields multiply rows, so they are joined
    # last, with skew joins that can split a high-fan-out entity across partitions.
    for name in sorted(FIELDS[1:], key=_MULTI_VALUED_FIELDS.__contains__):
        join_fn = skew_join if name in _MULTI_VALUED_FIELDS else DataFrame.join
        field_rows = values.filter(F.col("field") == name).select(
            "s", F.col("value").alias(name)
        )
        facts = join_fn(facts, field_rows, "s", "left")
    age = age_in_years(F.col("birth"), F.col("death"), current_year)
    return facts.withColumns({"human": F.col("s"), "age": age}).select(*FACT_COLUMNS)
