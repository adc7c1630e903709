"""Pattern matching and joins over ``(s, p, o, lang)`` RDF triples. Entities are keyed by ``s``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes import vocabulary as V
from linernotes.operators.reachability import shortest_path_lengths
from linernotes.operators.skew import skew_join


def is_human_triple() -> Column:
    """Return a condition matching triples that declare their subject an instance of human."""
    return (F.col("p") == V.INSTANCE_OF) & (F.col("o") == V.HUMAN)


def triple_pattern(
    triples: DataFrame, predicate: str, obj: str | None = None
) -> DataFrame:
    """Return ``(s, o)`` for the triples matching the predicate and, if given, the object."""
    matches = triples.filter(F.col("p") == predicate).select("s", "o")
    return matches if obj is None else matches.filter(F.col("o") == obj)


def subjects_with(
    triples: DataFrame, predicate: str, obj: str | None = None
) -> DataFrame:
    """Return the distinct subjects that match the pattern."""
    return triple_pattern(triples, predicate, obj).select("s").distinct()


def language_filter(triples: DataFrame, language: str = V.ENGLISH) -> DataFrame:
    """Return ``(s, label)`` for labels with this exact language tag, excluding regional variants."""
    return triple_pattern(triples.filter(F.col("lang") == language), V.LABEL).toDF(
        "s", "label"
    )


def filter_by_subject(
    statements: DataFrame, entities: DataFrame, column: str = "s"
) -> DataFrame:
    """Keep the statements whose subject appears in ``entities[column]``."""
    return skew_join(
        statements, entities.select(column).toDF("s").distinct(), "s", "left_semi"
    )


def first_labels(triples: DataFrame, terms: DataFrame, column: str = "s") -> DataFrame:
    """Return the lexicographically first English ``label`` for each term in ``terms[column]``."""
    labels = filter_by_subject(language_filter(triples), terms, column).toDF(
        column, "label"
    )
    return labels.groupBy(column).agg(F.min("label").alias("label"))


def values_join(triples: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return distinct ``(s, id)`` links from entities to artist ids, limited to ``ids`` if given."""
    links = triple_pattern(triples, V.ARTIST_ID).toDF("s", "id")
    if ids is not None:
        links = skew_join(links, ids.select("id").distinct(), "id", "left_semi")
    return links.select("s", "id").distinct()


def exists_semi_join(
    entities: DataFrame, triples: DataFrame, predicate: str, obj: str | None = None
) -> DataFrame:
    """Keep the rows whose entity matches the pattern. Multiple matches don't duplicate a row."""
    return skew_join(entities, subjects_with(triples, predicate, obj), "s", "left_semi")


def star_pattern_join(
    entities: DataFrame, triples: DataFrame, **predicates: str
) -> DataFrame:
    """Inner-join every predicate to each entity, producing a row per combination of objects."""
    for output_col, predicate in predicates.items():
        objects = triple_pattern(triples, predicate).toDF("s", output_col).distinct()
        entities = skew_join(entities, objects, "s")
    return entities


def subclass_closure(
    triples: DataFrame, predicate: str = V.SUBCLASS_OF, root: str = V.ARTIST
) -> DataFrame:
    """Return ``(node, depth)`` for the root and its descendants via ``predicate``. Cycle-safe."""
    reversed_edges = triple_pattern(triples, predicate).toDF("dst", "src")
    root_df = triples.sparkSession.sql("VALUES (:root)", {"root": root}).toDF("node")
    return shortest_path_lengths(reversed_edges, root_df).withColumnRenamed(
        "hops", "depth"
    )


def occupation_filter(
    entities: DataFrame, triples: DataFrame, classes: DataFrame
) -> DataFrame:
    """Keep the rows whose entity has an occupation in the ``node`` column of ``classes``."""
    occupations = triple_pattern(triples, V.OCCUPATION)
    matches = skew_join(
        occupations, classes.select(F.col("node").alias("o")), "o", "left_semi"
    )
    return skew_join(entities, matches.select("s").distinct(), "s", "left_semi")


def label_objects(statements: DataFrame, triples: DataFrame) -> DataFrame:
    """Join each English ``label`` of the object ``o``, dropping rows whose object has none."""
    labels = filter_by_subject(language_filter(triples), statements, "o").toDF(
        "o", "label"
    )
    return skew_join(statements, labels.distinct(), "o")


def left_join_values(
    entities: DataFrame, values: DataFrame, output_col: str
) -> DataFrame:
    """Left-join distinct ``(s, value)`` pairs, giving one row per value or one row with null."""
    return skew_join(entities, values.toDF("s", output_col).distinct(), "s", "left")


def optional_literal(
    entities: DataFrame, triples: DataFrame, predicate: str, output_col: str
) -> DataFrame:
    """Left-join the predicate's raw object values, in any language."""
    return left_join_values(entities, triple_pattern(triples, predicate), output_col)


def optional_own_label(
    entities: DataFrame, triples: DataFrame, output_col: str
) -> DataFrame:
    """Left-join the entity's own English labels."""
    return left_join_values(entities, language_filter(triples), output_col)


def optional_linked_label(
    entities: DataFrame, triples: DataFrame, predicate: str, output_col: str
) -> DataFrame:
    """Left-join the English labels of the predicate's objects.

    Labels are resolved before the outer join, so an unlabelled object adds no null row.
    """
    labelled = label_objects(triple_pattern(triples, predicate), triples)
    return left_join_values(entities, labelled.select("s", "label"), output_col)
