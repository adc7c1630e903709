"""Tests for graph storage and for graph queries that have no SQL equivalent."""

import unicodedata

from linernotes.plans.enrich.biography import artist_facts
from linernotes.plans.enrich.sql import ARTIST_FACTS
from linernotes.plans.graph import hierarchy, queries
from linernotes.plans.graph.snapshot import load_graph
from linernotes.plans.harvest.sql import RECORDS_CTE
from linernotes.schemas import TABLES
from linernotes.sources.tables import read_table, table_path
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    fetch_rows,
    is_one_edit_apart,
)

UNLINKED_ARTISTS = f"""
WITH {RECORDS_CTE}
SELECT id, name FROM records WHERE id NOT IN (SELECT o FROM triples WHERE p = 'P1902')"""

UNLINKED_ENTITIES = """
SELECT s, o FROM triples
WHERE p IN ('label', 'P742') AND s IN (SELECT s FROM triples WHERE p = 'P31')
      AND s NOT IN (SELECT s FROM triples WHERE p = 'P1902')"""


def normalise_names(rows):
    for key, name in rows:
        decomposed = unicodedata.normalize("NFKD", name or "")
        unaccented = "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
        if words := unaccented.lower().split():
            yield key, " ".join(words)


def test_load_graph_overwrites_existing_graph_with_queryable_output(
    spark, tmp_path, awkward_dir, sample_dir
):
    graph_path = tmp_path / "graph"
    for source_dir in (awkward_dir, sample_dir):
        load_graph(spark, table_path(source_dir, "triples"), str(graph_path))
    expected_partitions = {
        f"p={p}" for (p,) in fetch_rows(sample_dir, "SELECT DISTINCT p FROM triples")
    }
    assert {
        partition.name for partition in graph_path.glob("p=*")
    } == expected_partitions
    facts = artist_facts(
        read_table(spark, str(graph_path), "triples"), current_year=2021
    )
    assert_matches_sql(facts, ARTIST_FACTS, sample_dir)


def test_transitive_closure_accepts_custom_predicate_and_root(spark):
    triples = [
        ("b", "part of", "a", None),
        ("c", "P279", "a", None),
        ("x", "P106", "b", None),
    ]
    actual = hierarchy.count_class_members(
        spark.createDataFrame(triples, TABLES["triples"]), "part of", "a"
    )
    assert_rows_equal(actual, [("a", 0, 0), ("b", 1, 1)])


def test_name_linking_matches_brute_force_comparison(spark, data_dir):
    entities = list(normalise_names(fetch_rows(data_dir, UNLINKED_ENTITIES)))
    expected = {}
    for id, name in normalise_names(fetch_rows(data_dir, UNLINKED_ARTISTS)):
        for entity, entity_name in entities:
            if name == entity_name:
                expected[id, entity] = 0
            elif min(len(name), len(entity_name)) >= 8 and is_one_edit_apart(
                name, entity_name
            ):
                expected.setdefault((id, entity), 1)
    assert expected
    links = queries.link_artists_by_name(spark, data_dir)
    assert_rows_equal(links, [(*pair, distance) for pair, distance in expected.items()])
