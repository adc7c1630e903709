"""Tests that every query with a SQL equivalent returns the same columns and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linernotes.plans.enrich import sql as enrich
from linernotes.plans.graph import sql as graph
from linernotes.plans.harvest import sql as harvest
from linernotes.plans.network import sql as network
from linernotes.plans.reports import sql as reports
from linernotes.plans.view import sql as view
from linernotes.queries import snapshot_queries
from linernotes.streaming import sql as streaming
from tests.compare import assert_matches_sql

QUERIES = snapshot_queries()
STATEMENTS = {
    name.lower(): statement
    for module in (harvest, enrich, view, graph, reports, network, streaming)
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Return a future per selected comparison, run concurrently as small queries mostly wait."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "refresh_artist_view",
        "subclass_cycles",
        "collaboration_components",
        "collaboration_pagerank",
        "artist_communities",
        "frequent_artist_sets",
        "approx_heavy_artists",
        "graph_id_prefilter",
        "predict_artist_popularity",
        "cluster_playlists_by_genre",
        "learn_artist_entity_links",
        "stream_harvest_bursts",
    ],
)
def test_counting_and_iterative_jobs_handle_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
