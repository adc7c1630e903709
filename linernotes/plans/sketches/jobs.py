"""Jobs that persist sketches so that later queries can avoid rescanning the source tables."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.operators.bloom import build_filter
from linernotes.operators.triples import triple_pattern
from linernotes.plans.sketches.estimates import build_daily_sketches
from linernotes.sources.files import sink_parquet_overwrite
from linernotes.sources.tables import read_table
from linernotes.vocabulary import ARTIST_ID


def sketch_days(spark: SparkSession, id_messages: str, sketches: str) -> DataFrame:
    """Overwrite the stored daily sketches from an id topic snapshot and return them."""
    messages = read_table(spark, id_messages, "id_messages")
    return sink_parquet_overwrite(build_daily_sketches(messages), sketches)


def summarise_graph_ids(spark: SparkSession, graph: str, summary: str) -> DataFrame:
    """Overwrite the stored Bloom filter of the graph's artist ids and return it."""
    artist_links = triple_pattern(read_table(spark, graph, "triples"), ARTIST_ID)
    return sink_parquet_overwrite(build_filter(artist_links, "o"), summary)
