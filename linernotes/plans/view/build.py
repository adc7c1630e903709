"""Build the artist view, with one row per combination of artist record version and profile.

The view is not unique on ``id``. For example, a new follower count adds a version and a second
birthplace adds a profile. Columns that are not named here pass through from both inputs.
"""

from pyspark.sql import DataFrame

from linernotes.functions.arrays import sorted_set
from linernotes.operators.records import dedup_projected, extract_struct_field
from linernotes.operators.skew import skew_join

# Columns excluded from artist records and from profiles, respectively.
LINK_COLUMNS = ("external_urls", "href", "images", "type", "uri")
MULTI_VALUED_COLUMNS = ("instrument", "genre", "pseudonym")

# Ingestion metadata columns that record where and when each row landed.
LANDING_COLUMNS = ("line_id", "file_id", "landed_at")

VERSION_COLUMNS = ("followers", "genres", "name", "popularity")
PROFILE_COLUMNS = ("age", "birth", "birthplace", "death", "gender", "human", "known_as")


def get_artist_versions(artists: DataFrame) -> DataFrame:
    """Drop the link and image columns and deduplicate the artist records."""
    return dedup_projected(artists, LINK_COLUMNS)


def to_view_records(versions: DataFrame) -> DataFrame:
    """Flatten ``followers`` to its total and rename ``genres`` to match the view schema."""
    flattened = extract_struct_field(versions, "followers", "total")
    return flattened.withColumnRenamed("genres", "spotify_genres")


def get_fact_profiles(facts: DataFrame) -> DataFrame:
    """Drop the genre, instrument and pseudonym columns and deduplicate the facts."""
    return dedup_projected(facts, MULTI_VALUED_COLUMNS)


def collect_fact_sets(facts: DataFrame) -> DataFrame:
    """Collect each id's distinct genres and instruments into sorted arrays, empty if it has none."""
    return facts.groupBy("id").agg(
        sorted_set("genre").alias("wikidata_genres"),
        sorted_set("instrument").alias("instruments"),
    )


def build_biographies(facts: DataFrame) -> DataFrame:
    """Join each profile with its id's genres and instruments, placing ``instruments`` last."""
    joined = collect_fact_sets(facts).join(get_fact_profiles(facts), "id")
    renamed = joined.withColumnRenamed("instruments", "_instruments")
    return renamed.withColumn("instruments", renamed["_instruments"]).drop(
        "_instruments"
    )


def join_biographies(biographies: DataFrame, records: DataFrame) -> DataFrame:
    """Right join biographies to records on ``id``.

    Unmatched records get null biography columns, and unmatched biographies are dropped.
    Conflicting column names are prefixed with ``fact_`` on the biography side.
    """
    conflicts = (set(biographies.columns) & set(records.columns)) - {"id"}
    renamed = biographies.withColumnsRenamed(
        {name: f"fact_{name}" for name in conflicts}
    )
    return skew_join(renamed, records, "id", "right")


def build_artist_view(artists: DataFrame, facts: DataFrame) -> DataFrame:
    """Build the view from artist records and facts. Duplicates and row order have no effect."""
    return join_biographies(
        build_biographies(facts), to_view_records(get_artist_versions(artists))
    )
