"""View queries over a directory of snapshot tables. Job output is written to scratch and read back."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions import text
from linernotes.operators import records
from linernotes.plans.harvest.catalog import follower_total
from linernotes.plans.view import build, landings
from linernotes.plans.view.stored import MaterialisedView
from linernotes.sources import files
from linernotes.sources.scratch import scratch_path
from linernotes.sources.tables import (
    SNAPSHOT_YEAR,
    harvest_inputs,
    load_table,
    table_path,
    load_tables,
)

# By default, an incremental refresh merges rows that landed at or after this timestamp.
REFRESH_SINCE = datetime(2021, 1, 11, tzinfo=UTC)


def _read_landed_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed artist records without the ingestion metadata columns."""
    return load_table(spark, data_dir, "landed_artists").drop(*build.LANDING_COLUMNS)


def _read_landed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed facts without the ingestion metadata columns."""
    return load_table(spark, data_dir, "landed_facts").drop(*build.LANDING_COLUMNS)


def artist_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist view from all landed records and facts."""
    return build.build_artist_view(
        _read_landed_artists(spark, data_dir), _read_landed_facts(spark, data_dir)
    )


def refresh_artist_view(
    spark: SparkSession, data_dir: str, since: datetime = REFRESH_SINCE
) -> DataFrame:
    """Materialise the view up to ``since``, merge the remaining rows and return the changes per id."""
    artists, facts = load_tables(spark, data_dir, "landed_artists", "landed_facts")
    is_new = F.col("landed_at") >= since
    view = MaterialisedView(spark, scratch_path(spark, "view"))
    view.merge(artists.filter(~is_new), facts.filter(~is_new))
    return view.merge(artists.filter(is_new), facts.filter(is_new))


def view_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit join fan-out to show why each id has zero, one or multiple view rows."""
    return landings.audit_view_fanout(
        *load_tables(spark, data_dir, "landed_artists", "landed_facts")
    )


def join_artist_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each artist's pseudonyms into one string."""
    return landings.concat_pseudonyms(load_table(spark, data_dir, "landed_facts"))


def join_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each landed record's genres, skipping null and blank values."""
    genres = text.join_non_blank(F.col("genres"), ", ")
    return load_table(spark, data_dir, "landed_artists").select(
        "line_id", genres.alias("genres")
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the multi-valued columns from the landed facts."""
    return records.drop_columns(
        _read_landed_facts(spark, data_dir), build.MULTI_VALUED_COLUMNS
    )


def struct_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the follower count from each landed record's ``followers`` struct."""
    artists = load_table(spark, data_dir, "landed_artists").select(
        "line_id", "followers", "id"
    )
    return records.extract_struct_field(artists, "followers", "total")


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records with the view's column names."""
    artists = records.drop_columns(
        _read_landed_artists(spark, data_dir), build.LINK_COLUMNS
    )
    return build.to_view_records(artists)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed facts."""
    return records.dedup_projected(_read_landed_facts(spark, data_dir))


def dedup_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of the landed records."""
    versions = build.get_artist_versions(_read_landed_artists(spark, data_dir))
    followers_href = F.col("followers.href").alias("followers_href")
    return versions.select(
        "id", "name", "popularity", followers_href, follower_total(), "genres"
    )


def collect_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the Wikidata genres for each id."""
    return build.collect_fact_sets(_read_landed_facts(spark, data_dir)).select(
        "id", "wikidata_genres"
    )


def collect_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the instruments for each id."""
    return build.collect_fact_sets(_read_landed_facts(spark, data_dir)).select(
        "id", "instruments"
    )


def left_join_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each profile with its id's genres."""
    return build.build_biographies(_read_landed_facts(spark, data_dir)).drop(
        "instruments"
    )


def left_join_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each profile with its id's genres and instruments."""
    return build.build_biographies(_read_landed_facts(spark, data_dir))


def right_join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join the landed biographies to catalogue responses, keeping unmatched responses."""
    responses = records.drop_columns(
        load_table(spark, data_dir, "artist_catalog"), build.LINK_COLUMNS
    )
    biographies = build.build_biographies(_read_landed_facts(spark, data_dir))
    return build.join_biographies(biographies, build.to_view_records(responses))


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the view to Parquet and read it back."""
    return files.sink_parquet_overwrite(
        artist_view(spark, data_dir), scratch_path(spark, "view")
    )
