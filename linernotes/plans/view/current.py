"""Current state and version history of each artist, derived from the landed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.arrays import sorted_set
from linernotes.functions.text import null_if_empty
from linernotes.operators.groups import first_per_group, last_record_per_key
from linernotes.operators.ordering import (
    Ordering,
    max_before,
    min_after,
    rows_before,
    with_running_aggregates,
)
from linernotes.operators.skew import skew_join
from linernotes.plans.harvest.catalog import follower_total
from linernotes.plans.view.build import (
    PROFILE_COLUMNS,
    VERSION_COLUMNS,
    to_view_records,
)

# If an artist has several current profiles, the first in this sort order is selected.
_PROFILE_PRECEDENCE = (
    "human",
    "known_as",
    "birth",
    "death",
    "gender",
    "birthplace",
    "age",
)


def get_current_records(landed_artists: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and the given columns from each artist's latest landed record."""
    order_by = ["landed_at", "line_id"]
    records = landed_artists.filter(F.col("id").isNotNull()).select(
        "id", *order_by, *columns
    )
    return last_record_per_key(records, ["id"], order_by).drop(*order_by)


def get_current_facts(landed_facts: DataFrame) -> DataFrame:
    """Return each id's facts from the latest file that contains that id."""
    order_by = ["landed_at", "file_id"]
    latest_files = last_record_per_key(
        landed_facts.select("id", *order_by), ["id"], order_by
    )
    return skew_join(landed_facts, latest_files, latest_files.columns, "left_semi")


def build_current_view(landed_artists: DataFrame, landed_facts: DataFrame) -> DataFrame:
    """Build the view with exactly one row per artist, using its latest record and facts."""
    facts = get_current_facts(landed_facts)
    precedence = [F.asc_nulls_last(name) for name in _PROFILE_PRECEDENCE]
    profiles = first_per_group(facts.select("id", *PROFILE_COLUMNS), ["id"], precedence)
    fact_sets = facts.groupBy("id", "human").agg(
        sorted_set(null_if_empty(F.col("genre"))).alias("wikidata_genres"),
        sorted_set(null_if_empty(F.col("instrument"))).alias("instruments"),
    )
    biographies = profiles.join(fact_sets, ["id", "human"]).select(
        "id", "wikidata_genres", *PROFILE_COLUMNS, "instruments"
    )
    records = to_view_records(get_current_records(landed_artists, *VERSION_COLUMNS))
    return biographies.join(records, "id", "right")


def build_version_history(landed_artists: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each artist's record, with versions numbered from 1.

    Validity periods have no overlaps or gaps, and the current version has a null ``valid_to``.
    """
    values = F.struct("name", "popularity", follower_total(), "genres").alias("values")
    records = landed_artists.filter(F.col("id").isNotNull()).select(
        "id", F.col("landed_at").alias("valid_from"), "line_id", values
    )
    ordering = Ordering(["id"], ["valid_from"])
    with_previous = with_running_aggregates(
        last_record_per_key(records, ["id", "valid_from"], ["line_id"]).drop("line_id"),
        ordering,
        previous=max_before(F.struct("valid_from", "values")),
    )
    changes = with_previous.filter(
        ~F.col("previous.values").eqNullSafe(F.col("values"))
    ).drop("previous")
    periods = with_running_aggregates(
        changes,
        ordering,
        earlier=rows_before(),
        valid_to=min_after(F.col("valid_from")),
    )
    version_no = (F.col("earlier") + 1).cast("int").alias("version_no")
    return periods.select("id", version_no, "valid_from", "valid_to", "values.*")
