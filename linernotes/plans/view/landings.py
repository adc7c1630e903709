"""Aggregations over the landed tables that audit the view or make it cheaper to build."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.arrays import names_where, sorted_set
from linernotes.functions.text import is_filled, join_non_blank, non_blank
from linernotes.plans.view.build import (
    LANDING_COLUMNS,
    PROFILE_COLUMNS,
    VERSION_COLUMNS,
)


def get_distinct_values(df: DataFrame, column: str, key: str = "id") -> DataFrame:
    """Return the distinct key-value pairs, excluding null and empty values."""
    return df.filter(is_filled(F.col(column))).select(key, column).distinct()


def compact_facts(landed_facts: DataFrame) -> DataFrame:
    """Deduplicate facts, adding a ``copies`` count and the first and last landing timestamps."""
    return landed_facts.groupBy(*landed_facts.drop(*LANDING_COLUMNS).columns).agg(
        F.count("*").alias("copies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def concat_pseudonyms(facts: DataFrame, separator: str = " | ") -> DataFrame:
    """Concatenate and count each id's distinct non-blank pseudonyms, which the view omits."""
    collected = facts.groupBy("id").agg(sorted_set("pseudonym").alias("values"))
    return collected.select(
        "id",
        join_non_blank(F.col("values"), separator).alias("pseudonyms"),
        F.size(non_blank(F.col("values"))).alias("pseudonym_count"),
    )


def _count_variants(
    df: DataFrame, columns: Sequence[str], count_column: str
) -> DataFrame:
    """Count the distinct combinations of ``columns`` per id and flag the columns that vary."""
    # Wrap each value in a struct so that min and max do not skip nulls.
    varying_flags = [
        (F.min(F.struct(name)) != F.max(F.struct(name))).alias(name) for name in columns
    ]
    variants = df.filter(F.col("id").isNotNull()).select("id", *columns).distinct()
    return variants.groupBy("id").agg(F.count("*").alias(count_column), *varying_flags)


def audit_view_fanout(artists: DataFrame, facts: DataFrame) -> DataFrame:
    """Report each id's view row count, version and profile counts, and varying columns."""
    counts = _count_variants(artists, VERSION_COLUMNS, "versions").join(
        _count_variants(facts, PROFILE_COLUMNS, "profiles"), "id", "full"
    )
    versions = F.col("versions")
    profiles = F.col("profiles")
    status = F.when(versions == 0, "orphan_facts").when(profiles == 0, "no_facts")
    varying = names_where(
        {name: F.col(name) for name in sorted(VERSION_COLUMNS + PROFILE_COLUMNS)}
    )
    return counts.fillna(0, ["versions", "profiles"]).select(
        "id",
        versions,
        profiles,
        (versions * F.greatest(profiles, F.lit(1))).alias("view_rows"),
        status.otherwise("matched").alias("status"),
        varying.alias("varying"),
    )
