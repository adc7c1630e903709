"""Reports on artist demographics, countries and follower growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes import vocabulary as V
from linernotes.functions.dates import decade_of_datetime, utc_day, week_start
from linernotes.functions.text import is_filled, null_if_empty
from linernotes.operators import triples as graph
from linernotes.operators.groups import last_record_per_key
from linernotes.operators.ordering import Ordering, sum_before, with_running_aggregates
from linernotes.operators.skew import skew_join
from linernotes.plans.harvest.catalog import follower_total, get_latest_records
from linernotes.plans.view.current import get_current_records
from linernotes.plans.view.landings import get_distinct_values
from linernotes.sources.scratch import materialise


def plausible_age() -> Column:
    """Return a fact's ``age`` if it is within the plausible human range, otherwise null."""
    return F.when(F.col("age").between(0, V.MAX_PLAUSIBLE_AGE), F.col("age"))


def build_demographics_cube(facts: DataFrame, landed_artists: DataFrame) -> DataFrame:
    """Artists and their followers by every subset of genre, gender and decade of birth."""
    dimensions = {
        "genre": null_if_empty(F.col("genre")),
        "gender": null_if_empty(F.col("gender")),
        "decade": decade_of_datetime(F.col("birth")),
    }
    cells = facts.select(
        "id",
        *[
            F.coalesce(value, F.lit("unknown")).alias(dim)
            for dim, value in dimensions.items()
        ]
    ).distinct()
    # Null marks a rolled-up dimension. After deduplication, each id counts once per group.
    for dim in dimensions:
        cells = cells.withColumn(dim, F.explode(F.array(dim, F.lit(None))))
    followers = get_current_records(landed_artists, follower_total())
    totals = (
        skew_join(cells.distinct(), followers, "id")
        .groupBy(*dimensions)
        .agg(F.count("*").alias("artists"), F.sum("followers").alias("followers"))
    )
    grouping_set = F.concat_ws(
        ",", *[F.when(F.col(dim).isNotNull(), dim) for dim in dimensions]
    )
    grouped_by = F.coalesce(null_if_empty(grouping_set), F.lit("none")).alias(
        "grouped_by"
    )
    return totals.select(grouped_by, "*").fillna("all").fillna(0)


def aggregate_by_country(triples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the count, total followers and mean popularity of catalogued humans per country."""
    humans = graph.exists_semi_join(
        graph.values_join(triples), triples, V.INSTANCE_OF, V.HUMAN
    )
    artist_countries = graph.star_pattern_join(humans, triples, country=V.COUNTRY)
    records = get_latest_records(catalog, follower_total(), "popularity")
    totals = (
        skew_join(artist_countries.select("id", "country").distinct(), records, "id")
        .groupBy("country")
        .agg(
            F.count("*").alias("artists"),
            F.coalesce(F.sum("followers"), F.lit(0)).alias("followers"),
            F.avg("popularity").alias("mean_popularity"),
        )
    )
    return graph.first_labels(triples, totals, "country").join(
        totals, "country", "right"
    )


def summarise_ages_by_genre(facts: DataFrame) -> DataFrame:
    """Summarise current ages and ages at death separately per genre, counting each person once."""
    is_deceased = is_filled(F.col("death"))
    age_at_death = F.max(F.when(is_deceased, plausible_age()))
    people = facts.groupBy("human").agg(
        F.some(is_deceased).alias("deceased"),
        F.when(F.some(is_deceased), age_at_death)
        .otherwise(F.max(plausible_age()))
        .alias("age"),
    )
    genres = get_distinct_values(facts, "genre", key="human")
    # Spark's exact median keeps a count per distinct value, which is cheap for low-cardinality ages.
    return (
        skew_join(genres, people.filter(F.col("age").isNotNull()), "human")
        .groupBy("genre", "deceased")
        .agg(
            F.count("*").alias("people"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.avg("age").alias("mean_age"),
            F.median("age").alias("median_age"),
        )
    )


def compute_weekly_growth(landed_artists: DataFrame) -> DataFrame:
    """Return each artist's followers per UTC week, with the week-over-week gain and its rank."""
    week = week_start(utc_day(F.col("landed_at"))).alias("week_start")
    records = landed_artists.select(
        "id", week, "landed_at", "line_id", follower_total()
    ).dropna()
    weekly = last_record_per_key(
        records, ["id", "week_start"], ["landed_at", "line_id"]
    )
    window = Window.partitionBy("id").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    previous_followers = F.when(is_consecutive_week, F.lag("followers").over(window))
    gain = F.col("followers") - previous_followers
    gains = materialise(
        weekly.select(
            "id",
            "week_start",
            "followers",
            gain.alias("gain"),
            F.try_divide(gain, previous_followers).alias("growth"),
        )
    )
    gain_counts = (
        gains.filter(F.col("gain").isNotNull()).groupBy("week_start", "gain").count()
    )
    ranks = with_running_aggregates(
        gain_counts,
        Ordering(["week_start"], [-F.col("gain")]),
        ahead=sum_before(F.col("count")),
    )
    return skew_join(gains, ranks, ["week_start", "gain"], "left").select(
        *gains.columns, (F.col("ahead") + 1).alias("gain_rank")
    )
