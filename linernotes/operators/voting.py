"""Exact plurality voting without summing every vote.

A context votes for many choices, and each ``id`` receives the votes of all its contexts. Only the
top votes of each context are joined; the next highest is an upper bound on the rest (Fagin, Lotem
and Naor, 2003). Ids whose winner could be among the truncated votes are retried at a greater depth.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.operators.skew import fan_out, skew_join
from linernotes.sources.scratch import materialise, materialise_with_metric

SHORTLIST_DEPTH = 4

_DEPTH_GROWTH_FACTOR = 8


def _build_shortlists(
    members: DataFrame, ranked_votes: DataFrame, depth: int
) -> DataFrame:
    """Return each id's candidate ``choices``, or null if the top ``depth`` votes leave too many."""
    in_top_k = F.col("place") <= depth
    has_choice = F.col("choice").isNotNull()
    # A null choice represents all truncated choices and carries their maximum vote.
    entry = F.struct(F.when(in_top_k, F.col("choice")).alias("choice"), "vote")
    top_votes = (
        ranked_votes.filter(F.col("place") <= depth + 1)
        .groupBy("context")
        .agg(
            F.collect_list(entry).alias("head"),
            F.max(F.when(in_top_k, 0).otherwise(F.col("vote"))).alias("rest"),
        )
    )
    partial_sums = (
        fan_out(skew_join(members, top_votes, "context"), "id")
        .select("id", "rest", F.inline("head"))
        .groupBy("id", "choice")
        .agg(F.sum("vote").alias("seen"), F.sum("rest").alias("covered"))
    )
    window = Window.partitionBy("id")
    max_unseen = F.max(F.when(has_choice, 0).otherwise(F.col("seen"))).over(
        window
    ) - F.col("covered")
    best_case = F.struct((-F.col("seen") - max_unseen).alias("lack"), "choice")
    threshold = F.min(
        F.when(has_choice, F.struct((-F.col("seen")).alias("lack"), "choice"))
    ).over(window)
    is_resolved = F.every(has_choice) & (F.count("*") <= depth)
    return (
        partial_sums.withColumn("contends", best_case <= threshold)
        .filter("contends")
        .groupBy("id")
        .agg(F.when(is_resolved, F.collect_list("choice")).alias("choices"))
    )


def plurality_vote(
    members: DataFrame, votes: DataFrame, depth: int = SHORTLIST_DEPTH
) -> DataFrame:
    """Return ``(id, choice, votes)`` for each id's top choice. Ties go to the smallest choice.

    ``members`` holds materialised ``(id, context)`` rows. ``votes`` has one row
    ``(context, choice, vote)`` per context and choice, where ``vote`` is a non-negative integer.
    ``depth`` does not affect the result.
    """
    rank = F.row_number().over(
        Window.partitionBy("context").orderBy(F.desc("vote"), "choice")
    )
    ranked_votes = materialise(votes.withColumn("place", rank))
    pending, shortlists = members, []
    while True:
        shortlist, num_unresolved = materialise_with_metric(
            _build_shortlists(pending, ranked_votes, depth),
            F.count_if(F.isnull("choices")),
        )
        shortlists.append(shortlist)
        if not num_unresolved:
            break
        retry_ids = materialise(shortlist.filter(F.isnull("choices")).select("id"))
        pending = skew_join(members, retry_ids, "id", "left_semi")
        depth = depth * _DEPTH_GROWTH_FACTOR
    candidates = skew_join(members, reduce(DataFrame.union, shortlists), "id").select(
        "id", "context", F.explode("choices").alias("choice")
    )
    return (
        skew_join(candidates, ranked_votes, ["context", "choice"])
        .groupBy("id", "choice")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("id")
        .agg(
            F.min_by("choice", F.struct(-F.col("votes"), "choice")).alias("choice"),
            F.max("votes").alias("votes"),
        )
    )
