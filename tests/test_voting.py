"""Test that plurality voting is exact and avoids a member-by-choice fan-out per context."""

from collections import Counter, defaultdict
from random import Random

import pytest

from linernotes.operators.voting import plurality_vote
from linernotes.plans.models.genre import predict_genres
from tests.compare import assert_rows_equal
from tests.costs import stages_run


@pytest.mark.parametrize("depth", [1, 100])
def test_plurality_vote_matches_brute_force(spark, depth):
    rng = Random(1)
    votes = [(n, f"c{m}", rng.randrange(4)) for n in range(9) for m in range(n, 20)]
    # "z" ranks second in both contexts but has the highest combined total.
    votes += [(20, "x", 5), (20, "z", 4), (21, "y", 5), (21, "z", 4)]
    members = [
        (member_id, n)
        for member_id in range(40)
        for n in rng.sample(range(10), member_id % 4 + 1)
    ]
    members += [(40, 20), (40, 21), (41, 99)]
    totals = defaultdict(Counter)
    for member_id, context in members:
        totals[member_id].update(
            {
                choice: vote
                for vote_context, choice, vote in votes
                if vote_context == context
            }
        )
    expected = [
        (member_id, *min(vote_counts.items(), key=lambda entry: (-entry[1], entry[0])))
        for member_id, vote_counts in totals.items()
        if vote_counts
    ]
    actual_df = plurality_vote(
        spark.createDataFrame(members, "id long, context long"),
        spark.createDataFrame(votes, "context long, choice string, vote long"),
        depth,
    )
    assert_rows_equal(actual_df, expected)


def test_predict_genres_avoids_join_fanout_on_common_tag(spark):
    artists_df = spark.range(4_000).selectExpr("id AS n", "concat(id, 'x') AS id")
    items_expr = "array(named_struct('track', named_struct('artists', array(struct(id))))) AS items"
    playlists_df = artists_df.selectExpr("id AS playlist_id", items_expr)
    catalog_df = artists_df.selectExpr(
        "n AS reply_id", "id", "array('common') AS genres"
    )
    facts_df = artists_df.filter("n < 2000").selectExpr(
        "id", "if(n < 9, 'rock', md5(id)) AS genre"
    )
    with stages_run(spark) as stages:
        predictions = predict_genres(playlists_df, catalog_df, facts_df).collect()
    assert [row.predicted_genre for row in predictions] == ["rock"] * 2_000
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 5_000_000
