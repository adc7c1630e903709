"""Link catalogue artists to graph entities with a model trained on the graph's existing links.

Entities with an exact or fuzzy name match are described by a few boolean features. Entities with
the same name and features are indistinguishable, so they form one candidate. It is a positive
example if any member is the linked entity, and its confidence is split among the members. This
bounds an artist's candidates per matching name and genre, however common the name is.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes import vocabulary as V
from linernotes.operators import triples as graph
from linernotes.operators.groups import first_per_group
from linernotes.operators.similarity import fuzzy_match_texts
from linernotes.operators.skew import skew_join
from linernotes.plans.graph.identities import get_entity_names, normalise_names
from linernotes.plans.harvest.catalog import get_latest_records
from linernotes.plans.models.holdout import is_held_out
from linernotes.sources.scratch import materialise, materialise_with_metric

MIN_FUZZY_NAME_LENGTH = 6
# The model abstains unless its best candidate is at least as likely to be right as wrong.
MIN_CONFIDENCE = 0.5

_ENTITY_FEATURES = ("is_label", "is_typed", "has_genre", "has_instrument")
_FEATURES = (*_ENTITY_FEATURES, "is_exact", "shares_genre", "is_taken", "has_twin")
_RIDGE_PENALTY = 0.001
_DECIMALS = 4


def _group_entities(
    triples: DataFrame, entity_names: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each entity a ``group`` keyed by name and features, plus one for each ``genre``."""
    p = F.col("p")
    features = (
        triples.filter(p.isin(V.INSTANCE_OF, V.GENRE, V.INSTRUMENT))
        .groupBy("s")
        .agg(
            F.some(p == V.INSTANCE_OF).alias("is_typed"),
            F.some(p == V.GENRE).alias("has_genre"),
            F.some(p == V.INSTRUMENT).alias("has_instrument"),
        )
    )
    id_bounds = links.groupBy("s").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    distinct_names = entity_names.groupBy("s", "name").agg(
        F.some(p == V.LABEL).alias("is_label")
    )
    entities = skew_join(
        distinct_names, features.join(id_bounds, "s", "full"), "s", "left"
    ).fillna(False)
    genres = graph.label_objects(graph.triple_pattern(triples, V.GENRE), triples)
    by_genre = skew_join(
        entities, genres.select("s", F.col("label").alias("genre")).distinct(), "s"
    )
    group_id = F.xxhash64(
        F.to_json(F.struct("name", "genre", *_ENTITY_FEATURES, F.isnull("first_id")))
    )
    return entities.unionByName(by_genre, allowMissingColumns=True).withColumn(
        "group", group_id
    )


def _generate_candidates(
    artists: DataFrame, triples: DataFrame, links: DataFrame
) -> DataFrame:
    """Return candidate groups per ``id``, with their first member ``s``, size, features and label."""
    artist_names = normalise_names(artists)
    entity_names = normalise_names(get_entity_names(triples))
    matches = fuzzy_match_texts(
        artist_names.select("name"), entity_names.select("name"), MIN_FUZZY_NAME_LENGTH
    )
    tags = F.array_union(F.array(F.lit(None)), F.coalesce("genres", F.array()))
    probes = skew_join(
        artist_names.withColumnRenamed("name", "left"), matches, "left"
    ).select(
        "id", "distance", F.col("right").alias("name"), F.explode(tags).alias("genre")
    )
    join_key = F.struct("name", "genre").alias("key")
    members = materialise(_group_entities(triples, entity_names, links))
    groups = members.groupBy("group", join_key, *_ENTITY_FEATURES).agg(
        F.min("s").alias("s"),
        F.count("*").alias("members"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )
    positives = (
        members.join(links, "s")
        .select("id", "group", F.lit(1.0).alias("label"))
        .distinct()
    )
    # Exclude the artist's own link from the features to avoid label leakage.
    has_only_own_link = (F.col("first_id") == F.col("id")) & (
        F.col("last_id") == F.col("id")
    )
    candidates = skew_join(
        probes.select("id", "distance", join_key), groups, "key"
    ).withColumns(
        {
            "is_exact": F.col("distance") == 0,
            "shares_genre": F.col("key.genre").isNotNull(),
            "is_taken": F.col("first_id").isNotNull() & ~has_only_own_link,
            "has_twin": F.col("members") > 1,
        }
    )
    # Deduplicate groups with the same first member, preferring the smallest, then the best match.
    sort_keys = [
        "members",
        "distance",
        F.desc("shares_genre"),
        F.desc("is_label"),
        "group",
    ]
    deduplicated = first_per_group(candidates, ["id", "s"], sort_keys)
    labelled = deduplicated.join(positives, ["id", "group"], "left").fillna(
        0.0, "label"
    )
    return labelled.select("id", "s", "members", *_FEATURES, "label")


def _fit_confidence_model(candidates: DataFrame, links: DataFrame) -> Column:
    """Fit a logistic regression on linked artists' candidates and return its scoring expression.

    If the training data lacks either class, fall back to accepting only unique exact name matches.
    """
    # Aggregate identical examples into at most 512 weighted rows. Sorting them in a single
    # partition makes the coefficients deterministic.
    examples, labels = materialise_with_metric(
        candidates.join(links.select("id").distinct(), "id", "left_semi")
        .groupBy(*_FEATURES, "label")
        .count()
        .repartition(1)
        .sortWithinPartitions(*_FEATURES, "label"),
        F.collect_set("label"),
    )
    if len(labels) < 2:
        return F.when(F.col("is_exact") & ~F.col("has_twin"), MIN_CONFIDENCE).otherwise(
            0.0
        )
    features = [F.col(name).cast("double") for name in _FEATURES]
    regression = LogisticRegression(weightCol="count", regParam=_RIDGE_PENALTY)
    model = regression.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    weighted = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return F.round(
        1 / (1 + F.exp(-sum(weighted) - model.intercept)) / F.col("members"), _DECIMALS
    )


def predict_entity_links(catalog: DataFrame, triples: DataFrame) -> DataFrame:
    """Predict the most likely entity for each artist without a training link, or null to abstain.

    The links of held-out artists are hidden from the model and used only to compute ``correct``.
    """
    links = graph.values_join(triples)
    training_links = links.filter(~is_held_out())
    holdout_links = links.filter(is_held_out())
    artists = get_latest_records(catalog, "name", "genres").drop("reply_id")
    candidates = materialise(_generate_candidates(artists, triples, training_links))
    scored = candidates.withColumn(
        "confidence", _fit_confidence_model(candidates, training_links)
    )
    confident = scored.filter(F.col("confidence") >= MIN_CONFIDENCE).select(
        "id", "s", "confidence"
    )
    predictions = first_per_group(confident, ["id"], [F.desc("confidence"), "s"])
    evaluation = (
        skew_join(holdout_links.toDF("linked", "id"), predictions, "id", "left")
        .groupBy("id")
        .agg(F.some(F.col("s").eqNullSafe(F.col("linked"))).alias("correct"))
    )
    return (
        artists.select("id")
        .join(training_links.select("id").distinct(), "id", "left_anti")
        .join(predictions.withColumnRenamed("s", "entity"), "id", "left")
        .join(evaluation, "id", "left")
    )
