"""Expand ``(request_id, body)`` requests, where each body lists comma-separated playlist URIs.

Each credit in a requested playlist is one appearance. A playlist listed twice is expanded twice,
and requests are processed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.numbers import floor_div
from linernotes.functions.text import is_playlist_uri, split_trim_list
from linernotes.operators.ordering import (
    ROWS_PER_CHUNK,
    Ordering,
    fixed_size_batches,
    sum_before,
    with_running_aggregates,
)
from linernotes.operators.records import skip_empty_payloads
from linernotes.operators.skew import fan_out, skew_join
from linernotes.plans.harvest.playlists import credited_ids, distinct_credited_ids
from linernotes.sources.files import file_name
from linernotes.sources.scratch import materialise
from linernotes.vocabulary import CATALOG_BATCH_SIZE

TOKENS_PER_TASK = 64


def tokenise_requests(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, pos, token)`` for every token, including empty and duplicate tokens."""
    tokens = F.posexplode(split_trim_list(F.col("body"))).alias("pos", "token")
    return skip_empty_payloads(requests, "body").select("request_id", tokens)


def _token_bucket() -> Column:
    return floor_div(F.col("pos"), TOKENS_PER_TASK)


def lookup_playlists(requests: DataFrame, playlists: DataFrame) -> DataFrame:
    """Return ``(request_id, pos, playlist_id, ids, credits)`` for each token matching a playlist.

    ``credits`` is the number of ids, computed before the join so that counting does not shuffle
    the arrays. The rows of a large request are distributed across several tasks.
    """
    tokens = tokenise_requests(requests).withColumnRenamed("token", "playlist_id")
    ids = F.coalesce(credited_ids(), F.array()).alias("ids")
    id_lists = playlists.select("playlist_id", ids).withColumn("credits", F.size("ids"))
    matched = skew_join(tokens, id_lists, "playlist_id").select(
        *tokens.columns, "ids", "credits"
    )
    return fan_out(matched, "request_id", _token_bucket())


def get_requested_playlist_artists(
    requests: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Return the distinct ``(playlist_id, id)`` pairs of the requested playlists.

    Uses an inner join because Spark would push a semi join below the id projection and shuffle
    all the nested tracks.
    """
    requested = (
        tokenise_requests(requests)
        .select(F.col("token").alias("playlist_id"))
        .distinct()
    )
    id_lists = playlists.select("playlist_id", distinct_credited_ids().alias("ids"))
    # A plain explode would add an empty-array filter that evaluates the ids two more times.
    playlist_artists = skew_join(id_lists, requested, "playlist_id").withColumn(
        "id", F.explode_outer("ids")
    )
    return playlist_artists.select("playlist_id", "id").filter(F.col("id").isNotNull())


def filter_requests_by_playlists(
    requests: DataFrame, playlist_artists: DataFrame
) -> DataFrame:
    """Keep the requests that reference at least one playlist in ``playlist_artists``."""
    playlist_ids = playlist_artists.select(
        F.col("playlist_id").alias("token")
    ).distinct()
    tokens = skew_join(tokenise_requests(requests), playlist_ids, "token", "left_semi")
    return skew_join(
        requests, tokens.select("request_id").distinct(), "request_id", "left_semi"
    )


def add_playlist_offsets(requested_playlists: DataFrame) -> DataFrame:
    """Add ``first_seq``, the running total of credits from the request's preceding tokens."""
    ordering = Ordering(["request_id"], ["pos"], _token_bucket())
    return with_running_aggregates(
        requested_playlists, ordering, first_seq=sum_before(F.col("credits"))
    )


def explode_appearances(playlists_with_offsets: DataFrame) -> DataFrame:
    """Return ``(request_id, seq, playlist_id, id)`` per credit, numbered within each request."""
    credits = playlists_with_offsets.select(
        "*", F.posexplode("ids").alias("credit_no", "id")
    )
    seq = F.col("first_seq") + F.col("credit_no")
    return credits.select("request_id", seq.alias("seq"), "playlist_id", "id")


def aggregate_appearances(appearances: DataFrame) -> DataFrame:
    """Return the ``appearances`` count and first ``seq`` for each ``(request_id, id)``."""
    return appearances.groupBy("request_id", "id").agg(
        F.count("*").alias("appearances"), F.min("seq").alias("seq")
    )


def get_request_artists(requested_playlists: DataFrame) -> DataFrame:
    """Return the distinct ``(request_id, id)`` pairs, for when order and counts are not needed."""
    return requested_playlists.select(
        "request_id", F.explode("ids").alias("id")
    ).distinct()


def build_id_list_parts(requested_playlists: DataFrame) -> DataFrame:
    """Return ``(name, order, text)`` parts of each request's id list, formatted for enrichment.

    Quotes and the commas between playlists are separate rows, which keeps the ids out of the join.
    """
    non_empty = requested_playlists.filter(F.col("credits") > 0)
    bounds = non_empty.groupBy("request_id").agg(
        F.min("pos").alias("first"), F.max("pos").alias("last")
    )
    prefix = F.when(F.col("pos") == F.col("first"), '"').otherwise(", ")
    suffix = F.when(F.col("pos") == F.col("last"), '"')
    delimiters = skew_join(non_empty, bounds, "request_id", "left").select(
        "request_id", "pos", F.explode(F.create_map(F.lit(0), prefix, F.lit(2), suffix))
    )
    id_lists = non_empty.select(
        "request_id", "pos", F.lit(1), F.array_join("ids", ", ")
    )
    parts = delimiters.filter(F.col("value").isNotNull()).union(id_lists)
    name = file_name("request_id", ".txt")
    order = F.struct("pos", "key")
    return parts.select(name, order, "value").toDF("name", "order", "text")


def validate_requests(requests: DataFrame, playlists: DataFrame) -> DataFrame:
    """Classify each token as empty, found, unknown or malformed, and flag duplicates."""
    token = F.col("token")
    known_playlists = playlists.select(
        F.col("playlist_id").alias("token"), F.lit(True).alias("known")
    )
    status = (
        F.when(token == "", "empty")
        .when(F.col("known"), "found")
        .when(is_playlist_uri(token), "unknown")
        .otherwise("malformed")
    )
    tokens = tokenise_requests(requests)
    join_keys = ["request_id", "token"]
    first_positions = tokens.groupBy(*join_keys).agg(F.min("pos").alias("first"))
    is_duplicate = F.col("pos") > F.col("first")
    return skew_join(
        tokens,
        skew_join(first_positions, known_playlists, "token", "left"),
        join_keys,
        "left",
    ).select(
        "request_id",
        "pos",
        "token",
        status.alias("status"),
        is_duplicate.alias("repeated"),
    )


def build_catalog_batches(
    requests: DataFrame, playlists: DataFrame, batch_size: int = CATALOG_BATCH_SIZE
) -> DataFrame:
    """Batch each request's distinct ids by ``batch_size``; only the last batch may be smaller."""
    requested = lookup_playlists(requests, playlists)
    # Split large requests into enough chunks to keep each one small during row numbering.
    num_chunks = F.ceil(F.sum("credits") / ROWS_PER_CHUNK).alias("chunks")
    with_chunk_counts = skew_join(
        requested, requested.groupBy("request_id").agg(num_chunks), "request_id", "left"
    )
    ids = materialise(
        with_chunk_counts.withColumn("id", F.explode("ids"))
        .select("request_id", F.pmod(F.xxhash64("id"), "chunks").alias("chunk"), "id")
        .distinct()
    )
    ordering = Ordering(["request_id"], ["chunk", "id"], F.col("chunk"))
    return fixed_size_batches(ids, ordering, "id", batch_size).select(
        "request_id",
        F.col("batch_no").cast("int"),
        F.size("values").alias("id_count"),
        F.col("values").alias("ids"),
    )


def build_run_report(
    requests: DataFrame, playlists: DataFrame, catalog: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count each request's tokens, playlists and artists, and the artists with records or facts."""
    tokens = skip_empty_payloads(tokenise_requests(requests), "token")
    requested_playlists = lookup_playlists(requests, playlists)
    catalogued = catalog.select("id", F.lit(True).alias("catalogued")).distinct()
    with_facts = facts.select("id", F.lit(True).alias("with_facts")).distinct()
    coverage = catalogued.join(with_facts, "id", "full")
    artists = skew_join(
        get_request_artists(requested_playlists), coverage, "id", "left"
    )
    report = requests.select("request_id")
    for counts in (
        tokens.groupBy("request_id").agg(F.count("*").alias("tokens")),
        requested_playlists.groupBy("request_id").agg(
            F.count("*").alias("playlists_found"), F.sum("credits").alias("appearances")
        ),
        artists.groupBy("request_id").agg(
            F.count("*").alias("artists"),
            F.count("catalogued").alias("catalogued"),
            F.count("with_facts").alias("with_facts"),
        ),
    ):
        report = report.join(counts, "request_id", "left")
    return report.fillna(0)
