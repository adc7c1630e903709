"""Test reports and audits on small synthetic inputs against hand-computed results.

The cases focus on ties, nulls and boundary values, where the implementation and its
reference SQL could share the same mistake.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from linernotes.queries import snapshot_queries
from tests.awkward import (
    VALID_IDS,
    START,
    URIS,
    make_artist_triples,
    playlist,
    make_record,
    write_tables,
)
from tests.compare import assert_rows_equal
from tests.handmade import (
    timestamp_at,
    make_birth_date,
    make_landed_fact,
    parse_triples,
    make_landed_artists,
    make_catalog_rows,
    make_messages,
)

A, B, C = sorted(VALID_IDS[:3])
CASES = {}


def register_case(query_name, expected_rows, **input_tables):
    CASES[query_name] = expected_rows, input_tables


register_case(
    "playlist_artist_profile",
    [("p", 3, 10.0, 2.5, 2, 120.0, 1.0), ("empty", 0, None, None, 0, None, None)],
    playlists=[playlist("p", "ab", ["a", None, "c"]), playlist("empty")],
    artist_catalog=make_catalog_rows(
        make_record("a", None, 1, popularity=10), make_record("b", None, 4)
    ),
    landed_facts=[
        make_landed_fact("a", age=120, gender="female"),
        make_landed_fact("a", age=121, gender="male"),
        make_landed_fact("b", age=-1, gender=""),
    ],
)
register_case(
    "playlist_genre_mix",
    [("p", 1, "z", 3, 0.75), ("p", 2, "B", 2, 0.5), ("p", 3, "a", 2, 0.5)],
    playlists=[playlist("p", "aab", "u")],
    artist_catalog=make_catalog_rows(
        make_record("a", genres=["z", "z", "c", "a", "B", "", None]),
        make_record("b", genres=["z"]),
    ),
)
register_case(
    "top_artists_per_genre",
    [("pop", 1, "a", None, 5, 2), ("pop", 2, "b", "New", 5, 2)],
    landed_artists=make_landed_artists(
        (0, make_record("b", "Old", 9)),
        (0, make_record("b", "New", 5, genres=[" Pop ", "pop"])),
        (0, make_record("a", None, 5)),
        (0, make_record("uncounted", genres=["pop"])),
    ),
    landed_facts=[make_landed_fact("a", genre="POP")],
)
register_case(
    "genre_crosswalk",
    [("tag", "Y", 1, 0.5)],
    landed_artists=make_landed_artists(
        *[(0, make_record(artist_id, genres=["tag", ""])) for artist_id in "abc"]
    ),
    landed_facts=[
        make_landed_fact("a", genre="x"),
        make_landed_fact("b", genre="Y"),
        make_landed_fact("c", genre=""),
    ],
)
register_case(
    "genre_instrument_affinity",
    [
        ("pop", "harp", 1, 0.5, 1.5),
        ("pop", "oboe", 1, 0.5, 0.75),
        ("ska", "oboe", 1, 1.0, 1.5),
    ],
    landed_facts=[
        make_landed_fact("a", genre="pop"),
        make_landed_fact("a", instrument="harp"),
        make_landed_fact("b", genre="pop", instrument="oboe"),
        make_landed_fact("c", genre="ska", instrument="oboe"),
        make_landed_fact("d", genre="pop", instrument=""),
    ],
)
register_case(
    "artist_demographics_cube",
    [
        ("none", "all", "all", "all", 1, 7),
        ("gender", "all", "unknown", "all", 1, 7),
        ("decade", "all", "all", "1950s", 1, 7),
        ("gender,decade", "all", "unknown", "1950s", 1, 7),
        *[("genre", genre, "all", "all", 1, 7) for genre in "xy"],
        *[("genre,gender", genre, "unknown", "all", 1, 7) for genre in "xy"],
        *[("genre,decade", genre, "all", "1950s", 1, 7) for genre in "xy"],
        *[("genre,gender,decade", genre, "unknown", "1950s", 1, 7) for genre in "xy"],
    ],
    landed_artists=make_landed_artists((0, make_record("a", None, 7))),
    landed_facts=[
        make_landed_fact("a", genre="x", gender="", birth=make_birth_date(1950)),
        make_landed_fact("a", genre="y", birth=make_birth_date(1959)),
        make_landed_fact("no record", genre="z"),
    ],
)
register_case(
    "birthplace_playlist_share",
    [("Here", 2, 4, 2, 0.8, "a"), ("There", 1, 2, 1, 0.4, "b")],
    playlists=[playlist("p", "bba"), playlist("q", "au")],
    landed_facts=[
        *[make_landed_fact(artist_id, birthplace="Here") for artist_id in "abc"],
        make_landed_fact("b", birthplace="There"),
        make_landed_fact("u", birthplace=""),
    ],
)
register_case(
    "artists_by_country",
    [("PL", "Lechia", 1, 0, None), ("XX", None, 1, 0, None)],
    artist_catalog=make_catalog_rows(
        make_record("a", None, 9, popularity=9), make_record("a")
    ),
    triples=parse_triples(
        """E P1902 a, E P31 Q5, E P27 PL, E P27 XX, F P1902 a, F P31 Q5, F P27 PL,
        G P1902 a, G P27 DE, PL label Poland en, PL label Lechia en, XX label X en-gb"""
    ),
)
register_case(
    "artist_ages_by_genre",
    [("pop", False, 2, 0, 120, 60.0, 60.0), ("pop", True, 1, 27, 27, 27.0, 27.0)],
    landed_facts=[
        make_landed_fact("a", genre="pop", age=0, death=""),
        make_landed_fact("b", genre="pop", age=120),
        make_landed_fact("c", genre="pop", age=80),
        make_landed_fact("c", age=27, death="once"),
        make_landed_fact("d", genre="pop", age=121),
    ],
)
register_case(
    "weekly_follower_growth",
    [
        ("a", date(2020, 12, 28), 0, None, None, None),
        ("a", date(2021, 1, 4), 5, 5, None, 1),
        ("a", date(2021, 1, 18), 9, None, None, None),
        ("b", date(2020, 12, 28), 10, None, None, None),
        ("b", date(2021, 1, 4), 15, 5, 0.5, 1),
    ],
    landed_artists=make_landed_artists(
        *[
            (minutes, make_record("a", None, n))
            for minutes, n in [(9, 0), (10, 5), (21_000, 9)]
        ],
        *[
            (minutes, make_record("b", None, n))
            for minutes, n in [(0, 10), (10, 99), (10, 15)]
        ],
        (11, make_record("b")),
    ),
)
register_case(
    "topic_delivery_audit",
    [("id_messages", 0, 3, 1, 1, 5, 2, 2, 1)],
    id_messages=make_messages((1, 10, "a"), (1, 10, "a"), (2, 8, ""), (5, 7, None)),
)
register_case(
    "appearances_with_record_asof",
    [(0, 0, "a", None, None, None), (0, 1, "a", 1, None, 2)],
    id_messages=make_messages((0, 4, "a"), (1, 5, "a"), (1, 5, "a"), (2, 5, "")),
    landed_artists=make_landed_artists(
        *[(m, make_record("a", None, n)) for m, n in [(5, 1), (5, 2), (6, 3)]]
    ),
)
register_case(
    "id_window_waits",
    [(0, 1, 3540.0, 3540.0, 2)],
    id_messages=make_messages(*[(n, -n, None) for n in range(62)], (0, 0, None)),
)
register_case(
    "stale_artist_records",
    [("b", 1, "outdated", ["genres"]), ("c", 2, "missing", ["name"])],
    artist_catalog=make_catalog_rows(
        make_record("a", images=[]), make_record("b", genres=[]), make_record("c", "C")
    ),
    landed_artists=make_landed_artists((0, make_record("a")), (0, make_record("b"))),
)
register_case(
    "load_graph_snapshot",
    [("label", 4, 3, 2, 1, 1, 2)],
    triples=parse_triples("E label x, E label x, E label x en, F label x"),
)
register_case(
    "artist_class_closure",
    [("Q483501", 0, 0), ("B", 1, 0), ("C", 1, 1)],
    triples=parse_triples(
        "B P279 Q483501, C P279 B, C P279 Q483501, B P279 C, Q483501 P279 Up, E P106 C, E P106 C"
    ),
)
register_case(
    "subclass_cycles",
    [("B", "B", 2, True), ("a", "B", 2, True), ("S", "S", 1, False)],
    triples=parse_triples(
        "a P279 B, B P279 a, B P279 Q483501, B P279 Between, Between P279 S, S P279 S"
    ),
)
register_case(
    "genre_hierarchy_rollup",
    [("ska", None, 2, 2), ("dub", None, 2, 2), ("all", "Music", 0, 3)],
    triples=parse_triples(
        """E P1902 e, E P136 ska, E P136 dub, F P1902 f, F P136 ska, G P1902 g, G P136 dub,
        Unlinked P136 ska, ska P279 all, dub P279 all, all label music en, all label Music en"""
    ),
)
register_case(
    "artist_identity_clusters",
    [("a", "a", 2, 2, 1), ("b", "a", 2, 2, 2), ("c", "c", 1, 1, 1)],
    triples=parse_triples("E P1902 a, E P1902 b, F P1902 b, F P1902 b en, a P1902 c"),
)
register_case(
    "enrichment_funnel",
    [
        ("a", 2, "eligible", "Z"),
        ("b", 3, "no_country", "F"),
        ("c", 0, "no_entity", None),
    ],
    playlists=[playlist("p", "abc")],
    triples=make_artist_triples("Z", "a")
    + parse_triples(
        "E P1902 a, E P1902 b, E P27 X, F P1902 b, F P31 Q5, G P1902 b, G P31 Q5"
    ),
)
register_case(
    "fact_fanout_forecast",
    [("E", 1, 0, 2, 4)],
    triples=parse_triples(
        """E P1902 a, E P1902 b, E P742 x, E P742 y de, E P136 G, E P136 H, E P1303 I,
        G label pop en, H label pop en, I label Harfe de"""
    ),
)
register_case(
    "missing_english_labels",
    [("P136", "G", 1, ["de", "en-gb"], "Y"), ("P19", "Bare", 1, [], None)],
    triples=parse_triples(
        """E P1902 a, E P136 G, E P19 Bare, E P21 Fine, Unlinked P136 G, Fine label f en,
        G label A de, G label x en-gb, G label Y en-gb, Bare label untagged"""
    ),
)
register_case(
    "audit_life_dates",
    [("F", "over_120"), ("G", "unreadable_death"), ("H", "no_birth")],
    triples=[
        *make_artist_triples("E", "e", ("P569", make_birth_date(1901))),
        *make_artist_triples("F", "f", ("P569", make_birth_date(1900))),
        *make_artist_triples(
            "G", "g", ("P569", make_birth_date(1800)), ("P570", "1850")
        ),
        *make_artist_triples("H", "h"),
    ],
)
register_case(
    "band_facts",
    [("E", "a", "Z", ["duo"], [])],
    triples=parse_triples(
        """E P1902 a, E P31 Duo, E label a en, E label Z en, E P136 G, Duo label duo en,
        F P1902 b, F P31 Duo, F P31 Q5, Untyped P1902 c"""
    ),
)
register_case(
    "validate_inbox_requests",
    [
        (1, 0, URIS[0], "found", False),
        (1, 1, "", "empty", False),
        (1, 2, URIS[1], "unknown", False),
        (1, 3, "x y", "malformed", False),
        (1, 4, URIS[0], "found", True),
        (2, 0, "", "empty", False),
    ],
    inbox_files=[
        (1, START, f"{URIS[0]},,{URIS[1]}, x y,\xa0{URIS[0]}\n"),
        (2, START, " "),
        (3, START, ""),
    ],
    playlists=[playlist(URIS[0])],
)
register_case(
    "playlist_artist_credits",
    [("p", 1, 1, "a", 2), ("p", 1, 2, "a", 2)],
    playlists=[playlist("p", [], [None, "a", "a"])],
)
register_case(
    "harvest_run_report",
    [(1, 3, 2, 6, 2, 1, 1), (2, 0, 0, 0, 0, 0, 0)],
    inbox_files=[(1, START, "p,p,,junk"), (2, START, None)],
    playlists=[playlist("p", "aab")],
    artist_catalog=make_catalog_rows(make_record("a"), make_record("a")),
    landed_facts=[make_landed_fact("b"), make_landed_fact("b")],
)
register_case(
    "stale_fact_changes",
    [("a", "pseudonym", "new", "added"), ("a", "pseudonym", "old", "removed")],
    landed_facts=[
        make_landed_fact("a", 0, pseudonym="older"),
        make_landed_fact("a", 1, pseudonym="old", age=3, genre=""),
    ],
    triples=make_artist_triples("Qa", "a", ("P742", "new")),
)
register_case(
    "join_artist_pseudonyms",
    [("a", " b | B | b", 3), ("b", "", 0)],
    landed_facts=[
        *[
            make_landed_fact("a", pseudonym=name)
            for name in ("b", "B", " b", "b", "\t")
        ],
        make_landed_fact("b"),
    ],
)
register_case(
    "view_row_audit",
    [
        ("a", 2, 2, 4, "matched", ["age", "name"]),
        ("b", 1, 0, 1, "no_facts", []),
        ("c", 0, 1, 0, "orphan_facts", []),
    ],
    landed_artists=make_landed_artists(
        *[(0, make_record(*args)) for args in (["a"], ["a", "Ann"], ["b"], [None])]
    ),
    landed_facts=[
        make_landed_fact("a"),
        make_landed_fact("a", genre="pop"),
        make_landed_fact("a", age=3),
        make_landed_fact("c"),
    ],
)
register_case(
    "artist_collaborations",
    [("B", "a", 3, 2)],
    playlists=[playlist("p", "aBa", "Ba", "cc"), playlist("q", ["a", None, "B"])],
)
register_case(
    "collaboration_components",
    [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("d", "d", 1, 0)],
    playlists=[playlist("p", "cb", "ba", "ab", "dd")],
)
register_case(
    "collaboration_pagerank",
    [("a", 2, 0.25), ("b", 2, 0.25), ("c", 1, 0.25), ("d", 1, 0.25)],
    playlists=[playlist("p", "ab", "ab", "cd", "e")],
)
register_case(
    "collaboration_distance",
    [("a", 0, None), ("b", 1, "a"), ("c", 1, "a"), ("d", 2, "b"), ("e", None, None)],
    playlists=[playlist("p", "dc", "db", "ca", "ba", "e")],
)
register_case(
    "related_artists",
    [("a", 1, "b", 3, 0.75), ("a", 2, "c", 3, 0.75)]
    + [("b", 1, "c", 3, 1.0), ("b", 2, "a", 3, 0.75)]
    + [("c", 1, "b", 3, 1.0), ("c", 2, "a", 3, 0.75)],
    playlists=[
        playlist(str(n), ids) for n, ids in enumerate(["abcd", "abcd", "cbaa", "a"])
    ],
)
register_case(
    "frequent_artist_sets",
    [("a", "b", "", 2, 20, 1.25)],
    playlists=[
        playlist(str(n), ids)
        for n, ids in enumerate(["abc"] * 19 + ["ab", ""] + ["c"] * 5)
    ],
)
register_case(
    "near_duplicate_playlists",
    [("p", "q", 8, 0.8)],
    playlists=[
        playlist(*args)
        for args in (
            ["q", "abcdefgh"],
            ["p", "abcdefghij"],
            ["r", "wxyz"],
            ["s", "wxyz"],
        )
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future holding each query's result, keyed by query name.

    Queries this small spend most of their time waiting, so they run concurrently.
    """

    def run_query(name, input_dir):
        return snapshot_queries()[name](
            spark, write_tables(input_dir, CASES[name][1])
        ).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    assert_rows_equal(results[name].result(), CASES[name][0])
