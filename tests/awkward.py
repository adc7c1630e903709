"""Small edge-case snapshot tables with nulls, duplicates, ties and hard-to-encode text.

All names, ids and malformed messages are synthetic test data.
"""

import csv
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from linernotes.schemas import FACT_VARIABLES, TABLES

START = datetime(2021, 1, 3, 23, 50, tzinfo=UTC)

VALID_IDS = [
    f"{prefix:x<21}{suffix}"
    for prefix in ("abc", "ABC", "k", "m", "z")
    for suffix in "aB7"
]
IDS = [
    *VALID_IDS,
    "",
    " padded ",
    "null",
    'a"b',
    "x, y",
    "two\nlines",
    "100%0A",
    "😀",
    "￮",
]
TEXTS = [
    "rock",
    "Rock",
    " rock ",
    "jazz",
    "female",
    "all",
    "unknown",
    "",
    " ",
    "\t",
    "a,b",
    'say "hi"',
    "line\nbreak",
    "lone\rreturn",
    "end\r\n",
    "back\\slash",
    "Łódź",
    "é",
    "😀",
    "￮",
]
DATES = [
    "1950-12-31T00:00:00Z",
    "1980-01-01T00:00:00Z",
    "1685-03-21T00:00:00Z",
    "1990-19-39T99:00:00Z",
    "-0500-01-01T00:00:00Z",
    "1950-12-31T00:00:00Z\n",
    "+1950-01-01T00:00:00Z",
    "t123",
    "1950",
    "",
]
NAMES = [
    "Zoë  Marlowe",
    "zoe marlowe",
    "Zoe Marlow",
    "Zoe Marl0we",
    "ZOE MARLOWES ",
    "ﬁddler Jones",
    "fiddler jones",
    "abcdefg",
    "abcdefgh",
    "😀bcdefgh",
    "bcdefgh",
    "Ann",
    "Anne",
    "́",
    "",
]
URIS = [f"spotify:playlist:{number:022d}" for number in range(70)]


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file with the schema of the named table."""
    schema = to_arrow_schema(TABLES[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all snapshot tables to a directory, leaving unspecified tables empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def playlist(playlist_id: str, *tracks: Sequence[str | None]) -> tuple:
    """Build a playlist row from one sequence of artist ids per track."""
    return playlist_id, [
        {"track": {"artists": [{"id": id} for id in ids]}} for ids in tracks
    ]


def make_record(
    id: str | None, name: str | None = None, followers: int | None = None, **overrides
) -> dict:
    """Build an artist record with all fields in schema order."""
    defaults = dict.fromkeys(TABLES["artist_catalog"].names[1:])
    fields = {"id": id, "name": name, "followers": {"href": None, "total": followers}}
    return defaults | fields | overrides


def make_artist_triples(
    entity: str, id: str, *extra_pairs: Sequence[str]
) -> list[tuple]:
    """Build the triples that qualify an entity as artist ``id``, plus any extra ``(p, o)`` pairs."""
    required = [("P1902", id), ("P31", "Q5"), ("P27", "country"), ("P106", "Q483501")]
    return [
        (entity, p, o, "en" if p == "label" else None)
        for p, o in [*required, *extra_pairs]
    ]


def _choice_or_none(rng: Random, values: Sequence):
    return None if rng.random() < 0.2 else rng.choice(values)


def _record(rng: Random) -> dict:
    followers = {
        "href": _choice_or_none(rng, [None, "h"]),
        "total": _choice_or_none(rng, [0, 5, 80, 100, 120]),
    }
    genres = [_choice_or_none(rng, TEXTS[:9]) for _ in range(rng.randrange(4))]
    return make_record(
        _choice_or_none(rng, IDS), _choice_or_none(rng, NAMES + TEXTS[10:])
    ) | {
        "followers": _choice_or_none(rng, [followers]),
        "genres": _choice_or_none(rng, [genres]),
        "popularity": _choice_or_none(rng, [0, 35, 100]),
        "images": _choice_or_none(
            rng, [[], [None], [{"height": 64, "url": None, "width": 64}]]
        ),
    }


def _generate_records(rng: Random, count: int) -> list[dict]:
    """Generate records with duplicates, some differing only in their images."""
    base_records = [_record(rng) for _ in range(count // 3)]
    return [
        rng.choice(base_records) | rng.choice([{}, {"images": []}])
        for _ in range(count)
    ]


def _generate_fact(rng: Random) -> tuple:
    return (
        rng.choice(["Q1", "Q2", "Q3", "q1"]),
        rng.choice([*IDS[4:], "orphan"]),
        _choice_or_none(rng, TEXTS),
        _choice_or_none(rng, [-3, 0, 30, 31, 120, 121]),
        _choice_or_none(rng, ["female", "male", "", "all"]),
        _choice_or_none(rng, TEXTS),
        _choice_or_none(rng, TEXTS[5:12]),
        _choice_or_none(rng, TEXTS),
        _choice_or_none(rng, DATES),
        _choice_or_none(rng, [None, None, "", DATES[1]]),
        _choice_or_none(rng, TEXTS[6:]),
    )


def _generate_playlists(rng: Random) -> list[tuple]:
    def generate_tracks() -> list[list[str | None]]:
        sizes = rng.choices([0, 1, 2, 3], [1, 60, 2, 1], k=rng.randrange(1, 14))
        return [[_choice_or_none(rng, IDS) for _ in range(size)] for size in sizes]

    shared_tracks = [[id] for id in VALID_IDS[:6]]
    null_tracks = [
        None,
        {"track": None},
        {"track": {"artists": None}},
        {"track": {"artists": [None]}},
    ]
    return [
        (URIS[0], None),
        (URIS[1], []),
        (URIS[2], null_tracks + playlist("", [VALID_IDS[0], None, VALID_IDS[0]])[1]),
        playlist(
            URIS[3],
            [VALID_IDS[0], "chain0"],
            *[[f"chain{i}", f"chain{i + 1}"] for i in range(14)],
        ),
        *[
            playlist(uri, *shared_tracks, *generate_tracks()[: n % 3])
            for n, uri in enumerate(URIS[4:27])
        ],
        *[playlist(uri, *generate_tracks()) for uri in URIS[27:65]],
    ]


def _generate_inbox(rng: Random) -> list[tuple]:
    def generate_token() -> str:
        prefix, suffix = rng.choices(["", " ", "\t\n", " ", " \u0085"], k=2)
        return (
            prefix
            + rng.choice([*URIS, "", "junk", URIS[5].upper(), URIS[5] + "\nx"])
            + suffix
        )

    random_bodies = [
        ",".join(generate_token() for _ in range(rng.randrange(1, 12)))
        for _ in range(10)
    ]
    bodies = [
        None,
        "",
        " ",
        ",",
        URIS[1],
        f"{URIS[3]},{URIS[3]}",
        ", ".join(URIS),
        *random_bodies,
    ]
    return [(index - 3, START, body) for index, body in enumerate(bodies)]


def _generate_triples(rng: Random) -> list[tuple]:
    chain = ["Q483501", *[f"C{i}" for i in range(15)]]
    terms = [f"T{i}" for i in range(12)]
    subclasses = [
        *zip(chain[1:], chain),
        *[
            ("C3", "C6"),
            ("C9", "C9"),
            ("C8", "C2"),
            ("X0", "X1"),
            ("X1", "X0"),
            ("Q483501", "X0"),
        ],
        *[tuple(rng.choices(terms, k=2)) for _ in range(13)],
    ]
    rows = [(s, "P279", o, None) for s, o in subclasses]
    languages = ["en", "en", "en", "en-gb", "en-ca", "de", "EN", None]
    for term in rng.choices(terms, k=22):
        rows.append((term, "label", rng.choice(TEXTS), rng.choice(languages)))
    objects_by_predicate = {
        "P1902": IDS[3:] + ["E1"],
        "P31": ["Q5", "Q5", "Q5", "Q5", "T1", "T2"],
        "P27": terms,
        "P106": [*chain[::3], chain[-1], "X0"],
        "label": NAMES + TEXTS,
        "P742": NAMES + TEXTS,
        "P569": DATES,
        "P570": DATES,
        **dict.fromkeys(["P21", "P136", "P1303", "P19", "odd/predicate=1"], terms),
    }
    for entity in (f"E{i}" for i in range(45)):
        for p, values in objects_by_predicate.items():
            for o in rng.choices(values, k=rng.choice([0, 1, 1, 1, 2])):
                rows.append((entity, p, o, rng.choice(languages)))
    for index, name in enumerate(NAMES):
        rows += [(f"N{index}", "label", name, "de"), (f"N{index}", "P31", "Q5", None)]
    return rows + rng.choices(rows, k=60)


def _generate_id_files(rng: Random) -> list[tuple]:
    partial_batches = [
        f'"{", ".join(rng.choices(IDS, k=size))}"' for size in (1, 59, 130)
    ]
    full_batches = [
        f'"{", ".join(rng.choices(VALID_IDS, k=size))}"' for size in (60, 120)
    ]
    edge_cases = [
        None,
        "",
        '""',
        '"""',
        ", ",
        VALID_IDS[5],
        f'""{VALID_IDS[5]},  {VALID_IDS[6]}"\n',
        '"nobody"',
    ]
    return list(enumerate(partial_batches + full_batches + edge_cases))


def _generate_messages(
    rng: Random, values: Iterable[str | None], pace: int
) -> list[tuple]:
    """Generate messages with offset gaps, tied and out-of-order timestamps, and redeliveries."""
    offsets = {0: 0, 1: 2**32 - 9, 7: 16_000}
    clocks = dict.fromkeys([0, 1, 7], START)
    rows = []
    for value in values:
        partition = rng.choice([0, 0, 0, 1, 1, 7])
        offsets[partition] += rng.choices([1, 3, 9_000], [40, 3, 2])[0]
        gap_seconds = rng.choices(
            [0, 1, 60, 61, 120, 600, 30_000], [pace, pace, 1, 1, 1, 1, 0.3]
        )[0]
        clocks[partition] += timedelta(seconds=gap_seconds)
        delay = timedelta(seconds=rng.choices([0, 120, 121, 90_000], [90, 1, 1, 1])[0])
        rows.append(
            (partition, offsets[partition], clocks[partition] - delay, None, value)
        )
    return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 10)


def _generate_artist_payloads(rng: Random) -> list[str | None]:
    valid_json = json.dumps(make_record(VALID_IDS[0], "Whole", 7))
    type_edge_cases = [
        *[{"popularity": value} for value in ("12", 1.5, 2**64)],
        *[{"followers": {"total": total}} for total in ("9", 2**63 - 1, -(2**63))],
        *[{"followers": 9}, {"id": 7}, {"name": 5}, {"name": {"a": [1]}}],
        *[
            {"genres": "rock"},
            {"genres": [1, "pop", []]},
            {"images": {}},
            {"images": [1, "x"]},
        ],
        {"extra": {"a.b": [[{"c": [[None, True, 'x":1']]}]]}},
    ]
    parsing_edge_cases = [
        *[None, "", " ", "null", "{}", "[]", "7", "{'id': 'a'}"],
        *[
            f"[{valid_json}]",
            json.dumps(valid_json),
            valid_json[:-1],
            f"\n {valid_json}\r\n",
        ],
        *[valid_json + suffix for suffix in (" x", valid_json, f",{valid_json}", "]")],
    ]
    return [
        *[
            json.dumps(record, ensure_ascii=rng.random() < 0.5)
            for record in _generate_records(rng, 120)
        ],
        *[
            json.dumps(make_record(VALID_IDS[1], "Odd", 3) | override)
            for override in type_edge_cases
        ],
        *parsing_edge_cases,
    ]


def _generate_fact_payloads(rng: Random) -> list[str | None]:
    header = ",".join(FACT_VARIABLES.values())

    def generate_csv(quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(
            _generate_fact(rng) for _ in range(8)
        )
        return f"{header}\r\n{buffer.getvalue()}"

    valid_row = f"Q1,{VALID_IDS[0]},Name,30,,,,,,,"
    bodies = [
        *["", f"\n\n{valid_row}\n\r\n{valid_row}", f"x\r\n{valid_row}"],
        f"\r\n{valid_row},\r\n{valid_row[:-1]}\r\n \r\n{valid_row}\r\n",
        *[
            f'\r\n{valid_row}\r\n{valid_row}"open',
            f'\r\n{valid_row}in"side"',
            f'\r\n{valid_row}"done"more',
        ],
        *[
            f"\r\n{valid_row}lone\rreturn\r\n",
            f'\r\n{valid_row}""""\r\n""\r\n{valid_row}\\',
        ],
        *[
            f"\r\nQ1,a,,{age},,,,,,,"
            for age in ("+1", " 1", "1.0", "-0", "9" * 18, "1" * 19, "٣")
        ],
    ]
    return [
        *[generate_csv(quoting) for quoting in [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 4],
        *[header + body for body in bodies],
        *[None, "", "Server error", valid_row],
    ]


def _generate_result_documents(rng: Random) -> list[tuple]:
    def generate_document(size: int) -> str:
        bindings = [
            {
                name: {"type": "literal", "value": str(value)}
                for name, value in zip(
                    [*FACT_VARIABLES.values(), "country"], (*_generate_fact(rng), "x")
                )
                if value is not None
            }
            for _ in range(size)
        ]
        body = {"head": {"vars": [f"of {size}"]}, "results": {"bindings": bindings}}
        return json.dumps(
            body, indent=rng.choice([None, 1]), ensure_ascii=size % 2 == 0
        )

    binding_edge_cases = [
        "[{}]",
        '[{"age": {"value": "old"}}]',
        "[{}, 1]",
        "[null]",
        '["{}"]',
        "{}",
        "null",
    ]
    bodies = [
        *[generate_document(size) for size in (0, 0, 1, 2, 3, 3, 5, 8)],
        *[
            f'{{"results": {{"bindings": {bindings}}}}}'
            for bindings in binding_edge_cases
        ],
        *[
            None,
            "",
            '{"error": "timeout"}',
            generate_document(2)[:-2],
            generate_document(2) + "}",
        ],
    ]
    doc_ids = rng.sample(range(-20_000, 60_000), len(bodies))
    return [(doc_id, rng.randrange(4), body) for doc_id, body in zip(doc_ids, bodies)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every snapshot table."""
    rng = Random(seed)
    timestamps = [
        START + timedelta(minutes=m)
        for m in (0, 5, 10, 70, 600, 10_089, 10_090, 31_000)
    ]
    facts = [_generate_fact(rng) for _ in range(70)]
    ids = [_choice_or_none(rng, IDS + [VALID_IDS[2] + "\n"]) for _ in range(500)] + [
        "nobody"
    ] * 250
    return {
        "inbox_files": _generate_inbox(rng),
        "playlists": _generate_playlists(rng),
        "artist_catalog": [
            (n, *record.values())
            for n, record in enumerate(_generate_records(rng, 120))
        ],
        "triples": _generate_triples(rng),
        "id_files": _generate_id_files(rng),
        "id_messages": _generate_messages(rng, ids, pace=90),
        "artist_messages": _generate_messages(
            rng, _generate_artist_payloads(rng), pace=15
        ),
        "fact_messages": _generate_messages(rng, _generate_fact_payloads(rng), pace=5),
        "result_documents": _generate_result_documents(rng),
        "landed_artists": [
            (n, rng.choice(timestamps), *record.values())
            for n, record in enumerate(_generate_records(rng, 150))
        ],
        "landed_facts": [
            (rng.randrange(4), rng.choice(timestamps), *rng.choice(facts))
            for _ in range(200)
        ],
    }
