"""Row factories for small, handwritten test datasets."""

from datetime import timedelta

from linernotes.schemas import FACT_COLUMNS
from tests.awkward import START


def timestamp_at(minutes):
    """Return the timestamp ``minutes`` after ``START`` (23:50 UTC on a Sunday)."""
    return START + timedelta(minutes=minutes)


def make_birth_date(year):
    return f"{year}-06-01T00:00:00Z"


def make_catalog_rows(*records):
    return [(index, *record.values()) for index, record in enumerate(records)]


def make_landed_artists(*timed_records):
    return [
        (index, timestamp_at(minutes), *record.values())
        for index, (minutes, record) in enumerate(timed_records)
    ]


def make_landed_fact(id, file_id=0, minutes=0, **overrides):
    fields = dict.fromkeys(FACT_COLUMNS) | {"human": f"Q{id}", "id": id} | overrides
    return file_id, timestamp_at(minutes), *fields.values()


def parse_triples(text):
    """Parse comma-separated triples of the form ``subject predicate object [language]``."""
    return [(*triple.split(), None)[:4] for triple in text.split(",")]


def make_messages(*messages):
    return [
        (0, offset, timestamp_at(minutes), None, value)
        for offset, minutes, value in messages
    ]
