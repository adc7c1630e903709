"""Schema definitions for records, messages and snapshot tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _concat_schemas(first: StructType, second: StructType) -> StructType:
    return StructType(first.fields + second.fields)


ARTIST_RECORD = _struct(
    external_urls=_struct(spotify=TEXT),
    followers=_struct(href=TEXT, total=INTEGER),
    genres=ArrayType(TEXT),
    href=TEXT,
    id=TEXT,
    images=ArrayType(_struct(height=INTEGER, url=TEXT, width=INTEGER)),
    name=TEXT,
    popularity=INTEGER,
    type=TEXT,
    uri=TEXT,
)

FACT = _struct(
    human=TEXT,
    id=TEXT,
    known_as=TEXT,
    age=INTEGER,
    gender=TEXT,
    genre=TEXT,
    instrument=TEXT,
    pseudonym=TEXT,
    birth=TEXT,
    death=TEXT,
    birthplace=TEXT,
)
FACT_COLUMNS = tuple(FACT.names)

# Maps each fact column to its field name in JSON and CSV.
FACT_VARIABLES = {name: name for name in FACT_COLUMNS} | {"known_as": "knownAs"}
FACT_LINE = _struct(**{FACT_VARIABLES[field.name]: field.dataType for field in FACT})

MESSAGE = _struct(
    partition_id=INTEGER,
    msg_offset=INTEGER,
    sent_at=INSTANT,
    msg_key=TEXT,
    msg_value=TEXT,
)
MESSAGE_KEY = ("partition_id", "msg_offset")

# Metadata field that identifies a landed JSON line's source message. It is not part of the record.
ORIGIN = "_origin"
# Column that holds any fields not declared in the schema, as one JSON object.
OTHERS = "_others"

TABLES = {
    "inbox_files": _struct(request_id=INTEGER, arrived_at=INSTANT, body=TEXT),
    "playlists": _struct(
        playlist_id=TEXT,
        items=ArrayType(_struct(track=_struct(artists=ArrayType(_struct(id=TEXT))))),
    ),
    "artist_catalog": _concat_schemas(_struct(reply_id=INTEGER), ARTIST_RECORD),
    "triples": _struct(s=TEXT, p=TEXT, o=TEXT, lang=TEXT),
    "id_files": _struct(file_id=INTEGER, body=TEXT),
    "id_messages": MESSAGE,
    "artist_messages": MESSAGE,
    "fact_messages": MESSAGE,
    "result_documents": _struct(doc_id=INTEGER, run_id=INTEGER, body=TEXT),
    "landed_artists": _concat_schemas(
        _struct(line_id=INTEGER, landed_at=INSTANT), ARTIST_RECORD
    ),
    "landed_facts": _concat_schemas(_struct(file_id=INTEGER, landed_at=INSTANT), FACT),
}
