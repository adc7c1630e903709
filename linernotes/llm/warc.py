"""Write WARC archives, deduplicate their payloads with revisit records, and resolve revisits.

Only headers are shuffled. They are grouped by payload digest to select each payload's original,
and the duplicates are then grouped by archive. A task copies each archive, replacing duplicates
with new revisit records and preserving every other record byte for byte.

A collection is a folder with ``archives`` and the Parquet table ``manifest``. Spark commits the
manifest after all archives are complete, so a file from a failed task is never read.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from linernotes.llm import warc_format
from linernotes.llm.texts import long_id, batch_slices, clean_utf8_text
from linernotes.llm.warc_format import Record
from linernotes.operators.skew import fan_out, skew_join
from linernotes.sources import filesystem, task_files
from linernotes.sources.scratch import materialise

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20

HEADER_SCHEMA = (
    "archive string, offset long, size long, record_type string, record_id string, date string, "
    "page_id long, url string, payload_bytes long, payload_digest string, refers_to_record string"
)

_ROWS_PER_BATCH = 512
_COPY_BYTES = 4 << 20

_Row = dict[str, Any]


def _now() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[_Row]], Iterable[_Row]], output_schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``. Only the first column may be large."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span].to_pylist()
            for batch in batches
            for span in batch_slices(batch[0])
        )
        results, buffered_bytes = [], 0
        for result in func(chain.from_iterable(chunks)):
            results.append(result)
            buffered_bytes += len(result.get("payload") or b"")
            if len(results) == _ROWS_PER_BATCH or buffered_bytes > _COPY_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)


def _build_header_row(archive: str, offset: int, size: int, record: Record) -> _Row:
    """Build a record's header row. Response digests are recomputed rather than trusted."""
    fields = record.fields
    payload = record.http_parts()[1] if fields.get("WARC-Type") == "response" else None
    digest = (
        fields.get("WARC-Payload-Digest")
        if payload is None
        else warc_format.digest(payload)
    )
    return {
        "archive": archive,
        "offset": offset,
        "size": size,
        "record_type": fields.get("WARC-Type"),
        "record_id": fields.get("WARC-Record-ID"),
        "date": fields.get("WARC-Date"),
        "page_id": int(fields["Page-ID"]) if fields.get("Page-ID") else None,
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": warc_format.hex_digest(digest),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload,
    }


def _write_manifest(archives: DataFrame, folder: str) -> None:
    names = archives.select(F.substring_index("archive", "/", -1).alias("name"))
    names.write.parquet(f"{folder}/manifest")


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one response record per page to a new collection and return ``HEADER_SCHEMA`` rows.

    The payload is the UTF-8 html, or empty if that is null. A null or empty url is written as
    ``about:blank``; spaces and control characters in urls are percent-encoded. A null id is
    omitted. Rows are not deduplicated. Archives roll over once they reach ``archive_bytes``.
    """
    folder, date = (
        filesystem.resolve_output_folder(pages.sparkSession, folder),
        date or _now(),
    )

    def write_partition(rows: Iterator[_Row]) -> Iterator[_Row]:
        for first_row in rows:
            archive = f"{folder}/archives/{uuid4().hex}.warc.gz"
            with task_files.created(archive) as file:
                offset = file.write(warc_format.info_record(archive, date).compressed())
                for page in chain([first_row], rows):
                    record_id = warc_format.record_id(archive, offset)
                    record = warc_format.response_record(record_id, date, **page)
                    size = file.write(record.compressed())
                    yield _build_header_row(archive, offset, size, record)
                    if (offset := offset + size) >= archive_bytes:
                        break

    payload = clean_utf8_text("html").cast("binary").alias("payload")
    responses = pages.select(
        payload, long_id("page_id"), clean_utf8_text("url").alias("url")
    )
    headers = materialise(_map_rows(responses, write_partition, HEADER_SCHEMA))
    _write_manifest(headers.select("archive").distinct(), folder)
    return headers


def read_archives(
    spark: SparkSession, folder: str, payloads: bool = False
) -> DataFrame:
    """Read responses and revisits as ``HEADER_SCHEMA`` rows, optionally with response payloads.

    A folder without a manifest is searched for ``*.warc.gz``. A corrupt archive fails the job.
    """
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/manifest"):
        manifest = spark.read.schema("name string").parquet(f"{folder}/manifest")
        archives = manifest.select(F.concat(F.lit(f"{folder}/archives/"), "name"))
    else:
        reader = spark.read.options(
            pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        archives = reader.load(folder, "binaryFile").select("path")

    def read_partition(rows: Iterator[_Row]) -> Iterator[_Row]:
        for row in rows:
            with task_files.open_input_file(row["archive"]) as file:
                for offset, size, record in warc_format.iter_records(file):
                    if record.fields.get("WARC-Type") in ("response", "revisit"):
                        yield _build_header_row(row["archive"], offset, size, record)

    output_schema = f"{HEADER_SCHEMA}, payload binary" if payloads else HEADER_SCHEMA
    return _map_rows(fan_out(archives.toDF("archive")), read_partition, output_schema)


def _copy_byte_range(
    source: pa.NativeFile, target: pa.NativeFile, start: int, stop: int
) -> None:
    for offset in range(start, stop, _COPY_BYTES):
        target.write(source.read_at(min(_COPY_BYTES, stop - offset), offset))


def _rewrite_archive(
    src_path: str, dst_path: str, duplicates: list[_Row], date: str
) -> None:
    with task_files.open_input_file(src_path) as source, task_files.created(
        dst_path
    ) as target:
        target.write(warc_format.info_record(dst_path, date).compressed())
        _, size, first_record = next(warc_format.iter_records(source))
        read_offset = size if first_record.fields.get("WARC-Type") == "warcinfo" else 0
        for duplicate in duplicates:
            _copy_byte_range(source, target, read_offset, duplicate["offset"])
            capture = warc_format.read_record_at(
                source, duplicate["offset"], duplicate["size"]
            )
            record_id = warc_format.record_id(dst_path, target.tell())
            revisit = warc_format.revisit_record(
                record_id, capture, duplicate["original"]
            )
            target.write(revisit.compressed())
            read_offset = duplicate["offset"] + duplicate["size"]
        _copy_byte_range(source, target, read_offset, source.size())


def deduplicate_archives(
    headers: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Copy the archives listed in ``headers`` to a new collection, deduplicating payloads.

    For each payload of at least ``min_bytes``, keep the response with the largest page id. Null
    ids rank lowest, and the record id breaks ties. The other responses, and any existing revisits
    of that payload, become revisits of that response. Smaller payloads are not worth a revisit.

    ``headers`` is scanned three times, so materialise it first if it comes from ``read_archives``.
    """
    folder, date = (
        filesystem.resolve_output_folder(headers.sparkSession, folder),
        _now(),
    )
    captures = headers.where(
        F.coalesce(F.col("payload_bytes") >= min_bytes, F.lit(True))
    )
    response = F.when(
        F.col("record_type") == "response",
        F.struct("page_id", "record_id", "url", "date"),
    )
    originals = (
        captures.groupBy("payload_digest")
        .agg(F.max(response).alias("original"), F.count("*").alias("captures"))
        .where(F.col("captures") > 1)
    )
    duplicates = (
        skew_join(captures, originals, "payload_digest")
        .where(F.col("record_id") != F.col("original.record_id"))
        .groupBy("archive")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "size", "original"))).alias(
                "repeats"
            )
        )
    )

    def rewrite_partition(rows: Iterator[_Row]) -> Iterator[_Row]:
        for row in rows:
            archive = f"{folder}/archives/{uuid4().hex}.warc.gz"
            _rewrite_archive(row["archive"], archive, row["repeats"] or [], date)
            yield {"archive": archive}

    archives = headers.select("archive").distinct().join(duplicates, "archive", "left")
    _write_manifest(
        _map_rows(fan_out(archives), rewrite_partition, "archive string"), folder
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Join each revisit to its original to fill ``payload_bytes`` and ``refers_to`` (its page id).

    ``original`` holds the archive, offset and size at which the payload can be read. A revisit
    must match its original on record id and digest; otherwise all three columns stay null.
    ``headers`` is scanned twice, so materialise it first if it comes from ``read_archives``.
    """
    original = F.struct("archive", "offset", "size", "page_id", "payload_bytes")
    originals = (
        headers.where(F.col("record_type") == "response")
        .groupBy("payload_digest", F.col("record_id").alias("refers_to_record"))
        .agg(F.min(original).alias("original"))
    )
    resolved = skew_join(
        headers, originals, ["payload_digest", "refers_to_record"], "left"
    )
    return resolved.select(*headers.columns, "original").withColumns(
        {
            "payload_bytes": F.coalesce("payload_bytes", "original.payload_bytes"),
            "refers_to": F.col("original.page_id"),
            "original": F.col("original").dropFields("page_id", "payload_bytes"),
        }
    )
