"""Store a tokenised corpus as bit-packed files with a manifest.

The texts are shuffled once, range-partitioned by document id. Each task tokenises its ranges and
streams each one to a file, so token ids are never shuffled. A range always produces the same file
name and contents, which makes retries idempotent. Spark commits the manifest only after all token
files have been written.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linernotes.llm.token_format import TokenFile, write_token_file
from linernotes.llm.tokens import (
    END_ID,
    ID_TYPE,
    SECTION_DOCUMENTS,
    EncodedDocument,
    map_encoded,
)
from linernotes.operators.ordering import (
    Ordering,
    serial_chunk,
    sum_before,
    with_running_aggregates,
)
from linernotes.operators.skew import fan_out
from linernotes.sources import filesystem, task_files
from linernotes.sources.scratch import materialise

_MANIFEST_SCHEMA = "section long, file string, n_documents long, n_tokens long"
_IDS_PER_BATCH = 1 << 21


def write_token_store(
    documents_df: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer,
    end_id: int = END_ID,
    file_documents: int = SECTION_DOCUMENTS,
) -> None:
    """Write each document's token ids and ``end_id`` to a new directory, ordered by document id.

    Token files are written under ``tokens``. The Parquet table ``manifest`` lists each file with
    its ``start`` offset, the total token count of all preceding files. A null or empty text is
    encoded as just ``end_id``. Null document ids sort first, ties are broken by text, and
    duplicate rows are preserved.
    """
    output_dir = filesystem.resolve_output_folder(documents_df.sparkSession, output_dir)
    bit_width = max(end_id, 1, *tokenizer.get_vocab().values()).bit_length()

    def write_files(documents: Iterator[EncodedDocument]) -> Iterator[pa.RecordBatch]:
        for section, section_documents in groupby(documents, attrgetter("section")):
            file_name = f"tokens/{section:06d}.bin"
            with task_files.created(f"{output_dir}/{file_name}") as file:
                doc_token_pairs = map(attrgetter("doc_id", "ids"), section_documents)
                n_documents, n_tokens = write_token_file(
                    file, doc_token_pairs, bit_width
                )
            yield pa.RecordBatch.from_pylist(
                [
                    dict(
                        section=section,
                        file=file_name,
                        n_documents=n_documents,
                        n_tokens=n_tokens,
                    )
                ]
            )

    files_df = materialise(
        map_encoded(
            documents_df,
            tokenizer,
            write_files,
            _MANIFEST_SCHEMA,
            end_id,
            file_documents,
        )
    )
    section_order = Ordering([], ["section"], serial_chunk("section"))
    manifest_df = with_running_aggregates(
        files_df, section_order, start=sum_before(F.col("n_tokens"))
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")


def _read_document_batches(
    token_file: TokenFile, token_offset: int
) -> Iterator[pa.RecordBatch]:
    batch_boundaries = (
        np.flatnonzero(np.diff(token_file.starts[:-1] // _IDS_PER_BATCH)) + 1
    )
    for batch_start, batch_end in pairwise(
        [0, *batch_boundaries.tolist(), len(token_file.doc_ids)]
    ):
        doc_starts = token_file.starts[batch_start : batch_end + 1]
        byte_offsets = ((doc_starts - doc_starts[0]) * ID_TYPE.itemsize).astype(
            np.int32
        )
        token_ids = token_file.ids(int(doc_starts[0]), int(doc_starts[-1]))
        ids_array = pa.BinaryArray.from_buffers(
            pa.binary(),
            batch_end - batch_start,
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
        )
        yield pa.record_batch(
            [
                token_file.doc_ids[batch_start:batch_end],
                doc_starts[:-1] + token_offset,
                np.diff(doc_starts),
                ids_array,
            ],
            names=["doc_id", "start", "n_tokens", "ids"],
        )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every stored document.

    ``start`` is the total token count of all preceding documents. ``ids`` holds the document's
    token ids as little-endian unsigned 32-bit integers.
    """
    store_dir = filesystem.qualify_path(spark, store_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with task_files.open_input_file(f"{store_dir}/{entry['file']}") as file:
                    yield from _read_document_batches(TokenFile(file), entry["start"])

    manifest_df = spark.read.schema("file string, start long").parquet(
        f"{store_dir}/manifest"
    )
    return fan_out(manifest_df).mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
