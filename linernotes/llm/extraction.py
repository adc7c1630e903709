"""Extract the main text of web pages using per-host wrapper induction.

Each host's pages are hash-partitioned into size-bounded cohorts. A wrapper is induced from all
pages in a cohort and then applied to them. This avoids sampling, shuffles and parses the HTML only
once, and handles skew by spreading a large host across tasks in proportion to its size.
"""

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.dom import parse_html
from linernotes.llm.texts import long_id, batch_slices, clean_utf8_text
from linernotes.llm.wrappers import Wrapper, build_slot_tree
from linernotes.operators.skew import fan_out, skew_join
from linernotes.sources.scratch import materialise

COHORT_BYTES = 2 << 20

# Per-page memory overhead on top of the HTML, so that empty pages also count towards cohort size.
_PAGE_OVERHEAD_BYTES = 512
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def _iter_cohorts(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[list[dict]]:
    chunks = (
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in batch_slices(batch["html"])
    )
    pages = chain.from_iterable(chunks)
    for (host, _), group in groupby(pages, lambda page: (page["host"], page["cohort"])):
        cohort, size = [], 0
        for page in group:
            cohort.append(page)
            size += len(page["html"]) + _PAGE_OVERHEAD_BYTES
            if size > max_bytes or not host:
                yield cohort
                cohort, size = [], 0
        yield cohort


def extract_main_text(pages: DataFrame, cohort_bytes: int = COHORT_BYTES) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row, with boilerplate removed from the article text.

    Removes the host's template, anything outside the content slot, and blocks marked up as menus,
    ads, forms, comments or similar, since those can also vary between pages. Character references
    are decoded, whitespace is collapsed, and blocks are joined with a single space.

    Null or empty HTML yields empty text. A page whose URL is null or has no host is processed on
    its own. Duplicate rows and copies of an article keep their text; it never counts as template.
    """
    pages_df = pages.select(
        long_id("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        clean_utf8_text("html").alias("html"),
        F.lower(F.regexp_extract(clean_utf8_text("url"), _HOST_PATTERN, 1)).alias(
            "host"
        ),
    )
    n_cohorts = F.ceil(
        F.sum(F.octet_length("html") + _PAGE_OVERHEAD_BYTES) / cohort_bytes
    ).alias("cohorts")
    large_hosts_df = materialise(
        pages_df.groupBy("host").agg(n_cohorts).filter(F.col("cohorts") > 1)
    )
    cohort_id = F.pmod(
        F.xxhash64("page_id", "url"), F.coalesce("cohorts", F.lit(1))
    ).alias("cohort")
    salted_df = skew_join(pages_df, large_hosts_df, "host", "left").select(
        *pages_df.columns, cohort_id
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cohort in _iter_cohorts(batches, 2 * cohort_bytes):
            slot_trees = [
                build_slot_tree([parse_html(page["html"])]) for page in cohort
            ]
            texts = map(Wrapper(slot_trees).extract, slot_trees)
            yield pa.RecordBatch.from_pylist(
                [page | {"text": text} for page, text in zip(cohort, texts)],
                _RESULT_SCHEMA,
            )

    key_cols = ["host", "cohort"]
    partitioned_df = fan_out(salted_df, *key_cols).sortWithinPartitions(
        *key_cols, "page_id", "url", "html"
    )
    return partitioned_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
