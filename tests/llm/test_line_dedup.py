"""Test the minimal perfect hash, and both index lookup strategies against a reference line count."""

from collections import defaultdict

import numpy as np
import pytest

from linernotes.llm.line_dedup import (
    build_line_index,
    deduplicate_lines,
    drop_repeated_lines,
)
from linernotes.llm.perfect_hash import build_perfect_hash
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, make_documents, prose

NOTICE = "All rights are reserved."


def expected_deduplicated_lines(rows):
    def normalise_line(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(normalise_line, (text or "").split("\n"))):
            docs_by_line[key].append((doc_id is not None, doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line, key in zip(lines, map(normalise_line, lines))
            if len(key) < 20
            or len(docs_by_line[key]) < 3
            or max(docs_by_line[key])[1] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [0, 1, 2, 63, 50_000])
def test_perfect_hash_maps_each_key_to_unique_slot(size):
    keys = np.random.default_rng(size).integers(0, 1 << 64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = build_perfect_hash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.slots(~keys).max(initial=-1) < size
    assert 8 * (perfect_hash.bits.nbytes + perfect_hash.ranks.nbytes) <= 6 * size + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        build_perfect_hash(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize(
    "options",
    [{}, {"lines_per_shard": 1}, {"lines_per_shard": 4, "local_index_bytes": 0}],
)
def test_deduplicated_lines_match_reference(spark, options):
    shared_line_rows = [
        (200 + n, f"{prose(n % 4)}\n{'é' * 19}\n{'é' * 20}\n\n{NOTICE}\n")
        for n in range(12)
    ]
    variant_rows = [
        (None, NOTICE),
        (20, f" \t{NOTICE.upper()}\r\n{NOTICE}\n\u00a0{NOTICE}\n{'É' * 20}"),
        *[(900, f"{NOTICE}\n{NOTICE}")] * 2,
        *[(30 + n, "thrice in only two documents\n" * 3) for n in range(2)],
    ]
    rows = make_edge_case_rows() + shared_line_rows + variant_rows
    assert_rows_equal(
        deduplicate_lines(make_documents(spark, rows), **options),
        expected_deduplicated_lines(rows),
    )


def test_index_stores_document_counts_and_retained_doc_ids(spark, tmp_path):
    rows = [(n, f"{NOTICE}\n{NOTICE}\nonly in document number {n}") for n in range(5)]
    docs_df = make_documents(spark, rows)
    shard = build_line_index(docs_df, f"{tmp_path}/the index 100%").load(0)
    assert (shard.counts.tolist(), shard.keepers.tolist()) == ([5], [4])


def test_filter_changes_only_text_column_and_avoids_shuffle(spark):
    docs_df = make_documents(
        spark, [(1, f"a\n{NOTICE}"), (2, NOTICE), (3, NOTICE), (4, None)]
    ).checkpoint()
    cleaned_df = drop_repeated_lines(docs_df)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [(1, "a"), (2, ""), (3, NOTICE), (4, None)]
    )
    assert_rows_equal(cleaned_df.drop("text"), docs_df.drop("text"))
    assert cleaned_df.columns == docs_df.columns
    assert "Exchange" not in cleaned_df._jdf.queryExecution().executedPlan().toString()
