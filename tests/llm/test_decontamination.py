"""Test benchmark decontamination against a brute-force edit-distance reference."""

from random import Random

import pyarrow as pa
import pytest
import regex

from linernotes.llm import decontamination
from linernotes.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    least_distance,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    add_conflicting_columns,
)

SHARED_PREFIX = "which of the following is true"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def tokenise_words(text):
    return regex.findall(r"[\pL\pM\pN]+", (text or "").lower().replace("ß", "ss"))


def make_benchmark(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_bit_parallel_distance_matches_reference():
    rng = Random(0)
    for _ in range(300):
        pattern = rng.choices(range(3), k=rng.choice([1, 5, 64, 65, 130]))
        text = rng.choices(range(4), k=rng.randint(0, 150))
        assert least_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_finds_exactly_the_matches_within_edit_threshold(spark, block_bytes):
    rng = Random(0)
    items = [
        (n, prose(n, size, "de")) for n, size in enumerate([5, 9, 10, 24, 25, 40, 70])
    ]
    items += [
        (7, "so so so so so so"),
        (None, prose(8, 12)),
        (9, "four words too few"),
        (10, None),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, items[3][1].upper()),
        (600, "so " * 300),
    ]
    for doc_id in range(120):
        words = (items[doc_id % 10][1] or "").split()
        for _ in range(rng.randint(0, len(words) // 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        padding = [
            prose(doc_id + seed_offset, rng.choice([0, 20]))
            for seed_offset in (1000, 2000)
        ]
        rows.append((doc_id, " ".join([padding[0], *words, padding[1]])))
    rows.append(rows[-2])

    def expected_matches(text):
        patterns = [(item_id, tokenise_words(item)) for item_id, item in items]
        distances = [
            (
                reference_edit_distance(pattern, tokenise_words(text)),
                item_id,
                len(pattern),
            )
            for item_id, pattern in patterns
        ]
        return [
            (edits, item_id)
            for edits, item_id, size in distances
            if 5 <= size >= 5 * edits
        ]

    expected = [(doc_id, expected_matches(text)) for doc_id, text in rows]
    input_dfs = make_documents(spark, rows), make_benchmark(spark, items + items[:2])
    actual_df = find_contamination(*input_dfs, passage_words=0, block_bytes=block_bytes)
    assert_rows_equal(actual_df, expected)
    assert 60 < sum(bool(matches) for _, matches in expected) < 115


def build_templated_index(unique_word_count_fn):
    """Return benchmark items with a shared prefix and middle phrase, and their pattern index."""
    items = [
        [
            *SHARED_PREFIX.split(),
            *unique_words[:3],
            *"pick the best answer".split(),
            *unique_words[3:],
        ]
        for unique_words in (
            [f"w{n}x{k}" for k in range(unique_word_count_fn(n))] for n in range(60)
        )
    ]
    patterns = [((n, n), " ".join(item)) for n, item in enumerate(items)]
    return items, decontamination.index_patterns(
        patterns, error_percent=20, least_words=5
    )


def test_shared_phrases_do_not_trigger_candidate_verification(monkeypatch):
    _, index = build_templated_index(lambda _: 15)
    monkeypatch.setattr(
        decontamination, "least_distance", lambda *_: pytest.fail("verified")
    )
    texts = pa.array([f"{SHARED_PREFIX} {prose(1)} pick the best answer " * 20])
    assert decontamination.find_benchmark_matches(index, texts).to_pylist() == [[]]


@pytest.mark.parametrize("hits_per_batch", [1, 1 << 16])
def test_finds_all_matches_for_items_with_shared_phrases(monkeypatch, hits_per_batch):
    monkeypatch.setattr(decontamination, "_HITS_PER_BATCH", hits_per_batch)
    rng = Random(0)
    items, index = build_templated_index(lambda n: 1 + n // 2)
    for item in items:
        words = list(item)
        for _ in range(len(item) // 5 + rng.randint(0, 1)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["other", words[pos]]])
        distances = [
            (reference_edit_distance(pattern, words), n)
            for n, pattern in enumerate(items)
        ]
        expected = [(edits, n) for edits, n in distances if 5 * edits <= len(items[n])]
        actual = decontamination.find_benchmark_matches(
            index, pa.array([" ".join(words)])
        )
        assert_rows_equal(actual[0].as_py(), expected)


def test_filter_scans_full_text_without_matching_across_documents(spark):
    item = prose(1, 30)
    split_item_rows = [(2, item[: len(item) // 2]), (3, item[len(item) // 2 :])]
    docs_df = make_documents(
        spark, [(1, f"{prose(2, 200_000)} {item}"), *split_item_rows, (1, None)], 1
    )
    filtered_df = drop_contaminated(docs_df, make_benchmark(spark, [(0, item)]))
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [*split_item_rows, (1, None)]
    )
    assert drop_contaminated(docs_df, make_benchmark(spark, [])).count() == 4


def test_detects_partial_contamination_from_whole_line_passages(spark):
    lines = [prose(n, size).replace("\n", " ") for n, size in enumerate([9, 40, 6, 4])]
    excerpts = [lines[0], f"{lines[2]}\n{lines[3]}", " ".join(lines)]
    docs_df = make_documents(
        spark, [(n, f"{prose(50 + n)} {text}") for n, text in enumerate(excerpts)]
    )
    actual_df = find_contamination(
        docs_df, make_benchmark(spark, [(7, "\n".join(lines))])
    )
    assert_rows_equal(actual_df, [(0, []), (1, [(0, 7)]), (2, [(0, 7)])])
