"""Test SimHash fingerprints and connected components against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from linernotes.llm import simhash
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, make_documents, prose

ALL_BITS = (1 << 64) - 1


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(s), seed=42) for s in shingles], np.uint64
    )
    bit_counts = [np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= 4
    ]


@pytest.mark.parametrize("depth", range(4))
def test_masks_cover_every_four_bit_difference_in_free_bits(depth):
    fixed_mask = 0
    for _ in range(depth):
        fixed_mask = simhash.covering_masks(4, fixed_mask)[3]
    masks = np.array(simhash.covering_masks(4, fixed_mask))
    assert all(masks & fixed_mask == fixed_mask) and all(masks != fixed_mask)
    free_bits = [signed(1 << bit) for bit in range(64) if not fixed_mask >> bit & 1]
    differences = np.array([sum(bits) for bits in combinations(free_bits, 4)])
    assert (differences[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize("bucket_size", [16, 512])
def test_spanning_edges_preserve_components_with_skewed_buckets_and_chains(
    spark, bucket_size
):
    rng = Random(1)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(80):
        chain.append(flip_random_bits(chain[-1], 5 if step == 40 else 4))
    cluster = [flip_random_bits(centre, rng.randint(1, 7)) for _ in range(700)]
    fingerprints = set(
        map(signed, [*chain, *cluster, *[centre ^ n << 20 for n in range(64)]])
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_spanning_edges(
        fingerprints_df, bucket_size=bucket_size
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def make_rows_with_duplicates():
    original = prose(5000, 2000)
    edited_rows = [(300 + n, original.replace(" ", f" edit{n} ", n)) for n in range(12)]
    return [
        *make_edge_case_rows(),
        *edited_rows,
        (50, prose(3).upper()),
        (None, prose(4)),
    ]


def test_components_match_all_pairs_reference(spark):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in make_rows_with_duplicates()
    ]
    fingerprints = {value for _, value in rows}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )

    def get_min_doc_id(value):
        member_ids = [
            doc_id for doc_id, fingerprint in rows if fingerprint in components[value]
        ]
        return min(set(member_ids) - {None}, default=None)

    assert max(map(len, components.values())) > 2
    actual_df = simhash.near_duplicate_groups(
        make_documents(spark, make_rows_with_duplicates())
    )
    assert_rows_equal(
        actual_df, [(doc_id, value, get_min_doc_id(value)) for doc_id, value in rows]
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (9, None),
        (8, " "),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(1, a), (2, b), (None, c), (8, " ")]
    )
