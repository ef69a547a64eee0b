"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from fairtally.llm.queries import near_duplicates
from fairtally.llm.simhash import (
    TileRouting,
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
    with_component_roots,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_df,
    read_sample_rows,
    words,
)
from tests.support import to_multiset, index_by_key, collect_task_metrics, values


def plain_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def components(fingerprints: list[int], radius: int = 2) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(bits))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(bits)).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def edited(seed: int) -> str:
    tokens = words(1, 600)
    tokens[seed * 7] = "changed"
    return " ".join(tokens)


def test_edge_case_long_and_near_duplicate_texts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        prose(5, 200_000),
        *map(edited, range(40)),
        *(prose(n, 50) for n in range(40)),
    ]
    actual = index_by_key(
        near_duplicate_groups(make_documents_df(spark, texts)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    fingerprints = list(map(plain_fingerprint, texts))
    assert [actual[i][0] % 2**64 for i in range(len(texts))] == fingerprints
    assert [actual[i][1] for i in range(len(texts))] == components(fingerprints)
    assert len(set(fingerprints)) > len(set(components(fingerprints)))


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(2, 4096), (2, 3), (3, 20), (1, 20), (0, 20)]
)
def test_finds_all_edges_across_tiles(spark, radius, tile_size):
    rng, fingerprints = random.Random(radius), {0, -1, -(2**63)}
    for _ in range(30):
        centre = value = rng.getrandbits(64)
        for _ in range(40):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            value = rng.choice([value, value, centre]) ^ flip_mask
            fingerprints.add(value - 2**63)
    fingerprints = sorted(fingerprints)
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    roots = index_by_key(
        with_component_roots(
            fingerprints_df, SimHash(radius=radius, tile_size=tile_size)
        ),
        "fingerprint",
        "root",
    )
    assert [roots[value] for value in fingerprints] == [
        fingerprints[i] for i in components(fingerprints, radius)
    ]


def test_connects_fingerprints_with_equal_popcounts_across_tiles(spark):
    # Moving one set bit preserves the popcount, so these span several tiles and connect only through single pairs.
    rng, fingerprints = random.Random(1), set()
    while len(fingerprints) < 600:
        fingerprints.add(
            sum(1 << 2 * bit for bit in rng.sample(range(19), rng.choice([7, 7, 7, 8])))
        )
    fingerprints = sorted(fingerprints)
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    roots = index_by_key(
        with_component_roots(fingerprints_df, SimHash(tile_size=25)),
        "fingerprint",
        "root",
    )
    assert [roots[value] for value in fingerprints] == [
        fingerprints[i] for i in components(fingerprints)
    ]
    assert 100 < len(set(roots.values())) < 500


@pytest.mark.parametrize(
    ("n_fields", "radius"), [(1, 2), (3, 0), (3, 1), (4, 2), (3, 3), (2, 5)]
)
def test_routing_pairs_neighbouring_popcounts_exactly_once(n_fields, radius):
    routing = TileRouting(n_fields, radius)
    offset_counts = Counter(
        tuple(np.subtract(route, routing.trips[partner]))
        for route, partners in zip(routing.trips, routing.partners)
        for partner in partners
    )
    offsets = itertools.product(range(-radius, radius + 1), repeat=n_fields)
    assert offset_counts == Counter(
        offset
        for offset in offsets
        if sum(map(abs, offset)) <= radius and offset >= (0,) * n_fields
    )


def test_tile_replication_grows_linearly_with_field_count():
    assert [len(TileRouting(n_fields, 2).trips) for n_fields in (3, 6, 13)] == [
        7,
        13,
        27,
    ]


def test_keeps_one_row_per_group_with_null_ids_duplicate_ids_and_column_collisions(
    spark,
):
    text_a = prose(1, 30)
    text_b = prose(2, 30)
    text_c = prose(3, 30)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (9, ""),
        (8, None),
    ]
    docs_df = make_df(
        spark,
        [(*row, "kept", None) for row in rows],
        "doc_id long, text string, fingerprint string, doc int",
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, "kept", None)
        for row in [(5, text_a), (5, text_b), (None, text_c), (8, None)]
    )
    assert to_multiset(
        near_duplicate_groups(docs_df).drop("fingerprint")
    ) == to_multiset(
        [
            (5, 5),
            (5, 5),
            (7, 5),
            (None, 5),
            (5, 5),
            (None, None),
            (None, None),
            (9, 8),
            (8, 8),
        ]
    )


def test_unique_documents_are_not_shuffled(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [prose(n % 1_000, 40) for n in range(1_020)])
    )
    assert collect_task_metrics(spark, deduplicated_df.collect)["shuffled"] < 100
    assert values(deduplicated_df, "doc_id") == list(range(1_000))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample):
    docs = sorted(read_sample_rows(sample, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [plain_fingerprint(row["text"]) for row in docs]
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", docs[root_index]["doc_id"])
        for row, fingerprint, root_index in zip(
            docs, fingerprints, components(fingerprints)
        )
    ]
    assert to_multiset(near_duplicates(spark, sample)) == to_multiset(expected)
