import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpora import (
    ascii_lower,
    assert_columns_preserved,
    create_docs_df,
    generate_text,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of
from tillhouse.llm.popcount_grid import (
    SEGMENTS,
    contract_links,
    embed_fingerprint,
    build_grid_masks,
    find_near_duplicate_links,
)
from tillhouse.llm.queries import simhash_dedup
from tillhouse.llm.simhash import drop_near_duplicates, find_near_duplicates


def compute_reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_components(nodes, links) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in links:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def generate_nearby_fingerprints(
    count: int, flip_counts: range, bits: int = 64
) -> list[int]:
    """Generate distinct signed fingerprints by flipping a few of the lowest ``bits`` bits of earlier ones."""
    rng = random.Random(count)
    fingerprints = [2**64 - 1, 0, 0x9E3779B97F4A7C15]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(bits), rng.choice(flip_counts)))
        )
    return sorted({value - 2**64 * (value >> 63) for value in fingerprints})


def test_query_matches_brute_force(spark, on_each_corpus):
    def check(corpus_dir):
        fingerprints = {
            row["doc_id"]: compute_reference_fingerprint(row["text"])
            for row in read_rows(corpus_dir, "documents")
        }
        links = [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ]
        component_ids = compute_reference_components(fingerprints, links)
        expected = sorted(
            (doc_id, f"{value:016x}", component_ids[doc_id])
            for doc_id, value in fingerprints.items()
        )
        assert (
            rows_of(
                simhash_dedup(spark, str(corpus_dir)),
                "doc_id",
                "fingerprint",
                "component_id",
            )
            == expected
        )

    on_each_corpus(check)


@pytest.mark.parametrize("distance", range(5))
def test_every_combination_of_differing_segments_is_excluded_by_a_grid_mask(distance):
    masks = build_grid_masks(distance)
    for segments in combinations(range(SEGMENTS), distance):
        differing_bits = sum(0b11 << 2 * segment for segment in segments)
        assert any(mask & differing_bits == 0 for mask in masks)


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(spark):
    fingerprints_df = create_df(
        spark, zip(generate_nearby_fingerprints(40, range(1, 30))), "value long"
    )
    embeddings = rows_of(fingerprints_df.select("*", embed_fingerprint(col("value"))))
    for (left, left_embedding), (right, right_embedding) in combinations(embeddings, 2):
        popcount_diffs = [
            abs((left >> shift & 3).bit_count() - (right >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        ]
        assert (
            hamming_distance(left_embedding, right_embedding)
            == sum(popcount_diffs)
            <= hamming_distance(left, right)
        )


@pytest.mark.parametrize(
    ("distance", "bits", "block_points"),
    [(4, 64, 512), (4, 20, 5), (2, 64, 2), (6, 64, 512)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, distance, bits, block_points
):
    fingerprints = generate_nearby_fingerprints(
        700, range(distance - 1, distance + 3), bits
    )
    links = rows_of(
        find_near_duplicate_links(
            create_df(spark, zip(fingerprints), "fingerprint long"),
            distance,
            block_points,
        )
    )
    expected = compute_reference_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= distance
        ],
    )
    assert compute_reference_components(fingerprints, links) == expected


@pytest.mark.parametrize("links_at_once", [30, 10_000])
def test_batched_link_contraction_preserves_connected_components(spark, links_at_once):
    rng = random.Random(5)
    links = [
        (rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(250)
    ] * 2
    contracted_links = rows_of(
        contract_links(
            create_df(spark, sorted(links), "first long, second long"), links_at_once
        )
    )
    assert compute_reference_components(
        range(-200, 200), contracted_links
    ) == compute_reference_components(range(-200, 200), links)
    assert len(contracted_links) < 0.6 * len(links)


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    links = find_near_duplicate_links(
        spark.range(2**12).toDF("fingerprint"), 4
    ).collect()
    assert set(compute_reference_components(range(2**12), links).values()) == {0}
    assert len(links) < 40 * 2**12


def test_dedup_keeps_one_row_per_component_with_edge_case_rows(spark):
    long_text = generate_text(1, 5000)
    rows = [
        (7, long_text + " more"),
        (9, long_text.upper()),
        (None, long_text),
        (2, generate_text(2)),
        (2, generate_text(2)),
        (2, generate_text(3)),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*rows, (None, generate_text(4)), (5, None), (4, " ")])
    )
    expected_components = [
        (None, None),
        (None, 7),
        (2, 2),
        (2, 2),
        (2, 2),
        (4, 4),
        (5, 4),
        (7, 7),
        (9, 7),
    ]
    assert (
        rows_of(find_near_duplicates(docs_df), "doc_id", "component_id")
        == expected_components
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows_of(deduped_df, "doc_id") == [(None,), (2,), (2,), (4,), (7,)]
    assert_columns_preserved(deduped_df)
