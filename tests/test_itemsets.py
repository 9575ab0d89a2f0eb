"""Test exact itemset counts without enumerating all pairs in large baskets, and cleanup of intermediate results."""

import random
from collections import Counter
from itertools import combinations

from tests.support import create_df, to_local_path, rows_of
from tillhouse.operators import components, itemsets
from tillhouse.operators.components import connected_components
from tillhouse.sources.scratch import new_scratch_path


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, rows, "basket long, item long")


def test_disjoint_large_baskets_generate_no_candidate_pairs(spark, monkeypatch):
    large_baskets = [range(start, start + 300) for start in (0, 300, 600)]
    candidate_counts = []
    original_grow = itemsets._grow
    monkeypatch.setattr(
        itemsets,
        "_grow",
        lambda df: candidate_counts.append(original_grow(df).count())
        or original_grow(df),
    )
    basket_items_df = create_basket_items_df(
        spark, [*large_baskets, *[[item] for item in range(900)] * 2, [1, 2], [1, 2]]
    )
    assert rows_of(
        itemsets.frequent_itemsets(basket_items_df, 3, 3), "items", "baskets"
    ) == [([1, 2], 3)]
    assert candidate_counts == [2, 0]


def test_finds_itemsets_that_occur_only_in_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "OUTSIZED_ITEMS", 5)
    monkeypatch.setattr(itemsets, "MAX_PROBED", 6)
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(25), size)) for size in [12] * 8 + [3] * 30]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 3
    )
    assert (
        rows_of(
            itemsets.frequent_itemsets(create_basket_items_df(spark, baskets), 3, 4),
            "items",
            "baskets",
        )
        == expected
    )


def test_connected_components_retains_only_final_iteration_output(spark):
    scratch_dir = to_local_path(new_scratch_path(spark)).parent
    paths_before = set(scratch_dir.glob("*"))
    roots_df = connected_components(
        spark.range(20).selectExpr("id", "id + 1 AS next"), "id", "next"
    )
    assert rows_of(roots_df, "root") == [(0,)] * 20
    assert len(set(scratch_dir.glob("*")) - paths_before) == 1


def test_connected_components_iterates_only_while_chains_or_multiple_parents_remain(
    spark, monkeypatch
):
    calls = []
    original_large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda *args: calls.append(1) or original_large_star(*args),
    )

    def get_roots_and_iteration_count(*edges):
        calls.clear()
        return rows_of(
            connected_components(create_df(spark, edges, "a long, b long"), "a", "b")
        ), len(calls)

    assert get_roots_and_iteration_count(
        (1, 2), (3, 1), (2, 1), (4, 4), (5, None), (7, 6)
    ) == ([(2, 1), (3, 1), (7, 6)], 0)
    assert get_roots_and_iteration_count((1, 2), (2, 3)) == ([(2, 1), (3, 1)], 1)
    assert get_roots_and_iteration_count((1, 3), (2, 3)) == ([(2, 1), (3, 1)], 1)
