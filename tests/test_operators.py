"""Test deduplication, change logs, connected components and frequent itemsets."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql.functions import lit

from tests.support import create_df, sort_rows, rows_of
from tillhouse.operators.changes import (
    apply_changes,
    build_change_log,
    net_changes,
    revert_changes,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.itemsets import OUTSIZED_ITEMS, frequent_itemsets


def test_latest_per_key_is_independent_of_input_order(spark):
    states = [(None, "undated"), (2, None), (2, "b"), (2, "B"), (1, "A")]
    rows = [
        (key, *state)
        for key, permutation in enumerate(permutations(states))
        for state in permutation
    ]
    latest_df = latest_per_key(
        create_df(spark, rows, "key int, time int, name string"), ["key"], "time"
    )
    assert rows_of(latest_df, "time", "name") == [(2, "B")] * 120


def test_change_logs_can_be_applied_reverted_and_combined(spark):
    rng = random.Random(7)
    snapshots = [
        [
            (key, rng.choice([None, "a", "b"]))
            for key in [None, *range(60)]
            if key is None or rng.random() < 0.7
        ]
        for _ in range(4)
    ]
    snapshot_dfs = [
        create_df(spark, snapshot, "key int, value string") for snapshot in snapshots
    ]
    change_logs = [
        build_change_log(before_df, after_df, ["key"])
        for before_df, after_df in pairwise(snapshot_dfs)
    ]

    assert rows_of(
        apply_changes(snapshot_dfs[0], change_logs[0], ["key"])
    ) == sort_rows(snapshots[1])
    assert rows_of(
        revert_changes(snapshot_dfs[1], change_logs[0], ["key"])
    ) == sort_rows(snapshots[0])
    versioned_log_df = union_all(
        log_df.withColumn("version", lit(version))
        for version, log_df in enumerate(change_logs)
    )
    assert rows_of(net_changes(versioned_log_df, ["key"], "version")) == rows_of(
        build_change_log(snapshot_dfs[0], snapshot_dfs[-1], ["key"])
    )


@pytest.mark.usefixtures("either_way")
def test_connected_components_handles_chain_star_and_cycle_graphs(spark):
    chain_nodes = random.Random(8).sample(range(100), 100)
    star_edges = [(999, node) for node in range(200, 400)]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1), (-3, -1), (500, 500)]
    roots_df = connected_components(
        create_df(
            spark,
            [*pairwise(chain_nodes), *star_edges, *cycle_edges],
            "one int, other int",
        ),
        "one",
        "other",
    )
    expected = (
        dict.fromkeys(range(1, 100), 0)
        | dict.fromkeys([*range(201, 400), 999], 200)
        | {-1: -3, -2: -3}
    )
    assert rows_of(roots_df) == sorted(expected.items())


def test_frequent_itemsets_counts_large_baskets_exactly(spark):
    rng = random.Random(9)
    small_baskets = [set(rng.sample(range(12), rng.randint(1, 6))) for _ in range(60)]
    large_baskets = [
        set(range(5_000)),
        set(range(0, 5_000, 2)),
        {*range(5), *range(-2 * OUTSIZED_ITEMS, 0)},
    ]
    baskets = small_baskets + large_baskets
    # Only items 0-11 can reach the minimum support of three baskets.
    candidates = [
        items for size in (2, 3, 4) for items in combinations(range(12), size)
    ]
    counts = Counter(
        items for items in candidates for basket in baskets if basket.issuperset(items)
    )

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = frequent_itemsets(
        create_df(spark, basket_items, "basket int, item int"),
        min_baskets=3,
        max_size=4,
    )
    assert rows_of(itemsets_df, "items", "baskets") == sort_rows(
        (list(items), n) for items, n in counts.items() if n >= 3
    )
