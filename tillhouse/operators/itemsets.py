"""Level-wise (Apriori) frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no limit on itemset size, so a basket of 30 items that recurs three times would
generate a billion itemsets. Here a basket is never collected into one row, and a candidate of size k is
only generated where two frequent itemsets of size k - 1 occur in the same basket.

The largest baskets are *probed*: they contribute support by being checked against existing candidates.
They only need to generate candidates that occur in no other basket. Such a candidate is frequent only if
``min_baskets`` probed baskets contain it, so they generate candidates only from items shared by that many
of them, and the ``min_baskets - 1`` largest generate none. Support counts stay exact, and only frequent
itemsets are materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    pmod,
    xxhash64,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.sources.scratch import materialize, create_scratch_folder

OUTSIZED_ITEMS = 64
MAX_PROBED = 1_000


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``basket_items`` is a materialized table with one row per ``basket`` and ``item``. The result has
    ``items`` (sorted ascending), ``baskets`` (the support count) and ``item_baskets`` (each item's support count).
    """
    spark = basket_items.sparkSession
    sample = KeySample(basket_items)
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    with create_scratch_folder(spark) as folder:
        basket_sizes = (
            basket_items.groupBy("basket")
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        basket_sizes = materialize(basket_sizes, folder.new_path())
        large_baskets = basket_sizes.filter(col("size") > OUTSIZED_ITEMS).orderBy(
            desc("size"), "basket"
        )
        probed_ids = [row.basket for row in large_baskets.take(MAX_PROBED)]
        singletons = salted_join(
            basket_items, basket_sizes, ["basket"], "inner", sample=sample
        )
        singletons = salted_join(
            singletons, frequent_items, ["item"], "inner", sample=sample
        )
        singletons = materialize(
            singletons.withColumn("is_probed", col("basket").isin(probed_ids)),
            folder.new_path(),
        )
        probed_items = (
            singletons.filter("is_probed").select("basket", "item")
            if probed_ids
            else None
        )

        occurrences, level_folder = _seed_itemsets(
            singletons, probed_ids[: min_baskets - 1], min_baskets
        ), create_scratch_folder(spark)
        levels = []
        for size in range(2, max_size + 1):
            candidates = _grow(occurrences)
            levels.append(
                materialize(
                    _count_support(candidates, probed_items, sample).filter(
                        col("baskets") >= min_baskets
                    )
                )
            )
            previous_folder, level_folder = level_folder, create_scratch_folder(spark)
            if size < max_size:
                frequent = salted_join(
                    candidates, levels[-1].select("items"), ["items"], "left_semi"
                )
                occurrences = materialize(frequent, level_folder.new_path())
            previous_folder.discard()
    return union_all(levels)


def _seed_itemsets(
    singletons: DataFrame, excluded_baskets: list, min_baskets: int
) -> DataFrame:
    """Return the 1-itemsets from which each basket generates candidates."""
    probed_items = singletons.filter("is_probed")
    shared_items = (
        probed_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    probed_seeds = probed_items.filter(~col("basket").isin(excluded_baskets)).join(
        shared_items, "item", "left_semi"
    )
    return union_all([singletons.filter("NOT is_probed"), probed_seeds]).select(
        "basket",
        "is_probed",
        ceil(col("size") / OUTSIZED_ITEMS).alias("lanes"),
        array("item").alias("items"),
        array("count").alias("item_baskets"),
    )


def _grow(occurrences: DataFrame) -> DataFrame:
    """Generate next-level candidates with a self-join on basket and prefix. Large baskets are salted by ``lane``."""
    itemsets = occurrences.selectExpr(
        "*", "slice(items, 1, size(items) - 1) AS stem", "element_at(items, -1) AS last"
    )
    salted = itemsets.withColumn("lane", pmod(xxhash64("last"), col("lanes")))
    extensions = itemsets.selectExpr(
        "basket",
        "stem",
        "explode(sequence(0, lanes - 1)) AS lane",
        "last AS added",
        "element_at(item_baskets, -1) AS added_baskets",
    )
    return (
        salted.join(extensions, ["basket", "stem", "lane"])
        .filter("last < added")
        .selectExpr(
            "basket",
            "is_probed",
            "lanes",
            "array_append(items, added) AS items",
            "array_append(item_baskets, added_baskets) AS item_baskets",
        )
    )


def _count_support(
    occurrences: DataFrame, probed_items: DataFrame | None, sample: KeySample
) -> DataFrame:
    counts = occurrences.groupBy("items", "item_baskets").agg(
        count_if(~col("is_probed")).alias("baskets")
    )
    if probed_items is None:
        return counts
    candidate_items = counts.select("items", explode("items").alias("item"))
    matched_items = salted_join(
        candidate_items, probed_items, ["item"], "inner", sample=sample
    )
    matched_baskets = (
        matched_items.groupBy("items", "basket")
        .count()
        .filter(col("count") == F.size("items"))
    )
    combined_counts = counts.join(
        matched_baskets.groupBy("items").agg(count("*").alias("further")),
        "items",
        "left",
    )
    return combined_counts.selectExpr(
        "items", "item_baskets", "baskets + coalesce(further, 0) AS baskets"
    )
