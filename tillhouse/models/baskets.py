"""Market basket analysis: products that are frequently ordered together."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_join, col, lit, size

from tillhouse.operators.itemsets import frequent_itemsets

MIN_SUPPORT_COUNT = 3
MIN_SUPPORT_DENOMINATOR = 100_000
MAX_ITEMSET_SIZE = 4


def frequent_product_sets(order_lines: DataFrame) -> DataFrame:
    """Return frequent itemsets of two to four products, with their ``support`` across all baskets.

    ``lift`` is the ratio of observed support to the support expected if the products sold independently.
    """
    basket_items = order_lines.selectExpr(
        "order_id AS basket", "product_id AS item"
    ).dropna()
    basket_count = basket_items.select("basket").distinct().count()
    min_baskets = max(
        MIN_SUPPORT_COUNT, math.ceil(basket_count / MIN_SUPPORT_DENOMINATOR)
    )
    support = col("baskets") / basket_count
    expected_support = aggregate(
        "item_baskets",
        lit(1.0),
        lambda acc, item_count: acc * (item_count / basket_count),
    )
    return frequent_itemsets(basket_items, min_baskets, MAX_ITEMSET_SIZE).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )
