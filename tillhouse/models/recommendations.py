"""Product recommendations based on each buyer's category affinity.

A product's score is the probability that the buyer's next purchase is in its category, times its share
of that category's purchases. The first factor is the buyer's category distribution, smoothed towards the
global distribution. The prior strength is estimated from buyers' category loyalty.

Product ranking is the same for all buyers within a category, and also across all categories that a
buyer has not purchased from. The exact top products are therefore among the first few unpurchased ones
in a few popularity lists (the ``shelf`` column): one per category the buyer has purchased from, and one
global list. This avoids scoring any buyer against the full catalog.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    try_divide,
)

from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.ordered import OrderedGroups, running_count
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

NUM_RECOMMENDATIONS = 5
_ALL_PRODUCTS = "all products"
# Clamp loyalty away from 0 and 1, where the buyer's or the global distribution would get zero weight.
_LOYALTY_RANGE = (0.01, 0.99)


def recommend_products(
    order_lines: DataFrame,
    dim_product: DataFrame,
    learn_before: datetime,
    top_n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each buyer's top-scoring products among those that only others purchased before ``learn_before``."""
    purchases = materialize(_training_purchases(order_lines, dim_product, learn_before))
    affinities = purchases.groupBy("customer_id", "category").agg(
        count("*").alias("own_purchases")
    )
    sample = KeySample(purchases)
    rankings, (purchase_count, prior) = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(_rank_products_by_popularity(purchases)),
        lambda: _estimate_size_and_prior(affinities),
    )
    candidates = _top_unpurchased_products(purchases, rankings, top_n, sample)

    buyer_share = coalesce("own_purchases", lit(0)) / col("category_purchases")
    score = (
        col("buyers")
        * (buyer_share + prior / max(purchase_count, 1))
        / (col("all_purchases") + prior)
    )
    scored = (
        candidates.join(affinities, ["customer_id", "category"], "left")
        .join(
            affinities.groupBy("customer_id").agg(
                F.sum("own_purchases").alias("all_purchases")
            ),
            "customer_id",
        )
        .select("customer_id", "product_id", score.alias("score"))
    )
    top_products = top_n_per_key(
        scored,
        ["customer_id"],
        [desc("score"), "product_id"],
        top_n,
        "recommendation_rank",
    )
    return top_products.select(
        "customer_id", "recommendation_rank", "product_id", "score"
    )


def _training_purchases(
    order_lines: DataFrame, dim_product: DataFrame, learn_before: datetime
) -> DataFrame:
    """Return distinct buyer-product pairs for known products. A null category gets its own non-null label."""
    train_df = (
        order_lines.filter(col("order_date") < learn_before)
        .select("customer_id", "product_id")
        .dropna()
    )
    categories = dim_product.select(
        "product_id", concat_ws(": ", lit("category"), "category").alias("category")
    )
    return salted_join(
        train_df, categories, ["product_id"], "inner", sample=KeySample(order_lines)
    ).distinct()


def _estimate_size_and_prior(affinities: DataFrame) -> tuple[int, float]:
    """Return the total purchase count and the prior strength, as a pseudo-count of purchases per buyer.

    The strength is the method-of-moments estimate for a Dirichlet prior. It compares how often two
    purchases by the same buyer share a category with how often any two purchases do.
    """

    def count_pairs(*group_cols: str) -> Column:
        group_size = F.sum("own_purchases").cast("double").alias("size")
        return (
            affinities.groupBy(*group_cols)
            .agg(group_size)
            .selectExpr("sum(size * (size - 1))")
            .scalar()
        )

    within_buyer_rate = try_divide(
        count_pairs("customer_id", "category"), count_pairs("customer_id")
    )
    base_rate = try_divide(count_pairs("category"), count_pairs())
    totals = affinities.agg(F.sum("own_purchases")).withColumn(
        "loyalty", try_divide(within_buyer_rate - base_rate, 1 - base_rate)
    )
    purchase_count, loyalty = totals.first()
    min_loyalty, max_loyalty = _LOYALTY_RANGE
    return purchase_count or 0, 1 / min(max(loyalty or 0, min_loyalty), max_loyalty) - 1


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by descending buyer count, both per category and globally. The rank is stored in ``place``."""
    products = purchases.groupBy("product_id", "category").agg(
        count("*").alias("buyers")
    )
    list_entries = materialize(
        products.withColumn("shelf", explode(array("category", lit(_ALL_PRODUCTS))))
    )
    sample = KeySample(list_entries)
    ranked = OrderedGroups(["shelf"], [-col("buyers"), "product_id"], sample).scan(
        list_entries, place=running_count()
    )
    category_totals = purchases.groupBy("category").agg(
        count("*").alias("category_purchases")
    )
    return salted_join(ranked, category_totals, ["category"], sample=sample)


def _top_unpurchased_products(
    purchases: DataFrame, rankings: DataFrame, top_n: int, sample: KeySample
) -> DataFrame:
    """Return the first ``top_n`` unpurchased products in each of a buyer's popularity lists.

    Each candidate is at most ``top_n`` ranks after the start of the list or a purchased product, so the
    cost scales with the number of purchases, even for a buyer who has bought nearly everything.
    """
    rank_keys = ["customer_id", "shelf", "place"]
    product_ranks = rankings.select("product_id", "shelf", "place")
    purchased = salted_join(
        purchases, product_ranks, ["product_id"], "inner", sample=sample
    ).select(*rank_keys)
    list_starts = purchased.select(
        "customer_id", "shelf", lit(0).alias("place")
    ).distinct()
    candidate_ranks = purchased.unionByName(list_starts).select(
        "customer_id",
        "shelf",
        posexplode(sequence("place", col("place") + top_n)).alias("distance", "place"),
    )
    unpurchased = (
        candidate_ranks.groupBy(*rank_keys)
        .agg(F.min("distance").alias("distance"))
        .filter("distance > 0")
    )
    top_ranks = materialize(
        top_n_per_key(
            unpurchased, ["customer_id", "shelf"], ["place"], top_n, "number"
        ).select(*rank_keys)
    )
    products = salted_join(top_ranks, rankings, ["shelf", "place"], "inner")
    return products.drop("shelf", "place").distinct()
