"""Product sales and pricing reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, quarter, when, year

from tillhouse.functions.money import line_amount, zero_if_null
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.history import as_of_join
from tillhouse.operators.ordered import OrderedGroups, running_count, running_sum
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.reports.measures import safe_divide, sales_amount, units_sold
from tillhouse.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products(
    orders: DataFrame, dim_product: DataFrame, dim_store: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the best-selling products in ``dim_product`` per region and quarter, breaking ties by lowest id."""
    group_keys = ["region", "year", "quarter"]
    dated_orders = orders.dropna(subset="order_date")
    regions = dim_store.select("store_id", "region")
    sales = salted_join(
        dated_orders, regions, ["store_id"], "inner", sample=KeySample(orders)
    )
    totals = (
        sales.withColumns(
            {"year": year("order_date"), "quarter": quarter("order_date")}
        )
        .groupBy(*group_keys, "product_id")
        .agg(units_sold(), sales_amount())
        .join(dim_product.select("product_id", "product_name"), "product_id")
    )
    ranked = top_n_per_key(
        totals, group_keys, [desc("sales_amount"), "product_id"], top_n, "sales_rank"
    )
    return ranked.select(
        *group_keys, "sales_rank", "product_id", "product_name", "units", "sales_amount"
    )


def abc_classes(orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rank all products by sales and classify them as 'A', 'B', 'C' or 'unsold' by cumulative share."""
    product_sales = orders.groupBy("product_id").agg(sales_amount())
    known_products = dim_product.select("product_id", "category", "supplier_id").dropna(
        subset="product_id"
    )
    # A constant key puts all products in one group, which is ranked in slices like any other large group.
    products = materialize(
        known_products.join(product_sales, "product_id", "left").withColumns(
            {"sales_amount": zero_if_null("sales_amount"), "list": lit(0)}
        )
    )
    ranking = OrderedGroups(
        ["list"], [-col("sales_amount"), "product_id"], KeySample(products)
    )
    ranked = ranking.scan(
        products, sales_rank=running_count(), so_far=running_sum("sales_amount")
    )
    ranked = ranked.withColumn(
        "all_sales", products.agg(F.sum("sales_amount")).scalar()
    )

    higher_ranked_sales = col("so_far") - col("sales_amount")
    abc_class = when(col("sales_amount") == 0, "unsold")
    for name, percent in ABC_THRESHOLDS.items():
        abc_class = abc_class.when(
            higher_ranked_sales * 100 < col("all_sales") * percent, name
        )
    return ranked.select(
        *known_products.columns,
        "sales_amount",
        "sales_rank",
        safe_divide("so_far", "all_sales").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compare_with_list_price(orders: DataFrame, product_history: DataFrame) -> DataFrame:
    """Compare each order with the list price as of its order date. Overcharges are negative discounts."""
    sales = orders.select(
        "order_id", "product_id", "order_date", "quantity", "unit_price"
    )
    price_columns = ["price", "effective_start"]
    priced_orders = as_of_join(
        sales,
        product_history,
        "product_id",
        "order_date",
        price_columns,
        event_id="order_id",
    )
    discount = col("list_price") - col("unit_price")
    price_status = (
        when(discount == 0, "at_list")
        .when(discount > 0, "below_list")
        .when(discount < 0, "above_list")
        .otherwise("no_list_price")
    )
    return priced_orders.withColumnsRenamed(
        {"price": "list_price", "effective_start": "price_since"}
    ).withColumns(
        {
            "discount_amount": line_amount(col("quantity"), discount),
            "verdict": price_status,
        }
    )
