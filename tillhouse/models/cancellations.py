"""Order cancellation risk, from a logistic regression trained on orders with a terminal status."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.sources.scratch import materialize

TERMINAL_STATUSES = ("Delivered", "Cancelled")
DEFAULT_RISK = 0.5
# Categorical features are hashed into a fixed number of buckets, so unseen and null values need no vocabulary.
NUM_HASH_FEATURES = 2**13
# The L2 penalty acts as a fixed-strength prior, so its effect shrinks as the training set grows.
PRIOR_STRENGTH = 5.0

# Use only values known when the order is placed, to avoid leakage. String features are categorical.
_FEATURES = {
    "log_amount": "ln(order_amount / 1000)",
    "log_quantity": "ln(quantity)",
    "part_of_day": "string(hour(order_date) div 3)",
    "store": "string(store_id)",
    "region": "region",
    "category": "category",
}


def predict_cancellation_risk(
    orders: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    learn_before: datetime,
) -> DataFrame:
    """Train on terminal-status orders placed before ``learn_before`` and predict ``risk`` for the later ones.

    ``cancelled`` is the actual outcome, included for model evaluation.
    """
    examples = materialize(_build_labeled_examples(orders, dim_product, dim_store))
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    is_train = col("order_date") < learn_before
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)

    train_count = train_df.count()
    if not train_count:
        return test_df.select("order_id", "cancelled", lit(DEFAULT_RISK).alias("risk"))
    regression = LogisticRegression(
        regParam=PRIOR_STRENGTH / train_count, standardization=False, tol=1e-4
    )
    model = regression.fit(
        hasher.transform(train_df).withColumn("label", col("cancelled").cast("double"))
    )
    scored = model.transform(hasher.transform(test_df))
    return scored.select(
        "order_id",
        "cancelled",
        (1 - vector_to_array(col("probability"))[0]).alias("risk"),
    )


def _build_labeled_examples(
    orders: DataFrame, dim_product: DataFrame, dim_store: DataFrame
) -> DataFrame:
    sample = KeySample(orders)
    terminal_orders = orders.dropna(subset=["order_id", "order_date"]).filter(
        col("order_status").isin(*TERMINAL_STATUSES)
    )
    terminal_orders = salted_join(
        terminal_orders,
        dim_product.select("product_id", "category"),
        ["product_id"],
        sample=sample,
    )
    terminal_orders = salted_join(
        terminal_orders,
        dim_store.select("store_id", "region"),
        ["store_id"],
        sample=sample,
    )
    features = [f"{expression} AS {name}" for name, expression in _FEATURES.items()]
    return terminal_orders.selectExpr(
        "order_id", "order_date", "order_status = 'Cancelled' AS cancelled", *features
    )
