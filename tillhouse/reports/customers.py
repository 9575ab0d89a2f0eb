"""Reports on customer purchasing behavior and attribute changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    struct,
    to_date,
    when,
    year,
)

from tillhouse.functions.dates import (
    month_range,
    month_start,
    calendar_months_between,
    seconds_between,
)
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.operators.calendar import with_date_range
from tillhouse.operators.ordered import (
    OrderedGroups,
    previous_row,
    running_count,
    running_sum,
)
from tillhouse.operators.skew import KeySample
from tillhouse.plans.facts import with_customer_version
from tillhouse.reports.measures import (
    order_count,
    safe_divide,
    sales_amount,
    sum_measures,
)
from tillhouse.sources.scratch import materialize

TRACKED_ATTRIBUTES = ("customer_name", "email", "city", "state")
SCORE_LEVELS = 5
# The measure behind each score, expressed so that higher is better.
_SCORED_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "monetary_score": "sales_amount",
}


def attribute_change_log(dim_customer: DataFrame) -> DataFrame:
    """Return one row per changed attribute and version, with the old and new values."""
    versions = dim_customer.select(
        "customer_id", "effective_start", *TRACKED_ATTRIBUTES
    ).dropna(subset="customer_id")
    by_customer = OrderedGroups(
        ["customer_id"], ["effective_start"], KeySample(versions)
    )
    with_previous = by_customer.scan(
        versions, previous=previous_row(*TRACKED_ATTRIBUTES)
    ).filter("previous IS NOT NULL")
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in TRACKED_ATTRIBUTES
    )
    return with_previous.selectExpr(
        "customer_id",
        "effective_start AS changed_at",
        f"stack({len(TRACKED_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)",
    ).filter("NOT (old_value <=> new_value)")


def month_end_snapshot(dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count customers by state at each month end, along with new customers and moves from other states.

    Customers are aggregated by validity period (the consecutive month ends that a version covers), so only the
    counts are exploded across months.
    """
    month_end_versions = (
        dim_customer.dropna(subset=["customer_id", "effective_start"])
        .withColumns(
            {
                "from_month": month_start("effective_start"),
                "until_month": month_start("effective_end"),
            }
        )
        .filter("until_month IS NULL OR until_month > from_month")
    )
    # Each customer now has at most one version per month, which bounds the window partition size.
    previous = lag(struct("state")).over(
        Window.partitionBy("customer_id").orderBy("from_month")
    )
    periods = (
        month_end_versions.withColumn("opening", previous)
        .groupBy("state", "from_month", "until_month")
        .agg(
            count("*").alias("customers"),
            count_if(isnull("opening")).alias("new_customers"),
            expr(
                "count_if(opening IS NOT NULL AND NOT (opening.state <=> state)) AS moved_in"
            ),
        )
    )
    months = month_range(
        greatest("from_month", month_start("first_day")),
        least(add_months("until_month", -1), month_start("last_day")),
    )
    with_bounds = with_date_range(periods, dim_date).dropna(subset="first_day")
    return (
        with_bounds.withColumn("snapshot_month", explode(months))
        .groupBy("snapshot_month", "state")
        .agg(
            *sum_measures("customers"),
            expr(
                "sum(if(snapshot_month = from_month, new_customers, 0)) AS new_customers"
            ),
            expr("sum(if(snapshot_month = from_month, moved_in, 0)) AS moved_in"),
        )
    )


def sales_by_state(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate yearly sales by the customer's state at order time and by their current state."""
    sales = orders.select("order_id", "customer_id", "order_date", "order_amount")
    per_customer = (
        with_customer_version(sales, dim_customer, "state", "effective_start")
        .dropna(subset="effective_start")
        .groupBy(
            "customer_id",
            year("order_date").alias("year"),
            col("state").alias("state_then"),
        )
        .agg(order_count(), sales_amount())
        .join(
            dim_customer.filter("is_current").selectExpr(
                "customer_id", "state AS state_now"
            ),
            "customer_id",
        )
    )
    unpivoted = per_customer.selectExpr(
        "year",
        "orders",
        "sales_amount",
        "stack(2, 'then', state_then, 'now', state_now) AS (role, state)",
    )

    def build_measures(role: str) -> list[Column]:
        return [
            expr(f"sum(if(role = '{role}', orders, 0)) AS orders_{role}"),
            total(expr(f"if(role = '{role}', sales_amount, NULL)")).alias(
                f"amount_{role}"
            ),
        ]

    return unpivoted.groupBy("year", "state").agg(
        *build_measures("then"), *build_measures("now")
    )


def buyer_measures(orders: DataFrame) -> DataFrame:
    """Compute each buyer's order count, spend and ``recency_days``, relative to the latest order of any buyer."""
    purchases = orders.dropna(subset=["customer_id", "order_date"])
    buyers = materialize(
        purchases.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"), order_count(), sales_amount()
        )
    )
    as_of_date = buyers.agg(to_date(F.max("last_order"))).first()[0]
    recency = datediff(lit(as_of_date), "last_order").alias("recency_days")
    return buyers.select("customer_id", recency, "orders", "sales_amount")


def rfm_scores(buyers: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the exact share of buyers who rank strictly lower.

    A score increases by one for each quintile threshold that the measure exceeds. Only these twelve
    thresholds are collected to the driver; tied buyers always get the same score.
    """
    stack_args = ", ".join(
        f"'{score}', CAST({measure} AS {TOTAL_TYPE})"
        for score, measure in _SCORED_MEASURES.items()
    )
    values = buyers.selectExpr(
        f"stack({len(_SCORED_MEASURES)}, {stack_args}) AS (score, value)"
    )
    by_score = OrderedGroups(["score"], ["value"], KeySample(values))
    cumulative_counts = by_score.scan(
        values.groupBy("score", "value").count(), so_far=running_sum("count")
    )

    buyer_count = buyers.count()
    threshold_exprs = [
        F.min(when(col("so_far") * SCORE_LEVELS >= buyer_count * level, col("value")))
        for level in range(1, SCORE_LEVELS)
    ]
    thresholds = dict(
        cumulative_counts.groupBy("score").agg(array(*threshold_exprs)).collect()
    )

    def compute_score(score: str, measure: str) -> Column:
        return sum(
            (
                (expr(measure) > threshold).cast("int")
                for threshold in thresholds.get(score, [])
            ),
            lit(1),
        )

    return buyers.withColumns(
        {
            score: compute_score(score, measure)
            for score, measure in _SCORED_MEASURES.items()
        }
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders, adding the seconds since the previous order and the cumulative spend."""
    purchases = orders.select("order_id", "customer_id", "order_date", "order_amount")
    purchases = purchases.dropna(subset=["customer_id", "order_date"])
    by_customer = OrderedGroups(
        ["customer_id"],
        ["order_date", isnull("order_id"), "order_id"],
        KeySample(purchases),
    )
    numbered = by_customer.scan(
        purchases,
        order_number=running_count(),
        previous=previous_row("order_date"),
        spent=running_sum("order_amount"),
    )
    return numbered.select(
        *purchases.columns,
        "order_number",
        seconds_between("previous.order_date", "order_date").alias(
            "seconds_since_previous"
        ),
        col("spent").cast(TOTAL_TYPE).alias("cumulative_amount"),
    )


def cohort_retention(orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Compute the share of each sign-up cohort that orders in its sign-up month and in each later month."""
    cohorts = silver_customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    ).dropna()
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    cohort_activity = (
        orders.groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(sales_amount())
        .join(cohorts, "customer_id")
        .filter("order_month >= cohort_month")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "order_month").alias(
                "months_since_signup"
            ),
        )
        .agg(count("*").alias("active_customers"), *sum_measures("sales_amount"))
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        "sales_amount",
        safe_divide("active_customers", "cohort_size").alias("retention"),
    )
