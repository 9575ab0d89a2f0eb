"""Identity resolution: find customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.entities import CUSTOMERS
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import salted_join
from tillhouse.plans.silver import clean
from tillhouse.sources.scratch import materialize


def build_identity_clusters(bronze_customers: DataFrame) -> DataFrame:
    """Cluster accounts that have ever shared an email address, directly or transitively.

    The cluster id is its smallest customer id. Each account is linked only to the smallest id with the
    same email, so the edge count stays linear however many accounts share an address.
    """
    customer_history = (
        clean(bronze_customers, CUSTOMERS)
        .select("customer_id", "email")
        .dropna(subset="customer_id")
    )
    emails = customer_history.filter(col("email").contains("@"))
    min_id_per_email = emails.groupBy("email").agg(
        F.min("customer_id").alias("first_id")
    )
    roots = connected_components(
        salted_join(emails, min_id_per_email, ["email"]), "customer_id", "first_id"
    )

    accounts = (
        customer_history.select(col("customer_id").alias("node"))
        .distinct()
        .join(roots, "node", "left")
    )
    accounts = materialize(
        accounts.selectExpr("node AS customer_id", "coalesce(root, node) AS cluster_id")
    )
    cluster_sizes = accounts.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return salted_join(accounts, cluster_sizes, ["cluster_id"]).select(
        "customer_id", "cluster_id", "cluster_size"
    )
