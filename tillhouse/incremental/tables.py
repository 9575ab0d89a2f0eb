"""Merge target table definitions, partitioned to minimize the data each merge rewrites."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, percentile_approx

from tillhouse.entities import CUSTOMERS, ENTITIES, PRODUCTS, STORES
from tillhouse.sources.raw_scan import QUARANTINE_SCHEMA

ID_BLOCKS_SETTING = "spark.tillhouse.idBlocks"
DEFAULT_ID_BLOCKS = 128
MIN_BLOCK_ROWS = 2_000
# Ids beyond this multiple of the table's initial id range are clamped to the outermost block.
MAX_GROWTH = 256


@dataclass(frozen=True)
class MergedTable:
    """A table partitioned by ``partition_sql``, an integer expression over its columns.

    Without that expression, the table is range-partitioned on ``id_column``.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    partition_column: str
    partition_sql: str | None = None
    id_column: str | None = None

    @property
    def log_name(self) -> str:
        """Name of this table's change log table, which has one partition per version."""
        return "changes." + self.name.replace(".", "_")


def define_id_block_table(
    name: str, schema: str, keys: tuple[str, ...], id_column: str | None = None
) -> MergedTable:
    return MergedTable(name, schema, keys, "id_block", id_column=id_column or keys[0])


def fit_id_blocks(df: DataFrame, id_column: str) -> str:
    """Build a SQL partition expression that splits a new table into roughly the configured number of id blocks.

    Adjacent ids share a block and higher ids create new ones, so a batch of recent ids touches few partitions.
    Block width is based on id spacing and ignores outliers, so sparse or extreme ids do not inflate the partition count.
    """
    target_blocks = int(
        df.sparkSession.conf.get(ID_BLOCKS_SETTING, str(DEFAULT_ID_BLOCKS))
    )
    id_count, bounds = df.agg(
        count(id_column), percentile_approx(id_column, [0.02, 0.98], 1000)
    ).first()
    low, high = bounds or (0, 0)
    num_blocks = max(min(id_count // MIN_BLOCK_ROWS, target_blocks), 1)
    block_width = min(max((high - low) // num_blocks, MIN_BLOCK_ROWS), 2**62)
    max_block = target_blocks * MAX_GROWTH
    return f"int(least(greatest({id_column} div {block_width} - ({low // block_width}), -{max_block}), {max_block}))"


def define_yearly_table(
    name: str, schema: str, keys: tuple[str, ...], moment: str
) -> MergedTable:
    return MergedTable(name, schema, keys, "year_key", f"year({moment})")


def define_load_partitioned_table(
    name: str, schema: str, file_column: str
) -> MergedTable:
    """Define a table partitioned by load time. New files are appended; a changed file rewrites only its own load."""
    return MergedTable(
        name,
        schema,
        (file_column,),
        "load_minute",
        "int(unix_seconds(ingest_timestamp) div 60)",
    )


LOADED_FILES = define_load_partitioned_table(
    "audit.loaded_files",
    "file_path string, size_bytes bigint, modified_ns bigint, sha256 string, ingest_timestamp timestamp",
    "file_path",
)
BRONZE = {
    entity: define_load_partitioned_table(
        f"bronze.{entity.name}", entity.bronze_schema, "source_file"
    )
    for entity in ENTITIES
}
QUARANTINE = {
    entity: define_load_partitioned_table(
        f"quarantine.{entity.name}",
        f"{QUARANTINE_SCHEMA}, ingest_timestamp timestamp",
        "file_path",
    )
    for entity in ENTITIES
}
# Ids contained in the superseded versions of redelivered files.
WITHDRAWN = {
    entity: define_load_partitioned_table(
        f"audit.withdrawn_{entity.name}",
        f"{entity.id_column} bigint, source_file string, ingest_timestamp timestamp",
        "source_file",
    )
    for entity in ENTITIES
}

_ORDER_STATE_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, store_id bigint, order_date timestamp,"
    " quantity int, unit_price decimal(12,2), order_status string, updated_date timestamp"
)
_CUSTOMER_SCHEMA = "customer_id bigint, customer_name string, email string, city string, state string, signup_date timestamp"
_PRODUCT_STATE_SCHEMA = (
    "product_id bigint, product_name string, category string, sub_category string, price decimal(12,2),"
    " supplier_id bigint, updated_date timestamp"
)
_STORE_SCHEMA = (
    "store_id bigint, store_name string, city string, state string, region string"
)
_LINEAGE_SCHEMA = "source_file string, ingest_timestamp timestamp"

SILVER_DIMENSION_TABLES = {
    CUSTOMERS: define_id_block_table(
        "silver.customers",
        f"{_CUSTOMER_SCHEMA}, updated_date timestamp, {_LINEAGE_SCHEMA}",
        ("customer_id",),
    ),
    PRODUCTS: define_id_block_table(
        "silver.products",
        f"{_PRODUCT_STATE_SCHEMA}, {_LINEAGE_SCHEMA}",
        ("product_id",),
    ),
    STORES: define_id_block_table(
        "silver.stores", f"{_STORE_SCHEMA}, {_LINEAGE_SCHEMA}", ("store_id",)
    ),
}
SILVER_ORDERS = define_id_block_table(
    "silver.orders",
    f"{_ORDER_STATE_SCHEMA}, order_amount decimal(23,2), {_LINEAGE_SCHEMA}",
    ("order_id",),
)
VOIDED_ORDERS = define_id_block_table(
    "silver.voided_orders", f"{_ORDER_STATE_SCHEMA}, {_LINEAGE_SCHEMA}", ("order_id",)
)
DIM_CUSTOMER = define_id_block_table(
    "gold.dim_customer",
    f"customer_key string, {_CUSTOMER_SCHEMA}, effective_start timestamp, effective_end timestamp, is_current boolean",
    ("customer_key",),
    id_column="customer_id",
)
DIM_PRODUCT = define_id_block_table(
    "gold.dim_product", f"product_key string, {_PRODUCT_STATE_SCHEMA}", ("product_id",)
)
DIM_STORE = define_id_block_table(
    "gold.dim_store", f"store_key string, {_STORE_SCHEMA}", ("store_id",)
)
DIM_DATE = MergedTable(
    "gold.dim_date",
    "date_key int, full_date date, year int, quarter int, month int, month_name string, week int, day int,"
    " day_name string",
    ("date_key",),
    partition_column="century",
    partition_sql="int(year div 100)",
)
FACT_SALES = MergedTable(
    "gold.fact_sales",
    "sales_key string, order_id bigint, customer_key string, product_key string, store_key string, date_key int,"
    " quantity int, unit_price decimal(12,2), sales_amount decimal(23,2), order_status string",
    ("order_id",),
    partition_column="month_key",
    partition_sql="int(date_key div 100)",
    id_column="order_id",
)
STAR_SCHEMA_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, DIM_DATE, FACT_SALES)
