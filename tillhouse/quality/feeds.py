"""Data quality checks on the bronze feeds: profiling, cleaning results, timeliness and volume."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dayofweek,
    expr,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    percentile,
    to_date,
    when,
)

from tillhouse.entities import ORDERS, Entity
from tillhouse.functions.dates import seconds_between
from tillhouse.functions.money import line_amount
from tillhouse.operators.calendar import get_date_range, explode_date_range
from tillhouse.operators.cleaning import standardize, is_unparseable
from tillhouse.operators.frames import frame_from_names, union_all
from tillhouse.operators.ordered import OrderedGroups, next_row, running_max
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.plans.silver import TEXT_RULES, TYPE_RULES, clean, rules_for
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize

LATE_AFTER_SECONDS = 2 * 24 * 60 * 60
# Daily volume is compared with this many previous loads on the same weekday, and may deviate by this factor.
VOLUME_BASELINE_WEEKS = 4
VOLUME_TOLERANCE = 2


def profile_columns(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Profile each raw column: null and exact distinct counts, plus blanks, padding and max length for strings."""
    # Adding 0 normalizes -0.0 to 0.0.
    string_exprs = [
        column if data_type == "string" else f"string({column} + 0) AS {column}"
        for _, column, data_type in entity.fields
    ]
    values = bronze.selectExpr(*string_exprs).unpivot(
        [], entity.columns, "column_name", "value"
    )
    all_columns = frame_from_names(bronze.sparkSession, "column_name", entity.columns)
    value_counts = union_all(
        [values.groupBy("column_name", "value").count(), all_columns]
    )
    is_string = col("column_name").isin(
        [field.column for field in entity.fields if field.data_type == "string"]
    )
    return value_counts.groupBy("column_name").agg(
        _weighted_count_if("true").alias("row_count"),
        _weighted_count_if("value IS NULL").alias("null_count"),
        count("value").alias("distinct_count"),
        when(is_string, _weighted_count_if("trim(value) = ''")).alias("blank_count"),
        when(is_string, _weighted_count_if("trim(value) NOT IN ('', value)")).alias(
            "padded_count"
        ),
        when(is_string, F.max(length("value"))).alias("max_length"),
    )


def map_spellings(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Map each raw string to its standardized value, with its row count and the number of spellings of that value."""
    rules = rules_for(entity, TEXT_RULES)
    raw_values = bronze.unpivot([], list(rules), "column_name", "raw_value").filter(
        "raw_value IS NOT NULL"
    )
    raw = col("raw_value")
    cleaned = coalesce(
        *[
            when(col("column_name") == column, rule(raw))
            for column, rule in rules.items()
        ]
    )
    spellings = materialize(
        raw_values.groupBy("column_name", "raw_value").agg(
            cleaned.alias("clean_value"), count("*").alias("row_count")
        )
    )
    variant_counts = spellings.groupBy("column_name", "clean_value").agg(
        count("*").alias("spellings")
    )
    return salted_join(
        spellings, variant_counts, ["column_name", "clean_value"]
    ).select(*spellings.columns, "spellings")


def parse_order_values(bronze_orders: DataFrame) -> DataFrame:
    """Parse the timestamps and numbers of each order row, and count the values that fail to parse."""
    rules = rules_for(ORDERS, TYPE_RULES)
    non_null_count = sum(isnotnull(column).cast("int") for column in rules)
    parsed = standardize(
        bronze_orders.withColumn("delivered_values", non_null_count), rules
    )
    return parsed.select(
        "order_id",
        "source_file",
        *rules,
        line_amount(col("quantity"), col("unit_price")).alias("order_amount"),
        (col("delivered_values") - non_null_count).alias("unreadable_values"),
    )


def gate_deliveries(lake: Lake, bronze: DataFrame, entity: Entity) -> DataFrame:
    """Quarantine every source file that contains an unparseable value, and pass the rest.

    Rows from passing files are cleaned and written to ``gate.passed_<entity>``. Rows from failing files are written
    unchanged to ``quarantine.held_<entity>``. Returns each file's result, stored in ``gate.verdicts_<entity>``.
    """
    rules = dict(sorted(rules_for(entity, TYPE_RULES).items()))
    errors = bronze.select(
        "source_file",
        *[is_unparseable(column, rule).alias(column) for column, rule in rules.items()],
    )
    bad_row_count = count_if(expr(" OR ".join(rules)))
    file_results = errors.groupBy("source_file").agg(
        count("*").alias("row_count"),
        bad_row_count.alias("bad_rows"),
        concat_ws(",", *[when(bool_or(column), column) for column in rules]).alias(
            "bad_columns"
        ),
        (bad_row_count == 0).alias("passed"),
    )
    file_results = lake.replace(f"gate.verdicts_{entity.name}", file_results)
    flagged = salted_join(
        bronze, file_results.select("source_file", "passed"), ["source_file"], "inner"
    )
    run_concurrently(
        lake.spark,
        partial(
            lake.replace,
            f"gate.passed_{entity.name}",
            clean(flagged.filter("passed"), entity),
        ),
        partial(
            lake.replace,
            f"quarantine.held_{entity.name}",
            flagged.filter("NOT passed").select(*bronze.columns),
        ),
    )
    return file_results


def find_version_conflicts(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Find ids with different cleaned records for the same timestamp, which only the tie-breaker resolves.

    ``is_latest`` flags the conflicts that affect the id's current state.
    """
    records = (
        clean(bronze, entity)
        .select(*entity.columns)
        .withColumnRenamed(entity.id_column, "business_id")
    )
    if "updated_date" not in records.columns:
        records = records.withColumn("updated_date", lit(None).cast("timestamp"))
    records = records.filter("business_id IS NOT NULL")
    id_groups = OrderedGroups(["business_id"], ["updated_date"], KeySample(records))
    variants = id_groups.gather_unless_hot(records).groupBy(*records.columns).count()
    variant_counts = variants.groupBy("business_id", "updated_date").agg(
        count("*").alias("variants"), F.sum("count").alias("row_count")
    )
    with_next = id_groups.scan(variant_counts, later=next_row("updated_date"))
    return with_next.filter("variants > 1").select(
        *variant_counts.columns, isnull("later").alias("is_latest")
    )


def measure_lateness(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Count the rows per ingest date that have no update timestamp, are over two days late, or arrive out of order."""
    updates = clean(bronze, entity).selectExpr(
        f"{entity.id_column} AS id", "ingest_timestamp", "updated_date"
    )
    id_groups = OrderedGroups(
        ["id"], ["ingest_timestamp", "updated_date"], KeySample(updates)
    )
    update_counts = (
        id_groups.gather_unless_hot(updates).groupBy(*updates.columns).count()
    )
    # Rows within a load are sorted by updated_date, so a greater running maximum must come from an earlier load.
    update_counts = id_groups.scan(update_counts, newest=running_max("updated_date"))
    update_counts = update_counts.withColumn(
        "delay", seconds_between("updated_date", "ingest_timestamp")
    )
    return update_counts.groupBy(to_date("ingest_timestamp").alias("ingest_date")).agg(
        _weighted_count_if("true").alias("row_count"),
        _weighted_count_if("updated_date IS NULL").alias("undated_rows"),
        _weighted_count_if(f"delay > {LATE_AFTER_SECONDS}").alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"),
        _weighted_count_if("id IS NOT NULL AND newest > updated_date").alias(
            "out_of_order_rows"
        ),
    )


def check_volumes(bronze: DataFrame, end_date: date | None) -> DataFrame:
    """Compare daily row counts with a baseline, from the feed's first load through ``end_date``.

    The baseline, ``usual_rows``, is the median of the most recent loads on the same weekday. It excludes days without
    a load, so an outage of any length stays 'missing' and the following loads stay 'usual'. ``verdict`` may also be
    'low' or 'high', and is 'no_history' until that weekday has had a load.
    """
    loads = bronze.groupBy(to_date("ingest_timestamp").alias("ingest_date")).agg(
        count_distinct("source_file").alias("files"), count("*").alias("row_count")
    )
    date_range = get_date_range(bronze, "ingest_timestamp").withColumn(
        "last_day", lit(end_date).cast("date")
    )
    days = date_range.select(explode_date_range().alias("ingest_date")).join(
        loads, "ingest_date", "left"
    )
    weekday_window = Window.partitionBy(dayofweek("ingest_date"))
    days = days.withColumn(
        "loads_so_far", count("row_count").over(weekday_window.orderBy("ingest_date"))
    )
    baseline_window = weekday_window.orderBy("loads_so_far").rangeBetween(
        1 - VOLUME_BASELINE_WEEKS, 0
    )
    days = days.withColumn(
        "median_so_far", percentile("row_count", 0.5).over(baseline_window)
    )
    days = days.withColumn(
        "usual_rows", lag("median_so_far").over(weekday_window.orderBy("ingest_date"))
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    verdict = (
        when(baseline.isNull(), "no_history")
        .when(row_count.isNull(), "missing")
        .when(row_count * VOLUME_TOLERANCE < baseline, "low")
        .when(row_count > baseline * VOLUME_TOLERANCE, "high")
        .otherwise("usual")
    )
    return days.select(*loads.columns, "usual_rows", verdict.alias("verdict")).fillna(
        0, ["files", "row_count"]
    )


def _weighted_count_if(condition: str) -> Column:
    """Count matching rows in pre-aggregated data by summing ``count`` where the condition holds."""
    return expr(f"coalesce(sum(`count`) FILTER (WHERE {condition}), 0)")
