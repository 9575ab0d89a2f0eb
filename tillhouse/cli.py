"""Load a retailer's raw exports into a star schema, keep it current, and report on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import QUERIES
from tillhouse.entities import CSV_ENTITIES, ENTITIES
from tillhouse.incremental.erasure import erase_dormant_customers
from tillhouse.incremental.nightly import update_lake
from tillhouse.plans import bronze, gold, raw, serving, silver
from tillhouse.plans.refresh import refresh_lake
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.snapshots import SnapshotManager
from tillhouse.quality.links import add_inferred_members
from tillhouse.session import build_session
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import release_scratch
from tillhouse.streaming.alerts import stream_shipping_alerts
from tillhouse.streaming.bronze import stream_bronze
from tillhouse.streaming.tables import stream_entity, stream_fact
from tillhouse.streaming.totals import stream_region_sales, stream_status_counts

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_CHARS = 70

# Streams over an inbox of bronze rows. Each takes the lake, the inbox and the trigger interval.
_STREAMS: dict[str, Callable[..., StreamingQuery]] = {
    **{
        entity.name: lambda lake, inbox, every, entity=entity: stream_entity(
            lake, inbox, entity, every
        )
        for entity in ENTITIES
    },
    "fact": stream_fact,
    "region-sales": lambda lake, inbox, every: stream_region_sales(
        lake, inbox, lake.read("gold.dim_store"), every
    ),
    "status-counts": stream_status_counts,
    "shipping-alerts": stream_shipping_alerts,
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.run is None:
        for name, query in QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        target = (
            Lake(spark, options.lake, options.lake_name) if "lake" in options else spark
        )
        report = options.run(target, options)
        if report is not None:
            report.show(MAX_DISPLAY_ROWS, MAX_DISPLAY_CHARS)
    except FileNotFoundError as missing:
        raise SystemExit(f"tillhouse: {missing}") from None
    finally:
        release_scratch(spark)


def _refresh(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Rebuild raw, bronze, silver and gold from a source folder."""
    refresh_lake(lake, options.source, options.resume, options.strict)
    return gold.gold_control_totals(lake)


def _update(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Land, load and merge only what is new in a source folder."""
    return (
        update_lake(lake, options.source, options.rebuild)
        .groupBy("change_type")
        .count()
    )


def _replay(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Recover the CSV files that a refresh rejected for their columns, and update silver and gold."""
    return replay_quarantine(lake)


def _erase(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Erase name, e-mail and city of the customers who were last active before a moment."""
    return erase_dormant_customers(lake, options.cutoff).groupBy("erased").count()


def _land(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Copy a source folder into the raw layer."""
    if options.changes_only:
        return raw.land_changed_files(lake, options.source).groupBy("action").count()
    return raw.land_all_files(lake, options.source).groupBy("in_source").count()


def _manifest(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """List a source folder, and show the files that no load reads or that were sent twice."""
    manifest = raw.write_manifest(lake, raw.fingerprint_source(lake, options.source))
    return manifest.filter("entity IS NULL OR duplicate_of IS NOT NULL")


def _bronze(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Rebuild the bronze tables from the raw files."""
    return (
        bronze.refresh_bronze(lake)
        .groupBy("entity", "accepted")
        .sum("loaded_rows", "quarantined_lines")
    )


def _silver(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Rebuild the silver tables from the bronze tables."""
    silver.refresh_silver(lake, options.strict)
    return silver.silver_control_totals(lake)


def _gold(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Rebuild the star schema from the bronze and silver tables."""
    gold.refresh_gold(lake)
    return gold.gold_control_totals(lake)


def _placeholders(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Add a placeholder to the refreshed dimensions for each id that only orders know."""
    return add_inferred_members(lake, lake.read("silver.orders"))


def _publish(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Serve the gold folders as SQL views, and preview them."""
    serving.publish_views(lake, options.schema, options.source_spelling)
    return serving.preview_views(lake.spark, options.schema)


def _snapshot(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Build the star schema as a new snapshot and switch the views to it, or go back one."""
    snapshots = SnapshotManager(lake, options.schema)
    if options.roll_back:
        snapshots.roll_back()
    else:
        snapshots.publish()
    snapshots.create_views()
    return snapshots.served_totals()


def _watch(lake: Lake, options: argparse.Namespace) -> None:
    """Append CSV files to a bronze table as they appear in the raw folder."""
    (entity,) = [entity for entity in CSV_ENTITIES if entity.name == options.entity]
    stream_bronze(lake, entity, options.every).awaitTermination()


def _stream(lake: Lake, options: argparse.Namespace) -> None:
    """Keep a table current from a folder into which bronze rows are delivered."""
    _STREAMS[options.table](lake, options.inbox, options.every).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run one query over a lake or an export."""
    query = QUERIES[options.name]
    choices = {
        "lake": options.into and Lake(spark, options.into, options.lake_name),
        "cutoff": options.cutoff,
    }
    chosen = {name: value for name, value in choices.items() if value}
    if unknown := chosen.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {' and no '.join(sorted(unknown))}")
    result = query(spark, options.folder, **chosen)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="Spark setting, as NAME=VALUE",
    )
    parser.add_argument(
        "--lake-name",
        default="lake",
        help="prefix of the lake's schemas in the catalog",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"),
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        subparser.set_defaults(run=run)
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    refresh = command(_refresh, "source", "lake")
    refresh.add_argument(
        "--resume",
        action="store_true",
        help="skip the tasks that the last load finished",
    )
    update = command(_update, "source", "lake")
    update.add_argument(
        "--rebuild",
        action="store_true",
        help="load all raw files anew, ready for further updates",
    )
    command(_replay, "lake")
    command(_erase, "lake").add_argument("cutoff", type=_moment, help="UTC moment")
    land = command(_land, "source", "lake")
    land.add_argument(
        "--changes-only",
        action="store_true",
        help="copy only missing and differing files",
    )
    command(_manifest, "source", "lake")
    command(_bronze, "lake")
    for cleaning in (refresh, command(_silver, "lake")):
        cleaning.add_argument(
            "--strict", action="store_true", help="fail on an unreadable value"
        )
    command(_gold, "lake")
    command(_placeholders, "lake")

    publish = command(_publish, "lake")
    snapshot = command(_snapshot, "lake")
    publish.add_argument(
        "--source-spelling",
        action="store_true",
        help="name columns like OrderID, not order_id",
    )
    snapshot.add_argument(
        "--roll-back", action="store_true", help="serve the previous snapshot again"
    )
    for served in (publish, snapshot):
        served.add_argument(
            "--schema", default=serving.SERVING_SCHEMA, help="schema of the views"
        )

    watch = command(_watch, "lake")
    stream = command(_stream, "inbox", "lake")
    watch.add_argument("entity", choices=[entity.name for entity in CSV_ENTITIES])
    stream.add_argument("table", choices=list(_STREAMS))
    for streaming in (watch, stream):
        streaming.add_argument(
            "--every",
            help="keep running, such as '5 minutes'; by default stop when caught up",
        )

    query = command(_query)
    query.add_argument("name", choices=list(QUERIES), metavar="name")
    query.add_argument("folder")
    query.add_argument("--output", help="new folder for the whole result as Parquet")
    query.add_argument(
        "--into",
        metavar="LAKE",
        help="lake that keeps the tables which the query writes",
    )
    query.add_argument(
        "--cutoff", type=_moment, help="UTC moment that divides earlier from later rows"
    )
    commands.add_parser("queries", help="List the queries.").set_defaults(run=None)
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
