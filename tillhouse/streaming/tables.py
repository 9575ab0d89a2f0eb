"""Incrementally update the silver orders table and the star schema from bronze streams."""

from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ORDERS, Entity
from tillhouse.incremental.merges import merge_entities, merge_star
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import read_feed_stream, start_stream


def stream_entity(
    lake: Lake, inbox: str, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Merge each batch into the entity's table: ``silver.orders`` for orders, else its gold dimension."""
    changes_df = read_feed_stream(lake, inbox, entity)
    return start_stream(
        lake,
        entity.name,
        changes_df,
        lambda df, _: merge_entities(lake, {entity: df}),
        every,
    )


def stream_fact(lake: Lake, inbox: str, every: str | None = None) -> StreamingQuery:
    """Merge each batch of order changes into ``gold.fact_sales``, linked to the lake's merged dimensions."""
    changes_df = read_feed_stream(lake, inbox, ORDERS)
    return start_stream(
        lake,
        "fact_sales",
        changes_df,
        lambda df, _: merge_star(lake, {ORDERS: df}),
        every,
    )
