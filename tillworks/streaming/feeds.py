"""Streaming job that updates product offers from incoming catalog feed files."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import feeds
from tillworks.operators.joins import union_by_name
from tillworks.sources.snapshots import SnapshotWriter
from tillworks.streaming.live_tables import LiveTable
from tillworks.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_stream,
    run_stream,
)

OFFERS = LiveTable("offers", ["id"], sorted_by="id")
QUARANTINE = LiveTable("quarantine")


def stream_catalog_feeds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Upsert each product's latest offer. A late-arriving file never overwrites a newer offer.

    Malformed files and rejected entries go to ``quarantine``; malformed files have no ``entry_no``.
    """
    parsed_feeds = feeds.parse_feeds(
        read_stream(spark, source, "catalog_feeds", options)
    ).drop("image")

    def process_batch(batch_df: DataFrame, snapshot: SnapshotWriter) -> None:
        entries = feeds.get_parsed_entries(batch_df)
        new_offers = feeds.build_offer_summaries(entries)
        existing_offers = OFFERS.matching(snapshot, new_offers.select("id"))
        OFFERS.add(
            snapshot,
            feeds.get_latest_offers(union_by_name(new_offers, existing_offers)),
        )
        QUARANTINE.add(
            snapshot,
            union_by_name(
                feeds.rejected_entries(entries), feeds.broken_files(batch_df)
            ),
        )

    return OFFERS.read(run_stream(parsed_feeds, process_batch, target, options)).select(
        "id",
        "title",
        "price",
        "category",
        "feed_id",
        "received_at",
        "first_seen",
        "entry_count",
    )
