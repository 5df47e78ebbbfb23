"""Ingest pages and incrementally update the store from streaming input."""

from pyspark.sql import DataFrame

from anteroom.jobs.load import load_feed
from anteroom.operators.pages import explode_pages
from anteroom.sources.store import Store
from anteroom.streaming.runner import for_each_batch, run_available_now


def ingest_pages(fetches_df: DataFrame, location: str) -> DataFrame:
    """Append the ``explode_pages`` output for a stream of fetches to a table and return the table.

    Documents are written under ``status=sound``, partitioned by ``filing_year``. Invalid pages are
    quarantined in their own status partitions, so a single sink commits both exactly once.
    """
    exploded_df = explode_pages(fetches_df)
    path = f"{location}/pages"
    writer = exploded_df.writeStream.format("parquet").option("path", path)
    run_available_now(
        writer.partitionBy("status", "filing_year"), f"{location}/checkpoint"
    )
    return fetches_df.sparkSession.read.schema(exploded_df.schema).parquet(path)


def merge_feed(feed_df: DataFrame, store: Store) -> None:
    """Merge a stream of deliveries into the store, with one commit per micro-batch."""
    checkpoint_path = f"{store.location}/checkpoint"
    for_each_batch(
        feed_df,
        checkpoint_path,
        lambda batch_df, _: load_feed(store, batch_df, any_order=True),
    )
