"""Tests that streams match batch results despite out-of-order batches, restarts and replays."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from anteroom.operators.pages import get_invalid_fetches
from anteroom.plans import plain_sql, streams
from anteroom.sources.store import Store
from tests.compare import assert_matches_sql, collect_sorted_rows

FEED_STREAMS = [
    streams.stream_merge_store,
    streams.stream_topic_counts,
    streams.stream_org_debuts,
    streams.stream_search_alerts,
    streams.stream_daily_postings,
]


class IncrementalSource:
    """A copy of a data directory in which one table is delivered in three interleaved parts."""

    def __init__(self, source: str, folder: Path, table_name: str):
        self.data_dir = str(folder)
        self._target = folder / f"{table_name}.parquet"
        self._target.mkdir(parents=True)
        self._rows = pq.read_table(Path(source, self._target.name))
        for path in Path(source).iterdir():
            if path.name != self._target.name:
                (folder / path.name).write_bytes(path.read_bytes())

    def deliver(self, part_index: int) -> None:
        rows = self._rows.take(list(range(part_index, self._rows.num_rows, 3)))
        pq.write_table(rows, self._target / f"{part_index}.parquet")


def crash_after_commit():
    """Simulate a crash after the store commit but before Spark checkpoints the micro-batch."""
    original_commit = Store.commit

    def commit_then_fail(store, *args, **kwargs):
        original_commit(store, *args, **kwargs)
        raise OSError("connection lost")

    return patch.object(Store, "commit", commit_then_fail)


@pytest.mark.parametrize("query", FEED_STREAMS, ids=lambda query: query.__name__)
def test_out_of_order_batches_with_replay_match_batch_result(
    spark, odd_dir, tmp_path, query
):
    source = IncrementalSource(odd_dir, tmp_path / "data", "filing_feed")
    output_dir = str(tmp_path / "output")
    source.deliver(2)
    assert not query(spark, source.data_dir, output_dir).isEmpty()

    source.deliver(0)
    with crash_after_commit(), pytest.raises(
        StreamingQueryException, match="connection lost"
    ):
        query(spark, source.data_dir, output_dir)

    source.deliver(1)
    result_df = query(spark, source.data_dir, output_dir)
    assert_matches_sql(result_df, plain_sql.build_statement(query.__name__), odd_dir)


def test_pages_are_ingested_exactly_once(spark, odd_dir, tmp_path):
    source = IncrementalSource(odd_dir, tmp_path / "data", "backfill_pages")
    output_dir = tmp_path / "output"
    for part_index in (1, 0):
        source.deliver(part_index)
        streams.stream_land_pages(spark, source.data_dir, str(output_dir))

    # Delete the last commit log entry so Spark replays that micro-batch, as it would after a crash.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "landing/checkpoint/commits" / commit_file).unlink()
    source.deliver(2)
    landed_df = streams.stream_land_pages(spark, source.data_dir, str(output_dir))

    assert_matches_sql(
        landed_df, plain_sql.build_statement("stream_land_pages"), odd_dir
    )
    assert (output_dir / "landing/pages/status=sound/filing_year=2013").is_dir()
    quarantined_df = get_invalid_fetches(
        spark.read.parquet(str(output_dir / "landing/pages"))
    )
    assert collect_sorted_rows(quarantined_df, "fetch_id", "reason") == [
        (3, "bad_json"),
        (7, "bad_json"),
        (12, "bad_json"),
        (14, "no_results"),
        (20, "bad_filing"),
    ]
