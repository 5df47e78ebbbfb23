"""A batch of filing documents, with the metadata available to a merge before it reads the store."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode_outer

from anteroom.operators.change import MAX_COLLECTED_KEYS, Change
from anteroom.operators.extraction import lobbyist_ids, with_party_ids
from anteroom.sources.scratch import materialize_with_metrics
from anteroom.sources.sizes import coalesce_if_tiny

_KEYS = ("filing_uuid", "registrant_id", "client_id", "lobbyist_id")


@dataclass(frozen=True)
class Batch:
    """Materialized ``documents`` with their ``arrival``, row count and, if few enough, their keys.

    A batch is normally treated as newer than all stored data. Streaming batches can arrive out of
    order, so with ``any_order`` a stored row keeps its arrival and is replaced only by a later one.
    ``within``, if set, limits the search for the batch's stored filings to those partitions.
    ``admit`` takes mentions and their key column name, and returns the mentions to merge.
    """

    documents: DataFrame
    size: int
    listed: Mapping[str, Collection[int | str]]
    any_order: bool = False
    within: Collection[int] | None = None
    admit: Callable[[DataFrame, str], DataFrame] | None = None

    @classmethod
    def of(cls, documents: DataFrame, **options) -> "Batch":
        """Materialize the documents, which a merge reads repeatedly, and count them in one pass."""
        materialized, metrics = materialize_with_metrics(documents)
        return cls.of_written(materialized, metrics.rows, **options)

    @classmethod
    def of_written(cls, documents: DataFrame, size: int, **options) -> "Batch":
        """Build a batch from documents that are cheap to reread, collecting its keys if small."""
        if size > MAX_COLLECTED_KEYS:
            return cls(documents, size, {}, **options)
        with_ids = with_party_ids(documents).withColumn(
            "lobbyist_id", explode_outer(lobbyist_ids())
        )
        key_aggs = [
            F.slice(collect_set(key), 1, MAX_COLLECTED_KEYS + 1) for key in _KEYS
        ]
        (row,) = coalesce_if_tiny(with_ids).agg(*key_aggs).collect()
        collected_keys = {
            key: values
            for key, values in zip(_KEYS, row)
            if len(values) <= MAX_COLLECTED_KEYS
        }
        return cls(documents, size, collected_keys, **options)

    def admitted(self, mentions: DataFrame, key: str) -> DataFrame:
        """Filter filing or party mentions to those allowed to update the store."""
        return self.admit(mentions, key) if self.admit else mentions

    def seeking(self, mentions: DataFrame, key: str) -> Change:
        """Build a delete-only change for the mentioned keys, usable to find their stored rows."""
        return Change(mentions.select(key).distinct(), listed=self.listed.get(key))
