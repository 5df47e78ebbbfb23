"""Expose a publication as store tables, so reports can run from the publication alone."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from anteroom import schemas
from anteroom.operators.coverage import DONE_KEY_PREFIX
from anteroom.sources.dictionary import topics_to_table, topics_from_entries
from anteroom.sources.publication import Publication
from anteroom.sources.tables import Tables, create_literal_table, with_name_key


class IncompletePublicationError(RuntimeError):
    """Raised when a report requires data that has not been published."""


class PublishedTables(Tables):
    """A snapshot of the release that was current when opened. Has no lobbyist or entity rows."""

    def __init__(self, publication: Publication):
        self.manifest = publication.manifest()
        self._publication = publication
        self._tables: dict[str, Callable[[], DataFrame]] = {
            "filings": lambda: self.dataset("filings").select(
                *_get_common_columns("filings")
            ),
            "lobbying_activities": lambda: self.tagged().drop("topics"),
            "registrants": lambda: self._parties("registrants", "registrant"),
            "lobby_clients": lambda: self._parties("lobby_clients", "client"),
            "topic_dictionary": self._dictionary,
            "ingest_state": self._markers,
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(f"A publication has no table {name}; use the store")
        return self._tables[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def dataset(self, name: str) -> DataFrame:
        """Read a denormalized dataset as published."""
        return self._publication.read(name, self.manifest)

    def tagged(self) -> DataFrame:
        """Return the activity-level columns and the published ``topics``."""
        activity_cols = ["activity_id", "filing_uuid", *schemas.ISSUE_FIELDS.names]
        return self.dataset("activities").select(*activity_cols, "topics")

    def _parties(self, table: str, role: str) -> DataFrame:
        filings_df = self.dataset("filings")
        key_col = f"{role}_id"
        attribute_cols = [
            col(name).alias(name.removeprefix(f"{role}_"))
            for name in filings_df.columns
            if name.startswith(f"{role}_") and name != key_col
        ]
        parties_df = filings_df.where(isnotnull(key_col)).select(
            key_col, *attribute_cols
        )
        return with_name_key(table, parties_df.distinct())

    def _dictionary(self) -> DataFrame:
        return topics_to_table(
            self._publication.spark, topics_from_entries(self._entry("topics"))
        )

    def _markers(self) -> DataFrame:
        markers = [
            (f"{DONE_KEY_PREFIX}{year:04d}", "1")
            for year in self._entry("years_covered")
        ]
        return create_literal_table(
            self._publication.spark, schemas.SETTING_TABLES["ingest_state"], markers
        )

    def _entry(self, name: str):
        if name not in self.manifest:
            base = self._publication.base
            raise IncompletePublicationError(
                f"The manifest at {base} has no {name}, as only single datasets were published "
                "there. Run a full publish first."
            )
        return self.manifest[name]


def _get_common_columns(dataset: str) -> list[str]:
    store_cols = schemas.FILING_TABLES[dataset].names
    return [name for name in schemas.DATASETS[dataset].names if name in store_cols]
