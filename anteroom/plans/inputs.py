"""Derived tables and output locations shared across queries."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, lit

from anteroom.functions.names import name_key
from anteroom.jobs.publish import has_current_tags
from anteroom.operators.coverage import Coverage
from anteroom.operators.datasets import find_activities
from anteroom.operators.parties import with_organization
from anteroom.operators.tagging import has_topic, with_stored_topics, with_topics
from anteroom.operators.validation import get_valid_deliveries
from anteroom.sources import files
from anteroom.sources.dictionary import Topic, topics_from_table
from anteroom.sources.publication import Publication
from anteroom.sources.published_tables import PublishedTables
from anteroom.sources.scratch import materialize, create_scratch_folder
from anteroom.sources.store import Store
from anteroom.sources.tables import TableFolder, Tables


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at a location, which may be a store, a publication or a plain directory."""
    if files.exists(spark, f"{location}/commits"):
        return Store(spark, location)
    if files.exists(spark, f"{location}/releases"):
        return PublishedTables(Publication(spark, location))
    return TableFolder(spark, location)


class Inputs:
    """Access to the input tables in ``data_dir`` and the output location of a query."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.tables = open_tables(spark, self.data_dir)
        self._output = output

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def stream(self, name: str) -> DataFrame:
        """Read a raw input table as a stream."""
        return TableFolder(self.spark, self.data_dir).stream(name)

    @cached_property
    def topics(self) -> list[Topic]:
        """The topic dictionary."""
        return topics_from_table(self["topic_dictionary"])

    def topic(self, key: str) -> Topic:
        """Look up a topic by key. An unknown key returns a topic that matches nothing."""
        return next((topic for topic in self.topics if topic.key == key), Topic(key))

    @cached_property
    def coverage(self) -> Coverage:
        """The backfill's progress."""
        return Coverage.read(self["ingest_state"])

    @cached_property
    def tagged(self) -> DataFrame:
        """All activities with their ``topics``, from stored tags if current, else text matching."""
        if isinstance(self.tables, PublishedTables):
            return self.tables.tagged()
        if isinstance(self.tables, Store) and has_current_tags(self.tables):
            return with_stored_topics(
                self["lobbying_activities"], self["activity_topics"]
            )
        return with_topics(self["lobbying_activities"], self.topics)

    def on_topic(self, key: str) -> Column:
        """Build a predicate for ``find`` that selects a topic's activities."""
        if isinstance(self.tables, PublishedTables):
            return array_contains("topics", key)
        return has_topic(self.topic(key))

    def find(self, condition: Column, client: str | None = None) -> DataFrame:
        """Return matching activities with period and names, optionally for one organization."""
        if not isinstance(self.tables, PublishedTables):
            return find_activities(self.tables, condition, client)
        matches = self.tables.dataset("activities").where(condition)
        if client is None:
            return matches
        return materialize(
            matches.where(name_key("client_name") == name_key(lit(client)))
        )

    @cached_property
    def org_filings(self) -> DataFrame:
        """The filings that have an organization, with its ``name_norm``."""
        return with_organization(self["filings"], self["lobby_clients"])

    @property
    def feed(self) -> str:
        """The path to the filing feed."""
        return f"{self.data_dir}/filing_feed.parquet"

    @cached_property
    def documents(self) -> DataFrame:
        """The valid deliveries in the feed."""
        return get_valid_deliveries(self["filing_feed"])

    @cached_property
    def output(self) -> str:
        """The output directory, which defaults to a scratch directory."""
        return self._output or create_scratch_folder(self.spark)

    @cached_property
    def publication(self) -> Publication:
        """The publication in the output directory."""
        return Publication(self.spark, f"{self.output}/published")

    def open_store(self, *, seeded: bool = True) -> Store:
        """Open the store in the output directory, seeded from the input tables by default."""
        return Store(
            self.spark, f"{self.output}/store", self.data_dir if seeded else None
        )
