"""The topic dictionary: a small, manually maintained list of topics and their keywords."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from anteroom import schemas
from anteroom.sources import files
from anteroom.sources.tables import create_literal_table


@dataclass(frozen=True)
class Topic:
    """A topic and its matching rules.

    An activity matches if its description contains one of the ``keywords`` after matches of the
    ``strip_patterns`` are blanked out. If ``codes`` are given, its issue code must be among them.
    """

    key: str
    label: str | None = None
    keywords: Sequence[str] = ()
    codes: Sequence[str] = ()
    strip_patterns: Sequence[str] = ()

    def __post_init__(self):
        """Trim and deduplicate keywords, drop empty keywords and patterns, and freeze the lists."""
        trimmed = (keyword.strip() for keyword in self.keywords if keyword)
        object.__setattr__(
            self, "keywords", tuple(dict.fromkeys(filter(None, trimmed)))
        )
        object.__setattr__(self, "codes", tuple(self.codes))
        object.__setattr__(
            self, "strip_patterns", tuple(filter(None, self.strip_patterns))
        )

    @classmethod
    def from_entry(cls, key: str, entry: Mapping) -> "Topic":
        """Build a topic from a dictionary entry. Only ``keywords`` is required."""
        lists = [
            entry["keywords"],
            entry.get("general_issue_codes"),
            entry.get("strip_patterns"),
        ]
        if any(isinstance(values, str) for values in lists):
            raise ValueError(
                f"The keywords, codes and strip patterns of {key} must be lists"
            )
        return cls(key, entry.get("label"), *(values or () for values in lists))

    @property
    def entry(self) -> dict:
        """The topic as a dictionary entry; the inverse of ``from_entry``."""
        return {
            "label": self.label,
            "keywords": self.keywords,
            "general_issue_codes": self.codes,
            "strip_patterns": self.strip_patterns,
        }


def topics_from_entries(entries: Mapping[str, Mapping]) -> list[Topic]:
    """Build topics from a mapping of keys to entries, sorted by key."""
    return [Topic.from_entry(key, entries[key]) for key in sorted(entries)]


def topics_from_table(dictionary_df: DataFrame) -> list[Topic]:
    """Collect topics from ``topic_dictionary``, a config table that does not grow with the data."""
    return topics_from_entries(
        {row.topic_key: row.asDict() for row in dictionary_df.collect()}
    )


def read_topics(spark: SparkSession, path: str) -> list[Topic]:
    """Read topics from a JSON file that maps each topic key to its entry."""
    return topics_from_entries(json.loads(files.read_text(spark, path)))


def topics_to_table(spark: SparkSession, topics: Sequence[Topic]) -> DataFrame:
    """Convert topics to a ``topic_dictionary`` table."""
    schema = schemas.SETTING_TABLES["topic_dictionary"]
    return create_literal_table(spark, schema, [astuple(topic) for topic in topics])
