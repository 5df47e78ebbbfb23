"""Build small tables and filing documents. All names and texts in the tests are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from anteroom import schemas
from anteroom.sources.tables import Tables
from tests.compare import collect_sorted_rows

TABLE_SCHEMAS = schemas.FILING_TABLES | schemas.SETTING_TABLES | schemas.INPUT_TABLES


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all tables to ``folder`` without ``name_norm``. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        columns = [column for column in schema.names if column != "name_norm"]
        arrow_table = make_arrow_table(name, rows.get(name, [])).select(columns)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def make_activity(issue_code=None, description=None, entities=(), people=()) -> dict:
    """Build an activity from government entity names and (ID, last name) lobbyist pairs."""
    return {
        "general_issue_code": issue_code,
        "description": description,
        "government_entities": [{"name": name} for name in entities],
        "lobbyists": [
            {"lobbyist": {"id": lobbyist_id, "last_name": name}}
            for lobbyist_id, name in people
        ],
    }


def document(uuid, *activities, **fields) -> dict:
    defaults = {"filing_year": 2024, "dt_posted": "2024-01-10T09:00:00-05:00"}
    return (
        defaults
        | {"filing_uuid": uuid, "lobbying_activities": list(activities)}
        | fields
    )


def deliveries(*pages: list[dict]) -> list[dict]:
    """Build feed rows from pages of documents, with sequential page numbers and delivery IDs."""
    paged_docs = [
        (page_no, doc) for page_no, page in enumerate(pages, 1) for doc in page
    ]
    return [
        doc | {"page_no": page_no, "delivery_id": i}
        for i, (page_no, doc) in enumerate(paged_docs, 1)
    ]


def feed(spark: SparkSession, *pages: list[dict]) -> DataFrame:
    return table(spark, "filing_feed", deliveries(*pages))


def body(*documents: dict, last: bool = False) -> str:
    """Build the JSON response body of a listing page."""
    next_url = None if last else "https://filings.example/next"
    return json.dumps({"count": 0, "next": next_url, "results": documents})


def make_fetch_rows(*pages: tuple[int, int, str | None]) -> list[dict]:
    """Build fetch rows from (year, page number, body) tuples, with sequential fetch IDs."""
    return [
        {
            "fetch_id": fetch_id,
            "filing_year": year,
            "page_no": page_no,
            "body": page_body,
        }
        for fetch_id, (year, page_no, page_body) in enumerate(pages, 1)
    ]


def markers(**values: str | None) -> list[dict]:
    return [{"state_key": key, "state_value": value} for key, value in values.items()]


def collect_filing_tables(tables: Tables) -> dict[str, list[tuple]]:
    """Collect the sorted rows of the seven filing tables, keyed by table name."""
    return {
        name: collect_sorted_rows(tables[name], *schema.names)
        for name, schema in schemas.FILING_TABLES.items()
    }
