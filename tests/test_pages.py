"""Tests for reading and validating fetched pages. The malformed bodies are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from anteroom.jobs.archive import list_documents
from anteroom.operators.pages import check_pages, get_page_documents, explode_pages
from anteroom.plans.ingest import validate_feed, validate_pages
from anteroom.sources.pages import read_fetch_log, read_page_files
from anteroom.sources.store import Store
from anteroom.sources.tables import TableFolder
from tests.builders import make_activity, body, document, make_fetch_rows, table
from tests.compare import collect_sorted_rows

BAD_JSON = ("bad_json", None, None)
NO_RESULTS = ("no_results", None, None)
ONE_BAD_FILING_OF_ONE = ("bad_filing", 1, 1)
ONE_BAD_FILING_OF_TWO = ("bad_filing", 2, 1)
DUPLICATE_KEY_BODY = '{"results":[{"filing_uuid":"a","x":1,"x":2},{"filing_uuid":"b","filing_year":"x"}]}'
VALIDATION_CASES = {
    None: BAD_JSON,
    "": BAD_JSON,
    "null": BAD_JSON,
    "<html></html>": BAD_JSON,
    '{"results":[{"filing_uuid":"a"}': BAD_JSON,
    '{"results":[': BAD_JSON,
    '{"results":[]} trailing': BAD_JSON,
    '{"results":[]},{"results":[]}': BAD_JSON,
    '{"results":[]}]}': BAD_JSON,
    '[{"results":[]}]': BAD_JSON,
    "{'results':[]}": BAD_JSON,
    '{"results":[{"filing_uuid":"a","income":01.5}]}': BAD_JSON,
    '{"results":[{"filing_uuid":"a"}]}],"closed":true}': BAD_JSON,
    '{"results":[]}],"pages":[{"results":[]}': BAD_JSON,
    '{"results":[]},{}],"x":[1': BAD_JSON,
    "{}": NO_RESULTS,
    '{"results":null}': NO_RESULTS,
    '{"results":"[]"}': NO_RESULTS,
    '{"results":{"filing_uuid":"a"}}': NO_RESULTS,
    ' {"results":[],"count":"many"}\n': ("sound", 0, 0),
    '{"results":[{"filing_uuid":"a","extra":{"income":[1.5]}}]}': ("sound", 1, 0),
    '{"results":[{"filing_uuid":"[a]","extra":{"name":{}}}]}': ("sound", 1, 0),
    '{"results":[{"filing_uuid":"a","client":{"name" : {}}},{"filing_uuid":"b"}]}': ONE_BAD_FILING_OF_TWO,
    '{"_misfit":1,"results":[{"filing_uuid":"a","_misfit":"x"}]}': ("sound", 1, 0),
    '{"results":[{"filing_uuid":"a","_misfit":"x"},7]}': ONE_BAD_FILING_OF_TWO,
    '{"results":[{"filing_uuid":"a"},"{\\"filing_uuid\\":\\"b\\"}"]}': ONE_BAD_FILING_OF_TWO,
    DUPLICATE_KEY_BODY: ONE_BAD_FILING_OF_TWO,
    '{"results":[{"filing_uuid":["a"]}]}': ONE_BAD_FILING_OF_ONE,
    '{"results":[{"filing_uuid":"a"},{}]}': ONE_BAD_FILING_OF_TWO,
    '{"results":[{"filing_uuid":"a"},null,7,[],"{}"]}': ("bad_filing", 5, 4),
    '{"results":[{"filing_uuid":"a","income":1e3}]}': ONE_BAD_FILING_OF_ONE,
    '{"results":[{"filing_uuid":"a","filing_year":"soon"},{"filing_uuid":"b"}]}': ONE_BAD_FILING_OF_TWO,
    '{"results":[{"filing_uuid":"a","registrant":"Oskel"}]}': ONE_BAD_FILING_OF_ONE,
    '{"results":[{"filing_uuid":"a","lobbying_activities":[{"lobbyists":3}]}]}': ONE_BAD_FILING_OF_ONE,
}


def make_fetches_df(spark, *bodies):
    return table(
        spark, "backfill_pages", make_fetch_rows(*((2024, 1, text) for text in bodies))
    )


def test_check_pages_reports_status_and_document_counts(spark):
    validated_df = check_pages(make_fetches_df(spark, *VALIDATION_CASES))
    rows = validated_df.select(
        "body", "status", "documents", "faulty_documents"
    ).collect()
    assert {text: tuple(result) for text, *result in rows} == VALIDATION_CASES


def test_unquoted_json_scalars_are_read_as_literal_text(spark):
    text = (
        '{"results":[{"filing_uuid":"a","income"\n: 12000000.50,"expenses":0.0001,'
        '"posted_by_name":":1.5 \\"x\\":2.5","client":{"id":12.0,"client_self_select":true}}]}'
    )
    documents_df = get_page_documents(explode_pages(make_fetches_df(spark, text)))
    columns = [
        "income",
        "expenses",
        "posted_by_name",
        "client.id",
        "client.client_self_select",
    ]
    assert collect_sorted_rows(documents_df, *columns) == [
        (12_000_000.5, 0.0001, ':1.5 "x":2.5', "12.0", "true")
    ]


def test_page_files_and_fetch_logs_produce_identical_fetches(spark, tmp_path):
    rows = make_fetch_rows(
        (2023, 1, body(document("é"))), (2024, 12, '{\n"results": [')
    )
    (tmp_path / "files").mkdir()
    for row in rows:
        filename = "{filing_year}_{page_no}_{fetch_id}.json".format(**row)
        (tmp_path / "files" / filename).write_text(row["body"])
    (tmp_path / "log.json").write_text("\n".join(map(json.dumps, rows)))
    expected = [tuple(row.values()) for row in rows]
    assert (
        collect_sorted_rows(read_page_files(spark.read, str(tmp_path / "files")))
        == expected
    )
    assert (
        collect_sorted_rows(read_fetch_log(spark.read, str(tmp_path / "log.json")))
        == expected
    )


def test_empty_page_file_is_flagged_as_bad_json(spark, tmp_path):
    (tmp_path / "2024_1_1.json").touch()
    (tmp_path / "2024_2_2.json").write_text(body())
    validated_df = check_pages(read_page_files(spark.read, str(tmp_path)))
    assert collect_sorted_rows(validated_df, "page_no", "status") == [
        (1, "bad_json"),
        (2, "sound"),
    ]


@pytest.mark.parametrize("read", [read_page_files, read_fetch_log])
def test_read_fails_on_unidentifiable_page(spark, tmp_path, read):
    (tmp_path / "notes.json").write_text('{"fetch_id": 1, "bo')
    with pytest.raises((PySparkException, Py4JJavaError), match="notes.json"):
        read(spark.read, str(tmp_path)).collect()


def test_list_documents_keeps_invalid_documents_and_reports_malformed_pages(
    spark, store, caplog
):
    activity = make_activity(entities=["Board", None], people=[(1, "Ro")])
    page_body = body(document(None, activity, None, activity, client={"id": 7}))
    documents_df = list_documents(
        store, make_fetches_df(spark, page_body, page_body[:-5], body())
    )
    count_columns = ["activities", "entity_mentions", "lobbyist_mentions"]
    assert collect_sorted_rows(
        documents_df, "fetch_id", "position", "client_ref", *count_columns
    ) == [(1, 0, "7", 3, 4, 2)]
    assert collect_sorted_rows(store["quarantined_fetches"], "body", "reason") == [
        (page_body[:-5], "bad_json")
    ]
    assert "cannot be read" in caplog.text


def test_list_documents_counts_array_elements_of_any_type(spark, store):
    mixed_types_body = body(
        {
            "lobbying_activities": [{"government_entities": ["Board", "Senate"]}],
            "filing_uuid": "c",
        },
        {
            "lobbying_activities": [5, {"description": "d", "lobbyists": [1]}],
            "filing_uuid": "d",
        },
        7,
    )
    documents_df = list_documents(
        store, make_fetches_df(spark, DUPLICATE_KEY_BODY, mixed_types_body)
    )
    count_columns = ["activities", "entity_mentions", "lobbyist_mentions"]
    assert collect_sorted_rows(
        documents_df, "fetch_id", "position", "filing_uuid", *count_columns
    ) == [
        (1, 0, "a", 0, 0, 0),
        (1, 1, "b", 0, 0, 0),
        (2, 0, "c", 1, 2, 0),
        (2, 1, "d", 2, 0, 1),
        (2, 2, None, 0, 0, 0),
    ]


def test_validation_quarantines_invalid_input_unchanged_and_only_once(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        deliveries_df = validate_feed(spark, odd_dir, str(tmp_path))
        pages_df = validate_pages(spark, odd_dir, str(tmp_path))
    store = Store(spark, str(tmp_path / "store"))
    source_tables = TableFolder(spark, odd_dir)
    delivery_errors_df = deliveries_df.where("NOT sound").select(
        "delivery_id", "faults"
    )
    page_errors_df = pages_df.where("status != 'sound'").select("fetch_id", "status")
    assert not delivery_errors_df.isEmpty() and not page_errors_df.isEmpty()
    invalid_deliveries_df = source_tables["filing_feed"].join(
        delivery_errors_df, "delivery_id"
    )
    quarantined_df = (
        store["quarantined_deliveries"]
        .where("resolution IS NULL")
        .drop("run_no", "resolution")
    )
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        invalid_deliveries_df
    )
    invalid_fetches_df = source_tables["backfill_pages"].join(
        page_errors_df, "fetch_id"
    )
    assert collect_sorted_rows(store["quarantined_fetches"]) == collect_sorted_rows(
        invalid_fetches_df
    )
