"""End-to-end CLI tests, from an empty directory to refreshed published output."""

import json

import pyarrow.parquet as pq
import pytest

from anteroom.cli import main
from anteroom.sources.store import Store
from tests.builders import (
    make_activity,
    make_arrow_table,
    body,
    deliveries,
    document,
    write_tables,
)
from tests.compare import collect_sorted_rows


def test_backfill_refresh_and_query(spark, tmp_path, capsys):
    activity = make_activity("MIN", "Ore pits")
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages/2024_1_1.json").write_text(
        body(document("old", activity), last=True)
    )
    (tmp_path / "topics.json").write_text(json.dumps({"ore": {"keywords": ["ore"]}}))
    feed_rows = deliveries(
        [document("old", activity), document("new", activity, activity)]
    )
    write_tables(tmp_path / "raw", filing_feed=feed_rows)
    store_arg = f"--store={tmp_path}/store"
    refresh_args = [
        *["refresh", store_arg, f"--feed={tmp_path}/raw/filing_feed.parquet"],
        *[f"--topics={tmp_path}/topics.json", f"--destination={tmp_path}/site"],
    ]

    main(
        [
            "backfill",
            store_arg,
            f"--pages={tmp_path}/pages",
            "--layout=files",
            "--year=2024",
        ]
    )
    main([*refresh_args, "--dry-run"])
    assert "2024-01-07 09:00:00" in capsys.readouterr().out
    assert not (tmp_path / "site").exists()

    main(refresh_args)
    manifest = json.loads((tmp_path / "site/manifest.json").read_text())
    assert (manifest["row_counts"]["filings"], manifest["years_covered"]) == (2, [2024])

    trend_path = str(tmp_path / "trend")
    main(
        [
            "query",
            "topics.topic_trend_yearly",
            f"--data={tmp_path}/store",
            f"--save={trend_path}",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(trend_path)) == [
        ("ore", 2024, True, 3, 2, 0)
    ]

    main(
        [
            "query",
            "search.search_text",
            f"--data={tmp_path}/store",
            '--set=terms=["pits"]',
        ]
    )
    assert capsys.readouterr().out.count("Ore pits") == 3

    main(["superseded", store_arg, f"--destination={tmp_path}/site"])
    superseded_paths = capsys.readouterr().out.split()
    active_files = Store(spark, f"{tmp_path}/store")["filings"].inputFiles()
    assert any("/filings/" in path for path in superseded_paths)
    assert not any(file.endswith(tuple(superseded_paths)) for file in active_files)


def test_streams_process_only_new_files(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "feed").mkdir()
    for index, row in enumerate(deliveries([document("a")], [document("b")])):
        (tmp_path / f"pages/2024_{index}_{index}.json").write_text(body(row))
        main(
            [
                "land",
                f"--pages={tmp_path}/pages",
                "--layout=files",
                f"--landing={tmp_path}/raw",
            ]
        )
        pq.write_table(
            make_arrow_table("filing_feed", [row]), tmp_path / f"feed/{index}.parquet"
        )
        main(["follow", f"--store={tmp_path}/store", f"--feed={tmp_path}/feed"])
    store = Store(spark, f"{tmp_path}/store")
    assert store.version == 2
    for filings_df in (store["filings"], spark.read.parquet(f"{tmp_path}/raw/pages")):
        assert collect_sorted_rows(filings_df, "filing_uuid") == [("a",), ("b",)]


def test_command_is_required():
    with pytest.raises(SystemExit):
        main([])
