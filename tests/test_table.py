"""Tests for tables that upsert rows by key."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from storelens.functions.columns import as_column
from storelens.sinks.files import Folder
from storelens.sinks.layout import Output
from storelens.sinks.table import JSON_DOCUMENTS, PARQUET, Partitioning, TableSpec
from tests.comparing import to_sorted_rows
from tests.stopping import stopped_before

BY_DAY = Partitioning("folder_day", "day", as_column)
DAILY = TableSpec("daily", PARQUET, ["store_id", "day"], BY_DAY)
MONDAY = date(2026, 7, 6)
TUESDAY = date(2026, 7, 7)
STORED_ROWS = [(1, MONDAY, "a"), (1, MONDAY, "a"), (1, TUESDAY, "c"), (2, MONDAY, "b")]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "store_id bigint, day date, value string"
    ).coalesce(1)


@pytest.fixture
def table(spark, output_dir, frame):
    table = Output(spark, output_dir)[DAILY]
    table.overwrite(frame(*STORED_ROWS))
    return table


def content(table) -> list[tuple]:
    return to_sorted_rows(table.read(), "store_id", "day", "value")


def test_replace_overwrites_all_rows_with_matching_key(table, frame):
    table.replace(frame((1, MONDAY, "new")))
    assert content(table) == [(1, MONDAY, "new"), (1, TUESDAY, "c"), (2, MONDAY, "b")]
    assert to_sorted_rows(table.lookup(store_id=1, day=TUESDAY), "value") == [("c",)]


def test_replace_deletes_key_without_rows_even_if_partition_becomes_empty(table, frame):
    table.replace(frame(), keys=frame((1, TUESDAY, None)))
    assert content(table) == [row for row in STORED_ROWS if row[1] == MONDAY]


def test_replace_rewrites_only_folders_with_matching_keys(
    spark, output_dir, table, frame
):
    original_files, table = (
        set(table.read().inputFiles()),
        Output(spark, output_dir)[DAILY],
    )
    table.replace(frame((3, MONDAY, "added"), (1, TUESDAY, "replaced")))
    assert original_files & set(table.read().inputFiles()) == {
        path for path in original_files if str(MONDAY) in path
    }
    assert [
        path.endswith(f"folder_day={TUESDAY}") for path in table.unused_folders()
    ] == [True]


def test_direct_parquet_read_excludes_stale_files_retained_from_earlier_runs(
    spark, output_dir, table, frame
):
    with stopped_before(DAILY, version=2):
        Output(spark, output_dir)[DAILY].replace(frame((1, MONDAY, "stopped")))
    Output(spark, output_dir)[DAILY].replace(frame((1, MONDAY, "new")))
    assert to_sorted_rows(
        spark.read.parquet(table.path), "store_id", "day", "value"
    ) == [(1, MONDAY, "new"), *STORED_ROWS[2:]]
    stale_df = spark.read.parquet(*table.unused_folders(), recursiveFileLookup=True)
    # Expect Monday's original folder plus the two left by the interrupted job.
    assert [value for (value,) in to_sorted_rows(stale_df, "value")] == sorted(
        ["a", "a", "b", "stopped", "b"]
    )


def test_job_deletes_only_its_own_files(output_dir, table, frame):
    unmanaged_file = Path(table.path, "notes.txt")
    unmanaged_file.write_text("not written by the library")
    table.remove(frame(*STORED_ROWS))
    assert (
        content(table) == []
        and unmanaged_file.exists()
        and not list(Path(output_dir).rglob("*.parquet"))
    )


def test_small_writes_are_compacted(table, frame, monkeypatch):
    monkeypatch.setattr("storelens.sinks.table.MAX_FOLDERS_PER_PARTITION", 3)
    new_rows = [(store_id, MONDAY, "added") for store_id in range(3, 7)]
    for row in new_rows:
        table.replace(frame(row))
    assert content(table) == STORED_ROWS + new_rows
    assert (
        len(
            {
                Path(path).parent
                for path in table.read().inputFiles()
                if str(MONDAY) in path
            }
        )
        == 3
    )


def test_interrupted_write_preserves_data_and_succeeds_on_retry(table, frame):
    with stopped_before(DAILY, version=2):
        table.replace(frame((1, MONDAY, "new")))
    assert content(table) == STORED_ROWS
    table.replace(frame((1, MONDAY, "new")))
    assert content(table) == [(1, MONDAY, "new"), *STORED_ROWS[2:]]


def test_task_failure_leaves_table_unchanged(table, frame):
    with pytest.raises(Exception, match="lost executor"):
        table.overwrite(
            frame(*STORED_ROWS).withColumn(
                "value", raise_error("lost executor").cast("string")
            )
        )
    assert content(table) == STORED_ROWS


def test_replace_moves_rows_between_partitions(spark, output_dir, frame):
    table = Output(spark, output_dir)[
        TableSpec("stores", PARQUET, ["store_id"], BY_DAY)
    ]
    table.replace(frame((1, MONDAY, "a"), (2, MONDAY, "b"), (3, None, "undated")))
    table.replace(frame((1, TUESDAY, "moved"), (3, TUESDAY, "dated")))
    assert content(table) == [
        (1, TUESDAY, "moved"),
        (2, MONDAY, "b"),
        (3, TUESDAY, "dated"),
    ]


def test_json_documents_include_null_fields(spark, output_dir, frame):
    table = Output(spark, output_dir)[
        TableSpec("documents", JSON_DOCUMENTS, ["store_id"])
    ]
    table.replace(frame((1, MONDAY, None)))
    (json_file,) = Path(table.path).glob("batch=*/*.json")
    assert json_file.read_text() == '{"store_id":1,"day":"2026-07-06","value":null}\n'
    table.replace(frame((1, MONDAY, "again")))
    assert content(table) == [(1, MONDAY, "again")]


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        Output(spark, output_dir)[DAILY].read()


def test_publishing_existing_version_raises(spark, output_dir):
    folder = Folder(spark, output_dir)
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"
