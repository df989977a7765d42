"""Schemas and batch and streaming readers for the input tables."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from storelens.session import repartition_small_scan, apply_tuning_defaults
from storelens.sinks import layout
from storelens.sinks.files import Folder
from storelens.sinks.layout import Output
from storelens.sinks.table import PARQUET
from storelens.sources.listing import filter_by_file_ids

SCHEMAS = {
    "stores": """
        store_id bigint, site_url string, report_timezone string, currency string,
        anchor_hour int, anchor_minute int, retention_days int""",
    "feed_runs": "store_id bigint, feed string, run_id string, landed_at timestamp, error_text string",
    "order_pages": """
        store_id bigint, run_id string, page_no bigint, fetched_at timestamp, http_status int, body string""",
    "traffic_rows": """
        store_id bigint, run_id string, record_type string,
        dimension_values array<string>, metric_values array<string>""",
    "search_rows": """
        store_id bigint, run_id string, record_type string, row_keys array<string>,
        click_count double, impressions double, ctr double, avg_position double""",
    "ad_rows": """
        store_id bigint, run_id string, segments struct<date: string>,
        campaign struct<id: bigint, name: string>, ad_group struct<id: bigint, name: string>,
        metrics struct<impressions: bigint, clicks: bigint, cost_micros: bigint,
                       conversions: double, conversions_value: double>""",
    "behavior_responses": """
        response_id bigint, store_id bigint, run_id string, query_pack string,
        fetched_at timestamp, http_status int, body string""",
    "ledger_lines": "store_id bigint, seq bigint, appended_at timestamp, line_text string",
    "tracking_plans": """
        plan_id bigint, store_id bigint, submitted_at timestamp,
        setup struct<plus_plan: boolean, app_installed: boolean, js_enabled: boolean,
                     pixel_verified: boolean, consent_mode_configured: boolean>,
        plan_events array<string>, plan_tags array<struct<tag_key: string, tag_value: string>>""",
    "access_settings": "store_id bigint, line_no bigint, setting_name string, value_length int",
    "raw_folders": "store_id bigint, feed string, folder_name string, size_bytes bigint",
    "stored_metrics": """
        store_id bigint, feed string, metric_date date, run_id string, status string, metrics_json string""",
    "stored_facts": """
        store_id bigint, snapshot_id string, query_pack string, canonical_url string, device string,
        channel string, traffic_source string, medium string, campaign string, country_region string,
        total_sessions double, dead_click_count double, rage_click_count double, error_click_count double,
        script_error_count double, quickback_click_count double, excessive_scroll_count double,
        average_scroll_depth double, active_time_seconds double""",
}

# The tables of the four business feeds, and all tables whose rows belong to a store's run.
FETCH_TABLES = ["feed_runs", "order_pages", "traffic_rows", "search_rows", "ad_rows"]
RUN_TABLES = [*FETCH_TABLES, "behavior_responses"]
# An input folder may contain the ledgers as plain files under this name instead of as a table.
LEDGER_FILES = "ledgers"

_JSON_PAYLOAD_TABLES = {"order_pages", "behavior_responses", "ledger_lines"}
# Fail fast: a malformed line cannot be attributed to a fetch, and skipping it would make partial data look complete.
_JSONL_OPTIONS = {"format": "json", "mode": "FAILFAST", "timeZone": "UTC"}
_READ_ERROR_PATTERN = re.compile(
    r"\[((?:PATH_NOT_FOUND|FAILED_READ_FILE|MALFORMED_RECORD_IN_PARSING)[\w.]*)\]"
)

# Input tables that are also persisted in an output folder's warehouse.
WAREHOUSE_TABLES = {
    "stores": layout.STORES,
    "stored_metrics": layout.DAILY_METRICS,
    "stored_facts": layout.BEHAVIOR_FACTS,
    "ledger_lines": layout.LEDGER,
}


class AmbiguousInputError(ValueError):
    """Raised when a table exists in two formats. Reading one would lose rows, and reading both could duplicate them."""


def _resolve_landed_source(
    spark: SparkSession, folder: str, name: str
) -> tuple[str, Mapping[str, str]]:
    """Return a landed table's file or folder name and its reader options."""
    input_folder = Folder(spark, folder)
    if not input_folder.has(f"{name}.jsonl"):
        return f"{name}.parquet", PARQUET
    if input_folder.has(f"{name}.parquet"):
        raise AmbiguousInputError(
            f"{folder} holds {name} both as Parquet and as JSON Lines."
        )
    return f"{name}.jsonl", _JSONL_OPTIONS


def list_landed_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return a table's existing input paths across all formats, or an empty list if it has not landed."""
    candidates = [
        f"{name}.parquet",
        f"{name}.jsonl",
        *([LEDGER_FILES] if name == "ledger_lines" else []),
    ]
    return [
        f"{folder}/{entry}" for entry in filter(Folder(spark, folder).has, candidates)
    ]


def scan_landed(
    spark: SparkSession, folder: str, name: str, file_ids: Collection[int] | None = None
) -> DataFrame:
    """Scan `NAME.parquet` or `NAME.jsonl` (a file or a folder), optionally restricted to `file_ids`."""
    entry, options = _resolve_landed_source(spark, folder, name)
    return filter_by_file_ids(
        apply_tuning_defaults(spark).read.load(
            f"{folder}/{entry}", schema=SCHEMAS[name], **options
        ),
        file_ids,
    )


def read_landed(
    spark: SparkSession, folder: str, name: str, file_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a table with `scan_landed`, repartitioning small scans of JSON payloads across all cores."""
    df = scan_landed(spark, folder, name, file_ids)
    return repartition_small_scan(df) if name in _JSON_PAYLOAD_TABLES else df


def is_read_error(error: Exception) -> bool:
    """Return whether the error was caused by a missing, corrupt or ambiguous input file."""
    return (
        isinstance(error, AmbiguousInputError)
        or _READ_ERROR_PATTERN.search(str(error)) is not None
    )


def probe_read_error(
    spark: SparkSession, folder: str, name: str, file_ids: Collection[int] | None = None
) -> str | None:
    """Try reading a landed table, or only `file_ids`. On failure, return a message that includes no row data."""
    try:
        scan_landed(spark, folder, name, file_ids).write.save(
            format="noop", mode="append"
        )
    except Exception as error:
        if not is_read_error(error):
            raise
        error_match = _READ_ERROR_PATTERN.search(str(error))
        return f"The table {name} cannot be read: {error_match[1] if error_match else error}"
    return None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from landed files, or from the warehouse if `folder` is the output of a load.

    This lets every report run on either kind of folder.
    """
    if name in WAREHOUSE_TABLES:
        warehouse_table = Output(apply_tuning_defaults(spark), folder)[
            WAREHOUSE_TABLES[name]
        ]
        if warehouse_table.exists():
            return warehouse_table.read()
    return read_landed(spark, folder, name)


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether `read_table` would find the table."""
    is_in_warehouse = (
        name in WAREHOUSE_TABLES
        and Output(spark, folder)[WAREHOUSE_TABLES[name]].exists()
    )
    return is_in_warehouse or bool(list_landed_paths(spark, folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from one folder."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream that picks up new files as they land."""
    entry, options = _resolve_landed_source(spark, folder, name)
    reader = (
        apply_tuning_defaults(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
    )
    # Use a glob because a plain path must be a folder, while a glob can also match a single file.
    return reader.load(f"{folder}/{{{entry}}}", **options)
