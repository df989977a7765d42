"""Specs for all output tables and their paths within the output directory.

Tables are partitioned by date and sorted by store within each file. Partitioning by store would create
millions of small files, while sorting lets Parquet statistics filter by store just as effectively.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from storelens.feeds import ADS, DAY_KEY, FETCH_KEY, ORDERS, RUN_KEY, SEARCH, TRAFFIC
from storelens.functions.columns import as_column
from storelens.functions.dates import id_date, id_week, utc_date, week_start
from storelens.packs import SNAPSHOT_KEY
from storelens.session import new_scratch_path
from storelens.sinks.files import Folder
from storelens.sinks.table import (
    JSON_DOCUMENTS,
    JSON_ROWS,
    PARQUET,
    Partitioning,
    Table,
    TableSpec,
)

_BY_RUN = Partitioning("run_date", "run_id", id_date)
_BY_SNAPSHOT = Partitioning("snapshot_date", "snapshot_id", id_date)
_BY_ALERT = Partitioning("alert_date", "snapshot_date", as_column)
_BY_WEEK = Partitioning("append_week", "week", as_column)
_BY_HOUR = Partitioning("fetch_date", "window_start", utc_date)
# Tables with few rows per run are partitioned by week to produce fewer, larger files.
_BY_RUN_WEEK = Partitioning("run_week", "run_id", id_week)
_BY_SNAPSHOT_WEEK = Partitioning("snapshot_week", "snapshot_id", id_week)
_BY_ITEM_WEEK = Partitioning("item_week", "item_id", id_week)
# A run restates at most seven days, so it touches at most two weekly partitions.
_BY_METRIC_WEEK = Partitioning("metric_week", "metric_date", week_start)
_BY_REPORT_WEEK = Partitioning("report_week", "current_end", week_start)
_BY_ORDER_WEEK = Partitioning("order_week", "creation_date", week_start)
_BY_APPEND_WEEK = Partitioning(
    "append_week", "appended_at", lambda timestamp: week_start(utc_date(timestamp))
)

_STORE_KEY = ["store_id"]
_RESPONSE_KEY = [*RUN_KEY, "response_id"]
_ITEM_KEY = ["store_id", "feed", "item_id", "query_pack"]
_ALERT_KEY = ["store_id", "snapshot_date"]
_REPORT_KEY = ["store_id", "current_end"]
_FOLDER_KEY = ["store_id", "feed", "folder_name"]

# Raw layer: an audit trail of received data, written before anything is derived from it.
FEED_ARCHIVES = {
    ORDERS: TableSpec("raw/shopify", PARQUET, RUN_KEY, _BY_RUN, is_bulk=True),
    TRAFFIC: TableSpec("raw/ga4", JSON_ROWS, RUN_KEY, _BY_RUN, is_bulk=True),
    ADS: TableSpec("raw/google_ads", PARQUET, RUN_KEY, _BY_RUN, is_bulk=True),
    SEARCH: TableSpec("raw/gsc", PARQUET, RUN_KEY, _BY_RUN, is_bulk=True),
}
FETCH_MANIFESTS = TableSpec(
    "raw/fetch_manifests", JSON_DOCUMENTS, FETCH_KEY, _BY_RUN_WEEK
)
RESPONSE_BODIES = TableSpec(
    "raw/behavior", PARQUET, SNAPSHOT_KEY, _BY_SNAPSHOT, is_bulk=True
)
SNAPSHOT_MANIFESTS = TableSpec(
    "raw/snapshot_manifests", JSON_DOCUMENTS, SNAPSHOT_KEY, _BY_SNAPSHOT_WEEK
)
BEHAVIOR_FAILURES = TableSpec(
    "raw/behavior_failures", JSON_DOCUMENTS, RUN_KEY, _BY_RUN_WEEK
)

# Quarantine: rejected records and their rejection reasons.
QUARANTINED_STORES = TableSpec("quarantine/stores", JSON_DOCUMENTS, _STORE_KEY)
QUARANTINED_RESPONSES = TableSpec(
    "quarantine/behavior_responses", PARQUET, _RESPONSE_KEY, _BY_RUN_WEEK
)
QUARANTINED_ORDER_PAGES = TableSpec(
    "quarantine/order_pages", PARQUET, RUN_KEY, _BY_RUN_WEEK
)
QUARANTINED_ROWS = TableSpec(
    "quarantine/offending_rows", PARQUET, ["table_name", *RUN_KEY]
)
UNRESERVED_RESULTS = TableSpec(
    "quarantine/unreserved_results", JSON_DOCUMENTS, SNAPSHOT_KEY, _BY_SNAPSHOT_WEEK
)

# Staging layer: per-run metrics, including superseded runs.
STAGED_DAILY_ROWS = TableSpec(
    "staged/daily_rows", PARQUET, FETCH_KEY, _BY_RUN_WEEK, is_sparse=True
)
STAGED_METRIC_ROWS = TableSpec(
    "staged/metric_rows", PARQUET, SNAPSHOT_KEY, _BY_SNAPSHOT, is_bulk=True
)

# Warehouse layer: the current source of truth for reports.
STORES = TableSpec("warehouse/stores", PARQUET, _STORE_KEY)
DAILY_METRICS = TableSpec("warehouse/stored_metrics", PARQUET, DAY_KEY, _BY_METRIC_WEEK)
SNAPSHOTS = TableSpec("warehouse/snapshots", PARQUET, SNAPSHOT_KEY, _BY_SNAPSHOT_WEEK)
METRIC_ROWS = TableSpec(
    "warehouse/metric_rows", PARQUET, SNAPSHOT_KEY, _BY_SNAPSHOT, is_bulk=True
)
BEHAVIOR_FACTS = TableSpec(
    "warehouse/stored_facts", PARQUET, SNAPSHOT_KEY, _BY_SNAPSHOT
)
LEDGER = TableSpec(
    "warehouse/ledger_lines", PARQUET, ["store_id", "seq"], _BY_APPEND_WEEK
)
# The ledger end offset per store and week.
LEDGER_OFFSETS = TableSpec(
    "warehouse/ledger_ends", PARQUET, ["store_id", "week"], _BY_WEEK
)
# Each request's latest ledger entry, and the response that determines its result.
LEDGER_STATE = TableSpec(
    "warehouse/ledger_state", PARQUET, [*RUN_KEY, "query_pack"], _BY_RUN_WEEK
)
REQUEST_RESULTS = TableSpec(
    "warehouse/request_results", PARQUET, SNAPSHOT_KEY, _BY_SNAPSHOT_WEEK
)
# The end date of each store's current report.
REPORT_END_DATES = TableSpec("warehouse/report_ends", PARQUET, _STORE_KEY)
# Migrated rows that were replaced by loaded rows. They are restored if the loaded rows are retracted.
DISPLACED_METRICS = TableSpec(
    "warehouse/displaced_metrics", PARQUET, DAY_KEY, _BY_METRIC_WEEK
)
DISPLACED_FACTS = TableSpec(
    "warehouse/displaced_facts", PARQUET, SNAPSHOT_KEY, _BY_SNAPSHOT
)
# Receipts for fully loaded input. Each load writes these last, and the next load resumes from them.
FETCH_RECEIPTS = TableSpec("warehouse/fetch_receipts", PARQUET, FETCH_KEY, _BY_RUN_WEEK)
RESPONSE_RECEIPTS = TableSpec(
    "warehouse/response_receipts", PARQUET, _RESPONSE_KEY, _BY_RUN_WEEK
)
# Contains a marker file for each stored table whose history has been migrated into the warehouse.
MIGRATION_MARKER = "warehouse/_taken_over"

# Receipts for jobs that run only part of a load.
ARCHIVED_FETCHES = TableSpec(
    "receipts/archived_fetches", PARQUET, FETCH_KEY, _BY_RUN_WEEK
)
EXPORTED_FETCHES = TableSpec(
    "receipts/exported_fetches", PARQUET, FETCH_KEY, _BY_RUN_WEEK
)
MERGED_FETCHES = TableSpec("receipts/merged_fetches", PARQUET, FETCH_KEY, _BY_RUN_WEEK)
ARCHIVED_RESPONSES = TableSpec(
    "receipts/archived_responses", PARQUET, _RESPONSE_KEY, _BY_RUN_WEEK
)
EXPORTED_RESPONSES = TableSpec(
    "receipts/exported_responses", PARQUET, _RESPONSE_KEY, _BY_RUN_WEEK
)
DESCRIBED_RESPONSES = TableSpec(
    "receipts/described_responses", PARQUET, _RESPONSE_KEY, _BY_RUN_WEEK
)

# JSON Lines: each line is one document.
WEEKLY_REPORTS = TableSpec(
    "reports/weekly", JSON_DOCUMENTS, _REPORT_KEY, _BY_REPORT_WEEK
)
ANALYSIS_CONTEXTS = TableSpec(
    "reports/analysis_context", JSON_DOCUMENTS, _REPORT_KEY, _BY_REPORT_WEEK
)
NARRATIVES = TableSpec(
    "reports/narratives", JSON_DOCUMENTS, _REPORT_KEY, _BY_REPORT_WEEK
)
CORRECTIONS = TableSpec(
    "reports/corrections", JSON_DOCUMENTS, _REPORT_KEY, _BY_REPORT_WEEK
)
COVERAGE_GAPS = TableSpec("reports/coverage_gaps", JSON_DOCUMENTS, _STORE_KEY)
DAILY_ALERTS = TableSpec("reports/daily_alerts", JSON_DOCUMENTS, _ALERT_KEY, _BY_ALERT)
PLAN_AUDITS = TableSpec("reports/tracking_audits", JSON_DOCUMENTS, ["plan_id"])
ACCEPTED_TRACKING = TableSpec("reports/accepted_tracking", JSON_DOCUMENTS, ["plan_id"])

# Action lists for data collection operators.
COLLECTION_ACTIONS = TableSpec(
    "operations/collection_actions", JSON_DOCUMENTS, ["store_id", "check_date"]
)
EXPIRED_FOLDERS = TableSpec("operations/expired_folders", PARQUET, _FOLDER_KEY)
RETAINED_FOLDERS = TableSpec("operations/retained_folders", PARQUET, _FOLDER_KEY)
EXPIRED_ITEMS = TableSpec("operations/expired_items", PARQUET, _ITEM_KEY, _BY_ITEM_WEEK)
EXPIRED_ORPHANS = TableSpec("operations/expired_leftovers", JSON_DOCUMENTS, ["folder"])
# Rebuild results: archive verification, rebuilt tables, and data found only in the old warehouse.
VERIFIED_ITEMS = TableSpec("operations/verified_items", PARQUET, _ITEM_KEY)
CORRUPT_ITEMS = TableSpec("operations/damaged_items", JSON_DOCUMENTS, _ITEM_KEY)
REBUILT_TABLES = TableSpec("operations/rebuilt_tables", JSON_DOCUMENTS, ["table_path"])
LOST_UNITS = TableSpec(
    "operations/lost_units", PARQUET, ["store_id", "feed", "unit_id", "query_pack"]
)

# Tables maintained by the streaming jobs.
DAILY_PARTIALS = TableSpec(
    "live/day_parts", PARQUET, [*DAY_KEY, "run_id", "part_no"], _BY_METRIC_WEEK
)
LIVE_DAILY_METRICS = TableSpec("live/daily_metrics", PARQUET, DAY_KEY, _BY_METRIC_WEEK)
ORDER_STATES = TableSpec(
    "live/orders", PARQUET, ["store_id", "order_id", "creation_date"], _BY_ORDER_WEEK
)
REQUEST_STATES = TableSpec(
    "live/requests", PARQUET, [*RUN_KEY, "query_pack"], _BY_RUN_WEEK
)
SNAPSHOT_FRICTION = TableSpec(
    "live/snapshot_friction", PARQUET, SNAPSHOT_KEY, _BY_SNAPSHOT
)
LIVE_ALERTS = TableSpec("live/alerts", PARQUET, _ALERT_KEY, _BY_ALERT)
RESPONSE_VERDICTS = TableSpec(
    "live/response_verdicts", PARQUET, ["window_start", "response_id"], _BY_HOUR
)
HOURLY_FAILURES = TableSpec("live/hourly_failures", PARQUET, ["window_start"], _BY_HOUR)

# Jobs read these tables while rewriting them, so superseded directories stay in place.
# All other tables can be read directly by external readers.
_VERSIONED_PATH_PREFIXES = ("warehouse/", "live/", "receipts/", "progress/")
SUPERSEDED_DIR = "superseded"

TABLES = [
    *FEED_ARCHIVES.values(),
    *(spec for spec in globals().copy().values() if isinstance(spec, TableSpec)),
]


@dataclass(frozen=True)
class ProgressTracker:
    """Locations where a job records which input it has processed."""

    job: str

    @property
    def files(self) -> TableSpec:
        """Table of files the job has read."""
        return TableSpec(f"progress/{self.job}/files", PARQUET, ["file_id"])

    @property
    def run_files(self) -> TableSpec:
        """Table mapping each processed file to the runs and stores it contains."""
        return TableSpec(
            f"progress/{self.job}/run_files",
            PARQUET,
            ["run_id", "file_id"],
            _BY_RUN_WEEK,
        )

    @property
    def stores(self) -> TableSpec:
        """Table with a hash of each store's settings."""
        return TableSpec(f"progress/{self.job}/stores", PARQUET, _STORE_KEY)

    @property
    def stamps(self) -> str:
        """Directory of marker files with the job's arguments and fingerprints of the tables it reads in full."""
        return f"progress/{self.job}/stamps"


class Output:
    """An output directory; `output[spec]` opens a table, and `documents` is the path for human-readable files.

    If no path is given, a new directory under `spark.checkpoint.dir` is used, which suits trial runs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        self.documents = f"{self.folder}/documents"
        self._own_batches: set[str] = set()

    def __getitem__(self, spec: TableSpec) -> Table:
        superseded_path = (
            None
            if spec.path.startswith(_VERSIONED_PATH_PREFIXES)
            else f"{self.folder}/{SUPERSEDED_DIR}/{spec.path}"
        )
        return Table(
            self.spark,
            f"{self.folder}/{spec.path}",
            spec,
            superseded_path,
            self._own_batches,
        )

    def unused_folders(self) -> list[str]:
        """List the superseded directories of all tables. They are safe to delete while no job is running."""
        trackers = map(
            ProgressTracker, Folder(self.spark, f"{self.folder}/progress").names()
        )
        specs = [
            *TABLES,
            *(
                spec
                for tracker in trackers
                for spec in (tracker.files, tracker.run_files, tracker.stores)
            ),
        ]
        return [
            folder
            for spec in specs
            if self[spec].exists()
            for folder in self[spec].unused_folders()
        ]
