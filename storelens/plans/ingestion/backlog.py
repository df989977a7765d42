"""File-based change tracking, so that a run's cost scales with new input rather than the full history.

Each job logs the files it has processed and the runs each file contains. The next run lists its input without opening
any file, then reads the keys from the new files. The only older files it opens are those of the same runs, because a
fetch may span several files and is always validated as a whole. No date filter is used, so late data is never missed.

The log is committed last. After an interruption the same files are picked up again, and receipts show what is pending.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import xor

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json, xxhash64

from storelens.feeds import RUN_KEY
from storelens.functions.columns import union_all
from storelens.joins import broadcast_if_small
from storelens.session import cut_lineage, run_concurrently
from storelens.sinks.files import Folder
from storelens.sinks.layout import Output, ProgressTracker
from storelens.sources.listing import file_id, list_files
from storelens.sources.tables import (
    list_landed_paths,
    probe_read_error,
    read_landed,
    scan_landed,
)

_UNREADABLE = "unreadable"


class FileChangeTracker:
    """Track input changes since a job last completed.

    `incremental_paths` and `watched_paths` map table names to paths. For incremental tables, `new_files` lists the
    unprocessed files. For watched tables and `job_args`, `has_changed` only reports whether anything changed.
    """

    def __init__(
        self,
        output: Output,
        job: str,
        incremental_paths: Mapping[str, Sequence[str]],
        watched_paths: Mapping[str, Sequence[str]] | None = None,
        **job_args: object,
    ):
        self._seen = output[ProgressTracker(job).files]
        self._stamps = Folder(
            output.spark, f"{output.folder}/{ProgressTracker(job).stamps}"
        )
        files = list_files(output.spark, {**incremental_paths, **(watched_paths or {})})
        if self._seen.exists():
            files = files.join(self._seen.read(), "file_id", "left_anti")
        # Safe to collect: one row per file is less than Spark itself holds to plan a scan of them.
        self._unseen = files.toArrow()
        self._growing = set(incremental_paths)
        self.stamp = {name: str(value) for name, value in job_args.items()}
        self.stamp |= {
            name: reduce(xor, self.new_files(name), 0) for name in watched_paths or {}
        }
        last_name = self._stamps.last_name("*.json")
        self._number = int(last_name.removesuffix(".json")) if last_name else 0
        self.last_stamp = (
            json.loads(self._stamps.read_text(last_name)) if last_name else None
        )

    def new_files(self, name: str) -> list[int]:
        """Return the IDs of a table's files that are not yet logged as processed."""
        return self._unseen.filter(pc.field("table_name") == name)[
            "file_id"
        ].to_pylist()

    def has_changed(self, *names: str) -> bool:
        """Return whether the job has never completed, or any named table or argument has changed since it last did."""
        return self.last_stamp is None or any(
            self.last_stamp.get(name) != self.stamp[name] for name in names
        )

    def has_news(self) -> bool:
        """Return whether there are new files or other changes to process."""
        return self.has_changed(*self.stamp) or any(map(self.new_files, self._growing))

    def finish(self, leave_open: Collection[str] = ()) -> None:
        """Commit the files and state found at startup, except the files of the tables in `leave_open`."""
        if processed_tables := list(
            filter(self.new_files, self._growing.difference(leave_open))
        ):
            files = self._unseen.filter(pc.field("table_name").isin(processed_tables))
            self._seen.append(self._seen.spark.createDataFrame(files).coalesce(1))
        if self.stamp != self.last_stamp:
            self._stamps.publish_text(
                f"{self._number + 1:012d}.json", json.dumps(self.stamp)
            )


@dataclass(frozen=True)
class _BacklogScope:
    """The runs and stores to process, and the IDs of the files containing those runs, by table."""

    runs: DataFrame
    stores: DataFrame
    files: Mapping[str, list[int]]


class Backlog:
    """A job's pending runs in an input directory: those in new files, and those of stores whose settings changed.

    `tables` lists the landed tables that have `store_id` and `run_id` columns. The `stores` table is always watched.
    """

    def __init__(
        self,
        output: Output,
        input_dir: str,
        job: str,
        tables: Sequence[str],
        watched_tables: Sequence[str] = (),
        **job_args: object,
    ):
        self.input_dir = input_dir
        self._spark = output.spark
        self._run_files = output[ProgressTracker(job).run_files]
        self._known_stores = output[ProgressTracker(job).stores]
        self._paths = {
            name: list_landed_paths(self._spark, input_dir, name) for name in tables
        }
        watched_tables = {
            name: list_landed_paths(self._spark, input_dir, name)
            for name in ("stores", *watched_tables)
        }
        self._has_stores = bool(watched_tables["stores"])
        self.log = FileChangeTracker(
            output, job, self._paths, watched_tables, **job_args
        )
        self.log.stamp[_UNREADABLE] = []
        self.faults: dict[str, str] = {}
        self._scope: _BacklogScope | None = None
        self._is_indexed = False

    def excuse_absent(self) -> None:
        """Skip tables that are missing or landed in two formats, recording the reason in `faults`."""
        self._excuse(
            {name: [] for name, paths in self._paths.items() if len(paths) != 1}
        )

    def excuse_unreadable(self) -> bool:
        """Fully read the files in scope and skip the tables that fail. Return whether any failed."""
        names = [
            name
            for name in self._paths
            if name != "feed_runs" and name not in self.faults
        ]
        if self._covers_all():
            return self._excuse(dict.fromkeys(names))
        get_file_ids = self._scope.files.get if self._scope else self.log.new_files
        return self._excuse({name: get_file_ids(name) for name in names})

    def rows(self, name: str) -> DataFrame:
        """Return all of a table's rows for the pending runs."""
        if self._covers_all():
            return read_landed(self._spark, self.input_dir, name)
        scope = self._scoped()
        return read_landed(self._spark, self.input_dir, name, scope.files[name]).join(
            scope.runs, RUN_KEY, "left_semi"
        )

    def concerned(self, stores: DataFrame, *full_refresh_triggers: str) -> DataFrame:
        """Return the `stores` with pending runs or new settings, or all if a named table or argument changed."""
        if self._covers_all() or self.log.has_changed(*full_refresh_triggers):
            return stores
        return cut_lineage(stores.join(self._scoped().stores, "store_id", "left_semi"))

    def work_off(self, process: Callable[[], object]) -> None:
        """Run `process` and commit if anything changed. A full scan needs no index, so it builds one concurrently."""
        if self.log.has_news():
            run_concurrently(
                self._spark,
                process,
                *([self._index_new_files] if self._covers_all() else []),
            )
            self.finish()

    def finish(self) -> None:
        """Mark the backlog as processed. Files of skipped tables remain pending."""

        def ensure_indexed() -> None:
            if not self._is_indexed:
                self._index_new_files()

        def save_settings() -> None:
            if self._has_stores and self.log.has_changed("stores"):
                self._known_stores.overwrite(self._settings())

        if self.log.has_news():
            run_concurrently(self._spark, ensure_indexed, save_settings)
            self.log.finish(leave_open=self.faults)

    def _excuse(self, files_by_table: Mapping[str, list[int] | None]) -> bool:
        probe_results = {
            name: probe_read_error(self._spark, self.input_dir, name, ids)
            for name, ids in files_by_table.items()
        }
        read_errors = {
            name: error
            for name, error in probe_results.items()
            if error and name != "feed_runs"
        }
        self.faults |= read_errors
        self.log.stamp[_UNREADABLE] = sorted(self.faults)
        return bool(read_errors)

    def _covers_all(self) -> bool:
        """Return whether a full scan is needed: on the first run, or when a table becomes readable again.

        Any fetch may have failed while the table was unreadable, even one with no rows.
        """
        last_stamp = self.log.last_stamp
        return last_stamp is None or not self.faults.keys() >= set(
            last_stamp[_UNREADABLE]
        )

    def _settings(self) -> DataFrame:
        stores = read_landed(self._spark, self.input_dir, "stores")
        return stores.select(
            "store_id", xxhash64(to_json(struct("*"))).alias("settings")
        )

    def _index_new_files(self) -> DataFrame:
        def read_run_keys(name: str) -> DataFrame:
            rows = scan_landed(
                self._spark, self.input_dir, name, self.log.new_files(name)
            )
            return rows.select(lit(name).alias("table_name"), file_id(), *RUN_KEY)

        readable_tables = [name for name in self._paths if name not in self.faults]
        indexed = self._run_files.replace(
            union_all(map(read_run_keys, readable_tables)).distinct()
        )
        self._is_indexed = True
        return indexed

    def _scoped(self) -> _BacklogScope:
        if self._scope is None:
            runs = self._index_new_files().select(RUN_KEY)
            stores = runs.select("store_id")
            if self._has_stores and self.log.has_changed("stores"):
                current = self._settings()
                previous = (
                    self._known_stores.read()
                    if self._known_stores.exists()
                    else current.limit(0)
                )
                changed_stores = (
                    current.subtract(previous)
                    .union(previous.subtract(current))
                    .select("store_id")
                )
                runs = runs.union(
                    self._run_files.read()
                    .join(changed_stores, "store_id", "left_semi")
                    .select(RUN_KEY)
                )
                stores = stores.union(changed_stores)
            runs = broadcast_if_small(cut_lineage(runs.distinct()))
            run_files = self._run_files.read_partitions_of(runs).join(
                runs, RUN_KEY, "left_semi"
            )
            files_by_table = {name: [] for name in self._paths}
            for name, run_file_id in (
                run_files.select("table_name", "file_id").distinct().collect()
            ):
                files_by_table[name].append(run_file_id)
            self._scope = _BacklogScope(runs, stores, files_by_table)
        return self._scope
