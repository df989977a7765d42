"""Filter a backlog's runs to the fetches and responses that a processing step has no receipt for.

Each step lists its receipt tables: its own first, followed by those of any larger step that includes it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from storelens.feeds import RUN_KEY, Feed
from storelens.functions.columns import lookup, union_all
from storelens.operators import receipts, snapshots
from storelens.packs import SNAPSHOT_KEY
from storelens.session import cut_lineage
from storelens.sinks.layout import Output
from storelens.sinks.table import Table, TableSpec
from storelens.sources.behavior import inspect_responses, is_usable
from storelens.sources.stores import with_snapshot_id, find_stores_without_anchor


def _get_existing_tables(output: Output, specs: Sequence[TableSpec]) -> list[Table]:
    return [output[spec] for spec in specs if output[spec].exists()]


@dataclass(frozen=True)
class PendingFetches:
    """Pending fetches, either `listed` in the feed runs or `unlisted` (never made), and each feed's landed rows."""

    listed: DataFrame
    unlisted: DataFrame | None
    tables: Mapping[Feed, DataFrame]
    _deliveries: DataFrame
    _receipts: Table

    def settle(self, manifests: DataFrame | None = None) -> None:
        """Write the receipts, including each fetch's status if `manifests` is given."""
        self._receipts.replace(
            receipts.build_fetch_receipts(self._deliveries, manifests)
        )


def find_pending_fetches(
    output: Output,
    receipt_specs: Sequence[TableSpec],
    tables: Mapping[Feed, DataFrame],
    feed_runs: DataFrame,
    stores: DataFrame | None,
    unconfigured: DataFrame | None = None,
    read_errors: Mapping[str, str] | None = None,
    allow_empty: bool = False,
) -> PendingFetches | None:
    """Find the given feeds' fetches that are new, were relisted or have gained rows.

    Returns `None` if existing receipts cover every fetch, unless `allow_empty` is set. `unconfigured` holds the
    manifests of fetches that were never made. `read_errors` maps feeds with unreadable tables to the error. Their new
    fetches are marked as failed, and are retried once the table is readable.
    """
    receipt_tables = _get_existing_tables(output, receipt_specs)
    pending = receipts.with_delivery_checksums(feed_runs, tables, stores)
    if unconfigured is not None:
        pending = union_all([pending, unconfigured])
    for table in receipt_tables:
        pending = cut_lineage(pending)
        pending = receipts.find_unloaded_fetches(
            pending, table.read_partitions_of(pending)
        )
    if read_errors:
        pending = pending.withColumn(
            "error_text", coalesce("error_text", lookup(read_errors, "feed"))
        )
    pending = cut_lineage(pending)
    listed = pending.filter(isnotnull("landed_at")).select(feed_runs.columns)
    if receipt_tables:
        if not allow_empty and pending.isEmpty():
            return None
        tables = {
            feed: receipts.filter_pending_rows(
                table, listed.filter(col("feed") == feed.name), RUN_KEY
            )
            for feed, table in tables.items()
        }
    unlisted = (
        None
        if unconfigured is None
        else pending.filter(isnull("landed_at")).select(unconfigured.columns)
    )
    return PendingFetches(listed, unlisted, tables, pending, output[receipt_specs[0]])


@dataclass(frozen=True)
class PendingResponses:
    """The landed `rows` of responses that have not been processed yet."""

    rows: DataFrame
    _keys: DataFrame
    _receipts: Table

    def settle(self, kept: DataFrame | None = None) -> None:
        """Write the receipts, recording the snapshot and query pack of each response in `kept`, if given."""
        self._receipts.append(
            self._keys
            if kept is None
            else receipts.build_response_receipts(self._keys, kept)
        )


def find_pending_responses(
    output: Output,
    receipt_specs: Sequence[TableSpec],
    responses: DataFrame,
    stores: DataFrame,
    known_stores_only: bool = False,
) -> PendingResponses | None:
    """Find the responses that have no receipt. `known_stores_only` ignores stores missing from `stores`."""
    pending = responses.select(receipts.RESPONSE_KEY).distinct()
    if known_stores_only:
        pending = pending.join(stores, "store_id", "left_semi")
    if receipt_tables := _get_existing_tables(output, receipt_specs):
        pending = cut_lineage(pending)
        processed = union_all(
            table.read_partitions_of(pending) for table in receipt_tables
        )
        pending = cut_lineage(
            pending.join(processed, receipts.RESPONSE_KEY, "left_anti")
        )
        if pending.isEmpty():
            return None
        responses = receipts.filter_pending_rows(responses, pending, ["response_id"])
    # A response stays pending while its store has no valid anchor, since the anchor may be fixed later.
    return PendingResponses(
        responses,
        pending.join(find_stores_without_anchor(stores), "store_id", "left_anti"),
        output[receipt_specs[0]],
    )


@dataclass(frozen=True)
class SelectedResponses:
    """Materialized DataFrames of the selected responses: `manifests`, raw `landed` rows and parsed `clean` rows."""

    manifests: DataFrame
    landed: DataFrame
    clean: DataFrame


def select_new_responses(
    output: Output,
    history_specs: Sequence[TableSpec],
    responses: DataFrame,
    stores: DataFrame,
    skip: DataFrame | None = None,
    known_stores_only: bool = False,
    for_metric_rows: bool = True,
) -> SelectedResponses:
    """Select the first usable response per snapshot and query pack, unless a `history_specs` table has an earlier one.

    Each body is parsed once for both the quality checks and the metric rows. If `for_metric_rows` is false, fewer
    fields are parsed and the parsed blocks are not materialized.
    """
    candidates = snapshots.select_first_candidates(responses, stores, known_stores_only)
    if tables := _get_existing_tables(output, history_specs):
        requested = cut_lineage(
            with_snapshot_id(responses, stores)
            .select("store_id", "snapshot_id")
            .distinct()
        )
        history = union_all(
            table.read_partitions_of(receipts.with_run_dates(requested))
            for table in tables
        )
        history = history.select(*SNAPSHOT_KEY, *snapshots.ARRIVAL_ORDER).join(
            requested, requested.columns, "left_semi"
        )
        candidates = snapshots.drop_later_duplicates(candidates, cut_lineage(history))
    # Do all joins before parsing, which makes each response several times larger.
    candidates = snapshots.repartition_by_body_size(
        snapshots.mark_skipped(candidates, skip)
    )
    inspected = inspect_responses(candidates, for_metric_rows).filter(is_usable())
    selected = snapshots.with_outcome(
        snapshots.manifests(inspected, "is_skipped", "body", "blocks")
    )
    selected = selected.withColumn("blocks", when(snapshots.is_stored(), col("blocks")))
    selected = cut_lineage(selected if for_metric_rows else selected.drop("blocks"))
    manifests = cut_lineage(selected.drop("body", "blocks"))
    return SelectedResponses(
        manifests,
        selected.select(*responses.columns, "snapshot_id"),
        selected.filter(snapshots.is_stored()),
    )
