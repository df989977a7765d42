"""Incremental load tracking: select data that has not been loaded yet, including late-arriving data.

A completed load writes a receipt for each fetch and response. The next load compares the receipts against only the
key columns of the landed data, so previously loaded rows are never decoded again.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from storelens.feeds import FETCH_KEY, ORDERS, RUN_KEY, Feed
from storelens.functions.columns import union_all
from storelens.functions.dates import id_date
from storelens.joins import broadcast_if_small
from storelens.operators.snapshots import ARRIVAL_ORDER
from storelens.packs import SNAPSHOT_KEY
from storelens.ranking import first_per_group
from storelens.sources.orders import PAGE_KEY
from storelens.sources.stores import with_timezone

RESPONSE_KEY = [*RUN_KEY, "response_id"]


def with_delivery_checksums(
    feed_runs: DataFrame, tables: Mapping[Feed, DataFrame], stores: DataFrame | None
) -> DataFrame:
    """Return the given feeds' fetches with a `delivery` checksum that changes when a new row or page lands.

    Order dates depend on the store's time zone, so their checksum includes it and is null without a valid time zone.
    """

    def compute_checksums(feed: Feed, df: DataFrame) -> DataFrame:
        if feed is ORDERS:
            pages = df.select(PAGE_KEY).distinct().groupBy(RUN_KEY)
            pages = pages.agg(bit_xor(xxhash64("page_no")).alias("pages"))
            checksum = when(isnotnull("timezone"), xxhash64("pages", "timezone"))
            run_checksums = with_timezone(pages, stores).select(*RUN_KEY, checksum)
        else:
            run_checksums = df.groupBy(RUN_KEY).count()
        return run_checksums.toDF(*RUN_KEY, "delivery").withColumn(
            "feed", lit(feed.name)
        )

    fetches = feed_runs.filter(col("feed").isin([feed.name for feed in tables]))
    return fetches.join(
        union_all(compute_checksums(*item) for item in tables.items()),
        FETCH_KEY,
        "left",
    )


def find_unloaded_fetches(fetches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return fetches that have no receipt, or whose run metadata or delivery checksum changed since they were loaded.

    A fetch still counts as loaded after its rows or its run metadata are removed from the input.
    """
    compare_cols = ["landed_at", "error_text", "delivery"]
    loaded = receipts.select(*FETCH_KEY, struct(*compare_cols).alias("receipt"))
    time_changed, error_changed, checksum_changed = (
        ~col(c).eqNullSafe(col("receipt")[c]) for c in compare_cols
    )
    has_changed = (isnotnull("landed_at") & (time_changed | error_changed)) | (
        isnotnull("delivery") & checksum_changed
    )
    return (
        fetches.join(loaded, FETCH_KEY, "left")
        .filter(isnull("receipt") | has_changed)
        .drop("receipt")
    )


def build_fetch_receipts(fetches: DataFrame, manifests: DataFrame | None) -> DataFrame:
    """Build receipts from fetches with a `delivery` checksum, adding the status from `manifests` if provided."""
    receipts = fetches.select(*FETCH_KEY, "landed_at", "error_text", "delivery")
    if manifests is None:
        return receipts
    return receipts.join(
        manifests.select(*FETCH_KEY, "status", "failure"), FETCH_KEY, "left"
    )


def build_response_receipts(responses: DataFrame, archived: DataFrame) -> DataFrame:
    """Build receipts for loaded responses, including the snapshot and pack of those archived at load time."""
    archive_metadata = archived.select(
        *RESPONSE_KEY, "snapshot_id", "query_pack", "fetched_at"
    )
    return responses.join(archive_metadata, RESPONSE_KEY, "left")


def filter_active_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipt of the earliest response per snapshot and pack, which supersedes the others."""
    return first_per_group(
        receipts.filter(isnotnull("snapshot_id")), SNAPSHOT_KEY, ARRIVAL_ORDER
    )


def with_run_dates(snapshots: DataFrame) -> DataFrame:
    """Explode each `snapshot_id` into its two possible run start dates, as `run_id`, to locate the runs' partitions."""
    day = id_date("snapshot_id")
    return snapshots.withColumn(
        "run_id", explode(array(day, date_add(day, 1)).cast("array<string>"))
    )


def filter_pending_rows(
    df: DataFrame, pending: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter to rows whose key is in the materialized `pending`. Run ids sort by time, so older runs are pruned."""
    min_run_id = pending.agg(F.min("run_id")).first()[0]
    return df.filter(col("run_id") >= lit(min_run_id)).join(
        broadcast_if_small(pending), list(key), "left_semi"
    )
