"""Order record extraction, deduplication, change history and revenue metrics across overlapping fetches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    percentile_approx,
    row_number,
    struct,
    when,
)

from storelens.feeds import ORDERS, RUN_KEY
from storelens.functions.columns import is_true, text_or_empty
from storelens.functions.dates import id_date, local_date, utc_date
from storelens.functions.numbers import (
    exact_sum,
    exact_sum_or_zero,
    zero_if_null,
    safe_divide,
)
from storelens.joins import broadcast_if_small
from storelens.operators.fetches import UNLISTED_FETCH, in_fetch_range, is_valid_fetch
from storelens.ranking import last_per_group
from storelens.sources.orders import (
    ORDER_FIELDS,
    PAGE_KEY,
    decode_pages,
    explode_orders,
)

ORDER_KEY = ["store_id", "order_id"]
STATE_FIELDS = ["financial_status", "fulfillment_status", "total_price"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_RECORD_SORT_KEY = ["run_id", "page_no", "edge_index"]


def _has_id() -> Column:
    return col("order_id") != ""


def decode_distinct_pages(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decode and deduplicate pages. Decoding comes first so that only the requested fields are shuffled."""
    return (
        decode_pages(pages, fields).select(*PAGE_KEY, "orders").dropDuplicates(PAGE_KEY)
    )


def extract_order_records(decoded_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Explode each page of a valid fetch into one row per order, dated in the store's time zone."""
    valid_fetches = fetches.filter(is_valid_fetch()).select(*RUN_KEY, "timezone")
    orders = explode_orders(
        decoded_pages.join(broadcast_if_small(valid_fetches), RUN_KEY)
    )
    return orders.select(
        *PAGE_KEY,
        "edge_index",
        "created_at",
        local_date("created_at", "timezone").alias("order_date"),
        *[name for name in ORDER_FIELDS if name in orders.columns],
    )


def get_rejected_pages(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the deduplicated landed pages of unlisted or invalid fetches, with the rejection `reason`."""
    joined = pages.join(
        broadcast_if_small(fetches.select(*RUN_KEY, "feed", "failure")), RUN_KEY, "left"
    )
    reason = when(col("feed").isNull(), UNLISTED_FETCH).otherwise(col("failure"))
    rejected = joined.select(*pages.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )
    return rejected.dropDuplicates(PAGE_KEY)


def get_latest_orders(records: DataFrame) -> DataFrame:
    """Return the latest record for each order. Orders without an ID cannot be deduplicated and are dropped."""
    return last_per_group(records.filter(_has_id()), ORDER_KEY, _RECORD_SORT_KEY)


def order_states(sightings: DataFrame) -> DataFrame:
    """Reduce order records, or previous output of this function, to each order's latest values and `first_run_id`."""
    states = sightings.filter(_has_id()).groupBy(ORDER_KEY)
    states = states.agg(
        F.min("first_run_id").alias("first_run_id"),
        F.max(struct(*_RECORD_SORT_KEY, "created_at", *STATE_FIELDS)).alias("latest"),
    )
    return states.select(
        "*", "latest.*", utc_date("latest.created_at").alias("creation_date")
    ).drop("latest")


def build_change_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order history. Consecutive runs with the same statuses and price form one version row."""
    run_states = (
        records.filter(_has_id())
        .groupBy(*ORDER_KEY, "run_id")
        .agg(
            max_by(struct(*STATE_FIELDS), struct("page_no", "edge_index")).alias(
                "state"
            )
        )
    )
    order_window = Window.partitionBy(*ORDER_KEY).orderBy("run_id")
    version_starts = run_states.withColumns(
        {
            "is_start": ~col("state").eqNullSafe(lag("state").over(order_window)),
            "sighting_no": row_number().over(order_window),
            "past_last": count("*").over(Window.partitionBy(*ORDER_KEY)) + 1,
        }
    ).filter("is_start")
    next_run = lead("run_id").over(order_window)
    return version_starts.select(
        *ORDER_KEY,
        row_number().over(order_window).alias("version_no"),
        "state.*",
        col("run_id").alias("valid_from"),
        next_run.alias("valid_to"),
        (
            coalesce(lead("sighting_no").over(order_window), "past_last")
            - col("sighting_no")
        ).alias("sightings"),
        next_run.isNull().alias("is_current"),
    )


def get_revenue_orders(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the records counted in daily revenue, taking each date from the latest valid fetch that requested it."""
    next_run = lead("run_id").over(Window.partitionBy("store_id").orderBy("run_id"))
    restated_from = date_sub(id_date(next_run), ORDERS.lookback_days).alias(
        "restated_from"
    )
    return (
        records.filter(in_fetch_range(ORDERS, "order_date"))
        .join(
            broadcast_if_small(
                fetches.filter(is_valid_fetch()).select(*RUN_KEY, restated_from)
            ),
            RUN_KEY,
        )
        .filter(~is_true(col("order_date") >= col("restated_from")))
        .drop("restated_from")
    )


def compute_revenue_mix(revenue_orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by payment status and currency, and report the portion from duplicate order IDs."""
    group_cols = ["store_id", "financial_status", "currency"]
    per_order = revenue_orders.groupBy(*group_cols, "order_id").agg(
        count("*").alias("orders"),
        exact_sum("total_price").alias("revenue"),
        F.min(struct(*_RECORD_SORT_KEY, "total_price")).alias("earliest"),
    )
    has_first_occurrence = col("earliest") == F.min("earliest").over(
        Window.partitionBy(*ORDER_KEY)
    )
    per_order = per_order.withColumn("originals", has_first_occurrence.cast("int"))
    duplicate_count = col("orders") - col("originals")
    duplicate_revenue = F.round(
        col("revenue") - col("originals") * col("earliest.total_price"), 9
    )
    revenue_mix = per_order.groupBy(group_cols).agg(
        F.sum("orders").alias("orders"),
        exact_sum_or_zero("revenue").alias("revenue"),
        zero_if_null(F.sum(when(_has_id(), duplicate_count))).alias("repeated_orders"),
        exact_sum_or_zero(when(_has_id(), duplicate_revenue)).alias("repeated_revenue"),
    )
    currencies = stores.select(
        "store_id", nullif("currency", lit("")).alias("store_currency")
    )
    return revenue_mix.join(currencies, "store_id", "left").select(
        *group_cols,
        is_true(col("currency") == col("store_currency")).alias("is_store_currency"),
        "orders",
        "revenue",
        "repeated_orders",
        "repeated_revenue",
    )


def compute_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute count, mean and quantiles of order value per currency, by store and overall (null `store_id`).

    Quantiles are approximated from mergeable sketches, with a relative rank error of at most 1/`accuracy`.
    """
    order_values = orders.select(
        "store_id", text_or_empty("currency").alias("currency"), "total_price"
    )
    summary = order_values.groupingSets(
        [["store_id", "currency"], ["currency"]], "store_id", "currency"
    ).agg(
        count("*").alias("orders"),
        safe_divide(exact_sum("total_price"), count("*")).alias("mean_value"),
        percentile_approx("total_price", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    return summary.withColumns(quantiles).drop("quantiles")
