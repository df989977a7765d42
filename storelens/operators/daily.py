"""Aggregate decoded feed rows to one row per store, feed and date.

Every feed is first normalized to *partials*: the contribution of a landed row or page to one date of its
fetch. Partials can be summed in any order and in multiple stages, so batch and streaming jobs share all
downstream logic. A date gets a daily row if `opens_day` is true for any partial and `is_sound` for all.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    bool_and,
    bool_or,
    bround,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_json,
    transform,
    when,
)

from storelens.feeds import (
    ADS,
    COVERING_STATUSES,
    DAY_KEY,
    FEED_BY_MEASURE,
    FETCH_KEY,
    FRACTIONAL_MEASURES,
    ORDERS,
    RUN_KEY,
    SEARCH,
    TRAFFIC,
    Feed,
)
from storelens.functions.columns import is_true, alias_columns, union_all
from storelens.functions.dates import local_date
from storelens.functions.numbers import to_decimal, exact_sum
from storelens.operators.fetches import age_days, in_fetch_range, fetch_range_dates
from storelens.ranking import top_n_per_group
from storelens.sources import search, traffic
from storelens.sources.stores import with_timezone


class InvalidBatchError(ValueError):
    """Raised when an entire batch is rejected. None of its rows are stored."""


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the daily measure columns present in the DataFrame."""
    return [name for name in FEED_BY_MEASURE if name in df.columns]


def _select_partials(
    df: DataFrame, feed: Feed, columns: Mapping[str, Column]
) -> DataFrame:
    columns = {
        "feed": lit(feed.name),
        "opens_day": lit(True),
        "is_sound": lit(True),
        **columns,
    }
    return df.filter(in_fetch_range(feed)).select(
        *RUN_KEY, "metric_date", *alias_columns(columns)
    )


def build_order_partials(decoded_pages: DataFrame, stores: DataFrame) -> DataFrame:
    """Build one partial per page and date in its fetch range, using the store's time zone.

    A day without orders therefore gets a row of zeros, and a malformed page invalidates every date of its fetch.
    """

    def to_sale(order: Column) -> Column:
        day = local_date(order["created_at"], "timezone")
        return struct(day.alias("day"), order["total_price"].alias("amount"))

    def get_daily_sales(day: Column) -> Column:
        amounts = F.filter("sales", lambda sale: sale["day"] == day)["amount"]
        return struct(day.alias("metric_date"), amounts.alias("amounts"))

    pruned_pages = decoded_pages.withColumn(
        "orders", arrays_zip("orders.created_at", "orders.total_price")
    )
    pages = with_timezone(pruned_pages, stores).withColumn(
        "sales", transform("orders", to_sale)
    )
    days = pages.select(
        "*", inline(transform(fetch_range_dates(ORDERS), get_daily_sales))
    )
    decimal_sum = aggregate(
        "amounts",
        to_decimal(lit(0)),
        lambda acc, amount: to_decimal(acc + to_decimal(amount)),
    )
    double_sum = aggregate("amounts", lit(0.0), lambda acc, amount: acc + amount)
    columns = {
        "page_no": col("page_no"),
        # Filtering on the time zone would turn the join into an inner join and let Spark broadcast the pages.
        "is_sound": col("amounts").isNotNull() & col("timezone").isNotNull(),
        "orders": array_size("amounts").cast("double"),
        "revenue": coalesce(decimal_sum.cast("double"), double_sum),
    }
    return _select_partials(days, ORDERS, columns)


def build_order_record_partials(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Build partials from already dated order records, plus a zero-valued partial for each date of each fetch."""
    sales = records.select(*RUN_KEY, "order_date", lit(1.0), "total_price")
    zero_rows = fetches.select(
        *RUN_KEY, explode(fetch_range_dates(ORDERS)), lit(0.0), lit(0.0)
    )
    days = sales.union(zero_rows).toDF(*RUN_KEY, "metric_date", *ORDERS.measures)
    return _select_partials(days, ORDERS, {name: col(name) for name in ORDERS.measures})


def traffic_parts(decoded: DataFrame) -> DataFrame:
    """Build partials for both traffic grains. Only channel rows set `opens_day`, so events alone cannot cover a date."""
    events = {
        name: when(col("event_name") == name, col("event_count")).otherwise(0.0)
        for name in traffic.FUNNEL_EVENTS
    }
    columns = {
        "opens_day": col("record_type") == traffic.CHANNEL,
        "sessions": col("sessions"),
        "engaged_sessions": col("engaged_sessions"),
        "conversions": col("conversions"),
        "ecommerce_purchases": col("ecommerce_purchases"),
        "ga4_revenue": col("total_revenue"),
    }
    return _select_partials(decoded, TRAFFIC, columns | events)


def ad_parts(decoded: DataFrame) -> DataFrame:
    """Build partials from ad-group rows."""
    columns = {
        "ad_clicks": col("ad_clicks").cast("double"),
        "ad_spend": col("cost"),
        "ad_conversions": col("conversions"),
        "ad_conversion_value": col("conversion_value"),
    }
    return _select_partials(decoded, ADS, columns)


def search_parts(decoded: DataFrame) -> DataFrame:
    """Build partials from the daily search totals. Detail rows are incomplete and are excluded."""
    totals = decoded.filter(col("record_type") == search.DAILY_TOTAL)
    return _select_partials(
        totals,
        SEARCH,
        {"seo_clicks": col("click_count"), "seo_impressions": col("impressions")},
    )


def measure_sum(name: str) -> Column:
    """Aggregate: the sum of a daily measure, or null if it has no non-null values."""
    return exact_sum(name) if name in FRACTIONAL_MEASURES else F.sum(name)


def _sum_partials(partials: DataFrame) -> DataFrame:
    sums = {name: measure_sum(name) for name in get_measure_columns(partials)}
    if "revenue" in sums:
        sums["revenue"] = bround(sums["revenue"], 2)
    is_valid_day = (bool_or("opens_day") & bool_and("is_sound")).alias("is_yielded")
    days = partials.groupBy(*FETCH_KEY, "metric_date").agg(
        is_valid_day, *alias_columns(sums)
    )
    return days.filter("is_yielded").drop("is_yielded")


def aggregate_daily_rows(
    partials: Iterable[DataFrame], feed_runs: DataFrame
) -> DataFrame:
    """Aggregate partials into daily rows for each successful fetch, superseded or not, with a column per measure.

    `status` applies to the whole fetch: `valid_zero` if all its measures are zero, otherwise `complete`.
    """
    days = union_all(_sum_partials(feed_partials) for feed_partials in partials)
    days = days.join(
        feed_runs.filter(col("error_text").isNull()), FETCH_KEY, "left_semi"
    )
    is_zero = (
        greatest(lit(0.0), *[F.abs(name) for name in get_measure_columns(days)]) == 0
    )
    all_zero = bool_and(is_zero).over(Window.partitionBy(*FETCH_KEY))
    # Each store and feed has only a few rows per run at this point, and all downstream windows reuse this shuffle.
    days = days.repartition("store_id", "feed")
    return days.withColumn("status", when(all_zero, "valid_zero").otherwise("complete"))


def with_all_measures(daily: DataFrame) -> DataFrame:
    """Conform daily rows to the schema shared by all feeds, with nulls for other feeds' measures."""
    missing_columns = {
        name: lit(None).cast("double")
        for name in FEED_BY_MEASURE
        if name not in daily.columns
    }
    return daily.withColumns(missing_columns).select(
        *FETCH_KEY, "metric_date", "status", *FEED_BY_MEASURE
    )


def get_latest_daily_rows(daily: DataFrame) -> DataFrame:
    """Return the row with the highest `run_id` for each store, feed and date, regardless of arrival order."""
    return top_n_per_group(daily, DAY_KEY, [desc("run_id")], 1, "recency").drop(
        "recency"
    )


def build_restatement_history(daily: DataFrame) -> DataFrame:
    """Track how each date's lead measure changed across runs while the date was within the lookback period."""
    lead_measures = [
        name
        for name in get_measure_columns(daily)
        if FEED_BY_MEASURE[name].lead_measure == name
    ]
    run_window = Window.partitionBy(*DAY_KEY).orderBy("run_id")
    prior_value = lag("lead_value").over(run_window)
    return daily.withColumn("lead_value", F.round(coalesce(*lead_measures), 6)).select(
        *DAY_KEY,
        "run_id",
        row_number().over(run_window).alias("version_no"),
        age_days().alias("age_days"),
        "lead_value",
        prior_value.alias("prior_value"),
        is_true(prior_value != col("lead_value")).alias("changed"),
        lead("run_id").over(run_window).isNull().alias("is_current"),
    )


def pack_measures(daily: DataFrame) -> DataFrame:
    """Convert daily rows to the storage format, serializing non-null measures as JSON with sorted keys."""
    metrics_json = to_json(
        struct(*sorted(get_measure_columns(daily))), {"ignoreNullFields": "true"}
    )
    return daily.select(
        *DAY_KEY, "run_id", "status", metrics_json.alias("metrics_json")
    )


def unpack_measures(metrics: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse the given measures from `metrics_json` into columns. Missing measures are null."""
    parsed = from_json("metrics_json", ", ".join(f"{name} double" for name in measures))
    return (
        metrics.withColumn("metrics_json", parsed)
        .select("*", "metrics_json.*")
        .drop("metrics_json")
    )


def drop_superseded_days(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """Drop incoming daily rows for which `loaded` already has a newer run."""
    latest_runs = loaded.groupBy(DAY_KEY).agg(F.max("run_id").alias("loaded_run"))
    is_outdated = is_true(col("run_id") < col("loaded_run"))
    return (
        incoming.join(latest_runs, DAY_KEY, "left")
        .filter(~is_outdated)
        .drop("loaded_run")
    )


def merge_daily_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the result of upserting `incoming` into `stored`, without writing anything."""
    return (
        stored.join(incoming, DAY_KEY, "left_anti")
        .select(incoming.columns)
        .unionByName(incoming)
    )


def validate_batch(incoming: DataFrame) -> None:
    """Raise `InvalidBatchError` if any row has a null date or a status not in `COVERING_STATUSES`."""
    invalid_rows = incoming.filter(
        col("metric_date").isNull() | ~is_true(col("status").isin(COVERING_STATUSES))
    )
    example = invalid_rows.select(*DAY_KEY, "run_id", "status").first()
    if example is not None:
        raise InvalidBatchError(
            f"Daily rows need a date and a status in {COVERING_STATUSES}; got {example}."
        )
