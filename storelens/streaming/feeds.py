"""Streaming jobs for the four business feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit

from storelens.feeds import DAY_KEY, FEED_BY_MEASURE, FEEDS, ORDERS
from storelens.functions.columns import alias_columns, union_all
from storelens.joins import broadcast_if_small
from storelens.operators import daily, landed, orders
from storelens.session import cut_lineage, repartition_small_scan
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sinks.merging import upsert
from storelens.sources.orders import decode_pages, explode_orders
from storelens.sources.tables import read_tables, stream_table
from storelens.streaming.runner import FILES_PER_BATCH, process_available_batches


def _aggregate_batch_partials(partials: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate a micro-batch to one row per fetch, date and `part_no`, the key that makes writes idempotent.

    Each order page is its own partial aggregate, so a duplicate page replaces the original regardless of
    its batch. Report rows are not deduplicated; their sum within the batch is the partial aggregate.
    """
    measures = {
        name: (F.max if feed is ORDERS else daily.measure_sum)(name)
        for name, feed in FEED_BY_MEASURE.items()
    }
    part_no = coalesce("page_no", lit(batch_id)).alias("part_no")
    return partials.groupBy(*DAY_KEY, "run_id", part_no).agg(
        bool_or("opens_day").alias("opens_day"),
        bool_and("is_sound").alias("is_sound"),
        *alias_columns(measures)
    )


def daily_metrics_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the daily metrics of all four feeds as fetches land, returning one row per measure.

    Each day affected by a micro-batch is recomputed from all its stored partial aggregates. A fetch can therefore
    span batches, and a late invalid page invalidates its fetch, so the metrics fall back to the previous one.
    """
    output = Output(spark, output_dir)
    stores, feed_runs = read_tables(spark, input_dir, "stores", "feed_runs")
    streams = {
        feed: stream_table(spark, input_dir, feed.table, files_per_batch)
        for feed in FEEDS
    }
    order_partials = daily.build_order_partials(
        decode_pages(streams.pop(ORDERS), ["total_price"]), stores
    )
    partials = union_all(
        [
            order_partials,
            *(
                landed.build_report_partials(feed, stream)
                for feed, stream in streams.items()
            ),
        ]
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        partials_table = output[layout.DAILY_PARTIALS]
        affected_days = cut_lineage(
            partials_table.replace(_aggregate_batch_partials(batch, batch_id))
            .select(DAY_KEY)
            .distinct()
        )
        affected_partials = partials_table.read_partitions_of(affected_days).join(
            broadcast_if_small(affected_days), DAY_KEY, "left_semi"
        )
        daily_metrics = daily.get_latest_daily_rows(
            daily.aggregate_daily_rows([affected_partials], feed_runs).drop("status")
        )
        output[layout.LIVE_DAILY_METRICS].replace(daily_metrics, keys=affected_days)

    table = process_available_batches(
        partials, apply_batch, output, layout.LIVE_DAILY_METRICS
    )
    unpivoted = table.unpivot(
        [*DAY_KEY, "run_id"], list(FEED_BY_MEASURE), "measure", "measure_value"
    )
    return unpivoted.dropna(subset="measure_value").select(
        *DAY_KEY, "measure", "run_id", "measure_value"
    )


def order_state_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest known state of every order as pages land.

    Valid pages are applied independently, so the table is updated before a fetch completes. Each micro-batch is
    deduplicated and upserted, reading and rewriting only the partitions for the weeks its orders were created in.
    To allow this, the rare order whose creation date changes is stored once per date and deduplicated on read.
    """
    output = Output(spark, output_dir)

    def apply_batch(pages: DataFrame, _: int) -> None:
        order_versions = explode_orders(
            decode_pages(
                repartition_small_scan(pages), ["order_id", *orders.STATE_FIELDS]
            )
        )
        updates = orders.order_states(
            order_versions.withColumn("first_run_id", col("run_id"))
        )
        upsert(output[layout.ORDER_STATES], updates, orders.order_states)

    stream = stream_table(spark, input_dir, ORDERS.table, files_per_batch)
    table = orders.order_states(
        process_available_batches(stream, apply_batch, output, layout.ORDER_STATES)
    )
    return table.select(
        *orders.ORDER_KEY, "run_id", "first_run_id", "created_at", *orders.STATE_FIELDS
    )
