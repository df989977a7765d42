"""Builders for small input tables. All stores, orders, addresses and visits are synthetic test data."""

import json
import os
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.feeds import FEED_NAMES
from storelens.packs import COUNT_COLUMNS, PAGE_PACK
from storelens.sources.tables import SCHEMAS


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


class LandingZone:
    """A directory of initially empty input tables. Each call to `add` writes a new Parquet file."""

    def __init__(self, root_dir: Path):
        self.folder = str(root_dir)
        self._files = 0
        for table in SCHEMAS:
            (root_dir / f"{table}.parquet").mkdir()
            # Spark ignores this file, but DuckDB needs at least one file to infer the schema.
            pq.write_table(
                _arrow_schema(table).empty_table(),
                root_dir / f"{table}.parquet" / "_empty.parquet",
            )

    def add(self, table: str, *rows: dict) -> None:
        self._files += 1
        path = Path(self.folder, f"{table}.parquet", f"part-{self._files}.parquet")
        pq.write_table(pa.Table.from_pylist(list(rows), _arrow_schema(table)), path)
        # The streaming file source processes files in order of modification time.
        landed_at = path.stat().st_mtime + self._files
        os.utime(path, (landed_at, landed_at))

    def scramble(self, excluded_tables: Sequence[str] = ()) -> None:
        """Corrupt existing data files, except those of `excluded_tables`, preserving sizes and timestamps."""
        for path in Path(self.folder).glob("*/part-*"):
            if path.parent.stem not in excluded_tables:
                original_stat = path.stat()
                path.write_bytes(bytes(original_stat.st_size))
                os.utime(
                    path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
                )


def july(day: int) -> date:
    """Return the given day of July 2026, rolling over into other months (0 is June 30)."""
    return date(2026, 6, 30) + timedelta(days=day)


def run(day: int, time_of_day: str = "08:30") -> str:
    return f"{july(day)}T{time_of_day}:00Z"


def make_snapshot_id(day: int) -> str:
    return run(day, "00:00")


def make_timestamp(iso_timestamp: str, offset_minutes: int = 0) -> datetime:
    return datetime.fromisoformat(iso_timestamp) + timedelta(minutes=offset_minutes)


def _serialize_body(body) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def store(store_id: int, **settings) -> dict:
    return {
        "store_id": store_id,
        "report_timezone": "UTC",
        "currency": "USD",
    } | settings


def make_fetch(
    store_id: int,
    feed: str,
    run_id: str,
    error: str | None = None,
    minutes_late: int = 5,
) -> dict:
    landed_at = make_timestamp(run_id, minutes_late)
    return {
        "store_id": store_id,
        "feed": feed,
        "run_id": run_id,
        "landed_at": landed_at,
        "error_text": error,
    }


def make_order(
    order_id: str | None, created_at: str, amount="10", currency: str = "USD", **fields
) -> dict:
    price = {"shopMoney": {"amount": amount, "currencyCode": currency}}
    return {
        "id": order_id,
        "createdAt": created_at,
        "currentTotalPriceSet": price,
    } | fields


def make_order_page(
    store_id: int,
    run_id: str,
    *orders: dict,
    page_no: int = 1,
    status: int = 200,
    body=None,
) -> dict:
    body = (
        {"data": {"orders": {"edges": [{"node": node} for node in orders]}}}
        if body is None
        else body
    )
    row = {
        "store_id": store_id,
        "run_id": run_id,
        "page_no": page_no,
        "fetched_at": make_timestamp(run_id),
    }
    return row | {"http_status": status, "body": _serialize_body(body)}


def make_channel_row(
    store_id: int, run_id: str, day: str, *metrics: str, channel: str = "Direct"
) -> dict:
    row = {"store_id": store_id, "run_id": run_id, "record_type": "channel"}
    return row | {"dimension_values": [day, channel], "metric_values": metrics}


def make_event_row(
    store_id: int, run_id: str, day: str, event: str, count: str, page: str | None = "/"
) -> dict:
    row = {"store_id": store_id, "run_id": run_id, "record_type": "funnel_event"}
    return row | {"dimension_values": [day, page, event], "metric_values": [count]}


def make_search_row(
    store_id: int, run_id: str, *keys: str, clicks=0.0, impressions=1.0, position=1.0
) -> dict:
    """Build a daily total row if the date is the only key, otherwise a detail row."""
    row = {
        "store_id": store_id,
        "run_id": run_id,
        "record_type": "detail" if len(keys) > 1 else "daily_total",
    }
    return row | {
        "row_keys": keys,
        "click_count": clicks,
        "impressions": impressions,
        "avg_position": position,
    }


def make_ad_row(
    store_id: int,
    run_id: str,
    day: str,
    campaign=(1, "Brand"),
    ad_group=(1, "All"),
    **metrics,
) -> dict:
    row = {"store_id": store_id, "run_id": run_id, "segments": {"date": day}}
    return row | {
        "campaign": campaign,
        "ad_group": ad_group,
        "metrics": metrics or None,
    }


def make_block(metric: str, *information) -> dict:
    return {"metricName": metric, "information": information}


def make_element(
    url: str | None = "/a", device: str = "PC", channel: str | None = "Direct", **fields
) -> dict:
    return {"Url": url, "Device": device, "Channel": channel} | fields


def make_visits_body(sessions: int, error_clicks: int = 0) -> list[dict]:
    """Build a response body with session and error click counts for a single page."""
    return [
        make_block("Traffic", make_element(totalSessionCount=sessions)),
        make_block("ErrorClickCount", make_element(subTotal=error_clicks)),
    ]


def make_response(
    response_id: int,
    store_id: int,
    run_id: str,
    body,
    pack: str = PAGE_PACK,
    status: int = 200,
    minute: int = 0,
) -> dict:
    row = {
        "response_id": response_id,
        "store_id": store_id,
        "run_id": run_id,
        "query_pack": pack,
    }
    return row | {
        "fetched_at": make_timestamp(run_id, minute),
        "http_status": status,
        "body": _serialize_body(body),
    }


def make_ledger_line(store_id: int, seq: int, content) -> dict:
    return {
        "store_id": store_id,
        "seq": seq,
        "appended_at": make_timestamp(run(12), seq),
        "line_text": _serialize_body(content),
    }


def make_ledger_entry(snapshot_id: str, pack: str, status: str, **fields) -> dict:
    return {"run_id": snapshot_id, "query_pack": pack, "status": status} | fields


def make_plan(plan_id: int, events=None, tags=None, **setup: bool) -> dict:
    row = {"plan_id": plan_id, "store_id": 1, "submitted_at": make_timestamp(run(12))}
    return row | {"setup": setup or None, "plan_events": events, "plan_tags": tags}


def make_daily_metrics_row(
    store_id: int, feed: str, day: int, status: str = "complete", **measures
) -> dict:
    row = {
        "store_id": store_id,
        "feed": feed,
        "metric_date": july(day),
        "run_id": run(day + 1),
    }
    return row | {"status": status, "metrics_json": json.dumps(measures)}


def covered_days(store_id: int, days, feeds=FEED_NAMES, **measures) -> list[dict]:
    """Build one row per feed and day. Each row has all measures, but only the feed's own should be counted."""
    return [
        make_daily_metrics_row(store_id, feed, day, **measures)
        for feed in feeds
        for day in days
    ]


def make_fact(
    store_id: int, day: int, url: str = "/a", pack: str = PAGE_PACK, **values
) -> dict:
    """Build a fact row. Count columns can be passed by their summary names, such as `sessions`."""
    row = {
        "store_id": store_id,
        "snapshot_id": make_snapshot_id(day),
        "query_pack": pack,
        "canonical_url": url,
    }
    return (
        row
        | {"device": "desktop"}
        | {COUNT_COLUMNS.get(name, name): value for name, value in values.items()}
    )
