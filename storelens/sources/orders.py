"""Parse landed order pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from storelens.feeds import RUN_KEY
from storelens.functions.columns import evaluate_once, array_or_empty
from storelens.functions.dates import iso_instant
from storelens.functions.documents import parse_json_lenient
from storelens.functions.numbers import zero_if_null, readable_number

PAGE_KEY = [*RUN_KEY, "page_no"]

# Maps each output column to its source key in the order JSON.
ORDER_FIELDS = {
    "order_id": "id",
    "order_name": "name",
    "currency": "currentTotalPriceSet",
    "subtotal_price": "currentSubtotalPriceSet",
    "total_price": "currentTotalPriceSet",
    "total_tax": "currentTotalTaxSet",
    "financial_status": "displayFinancialStatus",
    "fulfillment_status": "displayFulfillmentStatus",
    "source_name": "sourceName",
    "landing_site": "landingPageUrl",
    "referring_site": "referrerUrl",
}
_AMOUNT_FIELDS = {"subtotal_price", "total_price", "total_tax"}

# Read strings as variants, the only type that distinguishes a missing key from a JSON null.
_TEXT_TYPE = "variant"
_MONEY_SCHEMA = f"struct<shopMoney: struct<amount: string, currencyCode: {_TEXT_TYPE}>>"
_EMPTY_ERROR_VALUES = ["null", "[]", "{}", '""']


def _page_schema(fields: Sequence[str]) -> str:
    types = {
        ORDER_FIELDS[name]: (
            _MONEY_SCHEMA if name in _AMOUNT_FIELDS | {"currency"} else _TEXT_TYPE
        )
        for name in fields
    }
    node_fields = ", ".join(
        ["createdAt: string", *(f"{key}: {dtype}" for key, dtype in types.items())]
    )
    return f"struct<errors: variant, data: struct<orders: struct<edges: array<struct<node: struct<{node_fields}>>>>>>"


def _extract_field(node: Column, name: str) -> Column:
    value = node[ORDER_FIELDS[name]]
    if name in _AMOUNT_FIELDS:
        return zero_if_null(readable_number(value["shopMoney"]["amount"]))
    text = value["shopMoney"]["currencyCode"] if name == "currency" else value
    return when(text.isNull(), "").otherwise(text.try_cast("string"))


def decode_pages(
    pages: DataFrame, fields: Sequence[str] = tuple(ORDER_FIELDS)
) -> DataFrame:
    """Parse each page's body into `orders`, an array of structs with `created_at` and the requested `fields`.

    `orders` is null unless the page is valid: status 200, a JSON object without errors, and a valid
    creation timestamp on every order. Missing strings become empty, JSON nulls stay null, and missing
    or unparseable amounts become 0. Pages are not deduplicated.
    """

    def parse_order(edge: Column) -> Column:
        node = edge["node"]
        values = [_extract_field(node, name).alias(name) for name in fields]
        return struct(iso_instant(node["createdAt"]).alias("created_at"), *values)

    body = when(col("http_status") == 200, col("body"))
    parsed = evaluate_once(
        pages, "page", parse_json_lenient(body, _page_schema(fields))
    )
    parsed = parsed.withColumn(
        "listed", transform(array_or_empty("page.data.orders.edges"), parse_order)
    )
    is_valid = (
        col("page").isNotNull()
        & coalesce(to_json("page.errors"), lit("null")).isin(_EMPTY_ERROR_VALUES)
        & forall("listed", lambda order: order["created_at"].isNotNull())
    )
    return parsed.select(*pages.columns, when(is_valid, col("listed")).alias("orders"))


def explode_orders(decoded_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per order, with its zero-based `edge_index` on the page."""
    orders = decoded_pages.select(
        "*", posexplode_outer("orders").alias("edge_index", "order")
    )
    return (
        orders.filter(col("edge_index").isNotNull())
        .select("*", "order.*")
        .drop("orders", "order")
    )
