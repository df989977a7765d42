"""Definitions of the four business feeds and their shared keys and statuses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A business feed. Each run re-fetches the `lookback_days` days before the run date."""

    name: str
    table: str
    dataset: str
    lookback_days: int
    measures: tuple[str, ...]
    lead_measure: str


TRAFFIC = Feed(
    name="ga4",
    table="traffic_rows",
    dataset="channel_and_funnel",
    lookback_days=4,
    measures=(
        "sessions",
        "engaged_sessions",
        "conversions",
        "ecommerce_purchases",
        "ga4_revenue",
        "add_to_cart",
        "begin_checkout",
    ),
    lead_measure="sessions",
)
ADS = Feed(
    name="google_ads",
    table="ad_rows",
    dataset="ad_group_performance",
    lookback_days=3,
    measures=("ad_clicks", "ad_spend", "ad_conversions", "ad_conversion_value"),
    lead_measure="ad_conversions",
)
SEARCH = Feed(
    name="gsc",
    table="search_rows",
    dataset="search_analytics",
    lookback_days=4,
    measures=("seo_clicks", "seo_impressions"),
    lead_measure="seo_clicks",
)
ORDERS = Feed(
    name="shopify",
    table="order_pages",
    dataset="orders",
    lookback_days=7,
    measures=("orders", "revenue"),
    lead_measure="revenue",
)

FEEDS = (ORDERS, TRAFFIC, ADS, SEARCH)
FEED_NAMES = [feed.name for feed in FEEDS]

# Each measure has one authoritative feed. The same key in another feed's rows is ignored.
FEED_BY_MEASURE = {measure: feed for feed in FEEDS for measure in feed.measures}
# Measures that can have non-integer values.
FRACTIONAL_MEASURES = {
    "revenue",
    "conversions",
    "ga4_revenue",
    "ad_spend",
    "ad_conversions",
    "ad_conversion_value",
}

# A date counts as covered if its daily row has one of these statuses.
COVERING_STATUSES = ["complete", "valid_zero"]

RUN_KEY = ["store_id", "run_id"]
FETCH_KEY = ["store_id", "feed", "run_id"]
DAY_KEY = ["store_id", "feed", "metric_date"]


def get_feed(name: str) -> Feed:
    """Return the feed with the given name, or raise ValueError if it is unknown."""
    if name not in FEED_NAMES:
        raise ValueError(f"Unknown feed {name!r}; expected one of {FEED_NAMES}.")
    return FEEDS[FEED_NAMES.index(name)]
