"""Query pack, dimension and measure definitions for the page-behavior feed."""

from dataclasses import dataclass

# The breakdowns requested for each snapshot, in request order. All describe the same visits, so
# metrics must never be summed across packs.
PACKS = {
    "overall": [],
    "url_device_channel": ["URL", "Device", "Channel"],
    "source_medium_campaign": ["Source", "Medium", "Campaign"],
    "url_country_device": ["URL", "Country/Region", "Device"],
}
OVERALL_PACK, PAGE_PACK, CAMPAIGN_PACK, COUNTRY_PACK = PACKS


@dataclass(frozen=True)
class Dimension:
    """A dimension, its column name, and its source JSON keys in order of precedence."""

    name: str
    column: str
    keys: tuple[str, ...]


URL = Dimension("URL", "raw_url", ("Url", "URL"))
DEVICE = Dimension("Device", "raw_device", ("Device",))

# The dimensions requested by the packs, which define the grain of a fact cell.
CELL_DIMENSIONS = (
    URL,
    DEVICE,
    Dimension("Channel", "channel", ("Channel",)),
    Dimension("Source", "traffic_source", ("Source",)),
    Dimension("Medium", "medium", ("Medium",)),
    Dimension("Campaign", "campaign", ("Campaign",)),
    Dimension(
        "Country/Region",
        "country_region",
        ("Country/Region", "CountryRegion", "Country"),
    ),
)
DIMENSIONS = (
    *CELL_DIMENSIONS,
    Dimension("OS", "os", ("OS",)),
    Dimension("Browser", "browser", ("Browser",)),
)

# JSON keys with numeric values, which are often sent as strings.
NUMERIC_FIELDS = (
    "totalSessionCount",
    "totalBotSessionCount",
    "distinctUserCount",
    "pagesPerSessionPercentage",
    "sessionsCount",
    "sessionsWithMetricPercentage",
    "sessionsWithoutMetricPercentage",
    "pagesViews",
    "subTotal",
    "averageScrollDepth",
    "totalTime",
    "activeTime",
)


@dataclass(frozen=True)
class Measure:
    """A fact column and its source metric and field. For count measures, `summary` names the summed column."""

    column: str
    metric: str
    field: str
    summary: str | None = None


MEASURES = (
    Measure("total_sessions", "Traffic", "totalSessionCount", "sessions"),
    Measure("dead_click_count", "DeadClickCount", "subTotal", "dead_clicks"),
    Measure("rage_click_count", "RageClickCount", "subTotal", "rage_clicks"),
    Measure("error_click_count", "ErrorClickCount", "subTotal", "error_clicks"),
    Measure("script_error_count", "ScriptErrorCount", "subTotal", "script_errors"),
    Measure("quickback_click_count", "QuickbackClick", "subTotal", "quickbacks"),
    Measure(
        "excessive_scroll_count", "ExcessiveScroll", "subTotal", "excessive_scrolls"
    ),
    Measure("average_scroll_depth", "ScrollDepth", "averageScrollDepth"),
    Measure("active_time_seconds", "EngagementTime", "activeTime"),
)
COUNT_COLUMNS = {
    measure.summary: measure.column for measure in MEASURES if measure.summary
}

# The source silently truncates each metric at this many rows.
TRUNCATION_ROWS = 1000

SNAPSHOT_KEY = ["store_id", "snapshot_id", "query_pack"]
CELL_KEY = [
    "canonical_url",
    "device",
    "channel",
    "traffic_source",
    "medium",
    "campaign",
    "country_region",
]
