"""Compute friction metrics from behavior facts: dead clicks, rage clicks, errors and quickbacks.

Rates are events per session and may exceed 1. Each function reads a single pack, because all packs
describe the same visits. The metrics indicate where to investigate; they do not establish a cause.
"""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping_id,
    inline,
    isnull,
    least,
    lit,
    nullif,
    sequence,
    signum,
    size,
    struct,
    try_multiply,
    try_subtract,
    when,
)

from storelens.functions.columns import (
    all_matching_labels,
    first_matching_label,
    array_or_empty,
    lookup,
    alias_columns,
)
from storelens.functions.dates import id_date
from storelens.functions.labels import fill, number_label, percent_label
from storelens.functions.numbers import zero_if_null, safe_divide, total
from storelens.joins import broadcast_if_small
from storelens.packs import (
    CAMPAIGN_PACK,
    COUNT_COLUMNS,
    COUNTRY_PACK,
    OVERALL_PACK,
    PAGE_PACK,
)
from storelens.ranking import top_n_per_group
from storelens.wording import ENGLISH, Language, phrases

# Maps each friction event type to its rate column.
RATES = {
    "dead_clicks": "dead_click_rate",
    "rage_clicks": "rage_click_rate",
    "error_clicks": "error_click_rate",
    "script_errors": "script_error_rate",
    "quickbacks": "quickback_rate",
}
EVENTS = list(RATES)

# Weight of each event type in a page's friction score.
SCORE_WEIGHTS = {
    "error_clicks": Decimal("2"),
    "script_errors": Decimal("2"),
    "dead_clicks": Decimal("1.5"),
    "rage_clicks": Decimal("1"),
    "quickbacks": Decimal("1.2"),
}

# Events that can justify an experiment, with their label and priority. Ties go to the earlier entry.
CANDIDATE_EVENTS = {
    "error_clicks": ("Error Click", "P1"),
    "script_errors": ("Script Error", "P1"),
    "dead_clicks": ("Dead Click", "P2"),
    "rage_clicks": ("Rage Click", "P2"),
}

TOP_PAGES = 10
HIGH_CONFIDENCE_SESSIONS = 100
SLICE_KEY = ["canonical_url", "device", "channel"]

_COUNT_DECIMAL_TYPE = "decimal(24,6)"


def filter_by_pack(facts: DataFrame, pack: str) -> DataFrame:
    """Return one pack's facts with `snapshot_date`, the UTC date on which their 24-hour window ends."""
    if "snapshot_date" not in facts.columns:
        facts = facts.withColumn("snapshot_date", id_date("snapshot_id"))
    return facts.filter(col("query_pack") == pack)


def filter_by_date_range(
    facts: DataFrame, first_date: date | None, last_date: date | None
) -> DataFrame:
    """Filter a pack's facts to an inclusive range of snapshot dates; either bound may be None.

    The date predicate enables partition pruning, and the equivalent ID predicate skips unpartitioned files.
    """
    snapshot_date = col("snapshot_date")
    snapshot_id = col("snapshot_id")
    if first_date:
        facts = facts.filter(
            (snapshot_date >= first_date) & (snapshot_id >= f"{first_date}T00:00:00Z")
        )
    if last_date:
        facts = facts.filter(
            (snapshot_date <= last_date) & (snapshot_id <= f"{last_date}T23:59:59Z")
        )
    return facts


def count_sums(names: Iterable[str]) -> list[Column]:
    """Aggregate: the sums of `sessions` and the given counts, aliased to their summary names."""
    return [total(COUNT_COLUMNS[name]).alias(name) for name in ("sessions", *names)]


def evidence_status() -> Column:
    """Return `available` if `sessions` is non-zero, otherwise `evidence_unavailable`."""
    return when(col("sessions") != 0, "available").otherwise("evidence_unavailable")


def _exact_score(prefix: str) -> Column:
    return sum(
        col(prefix + name).try_cast(_COUNT_DECIMAL_TYPE) * weight
        for name, weight in SCORE_WEIGHTS.items()
    )


def score(prefix: str = "") -> Column:
    """Compute the weighted friction score from summed counts.

    Uses decimal arithmetic so that equal scores tie exactly, falling back to doubles if a count overflows.
    """
    double_score = sum(
        col(prefix + name) * float(weight) for name, weight in SCORE_WEIGHTS.items()
    )
    return coalesce(_exact_score(prefix).cast("double"), double_score)


def _rates(events: Iterable[str]) -> dict[str, Column]:
    return {
        rate: safe_divide(name, "sessions")
        for name, rate in RATES.items()
        if name in events
    }


def _has_page() -> Column:
    return col("canonical_url") != ""


def _filter_to_windows(
    facts: DataFrame, windows: DataFrame, start_col: str
) -> DataFrame:
    """Return the page facts from the date in `start_col` to the end of each store's report window.

    Including the date in the join key spreads a large store over several tasks and enables partition pruning.
    """
    dates = explode(sequence("previous_start", "current_end")).alias("snapshot_date")
    store_dates = windows.select("store_id", "current_start", dates).filter(
        col("snapshot_date") >= col(start_col)
    )
    return filter_by_pack(facts, PAGE_PACK).join(
        broadcast_if_small(store_dates), ["store_id", "snapshot_date"]
    )


def filter_current_week(facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the page facts for each store's current week."""
    return _filter_to_windows(facts, windows, "current_start")


def aggregate_across_dates(page_facts: DataFrame) -> DataFrame:
    """Sum the counts across dates, reducing the facts to one row per store, page, device and channel."""
    return page_facts.groupBy("store_id", *SLICE_KEY).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS.values()]
    )


def _sum_slices(page_facts: DataFrame) -> DataFrame:
    slices = (
        page_facts.filter(_has_page())
        .groupBy("store_id", *SLICE_KEY)
        .agg(*count_sums(EVENTS))
    )
    return slices.withColumns(_rates(CANDIDATE_EVENTS))


def build_weekly_summary(week_facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Summarize each store's counts and rates for its current week, with zeros if there is no evidence."""
    counts = [*EVENTS, "excessive_scrolls"]
    sums = week_facts.groupBy("store_id").agg(*count_sums(counts))
    stores = (
        windows.select("store_id")
        .join(sums, "store_id", "left")
        .fillna(0.0, ["sessions", *counts])
    )
    return stores.select(
        "store_id",
        evidence_status().alias("status"),
        "sessions",
        *counts,
        *alias_columns(_rates(EVENTS)),
    )


def compute_evidence_coverage(week_facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute the number of dates with page sessions in each store's current week, and the busiest day's share."""
    daily_sessions = week_facts.groupBy("store_id", "snapshot_date").agg(
        *count_sums([])
    )
    weekly_stats = daily_sessions.filter(col("sessions") != 0).groupBy("store_id")
    weekly_stats = weekly_stats.agg(
        collect_list("snapshot_date").alias("dates"),
        F.sum("sessions").alias("sessions"),
        safe_divide(F.max("sessions"), F.sum("sessions")).alias("busiest_day_share"),
    )
    dates = array_or_empty("dates")
    return windows.join(weekly_stats, "store_id", "left").select(
        "store_id",
        "current_start",
        "current_end",
        size(dates).alias("evidence_days"),
        array_except(sequence("current_start", "current_end"), dates).alias(
            "missing_dates"
        ),
        zero_if_null("sessions").alias("sessions"),
        "busiest_day_share",
    )


def page_friction(
    facts: DataFrame, first_date: date | None = None, last_date: date | None = None
) -> DataFrame:
    """Compute counts and rates by page, device and channel, optionally within a range of snapshot dates."""
    return _sum_slices(
        filter_by_date_range(filter_by_pack(facts, PAGE_PACK), first_date, last_date)
    )


def get_top_pages(week_facts: DataFrame, limit: int = TOP_PAGES) -> DataFrame:
    """Return each store's highest-friction slices for its current week, ranked by score and then by sessions."""
    slices = _sum_slices(week_facts)
    sort_order = [
        desc("score"),
        desc("sessions"),
        *[asc_nulls_last(name) for name in SLICE_KEY],
    ]
    ranked = top_n_per_group(
        slices.withColumn("score", score()),
        ["store_id"],
        sort_order,
        limit,
        "page_rank",
    )
    metric_columns = ["sessions", *EVENTS, *_rates(CANDIDATE_EVENTS)]
    return ranked.select("store_id", "page_rank", *SLICE_KEY, "score", *metric_columns)


def with_experiment_candidate(
    pages: DataFrame, language: Language = ENGLISH
) -> DataFrame:
    """Add an experiment `candidate` for each top page's highest-rate event, or null if the page has no friction."""
    event_structs = [
        struct(
            zero_if_null(RATES[name]).alias("rate"),
            lit(-index).alias("precedence"),
            lit(label).alias("label"),
            lit(priority).alias("priority"),
            col(name).alias("events"),
        )
        for index, (name, (label, priority)) in enumerate(CANDIDATE_EVENTS.items())
    ]
    templates = phrases(language)["candidate"]
    fact = fill(
        templates["fact"],
        page=col("canonical_url"),
        device=col("device"),
        channel=coalesce(nullif("channel", lit("")), lit(templates["unnamed_channel"])),
        sessions=number_label("sessions"),
        friction=col("worst.label"),
        rate=percent_label("worst.events", "sessions"),
    )
    columns = {
        "friction": col("worst.label"),
        "rate": col("worst.rate"),
        "priority": col("worst.priority"),
        "confidence": when(
            col("sessions") >= HIGH_CONFIDENCE_SESSIONS, "high"
        ).otherwise("medium"),
        "fact": fact,
        **{
            name: lit(templates[name])
            for name in ("inference", "validation_action", "key_metric")
        },
    }
    candidate = when(
        col("worst.rate") > 0,
        struct("page_rank", *SLICE_KEY, "sessions", *alias_columns(columns)),
    )
    return (
        pages.withColumn("worst", greatest(*event_structs))
        .withColumn("candidate", candidate)
        .drop("worst")
    )


def build_experiment_candidates(pages: DataFrame) -> DataFrame:
    """Return prioritised experiments for the top pages. Pages without friction are omitted, leaving rank gaps."""
    candidates = with_experiment_candidate(pages).select(
        "store_id", inline(array("candidate"))
    )
    return candidates.filter(col("page_rank").isNotNull())


def compute_page_changes(facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Compare each page's friction per session week over week and label the `trend`."""
    is_current = col("snapshot_date") >= col("current_start")
    week_filters = {"current_": is_current, "previous_": ~is_current}
    sums = [
        total(when(in_week, col(COUNT_COLUMNS[name]))).alias(prefix + name)
        for prefix, in_week in week_filters.items()
        for name in ("sessions", *EVENTS)
    ]
    seen_flags = [
        bool_or(in_week).alias(f"{prefix}seen")
        for prefix, in_week in week_filters.items()
    ]
    pages = _filter_to_windows(facts, windows, "previous_start").filter(_has_page())
    pages = pages.groupBy("store_id", "canonical_url").agg(*sums, *seen_flags)
    current_sessions = col("current_sessions")
    previous_sessions = col("previous_sessions")
    # Cross-multiply to compare the two ratios without rounding, as long as the decimals do not overflow.
    cross_diff = try_subtract(
        try_multiply(
            _exact_score("current_"), previous_sessions.try_cast(_COUNT_DECIMAL_TYPE)
        ),
        try_multiply(
            _exact_score("previous_"), current_sessions.try_cast(_COUNT_DECIMAL_TYPE)
        ),
    )
    ratio_diff = safe_divide(score("current_"), current_sessions) - safe_divide(
        score("previous_"), previous_sessions
    )
    direction = coalesce(
        signum(cross_diff) * signum(current_sessions * previous_sessions), ratio_diff
    )
    rules = {
        "new": ~col("previous_seen"),
        "gone": ~col("current_seen"),
        "unknown": (current_sessions == 0) | (previous_sessions == 0),
        "worse": direction > 0,
        "better": direction < 0,
    }
    return pages.select(
        "store_id",
        "canonical_url",
        current_sessions,
        previous_sessions,
        *[score(prefix).alias(f"{prefix}score") for prefix in week_filters],
        *[
            safe_divide(score(prefix), f"{prefix}sessions").alias(f"{prefix}intensity")
            for prefix in week_filters
        ],
        first_matching_label(rules, otherwise="same").alias("trend"),
    )


def compute_campaign_friction(facts: DataFrame) -> DataFrame:
    """Compute friction and engagement by traffic source, medium and campaign, using their raw labels."""

    def weighted_mean(name: str) -> Column:
        weight = when(
            col(name).isNotNull() & (col("total_sessions") > 0), col("total_sessions")
        )
        return safe_divide(F.sum(weight * col(name)), F.sum(weight))

    campaigns = filter_by_pack(facts, CAMPAIGN_PACK).groupBy(
        "store_id", "traffic_source", "medium", "campaign"
    )
    return campaigns.agg(
        count_distinct("snapshot_id").alias("snapshots"),
        *count_sums(EVENTS),
        safe_divide(
            sum(total(COUNT_COLUMNS[name]) for name in EVENTS), total("total_sessions")
        ).alias("friction_rate"),
        weighted_mean("average_scroll_depth").alias("scroll_depth"),
        weighted_mean("active_time_seconds").alias("active_time"),
    )


def compute_country_device_friction(facts: DataFrame) -> DataFrame:
    """Aggregate errors by country and device, with subtotals for each and a store total, identified by `grain`."""
    errors = ["error_clicks", "script_errors"]
    group_keys = ["store_id", "country_region", "device"]
    pages = (
        filter_by_pack(facts, COUNTRY_PACK)
        .groupBy(*group_keys, "canonical_url")
        .agg(*count_sums(errors))
    )
    grouping_sets = [
        group_keys,
        ["store_id", "country_region"],
        ["store_id", "device"],
        ["store_id"],
    ]
    grain = lookup(
        dict(enumerate(["country_device", "country", "device", "store"])), grouping_id()
    )
    summary = pages.groupingSets(grouping_sets, *group_keys).agg(
        grain.alias("grain"),
        count_distinct(when(_has_page(), col("canonical_url"))).alias("pages"),
        *[total(name).alias(name) for name in ("sessions", *errors)],
    )
    error_rate = safe_divide(
        col("error_clicks") + col("script_errors"), "sessions"
    ).alias("error_rate")
    return summary.select(
        "store_id",
        "grain",
        "country_region",
        "device",
        "pages",
        "sessions",
        *errors,
        error_rate,
    )


def reconcile_packs(facts: DataFrame) -> DataFrame:
    """Report which of the four packs each snapshot is missing, and the spread of its session counts across packs."""
    columns = {
        OVERALL_PACK: "overall_sessions",
        PAGE_PACK: "page_sessions",
        CAMPAIGN_PACK: "campaign_sessions",
        COUNTRY_PACK: "country_sessions",
    }
    sums = [
        F.sum(when(col("query_pack") == pack, zero_if_null("total_sessions"))).alias(
            name
        )
        for pack, name in columns.items()
    ]
    snapshots = (
        facts.filter(col("query_pack").isin(*columns))
        .groupBy("store_id", "snapshot_id")
        .agg(*sums)
    )
    return snapshots.withColumns(
        {
            "missing_packs": all_matching_labels(
                {pack: isnull(name) for pack, name in columns.items()}
            ),
            "page_share": safe_divide("page_sessions", "overall_sessions"),
            "spread": greatest(*columns.values()) - least(*columns.values()),
        }
    )
