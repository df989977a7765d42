"""Audit proposed tracking plans for incomplete setup and potential PII.

Each plan is validated within its own row, so the audit needs no shuffle. The values of rejected tags
never appear in this module's output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from storelens.functions.columns import (
    all_matching_labels,
    first_matching_label,
    is_true,
    array_or_empty,
    lookup,
    text_or_empty,
)
from storelens.functions.text import looks_like_email, looks_like_phone
from storelens.joins import join_group_totals
from storelens.wording import ENGLISH, Language, phrases

# Allowlists of the event names and tag keys that a storefront may send.
ALLOWED_EVENTS = [
    "view_product",
    "select_variant",
    "variant_error",
    "add_to_cart",
    "open_cart",
    "remove_from_cart",
    "apply_coupon",
    "coupon_error",
    "begin_checkout",
    "checkout_error",
    "purchase",
    "open_quote_form",
    "submit_quote",
    "upload_drawing",
    "download_spec",
    "open_installation_guide",
    "shipping_estimate",
    "financing_click",
    "contact_support",
]
ALLOWED_TAGS = [
    "page_type",
    "product_category",
    "product_id",
    "price_band",
    "stock_status",
    "cart_value_band",
    "customer_type",
    "traffic_intent",
    "experiment",
    "landing_type",
    "lead_type",
    "template_version",
]

# A key containing one of these words suggests PII. This guards against a careless allowlist entry.
PII_KEYWORDS = [
    "email",
    "phone",
    "name",
    "address",
    "customer",
    "order",
    "note",
    "comment",
]
PII_EXEMPT_KEYS = ["customer_type"]

# Checkout pages are captured only if all FULL_CAPTURE_FLAGS are true. Each of WARNING_FLAGS warns unless it is true.
FULL_CAPTURE_FLAGS = ["plus_plan", "app_installed", "js_enabled", "pixel_verified"]
WARNING_FLAGS = ["app_installed", "js_enabled", "consent_mode_configured"]
STOREFRONT_ONLY = "storefront_only"
FLAGS_BY_WARNING = {flag: [flag] for flag in WARNING_FLAGS} | {
    STOREFRONT_ONLY: FULL_CAPTURE_FLAGS
}

ACCEPTED = "accepted"

# Issue message prefixes for rejected events, and for rejected tags by verdict.
_EVENT_ISSUE = "Event is not in the allowlist: "
_TAG_ISSUES = {
    "not_allowed": "Custom tag is not in the allowlist: ",
    "pii_key": "PII-like custom tag is prohibited: ",
    "pii_value": "PII-like custom tag is prohibited: ",
}


def _unconfirmed_flags(flags: list[str]) -> Column:
    """Return the names of the given setup flags that are false or null."""
    return all_matching_labels({flag: ~is_true(col("setup")[flag]) for flag in flags})


def _is_allowed_event(name: Column) -> Column:
    return is_true(name.isin(ALLOWED_EVENTS))


def _tag_verdicts(allowed_tags: list[str]) -> Column:
    """Return the plan's tags as structs of `tag_key`, `verdict` and `accepted_value` (null for rejected tags)."""

    def classify_tag(tag: Column) -> Column:
        key, value = tag["tag_key"], tag["tag_value"]
        rules = {
            "not_allowed": ~is_true(key.isin(allowed_tags)),
            "pii_key": ~key.isin(PII_EXEMPT_KEYS)
            & key.rlike("(?i)" + "|".join(PII_KEYWORDS)),
            "pii_value": looks_like_email(value) | looks_like_phone(value),
        }
        return first_matching_label(rules, otherwise=ACCEPTED)

    def build_tag_result(tag: Column, verdict: Column) -> Column:
        value = when(verdict == ACCEPTED, tag["tag_value"])
        return struct(
            tag["tag_key"].alias("tag_key"),
            verdict.alias("verdict"),
            value.alias("accepted_value"),
        )

    tags = array_or_empty("plan_tags")
    return zip_with(tags, transform(tags, classify_tag), build_tag_result)


def audit_events(plans: DataFrame) -> DataFrame:
    """Return one row per planned event, including duplicates, flagging whether its exact name is in the allowlist."""
    events = plans.select(
        "plan_id",
        "store_id",
        posexplode("plan_events").alias("event_index", "event_name"),
    )
    is_accepted = _is_allowed_event(col("event_name")).alias("accepted")
    return events.select(
        "plan_id", "event_index", "store_id", "event_name", is_accepted
    )


def audit_tags(plans: DataFrame, allowed_tags: list[str] = ALLOWED_TAGS) -> DataFrame:
    """Return one row per planned tag with its verdict: the first rule it violates, or `accepted`."""
    tags = plans.select(
        "plan_id",
        "store_id",
        posexplode(_tag_verdicts(allowed_tags)).alias("tag_index", "tag"),
    )
    return tags.select("plan_id", "tag_index", "store_id", "tag.*")


def audit_plans(plans: DataFrame, allowed_tags: list[str] = ALLOWED_TAGS) -> DataFrame:
    """Return one audit result per plan. Issues make a plan unsafe to deploy; setup warnings do not."""

    def tag_issue(tag: Column) -> Column:
        return concat(
            lookup(_TAG_ISSUES, tag["verdict"]), text_or_empty(tag["tag_key"])
        )

    def event_issue(name: Column) -> Column:
        return when(
            ~_is_allowed_event(name), concat(lit(_EVENT_ISSUE), text_or_empty(name))
        )

    warning_rules = {
        warning: size(_unconfirmed_flags(flags)) > 0
        for warning, flags in FLAGS_BY_WARNING.items()
    }
    events = array_or_empty("plan_events")
    audits = plans.withColumn("tags", _tag_verdicts(allowed_tags)).select(
        "plan_id",
        "store_id",
        when(warning_rules[STOREFRONT_ONLY], STOREFRONT_ONLY)
        .otherwise("full")
        .alias("capture_status"),
        all_matching_labels(warning_rules).alias("warnings"),
        array_compact(
            concat(transform(events, event_issue), transform("tags", tag_issue))
        ).alias("issues"),
        F.filter(events, _is_allowed_event).alias("accepted_events"),
        F.filter("tags", lambda tag: tag["verdict"] == ACCEPTED)["tag_key"].alias(
            "accepted_tags"
        ),
    )
    return audits.withColumn("safe_to_deploy", size("issues") == 0)


def get_accepted_items(
    plans: DataFrame, allowed_tags: list[str] = ALLOWED_TAGS
) -> DataFrame:
    """Return each plan's events and tag key-value pairs that are approved for implementation."""

    def to_key_value(tag: Column) -> Column:
        return struct(
            tag["tag_key"].alias("tag_key"), tag["accepted_value"].alias("tag_value")
        )

    accepted_tags = F.filter(
        _tag_verdicts(allowed_tags), lambda tag: tag["verdict"] == ACCEPTED
    )
    return plans.select(
        "plan_id",
        "store_id",
        F.filter(array_or_empty("plan_events"), _is_allowed_event).alias("events"),
        transform(accepted_tags, to_key_value).alias("tags"),
    )


def find_open_warnings(plans: DataFrame, language: Language = ENGLISH) -> DataFrame:
    """Return the warnings on each store's latest plan, and how long each has been continuously open.

    A streak starts after the last plan without the warning. Two aggregations avoid a window over all of a store's plans.
    """
    checks = [
        struct(lit(warning), _unconfirmed_flags(flags))
        for warning, flags in FLAGS_BY_WARNING.items()
    ]
    sort_key = struct("submitted_at", "plan_id").alias("place")
    results = plans.select(
        "store_id", sort_key, inline(array(*checks)).alias("warning", "unconfirmed")
    )
    group_key = ["store_id", "warning"]
    bounds = results.groupBy(group_key).agg(
        F.max(struct("place", "unconfirmed")).alias("last"),
        F.max(when(size("unconfirmed") == 0, col("place"))).alias("last_clear"),
    )
    streaks = join_group_totals(results, bounds, group_key).filter(
        ~is_true(col("place") <= col("last_clear"))
    )
    return streaks.groupBy(group_key).agg(
        F.max("last").place.plan_id.alias("plan_id"),
        count("*").alias("open_plans"),
        F.min("place.submitted_at").alias("open_since"),
        F.max("last").unconfirmed.alias("unconfirmed"),
        lookup(phrases(language)["warnings"], "warning").alias("message"),
    )
