"""Privacy audits and PII detection for tracking plans and feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import quality, rendering, tracking
from storelens.session import run_concurrently
from storelens.sinks import layout
from storelens.sinks.documents import write_files
from storelens.sinks.layout import Output
from storelens.sources.tables import read_table, read_tables
from storelens.wording import ENGLISH, Language


def _read_tracking_plans(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "tracking_plans")


def tracking_plan_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every tracking plan and write the result, along with the accepted events and tags for review.

    Values of rejected tags are never written, since they may contain PII.
    """
    output = Output(spark, output_dir)
    plans = _read_tracking_plans(spark, input_dir)
    audits, _ = run_concurrently(
        spark,
        partial(output[layout.PLAN_AUDITS].replace, tracking.audit_plans(plans)),
        partial(
            output[layout.ACCEPTED_TRACKING].replace, tracking.get_accepted_items(plans)
        ),
    )
    return audits


def tracking_audit_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tracker: str = "window.track",
    language: Language = ENGLISH,
) -> DataFrame:
    """Write each plan's audit as Markdown, and its accepted events and tags as JavaScript for review.

    `tracker` is the JavaScript function that the storefront calls to send data to its behavior analytics.
    """
    plans = _read_tracking_plans(spark, input_dir)
    snippets = rendering.snippet_files(tracking.get_accepted_items(plans), tracker)
    files = rendering.audit_files(tracking.audit_plans(plans), language).union(snippets)
    written_files = write_files(files, Output(spark, output_dir).documents)
    return written_files.select("store_id", "document_type", "path", "content")


def open_tracking_gaps(
    spark: SparkSession, input_dir: str, language: Language = ENGLISH
) -> DataFrame:
    """Report unresolved gaps in each store's tracking setup, with a readable message for the store operator.

    Returns one row per warning in the store's latest plan: the flags that triggered it, a message, and the length and
    start of the streak of consecutive plans with that warning. A streak of several plans indicates an overlooked gap.
    """
    return tracking.find_open_warnings(_read_tracking_plans(spark, input_dir), language)


def tracking_event_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate every planned event against the allowlist.

    Returns one row per plan and event. Only exact matches are accepted, so event names cannot contain free text.
    """
    return tracking.audit_events(_read_tracking_plans(spark, input_dir))


def tracking_tag_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate every planned tag against the allowlist and check it for PII.

    Returns one row per plan and tag, as `not_allowed`, `pii_key`, `pii_value` or `accepted`. The check is
    conservative and allows false positives: dates and long numeric ids also match the phone number pattern.
    """
    return tracking.audit_tags(_read_tracking_plans(spark, input_dir))


def pii_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the tag values, landing pages and search queries that match email or phone number patterns.

    Returns counts per store and field, never the values. Every landed row is scanned, since failed fetches can
    also leak PII.
    """
    tables = read_tables(
        spark, input_dir, "tracking_plans", "traffic_rows", "search_rows"
    )
    return quality.count_pii_values(*tables)
