"""Jobs that write reports as JSON, Markdown and HTML, plus the optional LLM-generated narrative."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storelens.operators import alerts, corrections, coverage, rendering, reports
from storelens.operators.narrative import LanguageModel
from storelens.plans.ingestion.loading import incoming_days, read_landed_daily_rows
from storelens.plans.reporting.publishing import (
    get_configured_model,
    write_narratives,
    write_weekly_reports,
)
from storelens.session import cut_lineage, run_concurrently
from storelens.sinks import layout
from storelens.sinks.documents import write_files
from storelens.sinks.layout import Output
from storelens.sinks.merging import read_by_keys
from storelens.sources.tables import read_tables
from storelens.wording import ENGLISH, Language


def _build_weekly_documents(
    spark: SparkSession, input_dir: str, language: Language
) -> DataFrame:
    metrics, facts = read_tables(spark, input_dir, "stored_metrics", "stored_facts")
    return reports.weekly_documents(
        metrics, facts, cut_lineage(coverage.build_store_calendars(metrics)), language
    )


def weekly_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    language: Language = ENGLISH,
) -> DataFrame:
    """Write each store's weekly conversion report as a JSON document and return the headline metrics.

    For stores without 14 fully covered dates, coverage gaps are written instead of a partial report.
    """
    stores, metrics, facts = read_tables(
        spark, input_dir, "stores", "stored_metrics", "stored_facts"
    )
    output = Output(spark, output_dir)
    calendars = cut_lineage(coverage.build_store_calendars(metrics))
    return reports.headlines(
        write_weekly_reports(output, stores, metrics, facts, calendars, language)
    )


def report_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    language: Language = ENGLISH,
) -> DataFrame:
    """Report which of each store's published weekly KPIs the landed runs restate, and whether the trends change.

    Returns one row per store, week and sum or ratio that changes over the same dates, with both values, the runs that
    caused the change, and the week-over-week trend before and after. Writes a JSON and Markdown correction notice for
    each affected store, without modifying the reports or the stored metrics. A rerun overwrites the notice for the
    same window, or withdraws it if no differences remain.
    """
    output = Output(spark, output_dir)
    stores, stored_metrics = read_tables(spark, input_dir, "stores", "stored_metrics")
    windows, incoming_metrics = run_concurrently(
        spark,
        lambda: coverage.materialize_report_windows(stored_metrics),
        lambda: incoming_days(read_landed_daily_rows(spark, input_dir)),
    )
    restated_kpis = cut_lineage(
        corrections.find_restated_kpis(stored_metrics, incoming_metrics, windows)
    )
    table = output[layout.CORRECTIONS]
    notices = corrections.build_correction_notices(restated_kpis, windows)
    notices_to_render = notices
    if table.exists():
        withdrawn = read_by_keys(table, windows).join(
            restated_kpis, "store_id", "left_anti"
        )
        notices_to_render = notices.unionByName(
            withdrawn.select(*table.spec.key, "window"), allowMissingColumns=True
        )
    # Update the table last, since it is the only record of which notices must be withdrawn.
    write_files(
        rendering.correction_files(notices_to_render, stores, language),
        output.documents,
    )
    table.replace(notices, keys=windows)
    return restated_kpis


def daily_alert_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    severe_rate: float = alerts.SEVERE_RATE,
    language: Language = ENGLISH,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write each store's data-health and severe-friction alert for every date that the facts span.

    By default, a measure is severe at one or more events per ten sessions, on a day with at least 50 sessions. Days
    without facts get an alert stating that there is no evidence, so missing data is not mistaken for a healthy day.
    `first_date` and `last_date` override the date range, and only facts in that range are then read.
    """
    stores, facts = read_tables(spark, input_dir, "stores", "stored_facts")
    min_date, max_date = (
        (None, None) if first_date and last_date else alerts.snapshot_date_range(facts)
    )
    date_range = first_date or min_date, last_date or max_date
    documents = alerts.alert_documents(
        facts, stores, *date_range, severe_rate, language
    )
    written_alerts = Output(spark, output_dir)[layout.DAILY_ALERTS].replace(documents)
    return written_alerts.select(
        "store_id",
        "snapshot_date",
        "data_health.*",
        col("anomalies.measure").alias("anomalies"),
        col("anomalies.rate").alias("anomaly_rates"),
    )


def analysis_context_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    language: Language = ENGLISH,
) -> DataFrame:
    """Export each weekly report's PII-free evidence as a JSON document for narrative generation.

    Each document contains both weeks' KPIs, the friction evidence, the experiment candidates, and an instruction to
    avoid causal claims. Returns one row per store, with the document and a few values extracted from it.
    """
    contexts = reports.analysis_contexts(
        _build_weekly_documents(spark, input_dir, language)
    )
    return reports.context_overview(
        Output(spark, output_dir)[layout.ANALYSIS_CONTEXTS].replace(contexts)
    )


def report_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    alert_date: date | None = None,
    severe_rate: float = alerts.SEVERE_RATE,
    language: Language = ENGLISH,
) -> DataFrame:
    """Write each store's weekly report as Markdown and HTML files, and its daily alert as Markdown.

    The alert covers `alert_date`, which defaults to the latest snapshot date. Returns one row per file.
    """
    stores, facts = read_tables(spark, input_dir, "stores", "stored_facts")
    documents_dir = Output(spark, output_dir).documents

    def write_alerts() -> DataFrame:
        target_date = alert_date or alerts.snapshot_date_range(facts)[1]
        documents = alerts.alert_documents(
            facts, stores, target_date, target_date, severe_rate, language
        )
        return write_files(
            rendering.alert_files(documents, stores, language), documents_dir
        )

    def write_reports() -> DataFrame:
        documents = _build_weekly_documents(spark, input_dir, language)
        return write_files(
            rendering.weekly_files(documents, stores, language), documents_dir
        )

    report_files, alert_files = run_concurrently(spark, write_reports, write_alerts)
    return report_files.union(alert_files).select(
        "store_id", "document_type", "path", "content"
    )


def weekly_narrative(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model: LanguageModel | None = None,
    language: Language = ENGLISH,
) -> DataFrame:
    """Generate a narrative from each store's weekly evidence with a language model. Reports do not depend on it.

    `model` is any callable that maps a prompt to text. It defaults to the chat endpoint configured by
    `spark.storelens.model.url` and `.name`. If these are unset, every status is `disabled`; if the API key is
    missing, the status is `missing_api_key` and no request is sent. A rerun calls the model only where the evidence
    has changed or no narrative was returned.
    """
    contexts = reports.analysis_contexts(
        _build_weekly_documents(spark, input_dir, language)
    )
    narratives = write_narratives(
        Output(spark, output_dir),
        contexts,
        model or get_configured_model(spark),
        language,
    )
    return narratives.select("store_id", "current_end", "status", "narrative", "prompt")
