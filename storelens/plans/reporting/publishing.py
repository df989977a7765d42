"""Write steps shared by the reporting jobs and the daily run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storelens.operators import coverage, narrative, rendering, reports
from storelens.operators.narrative import ChatEndpoint, LanguageModel
from storelens.session import cut_lineage, run_concurrently
from storelens.sinks import layout
from storelens.sinks.documents import write_files
from storelens.sinks.layout import Output
from storelens.wording import Language

MODEL_URL = "spark.storelens.model.url"
MODEL_NAME = "spark.storelens.model.name"
MODEL_KEY_VARIABLE = "spark.storelens.model.keyVariable"


def get_configured_model(spark: SparkSession) -> LanguageModel | None:
    """Return the chat endpoint from the Spark session config, or None if no URL is set."""
    url = spark.conf.get(MODEL_URL, None)
    api_key_env_var = spark.conf.get(MODEL_KEY_VARIABLE, narrative.KEY_VARIABLE)
    return (
        ChatEndpoint(url, spark.conf.get(MODEL_NAME), api_key_env_var) if url else None
    )


def write_weekly_reports(
    output: Output,
    stores: DataFrame,
    metrics: DataFrame,
    facts: DataFrame,
    calendars: DataFrame,
    language: Language,
) -> DataFrame:
    """Write reports for stores with a report window and coverage gaps for the rest; return the persisted reports."""
    _, documents = run_concurrently(
        output.spark,
        lambda: output[layout.COVERAGE_GAPS].replace(
            coverage.find_coverage_gaps(calendars, stores), keys=stores
        ),
        lambda: output[layout.WEEKLY_REPORTS].replace(
            reports.weekly_documents(metrics, facts, calendars, language)
        ),
    )
    return documents


def write_narratives(
    output: Output, contexts: DataFrame, model: LanguageModel | None, language: Language
) -> DataFrame:
    """Generate and write any missing or outdated narratives; return the narratives for all `contexts`."""
    table = output[layout.NARRATIVES]
    requests = narrative.prompts(contexts, language)
    if table.exists():
        requests = cut_lineage(requests)
        already_generated = table.read_partitions_of(requests).filter(
            col("status") == narrative.GENERATED
        )
        table.replace(
            narrative.narrate(
                requests.join(already_generated, requests.columns, "left_anti"), model
            )
        )
        narratives = table.read_partitions_of(requests).join(
            requests, table.spec.key, "left_semi"
        )
    else:
        narratives = table.replace(narrative.narrate(requests, model))
    if model is not None:
        write_files(rendering.narrative_files(narratives), output.documents)
    return narratives


def write_report_documents(
    output: Output, stores: DataFrame, weekly_reports: DataFrame, language: Language
) -> None:
    """Write the Markdown and HTML files and the analysis contexts for the persisted weekly reports."""
    run_concurrently(
        output.spark,
        partial(
            output[layout.ANALYSIS_CONTEXTS].replace,
            reports.analysis_contexts(weekly_reports),
        ),
        lambda: write_files(
            rendering.weekly_files(weekly_reports, stores, language), output.documents
        ),
    )
