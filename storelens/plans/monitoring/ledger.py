"""Request ledger and daily quota jobs.

Jobs that append entries never modify the collector's ledger. They maintain an authoritative ledger in the output
directory and ingest newly landed lines on every run. Appends are idempotent, so reruns add no duplicate entries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from storelens.operators import ledger, snapshots
from storelens.plans.ingestion import recording
from storelens.plans.ingestion.backlog import Backlog
from storelens.plans.ingestion.pending import find_pending_responses
from storelens.session import cut_lineage, releasing_checkpoints
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sources.ledger import decode_lines, read_ledgers
from storelens.sources.tables import read_table, read_tables


def ledger_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the ledgers' JSON lines into typed, deduplicated entries, skipping corrupt lines.

    Lines that were truncated by a crash or are not JSON objects do not fail the job. Missing fields are null.
    """
    return decode_lines(
        read_ledgers(spark, input_dir).dropDuplicates(["store_id", "seq"])
    ).drop("appended_at")


def ledger_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current state of every request in each store's append-only ledger.

    Returns one row per store, snapshot and pack, with the latest entry by line number and the entry count. Null
    fields are not forward-filled from earlier entries.
    """
    entry_count = count_distinct("seq").alias("entries")
    latest_entries = ledger.latest_entries(read_ledgers(spark, input_dir), entry_count)
    return latest_entries.select(
        *latest_entries.drop("appended_at", "dimensions", "entries").columns, "entries"
    )


def quota_usage(
    spark: SparkSession, input_dir: str, quota: int = ledger.DAILY_QUOTA
) -> DataFrame:
    """Count each store's behavior requests per UTC date against the daily quota.

    The source allows ten requests per day. Every attempt counts, including those that failed or are only reserved.
    """
    return ledger.quota_usage(
        ledger.latest_entries(read_ledgers(spark, input_dir)), quota
    )


def quota_eligibility(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    quota: int = ledger.DAILY_QUOTA,
    allow_retry: bool = True,
) -> DataFrame:
    """Determine which missing or failed requests fit the remaining quota and reserve them in the ledger.

    Returns a decision for all four packs of each snapshot in the ledger: `reserved`, `over_quota` or `skipped`.
    A failed request gets one retry if `allow_retry` is set. Earlier snapshots and packs take priority.
    """
    output = Output(spark, output_dir)
    recording.take_in_lines(output, input_dir)
    decisions = cut_lineage(
        ledger.admit_requests(recording.latest_entries(output), quota, allow_retry)
    )
    recording.append_entries(output, ledger.reservation_entries(decisions))
    return decisions


@releasing_checkpoints()
def ledger_outcomes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each request's result to the ledger. Results without a reservation are routed to an error list.

    Returns one row per snapshot and pack with a response, as `success`, `partial`, `failed` or `unreserved`. Existing
    lines are immutable, and results already in the ledger are not appended again. Later runs are incremental: they
    parse only new ledger lines and skip response bodies already processed by this job or a load.
    """
    output, pending = Output(spark, output_dir), None
    recording.take_in_lines(output, input_dir)
    backlog = Backlog(output, input_dir, "ledger_outcomes", ["behavior_responses"])
    stores = read_table(spark, input_dir, "stores")
    receipt_tables = [layout.DESCRIBED_RESPONSES, layout.RESPONSE_RECEIPTS]
    if backlog.log.has_news():
        pending = find_pending_responses(
            output, receipt_tables, backlog.rows("behavior_responses"), stores
        )
    if pending:
        recording.record_results(
            output,
            recording.note_results(
                output, snapshots.describe_responses(pending.rows, stores)
            ),
        )
        pending.settle()
    else:
        recording.record_results(output, None)
    backlog.finish()
    outcomes = ledger.request_outcomes(
        output[layout.REQUEST_RESULTS].read(), output[layout.LEDGER_STATE].read()
    )
    return outcomes.drop("error_text", "run_id", "dimensions", "is_news")


def stuck_reservations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List reservations with no subsequent response, for example after a collector crashed mid-request.

    They have consumed quota and are never retried, so their snapshots stay incomplete without manual intervention. The
    reason is `unanswered`, or `retry_unanswered` if only an earlier attempt got a response. It is `invalid_anchor` if
    the store's responses cannot be matched to snapshots at all, in which case its settings must be fixed first.
    """
    latest_entries = ledger.latest_entries(read_ledgers(spark, input_dir))
    return ledger.unanswered_requests(
        latest_entries, *read_tables(spark, input_dir, "behavior_responses", "stores")
    )
