"""Tests for report documents and the optional model-generated narrative."""

import io
import json
import re
from pathlib import Path

import pytest
from storelens.plans.reporting import coverage, documents, friction
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.wording import ENGLISH, LANGUAGES, phrases
from tests.comparing import to_sorted_rows
from tests.landing import covered_days, make_fact, store

MALICIOUS_URL = "/<script>[100%s](x)"


@pytest.fixture(scope="module")
def warehouse(new_landing):
    """Store 1 has sales metrics and behavior facts, store 2 only date coverage, and store 3 no data."""
    landing = new_landing()
    landing.add("stores", store(1, site_url="https://shop.example"), store(2), store(3))
    sales = covered_days(1, range(1, 15), orders=1, revenue=100, sessions=20)
    landing.add("stored_metrics", *sales, *covered_days(2, range(1, 15)))
    landing.add(
        "stored_facts", make_fact(1, 14, MALICIOUS_URL, sessions=100, error_clicks=20)
    )
    return landing.folder


def test_weekly_report_writes_one_json_document_and_overwrites_on_rerun(
    spark, warehouse, output_dir
):
    documents.weekly_report(spark, warehouse, output_dir)
    files = Path(output_dir, layout.WEEKLY_REPORTS.path).rglob("part-*.json")
    reports = {
        row["store_id"]: row
        for file in files
        for row in map(json.loads, file.read_text().splitlines())
    }
    current = reports[1]["current"]
    assert (len(current), current["revenue"], current["cpa"]) == (19, 700, None)
    assert len(reports[1]["source_coverage"]["gsc"]) == 14
    assert [candidate["priority"] for candidate in reports[1]["cro_candidates"]] == [
        "P1"
    ]
    assert (
        reports[2]["behavior_friction"]["status"],
        reports[2]["behavior_pages"],
    ) == ("evidence_unavailable", [])
    documents.weekly_report(spark, warehouse, output_dir)
    output = Output(spark, output_dir)
    assert to_sorted_rows(output[layout.WEEKLY_REPORTS].read(), "store_id") == [
        (1,),
        (2,),
    ]
    assert to_sorted_rows(output[layout.COVERAGE_GAPS].read(), "store_id") == [(3,)] * 4


def test_analysis_context_matches_upstream_job_outputs(spark, warehouse):
    def collect_rows(job) -> list[dict]:
        return (
            job(spark, warehouse)
            .filter("store_id = 1")
            .drop("store_id")
            .toArrow()
            .to_pylist()
        )

    (document,) = collect_rows(documents.analysis_context_export)
    context = json.loads(document["context_json"])
    assert context["window"] == {
        name: str(day) for name, day in collect_rows(coverage.aligned_window)[0].items()
    }
    assert [context["behavior_friction"]] == collect_rows(friction.friction_summary)
    assert context["behavior_pages"] == collect_rows(friction.top_friction_pages)
    assert (
        context["cro_candidates"][0].items()
        >= collect_rows(friction.cro_candidates)[0].items()
    )
    assert len(context["previous"]) == 19 and context["previous"]["cpa"] is None
    assert context["analysis_rules"]["facts_only"] and "source_coverage" not in context


def test_rendered_documents_include_metrics_and_escape_feed_text(
    spark, warehouse, tmp_path
):
    output_dir = tmp_path / "my reports"
    document_rows = to_sorted_rows(
        documents.report_documents(spark, warehouse, str(output_dir)), "path", "content"
    )
    assert len(document_rows) == 7
    assert all(
        (output_dir / "documents" / path).read_text() == content
        for path, content in document_rows
    )
    files = dict(document_rows)
    markdown, html = (
        files[f"store_id=1/weekly_report_2026-07-08_to_2026-07-14.{ext}"]
        for ext in ("md", "html")
    )
    for text in (markdown, html):
        assert "Comparison period: 2026-07-01 to 2026-07-07" in text
        assert (
            "Revenue: 700.00 USD from 7 orders" in text
            and "cost per conversion: n/a" in text
        )
        assert "<script>" not in text
    assert (
        "| Orders | 7 | 7 | 5.00% | 5.00% |" in markdown
        and "/&lt;script&gt;[100%s](x)" in html
    )
    assert (
        "a rate of 20.00%; the severe threshold is 10.00%"
        in files["store_id=1/daily_alert_2026-07-14.md"]
    )
    assert "no evidence" in files["store_id=3/daily_alert_2026-07-14.md"]


def test_all_languages_have_same_phrase_keys_and_placeholders():
    def extract_placeholders(language) -> list[tuple]:
        templates = [
            (section, *phrase)
            for section, entries in phrases(language).items()
            for phrase in entries.items()
        ]
        return [
            (section, name, set(re.findall(r"\{(\w+)\}", text)))
            for section, name, text in templates
        ]

    assert all(
        extract_placeholders(language) == extract_placeholders(ENGLISH)
        for language in LANGUAGES
    )


def test_narrative_is_disabled_without_model(spark, warehouse):
    assert (
        to_sorted_rows(
            documents.weekly_narrative(spark, warehouse), "status", "narrative"
        )
        == [("disabled", None)] * 2
    )


def test_model_failure_is_isolated_and_only_failed_store_is_retried(
    spark, warehouse, output_dir
):
    def flaky_model(prompt: str) -> str:
        if "evidence_unavailable" in prompt:
            # Fake credential for testing.
            raise ConnectionError("refused key abc123")
        return " First answer. "

    first_run_df = documents.weekly_narrative(spark, warehouse, output_dir, flaky_model)
    assert to_sorted_rows(first_run_df, "store_id", "status") == [
        (1, "generated"),
        (2, "failed: ConnectionError"),
    ]
    rerun_df = documents.weekly_narrative(
        spark, warehouse, output_dir, lambda prompt: "Second answer."
    )
    assert to_sorted_rows(rerun_df, "store_id", "narrative") == [
        (1, "First answer."),
        (2, "Second answer."),
    ]
    assert (
        Path(
            output_dir, "documents/store_id=1/weekly_narrative_to_2026-07-14.md"
        ).read_text()
        == "First answer.\n"
    )
