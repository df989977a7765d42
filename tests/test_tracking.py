"""Tests for the tracking plan audit. All PII-like values in this module are synthetic."""

from pathlib import Path

import pytest

from storelens.operators import tracking
from storelens.plans.monitoring import privacy
from storelens.sources.tables import read_table
from tests.comparing import to_sorted_rows
from tests.landing import make_plan

ADDRESS, LONG_ID = "kim@mail.example", "123456789"


@pytest.fixture(scope="module")
def plans(new_landing):
    landing = new_landing()
    all_flags_enabled = dict.fromkeys(
        tracking.FULL_CAPTURE_FLAGS + tracking.WARNING_FLAGS, True
    )
    tags = [
        ("customer_email", ADDRESS),
        ("product_id", LONG_ID),
        ("product_id", LONG_ID[1:]),
        None,
    ]
    landing.add(
        "tracking_plans",
        make_plan(
            1,
            ["purchase", "purchase"],
            [("customer_type", '"guest"</script>')],
            **all_flags_enabled
        ),
        make_plan(2, ["Purchase", None, "open_cart"], tags, app_installed=True),
        make_plan(3),
    )
    return landing.folder


def test_issues_make_a_plan_unsafe_but_warnings_do_not(spark, plans):
    issues = [
        "Event is not in the allowlist: Purchase",
        "Event is not in the allowlist: ",
        "Custom tag is not in the allowlist: customer_email",
        "PII-like custom tag is prohibited: product_id",
        "Custom tag is not in the allowlist: ",
    ]
    warnings = [
        "app_installed",
        "js_enabled",
        "consent_mode_configured",
        "storefront_only",
    ]
    assert to_sorted_rows(
        privacy.tracking_plan_audit(spark, plans).drop("store_id")
    ) == [
        (1, "full", [], [], ["purchase", "purchase"], ["customer_type"], True),
        (
            2,
            "storefront_only",
            warnings[1:],
            issues,
            ["open_cart"],
            ["product_id"],
            False,
        ),
        (3, "storefront_only", warnings, [], [], [], True),
    ]


def test_pii_key_is_rejected_even_if_allowlisted(spark, plans):
    tags_df = tracking.audit_tags(
        read_table(spark, plans, "tracking_plans"), ["customer_email", "customer_type"]
    )
    verdicts = dict(to_sorted_rows(tags_df, "tag_key", "verdict"))
    assert (verdicts["customer_email"], verdicts["customer_type"]) == (
        "pii_key",
        "accepted",
    )


def test_writes_only_accepted_values_and_escapes_them(spark, plans, output_dir):
    privacy.tracking_plan_audit(spark, plans, output_dir)
    privacy.tracking_audit_documents(spark, plans, output_dir, tracker="send")
    output_bytes = b"".join(
        path.read_bytes() for path in Path(output_dir).rglob("*") if path.is_file()
    )
    assert LONG_ID[1:].encode() in output_bytes
    assert ADDRESS.encode() not in output_bytes and LONG_ID.encode() not in output_bytes
    assert Path(
        output_dir, "documents/store_id=1/tracking_snippet_1.js"
    ).read_text().splitlines()[1:] == [
        'send("event","purchase");',
        'send("event","purchase");',
        r'send("set","customer_type","\"guest\"\u003c/script>");',
    ]
    assert (
        "Safe to deploy: no"
        in Path(output_dir, "documents/store_id=1/tracking_audit_2.md").read_text()
    )
    assert (
        "not confirmed as installed"
        in Path(output_dir, "documents/store_id=1/tracking_audit_3.md").read_text()
    )
