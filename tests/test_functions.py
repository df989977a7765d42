"""Tests for column functions, using fixed cases and random inputs checked against Python reference implementations."""

import json
import random
import re
from datetime import date
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from storelens.functions import dates, text
from storelens.functions.documents import parse_json_lenient, parse_document
from storelens.functions.numbers import readable_number
from tests.landing import make_timestamp


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key in a dict to its value."""

    def assert_mapping(column_fn, expected: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        actual = (
            input_df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(expected, actual)) == expected

    return assert_mapping


def random_strings(tokens: list[str], count: int, max_tokens: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


def test_canonical_url_keeps_only_normalized_origin_and_path(check):
    expected = {
        "HTTPS://Shop.Example/products/door/?utm=1#reviews": "https://shop.example/products/door",
        "https://A.example": "https://a.example/",
        "https://a.example?next=/b/": "https://a.example/",
        "https://www.a.example:8443/P;v=1": "https://www.a.example:8443/P",
        "https://a.example/x;v=1/y//": "https://a.example/x;v=1/y",
        "\t https://a.example/Caf%C3%A9/É b|c \n": "https://a.example/Caf%C3%A9/É b|c",
        "/Only/Path/#a?b": "/Only/Path",
        " ": "/",
        "": "",
        None: "",
    }
    check(text.canonical_url, expected)


def test_canonical_url_matches_urlparse(check):
    def canonicalize(url: str) -> str:
        parts = urlparse(url.strip())
        return f"{parts.scheme}://{parts.netloc.lower()}{parts.path.rstrip('/') or '/'}"

    urls = [
        f"HTTP://A.example{suffix}"
        for suffix in random_strings(list("//;?#: Aé%"), 2000, 9)
    ]
    check(text.canonical_url, {url: canonicalize(url) for url in urls})


def test_device_labels_map_to_four_classes(check):
    known_devices = {
        "PC": "desktop",
        "ChromeMobile": "mobile",
        " Mobile Safari\t": "mobile",
        "TABLET": "tablet",
    }
    check(
        text.device_class,
        known_devices | dict.fromkeys(["mobile  safari", "TV", "", None], "other"),
    )


def test_only_decimal_strings_parse_as_numbers(check):
    valid = {"20": 20.0, " -1.5 ": -1.5, "+.5": 0.5, "3.": 3.0, "1E3": 1000.0}
    check(
        readable_number,
        valid | dict.fromkeys(["", "n/a", "1,204", "NaN", "inf", "1d", "0x10", None]),
    )


def test_report_date_accepts_two_formats(check):
    valid = dict.fromkeys(["20260712", "2026-07-12"], date(2026, 7, 12))
    invalid = [
        "20260230",
        "2026-7-12",
        " 2026-07-12",
        "2026-07-12\n",
        "2026-07-12T00:00:00Z",
        "(other)",
        "",
        None,
    ]
    check(dates.report_date, valid | dict.fromkeys(invalid))


def test_iso_instant_requires_utc_offset(check):
    valid = [
        "2026-07-12T01:15:00Z",
        "2026-07-12T03:15:00.000+02:00",
        "2026-07-11T18:15-07:00",
    ]
    invalid = [
        "2026-07-12T01:15:00",
        "2026-07-12",
        "2026-02-30T01:15:00Z",
        "2026-07-12T25:00:00Z",
        "now",
        None,
    ]
    check(
        dates.iso_instant,
        dict.fromkeys(valid, make_timestamp(valid[0])) | dict.fromkeys(invalid),
    )


def test_local_date_handles_daylight_saving_time(check):
    expected = {
        "2026-01-12T07:30:00Z": date(2026, 1, 11),
        "2026-07-12T07:30:00Z": date(2026, 7, 12),
    }
    check(
        lambda value: dates.local_date(
            dates.iso_instant(value), lit("America/Los_Angeles")
        ),
        expected,
    )


def json_type(payload: str) -> type | None:
    try:
        return type(json.loads(payload, parse_constant=int))
    except ValueError:
        return None


def make_malformed_json() -> list[str]:
    """Return synthetic JSON strings, most of them deliberately malformed."""
    payloads = [
        '{"a":1}{"a":2}',
        "[1] junk",
        "1,2",
        "1],[2",
        "{'a':1}",
        "[1,]",
        " ",
        "null",
        ' {"a": [1]} ',
    ]
    payloads += [
        '[],"a":[]',
        '[]},"a":{"a":[]',
        "[]}}",
        "[{'a':1}]",
        '[{"a":NaN}]',
        '[{"a":01}]',
        '""',
        "[{}]/**/",
    ]
    payloads += [
        '[{"a":"\t"}]',
        r'[{"a":"\q"}]',
        '[{"a":[1}]]',
        '[{"a":tru}]',
        '[{"a":1.}]',
        "\ufeff[]",
    ]
    return payloads + random_strings(
        ["[", "]", "{", "}", ",", '"a":', "1", '"x"', " "], 3000, 6
    )


def test_parse_document_requires_entire_input_to_be_valid_json(check):
    expected = {
        payload: json_type(payload) is not None for payload in make_malformed_json()
    }
    check(lambda value: parse_document(value).isNotNull(), expected)


@pytest.mark.parametrize(
    ("schema", "kind"), [("array<struct<>>", list), ("struct<a: int>", dict)]
)
def test_lenient_parser_requires_valid_json_of_declared_type(check, schema, kind):
    expected = {
        payload: json_type(payload) is kind for payload in make_malformed_json()
    }
    check(lambda value: parse_json_lenient(value, schema).isNotNull(), expected)


def test_lenient_parser_nulls_only_values_with_mismatched_types(check):
    expected = {
        '[{"a":1},{"a":2}]': [1, 2],
        '[{"a":1},7,"x",null,{"a":[]},{"a":2}]': [1, None, None, None, None, 2],
    }
    check(
        lambda value: parse_json_lenient(value, "array<struct<a: int>>")["a"], expected
    )


@pytest.mark.parametrize(
    ("function", "pattern"),
    [
        (text.looks_like_email, text.EMAIL_PATTERN),
        (text.looks_like_phone, text.PHONE_PATTERN),
    ],
)
def test_pii_detection_matches_python_regex_search(check, function, pattern):
    # Random strings, some of which happen to look like email addresses or phone numbers.
    samples = random_strings([*"a@.@ 1234٣()-+", "　"], 3000, 16)
    check(function, {value: bool(re.search(pattern, value)) for value in samples})


def test_pii_is_detected_at_end_of_long_string(check):
    padding = "a" * 500_000
    # Fake email address for testing.
    check(
        text.looks_like_email,
        {f"{padding} kim@mail.example": True, f"@{padding}": False},
    )
