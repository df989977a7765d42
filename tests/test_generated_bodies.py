"""Tests comparing behavior parsing with a Python reference implementation on random synthetic response bodies.

About half of the bodies are deliberately malformed to exercise both the typed and the lenient parser.
"""

import json
import random

import pytest

from storelens.packs import DIMENSIONS, MEASURES, PACKS
from storelens.plans.ingestion import behavior
from storelens.plans.monitoring.responses import schema_drift
from tests.comparing import to_sorted_rows
from tests.landing import make_response, run

NON_OBJECT_VALUES = [None, 7, True, "", '{"Url": "/text"}', [], [{"Url": "/nested"}]]
NON_LIST_VALUES = [None, 7, "", "[]", {}]
PAGES = {
    None: "",
    "": "",
    "/a": "/a",
    "/a/?x=1": "/a",
    " /é#top": "/é",
    "HTTP://H/B;v": "http://h/B",
}
DEVICES = {
    None: "other",
    "": "other",
    "PC": "desktop",
    "\tdesktop ": "desktop",
    "Tablet": "tablet",
}
NUMBERS = {
    None: None,
    "": None,
    "n/a": None,
    "1,204": None,
    False: None,
    3: 3,
    -2.5: -2.5,
    " 1e2 ": 100,
    1e-7: 1e-7,
}
FIELDS = sorted({measure.field for measure in MEASURES})
DIMENSION_VALUES = {"URL": list(PAGES), "Device": list(DEVICES)}


def random_body(rng: random.Random, corruption_rate: float) -> list:
    def maybe_corrupt(value, invalid_values):
        return rng.choice(invalid_values) if rng.random() < corruption_rate else value

    def sample_fields(fields: dict, fraction: float) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < fraction}

    def generate_element() -> dict:
        dimensions = {
            key: rng.choice(DIMENSION_VALUES.get(d.name, [None, "x"]))
            for d in DIMENSIONS
            for key in d.keys
        }
        return sample_fields(dimensions, 0.3) | sample_fields(
            {name: rng.choice(list(NUMBERS)) for name in FIELDS}, 0.8
        )

    def generate_block() -> dict:
        name = rng.choice(
            ["Traffic", "Traffic", "DeadClickCount", "ScrollDepth", "New", None]
        )
        items = [
            maybe_corrupt(generate_element(), NON_OBJECT_VALUES)
            for _ in range(rng.randint(0, 8))
        ]
        return sample_fields(
            {"metricName": name, "information": maybe_corrupt(items, NON_LIST_VALUES)},
            1 - corruption_rate,
        )

    return [
        maybe_corrupt(generate_block(), NON_OBJECT_VALUES)
        for _ in range(rng.randint(0, 5))
    ]


def reference_blocks(body: list) -> list[tuple[int, str, list]]:
    blocks = [
        (index, block) for index, block in enumerate(body) if isinstance(block, dict)
    ]
    entries = [
        (index, block.get("metricName") or "unknown", block.get("information"))
        for index, block in blocks
    ]
    return [
        (index, name, items or [])
        for index, name, items in entries
        if isinstance(items, list | None)
    ]


def reference_elements(body: list) -> list[tuple[int, int, str, dict]]:
    entries = [
        (index, row, name, item)
        for index, name, items in reference_blocks(body)
        for row, item in enumerate(items)
    ]
    return [entry for entry in entries if isinstance(entry[-1], dict)]


def reference_dimensions(element: dict) -> list[str | None]:
    return [
        next((element[key] for key in dimension.keys if key in element), None)
        for dimension in DIMENSIONS
    ]


def missing_dimensions(pack: str, body: list) -> list[str]:
    keys = {key for *_, element in reference_elements(body) for key in element}
    return [
        name
        for name in PACKS[pack]
        if not any(d.name == name and keys & set(d.keys) for d in DIMENSIONS)
    ]


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(11)
    return [
        (n, rng.choice(list(PACKS)), random_body(rng, rng.choice([0, 0.15])))
        for n in range(800)
    ]


@pytest.fixture(scope="module")
def folder(new_landing, bodies):
    landing = new_landing()
    landing.add(
        "behavior_responses",
        *[make_response(n, n, run(12), body, pack) for n, pack, body in bodies],
    )
    return landing.folder


def test_each_element_is_flattened_to_one_metric_row(spark, folder, bodies):
    columns = [
        "response_id",
        "block_index",
        "row_index",
        "metric_name",
        *(d.column for d in DIMENSIONS),
    ]
    actual = to_sorted_rows(
        behavior.behavior_metric_rows(spark, folder),
        *columns,
        "numeric_values",
        "raw_json",
    )
    expected = []
    for n, _, body in bodies:
        for *element_key, element in reference_elements(body):
            numbers = [NUMBERS[element.get(name)] for name in FIELDS]
            expected.append(
                (
                    n,
                    *element_key,
                    *reference_dimensions(element),
                    [x for x in numbers if x is not None],
                    element,
                )
            )
    assert [(*row, json.loads(raw_json)) for *row, raw_json in actual] == expected


def test_metric_sizes_and_schema_drift_match_reference(spark, folder, bodies):
    manifests_df = behavior.snapshot_manifest(spark, folder)
    actual = to_sorted_rows(
        manifests_df, "response_id", "metric_names", "metric_sizes", "schema_mismatch"
    )
    assert [
        (n, dict(zip(names, sizes)), schema_mismatch)
        for n, names, sizes, schema_mismatch in actual
    ] == [
        (
            n,
            {name: len(items) for _, name, items in reference_blocks(body)},
            bool(missing_dimensions(pack, body)),
        )
        for n, pack, body in bodies
    ]
    drift_rows = to_sorted_rows(
        schema_drift(spark, folder), "response_id", "missing_dimensions"
    )
    assert drift_rows == [
        (n, missing_dimensions(pack, body)) for n, pack, body in bodies
    ]


def test_facts_keep_first_url_and_last_valid_measures_per_dimension_key(
    spark, folder, bodies
):
    expected = {}
    for n, pack, body in bodies:
        for *_, name, element in (
            [] if missing_dimensions(pack, body) else reference_elements(body)
        ):
            url, device, *other_dims, _, _ = reference_dimensions(element)
            fact = expected.setdefault(
                (n, PAGES[url], DEVICES[device], *other_dims),
                [url, *[None] * len(MEASURES)],
            )
            for position, measure in enumerate(MEASURES, start=1):
                if (
                    measure.metric == name
                    and (value := NUMBERS[element.get(measure.field)]) is not None
                ):
                    fact[position] = value
    actual = to_sorted_rows(
        behavior.behavior_facts(spark, folder).drop("snapshot_id", "query_pack")
    )
    assert (
        len(actual) == len(expected)
        and {row[:8]: list(row[8:]) for row in actual} == expected
    )
