"""Tests for license matching, using handwritten cases and comparing LSH recall with an exhaustive search."""

import random
import re

import pytest

from storelens.llm import licenses, queries
from storelens.llm.licenses import choose_banding, scan_licenses, standard_templates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_dicts,
    collect_by_id,
    documents,
    random_sentence,
    load_sample_texts,
    with_conflicting_columns,
    random_words,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("size, jaccard", [(1, 1), (4, 3 / 5), (16, 12 / 20)])
def test_banding_bounds_false_negative_rate(size, jaccard):
    assert (1 - jaccard**licenses.ROWS_PER_BAND) ** choose_banding(
        size, 0.8, 0.001
    ).bands <= 0.001


def test_each_notice_matches_only_its_own_license_at_every_offset(spark):
    notices = [
        (name, notice)
        for name, variants in standard_templates().items()
        for notice in variants
    ]
    cases = [
        (name, notice.upper().replace("\n", "\n * "), offset)
        for name, notice in notices
        for offset in range(9)
    ]
    texts = [
        " ".join([*random_words(offset, 1), notice, *random_words(offset % 3, 2)])
        for _, notice, offset in cases
    ]
    results = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), standard_templates())
    )
    for doc_id, (name, _, offset) in enumerate(cases):
        assert results[doc_id]["licenses"] == [name], texts[doc_id]
        assert [
            (match["first_word"], match["containment"])
            for match in results[doc_id]["matches"]
        ] == [(offset, 1.0)]


def test_notice_superseded_at_one_position_still_matches_at_another(spark):
    templates = standard_templates()
    bsd_2, bsd_3 = (
        max(templates[f"BSD-{clauses}-Clause"], key=len) for clauses in (2, 3)
    )
    prefix = f"{bsd_3} {random_sentence(300, 'between')}"
    [row] = as_dicts(
        scan_licenses(documents(spark, [(1, f"{prefix} {bsd_2}")]), templates)
    )
    positions = [(match["license"], match["first_word"]) for match in row["matches"]]
    assert positions == [
        ("BSD-2-Clause", len(re.findall(r"[^\W_]+", prefix))),
        ("BSD-3-Clause", 0),
    ]


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng = random.Random(4)
    notice = standard_templates()["MIT"][-1]
    texts = []
    for doc_id in range(200):
        edited = notice.split()
        for _ in range(rng.randint(1, 10)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = random_words(
                rng.randint(0, 2), rng.random()
            )
        texts.append(
            " ".join([random_sentence(doc_id, 1), *edited, random_sentence(30, 2)])
        )
    results = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), {"MIT": [notice]})
    )
    containments = [
        len(shingles(text) & shingles(notice)) / len(shingles(notice)) for text in texts
    ]
    assert 30 < sum(score >= 0.8 for score in containments) < 190
    for doc_id, score in enumerate(containments):
        assert [match["containment"] for match in results[doc_id]["matches"]] == [
            score
        ] * (score >= 0.8)


def test_matches_across_many_edited_templates_agree_with_brute_force(spark):
    rng, texts = random.Random(9), []
    templates = {
        f"license {size:03}": [random_sentence(size, size)]
        for size in range(30, 270, 20)
    }
    for doc_id in range(100):
        parts = []
        for name in rng.sample(sorted(templates), 3):
            edited = templates[name][0].split()
            for position in rng.sample(
                range(len(edited)), rng.randint(0, len(edited) // 8)
            ):
                edited[position] = f"edit{position}"
            parts += [random_sentence(rng.randint(20, 60), (doc_id, name)), *edited]
        texts.append(" ".join(parts))
    results = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), templates)
    )
    template_shingles = {
        name: shingles(notice) for name, (notice,) in templates.items()
    }
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        containments = [
            (name, len(doc_shingles & template) / len(template))
            for name, template in template_shingles.items()
        ]
        matches = [
            (match["license"], match["containment"])
            for match in results[doc_id]["matches"]
        ]
        assert matches == [
            (name, score) for name, score in containments if score >= 0.8
        ]
    assert 100 < sum(len(row["matches"]) for row in results.values()) < 280


def test_edge_case_rows_with_templates_in_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(licenses, "BLOCK_CHARS", 40)
    templates = {
        "MIT": ["Released under the MIT License."],
        "closed": ["All rights reserved."],
    }
    both_notices = f"All rights reserved. {random_sentence(60_000, 'long')} Released under the\nMIT license"
    expected = {
        both_notices: ["MIT", "closed"],
        "all RIGHTS reserved " * 2000: ["closed"],
    } | {text: [] for text in EDGE_CASE_TEXTS}
    rows = [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    results = as_dicts(
        scan_licenses(
            with_conflicting_columns(
                documents(spark, rows), "key", "found", "Licenses"
            ),
            templates,
        )
    )
    assert len(results) == len(rows)
    assert all(
        row["licenses"] == expected[row["text"]] and row["found"] == "given"
        for row in results
    )


def test_first_word_points_to_notice_start_when_opening_is_edited(spark):
    notice = standard_templates()["MIT"][-1]
    edited = [*random_words(108, 1), *re.findall(r"[^\W_]+", notice)[8:]]
    docs = documents(spark, [(1, " ".join(edited)), (2, " ".join(edited[105:]))])
    results = collect_by_id(scan_licenses(docs, {"MIT": [notice]}))
    assert [
        [match["first_word"] for match in results[doc_id]["matches"]]
        for doc_id in (1, 2)
    ] == [[100], [0]]


@pytest.mark.parametrize("notice", ["Two words", ""])
def test_rejects_notice_shorter_than_one_shingle(spark, notice):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), {"short": [notice]})


def test_empty_input_and_empty_templates(spark):
    assert scan_licenses(documents(spark, []), standard_templates()).count() == 0
    assert (
        collect_by_id(
            scan_licenses(documents(spark, [(1, "All rights reserved.")]), {})
        )[1]["licenses"]
        == []
    )


def test_license_notices_on_sample_corpus(spark, sample_tables):
    results = collect_by_id(queries.license_notices(spark, sample_tables))
    for doc_id, text in load_sample_texts(sample_tables).items():
        expected = [
            name
            for name, notices in standard_templates().items()
            if any(map(text.__contains__, notices))
        ]
        assert results[doc_id]["licenses"] == expected
