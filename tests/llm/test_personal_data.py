"""Tests for PII detection against reference regexes and quasi-identifier masking. All names and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from storelens.llm import personal_data, queries
from storelens.llm.personal_data import find_entity_spans, sanitise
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


def passes_luhn(digits):
    doubled = [int("0246813579"[int(digit)]) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate, _: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate, _: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_entity_spans_match_reference_patterns_on_fuzzed_text():
    rng, seen_kinds = random.Random(1), set()
    parts = [
        *"@..+- _é(",
        "a.b",
        "x@y.z",
        "0",
        "7",
        "256",
        "0012",
        "1.2",
        ".3",
        "4111 1111 ",
        "1111-1111",
        "+1 555 01",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert [span[:3] for span in find_entity_spans(text)] == (
            expected := reference_spans(text)
        ), text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_long_runs_take_linear_time():
    assert (
        find_entity_spans(
            "a" * 300_000 + " @x.y " + "1" * 300_000 + ".1.1.1 " + "1" * 300_000
        )
        == []
    )


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    padding = " and so on" * 10
    texts = [
        f"Ask Kowalczyk in Zwettl about the harbour, jan@example.org{padding}, says KOWALCZYK of Faraway.",
        "The harbour of Zwettl: mail JAN@example.org to reach Kowalczyk. Onlyonce.",
        "The harbour has its own line, +1 555 010 0199.",
        *(
            f"The harbour, says Kowalski. {random_sentence(10, seed)}"
            for seed in range(40)
        ),
    ]
    results = collect_by_id(sanitise(documents(spark, enumerate(texts))))
    assert [results[doc_id]["sanitised_text"] for doc_id in range(len(texts))] == [
        f"Ask Kow* in [TERM] about the harbour, [EMAIL]{padding}, says KOW* [TERM] Faraway.",
        "The harbour [TERM] [TERM]: mail [EMAIL] to reach Kow*. Onlyonce.",
        "The harbour has its own line, [PHONE].",
        *texts[3:],
    ]
    spans = [tuple(span.values()) for span in results[1]["spans"]]
    assert spans == [
        ("email", 28, 43),
        ("term", 12, 14),
        ("term", 15, 21),
        ("term", 53, 62),
    ]


def test_redacts_quasi_identifier_far_from_entity(spark):
    body = " and so on" * 50
    texts = [f"Zwettl{body} jan@example.org"] * 2 + [body] * 30
    assert (
        collect_by_id(sanitise(documents(spark, enumerate(texts))))[0]["sanitised_text"]
        == f"[TERM]{body} [EMAIL]"
    )


@pytest.mark.parametrize("size", [1_000, 100_000])
def test_ignores_single_cooccurrence_at_any_corpus_size(spark, size):
    pii_texts = [
        "Ask about photosynthesis: jan@example.org",
        "Ask Kowalczyk: 192.0.2.1",
        "Kowalczyk has 192.0.2.1",
    ]
    docs = documents(spark, enumerate(pii_texts + ["Ask about it"] * size))
    results = collect_by_id(sanitise(docs).filter("doc_id < 3"))
    assert [results[doc_id]["sanitised_text"] for doc_id in range(3)] == [
        "Ask about photosynthesis: [EMAIL]",
        "Ask [TERM]: [IP]",
        "[TERM] has [IP]",
    ]


def test_max_disclosure_is_a_fraction_of_entity_information_content(spark):
    # The IP is in 2 of 32 documents (4 bits) and in half of the other "Zwettl" documents, so the term discloses 3 bits.
    texts = ["Zwettl 192.0.2.1"] * 2 + ["Zwettl"] + ["nothing"] * 29
    docs = documents(spark, enumerate(texts))
    results = [
        collect_by_id(sanitise(docs, max_disclosure=threshold))[0]["sanitised_text"]
        for threshold in (0.74, 0.76)
    ]
    assert results == ["[TERM] [IP]", "Zwettl [IP]"]


def test_quasi_identifiers_match_reference_mutual_information(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "PAIRS_PER_PART", 4)
    rng = random.Random(2)
    vocabulary = random_words(500, "vocabulary")
    doc_terms = [rng.choices(vocabulary, k=rng.randint(1, 8)) for _ in range(400)]
    doc_entities = [rng.sample(range(40), rng.randrange(3)) for _ in doc_terms]
    for terms, entities in zip(doc_terms, doc_entities):
        terms += [f"name{entity}" for entity in entities if rng.random() < 0.4]
    texts = [
        " ".join([*terms, *(f"192.0.2.{entity}," for entity in entities)])
        for terms, entities in zip(doc_terms, doc_entities)
    ]

    def is_quasi_identifier(term, entity):
        cooccurs = [
            entity in entities
            for terms, entities in zip(doc_terms, doc_entities)
            if term in terms
        ]
        information = math.log(
            len(texts) / sum(entity in entities for entities in doc_entities)
        )
        return (
            sum(cooccurs) > 1
            and information + math.log((sum(cooccurs) - 1) / (len(cooccurs) - 1))
            > 0.7 * information
        )

    results, all_masked = (
        collect_by_id(sanitise(documents(spark, enumerate(texts)), max_disclosure=0.7)),
        [],
    )
    for doc_id, text in enumerate(texts):
        all_masked += (
            terms := [
                text[span["start"] : span["end"]]
                for span in results[doc_id]["spans"][len(doc_entities[doc_id]) :]
            ]
        )
        assert terms == [
            term
            for term in doc_terms[doc_id]
            if any(is_quasi_identifier(term, entity) for entity in doc_entities[doc_id])
        ]
    assert 50 < sum(term.startswith("name") for term in all_masked) < len(all_masked)


def test_entities_in_duplicated_directory_form_one_equivalence_class(spark):
    # Pairing every entity with every term would produce 800 million pairs.
    directory = "\n".join(
        f"Member{member_id}: m{member_id}@example.org" for member_id in range(20_000)
    )
    results = collect_by_id(
        sanitise(
            documents(spark, enumerate([directory] * 2 + ["Member", "Members"] * 15))
        )
    )
    assert results[0]["sanitised_text"] == "\n".join(["Member*: [EMAIL]"] * 20_000)


def test_sanitises_edge_case_long_and_duplicate_rows(spark):
    long_text = "so on " * 100_000
    expected = {text: text or "" for text in [*EDGE_CASE_TEXTS, "so on"]}
    expected |= {
        f"😀{long_text}4111 1111 1111 1111": f"😀{long_text}[CARD]",
        "Zwettl 192.0.2.1@example.org": "[TERM] [EMAIL]",
    }
    rows = [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    results = as_dicts(
        sanitise(
            with_conflicting_columns(documents(spark, rows), "key", "term", "Spans")
        )
    )
    assert len(results) == len(rows)
    assert all(
        row["sanitised_text"] == expected[row["text"]] and row["term"] == "given"
        for row in results
    )


def test_empty_input_and_entity_present_in_every_row(spark):
    assert sanitise(documents(spark, [])).count() == 0
    results = as_dicts(sanitise(documents(spark, enumerate(["Zwettl 192.0.2.1"] * 2))))
    assert [row["sanitised_text"] for row in results] == ["Zwettl [IP]"] * 2


def test_personal_data_spans_on_sample_corpus(spark, sample_tables):
    results = collect_by_id(queries.personal_data_spans(spark, sample_tables))
    for doc_id, text in load_sample_texts(sample_tables).items():
        row, expected_spans = results[doc_id], ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(text)
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            expected_spans.count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row["spans"].partition(",term")[0] == expected_spans
    assert any("term" in row["spans"] for row in results.values())
