"""Test fixed patterns against reference regexes, and learned formats on held-out keys. All credentials are fake."""

import hashlib
import math
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
from pyspark.sql.functions import col, when, xxhash64

from storelens.llm import queries, secret_scan
from storelens.llm.automata import CHARACTER_CLASSES, SYMBOLS, Automaton
from storelens.llm.secret_scan import (
    extract_labelled_credentials,
    learn_formats,
    scan_secrets,
)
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

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
FORMATS = {
    "prefixed": "demo_live_" + "a" * 24,
    "capitals": "DEMO" + "A" * 16,
    "grouped": "xyz-" + "0" * 11 + "-" + "a" * 20,
    "uuid": "ffffffff-ffff-4fff-8fff-ffffffffffff",
}


def make_fake_secret(template, rng):
    alphabets = {
        "a": ascii_letters + digits,
        "A": ascii_uppercase + "234567",
        "0": digits,
        "f": digits + "abcdef",
    }
    return "".join(rng.choice(alphabets.get(char, char)) for char in template)


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_log_likelihood(automaton, text):
    return automaton.log_likelihoods(
        np.array([*map(SYMBOLS.index, text)]), np.array([0]), np.array([len(text)])
    )[0]


def test_fixed_patterns_match_reference_on_fuzzed_text(spark):
    rng = random.Random(1)
    parts = [*" :='\"é\n", "Token", "to\u212aen=", "API_KEY=", "secret: "]
    parts += ["AKIA", "ABCD0123", "0123456789abcdef" * 2, "0f"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(5000)]
    actual = collect_by_id(scan_secrets(documents(spark, enumerate(texts)), []))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span.values()) for span in actual[doc_id]["spans"]
        ] == reference_spans(text), text


def test_automaton_merges_equivalent_states_and_preserves_key_length():
    rng = random.Random(2)
    automaton = Automaton.learn(
        [make_fake_secret(f"k{kind}_{'f' * 20}", rng) for kind in "prs" * 200]
    )
    # Expected states: start, "k", any second letter, the underscore, twenty hex digits and the dead state.
    assert len(automaton.bits) == 25
    key = make_fake_secret(f"kr_{'f' * 20}", rng)
    assert (
        compute_log_likelihood(automaton, key)
        > -85
        > compute_log_likelihood(automaton, key[:-1])
        > compute_log_likelihood(automaton, key + "0")
        == -np.inf
    )


def test_automaton_learns_loop_for_variable_length_keys():
    rng = random.Random(3)
    automaton = Automaton.learn(
        [
            make_fake_secret("id-" + "0" * int(rng.expovariate(0.1)), rng)
            for _ in range(1000)
        ]
    )
    assert (
        len(automaton.bits) < 8
        and compute_log_likelihood(automaton, "id-" + "7" * 300) > -np.inf
    )


def test_detects_held_out_keys_without_false_positives(spark):
    rng = random.Random(4)
    examples = [
        (label, make_fake_secret(template, rng))
        for label, template in FORMATS.items()
        for _ in range(400)
    ]
    edge_cases = [
        (None, None),
        (None, "short"),
        ("uuid", "spaces and é within it"),
        (None, "k" * 600_000),
    ]
    formats = learn_formats(
        spark.createDataFrame(examples + edge_cases, "label string, credential string"),
        max_per_label=300,
    )
    keys = [
        make_fake_secret(template, rng)
        for template in FORMATS.values()
        for _ in range(100)
    ]
    non_secrets = [
        make_fake_secret(template, rng)
        for template in ("a" * 34, "A" * 20, "0" * 16, "0000-00-00")
        for _ in range(100)
    ]
    non_secrets += [
        separator.join(random_words(4, seed))
        for separator in ("", "_", "-", "/")
        for seed in range(100)
    ]
    texts = [
        f"See {candidate}. Or https://example.org/{candidate}/x"
        for candidate in keys + non_secrets
    ]
    actual = collect_by_id(scan_secrets(documents(spark, enumerate(texts)), formats))
    redacted = [actual[doc_id]["redacted_text"] for doc_id in range(len(texts))]
    assert len(formats) == len(FORMATS)
    assert redacted[: len(keys)].count(
        "See [SECRET]. Or https://example.org/[SECRET]/x"
    ) >= 0.98 * len(keys)
    assert redacted[len(keys) :] == texts[len(keys) :]


def test_format_learned_from_assignments_detects_standalone_key_among_edge_cases(spark):
    rng = random.Random(5)
    long_text = random_sentence(60_000, "long") + " " + "x" * 100_000
    expected = {
        f'token = "{make_fake_secret(FORMATS["prefixed"], rng)}"': 'token = "[SECRET]"'
        for _ in range(40)
    }
    expected |= {text: text or "" for text in EDGE_CASE_TEXTS}
    expected[f"😀 {long_text} {make_fake_secret(FORMATS['prefixed'], rng)}"] = (
        f"😀 {long_text} [SECRET]"
    )
    rows = [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "found", "label", "Spans"
    )
    actual = as_dicts(
        scan_secrets(docs_df, learn_formats(extract_labelled_credentials(docs_df)))
    )
    assert len(actual) == len(rows)
    assert all(
        row["redacted_text"] == expected[row["text"]] and row["found"] == "given"
        for row in actual
    )


def test_detects_very_long_and_very_short_standalone_keys(spark):
    rng = random.Random(6)
    templates = {"signed": "demoJWT." + "a" * 1992, "pin": "PIN-0000"}
    examples = [
        (label, make_fake_secret(template, rng))
        for label, template in templates.items()
        for _ in range(300)
    ]
    formats = learn_formats(
        spark.createDataFrame(examples, "label string, credential string"), min_chars=8
    )
    texts = [
        f"Use {make_fake_secret(template, rng)} now"
        for template in [*templates.values(), "a" * 2000]
    ]
    actual = collect_by_id(
        scan_secrets(documents(spark, enumerate(texts)), formats, min_chars=8)
    )
    assert [actual[doc_id]["redacted_text"] for doc_id in range(3)] == [
        "Use [SECRET] now"
    ] * 2 + texts[2:]


def test_format_spans_match_reference_automaton_traversal(spark):
    rng = random.Random(7)
    formats = [
        Automaton.learn([make_fake_secret(template, rng) for _ in range(60)])
        for template in FORMATS.values()
    ]

    def reference_log_likelihood(automaton, candidate):
        state, bits = 0, 0.0
        for symbol in [*map(SYMBOLS.index, candidate), 0]:
            state, bits = (
                automaton.successors[state, symbol],
                bits + automaton.bits[state, symbol],
            )
        return bits

    def is_likely_secret(candidate):
        alphabet_size = sum(
            len(char_class)
            for char_class in CHARACTER_CLASSES
            if set(char_class) & set(candidate)
        )
        n = len(candidate)
        baseline_bits = math.log2(12 / (n * (n + 1))) - n * math.log2(alphabet_size)
        return (
            max(reference_log_likelihood(automaton, candidate) for automaton in formats)
            - baseline_bits
            >= 16
        )

    parts = [
        *FORMATS.values(),
        *(template[:-1] for template in FORMATS.values()),
        *"   ./_é",
        "a" * 20,
    ]
    texts = [
        make_fake_secret("".join(rng.choices(parts, k=8)), rng) for _ in range(500)
    ]
    actual = collect_by_id(scan_secrets(documents(spark, enumerate(texts)), formats))
    span_count = 0
    for doc_id, text in enumerate(texts):
        matches = (
            match
            for pattern in ("[A-Za-z0-9+/_.-]+", "[A-Za-z0-9+_-]+")
            for match in re.finditer(pattern, text)
        )
        candidate_spans = {
            (match.start(), match.end() - match[0].endswith(".")) for match in matches
        }
        expected = sorted(
            (start, end)
            for start, end in candidate_spans
            if end - start >= 12 and is_likely_secret(text[start:end])
        )
        assert [
            (span["start"], span["end"])
            for span in actual[doc_id]["spans"]
            if span["kind"] == "format"
        ] == expected
        span_count += len(expected)
    assert span_count > 100


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        learn_formats(extract_labelled_credentials(docs_df)) == []
        and scan_secrets(docs_df, []).count() == 0
    )


def test_sample_corpus_matches_reference(spark, sample_tables):
    actual = collect_by_id(queries.secret_spans(spark, sample_tables))
    for doc_id, text in load_sample_texts(sample_tables).items():
        row, expected_spans = actual[doc_id], ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(text)
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            expected_spans.count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert re.sub(r",format:\d+:\d+", "", row["spans"]) == expected_spans
        assert row["spans"].count("format") >= row["n_hex"]


def test_sampling_keeps_smallest_hashes_for_large_small_and_null_labels(spark):
    label = when(col("id") >= 300, "large").when(col("id") < 3, "small")
    examples_df = spark.range(5000).select(
        label.alias("label"), col("id").cast("string").alias("value")
    )
    sorted_rows = examples_df.orderBy(xxhash64("value")).collect()
    for max_examples, per_label_limit in ((1000, 20), (13, 5)):
        values_per_label = (
            [row.value for row in sorted_rows if row.label == name]
            for name in ("large", "small", None)
        )
        expected = sorted(
            value for values in values_per_label for value in values[:per_label_limit]
        )
        assert (
            sorted(secret_scan._sample_by_hash(examples_df, 20, max_examples)["value"])
            == expected
        )
