"""Tests for line rules, word metrics and document filtering against handwritten cases, Python/SQL references and labels."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from storelens import statements
from storelens.llm import queries
from storelens.llm.quality import QualityRules, clean_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_dicts,
    collect_by_id,
    documents,
    get_physical_plan,
    random_sentence,
    with_conflicting_columns,
)

LINES = [
    ("Home | Shop | About us", "navigation"),
    ("» Skip to content", "navigation"),
    (random_sentence(12, 1), None),
    ("", None),
    ("BUY!! NOW!! CHEAP!!", "punctuation"),
    ("A heading without an end", "punctuation"),
    ("They said: “It ends in a quote.” ", None),
    (f"{random_sentence(30, 2)} It is cut off in the mid", None),
    ("This site uses cookies.", "boilerplate"),
    (f"Our privacy policy is a | topic here. {random_sentence(30, 3)}", None),
    (random_sentence(12, 1), "boilerplate"),
    ("Yes.", None),
    ("Yes.", None),
]


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def reference_line_rule(line, previous_lines, rules):
    is_short = len(line) < rules.paragraph_chars
    normalised = re.sub("(?<=[.!?。])[”)]+", "", line)
    n_separators, n_punctuation_runs = len(re.findall("[|•]| > ", line)), len(
        re.findall("[!?#>]{2,}", line)
    )
    if not line.strip():
        return None
    if n_separators * rules.chars_per_mark >= len(line):
        return "navigation"
    if is_short and line.lower().strip(" .!?。”)|•>#") in rules.menu_labels:
        return "navigation"
    ends_sentence = normalised.rstrip()[-1] in ".!?。" or (
        not is_short and any(f"{mark} " in normalised for mark in ".!?。")
    )
    if n_punctuation_runs * rules.chars_per_mark >= len(line) or not ends_sentence:
        return "punctuation"
    if is_short and any(phrase in line.lower() for phrase in rules.boilerplate_phrases):
        return "boilerplate"
    return (
        "boilerplate"
        if line in previous_lines and len(line) >= rules.min_repeated_chars
        else None
    )


def test_line_rules_match_reference_on_random_lines(spark):
    rules = QualityRules(
        12,
        40,
        10,
        boilerplate_phrases=["cookie policy"],
        menu_labels=["home"],
        min_words=1,
    )
    parts = ["some words", "other text here", "Home", "Cookie Policy", "a"] * 2 + [
        "|",
        "•",
        ">",
        "##",
        "x.",
        "y?)",
    ]
    rng = random.Random(7)
    endings = [".", ".", "!", "。", ".” ", "", "!!"]
    line_pool = [
        " ".join(rng.choices(parts, k=rng.randrange(9))) + rng.choice(endings)
        for _ in range(600)
    ]
    doc_lines = [
        rng.choices(rng.sample(line_pool, 8), k=rng.randint(1, 12)) for _ in range(300)
    ]
    results = collect_by_id(
        clean_lines(documents(spark, enumerate(map("\n".join, doc_lines))), rules)
    )
    rule_counts = Counter()
    for doc_id, lines in enumerate(doc_lines):
        failed_rules = [
            reference_line_rule(line, lines[:line_no], rules)
            for line_no, line in enumerate(lines)
        ]
        valid_lines = [line for line, rule in zip(lines, failed_rules) if not rule]
        row = results[doc_id]
        assert row["removed_lines"] == [
            {"line_no": line_no, "rule": rule}
            for line_no, rule in enumerate(failed_rules)
            if rule
        ], lines
        assert row["clean_text"] == "\n".join(valid_lines)
        assert row["lost_share"] == (
            len("".join(lines)) - len("".join(valid_lines))
        ) / max(1, len("".join(lines)))
        rule_counts.update(failed_rules)
    assert len(rule_counts) == 4 and min(rule_counts.values()) > 50


def test_removed_lines_report_expected_rule(spark):
    row = collect_by_id(
        clean_lines(documents(spark, [(1, "\n".join(line for line, _ in LINES))]))
    )[1]
    assert row["removed_lines"] == [
        {"line_no": line_no, "rule": rule}
        for line_no, (_, rule) in enumerate(LINES)
        if rule
    ]
    assert row["clean_text"] == "\n".join(line for line, rule in LINES if not rule)
    assert row["kept"]


def test_rejects_document_when_more_than_half_its_text_is_removed(spark):
    valid_line = random_sentence(60, "good")
    rows = collect_by_id(
        clean_lines(
            documents(
                spark,
                [
                    (extra, f"{valid_line}\n{'x' * (len(valid_line) + extra)}")
                    for extra in (0, 1)
                ],
            )
        )
    )
    assert (rows[0]["lost_share"], rows[0]["kept"]) == (0.5, True)
    assert (rows[1]["base_failed"], rows[1]["kept"]) == (False, False)


def test_rules_are_configurable(spark):
    rules = QualityRules(boilerplate_phrases=(), min_words=3)
    assert collect_by_id(
        clean_lines(documents(spark, [(1, "All rights reserved.")]), rules)
    )[1]["kept"]


def test_metrics_match_reference_for_edge_case_long_and_repetitive_texts(spark):
    repeated_phrase = " ".join(f"w{i}" for i in range(15))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c\na b c\n \n \n<#>",
        "ab c d a bc d",
        random_sentence(49, 1),
        random_sentence(50, 1),
    ]
    texts += [
        f"{repeated_phrase} {random_sentence(size, 2)} {repeated_phrase}"
        for size in (29, 30)
    ]
    texts += [
        "\n".join(random_sentence(3, i % 9000) for i in range(20_000)),
        "!" * 200_000,
        "." + " " * 200_000 + "x",
    ]
    results = collect_by_id(clean_lines(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        expected = reference_metrics(text or "")
        assert {name: results[doc_id][name] for name in expected} == expected, doc_id
        assert not (expected["base_failed"] and results[doc_id]["kept"])


def test_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, random_sentence(60, 1))] * 2), "words", "lines", "Kept"
    )
    rows = as_dicts(clean_lines(docs).where("kept"))
    assert [(row["doc_id"], row["words"], row["odd.name"]) for row in rows] == [
        (None, "given", "given")
    ] * 2
    assert clean_lines(documents(spark, [])).count() == 0


def test_clean_lines_uses_no_python_udf_or_shuffle(spark, sample_tables):
    plan = get_physical_plan(
        clean_lines(spark.read.parquet(f"{sample_tables}/documents.parquet")).where(
            "kept"
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_document_quality_on_sample_corpus(spark, sample_tables):
    actual = queries.document_quality(spark, sample_tables).toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            statements.build_statement("word_measures")
        ).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)

    labelled = actual.join(
        pq.read_table(f"{sample_tables}/labels.parquet"), "doc_id"
    ).to_pandas()
    pass_rates = labelled[labelled.n_words >= 50].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
