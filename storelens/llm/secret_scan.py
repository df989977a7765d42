"""Detect secrets using fixed regex patterns and formats learned from labelled credentials.

The patterns rely on context, such as a preceding key name. Automata trained on those matches also detect secrets of
the same format without that context. The automata are small enough to broadcast, so the scan is a single pass with
no shuffle.
"""

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    length,
    regexp_extract,
    struct,
    xxhash64,
)

from storelens.functions.columns import evaluate_once
from storelens.joins import join_group_totals
from storelens.llm.arrays import lengths_to_offsets, concat_ranges
from storelens.llm.automata import CHARACTER_CLASSES, SYMBOLS, Automaton
from storelens.llm.frames import (
    restore_source_columns,
    prepare_session,
    stash_source_columns,
    valid_utf8_text,
)
from storelens.llm.spans import FINDINGS_TYPE, Span, to_findings_array
from storelens.llm.words import TokenizedTexts, iter_text_batches
from storelens.session import cut_lineage, releasing_checkpoints

# Maps each kind to (regex, minimum secret length). The capture group is the secret itself.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
MASK = "[SECRET]"
MIN_CANDIDATE_CHARS = 12

_CLASS_BITS = np.array(
    [
        0,
        *[
            1 << class_idx
            for class_idx, chars in enumerate(CHARACTER_CLASSES)
            for _ in chars
        ],
    ]
)


def extract_labelled_credentials(docs: DataFrame) -> DataFrame:
    """Extract the secrets matching `PATTERNS` from each `text` as `credential`, with the pattern kind as `label`.

    Returns one row per match, including matches in duplicate rows. Null and empty texts have no matches, and long
    texts are never truncated. Empty input yields empty output, and other columns are ignored.
    """
    prepare_session(docs.sparkSession)

    @arrow_udf("array<struct<label: string, credential: string>>")
    def extract_credentials(texts: pa.Array) -> pa.Array:
        credentials = [
            [(span.kind, text[span.start + span.shown : span.end]) for span in spans]
            for batch in iter_text_batches(texts)
            for text, spans in zip(batch, _find_pattern_spans(batch))
        ]
        return pa.array(
            credentials,
            pa.list_(pa.struct({"label": pa.string(), "credential": pa.string()})),
        )

    return docs.select(inline(extract_credentials(valid_utf8_text())))


def learn_formats(
    credentials: DataFrame,
    max_per_label: int = 1_000,
    max_examples: int = 100_000,
    mean_chars: int = 500,
    min_chars: int = MIN_CANDIDATE_CHARS,
) -> list[Automaton]:
    """Train one automaton per `label` on its distinct `credential` values, which may be of any length.

    Training examples are sampled by hash: at most `max_per_label` per label and `max_examples` in total, split evenly
    across labels. Each limit also sets a character budget of `mean_chars` per example, so long credentials yield
    fewer examples. Nulls are dropped, as are values that could not equal any candidate of at least `min_chars`
    characters. A null label forms its own group. Returns an empty list if there are no examples.
    """
    value = regexp_extract(
        "credential", r"\A([A-Za-z0-9+/_.-]*[A-Za-z0-9+/_-])[.=]*\z", 1
    )
    examples_df = (
        credentials.select("label", value.alias("value"))
        .where(length("value") >= min_chars)
        .distinct()
    )
    with releasing_checkpoints():
        sample = _sample_by_hash(
            cut_lineage(examples_df), max_per_label, max_examples, mean_chars
        )
    return [
        Automaton.learn(sorted(values))
        for _, values in sample.groupby("label", dropna=False)["value"]
    ]


def _sample_by_hash(
    examples_df: DataFrame, max_per_label: int, max_examples: int, mean_chars: int = 500
) -> pd.DataFrame:
    """Sample the values with the smallest hashes per label, without shuffling an entire label to one task.

    Each value's rank is estimated from its hash and its label's row count. Only the top candidates are ranked exactly,
    using just their hashes and lengths, and only the selected values are collected.
    """

    def add_margin(target_count: int) -> int:
        return 2 * target_count + 64

    example_id = xxhash64("label", "value").alias("id")
    keyed_df = examples_df.withColumn("group", struct("label"))
    with_counts_df = join_group_totals(
        keyed_df, keyed_df.groupBy("group").count(), ["group"]
    )
    estimated_rank = (xxhash64("value") / 2.0**64 + 0.5) * col("count")
    candidates_df = with_counts_df.select(
        estimated_rank.alias("rank"),
        "label",
        example_id,
        length("value").cast("long").alias("chars"),
    )
    candidates_df = candidates_df.where(col("rank") < add_margin(max_per_label))
    sample = (
        candidates_df.orderBy("rank", "label", "id")
        .limit(add_margin(max_examples))
        .toArrow()
        .to_pandas()
    )
    sample = sample[sample["chars"] <= max_per_label * mean_chars]
    by_label = sample.groupby("label", dropna=False)
    sample = sample.assign(rank=by_label.cumcount(), spent=by_label["chars"].cumsum())
    sample = sample[
        (sample["rank"] < max_per_label)
        & (sample["spent"] <= max_per_label * mean_chars)
    ]
    sample = sample.sort_values(["rank", "label"], na_position="first").head(
        max_examples
    )
    selected_ids = pa.table(
        {
            "id": sample["id"][
                sample["chars"].cumsum() <= max_examples * mean_chars
            ].to_numpy(np.int64)
        }
    )
    selected_df = examples_df.select("*", example_id).join(
        broadcast(examples_df.sparkSession.createDataFrame(selected_ids)), "id"
    )
    return selected_df.toArrow().to_pandas()


def scan_secrets(
    docs: DataFrame,
    formats: Sequence[Automaton],
    min_bits: float = 16.0,
    min_chars: int = MIN_CANDIDATE_CHARS,
) -> DataFrame:
    """Find and mask the secrets in each `text`.

    In addition to matching `PATTERNS`, this scores every candidate of at least `min_chars` characters: tokens made of
    letters, digits and `+/_.-`, both whole and split on slashes and dots. A candidate is reported with kind `format` if
    any automaton rates it at least `2 ** min_bits` times as likely as a random string over the same character classes.

    Returns every row with `redacted_text` and `spans` (`kind`, `start` and exclusive `end`, in code points). Spans are
    sorted by start, then by kind in `PATTERNS` order with `format` last, and may overlap. An assignment's span includes
    the key name, but only the value is masked. Null text is treated as empty, and long texts are never truncated. Rows
    are scanned independently, so null ids and duplicate rows pass through, and empty input yields empty output. Input
    columns with the same name as an output column are overwritten.
    """
    prepare_session(docs.sparkSession)
    broadcast_formats = docs.sparkSession.sparkContext.broadcast(list(formats))

    def find_secret_spans(batch: list[str]) -> list[list[Span]]:
        spans_by_row = _find_pattern_spans(batch)
        for row, start, end in sorted(
            _find_likely_secrets(batch, broadcast_formats.value, min_bits, min_chars)
        ):
            spans_by_row[row].append(Span("format", start, end, MASK))
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    @arrow_udf(FINDINGS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return to_findings_array(
            result
            for batch in iter_text_batches(texts)
            for result in zip(batch, find_secret_spans(batch))
        )

    scanned_df = evaluate_once(
        stash_source_columns(docs, text=valid_utf8_text()), "found", scan("text")
    )
    return restore_source_columns(
        scanned_df,
        docs,
        redacted_text=coalesce("found.masked", "text"),
        spans=col("found.spans"),
    )


def _find_pattern_spans(texts: list[str]) -> list[list[Span]]:
    """Return each text's `PATTERNS` matches, ordered by kind. Arrow's faster regex engine prefilters the texts."""
    spans_by_row = [[] for _ in texts]
    text_array = pa.array(texts, pa.large_string())
    for kind, (pattern, min_chars) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            matches = (
                match
                for match in re.finditer(pattern, texts[row], re.ASCII)
                if len(match[1]) >= min_chars
            )
            spans_by_row[row] += [
                Span(kind, *match.span(), MASK, match.start(1) - match.start())
                for match in matches
            ]
    return spans_by_row


@cache
def _build_alphabet(separators: str) -> np.ndarray:
    alphabet = np.zeros(sys.maxunicode + 1, np.uint8)
    alphabet[list(map(ord, SYMBOLS))] = [
        0 if symbol in separators else symbol_id
        for symbol_id, symbol in enumerate(SYMBOLS)
    ]
    return alphabet


def _find_likely_secrets(
    texts: list[str], formats: Sequence[Automaton], min_bits: float, min_chars: int
) -> set[tuple[int, int, int]]:
    """Return (row, start, end) for candidates whose best log-likelihood is at least `min_bits` above the baseline."""
    matches = set()
    for separators in ("", "/.") if formats else ():
        tokens = TokenizedTexts(texts, _build_alphabet(separators))
        # Treat a trailing full stop as punctuation rather than part of the candidate.
        lengths = tokens.lengths - (
            tokens.symbols[tokens.first_symbols + tokens.lengths - 1]
            == SYMBOLS.index(".")
        )
        candidate_indices = np.flatnonzero(lengths >= min_chars)
        candidates = (
            tokens.symbols,
            tokens.first_symbols[candidate_indices],
            lengths[candidate_indices],
        )
        max_log_likelihoods = np.max(
            [automaton.log_likelihoods(*candidates) for automaton in formats], axis=0
        )
        for idx in candidate_indices[
            max_log_likelihoods - _baseline_log_probability(*candidates, min_chars)
            >= min_bits
        ]:
            matches.add(
                (
                    int(tokens.rows[idx]),
                    int(tokens.starts[idx]),
                    int(tokens.starts[idx] + lengths[idx]),
                )
            )
    return matches


def _baseline_log_probability(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, min_chars: int
) -> np.ndarray:
    """Return the log2 probability of each candidate as a random string over the character classes it uses.

    Length n has prior probability m / (n * (n + 1)), where m is `min_chars`. This sums to 1 over all n >= m.
    """
    class_masks = np.bitwise_or.reduceat(
        _CLASS_BITS[symbols[concat_ranges(starts, lengths)]],
        lengths_to_offsets(lengths)[:-1],
    )
    alphabet_sizes = sum(
        (class_masks >> class_idx & 1) * len(chars)
        for class_idx, chars in enumerate(CHARACTER_CLASSES)
    )
    return np.log2(min_chars / (lengths * (lengths + 1.0))) - lengths * np.log2(
        alphabet_sizes
    )
