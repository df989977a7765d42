"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lost too much text.

All logic uses built-in per-row expressions, so the job is a scan with no shuffle. Duplicates are detected
by sorting within each row, which keeps the cost per document at O(n log n) for any length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from storelens.functions.columns import (
    evaluate_once,
    first_matching_label,
    is_true,
    text_or_empty,
)
from storelens.llm.frames import (
    restore_source_columns,
    stash_source_columns,
    split_words,
)

# Case-insensitive regular expressions that mark a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie (?:policy|settings)",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of (?:service|use)",
    "uses? cookies",
)
# Link labels that count as navigation when they make up a whole line.
MENU_LABELS = (
    "back to top",
    "home",
    "log ?(?:in|out)",
    "menu",
    "next(?: page)?",
    "previous(?: page)?",
    "read more",
    "sign (?:in|up)",
    "skip to (?:main )?content",
)

_HAS_WORD = r"[^\x20\x09-\x0D]"
_MENU_SEPARATOR = r"[|›•·]| [>»] "
_PUNCTUATION_RUN = r"[!?#*$%&~^=+<>]{2,}"
_SENTENCE_END = r"[.!?…。！？।؟][\"'”’»)\]]*+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and patterns for the line-level and document-level quality filters."""

    # A line fails if it averages at least one menu separator, or one punctuation run, per this many characters.
    chars_per_mark: int = 30
    # Minimum length of a paragraph. Paragraphs are exempt from phrase matching and may end mid-sentence.
    paragraph_chars: int = 120
    # Minimum length for removing a duplicate line. Shorter lines, such as dialogue replies, can repeat by chance.
    min_repeated_chars: int = 20
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    menu_labels: Sequence[str] = MENU_LABELS
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from each `text` and flag whether the document should be kept.

    A removed line is labelled with the first of these rules that it fails. Blank lines are kept.

    - `navigation`: the line has a high density of menu separators, or is only a link label.
    - `punctuation`: the line has a high density of runs such as `!!` or `###`, or lacks terminal punctuation.
    - `boilerplate`: the line is short and contains a boilerplate phrase, or duplicates an earlier line.

    Returns every input row with these columns added:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (words covered by a repeated
      trigram), all computed on the original text;
    - `base_failed`: the text has too few words or too many repeated words;
    - `kept`: `base_failed` is false and `lost_share` is at most `max_lost_share`;
    - `clean_text`, `removed_lines` (zero-based `line_no` and `rule`) and `lost_share` (the fraction of characters
      removed, excluding newlines).

    Null text is treated as empty and therefore rejected. Texts are never truncated. Rows are processed independently,
    so null ids, ties and duplicate rows pass through, and empty input produces empty output. Existing columns with the
    same name as an output column are overwritten.
    """
    df = stash_source_columns(docs, text=text_or_empty("text"))
    df = evaluate_once(df, "words", split_words(col("text")))
    df = evaluate_once(df, "windows", _sorted_trigrams(col("words")))
    df = evaluate_once(df, "sorted_lines", _sorted_lines(col("text")))
    df = evaluate_once(
        df, "measures", _compute_word_metrics(col("text"), col("words"), col("windows"))
    )
    df = evaluate_once(df, "lines", _apply_line_rules(col("sorted_lines"), rules))
    passed_lines = F.filter("lines", lambda line: line.rule.isNull())
    failed_lines = F.filter("lines", lambda line: line.rule.isNotNull())
    removed_chars, total_chars = (
        F.length(array_join(lines.text, "")) for lines in (failed_lines, col("lines"))
    )
    df = evaluate_once(df, "lost_share", removed_chars / greatest(total_chars, lit(1)))

    metrics = col("measures")
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | is_repetitive
    return restore_source_columns(
        df,
        docs,
        n_words=metrics.n_words,
        word_chars=metrics.word_chars,
        n_symbols=metrics.n_symbols,
        n_dup_lines=size(F.filter("lines", lambda line: line.is_repeat)).cast("long"),
        n_repeat_words=metrics.n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (col("lost_share") <= rules.max_lost_share),
        clean_text=array_join(passed_lines.text, "\n"),
        removed_lines=transform(
            failed_lines, lambda line: line.dropFields("text", "is_repeat")
        ),
        lost_share=col("lost_share"),
    )


def _any_of(patterns: Sequence[str]) -> str:
    return f"(?i:{'|'.join(patterns)})" if patterns else "(?!)"


def _first_failed_rule(
    line: Column, is_duplicate: Column, rules: QualityRules
) -> Column:
    length = F.length(line)
    is_paragraph = length >= rules.paragraph_chars

    def has_high_density(pattern: str) -> Column:
        return (
            regexp_count(line, lit(pattern)).cast("long") * rules.chars_per_mark
            >= length
        )

    is_menu_label = line.rlike(rf"^\W*+{_any_of(rules.menu_labels)}\W*+$")
    ends_sentence = line.rlike(rf"{_SENTENCE_END}\s*+$") | (
        is_paragraph & line.rlike(rf"{_SENTENCE_END}\s")
    )
    has_boilerplate = ~is_paragraph & line.rlike(_any_of(rules.boilerplate_phrases))
    failure_conditions = {
        "navigation": has_high_density(_MENU_SEPARATOR)
        | (~is_paragraph & is_menu_label),
        "punctuation": has_high_density(_PUNCTUATION_RUN) | ~ends_sentence,
        "boilerplate": has_boilerplate
        | (is_duplicate & (length >= rules.min_repeated_chars)),
    }
    return when(line.rlike(_HAS_WORD), first_matching_label(failure_conditions))


def _sorted_lines(text: Column) -> Column:
    """Split a text into numbered lines, sorted so that duplicates are adjacent."""
    lines = split(text, "\n")
    return sort_array(
        arrays_zip(
            lines.alias("text"), sequence(lit(0), size(lines) - 1).alias("line_no")
        )
    )


def _apply_line_rules(sorted_lines: Column, rules: QualityRules) -> Column:
    """Label each line with the first rule it fails, if any, and restore the original line order."""

    def label_line(line: Column, index: Column) -> Column:
        is_duplicate = is_true(
            get(sorted_lines, index - 1).text == line.text
        ) & line.text.rlike(_HAS_WORD)
        return struct(
            line.line_no.alias("line_no"),
            line.text.alias("text"),
            is_duplicate.alias("is_repeat"),
            _first_failed_rule(line.text, is_duplicate, rules).alias("rule"),
        )

    return sort_array(transform(sorted_lines, label_line))


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    shifted_words = [
        F.slice(words, start, n_trigrams).alias(f"word_{start}") for start in (1, 2, 3)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams)
    return sort_array(arrays_zip(*shifted_words, positions.alias("position")))


def _compute_word_metrics(text: Column, words: Column, trigrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        curr = get(trigrams, index)
        prev = get(trigrams, index - 1)
        return (
            (curr.word_3 == prev.word_3)
            & (curr.word_2 == prev.word_2)
            & (curr.word_1 == prev.word_1)
        )

    def get_covered_positions(index: Column) -> Column:
        return array(
            *[
                get(trigrams, index - lag).position + offset
                for lag in (0, 1)
                for offset in (0, 1, 2)
            ]
        )

    duplicate_indices = F.filter(sequence(lit(0), size(trigrams)), equals_previous)
    metrics = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_repeat_words": size(
            array_distinct(flatten(transform(duplicate_indices, get_covered_positions)))
        ),
    }
    return struct(
        *[metric.cast("long").alias(name) for name, metric in metrics.items()]
    )
