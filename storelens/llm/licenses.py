"""License scanning: MinHash LSH over overlapping windows finds candidates, and exact containment verifies them.

A notice is a small part of its document, so documents are split into windows with 50% overlap, and templates into
windows of the same size with stride 1. A copied template then shares whole windows with the document. Short
templates use smaller windows than long ones.

Only built-in expressions are used. Windowing, banding and the lookup run in one code-generated loop over the scan, and
only the few text spans that match a band key are shuffled.
"""

import json
import math
import random
import re
import tomllib
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    split_part,
    struct,
    transform,
    when,
    xxhash64,
)

from storelens.functions.columns import evaluate_once, text_or_empty, union_all
from storelens.joins import never_broadcast
from storelens.llm.frames import (
    checkpoint_and_release,
    restore_source_columns,
    join_findings,
    row_key,
    stash_source_columns,
)

SHINGLE_WORDS = 3
WINDOW_SHINGLES = (1, 4, 16)
ROWS_PER_BAND = 2
# Templates are broadcast in blocks of at most this many characters, and each block scans the corpus once.
BLOCK_CHARS = 500_000
# Bin size in words for the overlap self-join, to avoid comparing all pairs of matches in a long text.
_SECTION_WORDS = 256


class Banding(NamedTuple):
    """The stride and number of LSH bands for one window size."""

    size: int
    stride: int
    bands: int


def standard_templates() -> dict[str, list[str]]:
    """Load the standard notices of common licenses, keyed by SPDX identifier."""
    return tomllib.loads(
        resources.files(__package__)
        .joinpath("license_templates.toml")
        .read_text(encoding="utf-8")
    )


def choose_banding(
    size: int, min_containment: float, miss_probability: float
) -> Banding:
    """Choose the fewest bands that meet `miss_probability` for windows sharing `min_containment` of their shingles."""
    num_shared = max(1, math.floor(size * min_containment))
    collision_prob = (num_shared / (2 * size - num_shared)) ** ROWS_PER_BAND
    bands = (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_probability) / math.log(1 - collision_prob))
    )
    return Banding(size, max(1, size // 2), bands)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]],
    min_containment: float = 0.8,
    miss_probability: float = 0.001,
) -> DataFrame:
    """Detect license notices in each `text`. `templates` maps each license to its notices.

    Words are case-insensitive runs of letters and digits, so line breaks and comment markers are ignored. A notice
    matches when a text span contains at least `min_containment` of its three-word shingles. An exact copy is always
    retrieved; a window right at the threshold is missed with probability at most `miss_probability`. When notices of
    different licenses match the same span, as two versions of one license do, only the closer match is kept, or both on
    a tie. A notice of fewer than three words raises `ValueError`.

    Returns every row with `licenses`, a sorted list of names, and `matches`, the best retained match for each notice
    as `license`, `first_word`, `n_words` and `containment`. Null and empty texts get empty lists. Texts are never
    truncated. Rows with a null or duplicate `doc_id` each get the result for their own text, and empty input gives
    empty output. Existing columns with the same names as the output columns are overwritten.
    """
    for notice in (notice for notices in templates.values() for notice in notices):
        if len(re.findall(r"[^\W_]+", notice)) < SHINGLE_WORDS:
            raise ValueError(
                f"A notice needs at least {SHINGLE_WORDS} words; got {notice!r}."
            )
    bandings = [
        choose_banding(size, min_containment, miss_probability)
        for size in WINDOW_SHINGLES
    ]
    texts = _with_shingles(docs.select(row_key().alias("key"), "text"))
    blocks = _template_blocks(docs.sparkSession, templates)
    verified = union_all(
        _find_verified_matches(texts, block, bandings, min_containment).withColumn(
            "block", lit(block_id)
        )
        for block_id, block in enumerate(blocks)
    )
    best_matches = _select_best_matches(
        _suppress_overlapping_matches(checkpoint_and_release(verified))
    )
    joined = join_findings(
        stash_source_columns(docs, key=row_key()), best_matches, "key", "found"
    )
    return restore_source_columns(
        joined, docs, licenses=array_distinct("found.license"), matches=col("found")
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that are more than half covered by a match with a higher margin.

    Such an overlap must include the match's middle word, so joining on that word's bin is sufficient.
    """
    match, other = col("found"), col("rival")

    def to_bin(position: Column) -> Column:
        return floor(position / _SECTION_WORDS)

    covered_bins = sequence(
        to_bin(match.first_word), to_bin(match.first_word + match.n_words)
    )
    binned_matches = matches.select("key", explode(covered_bins), "found").toDF(
        "rival_key", "section", "rival"
    )
    same_bin = (col("key") == col("rival_key")) & (
        to_bin(match.first_word + match.n_words / 2) == col("section")
    )
    end = least(match.first_word + match.n_words, other.first_word + other.n_words)
    overlap = end - greatest(match.first_word, other.first_word)
    is_suppressed = (other.margin > match.margin) & (2 * overlap > match.n_words)
    return matches.join(
        never_broadcast(binned_matches), same_bin & is_suppressed, "left_anti"
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the match with the highest containment per text and template, breaking ties by earliest position."""
    match = col("found")
    best_match = max_by(
        match.dropFields("margin"), struct(match.containment, -match.first_word)
    )
    return (
        matches.groupBy("key", "block", "template")
        .agg(best_match.alias("found"))
        .select("key", "found")
    )


def _template_blocks(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> Iterator[DataFrame]:
    blocks, num_chars = [[]], 0
    for name, notices in templates.items():
        for notice in notices:
            if blocks[-1] and num_chars + len(notice) > BLOCK_CHARS:
                blocks, num_chars = [*blocks, []], 0
            blocks[-1].append(
                {"template": len(blocks[-1]), "license": name, "text": notice}
            )
            num_chars += len(notice)
    for block in blocks:
        records = from_json(
            lit(json.dumps(block)),
            "array<struct<template: int, license: string, text: string>>",
        )
        yield _with_shingles(spark.range(1, numPartitions=1).select(inline(records)))


def _shingles(words: Column) -> Column:
    count = greatest(F.size(words) - SHINGLE_WORDS + 1, lit(0))
    return arrays_zip(
        *[F.slice(words, i + 1, count).alias(f"word_{i}") for i in range(SHINGLE_WORDS)]
    )


def _distinct_shingles(words: Column) -> Column:
    def join_words(shingle: Column) -> Column:
        return concat_ws(" ", *[shingle[f"word_{i}"] for i in range(SHINGLE_WORDS)])

    return array_distinct(transform(_shingles(words), join_words))


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace `text` with its `words` and shingle `hashes`, dropping texts too short to form a shingle."""
    words = regexp_extract_all(
        lower(text_or_empty("text")), lit(r"[a-z0-9\p{L}\p{N}]+"), 0
    )
    texts = (
        evaluate_once(texts, "words", words)
        .drop("text")
        .filter(F.size("words") >= SHINGLE_WORDS)
    )
    return evaluate_once(
        texts,
        "hashes",
        transform(_shingles(col("words")), lambda shingle: F.hash(shingle)),
    )


def _banding_to_struct(layout: Banding) -> Column:
    return struct(*[lit(value).alias(name) for name, value in layout._asdict().items()])


def _band_keys(texts: DataFrame, bandings: Sequence[Banding]) -> DataFrame:
    """Explode each text into one row per window and band, using its `layout` column. Adds `start` and `band_key`."""
    layout, max_bands = col("layout"), max(layout.bands for layout in bandings)
    last_start = greatest(F.size("hashes") - layout.size + layout.stride - 1, lit(0))
    windows = texts.withColumn(
        "start", explode(sequence(lit(0), last_start, layout.stride))
    )
    hash_columns = {
        f"member_{i}": when(
            layout.size > i, get("hashes", col("start") + i).cast("long")
        )
        for i in range(max(WINDOW_SHINGLES))
    }
    bands = windows.withColumns(hash_columns).withColumn(
        "band", explode(sequence(lit(0), layout.bands - 1))
    )

    def min_hash(row: int) -> Column:
        """Compute a window's MinHash. An odd multiplier permutes the 32-bit hashes without overflowing a long."""
        factors = random.Random(row).sample(range(1, 1 << 32, 2), max_bands)
        factor = get(array(*[lit(value).cast("long") for value in factors]), "band")
        return least(
            *[(col(name) * factor).bitwiseAND(0xFFFFFFFF) for name in hash_columns]
        )

    return bands.withColumn(
        "band_key", xxhash64(layout.size, "band", *map(min_hash, range(ROWS_PER_BAND)))
    )


def _build_template_index(
    templates: DataFrame, bandings: Sequence[Banding]
) -> DataFrame:
    """Index all template windows by band key, using the largest size for which any copy contains a full window."""
    eligible_layouts = [
        when(
            F.size("hashes") >= layout.size + layout.stride - 1,
            _banding_to_struct(layout._replace(stride=1)),
        )
        for layout in reversed(bandings)
    ]
    keys = _band_keys(
        evaluate_once(templates, "layout", coalesce(*eligible_layouts)), bandings
    )
    return keys.groupBy("band_key", "template").agg(
        F.min("start").alias("earliest"),
        F.max("start").alias("latest"),
        F.max(F.size("words")).alias("n_words"),
    )


def _candidates(
    texts: DataFrame, templates: DataFrame, bandings: Sequence[Banding]
) -> DataFrame:
    """Return the distinct text spans where a band collision suggests a template may occur.

    Span boundaries are rounded outward to a grid. This allows for inserted words and lets the many collisions from one
    copy be deduplicated.
    """
    with_layouts = texts.withColumn(
        "layout", explode(array(*map(_banding_to_struct, bandings)))
    )
    hits = _band_keys(with_layouts, bandings).join(
        broadcast(_build_template_index(templates, bandings)), "band_key"
    )
    grid_size = ceil(col("n_words") / 8) + col("layout.size")
    start = greatest(
        (floor((col("start") - col("latest")) / grid_size) - 1) * grid_size, lit(0)
    )
    end = (
        ceil((col("start") - col("earliest") + col("n_words")) / grid_size) + 1
    ) * grid_size
    span = F.slice("words", (start + 1).cast("int"), (end - start).cast("int"))
    return hits.select(
        "key", "template", start.alias("words_before"), span.alias("stretch")
    ).distinct()


def _find_verified_matches(
    texts: DataFrame,
    templates: DataFrame,
    bandings: Sequence[Banding],
    min_containment: float,
) -> DataFrame:
    """Return every candidate span that contains at least `min_containment` of its template's shingles."""
    feature_columns = {
        "n_words": F.size("words"),
        "wanted": _distinct_shingles(col("words")),
    }
    template_features = templates.select("template", "license", "words").withColumns(
        feature_columns
    )
    candidates = _candidates(texts, templates, bandings).join(
        broadcast(template_features), "template"
    )
    candidates = evaluate_once(
        candidates,
        "shared",
        array_intersect("wanted", _distinct_shingles(col("stretch"))),
    )
    candidates = candidates.withColumn(
        "containment", F.size("shared") / F.size("wanted")
    )

    def find_first_shared_offset(words_col: str) -> Column:
        padded = concat(lit(" "), array_join(words_col, " "), lit(" "))
        prefix = split_part(
            padded, concat(lit(" "), get("shared", 0), lit(" ")), lit(1)
        )
        return regexp_count(prefix, lit(" "))

    # The start of a notice may have been edited, so infer it from the first shared shingle's offset in the template.
    shift = find_first_shared_offset("stretch") - find_first_shared_offset("words")
    first_word = greatest(col("words_before") + shift, lit(0))
    margin = 2 * F.size("shared") - F.size("wanted")
    match = struct(
        "license",
        first_word.alias("first_word"),
        "n_words",
        "containment",
        margin.alias("margin"),
    )
    return candidates.filter(col("containment") >= min_containment).select(
        "key", "template", match.alias("found")
    )
