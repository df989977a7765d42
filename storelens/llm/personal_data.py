"""Redact personal data (PII) and the correlated terms that could be used to re-identify it.

Masking an address is of little use if a rare name next to it still identifies its owner. Following Sánchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization" (JASIST 2016), an entity c has information
content IC(c) = -log p(c), and a term t discloses PMI(c; t) = log p(c | t) / p(c) of it (pointwise mutual information).
All probabilities are estimated from document frequencies over the whole corpus.
"""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    xxhash64,
)

from storelens.functions.columns import evaluate_once
from storelens.joins import join_group_totals, never_broadcast
from storelens.llm.arrays import batch_by_size, mix64, run_starts
from storelens.llm.frames import (
    checkpoint_and_release,
    restore_source_columns,
    join_findings,
    prepare_session,
    row_key,
    stash_source_columns,
    valid_utf8_text,
)
from storelens.llm.spans import FINDINGS_TYPE, Span, to_findings_array
from storelens.llm.words import TokenizedTexts, folded, iter_text_batches
from storelens.session import cut_lineage, repartition_by_key

ENTITY_KINDS = ("email", "ip", "card", "phone")
# A revealing term is truncated to the first of these prefix lengths that is within the disclosure threshold.
GENERALISED_LENGTHS = (6, 3)
# Approximate maximum number of entity-term pairs per part. Documents with more pairs are split into several parts.
PAIRS_PER_PART = 1_000_000

# Entity patterns. E-mail addresses are matched from the @ and numbers only from their first digit, so the regex
# engine does not retry from every character in a long run of letters or digits.
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_REVERSED_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ENTITY_PREFILTER_PATTERN = "[0-9@]"

_TERM_COUNT_BATCH_SIZE = 2_000_000


def sanitise(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Mask e-mail addresses, IP addresses, card and phone numbers in each `text`, and the terms that reveal them.

    Terms are case-insensitive runs of letters and digits. A term co-occurs with an entity in every document that
    contains both, at any distance. It reveals the entity if their PMI exceeds `max_disclosure` times the entity's
    information content. p(entity | term) is a leave-one-out estimate over the other documents containing the term, so
    a pair that occurs only once is never flagged, regardless of corpus size. In documents where they co-occur, every
    occurrence of a revealing term is generalised to the longest prefix that passes the same test (e.g. `Kowals*`), or
    fully redacted if none does. Documents without entities are unchanged. An entity that occurs in every document has
    zero information content, so no term reveals it.

    Returns every input row with `sanitised_text` and `spans` added. Each span has `kind`, `start` and exclusive `end`
    in code points. Spans are sorted by kind (`ENTITY_KINDS` order, then `term`) and start, and spans of different kinds
    may overlap. Null text is treated as empty, and texts are never truncated. Each row counts as a document, including
    duplicates; rows with a null or duplicate `doc_id` get the result for their own text. Empty input produces empty
    output, and existing columns with the same name as an output column are overwritten.
    """
    prepare_session(docs.sparkSession)
    df = stash_source_columns(docs, key=row_key(), text=valid_utf8_text())
    revealing_terms = _find_revealing_terms(
        checkpoint_and_release(_extract_mentions(df)), df.select("text"), max_disclosure
    )

    @arrow_udf(FINDINGS_TYPE)
    def redact_texts(texts: pa.Array, term_ids: pa.Array) -> pa.Array:
        return to_findings_array(
            (
                text,
                (
                    spans + _find_term_spans(text, spans, term_ids[row_idx].values)
                    if spans
                    else spans
                ),
            )
            for row_idx, (text, spans) in enumerate(_scan_entities(texts))
        )

    df = evaluate_once(
        join_findings(df, revealing_terms, "key", "term"),
        "found",
        redact_texts("text", "term"),
    )
    return restore_source_columns(
        df,
        docs,
        sanitised_text=coalesce("found.masked", "text"),
        spans=col("found.spans"),
    )


def find_entity_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each entity pattern that pass validation. Rejected matches are not retried."""
    offsets_by_kind = {
        "email": _find_email_offsets(text),
        "ip": (
            match.span()
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match.span()
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        "phone": (
            match.span()
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, start, end, f"[{kind.upper()}]")
        for kind in ENTITY_KINDS
        for start, end in offsets_by_kind[kind]
    ]


def _find_email_offsets(text: str) -> Iterator[tuple[int, int]]:
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        local_part_length = _REVERSED_EMAIL_NAME.match(
            text[search_start : domain.start()][::-1]
        ).end()
        if local_part_length:
            yield domain.start() - local_part_length, domain.end()
        search_start = domain.end() if local_part_length else domain.start()


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]", "", number)


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card(digits: str) -> bool:
    luhn_digits = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


def _scan_entities(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its entity spans. Texts that fail the prefilter skip decoding and are yielded as empty."""
    for text, is_candidate in zip(
        texts, pc.match_substring_regex(texts, _ENTITY_PREFILTER_PATTERN).to_pylist()
    ):
        text = text.as_py() if is_candidate else ""
        yield text, find_entity_spans(text) if is_candidate else []


def _entity_id(text: str, span: Span) -> int:
    """Hash an entity to a 64-bit id, ignoring letter case and the separators in card and phone numbers."""
    raw_value = text[span.start : span.end]
    normalised = (
        _extract_digits(raw_value)
        if span.kind in ("card", "phone")
        else raw_value.lower()
    )
    return int.from_bytes(
        hashlib.blake2b(f"{span.kind}:{normalised}".encode(), digest_size=8).digest(),
        signed=True,
    )


def _term_forms(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term ids for the full terms, then for each prefix length (longer words only)."""
    yield np.arange(len(words)), words.hashes.view(np.int64)
    for length in GENERALISED_LENGTHS:
        word_indices = np.flatnonzero(words.lengths > length)
        yield word_indices, mix64(words.prefix_hashes(word_indices, length)).view(
            np.int64
        )


def _extract_non_entity_terms(
    text: str, entity_spans: list[Span]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and term ids (full term to shortest prefix) of each word outside the entity spans."""
    words = TokenizedTexts([text], folded())
    term_ids = np.empty((len(words), 1 + len(GENERALISED_LENGTHS)), np.int64)
    for level, (word_indices, level_ids) in enumerate(_term_forms(words)):
        # Fall back to the full term for words that are no longer than the prefix.
        term_ids[:, level] = words.hashes.view(np.int64)
        term_ids[word_indices, level] = level_ids
    starts = words.starts
    ends = words.starts + words.lengths
    is_non_entity = np.ones(len(words), bool)
    for span in entity_spans:
        is_non_entity[
            np.searchsorted(ends, span.start, "right") : np.searchsorted(
                starts, span.end
            )
        ] = False
    return starts[is_non_entity], ends[is_non_entity], term_ids[is_non_entity]


def _find_term_spans(
    text: str, entity_spans: list[Span], revealing_ids: pa.Array
) -> list[Span]:
    if not len(revealing_ids):
        return []
    starts, ends, term_ids = _extract_non_entity_terms(text, entity_spans)
    is_revealing = np.isin(term_ids, revealing_ids.to_numpy())
    spans = []
    for i in np.flatnonzero(is_revealing[:, 0]):
        prefix_length = next(
            (
                length
                for length, unsafe in zip(GENERALISED_LENGTHS, is_revealing[i, 1:])
                if not unsafe
            ),
            0,
        )
        spans.append(
            Span(
                "term",
                int(starts[i]),
                int(ends[i]),
                "*" if prefix_length else "[TERM]",
                prefix_length,
            )
        )
    return spans


def _extract_mentions(df: DataFrame) -> DataFrame:
    """Return the distinct `entities` and `terms` and the row count (`copies`) for each `key` that has an entity."""

    def get_distinct_ids(text: str, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique([_entity_id(text, span) for span in spans]), np.unique(
            _extract_non_entity_terms(text, spans)[2]
        )

    @arrow_udf("struct<entities: array<long>, terms: array<long>>")
    def extract_ids(texts: pa.Array) -> pa.Array:
        ids_per_text = [
            get_distinct_ids(text, spans) if spans else ([], [])
            for text, spans in _scan_entities(texts)
        ]
        id_arrays = [
            pa.array([ids[field_idx] for ids in ids_per_text], pa.list_(pa.int64()))
            for field_idx in range(2)
        ]
        return pa.StructArray.from_arrays(id_arrays, ["entities", "terms"])

    mentions = (
        evaluate_once(df, "ids", extract_ids("text"))
        .select("key", "ids.*")
        .where(size("entities") > 0)
    )
    agg_exprs = [first(name).alias(name) for name in ("entities", "terms")]
    return mentions.groupBy("key").agg(*agg_exprs, count("*").alias("copies"))


def _document_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the document frequency of each `term`. Counts are pre-aggregated in each task before the shuffle."""

    def count_docs_per_term(text_batch: list[str]) -> pa.Table:
        words = TokenizedTexts(text_batch, folded())
        word_indices, term_ids = map(np.concatenate, zip(*_term_forms(words)))
        term_codes, unique_terms = pd.factorize(term_ids)
        occurrences = np.sort(term_codes << 32 | words.rows[word_indices])
        return pa.table(
            {
                "term": unique_terms,
                "docs": np.bincount(occurrences[run_starts(occurrences)] >> 32),
            }
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            count_docs_per_term(chunk)
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        )
        for tables in batch_by_size(batch_counts, len, _TERM_COUNT_BATCH_SIZE):
            totals = (
                pa.concat_tables(tables)
                .group_by("term", use_threads=False)
                .aggregate([("docs", "sum")])
            )
            yield from totals.select(["term", "docs_sum"]).to_batches()

    partial_counts = texts.mapInArrow(aggregate_partition, "term long, docs_sum long")
    return partial_counts.groupBy("term").agg(F.sum("docs_sum").alias("with_term"))


def _assign_equivalence_classes(
    mentions: DataFrame, array_col: str, item_col: str
) -> DataFrame:
    """Explode `array_col` and add `class` and `n_docs`. Items that occur in the same set of documents share a class."""
    exploded = mentions.select(
        "key", "copies", "parts", explode(array_col).alias(item_col)
    )
    doc_set_hash = struct(
        *[bit_xor(xxhash64(lit(half), "key")).alias(half) for half in ("high", "low")]
    )
    classes = exploded.groupBy(item_col).agg(
        doc_set_hash.alias("class"), F.sum("copies").alias("n_docs")
    )
    # Drop items that occur in only one document, as they have no support in the leave-one-out estimate.
    return join_group_totals(exploded, classes.where(col("n_docs") > 1), [item_col])


def _find_revealing_terms(
    mentions: DataFrame, texts: DataFrame, max_disclosure: float
) -> DataFrame:
    """Return the (`key`, `term`) pairs where the term exceeds `max_disclosure` for an entity in that document.

    Entities with the same document set have the same score, as do terms with the same document set and frequency, so
    only equivalence classes are paired. For example, all entities in a mirrored directory form a single class.
    Documents with many pairs are split by term.
    """
    total_docs = texts.count()
    n_parts = ceil(size("entities").cast("long") * size("terms") / PAIRS_PER_PART)
    mentions = mentions.withColumn(
        "parts", greatest(lit(1), least(n_parts, size("terms")))
    )
    entities = (
        _assign_equivalence_classes(mentions, "entities", "entity")
        .select("key", "parts", "class", "n_docs")
        .distinct()
    )
    entities = cut_lineage(entities.toDF("key", "parts", "entity_class", "with_entity"))
    terms = _assign_equivalence_classes(
        mentions.join(never_broadcast(entities), "key", "left_semi"), "terms", "term"
    )
    terms = join_group_totals(terms, _document_frequencies(texts), ["term"])

    def is_revealing(cooccurrence_count: Column, entity_doc_count: Column) -> Column:
        p_entity_given_term = try_divide(
            cooccurrence_count - 1, col("term_class.with_term") - 1
        )
        information_content = log(total_docs / entity_doc_count)
        return (
            try_divide(
                information_content + log(p_entity_given_term), information_content
            )
            > max_disclosure
        )

    # Prune a term only if it is within the threshold even for the rarest entity that could co-occur with it.
    terms = terms.withColumn("term_class", struct("class", "with_term")).where(
        is_revealing(col("n_docs"), lit(2))
    )
    salt = pmod(xxhash64("term_class"), "parts").alias("part")
    terms = checkpoint_and_release(
        terms.select("key", "copies", "term", "term_class", salt)
    )
    term_classes = terms.drop("term").distinct()

    salted_entities = entities.withColumn(
        "part", explode(sequence(lit(0).cast("long"), col("parts") - 1))
    )
    join_keys = ["key", "part"]
    pair_keys = ["entity_class", "term_class"]
    pairs = repartition_by_key(term_classes, *join_keys).join(
        never_broadcast(repartition_by_key(salted_entities, *join_keys)), join_keys
    )
    pair_counts = pairs.groupBy(*pair_keys, "with_entity").agg(
        F.sum("copies").alias("together")
    )
    revealing_pairs = pair_counts.where(
        is_revealing(col("together"), col("with_entity"))
    ).select(pair_keys)
    disclosures = join_group_totals(term_classes, revealing_pairs, ["term_class"]).join(
        never_broadcast(entities), ["key", pair_keys[0]], "left_semi"
    )
    return terms.join(
        never_broadcast(disclosures), ["key", "term_class"], "left_semi"
    ).select("key", "term")
