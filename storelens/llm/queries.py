"""Queries that run each corpus operator on a full table from an input directory and return compact result rows."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    explode,
    format_string,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from storelens.joins import broadcast_if_small
from storelens.llm.decontamination import mark_contamination
from storelens.llm.frames import read_corpus_table
from storelens.llm.language_id import identify_languages, learn_profiles
from storelens.llm.language_model import cross_entropy_difference
from storelens.llm.lexical_search import build_index, search
from storelens.llm.licenses import scan_licenses, standard_templates
from storelens.llm.near_duplicates import near_duplicate_groups
from storelens.llm.packing import pack_documents
from storelens.llm.personal_data import ENTITY_KINDS, sanitise
from storelens.llm.quality import clean_lines
from storelens.llm.repeats import remove_repeats
from storelens.llm.secret_scan import (
    PATTERNS,
    extract_labelled_credentials,
    learn_formats,
    scan_secrets,
)
from storelens.llm.urls import filter_urls

# Site allow/block rules for the crawl, as (verdict, host, path).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Blocklist patterns for gambling, pharmaceuticals, adult content, ads, spam and non-content pages, then exceptions.
URL_PATTERNS = (
    *("^bets^", "^casino^", "^poker^"),
    *("^pills^", "^viagra^"),
    *("||adult-", "^porn^", "^xxx^"),
    *("||ads^", "^adserver^", "/banners/*.gif|"),
    *("||spam-", "^link-farm^"),
    *("/wp-admin/", "/wp-login.php", "^add-to-cart=", "^sessionid=", ".exe|"),
    *("@@||wikipedia.org/", "@@||edu/", "@@||gov/"),
)


def standard_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary, located via the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")


def _summarise_spans(scanned_docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans of the given kinds, and format all spans as `kind:start:end`."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_docs.select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it after removing low-quality lines."""
    return clean_lines(_read_documents(spark, input_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and return per-document statistics."""
    return remove_repeats(_read_documents(spark, input_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report where the leaked items occur."""
    marked_docs = mark_contamination(
        _read_documents(spark, input_dir),
        read_corpus_table(spark, input_dir, "benchmark"),
    )
    return marked_docs.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the spans of personal data in each document, and of the terms that could re-identify it."""
    return _summarise_spans(sanitise(_read_documents(spark, input_dir)), ENTITY_KINDS)


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the spans of secrets in each document. Formats are learned from secrets labelled by the fixed patterns."""
    docs = _read_documents(spark, input_dir)
    return _summarise_spans(
        scan_secrets(docs, learn_formats(extract_labelled_credentials(docs))),
        list(PATTERNS),
    )


def target_likeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, targeting documents labelled high-quality and not toxic."""
    labels = read_corpus_table(spark, input_dir, "labels")
    target_ids = (
        labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
        .select("doc_id")
        .distinct()
    )
    docs = _read_documents(spark, input_dir).join(
        broadcast_if_small(target_ids.withColumn("good", lit(True))), "doc_id", "left"
    )
    return cross_entropy_difference(docs, col("good"))


def license_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licenses whose notices appear in each document."""
    return scan_licenses(
        _read_documents(spark, input_dir), standard_templates()
    ).select("doc_id", "licenses", "matches")


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(
        _read_documents(spark, input_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the sequence id and offset of each document piece."""
    pieces = pack_documents(
        _read_documents(spark, input_dir), standard_tokenizer_file()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using the crawl's site rules, falling back to URL patterns if no site rule matches."""
    single_row_df = spark.range(1, numPartitions=1)
    rules_array = array(*[struct(*map(lit, rule)) for rule in SITE_RULES])
    site_rules = single_row_df.select(inline(rules_array)).toDF(
        "verdict", "host", "path"
    )
    patterns = single_row_df.select(explode(lit(list(URL_PATTERNS))).alias("pattern"))
    pages = read_corpus_table(spark, input_dir, "pages").select("page_id", "url")
    return filter_urls(pages, site_rules, patterns).drop("url")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, input_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    return identify_languages(
        docs.drop("lang"), learn_profiles(docs.filter(~col("held_out")))
    ).drop("text")


def benchmark_rankings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return search(
        build_index(_read_documents(spark, input_dir)),
        read_corpus_table(spark, input_dir, "benchmark"),
        k=20,
    )
