"""URL filtering with a token index: each rule is indexed by its rarest literal token, and a URL is only matched
against the regular expressions of rules indexed by one of its own tokens.

The cost per URL therefore depends on its tokens, not on the number of rules. Rules are rows, compiled and
indexed with built-in expressions, so a rule list scales like any other table.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from storelens.functions.columns import text_or_empty
from storelens.joins import broadcast_if_small, join_group_totals
from storelens.llm.frames import restore_source_columns, stash_source_columns
from storelens.ranking import first_per_group
from storelens.session import cut_lineage

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Pattern text next to a wildcard or an unanchored end may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9]|\A|\z)"
_HOST_OR_SUBDOMAIN_PATTERN = r"\A(?:[^/?#]*\.)?"
# Added to every URL's tokens, and used as the index key for rules without a whole token.
_CATCH_ALL_TOKEN = ""


def filter_urls(
    pages: DataFrame, site_rules: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Label each page as allowed or blocked based on its `url`.

    `site_rules` has `verdict`, `host` and `path`. A site rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest matching rule takes precedence, and `block` wins ties.

    `patterns` has the column `pattern` and applies when no site rule matches. Patterns are matched case-insensitively
    anywhere in the URL after its scheme. `*` matches any text, and `^` matches either end of the address or a character
    other than an ASCII letter or digit. A leading `||` anchors to the start of the host or a subdomain, and a trailing
    `|` to the end. A match blocks the page, unless an exception pattern with a leading `@@` also matches. Unmatched
    pages are allowed.

    Returns every row with `host` (ASCII lower-cased), `path`, the applied site `rule`, the highest-priority matching
    `pattern`, and `verdict`. A null URL, or one without `://`, has an empty host and path and is allowed. URLs are
    never truncated, duplicate rows are preserved, and empty input yields empty output. Null or empty rules are
    ignored, a null path is treated as empty, and output columns overwrite input columns of the same name.
    """
    url = text_or_empty("url")
    host, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = stash_source_columns(
        pages, host=_lower_ascii(host), path=path, rest=suffix
    )
    parsed = parsed.withColumn("address", concat("host", "path", "rest"))

    tokens = parsed.filter(col("address") != "").select(
        "address", explode(_tokenize("address", _TOKEN_PATTERN)).alias("token")
    )
    index = build_rule_index(
        _compile_site_rules(site_rules).unionByName(_compile_patterns(patterns)), tokens
    )
    matches = tokens.join(broadcast_if_small(cut_lineage(index)), "token").filter(
        regexp_like("address", "regex")
    )
    best_matches = matches.groupBy("address").agg(
        F.max(when(col("is_site"), struct(length("name"), "verdict", "name"))).alias(
            "site"
        ),
        F.min(when(~col("is_site"), struct("verdict", -length("name"), "name"))).alias(
            "pattern"
        ),
    )
    return restore_source_columns(
        join_group_totals(parsed, best_matches, ["address"], "left"),
        pages,
        host=col("host"),
        path=col("path"),
        rule=col("site.name"),
        verdict=coalesce("site.verdict", "pattern.verdict", lit("allow")),
        pattern=col("pattern.name"),
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by the whole `token` of its `literal` text that occurs in the fewest URLs."""
    frequencies = url_tokens.groupBy("token").agg(count("*").alias("urls"))
    candidates = rules.withColumn(
        "token", explode(_tokenize("literal", _WHOLE_TOKEN_PATTERN))
    ).drop("literal")
    with_counts = join_group_totals(candidates, frequencies, ["token"], "left")
    sort_keys = [coalesce("urls", lit(0)), -length("token"), "token"]
    return first_per_group(
        with_counts, [name for name in candidates.columns if name != "token"], sort_keys
    ).drop("urls")


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _tokenize(text_col: str, pattern: str) -> Column:
    return array_union(
        regexp_extract_all(_lower_ascii(text_col), lit(pattern), 0),
        array(lit(_CATCH_ALL_TOKEN)),
    )


def _escape_regex(text: Column, but: str = "") -> Column:
    return regexp_replace(text, rf"[\p{{Punct}}&&[^_{but}]]", r"\\$0")


def _compile_site_rules(site_rules: DataFrame) -> DataFrame:
    host = _lower_ascii("host")
    path = text_or_empty("path")
    return site_rules.filter(
        (col("host") != "") & col("verdict").isin("allow", "block")
    ).select(
        concat(host, path).alias("name"),
        "verdict",
        lit(True).alias("is_site"),
        concat(
            lit(_HOST_OR_SUBDOMAIN_PATTERN),
            _escape_regex(host),
            lit("(?![^/?#])"),
            _escape_regex(path),
        ).alias("regex"),
        concat(lit("^"), host, lit("^"), path).alias("literal"),
    )


def _compile_patterns(patterns: DataFrame) -> DataFrame:
    pattern = regexp_replace("pattern", "^@@", "")
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    body_regex = replace(
        replace(_escape_regex(body, but="*^"), lit("*"), lit(".*")),
        lit("^"),
        lit(_SEPARATOR_PATTERN),
    )
    start_anchor = when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN_PATTERN)
    end_anchor = when(pattern.endswith("|"), r"\z")
    return patterns.filter(body != "").select(
        col("pattern").alias("name"),
        when(col("pattern").startswith("@@"), "allow")
        .otherwise("block")
        .alias("verdict"),
        lit(False).alias("is_site"),
        concat_ws("", lit("(?is)"), start_anchor, body_regex, end_anchor).alias(
            "regex"
        ),
        pattern.alias("literal"),
    )
