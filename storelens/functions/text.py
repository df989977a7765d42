"""URL normalization, device classification and PII detection in free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    right,
    substr,
    substring_index,
    when,
)

from storelens.functions.columns import ColumnOrName, as_column, lookup, text_or_empty

# Maps lowercase device labels to device classes.
DEVICE_CLASSES = {
    "pc": "desktop",
    "desktop": "desktop",
    "mobile": "mobile",
    "chromemobile": "mobile",
    "mobile safari": "mobile",
    "tablet": "tablet",
}

# Heuristic patterns for email addresses and phone numbers.
EMAIL_PATTERN = r"[^\s@]+@[^\s@]+\.[^\s@]+"
PHONE_PATTERN = r"\+?\d[\d\s().-]{7,}\d"

# U+3000 is the highest whitespace code point in Unicode.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_SCHEME_AND_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:(?://[^/]*+)?|//[^/]++)"
_PATH_TAIL = r"(?:(?<!/)/++)?(?:;[^/]*+)?\z"


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def strip_query_string(url: ColumnOrName) -> Column:
    """Remove a URL's query string, which often contains tokens and email addresses."""
    return substring_index(url, "?", 1)


def _normalize_path(path: Column) -> Column:
    """Remove trailing slashes and path parameters. Most paths have neither and skip the regexes."""
    is_normalized = ~path.contains(";") & ~right(path, lit(1)).isin("/", "")
    return when(is_normalized, path).otherwise(
        regexp_replace(regexp_replace(path, _PATH_TAIL, ""), r"\A\z", "/")
    )


def canonical_url(url: ColumnOrName) -> Column:
    """Normalize a URL to a path-level key, returning an empty string for null or empty input.

    Lowercases the scheme and authority, and removes the fragment, query, path parameters and trailing slashes.
    Unlike `parse_url`, this accepts any input, since real URLs contain spaces, pipes and other invalid characters.
    """
    base_url = strip_query_string(substring_index(strip(nullif(url, lit(""))), "#", 1))
    origin = regexp_extract(base_url, _SCHEME_AND_AUTHORITY, 0)
    return text_or_empty(
        concat(lower(origin), _normalize_path(substr(base_url, length(origin) + 1)))
    )


def device_class(label: ColumnOrName) -> Column:
    """Map a device label to 'desktop', 'mobile' or 'tablet'. Unknown and null labels map to 'other'."""
    return coalesce(lookup(DEVICE_CLASSES, lower(strip(label))), lit("other"))


def looks_like_email(text: ColumnOrName) -> Column:
    """Check whether the text contains a likely email address, returning null for null input."""
    text = as_column(text)
    # Anchoring at the start of a token matches the same strings in linear instead of quadratic time.
    return text.contains("@") & text.rlike(rf"(?U)(?<![^\s@]){EMAIL_PATTERN}")


def looks_like_phone(text: ColumnOrName) -> Column:
    """Check whether the text contains a likely phone number, matching any Unicode digits."""
    return as_column(text).rlike(f"(?U){PHONE_PATTERN}")
