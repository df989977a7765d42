"""Parse behavior responses: a JSON array of metric blocks, each with a list of elements.

All transformations are row-wise, need no shuffle and also work on streams. A regular body is parsed directly
into the fields that a job needs. Only an irregular body is also parsed into the variant column `payload`.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    flatten,
    forall,
    format_string,
    get,
    inline,
    is_variant_null,
    isnotnull,
    lit,
    make_valid_utf8,
    map_keys,
    octet_length,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from storelens.functions.columns import (
    evaluate_once,
    first_matching_label,
    is_true,
    array_or_empty,
    lookup,
    text_or_empty,
)
from storelens.functions.documents import (
    cast_document,
    parse_json_lenient,
    parse_document,
    parse_json_strict,
)
from storelens.functions.numbers import zero_if_null, readable_number
from storelens.functions.text import canonical_url, device_class
from storelens.packs import (
    CELL_DIMENSIONS,
    DIMENSIONS,
    MEASURES,
    NUMERIC_FIELDS,
    PACKS,
    SNAPSHOT_KEY,
    TRUNCATION_ROWS,
    Dimension,
)

USABLE = "usable"
ERROR_BODY_BYTES = 200

_MEASURED_FIELDS = sorted({measure.field for measure in MEASURES})


def _body_schema(information_type: str) -> str:
    return f"array<struct<metricName: string, information: {information_type}>>"


def _build_projected_schema(
    dimensions: Sequence[Dimension], numeric_fields: Sequence[str]
) -> str:
    """Build a body schema with only the given dimensions and numeric fields, reading numbers as strings."""
    # Read keys that have a fallback as variants, the only type that distinguishes a JSON null from a missing key.
    types = {
        key: "string" if key == dim.keys[-1] else "variant"
        for dim in dimensions
        for key in dim.keys
    }
    fields = ", ".join(
        f"`{key}`: {dtype}"
        for key, dtype in (types | dict.fromkeys(numeric_fields, "string")).items()
    )
    return _body_schema(f"array<struct<{fields}>>")


def _key_columns(dimension: Dimension) -> list[str]:
    """Return a numbered column name per dimension key, since names like 'Url' and 'URL' would collide."""
    return [f"{dimension.column}_{position}" for position in range(len(dimension.keys))]


def _field_columns(
    dimensions: Sequence[Dimension], numeric_fields: Sequence[str]
) -> list[str]:
    return [
        *(name for dimension in dimensions for name in _key_columns(dimension)),
        *numeric_fields,
    ]


def _metric_name(block: Column) -> Column:
    return coalesce(block["metricName"], lit("unknown"))


def is_known_pack() -> Column:
    """Return whether `query_pack` exactly matches a pack that we request."""
    return col("query_pack").isin(*PACKS)


def is_usable() -> Column:
    """Return whether a triaged response has status 200 and a JSON array body."""
    return col("verdict") == USABLE


def _parse_responses(
    responses: DataFrame, schema: str, has_expected_shape: Callable[[Column], Column]
) -> DataFrame:
    """Parse the body into `blocks`, with null for values that do not match the schema, and add the `triage` columns."""
    status = col("http_status")
    is_success = is_true((status == 200) & (col("body") != ""))
    needs_fallback = is_success & ~is_true(has_expected_shape(col("fitting")))
    rules = {
        "http_failure": ~is_success,
        USABLE: isnotnull("blocks"),
        "invalid_payload": isnotnull("payload"),
    }
    excerpt = substring(text_or_empty("body").cast("binary"), 1, ERROR_BODY_BYTES).cast(
        "string"
    )
    triage_columns = {
        "verdict": first_matching_label(rules, otherwise="invalid_json"),
        "retryable": status >= 500,
        "error_text": when(
            ~is_success,
            format_string("http_status=%d; body=%s", status, make_valid_utf8(excerpt)),
        ),
    }
    return (
        evaluate_once(
            responses,
            "fitting",
            parse_json_strict(when(is_success, col("body")), schema),
        )
        .transform(
            evaluate_once, "payload", parse_document(when(needs_fallback, col("body")))
        )
        .transform(
            evaluate_once,
            "blocks",
            coalesce("fitting", cast_document("payload", schema)),
        )
        .withColumns(triage_columns)
        .drop("fitting")
    )


def triage(responses: DataFrame) -> DataFrame:
    """Add each response's `verdict` and `retryable` flag, and an `error_text` for HTTP failures or empty bodies.

    Only server and network errors are retryable; retrying any other failure would waste quota.
    """
    return _parse_responses(responses, "array<struct<>>", isnotnull).drop(
        "payload", "blocks"
    )


def _block_sizes() -> Column:
    """Return the name and row count of each block with a row array, sorted by name and descending position.

    Missing or null `information` counts as an empty array. Blocks with any other non-array value are skipped.
    """

    def build_size_entry(pair: Column, position: Column) -> Column:
        block = pair["blocks"]
        is_missing = pair["received"].isNull() | is_variant_null(pair["received"])
        has_row_array = block.isNotNull() & (
            block["information"].isNotNull() | is_missing
        )
        size = zero_if_null(array_size(block["information"])).cast("bigint")
        entry = struct(
            _metric_name(block).alias("name"),
            (-position).alias("age"),
            size.alias("size"),
        )
        return when(has_row_array, entry)

    raw_information = array_or_empty(
        cast_document("payload", _body_schema("variant"))["information"]
    ).alias("received")
    return sort_array(
        array_compact(
            transform(arrays_zip("blocks", raw_information), build_size_entry)
        )
    )


def _element_keys(blocks_of_maps: Column) -> Column:
    elements = array_compact(flatten(array_compact(blocks_of_maps["information"])))
    return array_distinct(
        flatten(transform(elements, lambda element: map_keys(element)))
    )


def _has_requested_dimensions(columns: Sequence[str], blocks: Column) -> Column:
    """Return whether every block has an array and some element (usually the first) has all requested dimensions set."""
    fields = ", ".join(f"{name}: string" for name in columns)

    def has_all_requested(item: Column) -> Column:
        element = item.try_cast(f"struct<{fields}>")
        has_value = {
            dimension.name: coalesce(
                *[element[name] for name in _key_columns(dimension)]
            ).isNotNull()
            for dimension in CELL_DIMENSIONS
        }
        pack_checks = {
            pack: reduce(and_, map(has_value.get, names), lit(True))
            for pack, names in PACKS.items()
        }
        return coalesce(
            *[
                when(col("query_pack") == pack, check)
                for pack, check in pack_checks.items()
            ]
        )

    all_have_arrays = forall(blocks, lambda block: block["information"].isNotNull())
    return all_have_arrays & exists(
        blocks, lambda block: exists(block["information"], has_all_requested)
    )


def _detect_schema_drift(keys: Column) -> dict[str, Column]:
    """Return columns reporting the requested dimensions missing from `keys`. Null `keys` means no drift."""
    dimension_by_key = {
        key: dimension.name for dimension in CELL_DIMENSIONS for key in dimension.keys
    }
    observed = transform(keys, lambda key: lookup(dimension_by_key, key))
    missing = array_or_empty(array_except(lookup(PACKS, "query_pack"), observed))
    return {"schema_mismatch": array_size(missing) > 0, "missing_dimensions": missing}


def inspect_response_keys(responses: DataFrame) -> DataFrame:
    """Triage each response and add schema drift columns and `unknown_keys` (neither dimensions nor numeric fields)."""
    known_keys = [
        *NUMERIC_FIELDS,
        *(key for dimension in DIMENSIONS for key in dimension.keys),
    ]
    parsed = _parse_responses(
        responses, _body_schema("array<map<string, string>>"), isnotnull
    )
    columns = _detect_schema_drift(col("keys")) | {
        "unknown_keys": sort_array(array_except("keys", lit(known_keys)))
    }
    return parsed.withColumn("keys", _element_keys(col("blocks"))).withColumns(columns)


def inspect_responses(responses: DataFrame, for_long_rows: bool = False) -> DataFrame:
    """Triage each response and add `blocks`, metric sizes, truncation and schema drift flags, and `is_clean`.

    A metric that reaches the source's row limit has probably been truncated. Schema drift means that no element
    has a key for one of the requested dimensions, for example after the source renames it. The blocks contain
    only the fields needed for facts, or all known fields if `for_long_rows` is set.
    """
    fields = (
        (DIMENSIONS, NUMERIC_FIELDS)
        if for_long_rows
        else (CELL_DIMENSIONS, _MEASURED_FIELDS)
    )
    block_sizes = col("sized_blocks")
    # Only the keys are needed, so use an empty struct type to avoid converting the values.
    payload_keys = _element_keys(
        cast_document("payload", _body_schema("array<map<string, struct<>>>"))
    )

    def is_last_block_for_metric(entry: Column, position: Column) -> Column:
        return ~entry["name"].eqNullSafe(get(block_sizes, position - 1)["name"])

    return (
        _parse_responses(
            responses,
            _build_projected_schema(*fields),
            partial(_has_requested_dimensions, _field_columns(*fields)),
        )
        .transform(evaluate_once, "sized_blocks", _block_sizes())
        .withColumn("metrics", F.filter(block_sizes, is_last_block_for_metric))
        .withColumns(
            {
                "metric_names": col("metrics.name"),
                "metric_sizes": col("metrics.size"),
                "row_count": aggregate(
                    "metrics.size", lit(0).cast("bigint"), lambda acc, x: acc + x
                ),
                "largest_metric_rows": zero_if_null(array_max("metrics.size")),
                **_detect_schema_drift(payload_keys),
                "response_hash": sha2("body", 256),
                "response_bytes": octet_length("body").cast("bigint"),
            }
        )
        .withColumn("truncation_risk", col("largest_metric_rows") >= TRUNCATION_ROWS)
        .withColumn(
            "is_clean", is_usable() & ~col("truncation_risk") & ~col("schema_mismatch")
        )
        .drop("payload", "sized_blocks", "metrics")
    )


def _explode_blocks(responses: DataFrame, blocks: Column) -> DataFrame:
    """Explode blocks into one row per `item`, including non-objects, with at least one row per response."""
    block_rows = responses.select(
        "*", posexplode_outer(blocks).alias("block_index", "block")
    )
    block_rows = block_rows.withColumn("metric_name", _metric_name(col("block")))
    return block_rows.select(
        "*", posexplode_outer("block.information").alias("row_index", "item")
    )


def _first_present(columns: Sequence[str]) -> Column:
    """Return the string value of the first dimension key that is present, even if its value is null."""
    *preferred, last = [col(name) for name in columns]
    return reduce(
        lambda fallback, value: when(
            value.isNotNull(), value.try_cast("string")
        ).otherwise(fallback),
        reversed(preferred),
        last,
    )


def _extract_fields(
    df: DataFrame,
    item: Column,
    dimensions: Sequence[Dimension],
    numeric_fields: Sequence[str],
) -> DataFrame:
    """Add an `is_element` flag, a column per dimension and a string column per numeric field."""
    fields = inline(array(item)).alias(*_field_columns(dimensions, numeric_fields))
    values = {
        dimension.column: _first_present(_key_columns(dimension))
        for dimension in dimensions
    }
    return df.select("*", item.isNotNull().alias("is_element"), fields).withColumns(
        values
    )


def with_normalized_dimensions(df: DataFrame) -> DataFrame:
    """Add `canonical_url` and `device`, normalized from the raw values."""
    return df.withColumns(
        {
            "canonical_url": canonical_url("raw_url"),
            "device": device_class("raw_device"),
        }
    )


def dimension_values(usable_responses: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per element, parsing only the given dimension."""
    items = _explode_blocks(
        usable_responses,
        parse_json_lenient("body", _build_projected_schema([dimension], [])),
    )
    return _extract_fields(items, col("item"), [dimension], []).filter("is_element")


def extract_measurements(inspected: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per element with its position, its dimensions and the `value` of its metric's measure.

    If `keep_empty` is set, non-element rows are kept too, so that every response has at least one row.
    """
    df = _extract_fields(
        _explode_blocks(inspected, col("blocks")),
        col("item"),
        CELL_DIMENSIONS,
        _MEASURED_FIELDS,
    )
    raw_values = [
        when(col("metric_name") == measure.metric, col(measure.field))
        for measure in MEASURES
    ]
    df = df.withColumn("value", coalesce(*raw_values)).withColumn(
        "value", readable_number("value")
    )
    return df if keep_empty else df.filter("is_element")


def _with_raw_json(blocks: Column) -> Column:
    """Return the blocks with each item as a struct of its parsed `fields` and its raw JSON `text`.

    The raw JSON needs a separate parse. Deriving both from a single variant parse is slower.
    """

    def zip_items(block: Column, raw_block: Column) -> Column:
        items = arrays_zip(
            block["information"].alias("fields"), raw_block["information"].alias("text")
        )
        return struct(
            block["metricName"].alias("metricName"), items.alias("information")
        )

    return zip_with(
        blocks, parse_json_lenient("body", _body_schema("array<string>")), zip_items
    )


def build_metric_rows(responses: DataFrame) -> DataFrame:
    """Build long-format rows for storage: each element's parsed numbers and its raw JSON, including unknown keys.

    A body that is not a JSON array yields no rows, so responses with status 200 need no prior triage. If they
    come from `inspect_responses` with `for_long_rows` set, the parsed blocks are reused.
    """
    is_inspected = "blocks" in responses.columns
    blocks = (
        col("blocks")
        if is_inspected
        else parse_json_lenient(
            "body", _build_projected_schema(DIMENSIONS, NUMERIC_FIELDS)
        )
    )
    items = _explode_blocks(responses, _with_raw_json(blocks))
    fields = sorted(NUMERIC_FIELDS)
    df = _extract_fields(items, col("item.fields"), DIMENSIONS, NUMERIC_FIELDS).filter(
        "is_element"
    )
    df = with_normalized_dimensions(df).withColumn(
        "numbers", array(*map(readable_number, fields))
    )
    return df.select(
        "response_id",
        "block_index",
        "row_index",
        *SNAPSHOT_KEY,
        "metric_name",
        "raw_url",
        "canonical_url",
        "raw_device",
        "device",
        "channel",
        "traffic_source",
        "medium",
        "campaign",
        "country_region",
        "os",
        "browser",
        F.filter(
            lit(fields), lambda _, position: get("numbers", position).isNotNull()
        ).alias("numeric_names"),
        array_compact("numbers").alias("numeric_values"),
        col("item.text").alias("raw_json"),
    )


def extract_stored_measurements(metric_rows: DataFrame) -> DataFrame:
    """Extract the same values as `extract_measurements`, from long-format rows instead of response bodies."""
    field = lookup(
        {measure.metric: measure.field for measure in MEASURES}, "metric_name"
    )
    position = array_position("numeric_names", field).cast("int")
    return metric_rows.withColumn("value", get("numeric_values", position - 1))
