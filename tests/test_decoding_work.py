"""Tests that per-row transformations avoid expensive type conversions."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, sha2, xxhash64

from storelens.feeds import RUN_KEY, SEARCH
from storelens.operators.landed import fingerprints
from storelens.sources.behavior import inspect_responses
from storelens.sources.tables import read_table
from tests.comparing import to_sorted_rows
from tests.landing import make_block, make_element, make_response, run


def test_fingerprint_sums_hashes_exactly_without_per_row_decimal_cast(spark, capsys):
    df = (
        spark.range(5000)
        .select(col("id") % 7, lit(run(12)), "id")
        .toDF(*RUN_KEY, "clicks")
    )
    hash_sums = [
        F.sum(xxhash64(lit(salt), "clicks", lit(False)).cast("decimal(20,0)"))
        for salt in range(2)
    ]
    expected_df = df.groupBy("store_id").agg(
        sha2(concat_ws(":", count("*"), *hash_sums), 256).alias("response_hash")
    )
    actual_df = fingerprints(SEARCH, df)
    assert to_sorted_rows(actual_df, *expected_df.columns) == to_sorted_rows(
        expected_df, *expected_df.columns
    )
    actual_df.explain("formatted")
    (partial_agg,) = re.findall(r"Functions.*partial_sum.*", capsys.readouterr().out)
    assert "decimal" not in partial_agg


def test_metric_sizes_of_malformed_body_avoid_reserializing_arrays(
    spark, landing, capsys
):
    non_list_values = {"Null": None, "Text": "null", "Number": 0, "Object": {}}
    blocks = [
        {"metricName": name, "information": value}
        for name, value in non_list_values.items()
    ]
    body = [
        make_block("Traffic", make_element(), make_element()),
        {"metricName": "Absent"},
        *blocks,
        None,
        7,
    ]
    landing.add("behavior_responses", make_response(1, 1, run(12), body))
    inspected_df = inspect_responses(
        read_table(spark, landing.folder, "behavior_responses")
    )
    sizes_df = inspected_df.select("metric_names", "metric_sizes")
    assert tuple(sizes_df.first()) == (["Absent", "Null", "Traffic"], [0, 0, 2])
    sizes_df.explain("formatted")
    assert "StructField(information,StringType" not in capsys.readouterr().out
