"""Helpers for small test corpora. All prose is generated from random syllables."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéö"
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "\x00nul\x00",
    "日本語 текст 😀 ÀÉÎ İß\u00a0x\u2028y",
]


def random_words(count: int, seed: object) -> list[str]:
    """Generate `count` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(word_count: int, seed: object) -> str:
    """Generate a sentence of random words."""
    return " ".join(random_words(word_count, seed)).capitalize() + "."


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_col: str = "doc_id",
) -> DataFrame:
    """Create a DataFrame of IDs and texts with multiple partitions."""
    records = pa.array(list(rows), pa.struct({id_col: pa.int64(), "text": pa.string()}))
    return spark.createDataFrame(pa.Table.from_struct_array(records)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.select(
        "*", *[lit("given").alias(name) for name in [*names, "given_0", "odd.name"]]
    )


def as_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, including nested structs."""
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dictionary keyed by ID, asserting that the IDs are unique."""
    rows = as_dicts(df)
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def load_sample_texts(input_dir: str, table: str = "documents") -> dict[int, str]:
    """Load the texts of a sample table, keyed by ID."""
    arrow_table = pq.read_table(f"{input_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
