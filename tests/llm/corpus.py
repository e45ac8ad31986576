"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Texts with no words, unusual whitespace, multibyte characters or one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "A\u00a0b \0 \x1c",
    "📦 É e\u0301 İ",
    "x" * 70_000,
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key count size score start end doc row draw first shard block fingerprint component_id passages
    target repeats weight offset sequence_id identity place lang_pred host path rule verdict
    permutation rank query_id n_links kept words seed _row _rows _salt _key
""".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema, padding short rows with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate deterministic random words that are unlikely to overlap across seeds."""
    rng = Random(str(seed))
    return [f"w{rng.randrange(10**7)}" for _ in range(num_words)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
