"""Synthetic test documents and helpers for tokenising and querying them."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import make_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row document count label fingerprint kind kept fences n_words origin copies size key rank "
    "partition shard slot host path rule verdict digest seed matches item positive _salt"
).split()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def generate_text(seed: object, num_words: int = 80) -> str:
    """Generate random words of four to six letters. Each seed gives a different, reproducible text."""
    rng = random.Random(repr(seed))
    word_letters = (
        rng.choices("adeiklmnorstu", k=rng.randint(4, 6)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_letters))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and optional language and source."""
    return make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, a column with a dotted name and a map column."""
    extra_columns = [
        lit("mine").alias(name)
        for name in [*CLASHING_COLUMNS, "a.b"]
        if name not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


# Nulls in every column, empty and very long texts, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "web"),
    (2, None, "en", "web"),
    (3, "", None, "web"),
    (4, " \t\n\v\f\r", "en", None),
    (5, generate_text(5), None, None),
    (6, generate_text(6), "de", "books"),
    (6, generate_text(6), "de", "books"),
    (7, generate_text("7a"), "en", "web"),
    (7, generate_text("7b"), "en", "web"),
    (None, generate_text(8), "en", "web"),
    (None, None, None, None),
    (9, generate_text(9, 200_000), "en", "web"),
    (-10, "x" * 100_000, "en", "web"),
    (11, "É\u00a0ß \x1c\x00 \U0001f600\u0085 A", "fr", "\U0001f600"),
]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()
