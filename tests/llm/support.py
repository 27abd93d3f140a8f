"""Helpers for building small test corpora. All of their text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airside.sources.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ne su ta vé ri do fa gü be".split()

# Edge cases: null, empty and blank texts, one very long word, and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x" * 5_000,
    "naïve café 🙂\x0bend\x1c\x01 <|endoftext|>",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "chunk bucket keep quality Score hits n_words label ids rank page count a.b".split()
)


def words(count: int, seed: int) -> list[str]:
    """Generate synthetic words, varied enough that no 5-gram repeats by chance."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    """Generate synthetic text made of eight-word sentences."""
    word_list = words(word_count, seed)
    return " ".join(
        " ".join(word_list[i : i + 8]).capitalize() + "."
        for i in range(0, word_count, 8)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_literal_df(spark, enumerate(texts), DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return {row[key]: row[column] for row in df.collect()}


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
