"""Small DataFrames built from literal values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.sources.tables import TERMINALS

# Terminal names by code. Hardcoded because no source system provides them.
TERMINAL_NAMES = {
    "TN": "North terminal",
    "TS": "South terminal",
    "TE": "East terminal",
    "TW": "West terminal",
}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows.

    Passing the rows as an Arrow table embeds them in the query plan, so Spark knows their size and
    does not need a Python worker to read them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def terminals(spark: SparkSession) -> DataFrame:
    """Return the terminals lookup table."""
    return create_literal_df(spark, TERMINAL_NAMES.items(), TERMINALS.ddl)
