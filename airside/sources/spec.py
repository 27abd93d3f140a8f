"""Building blocks for table specifications: columns, constraints and storage layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``max_length`` and ``must_fit`` (a narrower decimal type) constrain its values. They are
    enforced by :mod:`airside.operators.quality` rather than by the storage type, so an oversized
    value is reported instead of failing the load. ``default`` is a SQL expression.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    must_fit: str | None = None
    default: str | None = None


def text(name: str, max_length: int | None = None, *, required: bool = False) -> Field:
    """Define a string column."""
    return Field(name, "string", required=required, max_length=max_length)


def times(*names: str) -> tuple[Field, ...]:
    """Define nullable ``timestamp_ntz`` columns."""
    return tuple(Field(name, "timestamp_ntz") for name in names)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``column`` is null or references the same-named column in ``parent``."""

    column: str
    parent: str


@dataclass(frozen=True)
class Layout:
    """Partitioning and sort order of a table's files, used for data skipping.

    ``partition_by`` writes one directory per value of a column. With ``hide_partition``, that
    column is used only for partitioning and is hidden from readers. ``sort_by`` sorts rows within
    each file, so Parquet statistics can skip row groups and pages. With ``clustered``, files are
    also range-partitioned in that order, at the cost of a shuffle.
    """

    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    clustered: bool = False
    hide_partition: bool = False

    def visible_schema(self, df: DataFrame) -> StructType:
        """Return the schema of ``df`` as readers see it, without any hidden partition column."""
        return (df.drop(self.partition_by) if self.hide_partition else df).schema

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df`` for writing, as the layout requires."""
        sort_cols = (
            [self.partition_by, *self.sort_by]
            if self.partition_by
            else list(self.sort_by)
        )
        if self.clustered:
            # The partition ID acts as a salt, so a skewed key can be spread across several files.
            df = df.repartitionByRange(*sort_cols, spark_partition_id())
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df


@dataclass(frozen=True)
class TableSpec:
    """A mart table definition. ``natural_key`` is a unique key in addition to the primary key."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    layout: Layout = Layout()

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.fields if field.required]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The natural key and the primary key, where defined."""
        return [key for key in (self.natural_key, self.primary_key) if key]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the fields with the given names."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)
