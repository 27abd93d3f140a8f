"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place exposes partial data to readers and loses the table if the
job fails. Instead, each write goes to a new directory and is committed by a small version file that
lists the table's directories::

    scd2_history/_versions/0000000002.json
    scd2_history/write=w5f0c.../bucket=0/part-00000.parquet
    scd2_history/write=w91ab.../bucket=1/part-00000.parquet

Readers use the latest version file, so uncommitted writes are never visible. Each table supports
only one writer at a time.
"""

import json
import time
from collections import Counter, deque
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airside.sources.folders import Folder
from airside.sources.literals import empty_table
from airside.sources.spec import Layout

# A long-running writer deletes directories it wrote itself once they have been unreferenced for
# this long. Readers of an older version must finish within this retention period.
RETENTION_SETTING = "spark.airside.retentionHours"
DEFAULT_RETENTION_HOURS = 24

VersionMetadata = Mapping[str, object]
QualityCheck = Callable[[DataFrame], None]


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. ``notes`` holds writer metadata, such as its last batch."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    notes: VersionMetadata = field(default_factory=dict)

    def folders_of(self, partitions: Collection[object]) -> list[str]:
        """Return the directories for the given partition values."""
        partition_values = {str(value) for value in partitions}
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class StoredTable:
    """A versioned Parquet table at a given path."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._layout = layout
        self._written: set[str] = set()
        self._superseded: deque[tuple[float, set[str]]] = deque()

    def version(self) -> TableVersion:
        """Return the latest version, or version 0 if the table has never been written."""
        filename = self._folder.last_name("_versions/*.json")
        if filename is None:
            return TableVersion()
        return TableVersion(
            **json.loads(self._folder.read_text(f"_versions/{filename}"))
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def partitions(self) -> Counter[str]:
        """Count the directories per partition value, keyed by the value as written in the path."""
        return Counter(
            _parse_partition_value(folder) for folder in self.version().folders
        )

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect it within the retention period.

        Passing ``partitions`` prunes all other partitions without listing their files.
        """
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        folders = (
            version.folders if partitions is None else version.folders_of(partitions)
        )
        return self._read(folders, StructType.fromJson(version.schema))

    def partition_sizes(self, partitions: Collection[object]) -> dict[object, int]:
        """Return row counts from the Parquet footers for ``partitions``, omitting empty ones."""
        version = self.version()
        if not (folders := version.folders_of(partitions)):
            return {}
        df = self._scan(folders, StructType.fromJson(version.schema))
        return dict(df.groupBy(self._layout.partition_by).count().collect())

    def replace(
        self,
        rows: DataFrame,
        check: QualityCheck | None = None,
        notes: VersionMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage.

        ``check`` validates the written rows before the commit. If it raises, the table is left
        unchanged.
        """
        base_version = self.version()
        schema = self._layout.visible_schema(rows)
        folders = self._write(rows)
        written_df = self._read(folders, schema)
        if check:
            check(written_df)
        self._publish(base_version, schema, folders, notes)
        return written_df

    def append(self, rows: DataFrame, check: QualityCheck | None = None) -> DataFrame:
        """Append ``rows`` unless ``check`` raises, and return only the new rows, as stored."""
        base_version = self.version()
        schema = self._unchanged_schema(base_version, rows)
        folders = self._write(rows)
        written_df = self._read(folders, schema)
        if check:
            check(written_df)
        self._publish(
            base_version, schema, base_version.folders + folders, base_version.notes
        )
        return written_df

    def replace_partitions(
        self,
        partitions: Collection[object],
        rows: DataFrame,
        notes: VersionMetadata | None = None,
    ) -> None:
        """Atomically truncate ``partitions`` and append ``rows``, leaving other files untouched."""
        base_version = self.version()
        schema = self._unchanged_schema(base_version, rows)
        replaced_folders = set(base_version.folders_of(partitions))
        retained_folders = [
            folder for folder in base_version.folders if folder not in replaced_folders
        ]
        self._publish(base_version, schema, retained_folders + self._write(rows), notes)

    def unused_folders(self) -> list[str]:
        """List the paths of superseded partitions and uncommitted writes, for a retention job.

        In-progress writes are also uncommitted, so call this only when no job is writing to the
        table. The library itself never deletes data written by an earlier run.
        """
        referenced = set(self.version().folders)
        partially_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        folders = []
        for write_dir in self._folder.names("write=*"):
            if write_dir in partially_referenced:
                folders += [
                    f"{write_dir}/{partition}"
                    for partition in self._folder.names(f"{write_dir}/*=*")
                ]
            else:
                folders.append(write_dir)
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _unchanged_schema(self, version: TableVersion, rows: DataFrame) -> StructType:
        incoming_schema = self._layout.visible_schema(rows)
        table_schema = (
            StructType.fromJson(version.schema) if version.number else incoming_schema
        )
        if table_schema.simpleString() != incoming_schema.simpleString():
            raise ValueError(
                f"{self.path} holds {table_schema.simpleString()}, not {incoming_schema.simpleString()}"
            )
        return incoming_schema

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self._spark, schema)
        return self._scan(folders, schema).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        partition_col = self._layout.partition_by
        self._layout.arrange(rows).write.parquet(
            f"{self.path}/{write_dir}", partitionBy=partition_col
        )
        if partition_col:
            folders = [
                f"{write_dir}/{partition}"
                for partition in self._folder.names(f"{write_dir}/{partition_col}=*")
            ]
        else:
            folders = [write_dir]
        self._written.update(folders)
        return folders

    def _publish(
        self,
        base_version: TableVersion,
        schema: StructType,
        folders: list[str],
        notes: VersionMetadata | None,
    ) -> None:
        new_version = TableVersion(
            base_version.number + 1, schema.jsonValue(), folders, dict(notes or {})
        )
        self._folder.publish_text(
            f"_versions/{new_version.number:010d}.json", json.dumps(asdict(new_version))
        )

        now = time.monotonic()
        retention_hours = float(
            self._spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_HOURS))
        )
        while (
            self._superseded and now - self._superseded[0][0] >= retention_hours * 3600
        ):
            for folder in self._superseded.popleft()[1]:
                self._folder.remove(folder)
                self._written.discard(folder)
        self._superseded.append(
            (now, self._written.intersection(base_version.folders) - set(folders))
        )
