"""Access to a data mart's tables, rejected rows and reports under one root directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from airside.sources.folders import Folder
from airside.sources.scratch import new_scratch_path
from airside.sources.spec import Layout, TableSpec
from airside.sources.store import StoredTable

log = logging.getLogger(__name__)


class Mart:
    """Tables under one root directory. Without a root, they are deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "mart")

    def table(
        self, table: TableSpec | str, layout: Layout | None = None
    ) -> StoredTable:
        """Return a handle to a table by spec or name. The table does not have to exist yet."""
        if isinstance(table, TableSpec):
            table, layout = table.name, layout or table.layout
        return StoredTable(self.spark, f"{self.root}/{table}", layout or Layout())

    def rejected(self, name: str) -> StoredTable:
        """Return the table of rows rejected by the latest load of ``name``, with the reasons."""
        return self.table(f"rejected/{name}")

    def report(self, name: str) -> StoredTable:
        """Return a report table, where a job stores findings or metrics for manual review."""
        return self.table(f"reports/{name}")

    def warn_of(self, name: str, issues_df: DataFrame) -> None:
        """Write ``issues_df`` as a report and log a warning if it is not empty."""
        issue_count = self.report(name).replace(issues_df).count()
        if issue_count:
            log.warning(
                "%s: %d found, see %s/reports/%s", name, issue_count, self.root, name
            )

    def table_names(self) -> list[str]:
        """List the names of the tables that have been written."""
        names = Folder(self.spark, self.root).names("*")
        return [name for name in names if self.table(name).exists()]

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of the same name and return the names."""
        names = self.table_names()
        for name in names:
            self.table(name).read().createOrReplaceTempView(name)
        return names
