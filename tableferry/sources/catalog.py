"""Source and target backed by a Spark catalog schema, independent of table format.

To replace a table, the new data is staged as an external table in a new directory under the schema location, then
renamed into place. No files are deleted: the old table's directory is left for a retention job to clean up.
"""

import logging
import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.sql import ident
from tableferry.session import materialize
from tableferry.sources.target import StagedWrite

logger = logging.getLogger(__name__)


class CatalogSchema:
    def __init__(self, spark: SparkSession, schema: str, table_format: str = "parquet"):
        self._spark = spark
        self._schema = schema
        self._format = table_format

    def table_names(self) -> list[str]:
        names = (
            table.name
            for table in self._spark.catalog.listTables(self._schema)
            if not table.isTemporary
        )
        return sorted(
            {
                name.removesuffix("__retired")
                for name in names
                if not _is_staging_name(name)
            }
        )

    def exists(self, table: str) -> bool:
        return self._has(table) or self._has(_retired_table_name(table))

    def read(self, table: str) -> DataFrame:
        """Read the table, falling back to its retired version if a swap was interrupted between the two renames."""
        is_retired = not self._has(table) and self._has(_retired_table_name(table))
        return self._spark.table(
            self._name(_retired_table_name(table) if is_retired else table)
        )

    def count(self, table: str) -> int:
        return self.read(table).count()

    def prepare(
        self, table: str, df: DataFrame, increment: str | None = None
    ) -> StagedWrite:
        if increment is not None:
            return StagedWrite(partial(self._append, table, materialize(df)))
        staging_table = _new_staging_name(table)
        staging_path = f"{self._spark.catalog.getDatabase(self._schema).locationUri}/{staging_table}"
        df.write.saveAsTable(self._name(staging_table), self._format, path=staging_path)
        return StagedWrite(
            partial(self._swap, table, staging_table),
            partial(self._forget, staging_table),
        )

    def _append(self, table: str, df: DataFrame) -> None:
        self._settle(table)
        df.write.saveAsTable(self._name(table), self._format, "append")

    def _swap(self, table: str, staging_table: str) -> None:
        self._settle(table)
        try:
            if self._has(table):
                self._rename(table, _retired_table_name(table))
            self._rename(staging_table, table)
        finally:
            self._settle(table)

    def _settle(self, table: str) -> None:
        """Complete or roll back a swap: unregister the retired table if it was replaced, otherwise restore it."""
        if not self._has(table) and self._has(_retired_table_name(table)):
            self._rename(_retired_table_name(table), table)
        self._forget(_retired_table_name(table))

    def _forget(self, table: str) -> None:
        """Drop an external table. A managed table is renamed instead, because dropping it would delete its files."""
        if not self._has(table):
            return
        if self._spark.catalog.getTable(self._name(table)).tableType == "EXTERNAL":
            self._spark.sql(f"DROP TABLE {self._name(table)}")
        else:
            self._rename(table, backup_table := _new_staging_name(table))
            logger.warning(
                "%s holds replaced rows; drop it once nobody needs them",
                self._name(backup_table),
            )

    def _rename(self, table: str, new_name: str) -> None:
        self._spark.sql(
            f"ALTER TABLE {self._name(table)} RENAME TO {self._name(new_name)}"
        )

    def _has(self, table: str) -> bool:
        return self._spark.catalog.tableExists(self._name(table))

    def _name(self, table: str) -> str:
        return f"{self._schema}.{ident(table)}"


def _retired_table_name(table: str) -> str:
    return f"{table}__retired"


def _new_staging_name(table: str) -> str:
    return f"{table}__{uuid.uuid4().hex[:16]}"


def _is_staging_name(name: str) -> bool:
    return bool(re.fullmatch(".*__[0-9a-f]{16}", name))
