"""A catalog database of Parquet tables that are replaced without exposing partial writes."""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wayledger.session import get_shared_scratch_dir, unsorted_writes

_DYNAMIC_OVERWRITE = "partitionOverwriteMode"
_VERSION_PROPERTY = "wayledger.version"

# Suffixes of the internal tables used to replace a table or upsert into it.
_UNFINISHED = "__unfinished"
_SUCCESSOR = "__next"
_BASE = "__base"
_CHANGES = "__changes"


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain database, table or column name")
    return f"`{name}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in fields
    )


def _build_version_clause() -> str:
    return f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{uuid.uuid4().hex}')"


@dataclass(frozen=True)
class StagedTable:
    """New data for a table, fully written but not visible to readers until published."""

    table: str
    folder: str
    schema: StructType
    partition_by: str | None = None


class Warehouse:
    """Manages the tables of one database, which is created if it does not exist.

    A Spark overwrite deletes before it writes, so a failed one leaves an empty table. Instead, new
    data is staged in a directory the table is not using, and the catalog is then pointed at it.
    The directories rotate, so the previous version stays readable until the next replacement.
    Only one job may write to a warehouse at a time.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
        )
        self.folder = unquote(spark.catalog.getDatabase(database).locationUri).rstrip(
            "/"
        )
        self._finish_interrupted_swaps()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        database = f"wayledger_{uuid.uuid4().hex}"
        return cls(spark, database, f"{get_shared_scratch_dir(spark)}/{database}")

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        return self.spark.table(self.qualified(name))

    def version(self, *names: str) -> str:
        """Return a version token that changes before each warehouse write to any of the tables."""
        tables = (name + _CHANGES if self.has_changes(name) else name for name in names)
        queries = (
            f"SHOW TBLPROPERTIES {self.qualified(name)} ('{_VERSION_PROPERTY}')"
            for name in tables
        )
        return " ".join(self.spark.sql(query).first().value for query in queries)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view, which is recomputed whenever it is read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def attach(self, name: str, path: str) -> None:
        """Register a view over external Parquet data without copying or managing its files."""
        self.define_view(name, f"SELECT * FROM parquet.`{path.replace('`', '``')}`")

    def drop(self, name: str) -> None:
        """Drop a table from the catalog if it exists."""
        tables = [name]
        if self.has_changes(name):
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")
            tables = [name + _BASE, name + _CHANGES]
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def recreate(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Drop a table and recreate it empty."""
        self.drop(name)
        self._create(name, schema, partition_by)

    def add_columns(self, name: str, fields: Sequence[StructField]) -> None:
        """Add any columns missing from the table. They read as null for existing rows."""
        existing_cols = self.table(name).columns
        if missing_ddl := _format_columns_ddl(
            field for field in fields if field.name not in existing_cols
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({missing_ddl})"
            )

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self.publish([self.draft_table(name, df, partition_by)])

    def draft_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> StagedTable:
        """Stage ``df`` as the new contents of one table."""
        staging_dir = self._idle_folder([name])
        df.write.option(_DYNAMIC_OVERWRITE, "static").parquet(
            staging_dir, "overwrite", partition_by
        )
        return StagedTable(name, staging_dir, df.schema, partition_by)

    def replace_owned(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Like :meth:`replace`, but write a managed table, whose files are deleted on drop."""
        self.recreate(name + _UNFINISHED, df.schema, partition_by)
        with unsorted_writes(df.sparkSession):
            self.append(name + _UNFINISHED, df)
        self.drop(name + _SUCCESSOR)
        self._rename(name + _UNFINISHED, name + _SUCCESSOR)
        self.drop(name)
        self._rename(name + _SUCCESSOR, name)

    def draft(
        self,
        df: DataFrame,
        routing_col: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, StagedTable]:
        """Stage new contents for several tables in a single pass over ``df``.

        ``routing_col`` holds each row's target table; ``columns_by_table`` lists each table's columns.
        """
        staging_dir = self._idle_folder(list(columns_by_table))
        schema = df.schema
        output_cols = dict.fromkeys(
            column for columns in columns_by_table.values() for column in columns
        )
        writer = df.selectExpr(*output_cols, routing_col).write.option(
            _DYNAMIC_OVERWRITE, "static"
        )
        with unsorted_writes(df.sparkSession):
            writer.parquet(staging_dir, "overwrite", routing_col)
        staged_tables = {
            name: StagedTable(
                name,
                f"{staging_dir}/{routing_col}={name}",
                StructType([schema[c] for c in columns]),
            )
            for name, columns in columns_by_table.items()
        }
        empty_df = self.spark.range(0, numPartitions=1).toDF(routing_col)
        for staged in staged_tables.values():
            # Create the directory for tables that received no rows; "ignore" skips existing ones.
            empty_df.write.parquet(staged.folder, "ignore")
        return staged_tables

    def preview(self, staged: StagedTable) -> DataFrame:
        """Read a staged table for validation or downstream use before it is published."""
        return self.spark.read.schema(staged.schema).parquet(staged.folder)

    def publish(self, staged_tables: Iterable[StagedTable]) -> None:
        """Point each table at its staged data, in order. This is a metadata-only operation."""
        for staged in staged_tables:
            qualified_name = self.qualified(staged.table)
            if not self.has(staged.table):
                self._create(
                    staged.table, staged.schema, staged.partition_by, staged.folder
                )
            elif not staged.partition_by and self._can_point_at(staged):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET {_build_version_clause()}"
                )
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(staged.folder)}"
                )
                self.spark.catalog.refreshTable(qualified_name)
            else:
                successor = staged.table + _SUCCESSOR
                self.drop(successor)
                self._create(
                    successor, staged.schema, staged.partition_by, staged.folder
                )
                self.drop(staged.table)
                self._rename(successor, staged.table)

    def ensure(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create the table unless it exists. One with another layout must be empty to give way."""
        if not self.has(name):
            self._create(name, schema, partition_by)
        elif not self._has_layout(name, schema, partition_by):
            if not self.table(name).isEmpty():
                raise ValueError(
                    f"{self.database}.{name} already holds rows in another layout"
                )
            self.recreate(name, schema, partition_by)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to an existing table."""
        self._insert(name, df, overwrite=False)

    def add_changes(
        self, name: str, changes: DataFrame, key: str, version_cols: Sequence[str]
    ) -> None:
        """Upsert ``changes`` by ``key`` using merge-on-read, without rewriting existing data.

        Changes are appended to a separate table, and ``name`` becomes a view of the unchanged base
        rows plus the latest change for each key, ordered by ``version_cols``.
        Columns that exist only in ``changes`` are null for base rows. See :meth:`compact`.
        """
        if not self.has_changes(name):
            self.drop(name + _BASE)
            self.recreate(name + _CHANGES, changes.schema)
            base_cols = self.table(name).columns
            select_list = ", ".join(changes.columns)
            base_select_list = ", ".join(
                c if c in base_cols else f"NULL AS {c}" for c in changes.columns
            )
            base_table = self.qualified(name + _BASE)
            changes_table = self.qualified(name + _CHANGES)
            rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY {' DESC, '.join(version_cols)} DESC)"
            self._rename(name, name + _BASE)
            self.define_view(
                name,
                f"""SELECT {base_select_list} FROM {base_table} ANTI JOIN {changes_table} USING ({key}) UNION ALL
                SELECT {select_list} FROM (SELECT *, {rank_expr} AS _age FROM {changes_table}) WHERE _age = 1""",
            )
        self.append(name + _CHANGES, changes)

    def has_changes(self, name: str) -> bool:
        """Return whether changes were added since the table was last replaced or compacted."""
        tables_exist = self.has(name + _CHANGES) and self.has(name)
        return tables_exist and self._details(name)["Type"] == "VIEW"

    def compact(self, name: str) -> None:
        """Rewrite a table with its changes applied, so readers no longer need to merge them."""
        if self.has_changes(name):
            self.replace(name, self.table(name))

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Dynamically overwrite the partitions present in ``df``, leaving all others untouched.

        Spark commits the new files only after every task has succeeded, so ``df`` may be
        derived from the partitions that it replaces.
        """
        self.ensure(name, df.schema, partition_by)
        self._insert(name, df, overwrite=True)

    def partitions(self, name: str) -> list[str]:
        """Return the table's partition values as registered in the catalog."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(name)}"
        ).collect()
        return [row.partition.split("=", 1)[1] for row in partition_rows]

    def drop_partitions(
        self, name: str, partition_by: str, values: Iterable[str]
    ) -> None:
        """Drop the given partitions from the catalog if they exist."""
        column = _quote_identifier(partition_by)
        if partition_specs := ", ".join(
            f"PARTITION ({column} = {_quote_literal(value)})" for value in values
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {partition_specs}"
            )

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(new_name)}"
        )

    def _finish_interrupted_swaps(self) -> None:
        """Recover tables left missing by a job that stopped during a non-atomic table or view swap."""
        for suffix in (_SUCCESSOR, _BASE):
            query = (
                f"SHOW TABLES IN {_quote_identifier(self.database)} LIKE '*{suffix}'"
            )
            for table in (row.tableName for row in self.spark.sql(query).collect()):
                if not self.has(name := table.removesuffix(suffix)):
                    self._rename(table, name)

    def _insert(self, name: str, df: DataFrame, overwrite: bool) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET {_build_version_clause()}"
        )
        df.selectExpr(*self.table(name).columns).write.insertInto(
            self.qualified(name), overwrite
        )
        # Micro-batches write through their own session, leaving this one's cached metadata stale.
        self.spark.catalog.refreshTable(self.qualified(name))

    def _create(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None,
        location: str | None = None,
    ) -> None:
        clauses = [
            f"CREATE TABLE {self.qualified(name)} ({_format_columns_ddl(schema)}) USING parquet"
        ]
        if partition_by:
            clauses.append(f"OPTIONS ({_DYNAMIC_OVERWRITE} 'dynamic')")
            clauses.append(f"PARTITIONED BY ({_quote_identifier(partition_by)})")
        if location:
            clauses.append(f"LOCATION {_quote_literal(location)}")
        self.spark.sql(" ".join([*clauses, _build_version_clause()]))
        if location and partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def _details(self, name: str) -> dict[str, str]:
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def _has_layout(
        self, name: str, schema: StructType, partition_by: str | None
    ) -> bool:
        expected_fields = sorted(schema, key=lambda field: field.name == partition_by)
        if _format_columns_ddl(self.table(name).schema) != _format_columns_ddl(
            expected_fields
        ):
            return False
        details = self._details(name)
        if partition_by:
            return (
                _DYNAMIC_OVERWRITE.lower()
                in details.get("Storage Properties", "").lower()
            )
        return "# Partition Information" not in details

    def _can_point_at(self, staged: StagedTable) -> bool:
        """Return whether ``SET LOCATION`` alone can publish ``staged`` without orphaning files."""
        location = self._details(staged.table).get("Location")
        has_custom_location = location is not None and not location.endswith(
            f"/{staged.table}"
        )
        return has_custom_location and self._has_layout(
            staged.table, staged.schema, None
        )

    def _idle_folder(self, tables: Sequence[str]) -> str:
        """Return the first numbered directory, named after the first table, unused by ``tables``."""
        existing_tables = filter(
            self.has, [*tables, *(name + _BASE for name in tables)]
        )
        active_paths = [
            f"{self._details(name).get('Location')}/" for name in existing_tables
        ]
        candidates = (f"{tables[0]}.{len(tables)}.{index}" for index in count())
        unused_dir = next(
            name
            for name in candidates
            if not any(f"/{name}/" in path for path in active_paths)
        )
        return f"{self.folder}/{unused_dir}"
