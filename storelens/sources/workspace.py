"""Per-user workspaces: tables in a shared catalog schema, plus a storage directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storelens.folders import get_checkpoint_dir
from storelens.settings import Settings

# Matches the suffix appended to a view's name to form the name of its backing table.
_VERSION_SUFFIX_PATTERN = "__[0-9a-f]{32}"
# The largest tables contain text, which Snappy compresses poorly because it has no entropy coding.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Workspace:
    """Stores tables as ``{schema}.{prefix}_{name}{postfix}``, so that users can share a schema.

    That name is a view over the table's latest version. Replacing a table writes a new backing table and then
    repoints the view in one atomic catalog operation, so after a failure at any point readers see either the old
    data or the new data. Concurrent writers to the same table are not supported.

    If ``buckets`` is set, tables that are usually joined together are bucketed by key into that many buckets.
    """

    spark: SparkSession
    schema: str
    folder: str
    prefix: str = Settings.prefix
    postfix: str = Settings.postfix
    buckets: int = Settings.buckets

    def __post_init__(self) -> None:
        # Fail fast on an invalid schema, prefix or postfix.
        self.table("table")

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: Settings) -> Workspace:
        return cls(
            spark,
            settings.schema,
            settings.folder,
            settings.prefix,
            settings.postfix,
            settings.buckets,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the shared checkpoint directory, for jobs that were not given one."""
        name = f"storelens_{uuid.uuid4().hex}"
        return cls(spark, name, f"{get_checkpoint_dir(spark)}/{name}")

    def settings(self, **sizes: int) -> Settings:
        return Settings(
            self.schema,
            self.folder,
            self.prefix,
            self.postfix,
            buckets=self.buckets,
            **sizes,
        )

    def stored_name(self, name: str) -> str:
        return f"{self.prefix}_{name}{self.postfix}"

    def table(self, name: str) -> str:
        """Return the qualified table name, validated as plain identifiers so it is safe to interpolate into SQL."""
        table_name = self.stored_name(name)
        if not all(
            re.fullmatch(r"\w+", part, re.ASCII)
            for part in (*self.schema.split("."), table_name)
        ):
            raise ValueError(f"Not a plain table name: {self.schema}.{table_name}")
        return f"{self.schema}.{table_name}"

    def path(self, name: str) -> str:
        """Return the directory for a non-catalog artifact, such as a volume, a model or streaming state."""
        return f"{self.folder}/files/{self.stored_name(name)}"

    def ensure_schema(self) -> None:
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION ?"
        self.spark.sql(statement, [f"{self.folder}/tables"])

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        comment: str,
        column_comments: Mapping[str, str] | None = None,
        bucket_by: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Create or replace a table with the given comments, and return it as read back from the catalog."""
        self.ensure_schema()
        if column_comments:
            rows = rows.select(
                [
                    col(c).alias(c, metadata={"comment": column_comments[c]})
                    for c in rows.columns
                ]
            )
        writer = rows.write
        if bucket_by and self.buckets:
            writer = rows.repartition(self.buckets, bucket_by).write.bucketBy(
                self.buckets, bucket_by
            )
        old_backing_tables = self._editions(name)
        backing_table = f"{self.table(name)}__{uuid.uuid4().hex}"
        writer.saveAsTable(
            backing_table, partitionBy=partition_by, compression=_COMPRESSION
        )
        self._switch(name, backing_table, comment)
        self._drop_editions(old_backing_tables)
        return self.read(name)

    def set_properties(self, name: str, properties: Mapping[str, str]) -> None:
        assignments = ", ".join(f":key{i} = :value{i}" for i in range(len(properties)))
        params = {f"key{i}": key for i, key in enumerate(properties)}
        params |= {f"value{i}": value for i, value in enumerate(properties.values())}
        self.spark.sql(
            f"ALTER {self._kind(name)} {self.table(name)} SET TBLPROPERTIES ({assignments})",
            params,
        )

    def properties(self, name: str) -> dict[str, str]:
        """Return the table's properties, or an empty dict if the table does not exist."""
        if not self.exists(name):
            return {}
        property_rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.table(name)}"
        ).collect()
        return {key: value for key, value in property_rows if key != "comment"}

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP {self._kind(name)} IF EXISTS {self.table(name)}")
        self._drop_editions(self._editions(name))

    def schema_tables(self) -> list[str]:
        """List the stored names of all users' tables in the schema, excluding backing tables."""
        return [
            table
            for table in self._listed("*")
            if not re.search(f"{_VERSION_SUFFIX_PATTERN}$", table)
        ]

    def _kind(self, name: str) -> str:
        """Return ``VIEW`` or ``TABLE``, since an external program may have created a regular table with this name."""
        return "VIEW" if self._listed(self.stored_name(name), "VIEWS") else "TABLE"

    def _switch(self, name: str, backing_table: str, comment: str) -> None:
        """Point the view at ``backing_table``. Existing properties describe the old data, so they are unset first."""
        view, exists = self.table(name), self.exists(name)
        if exists and self._kind(name) == "TABLE":
            self.spark.sql(f"DROP TABLE {view}")
            exists = False
        if not exists:
            self.spark.sql(
                f"CREATE VIEW {view} COMMENT ? AS SELECT * FROM {backing_table}",
                [comment],
            )
            return
        if keys := list(self.properties(name)):
            self.spark.sql(
                f"ALTER VIEW {view} UNSET TBLPROPERTIES ({', '.join('?' * len(keys))})",
                keys,
            )
        self.spark.sql(f"ALTER VIEW {view} AS SELECT * FROM {backing_table}")
        self.set_properties(name, {"comment": comment})

    def _editions(self, name: str) -> list[str]:
        """List the current backing table and any orphaned by an interrupted replacement."""
        view_name = self.stored_name(name).lower()
        return [
            table
            for table in self._listed(f"{view_name}__*")
            if re.fullmatch(view_name + _VERSION_SUFFIX_PATTERN, table)
        ]

    def _drop_editions(self, backing_tables: list[str]) -> None:
        for backing_table in backing_tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.schema}.{backing_table}")

    def _listed(self, pattern: str, object_type: str = "TABLES") -> list[str]:
        if not self.spark.catalog.databaseExists(self.schema):
            return []
        catalog_rows = self.spark.sql(
            f"SHOW {object_type} IN {self.schema} LIKE '{pattern}'"
        ).collect()
        return sorted(
            name for _, name, is_temporary in catalog_rows if not is_temporary
        )
