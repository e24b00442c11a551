"""Publishing stored tables to a shared catalog or JDBC database."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.frames import create_empty_df, to_ddl_schema
from landfall.sinks.tables import ParquetTable

# Session settings. Everything under the JDBC prefix, such as `url` and `user`, is a JDBC option.
JDBC_SETTINGS_PREFIX = "spark.landfall.jdbc."
CATALOG_DATABASE_SETTING = "spark.landfall.catalogDatabase"


class Database(Protocol):
    """A publishing target where consumers query tables by name."""

    def publish(self, tables: Sequence[ParquetTable]) -> None:
        """Publish the current contents of each table under its name."""

    def read(self, name: str) -> DataFrame:
        """Read a published table as a downstream consumer would."""

    def is_shared(self) -> bool:
        """Return whether the database is persistent and visible to other applications."""


def get_configured_database(spark: SparkSession, catalog_location: str) -> Database:
    """Return the JDBC database configured in the session, falling back to a catalog database."""
    options = {
        name.removeprefix(JDBC_SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_SETTINGS_PREFIX)
    }
    if "url" in options:
        return JdbcDatabase(spark, options.pop("url"), options)
    name = spark.conf.get(CATALOG_DATABASE_SETTING, "landfall")
    return CatalogDatabase(spark, name, catalog_location)


class CatalogDatabase:
    """A database in the session's catalog, which on a cluster is the shared metastore.

    Tables are registered in place, so no data is copied regardless of size, and any engine that
    uses the metastore can read them in parallel.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location

    def publish(self, tables: Sequence[ParquetTable]) -> None:
        """Register each table and its partitions as an external table.

        An already registered table only has new partitions added, so it stays available to readers.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION :location",
            {"location": self.location},
        )
        for table in tables:
            self._register(table)

    def read(self, name: str) -> DataFrame:
        """Read a published table through the catalog."""
        return self.spark.table(f"`{self.name}`.`{name}`")

    def is_shared(self) -> bool:
        """Return whether the catalog is backed by a metastore rather than held in memory."""
        return self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"

    def _register(self, table: ParquetTable) -> None:
        catalog, layout = self.spark.catalog, table.layout
        name = f"`{self.name}`.`{layout.name}`"
        comment = f"Published from {table.path}"
        if catalog.tableExists(name):
            existing_table = catalog.getTable(name)
            # Dropping an external table only removes metadata; dropping other types deletes data.
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            columns = {
                column.name: column.dataType for column in catalog.listColumns(name)
            }
            if (existing_table.description, columns) != (comment, layout.columns):
                self.spark.sql(f"DROP TABLE {name}")

        ddl = f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl_schema(layout.columns)}) USING parquet"
        if layout.partition_by:
            ddl += f" PARTITIONED BY ({', '.join(layout.partition_by)})"
        params = {"path": table.path, "origin": comment}
        self.spark.sql(f"{ddl} LOCATION :path COMMENT :origin", params)
        if layout.partition_by:
            catalog.recoverPartitions(name)
        catalog.refreshTable(name)


class JdbcDatabase:
    """A relational database with transactional DDL, such as PostgreSQL.

    Publishing is blue-green: readers query views, each backed by `<name>_a` or `<name>_b`. A
    release loads the inactive tables and then switches all views in one transaction, so readers
    never see a partial load or a mix of releases, and a failed release leaves the last one live.
    """

    _LIVE_SLOT_TABLE = "landfall_live_slot"
    _DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "10000"}
    _LOAD_ATTEMPTS = 3

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.options = {**self._DEFAULT_OPTIONS, **(options or {})}

    def is_shared(self) -> bool:
        """Return True unless the URL points to an embedded in-memory database."""
        return not any(marker in self.url for marker in (":memory:", ":mem:"))

    def publish(self, tables: Sequence[ParquetTable]) -> None:
        """Load the tables using at most `numPartitions` connections, then switch the views."""
        slot = "b" if self._live_slot() == "a" else "a"
        for table in tables:
            self._load(
                table.read(), f"{table.layout.name}_{slot}", _indexed_column(table)
            )
        with self._transaction() as connection:
            statement = connection.createStatement()
            for table in tables:
                name, key = table.layout.name, _indexed_column(table)
                statement.execute(
                    f'CREATE INDEX {name}_{slot}_key ON {name}_{slot} ("{key}")'
                )
            for name in (table.layout.name for table in tables):
                if self._has_view(connection, name):
                    statement.execute(f'DROP VIEW "{name}"')
                statement.execute(
                    f'CREATE VIEW "{name}" AS SELECT * FROM {name}_{slot}'
                )
            statement.execute(f"DELETE FROM {self._LIVE_SLOT_TABLE}")
            statement.execute(f"INSERT INTO {self._LIVE_SLOT_TABLE} VALUES ('{slot}')")

    def read(self, name: str) -> DataFrame:
        """Read a published view."""
        return self._read(f'"{name}"')

    def _read(self, relation: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, relation, properties=self.options)

    def _live_slot(self) -> str | None:
        empty_df = create_empty_df(self.spark, {"slot": "string"})
        empty_df.write.jdbc(self.url, self._LIVE_SLOT_TABLE, "ignore", self.options)
        row = self._read(self._LIVE_SLOT_TABLE).first()
        return row.slot if row else None

    def _load(self, df: DataFrame, target: str, key: str) -> None:
        """Overwrite `target` and verify its row count, retrying on a mismatch.

        A task that commits just before its executor is lost is rerun, which duplicates its rows.
        """
        expected_count, max_key_length = df.agg(
            F.count("*"), F.max(F.octet_length(key))
        ).first()
        options = dict(self.options)
        if dict(df.dtypes)[key] == "string":
            # Not every database can index the unbounded text type that Spark uses by default.
            options["createTableColumnTypes"] = (
                f"`{key}` VARCHAR({max_key_length or 1})"
            )
        for _ in range(self._LOAD_ATTEMPTS):
            df.write.jdbc(self.url, target, "overwrite", options)
            (actual_count,) = self._read(
                f"(SELECT count(*) AS n FROM {target}) counted"
            ).first()
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{target} holds {actual_count} rows instead of {expected_count}"
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    @staticmethod
    def _has_view(connection, name: str) -> bool:
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), name, None
        )
        try:
            return result_set.next()
        finally:
            result_set.close()


def _indexed_column(table: ParquetTable) -> str:
    """Return the first column, which is the lookup key in every star schema table."""
    return next(iter(table.layout.columns))
