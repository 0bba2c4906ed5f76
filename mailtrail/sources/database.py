"""JDBC access to the service's relational database.

Database column names are case-sensitive camelCase. Times are stored as timestamps or, in databases
with no time-zone-aware type, as integer epoch microseconds; the column type determines which.
"""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType

from mailtrail.session import configure
from mailtrail.sources.schemas import SCHEMAS

SETTINGS_PREFIX = "spark.mailtrail.database."
PASSWORD_ENV_VAR = "MAILTRAIL_DATABASE_PASSWORD"
_JDBC_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """Connection settings. `column_names` overrides the default snake_case to camelCase mapping."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 8
    column_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Load settings from `spark.mailtrail.database.*` and the password from the environment."""

        def get_setting(name: str, default: str | None = None) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, default)

        if not get_setting("url"):
            raise ValueError(f"{SETTINGS_PREFIX}url is not set")
        renames = (
            pair.split("=")
            for pair in get_setting("columnNames", "").split(",")
            if pair
        )
        return cls(
            url=get_setting("url"),
            user=get_setting("user"),
            password=os.environ.get(PASSWORD_ENV_VAR),
            jdbc_class=get_setting("jdbcClass"),
            connections=int(get_setting("connections", str(cls.connections))),
            column_names={name.strip(): db_name.strip() for name, db_name in renames},
        )

    def column(self, name: str) -> str:
        """Map a mailtrail column name to its database column name."""
        first, *rest = name.split("_")
        return self.column_names.get(
            name, first + "".join(word.capitalize() for word in rest)
        )

    def options(self) -> dict[str, str]:
        optional = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {
            "url": self.url,
            **{name: value for name, value in optional.items() if value},
        }


class DatabaseTable:
    """A database table mapped to mailtrail's column names and types."""

    def __init__(
        self, spark: SparkSession, database: Database, table: str, schema_name: str
    ):
        self.spark = configure(spark)
        self.database = database
        self.table = table
        self.schema: StructType = SCHEMAS[schema_name]
        self._stored_types = {
            f.name: f.dataType for f in self._reader(dbtable=table).load().schema
        }

    def stored(self, name: str) -> Column:
        """Return the raw database column for `name`, for use in pushed-down predicates."""
        return F.col(self.database.column(name))

    def to_stored(self, name: str, value: Column) -> Column:
        """Convert a value to the database type of column `name`."""
        data_type = self._stored_type(name)
        return (F.unix_micros(value) if self._holds_micros(name) else value).cast(
            data_type
        )

    def read(
        self, predicate: Column | None = None, partition_column: str = "id"
    ) -> DataFrame:
        """Read the table over parallel connections, range-partitioned by `partition_column`."""
        column = _quote_identifier(self.database.column(partition_column))
        bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.table}"
        bounds = self._reader(query=bounds_query).load()
        lower_bound, upper_bound = bounds.select(
            *(F.col(c).cast("string") for c in bounds.columns)
        ).first()
        reader = self._reader(dbtable=self.table, fetchsize=_JDBC_FETCH_SIZE)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.database.connections,
            )
        df = reader.load() if predicate is None else reader.load().filter(predicate)
        return df.select(
            *(self._from_stored(name).alias(name) for name in self.schema.names)
        )

    def update(self, changes: DataFrame, key: str, expecting: Mapping[str, str]) -> int:
        """Atomically apply `changes` to the rows matching `key` and return the updated row count.

        Executors load a staging table in parallel, and one MERGE statement then applies it in a
        single transaction. `expecting` provides optimistic locking: it maps a target column to the
        column of `changes` holding the value originally read. Rows modified since then are skipped.
        """
        update_columns = [
            name for name in changes.columns if name not in (key, *expecting.values())
        ]
        target_columns = {name: name for name in (key, *update_columns)} | {
            v: k for k, v in expecting.items()
        }
        staged = changes.select(
            *(
                self.to_stored(target, F.col(name)).alias(name)
                for name, target in target_columns.items()
            )
        )

        def build_clauses(names) -> list[str]:
            return [
                f"{_quote_identifier(self.database.column(target_columns[name]))} = s.{_quote_identifier(name)}"
                for name in names
            ]

        merge_condition = " AND ".join(
            f"t.{clause}" for clause in build_clauses([key, *expecting.values()])
        )
        assignments = ", ".join(build_clauses(update_columns))
        with self._staging_table(staged, key) as staging_table:
            return self._execute(
                f"MERGE INTO {self.table} t USING {staging_table} s ON {merge_condition} "
                f"WHEN MATCHED THEN UPDATE SET {assignments}"
            )

    @contextmanager
    def _staging_table(self, df: DataFrame, key: str) -> Iterator[str]:
        """Yield a temporary staging table, deduplicated in case a retried task wrote rows twice."""
        raw_table, deduped_table = (
            f"mailtrail_staged_{uuid.uuid4().hex}" for _ in range(2)
        )
        options = self.database.options() | {
            "dbtable": raw_table,
            "batchsize": _JDBC_FETCH_SIZE,
            "numPartitions": self.database.connections,
        }
        with ExitStack() as cleanup:
            df.limit(0).write.format("jdbc").options(**options).save()
            cleanup.callback(self._execute, f"DROP TABLE {raw_table}")
            df.write.format("jdbc").options(**options).mode("append").save()
            self._execute(
                f"CREATE TABLE {deduped_table} AS SELECT * FROM {raw_table} WITH NO DATA"
            )
            cleanup.callback(self._execute, f"DROP TABLE {deduped_table}")
            self._execute(
                f"INSERT INTO {deduped_table} SELECT DISTINCT * FROM {raw_table}"
            )
            self._execute(
                f"CREATE UNIQUE INDEX {deduped_table}_key ON {deduped_table} ({_quote_identifier(key)})"
            )
            yield deduped_table

    def _execute(self, statement: str) -> int:
        return execute(self.spark, self.database, statement)

    def _reader(self, **options):
        return self.spark.read.format("jdbc").options(
            **self.database.options(), **options
        )

    def _stored_type(self, name: str) -> DataType:
        return self._stored_types[self.database.column(name)]

    def _holds_micros(self, name: str) -> bool:
        is_timestamp = isinstance(self.schema[name].dataType, TimestampType)
        return is_timestamp and isinstance(self._stored_type(name), IntegralType)

    def _from_stored(self, name: str) -> Column:
        if self._holds_micros(name):
            return F.timestamp_micros(self.stored(name))
        return self.stored(name).cast(self.schema[name].dataType)


def execute(spark: SparkSession, database: Database, statement: str) -> int:
    """Execute a statement in its own transaction and return the number of affected rows."""
    jvm = spark._jvm
    if database.jdbc_class:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            database.jdbc_class
        )
    connection = jvm.java.sql.DriverManager.getConnection(
        database.url, database.user, database.password
    )
    try:
        return connection.createStatement().executeLargeUpdate(statement)
    finally:
        connection.close()


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
